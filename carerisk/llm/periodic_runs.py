"""Periodic runs: stretches of text that repeat a sequence of words over and over.

Every word looks back at its latest earlier occurrence in the same context; the distance is
a lag, and words in a row with one lag lengthen that diagonal's match.  A diagonal that
ends long enough is a run.  Contexts have 16 words at first and double from there: one as
long as the period makes the latest occurrence the right one, so a common word costs one
look back and not one for each of its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carerisk.llm import arrays as A
from carerisk.llm.exchange import run_starts

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, runs_sha256 string, "
          "collapsed_sha256 string, collapsed_text string")


def periodic_runs(words: np.ndarray, first: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """All runs as rows (document, start, length, period), in that order.

    `words` are hashes; those of document d are first[d]:first[d + 1].  A run has `least`
    words at least, holds its smallest period `times` times (3 or more), and can't be extended.
    """
    if times < 3:
        raise ValueError("a run holds its period three times at least")
    sums = A.prefix_sums(words)
    context, shortest = -(-least * (times - 1) // times), 0
    at, owner = A.windows_within(first, context)
    found = [np.zeros((0, 4), np.int64)]
    while len(at):
        keys = A.mixed(A.stretch_hashes(sums, at, at + context) + owner.astype(np.uint64) * np.uint64(A.BASE))
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        sizes = np.diff(np.append(starts, len(at)))
        again = np.sort(order[np.repeat(sizes > 1, sizes)])
        if not len(again):
            break
        at, owner, keys = at[again], owner[again], keys[again]
        order = np.argsort(keys, kind="stable")
        lag = np.zeros(len(at), np.int64)
        same = keys[order][1:] == keys[order][:-1]
        lag[order[1:][same]] = at[order[1:][same]] - at[order[:-1][same]]
        # A diagonal goes on while the next place looks back as far.
        begins = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(lag) != 0)))
        ends = np.append(begins[1:], len(at)) - 1
        period = lag[begins]
        start = at[begins] - period
        length = at[ends] + context - start
        fits = (period > shortest) & (period <= context) & (length >= np.maximum(least, times * period))
        doc = owner[begins][fits]
        found.append(np.stack([doc, start[fits] - first[doc], length[fits], period[fits]], axis=1))
        # Twice the context repeats only where both of its halves do.
        half = np.minimum(np.searchsorted(at, at + context), len(at) - 1)
        both = (at[half] == at + context) & (at + 2 * context <= first[owner + 1])
        at, owner = at[both], owner[both]
        shortest, context = context, 2 * context
    out = np.concatenate(found)
    return out[np.lexsort(out.T[::-1])]


def _find(least: int, times: int, texts: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, offsets, data in A.pieces_of(batch):
                starts, ends, first = A.word_bounds(offsets, data)
                runs = periodic_runs(A.word_hashes(starts, ends, data), first, least, times)
                edges = np.searchsorted(runs[:, 0], np.arange(len(ids) + 1))
                gone = A.covered(len(starts), first[runs[:, 0]] + runs[:, 1] + runs[:, 3], runs[:, 2] - runs[:, 3])
                listed, digests, left, kept_texts = [], [], [], []
                for d in range(len(ids)):
                    own = runs[edges[d]: edges[d + 1], 1:].tolist()
                    words = data[offsets[d]: offsets[d + 1]].tobytes().split()
                    if own:
                        words = [w for w, g in zip(words, gone[first[d]: first[d + 1]].tolist()) if not g]
                    kept = b" ".join(words)
                    listed.append([dict(zip(("start", "length", "period"), r)) for r in own])
                    digests.append(hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in own).encode()).hexdigest())
                    left.append(hashlib.sha256(kept).hexdigest())
                    kept_texts.append(kept.decode() if texts else None)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(first), pa.int64()), pa.array(listed, pa.list_(RUN)),
                     pa.array(digests, pa.string()), pa.array(left, pa.string()), pa.array(kept_texts, pa.string())],
                    ["doc_id", "n_words", "runs", "runs_sha256", "collapsed_sha256", "collapsed_text"])

    return find


def find_periodic_runs(docs: DataFrame, least: int = 24, times: int = 3, texts: bool = True) -> DataFrame:
    """Find every periodic run of words, and what is left when each keeps its first period only.

    Takes doc_id and text (other columns are ignored).  Returns n_words, runs (start, length
    and period in words, by start and then period), the SHA-256 of their `start,length,period`
    lines and of the kept words joined by single blanks and, with `texts`, that text.  A null
    or empty text has no words and no runs; repeated rows are judged alike; a null id stays null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_find(least, times, texts), RESULT)


def with_longest(found: DataFrame) -> DataFrame:
    """Replace the list of runs by n_runs and the run that repeats most often for its period.

    Ties go to the smallest start, then period; exponent_milli is 1000 times length over
    period, rounded down.  Without runs all four columns are null.
    """
    more = "a.length * b.period > b.length * a.period"
    less = "a.length * b.period < b.length * a.period"
    best = F.expr(f"array_sort(runs, (a, b) -> CASE WHEN {more} THEN -1 WHEN {less} THEN 1 "
                  "WHEN a.start < b.start THEN -1 WHEN a.start > b.start THEN 1 "
                  "WHEN a.period < b.period THEN -1 WHEN a.period > b.period THEN 1 ELSE 0 END)")
    found = found.withColumn("n_runs", F.size("runs").cast("long")).withColumn("best", F.get(best, F.lit(0)))
    return found.select("doc_id", "n_words", "n_runs", "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
