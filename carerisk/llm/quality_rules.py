"""Quality rules on repetition, from each text's suffix array over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.llm import arrays as A
from carerisk.llm.exchange import run_starts
from carerisk.sources.tables import read_table

#: A repeat has so many words at least.
REPEAT_WORDS = 3

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_long_repeat_words long, longest_repeat long")


def longest_repeats(words: np.ndarray, first: np.ndarray, least: int = REPEAT_WORDS) -> np.ndarray:
    """For every word, how long a sequence from it on occurs elsewhere in its document (0: under `least`).

    Suffixes are sorted by prefix doubling, and the common prefixes of neighbours in that
    order read off the stored ranks.  Only suffixes whose first words repeat take part.
    """
    out = np.zeros(len(words), np.int64)
    at, owner = A.windows_within(first, least)
    if not len(at):
        return out
    keys = A.mixed(A.rolling_hashes(A.prefix_sums(words), least)[at] + owner.astype(np.uint64) * np.uint64(A.BASE))
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    sizes = np.diff(np.append(starts, len(at)))
    many = np.repeat(sizes > 1, sizes)
    suffixes = at[order][many]
    if not len(suffixes):
        return out
    # ranks[k][i]: class of the least * 2 ** k words from i on; what doesn't repeat is its own class.
    alone = -1 - np.arange(len(words) + 1)
    rank = alone.copy()
    rank[suffixes] = np.repeat(np.arange(len(starts)), sizes)[many]
    ranks, length = [rank], least
    while True:
        after = rank[np.minimum(suffixes + length, len(words))]
        order = np.lexsort((after, rank[suffixes]))
        suffixes, after = suffixes[order], after[order]
        new = run_starts(rank[suffixes], after)
        if len(new) == len(suffixes):
            break
        rank, before = alone.copy(), rank
        sizes = np.diff(np.append(new, len(suffixes)))
        rank[suffixes] = np.repeat(np.arange(len(new)), sizes)
        ranks.append(rank)
        length *= 2
    x, y = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(x), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        equal = ranks[k][np.minimum(x + common, len(words))] == ranks[k][np.minimum(y + common, len(words))]
        common[equal] += least << k
    owners = np.searchsorted(first, suffixes, "right")
    end = first[owners]
    going = common > 0
    for _ in range(least - 1):  # the last words are fewer than a class holds
        a, b = x + common, y + common
        going &= (a < end[:-1]) & (b < end[1:])
        going &= words[np.minimum(a, len(words) - 1)] == words[np.minimum(b, len(words) - 1)]
        common[going] += 1
    np.maximum.at(out, x, common)
    np.maximum.at(out, y, common)
    return out


def _measure(long_repeat: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, offsets, data in A.pieces_of(batch):
                starts, ends, first = A.word_bounds(offsets, data)
                repeats = longest_repeats(A.word_hashes(starts, ends, data), first)
                in_repeat = A.covered(len(starts), np.arange(len(starts)), repeats)
                in_long = A.covered(len(starts), np.arange(len(starts)), np.where(repeats >= long_repeat, repeats, 0))
                of_docs = lambda marks, edges: np.diff(np.append(0, np.cumsum(marks))[edges])
                top = np.zeros(len(ids), np.int64)
                np.maximum.at(top, np.searchsorted(first, np.arange(len(starts)), "right") - 1, repeats)
                columns = [np.diff(first), of_docs(A.NOT_SPACE[data] & (data & 0xC0 != 0x80), offsets), of_docs(SYMBOLS[data], offsets),
                           _repeated_lines(offsets, data, starts), of_docs(in_repeat, first), of_docs(in_long, first), top]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], [x.split()[0] for x in RESULT.split(", ")])

    return measure


def _repeated_lines(offsets: np.ndarray, data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Per document, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    begins = begins[begins < len(data)]
    ends = np.minimum(np.append(begins[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, begins)])
    some = np.searchsorted(words, ends) > np.searchsorted(words, begins)
    begins, ends = begins[some], ends[some]
    owner = np.searchsorted(offsets, begins, "right") - 1
    hashes = A.byte_hashes(begins, ends, data)
    order = np.lexsort((hashes, owner))
    again = np.ones(len(order), bool)
    again[run_starts(hashes[order], owner[order])] = False
    return np.bincount(owner[order][again], minlength=len(offsets) - 1)


def quality_verdicts(docs: DataFrame, long_repeat: int = 10, max_covered_percent: int = 30, max_repeat: int = 100, max_symbols_percent: int = 30) -> DataFrame:
    """Measure every text's repetition and judge it.

    Takes doc_id and text (other columns are ignored).  A text fails the base rules with
    under 50 words or with over half of its words in repeated three-word windows.  It is
    kept if it also has at most `max_covered_percent` of its words in repeats of
    `long_repeat` words or more, no repeat over `max_repeat` words, and at most
    `max_symbols_percent` symbols (# * $ % & | < >) for every 100 words.  A null or empty
    text has no words and fails; repeated rows are judged alike; a null id stays null.
    """
    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_measure(long_repeat), RESULT)
    out = out.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    return out.withColumn("kept", F.expr(
        f"NOT base_failed AND 100 * n_long_repeat_words <= {int(max_covered_percent)} * n_words"
        f" AND longest_repeat <= {int(max_repeat)} AND 100 * n_symbols <= {int(max_symbols_percent)} * n_words"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict of every document of the `documents` table."""
    return quality_verdicts(read_table(spark, root, "documents"))
