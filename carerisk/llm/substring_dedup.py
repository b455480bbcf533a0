"""Substring de-duplication with fixed-block anchors.

Every document is cut into non-overlapping blocks of words (the reference index); every
rolling window of the same length probes that index.  A repeat of `window` words always
holds one whole block, so no repeat is missed.  Hits are then extended: the full windows
around them are compared, and what is covered merges into maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.llm import arrays as A
from carerisk.llm import exchange as X
from carerisk.llm.staging import text_bytes
from carerisk.sources.tables import read_table

RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _word_ids(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums over word hashes, and where each document's words begin."""
    starts, ends, first = A.word_bounds(offsets, data)
    return A.prefix_sums(A.word_hashes(starts, ends, data)), first


def _send_blocks(buckets: int, block: int):
    """Every rolling window of `block` words; those at multiples of `block` are the index."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, offsets, data in A.texts_of(batch):
                sums, first = _word_ids(offsets, data)
                at, owner = A.windows_within(first, block)
                if not len(at):
                    continue
                hashes, place = A.rolling_hashes(sums, block)[at], at - first[owner]
                hit, spare = X.shared_keys(ids[owner], hashes, place % block == 0)
                bucket = X.buckets_of(hashes, buckets)
                low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                for some, settled in ((hit, True), (~spare, False)):
                    if some.any():
                        yield X.messages(bucket[some], ids[owner][some], low[some], place[some], settled)

    return send


def _find_blocks(block: int):
    def find(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, keys, places, done = X.entries(table, np.uint32)
        if len(ids):
            hit, _ = X.shared_keys(ids, keys, places % block == 0)
            done = np.append(done[0], ids[hit]), np.append(done[1], places[hit])
        return done

    return find


def _send_windows(buckets: int, window: int, block: int):
    """The full windows that hold a hit, keyed by their hash."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, offsets, data, hits in X.with_places(batches):
            sums, first = _word_ids(offsets, data)
            near = np.zeros(first[-1] + 1, np.int64)
            for d, x in enumerate(hits):
                near[first[d] + x + 1] = 1
            np.cumsum(near, out=near)
            at, owner = A.windows_within(first, window)
            some = near[at + window - block + 1] > near[at]
            at, owner = at[some], owner[some]
            if not len(at):
                continue
            hashes = A.rolling_hashes(sums, window)[at]
            place, bucket = at - first[owner], X.buckets_of(hashes, buckets)
            later = X.later_occurrences(ids[owner], hashes)
            for part, settled in ((later, True), (~later, False)):
                if part.any():
                    yield X.messages(bucket[part], ids[owner][part], hashes[part], place[part], settled)

    return send


def _find_windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, keys, places, done = X.entries(table, np.uint64)
    later = X.later_occurrences(ids, keys)
    return np.append(done[0], ids[later]), np.append(done[1], places[later])


def _remove(window: int, texts: bool):
    """Drop the covered words and report what is left."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, offsets, data, hits in X.with_places(batches):
            raw = data.tobytes()
            rows = []
            for d, x in enumerate(hits):
                words = raw[offsets[d]: offsets[d + 1]].split()
                kept = words
                if len(x):
                    gone = A.covered(len(words), x, window)
                    kept = [w for w, g in zip(words, gone.tolist()) if not g]
                left = b" ".join(kept)
                rows.append((int(ids[d]), len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), left.decode() if texts else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = 13, texts: bool = True) -> DataFrame:
    """Remove every word in a run of `window` words that also occurs in a document with a smaller id.

    Takes doc_id and text (other columns are ignored) and returns per document the words,
    the words removed, the SHA-256 of the kept words joined by single blanks and, with
    `texts`, that text.  Repeats are judged on the input, not on what is left.  A null or
    empty text has no words; rows with equal ids never remove each other's words; rows
    without an id are left out.  Words are compared by a 64-bit hash of the whole window.
    """
    if window < 2:
        raise ValueError("a window has two words at least")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    block = (window + 1) // 2
    buckets = X.bucket_count(text_bytes(docs))
    hits = X.gathered(docs.mapInArrow(_send_blocks(buckets, block), X.SENT), _find_blocks(block), buckets, "block-hits")
    near = docs.join(hits, "doc_id").select("doc_id", "text", "places")
    covers = X.gathered(near.mapInArrow(_send_windows(buckets, window, block), X.SENT), _find_windows, buckets, "repeated-windows")
    return docs.join(covers, "doc_id", "left").select("doc_id", "text", "places").mapInArrow(_remove(window, texts), RESULT)


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What 13-word repeat removal leaves of each document of the `documents` table."""
    return remove_repeated_passages(read_table(spark, root, "documents"), texts=False).drop("kept_text")
