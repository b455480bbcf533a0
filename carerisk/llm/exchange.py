"""Find equal keys across documents by shuffling packed arrays instead of rows.

Each task sends one row per (piece of text, bucket) whose columns hold whole arrays of
keys and places; a bucket is a range of key hashes of bounded size, so the number of
buckets follows the input.  Answers come back as one row of (doc_id, places) per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carerisk.llm.arrays import CHUNK_BYTES, mixed, texts_of
from carerisk.llm.staging import staged

#: `settled` entries have their answer already and pass through unchanged.
SENT = "bucket int, ids binary, counts binary, keys binary, places binary, settled boolean"
FOUND = "doc_id long, places binary"

#: Bytes of text behind one bucket.
BUCKET_BYTES = 16 << 20


def bucket_count(text_bytes: int) -> int:
    """Buckets for so much text."""
    return max(1, -(-text_bytes // BUCKET_BYTES))


def buckets_of(hashes: np.ndarray, count: int) -> np.ndarray:
    """The bucket of each 64-bit hash, by its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int32)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as byte planes, which compress well where the upper bytes repeat."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The numbers that `pack` took."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in columns sorted together."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = False
        for x in columns:
            new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new)


def messages(bucket: np.ndarray, ids: np.ndarray, keys: np.ndarray, places: np.ndarray, settled: bool = False) -> pa.RecordBatch:
    """One row per bucket; entries keep their order, which must be by document."""
    order = np.argsort(bucket, kind="stable")
    bucket, ids, keys, places = bucket[order], ids[order], keys[order], places[order]
    edges = np.append(run_starts(bucket), len(bucket))
    places = places.astype(np.uint64)
    rows: dict[str, list] = {"bucket": [], "ids": [], "counts": [], "keys": [], "places": []}
    for a, b in zip(edges[:-1], edges[1:]):
        docs = run_starts(ids[a:b])
        rows["bucket"].append(int(bucket[a]))
        rows["ids"].append(pack(ids[a:b][docs]))
        rows["counts"].append(pack(np.diff(np.append(docs, b - a)).astype(np.uint32)))
        rows["keys"].append(b"" if settled else pack(keys[a:b]))
        rows["places"].append(pack(places[a:b]))
    binary = {k: pa.array(v, pa.binary()) for k, v in rows.items() if k != "bucket"}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(rows["bucket"], pa.int32()), **binary,
                                       "settled": pa.array([settled] * len(rows["bucket"]), pa.bool_())})


def entries(table: pa.Table, key_kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(ids, keys, places) of a bucket's open entries, then the settled ones as a two-column array."""
    open_: list[list] = [[], [], []]
    done: list[list] = [[], []]
    for ids, counts, keys, places, settled in zip(*(table[c].to_pylist() for c in ("ids", "counts", "keys", "places", "settled"))):
        ids = np.repeat(unpack(ids, np.int64), unpack(counts, np.uint32))
        to = done if settled else open_
        to[0].append(ids)
        to[1].append(unpack(places, np.uint64))
        if not settled:
            to[2].append(unpack(keys, key_kind))
    join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
    return join(open_[0], np.int64), join(open_[2], key_kind), join(open_[1], np.uint64), (join(done[0], np.int64), join(done[1], np.uint64))


def found(ids: np.ndarray, places: np.ndarray) -> pa.Table:
    """One row per document with its places."""
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order].astype(np.uint64)
    edges = run_starts(ids)
    offsets = np.append(edges, len(ids)).astype(np.int32) * 8
    values = pa.Array.from_buffers(pa.binary(), len(edges), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(places))])
    return pa.table({"doc_id": pa.array(ids[edges], pa.int64()), "places": values})


def later_occurrences(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which entries have an equal key in a document with a smaller id."""
    order = np.lexsort((ids, keys))
    starts = run_starts(keys[order])
    smallest = np.repeat(ids[order][starts], np.diff(np.append(starts, len(keys))))
    out = np.zeros(len(keys), bool)
    out[order] = ids[order] > smallest
    return out


def places_of(value: bytes | None) -> np.ndarray:
    """The places in a document's row of FOUND."""
    return np.frombuffer(value or b"", np.uint64).astype(np.int64)


def shared_keys(ids: np.ndarray, keys: np.ndarray, indexed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(hit, spare): entries whose key several documents share, and those that need not be sent on.

    With `indexed`, a key counts only if one of its entries is indexed.  One entry, an
    indexed one, stands for all entries of a shared key, so a key that a large part of the
    input holds is sent once per piece of text.
    """
    indexed = np.ones(len(keys), bool) if indexed is None else indexed
    order = np.lexsort((~indexed, keys))
    starts = run_starts(keys[order])
    hit, spare = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys):
        several = np.minimum.reduceat(ids[order], starts) != np.maximum.reduceat(ids[order], starts)
        several &= indexed[order][starts]
        hit[order] = spare[order] = np.repeat(several, np.diff(np.append(starts, len(keys))))
        spare[order[starts]] = False
    return hit, spare


def with_places(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Pieces (ids, offsets, bytes, places of each document) of batches with doc_id, text, places."""
    for batch in batches:
        row = 0
        for ids, offsets, data in texts_of(batch, size):
            yield ids, offsets, data, [places_of(batch.column(2)[row + i].as_py()) for i in range(len(ids))]
            row += len(ids)


def gathered(sent: DataFrame, find: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], buckets: int, name: str) -> DataFrame:
    """Answer the messages bucket by bucket; one stored row per document with all its places.

    `find` turns a bucket's messages into (ids, places).  Answers travel packed by parts of
    the documents, of which there are as many as buckets.
    """

    def answer(table: pa.Table) -> pa.Table:
        ids, places = find(table)
        part = buckets_of(mixed(ids.view(np.uint64)), buckets)
        return pa.Table.from_batches([messages(part, ids, places, places, settled=True)])

    def collected(table: pa.Table) -> pa.Table:
        return found(*entries(table, np.uint64)[3])

    answers = sent.groupBy("bucket").applyInArrow(answer, SENT)
    return staged(answers.groupBy("bucket").applyInArrow(collected, FOUND), name)
