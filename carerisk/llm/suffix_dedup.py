"""Removal of byte strings that occur in an earlier document, by column-wise suffix ranking.

Every window of `size` bytes has an anchor, the part of it with the smallest hash; equal
windows have equal anchors.  Stretches whose windows share an anchor are dealt out by it,
if several documents hold that anchor.  Around an anchor that very many stretches hold, such
as a greeting, every window is dealt out by its own hash instead.  Within a bucket the suffixes of all stretches are
ranked together, one column of symbols per round from the last to the first, each round
inserting the next symbols of every string in front of the ranks so far.  Equal final ranks
are equal strings, so results do not rest on hashes.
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

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"

#: Stretches sent to a bucket: lengths and bytes besides what `exchange` sends.
STRETCHES = "bucket int, ids binary, lengths binary, places binary, bytes binary, settled boolean"

#: Text processed at once; several 64-bit values belong to every byte.
PIECE_BYTES = 500_000

#: Stretches around one anchor that a bucket may get; each takes about a kilobyte while it is compared.
COMMON = 100_000

#: Common anchors are known by so many lower bits of their hashes.  One that is taken for
#: common by mistake is so in all documents, which costs only traffic.
COMMON_BITS = 24

#: Marks a place that stands for a common anchor.
MARK = 1 << 62


def _anchor_size(size: int) -> int:
    return max(1, size * 2 // 5)


def _stretches(offsets: np.ndarray, data: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(owner, start, windows, anchor hash, anchor, sums): maximal runs of windows with one anchor."""
    part = _anchor_size(size)
    sums = A.prefix_sums(A.BYTE_VALUES[data])
    at, owner = A.windows_within(offsets, size)
    hashes = A.rolling_hashes(sums, part)
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    # The upper bits decide; the lower ones hold the place, so the leftmost wins among equals.
    least = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    width, want = 1, size - part + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:]) if step < len(least) else least[:0]
        width += step
    anchor = (least[at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64) if len(at) else at
    runs = X.run_starts(anchor, owner)
    # Anchors have small hashes by choice; mixed again, they spread evenly over buckets.
    return owner[runs], at[runs], np.diff(np.append(runs, len(at))), A.mixed(hashes[anchor[runs]]), anchor[runs], sums


def _send_anchors(buckets: int, size: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, offsets, data in A.texts_of(batch, PIECE_BYTES):
                owner, _, _, hashes, anchor, _ = _stretches(offsets, data, size)
                if not len(owner):
                    continue
                place, bucket = anchor - offsets[owner], X.buckets_of(hashes, buckets)
                hit, spare = X.shared_keys(ids[owner], hashes)
                low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                if hit.any():
                    yield X.messages(_own_bucket(ids, buckets, int(hit.sum())), ids[owner][hit], low[hit], place[hit], True)
                # An entry that stands for others says for how many.
                _, group, times = np.unique(hashes, return_inverse=True, return_counts=True)
                times = np.where(hit, times[group], 1)
                yield X.messages(bucket[~spare], ids[owner][~spare], low[~spare], (place | times << 32)[~spare])

    return send


def _own_bucket(ids: np.ndarray, buckets: int, count: int) -> np.ndarray:
    """One bucket for all settled entries of a piece of text, as they need not meet others."""
    return np.repeat(X.buckets_of(A.mixed(ids[:1].view(np.uint64)), buckets), count)


def _find_anchors(common: int):
    """The places of shared anchors, and a marked place for each anchor of more than `common` stretches."""

    def find(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, keys, places, done = X.entries(table, np.uint32)
        hit, _ = X.shared_keys(ids, keys)
        times, places = places >> np.uint64(32), places & np.uint64(0xFFFFFFFF)
        order = np.argsort(keys, kind="stable")
        first = X.run_starts(keys[order])
        many = order[first[np.add.reduceat(times[order], first) > common]] if len(first) else order
        marks = keys[many].astype(np.uint64) & np.uint64((1 << COMMON_BITS) - 1) | np.uint64(MARK)
        return np.concatenate([done[0], ids[hit], ids[many]]), np.concatenate([done[1], places[hit], marks])

    return find


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = X.places_of(b"".join(batch.column(0).to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(places[places >= MARK]) - MARK, pa.int64())], ["anchor"])


def _common_anchors(hits: DataFrame) -> np.ndarray:
    """A bit for each value of the lower bits of anchor hashes: whether a common anchor has it."""
    common = np.zeros(1 << COMMON_BITS, bool)
    common[hits.select("places").mapInArrow(_marks, "anchor long").distinct().toArrow()["anchor"].to_numpy()] = True
    return np.packbits(common)


def _span(start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """So many windows from a start on, as one number."""
    return start.astype(np.uint64) << np.uint64(16) | windows.astype(np.uint64)


def _send_stretches(buckets: int, size: int, common: np.ndarray):
    """The stretches around shared anchors; of equal ones in a piece of text the first document's.

    Those around common anchors are sent window by window.
    """
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.bool_())

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                          ["bucket", "ids", "lengths", "places", "bytes", "settled"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_common = np.unpackbits(common).view(bool)
        for ids, offsets, data, hits in X.with_places(batches, PIECE_BYTES):
            owner, start, windows, hashes, anchor, sums = _stretches(offsets, data, size)
            shared = np.zeros(len(data) + 1, bool)
            for d, x in enumerate(hits):
                shared[offsets[d] + x[x < MARK]] = True
            some = shared[anchor]
            owner, start, windows, hashes = owner[some], start[some], windows[some], hashes[some]
            if not len(owner):
                continue
            stretch, many = np.arange(len(owner)), is_common[hashes & np.uint64((1 << COMMON_BITS) - 1)]
            if many.any():
                stretch = np.append(stretch[~many], np.repeat(stretch[many], windows[many]))
                start = np.append(start[~many], _expand(start[many], windows[many]))
                owner, hashes = owner[stretch], hashes[stretch]
                windows = np.where(many[stretch], 1, windows[stretch])
                single = many[stretch]
                hashes[single] = A.stretch_hashes(sums, start[single], start[single] + size)
            bucket, length = X.buckets_of(hashes, buckets), windows + size - 1
            later = X.later_occurrences(ids[owner], A.stretch_hashes(sums, start, start + length))
            if later.any():
                # Settled windows that follow each other in a stretch are one span again.
                x = np.flatnonzero(later)
                first = X.run_starts(start[x] - np.arange(len(x)), stretch[x])
                x, count = x[first], np.add.reduceat(windows[x], first)
                yield packed([(int(_own_bucket(ids, buckets, 1)[0]), X.pack(ids[owner[x]]), b"", X.pack(_span(start[x] - offsets[owner[x]], count)), b"", True)])
            order = np.flatnonzero(~later)
            order = order[np.argsort(bucket[order], kind="stable")]
            edges = np.append(X.run_starts(bucket[order]), len(order))
            span, rows, held = _span(start - offsets[owner], windows), [], 0
            for a, b in zip(edges[:-1], edges[1:]):
                x = order[a:b]
                text = data[_expand(start[x], length[x])].tobytes()
                rows.append((int(bucket[x[0]]), X.pack(ids[owner[x]]), X.pack(length[x].astype(np.uint32)), X.pack(span[x]), text, False))
                held += len(text)
                if held > 8 * PIECE_BYTES:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)

    return send


def _expand(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each stretch, one after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1]) + np.repeat(start - (ends - length), length)


def column_ranks(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Ranks of the strings data[s:s + size], built up column by column from their ends.

    A column is eight bytes (the first ones may overlap the next); equal ranks mean equal strings.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, ">u8", padded.tobytes(), strides=(1,))
    if size < 8:
        column = words[starts].astype(np.uint64) >> np.uint64(8 * (8 - size))
        return np.unique(column, return_inverse=True)[1]
    rank = np.zeros(len(starts), np.int64)
    for at in [*range(size - 8, 0, -8), 0]:
        column = words[starts + at].astype(np.uint64)
        order = np.lexsort((rank, column))
        new = np.zeros(len(starts), np.int64)
        new[X.run_starts(column[order], rank[order])] = 1
        rank[order] = np.cumsum(new) - 1
    return rank


def _windows(data: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, owner, hash) of every window within the strings data[first[i]:first[i + 1]], piece by piece."""
    out, i = [], 0
    while i < len(first) - 1:
        j = max(i + 1, int(np.searchsorted(first, first[i] + PIECE_BYTES, "right")) - 1)
        part = data[first[i]: first[j]]
        at, owner = A.windows_within(first[i: j + 1] - first[i], size)
        out.append((at + first[i], owner + i, A.rolling_hashes(A.prefix_sums(A.BYTE_VALUES[part]), size)[at]))
        i = j
    return tuple(np.concatenate(x) for x in zip(*out))


def _find_strings(size: int):
    def find(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        out: list[tuple[np.ndarray, np.ndarray]] = []
        parts: list[tuple[np.ndarray, ...]] = []
        for ids, lengths, places, text, settled in zip(*(table[c].to_pylist() for c in ("ids", "lengths", "places", "bytes", "settled"))):
            ids, places = X.unpack(ids, np.int64), X.unpack(places, np.uint64)
            if settled:
                out.append((ids, places))
            else:
                lengths, text = X.unpack(lengths, np.uint32).astype(np.int64), np.frombuffer(text, np.uint8)
                ends = np.cumsum(lengths)
                parts.append((ids, places, lengths, text, A.stretch_hashes(A.prefix_sums(A.BYTE_VALUES[text]), ends - lengths, ends)))
        if parts:
            ids, places, lengths, data, whole = (np.concatenate(x) for x in zip(*parts))
            parts.clear()
            later = X.later_occurrences(ids, whole)
            out.append((ids[later], places[later]))
            # One copy of each stretch is compared window by window; further ones in its document follow it.
            keep = np.flatnonzero(~later)
            order = keep[np.argsort(whole[keep], kind="stable")]
            one = X.run_starts(whole[order])
            group = np.repeat(np.arange(len(one)), np.diff(np.append(one, len(order))))
            chosen, place = np.unique(order[one], return_inverse=True)
            group = place[group]
            taken = np.zeros(len(ids), bool)
            taken[chosen] = True
            data = data[np.repeat(taken, lengths)]
            first = np.append(0, np.cumsum(lengths[chosen]))
            at, owner, hashes = _windows(data, first, size)
            hit, _ = X.shared_keys(owner, hashes)
            at, owner = at[hit], owner[hit]
            earlier = X.later_occurrences(ids[chosen][owner], column_ranks(data, at, size))
            at, owner = at[earlier], owner[earlier]
            if len(at):
                joined = np.append(True, (np.diff(at) != 1) | (np.diff(owner) != 0))
                runs = np.flatnonzero(joined)
                count, offset, run_owner = np.diff(np.append(runs, len(at))), at[runs] - first[owner[runs]], owner[runs]
                # from the runs of each chosen stretch to all equal stretches of its document
                low, high = np.searchsorted(run_owner, group, "left"), np.searchsorted(run_owner, group, "right")
                times = high - low
                if times.sum():
                    run, copy = _expand(low, times), np.repeat(order, times)
                    start = (places[copy] >> np.uint64(16)).astype(np.int64) + offset[run]
                    out.append((ids[copy], _span(start, count[run])))
        ids, places = (np.concatenate(x) for x in zip(*out))
        return ids, places

    return find


def _remove(size: int, texts: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, offsets, data, spans in X.with_places(batches, PIECE_BYTES):
            rows = []
            for d, x in enumerate(spans):
                text = data[offsets[d]: offsets[d + 1]]
                gone = A.covered(len(text), x >> 16, (x & 0xFFFF) + size - 1)
                kept = text[~gone].tobytes()
                rows.append((int(ids[d]), len(text), int(gone.sum()), A.runs(gone), hashlib.sha256(kept).hexdigest(), kept if texts else None))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return remove


def remove_repeated_strings(docs: DataFrame, size: int = 50, texts: bool = True) -> DataFrame:
    """Remove every byte covered by a string of `size` bytes that also starts in a document with a smaller id.

    Takes doc_id and text (other columns are ignored).  Texts are compared as whole UTF-8
    byte strings, judged on the input rather than on what is left, and matches never cross
    documents.  Returns per document its bytes, the bytes removed, the number of removed
    runs, the SHA-256 of the rest and, with `texts`, the rest itself (a cut may split a
    character).  A null text is empty; rows with equal ids never remove each other's bytes;
    rows without an id are left out.
    """
    if not 2 <= size < 30_000:
        raise ValueError("size must lie between 2 and 30000 bytes")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    buckets = 4 * X.bucket_count(text_bytes(docs))
    fine = 2 * buckets  # stretches overlap and carry their bytes
    hits = X.gathered(docs.mapInArrow(_send_anchors(buckets, size), X.SENT), _find_anchors(COMMON), buckets, "shared-anchors")
    near = docs.join(hits, "doc_id").select("doc_id", "text", "places")
    spans = X.gathered(near.mapInArrow(_send_stretches(fine, size, _common_anchors(hits)), STRETCHES), _find_strings(size), buckets, "repeated-strings")
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "places").mapInArrow(_remove(size, texts), RESULT)


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """What removal of repeated 50-byte strings leaves of each document of the `documents` table."""
    return remove_repeated_strings(read_table(spark, root, "documents"), texts=False).drop("kept")
