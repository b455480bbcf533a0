"""Vectorised words and rolling hashes over batches of whole texts.

A batch is the UTF-8 bytes of several documents one after the other plus the
offsets at which they begin.  All hashes are polynomial in 64-bit arithmetic over
random byte values, so the hash of any stretch is a difference of prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes that are not white space (blank, tab, line breaks and feeds).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes that lower-case A-Z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Text processed at once; a longer document is processed alone.
CHUNK_BYTES = 2_000_000

#: Bytes whose running sums are held at once.
PIECE = 1 << 20


def pieces_of(batch: pa.RecordBatch, size: int = CHUNK_BYTES) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Split a batch with columns doc_id and text into (ids, offsets, bytes) of bounded size.

    A null text counts as empty; ids stay as they are, nulls included.
    """
    if not batch.num_rows:
        return
    ids = batch.column(0)
    text = pc.fill_null(batch.column(1), "").cast(pa.large_binary())
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset: text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(ids):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield ids[first:last], offsets[first: last + 1] - offsets[first], data[offsets[first]: offsets[last]]
        first = last


def texts_of(batch: pa.RecordBatch, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """As `pieces_of`, with the ids as numbers; they must not be null."""
    for ids, offsets, data in pieces_of(batch, size):
        yield ids.to_numpy(zero_copy_only=False), offsets, data


@lru_cache(maxsize=8)
def _powers(factor: int, log_size: int) -> np.ndarray:
    out = np.full(1 << log_size, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(factor: int, size: int) -> np.ndarray:
    """factor ** 0, 1, 2, ... modulo 2 ** 64."""
    return _powers(factor, max(20, int(size).bit_length()))[:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums whose differences, times a power of INVERSE, hash any stretch of the values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end) over the values behind `sums`."""
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of `size` consecutive values."""
    n = max(0, len(sums) - size)
    return mixed((sums[size:] - sums[:n]) * powers(INVERSE, n) + np.uint64(size)) if n else np.zeros(0, np.uint64)


def word_bounds(offsets: np.ndarray, data: np.ndarray, in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte range of each word; words first[d]:first[d + 1] belong to document d."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside[:-1] & ~inside[1:]
    stops[edges] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, offsets)


def byte_hashes(starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch [start, end) of bytes; starts and ends both ascend.

    Sums over the bytes are built piece by piece, so memory follows the number of stretches.
    """
    differences, total, factor = np.zeros(len(starts), np.uint64), 0, 1
    for at in range(0, len(data), PIECE):
        sums = prefix_sums(BYTE_VALUES[data[at: at + PIECE]]) * np.uint64(factor) + np.uint64(total)
        stop = at + len(sums) - 1
        a, b = np.searchsorted(ends, (at, stop), "right")
        differences[a:b] += sums[ends[a:b] - at]
        a, b = np.searchsorted(starts, (at, stop))
        differences[a:b] -= sums[starts[a:b] - at]
        total, factor = int(sums[-1]), factor * pow(BASE, PIECE, 1 << 64) % (1 << 64)
    for at in range(0, len(data), PIECE):
        a, b = np.searchsorted(starts, (at, at + PIECE))
        differences[a:b] *= powers(INVERSE, PIECE)[starts[a:b] - at] * np.uint64(pow(INVERSE, at, 1 << 64))
    return mixed(differences + (ends - starts).astype(np.uint64))


def word_hashes(starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return byte_hashes(starts, ends, data)


def windows_within(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, owner) of all windows of `size` values that stay within one document."""
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(first[-1])
    fits = starts + size <= first[1:][owner]
    return starts[fits], owner[fits]


def covered(length: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Which of `length` places lie in a window [start, start + size)."""
    change = np.zeros(length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + size, 1)
    return np.cumsum(change[:-1]) > 0


def runs(marks: np.ndarray) -> int:
    """Number of maximal runs of true values."""
    return int(marks[:1].sum() + (marks[1:] & ~marks[:-1]).sum())
