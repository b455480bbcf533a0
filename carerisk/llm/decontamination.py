"""Find benchmark items inside documents with SimHash windows.

Every window as long as an item gets a SimHash of its weighted shingles.  Fingerprints are
cut into one more block than bits may differ, so any two within that radius agree in a
block; windows found this way are verified by exact weighted-shingle similarity.  Only
windows are signed that share enough of an item's weight to be similar at all, and the radius
follows from the item's own weights, so that similar windows stay within it.  Weights are
counted over the whole benchmark, however it is divided for the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.llm import arrays as A
from carerisk.llm.license_scan import IN_WORD
from carerisk.llm.staging import staged
from carerisk.sources.tables import read_table

#: Standard deviations beyond the expected number of differing bits that still count as near.
DEVIATIONS = 6

#: UTF-8 bytes of benchmark text sent to every task at once; more of it takes further passes.
SLICE_BYTES = 16 << 20

#: Windows signed at once.
BLOCK = 2048

#: What sums of weights may be off by.
ROUNDING = 1e-9

RESULT = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def _words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums over the hashes of lower-cased words, and where each text's words begin."""
    low = A.LOWER[data]
    starts, ends, first = A.word_bounds(offsets, low, IN_WORD)
    return A.prefix_sums(A.word_hashes(starts, ends, low)), first


def fingerprints(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """64-bit SimHash of the `size` shingles from each start on."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64) * 2 - 1
    sums = np.vstack([np.zeros(64), np.cumsum(bits * weights[:, None], axis=0)])
    return np.packbits(sums[starts + size] - sums[starts] > 0, axis=1).view(np.uint64).ravel()


def radius(hashes: np.ndarray, weights: np.ndarray, least: float) -> int:
    """Bits in which a window may differ that is similar to these shingles.

    At most a share of the weight leaves and joins.  A bit whose sum over the shingles is large
    hardly ever turns; how likely each one does gives the expected number and its spread.
    """
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64) * 2 - 1
    sums, spread = np.abs(weights @ bits) * least, sqrt((1 / least - 1) * weights.sum())
    turns = np.array([erfc(s / spread / sqrt(2)) / 2 for s in sums]) if spread else np.zeros(64)
    return min(64, int(turns.sum() + DEVIATIONS * sqrt((turns * (1 - turns)).sum())) + 1)


def within_radius(x: np.ndarray, y: np.uint64, radius: int) -> np.ndarray:
    """Which fingerprints differ from y in at most `radius` bits."""
    edges = np.linspace(0, 64, radius + 2).astype(int)
    differ = x ^ y
    some = np.zeros(len(x), bool)
    for a, b in zip(edges[:-1], edges[1:]):
        some |= differ >> np.uint64(a) & np.uint64((1 << int(b - a)) - 1) == 0
    some[some] = np.bitwise_count(differ[some]) <= radius
    return some


def _item_shingles(offsets: np.ndarray, data: np.ndarray, size: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """(words, shingles in order) of each text; a text under `size` words is one shingle."""
    sums, first = _words(offsets, data)
    parts = []
    for a, n in zip(first[:-1], np.diff(first)):
        at = a + np.arange(max(1, n - size + 1))
        parts.append(A.stretch_hashes(sums, at, at + min(n, size)))
    return np.diff(first), parts


@dataclass
class Items:
    """A slice of the benchmark: all shingles in order, the items that hold each, and the items."""

    ids: list[int]
    sizes: np.ndarray
    shingles: list[np.ndarray]
    signs: np.ndarray
    radii: list[int]
    keys: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    edges: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]], shingle_words: int, least: float, held: dict[int, int], items: int) -> Items:
        """`held` tells how many of the benchmark's `items` hold each shingle."""
        raw = [t.encode() for _, t in rows]
        offsets = np.append(0, np.cumsum([len(x) for x in raw]))
        sizes, parts = _item_shingles(offsets, np.frombuffer(b"".join(raw), np.uint8), shingle_words)
        owner = np.repeat(np.arange(len(rows)), [len(x) for x in parts])
        pairs = np.unique(np.rec.fromarrays([np.concatenate(parts), owner]))
        keys, begin = np.unique(pairs.f0, return_index=True)
        weights = np.log1p(items / np.array([held[k] for k in keys.view(np.int64).tolist()])) / np.log1p(items)
        own = [weights[np.searchsorted(keys, x)] for x in parts]
        signs = np.array([fingerprints(x, w, np.zeros(1, int), len(x))[0] for x, w in zip(parts, own)], np.uint64)
        totals = np.bincount(pairs.f1, weights[np.searchsorted(keys, pairs.f0)], len(rows))
        return cls([i for i, _ in rows], sizes, [np.unique(x) for x in parts], signs, [radius(x, w, least) for x, w in zip(parts, own)],
                   keys, weights, pairs.f1, np.append(begin, len(pairs)), totals)

    def weights_of(self, hashes: np.ndarray) -> np.ndarray:
        """Rare shingles count more; those of no item count fully."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.weights[at], 1.0)

    def sharing(self, keys: np.ndarray, least: float) -> list[int]:
        """Items of which these shingles, given by their places, hold a share of `least` of the weight."""
        keys = np.unique(keys)
        counts = self.edges[keys + 1] - self.edges[keys]
        of = np.repeat(self.edges[keys] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
        found, place = np.unique(self.owners[of], return_inverse=True)
        shared = np.bincount(place, np.repeat(self.weights[keys], counts), len(found))
        return found[shared >= least * self.totals[found] - ROUNDING].tolist()


def _best_window(items: Items, k: int, hashes: np.ndarray, least: float, shingle_words: int) -> tuple[float, int] | None:
    """(similarity, start) of the window most similar to item k."""
    size = min(len(hashes), max(1, int(items.sizes[k]) - shingle_words + 1))
    own = items.shingles[k]
    held = own[np.minimum(np.searchsorted(own, hashes), len(own) - 1)] == hashes
    shared = np.append(0.0, np.cumsum(np.where(held, items.weights_of(hashes), 0.0)))
    starts = np.arange(len(hashes) - size + 1)
    starts = starts[shared[starts + size] - shared[starts] >= least * items.totals[k] - ROUNDING]
    best = None
    for i in range(0, len(starts), BLOCK):
        some = starts[i: i + BLOCK]
        for run in np.split(some, np.flatnonzero(np.diff(some) > size) + 1):  # windows apart have nothing to share
            part = hashes[run[0]: run[-1] + size]
            signed = fingerprints(part, items.weights_of(part), run - run[0], size)
            for s in run[within_radius(signed, items.signs[k], items.radii[k])]:
                window = np.unique(hashes[s: s + size])
                both, either = (items.weights_of(f(window, own)).sum() for f in (np.intersect1d, np.union1d))
                if both >= least * either - ROUNDING and (best is None or both / either > best[0]):
                    best = both / either, int(s)
    return best


def _search(items: Items, least: float, shingle_words: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = np.uint64((1 << 20) - 1)
        seen = np.zeros(1 << 20, bool)
        seen[items.keys & mask] = True
        sizes = np.unique(np.minimum(items.sizes, shingle_words))
        for batch in batches:
            for ids, offsets, data in A.texts_of(batch):
                sums, first = _words(offsets, data)
                rows = []
                for size in sizes.tolist():  # items shorter than a shingle are one of their own length
                    at, owner = A.windows_within(first, size)
                    hashes = A.rolling_hashes(sums, size)[at]
                    maybe = np.flatnonzero(seen[hashes & mask])
                    key = np.minimum(np.searchsorted(items.keys, hashes[maybe]), len(items.keys) - 1)
                    hit = items.keys[key] == hashes[maybe]
                    maybe, key = maybe[hit], key[hit]
                    for d in np.unique(owner[maybe]).tolist():
                        a, b = np.searchsorted(owner, [d, d + 1])
                        own = slice(*np.searchsorted(maybe, [a, b]))
                        for item in items.sharing(key[own], least):
                            if min(items.sizes[item], shingle_words) == size:
                                best = _best_window(items, item, hashes[a:b], least, shingle_words)
                                if best:
                                    n = min(int(items.sizes[item]), int(first[d + 1] - first[d]))
                                    rows.append((int(ids[d]), items.ids[item], best[1], n, best[0]))
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [x.split()[0] for x in RESULT.split(", ")])

    return search


def _list_shingles(shingle_words: int):
    """Each item's different shingles, one row for each."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in A.pieces_of(batch):
                for part in _item_shingles(offsets, data, shingle_words)[1]:
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(part).view(np.int64))], ["shingle"])

    return shingles


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Documents that hold a window similar to a benchmark item.

    Takes doc_id and text of `docs`, item_id and text of `benchmark` (other columns are
    ignored).  Returns one row per document and item: the best window's first word and
    length, and its weighted-shingle similarity of `least` or more.  Case and punctuation
    don't count.  Texts and items without words match nothing; rows without an id are left
    out; repeated rows give repeated results.  A benchmark beyond SLICE_BYTES is searched
    for in several passes, with equal results.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")).where("doc_id IS NOT NULL")
    items = staged(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("item")).where(
        "item_id IS NOT NULL AND item rlike '[^\\\\x00-\\\\x2F\\\\x3A-\\\\x60\\\\x7B-\\\\x7F]'").distinct(), "benchmark-items")
    total, size = items.agg(F.count(F.lit(1)), F.sum(F.octet_length("item"))).first()
    held = staged(items.mapInArrow(_list_shingles(shingle_words), "shingle long").groupBy("shingle").count(), "benchmark-shingles")
    slices = -(-(size or 0) // SLICE_BYTES)
    out = docs.sparkSession.createDataFrame([], RESULT)
    for k in range(slices):
        some = items.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(slices)) == k)
        rows = sorted(tuple(r) for r in some.collect())
        if rows:
            own = some.mapInArrow(_list_shingles(shingle_words), "shingle long").distinct().join(held, "shingle")
            part = Items.of(rows, shingle_words, least, {r.shingle: r["count"] for r in own.collect()}, total)
            # Stored, so that the driver program holds one slice at a time.
            out = out.unionByName(staged(docs.mapInArrow(_search(part, least, shingle_words), RESULT), "benchmark-matches"))
    return out


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Items of the `benchmark` table found in the `documents` table."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
