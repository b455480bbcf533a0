"""Near-duplicate detection with MinHash.

Many universal hash minima sign each document's set of word shingles; equal bands of
minima propose pairs; the signatures, then the full sets confirm them; links join into
components.  Documents with equal sets are one from the start, and a band's group is first
compared with its smallest member only.  Members that are then still apart from the group's
largest component are compared with all others inside tasks, in blocks of bounded size that
return confirmed links only, so no component is missed and no group is expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.llm import arrays as A
from carerisk.llm.components import connected_components
from carerisk.llm.exchange import run_starts
from carerisk.llm.staging import staged
from carerisk.sources.tables import read_table

#: Bands and minima in a band: a pair of similarity 0.8 shares no band once in 300,000 times.
BANDS, ROWS = 32, 5

#: Signatures may disagree this much more than the sets do.
SLACK = 0.15

#: Shingles in a block of documents that are compared with another block in one go.
BLOCK = 1 << 17


def _shingles(offsets: np.ndarray, data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): each document's distinct shingles in order of their hashes."""
    data = A.LOWER[data]
    starts, ends, first = A.word_bounds(offsets, data)
    sums = A.prefix_sums(A.word_hashes(starts, ends, data))
    at, owner = A.windows_within(first, size)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = np.append(A.rolling_hashes(sums, size)[at], A.stretch_hashes(sums, first[short], first[short + 1]))
    owner = np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    one = run_starts(hashes, owner)
    return hashes[one], np.searchsorted(owner[one], np.arange(len(counts) + 1))


def _sign(size: int):
    random = np.random.default_rng(77)
    factors = random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, offsets, data in A.texts_of(batch):
                hashes, first = _shingles(offsets, data, size)
                counts = np.diff(first)
                full = np.flatnonzero(counts)
                minima = np.zeros((len(ids), BANDS * ROWS), np.uint64)
                set_key = np.zeros((len(ids), 2), np.uint64)
                if len(full):
                    starts = first[:-1][full]
                    for k in range(BANDS * ROWS):
                        minima[full, k] = np.minimum.reduceat(hashes * factors[k] + shifts[k], starts)
                    set_key[full, 0] = np.add.reduceat(hashes, starts)
                    set_key[full, 1] = np.add.reduceat(A.mixed(hashes), starts)
                bands = np.zeros((len(ids), BANDS), np.uint64)
                for k in range(ROWS):
                    bands = A.mixed(bands * np.uint64(A.BASE) + minima[:, k::ROWS])
                signature = (minima >> np.uint64(48)).astype(np.uint16)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids, pa.int64()), "n_shingles": pa.array(counts, pa.int64()),
                    "set_a": pa.array(set_key[:, 0].view(np.int64)), "set_b": pa.array(set_key[:, 1].view(np.int64)),
                    "bands": pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()),
                    "signature": pa.array([x.tobytes() for x in signature], pa.binary())})

    return sign


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, offsets, data in A.texts_of(batch):
                hashes, first = _shingles(offsets, data, size)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids, pa.int64()),
                    "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())})

    return sets


def _agree(least: float):
    """Pairs whose signatures agree in a share `least` of the minima."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, BANDS * ROWS) for k in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((x == y).mean(axis=1) >= least))

    return agree


def _similar(percent: int):
    """Pairs whose full sets have 100 * intersection >= percent * union."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return similar


def _beside(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """(u, v) with the value of each."""
    one = values.select(F.col("doc_id").alias("u"), F.col(column).alias("of_u"))
    other = values.select(F.col("doc_id").alias("v"), F.col(column).alias("of_v"))
    return pairs.join(one, "u").join(other, "v").select("u", "v", "of_u", "of_v")


def _linked_parts(percent: int):
    """Of each group in a bucket, a link (u, v) from every member that asks to each other part with a similar member."""

    def compared(ids: np.ndarray, parts: np.ndarray, asks: np.ndarray, first: np.ndarray, hashes: np.ndarray) -> Iterator[tuple]:
        codes = np.unique(hashes, return_inverse=True)[1]
        sizes, starts = np.diff(first), first[:-1]
        own = np.zeros(len(codes), bool)
        for k in np.flatnonzero(asks):
            own[codes[first[k]: first[k + 1]]] = True
            both = np.add.reduceat(own[codes], starts, dtype=np.int64)
            own[codes[first[k]: first[k + 1]]] = False
            near = np.flatnonzero((100 * both >= percent * (sizes + sizes[k] - both)) & (parts != parts[k]))
            if len(near):
                near = near[np.unique(parts[near], return_index=True)[1]]
                yield np.full(len(near), ids[k]), ids[near]

    def linked(table: pa.Table) -> pa.Table:
        table = table.sort_by("meeting").combine_chunks()
        meeting, ids, parts, asks = (table[c].to_numpy() for c in ("meeting", "doc_id", "part", "asks"))
        sets = table["shingles"].to_pylist()
        edges = np.append(run_starts(meeting), len(ids))
        links = [(np.zeros(0, np.int64),) * 2]
        for a, b in zip(edges[:-1], edges[1:]):
            first = np.append(0, np.cumsum([len(x) // 8 for x in sets[a:b]]))
            links += compared(ids[a:b], parts[a:b], asks[a:b], first, np.frombuffer(b"".join(sets[a:b]), np.uint64))
        return pa.table({"u": np.concatenate([x for x, _ in links]), "v": np.concatenate([x for _, x in links])})

    return linked


def _links_between_parts(dealt: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of the same group that lie in different components.

    `dealt` has the members of each group (key, doc_id, n_shingles), `parts` the components
    so far.  A member outside its group's largest component asks all others.  Those who ask
    and the whole group are each cut into blocks of BLOCK shingles, and every block of the
    one meets every block of the other.
    """
    placed = dealt.join(parts, "doc_id", "left").select("key", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("part"))
    sizes = placed.groupBy("key", "part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    groups = sizes.groupBy("key").agg(
        F.max_by(F.struct("part", "shingles"), F.struct("n", "part")).alias("largest"), F.sum("shingles").alias("shingles"), F.count("*").alias("parts"))
    groups = groups.where("parts > 1").selectExpr(
        "key", "largest.part AS largest", f"int(ceil((shingles - largest.shingles) / {BLOCK})) AS n_asking", f"int(ceil(shingles / {BLOCK})) AS n_blocks")
    placed = placed.join(groups, "key").selectExpr(
        "key", "doc_id", "n_shingles", "part", "part <> largest AS outside", "n_asking", "n_blocks",
        "int(pmod(xxhash64(doc_id), n_asking)) AS asking", "int(pmod(xxhash64(doc_id), n_blocks)) AS block")
    meetings = F.expr(
        "array_union(transform(sequence(0, n_asking - 1), x -> struct(x AS asking, block AS block)),"
        " IF(outside, transform(sequence(0, n_blocks - 1), x -> struct(asking AS asking, x AS block)), array()))")
    placed = placed.withColumn("at", F.explode(meetings)).selectExpr(
        "doc_id", "n_shingles", "part", "outside AND at.asking = asking AS asks", "xxhash64(key, at.asking, at.block) AS meeting")
    placed = staged(placed, "parts-apart")
    buckets = 1 + (placed.agg(F.sum("n_shingles")).first()[0] or 0) // (4 * BLOCK)
    met = placed.join(sets, "doc_id").select(F.expr(f"pmod(meeting, {buckets})").alias("bucket"), "meeting", "doc_id", "part", "asks", "shingles")
    return staged(met.groupBy("bucket").applyInArrow(_linked_parts(percent), "u long, v long"), "further-links")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word-shingle sets have a Jaccard similarity of `percent` or more.

    Takes doc_id and text (other columns are ignored).  A-Z count as a-z; a text with fewer
    words than a shingle is one shingle; a null, empty or blank text has none and is linked
    with nothing.  Returns per row doc_id, n_shingles, component_id (the smallest id that
    links lead to) and kept, true for that smallest one.  Rows without an id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    signed = staged(docs.mapInArrow(_sign(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"), "signatures")
    full = signed.where("n_shingles > 0")
    same = full.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    equal = full.select("doc_id", "set_a", "set_b", "n_shingles").join(same, ["set_a", "set_b", "n_shingles"])
    equal = staged(equal.where("doc_id <> first_id").select(F.col("doc_id").alias("u"), F.col("first_id").alias("v")).distinct(), "equal-sets")

    single = full.join(equal.select(F.col("u").alias("doc_id")), "doc_id", "left_anti")
    dealt = single.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    groups = dealt.groupBy("band", "key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("other")).where("leader <> other")
    dealt = staged(dealt.join(groups.select("band", "key", "leader"), ["band", "key"]).select(F.xxhash64("band", "key").alias("key"), "leader", "doc_id", "n_shingles"), "band-groups")

    members = dealt.select("doc_id").distinct()
    sets = staged(docs.join(members, "doc_id", "left_semi").mapInArrow(_sets(shingle_words), "doc_id long, shingles binary"), "shingle-sets")
    signatures = signed.select("doc_id", "signature")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        likely = _beside(pairs.distinct(), signatures, "signature").mapInArrow(_agree(percent / 100 - SLACK), "u long, v long")
        return staged(_beside(likely, sets, "shingles").mapInArrow(_similar(percent), "u long, v long"), name)

    links = confirmed(dealt.where("leader <> doc_id").select(F.col("doc_id").alias("u"), F.col("leader").alias("v")), "leader-links")
    parts = connected_components(links)

    more = _links_between_parts(dealt, parts, sets, percent)
    as_links = parts.select(F.col("doc_id").alias("u"), F.col("component_id").alias("v"))
    joined = as_links.unionByName(more).unionByName(equal)
    out = signed.select("doc_id", "n_shingles").join(connected_components(joined), "doc_id", "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table over two-word shingles."""
    return near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=2)
