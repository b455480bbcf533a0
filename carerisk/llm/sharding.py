"""Cut a corpus into shards of nearly equal bytes without parting equal texts.

Equal texts form a group, groups lie in the order of their hashes, and neighbours in that
order are gathered into many small bins.  A binary search finds the smallest capacity at
which a greedy walk over the bins fits the shards; the cuts are then set within it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.llm.running import with_total_before
from carerisk.llm.staging import staged
from carerisk.sources.tables import read_table

#: Bins for each shard; their sizes are all that the planning sees.
BINS_PER_SHARD = 2048

#: Bytes that a row takes besides its text.
ROW_BYTES = 8


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut a list into so many contiguous parts that the largest is as small as possible.

    Part k holds sizes[cuts[k - 1]:cuts[k]]; among equally good cuts those nearest to equal
    parts are taken.
    """
    ends = [0, *accumulate(sizes)]
    n, total = len(sizes), ends[-1]

    def reach(start: int, capacity: int) -> int:
        return bisect_right(ends, ends[start] + capacity) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == n

    low, high = max([0, *sizes]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    first = [n]  # the earliest places from which the remaining shards still hold the rest
    for _ in range(shards - 1):
        first.append(bisect_left(ends, ends[first[-1]] - low))
    cuts, at = [], 0
    for k in range(1, shards):
        even = bisect_left(ends, total * k / shards)
        if even and total * k / shards - ends[even - 1] < ends[even] - total * k / shards:
            even -= 1
        at = max(first[shards - k], min(even, reach(at, low)), at)
        cuts.append(at)
    return cuts


def plan_shards(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """(bins with a shard of their own, first bin of each further shard but the first).

    A bin larger than an equal share of what is left can't be evened out; it gets its own
    shard, and the others share the rest.
    """
    alone: dict[int, int] = {}
    left = sum(sizes.values())
    for k in sorted(sizes, key=lambda x: (-sizes[x], x)):
        if shards - len(alone) < 2 or sizes[k] * (shards - len(alone)) <= left:
            break
        alone[k] = shards - 1 - len(alone)
        left -= sizes[k]
    order = sorted(k for k in sizes if k not in alone)
    cuts = minimax_cuts([sizes[k] for k in order], shards - len(alone))
    return alone, [order[c] if c < len(order) else (order[-1] + 1 if order else 0) for c in cuts]


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Give every row a shard and a place in it.

    Takes doc_id and text (other columns are ignored).  A row's size is its text's UTF-8
    bytes plus ROW_BYTES; a null text has none and counts as equal to an empty one.  Returns
    per row doc_id, size, text_crc32, the law that the shards keep (`bytes`), shard (from 0),
    slot (from 0 without gaps in each shard) and grown_shard (null, as this law moves rows
    when shards are added).  Equal texts share a shard, whatever their number.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bits = (shards * BINS_PER_SHARD - 1).bit_length()
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.shiftrightunsigned(F.xxhash64(text), 64 - bits).alias("bin"))
    rows = staged(rows, "row-sizes")
    sizes = {r.bin: r.size for r in rows.groupBy("bin").agg(F.sum("size").alias("size")).collect()}
    alone, cuts = plan_shards(sizes, shards)
    shard = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("bin"))) if cuts else F.lit(0)
    for k, own in alone.items():
        shard = F.when(F.col("bin") == k, own).otherwise(shard)
    placed = rows.withColumn("shard", shard.cast("int")).withColumn("one", F.lit(1)).withColumn("order", F.xxhash64("doc_id"))
    placed = with_total_before(placed, ["shard"], "order", "one", "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """24 shards of nearly equal bytes for the `documents` table."""
    return shard_documents(read_table(spark, root, "documents"))
