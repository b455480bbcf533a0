"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits of the order hash that cut a group into parts.
PART_BITS = 12


def with_total_before(df: DataFrame, group: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add the sum of `value` over the rows that come earlier in the same group.

    `order` is a column of evenly spread 64-bit hashes.  A group is cut into parts by the
    upper bits, totals of whole parts are added up on their own, and only a part's rows are
    sorted together, so one huge group still spreads over many tasks.  Group columns must
    not be null.
    """
    part = f"{name}_part"
    df = df.withColumn(part, F.shiftrightunsigned(order, 64 - PART_BITS))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(*group, part).agg(F.sum(value).alias("of_part"))
    parts = parts.select(*group, part, F.sum("of_part").over(before(*group).orderBy(part)).alias("before_part"))
    inside = df.withColumn(name, F.sum(value).over(before(*group, part).orderBy(order)))
    total = F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col("before_part"), F.lit(0))
    return inside.join(parts, [*group, part]).withColumn(name, total).drop(part, "before_part")
