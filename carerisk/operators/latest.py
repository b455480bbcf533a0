"""Pick each key's rows of its latest snapshot.

Raw pulls are full snapshots, so a facility's current state is the set of its
rows from the newest run that lists it.  Rows are dealt out by the key once; finding the
latest stamp, removing repeats and counting the key's rows then need no further
shuffle, and neither do later joins and aggregates on the key.  A key's rows are bounded by the
snapshots that list it and the records of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_with_repeats(rows: DataFrame, repeats_col: str | None) -> DataFrame:
    """Distinct rows, with how often each occurs when ``repeats_col`` names a column for it."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(repeats_col)) if repeats_col else rows.distinct()


def latest_snapshot_rows(rows: DataFrame, key: str | list[str], stamp: str = "snapshot_stamp",
                         count_col: str | None = "key_rows", repeats_col: str | None = None) -> DataFrame:
    """Distinct rows of each key's latest ``stamp``, with the key's distinct-row count.

    ``rows`` must already exclude columns that should not make rows distinct
    (such as the arrival time).  A NULL key is treated as one key.
    Pass ``count_col=None`` when the per-key count is not needed, and ``repeats_col``
    for how often each row occurs.
    """
    of_key = Window.partitionBy(key)
    latest = rows.withColumn("_latest", F.max(stamp).over(of_key)).where(F.col(stamp) == F.col("_latest")).drop("_latest")
    current = distinct_with_repeats(latest, repeats_col)
    return current.withColumn(count_col, F.count(F.lit(1)).over(of_key)) if count_col else current
