"""Facility attribute history across snapshots.

Each snapshot's facility rows are cleaned, chosen and typed as the dimension
load does; a facility rejected in a snapshot contributes nothing for it.
Consecutive accepted snapshots with equal tracked attributes form one
version (a slowly changing dimension of type 2).  Windows are partitioned by
facility, and after acceptance a facility has at most one row per snapshot,
so a window partition never grows with the data.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carerisk.functions.cleaning import INT_MAX, INT_MIN, clean_text, parse_decimal_sql, parse_whole_sql
from carerisk.plans.analyses import OVER_EXPECTED, tier
from carerisk.plans.load import assess_hospital_snapshots, assess_readmission_snapshots, typed_dim
from carerisk.sources import files
from carerisk.sources.buckets import BUCKET, bucket_count, bucket_of, read_state, replace_buckets, with_markers

TRACKED = ("facility_name", "state", "hospital_type", "hospital_ownership", "emergency_services",
           "hospital_overall_rating")
HISTORY_COLUMNS = ("facility_id", "valid_from", "valid_to", "is_current") + TRACKED


def accepted_snapshots(hospital_info: DataFrame) -> DataFrame:
    """One typed row per facility and snapshot in which the facility was accepted."""
    assessed = assess_hospital_snapshots(hospital_info)
    accepted = assessed.filter(F.col("reject_reason").isNull())
    return typed_dim(accepted, None, keep=("snapshot_stamp",)).select("facility_id", "snapshot_stamp", *TRACKED)


def versions_from_rows(rows: DataFrame) -> DataFrame:
    """Compress (facility, snapshot, tracked values) rows into validity intervals.

    NULL equals NULL when comparing tracked values; a facility missing from a
    snapshot does not close its version.
    """
    w = Window.partitionBy("facility_id").orderBy("snapshot_stamp")
    changed = F.lag("snapshot_stamp").over(w).isNull()
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = rows.withColumn("_starts", changed).filter(F.col("_starts"))
    out = starts.select("facility_id", F.col("snapshot_stamp").alias("valid_from"),
                        F.lead("snapshot_stamp").over(w).alias("valid_to"), *TRACKED)
    return out.select("facility_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                      *TRACKED)


def dim_hospital_history(hospital_info: DataFrame) -> DataFrame:
    """Validity intervals of each facility's tracked attributes over all snapshots."""
    return versions_from_rows(accepted_snapshots(hospital_info))


def merge_history(history: DataFrame, new_hospital_info: DataFrame) -> DataFrame:
    """Merge newly pulled snapshots into an existing history table.

    Each existing version contributes its first snapshot as a row; new
    accepted snapshot rows are added, and the intervals are recomputed per
    facility.  New snapshots must be newer than a facility's existing
    versions (pulls are appended in time order); for an older snapshot,
    rebuild with :func:`dim_hospital_history` from the raw records.
    """
    starts = history.select("facility_id", F.col("valid_from").alias("snapshot_stamp"), *TRACKED)
    new_rows = accepted_snapshots(new_hospital_info)
    rows = starts.unionByName(new_rows).dropDuplicates(["facility_id", "snapshot_stamp"])
    return versions_from_rows(rows)


def snapshot_rating_changes(hospital_info: DataFrame) -> DataFrame:
    """Every change of overall star rating between a facility's consecutive accepted snapshots."""
    rows = accepted_snapshots(hospital_info)
    w = Window.partitionBy("facility_id").orderBy("snapshot_stamp")
    paired = rows.select(
        "facility_id", F.lag("snapshot_stamp").over(w).alias("from_snapshot"),
        F.col("snapshot_stamp").alias("to_snapshot"),
        F.lag("hospital_overall_rating").over(w).alias("old_rating"),
        F.col("hospital_overall_rating").alias("new_rating"))
    changed = paired.filter(F.col("from_snapshot").isNotNull()
                            & ~F.col("old_rating").eqNullSafe(F.col("new_rating")))
    direction = (F.when(F.col("old_rating").isNotNull() & F.col("new_rating").isNotNull()
                        & (F.col("new_rating") > F.col("old_rating")), F.lit("up"))
                 .when(F.col("old_rating").isNotNull() & F.col("new_rating").isNotNull()
                       & (F.col("new_rating") < F.col("old_rating")), F.lit("down"))
                 .otherwise(F.lit("unknown")))
    return changed.select("facility_id", "from_snapshot", "to_snapshot", "old_rating", "new_rating",
                          direction.alias("direction"))


def refresh_history(spark: SparkSession, hospital_info: DataFrame, history_root: str) -> DataFrame:
    """Keep a written history table equal to the history of all raw rows.

    The table lies in buckets of facilities, and a file beside it holds the row
    count and hash sum of the records that each bucket was built from.  Only buckets
    whose records differ are built anew, also for late rows of an old snapshot.
    """
    base = history_root.rstrip("/")
    buckets = bucket_count(spark, base)
    rows = hospital_info.withColumn(BUCKET, bucket_of(buckets, clean_text("facility_id")))
    digest = F.sum(F.xxhash64(*hospital_info.columns).cast("decimal(20,0)"))
    now = {str(r[0]): f"{r[1]}/{r[2]}" for r in rows.groupBy(BUCKET).agg(F.count(F.lit(1)), digest).collect()}
    built_from = json.loads(files.read_text(spark, f"{base}/_BUILT_FROM") or "{}")
    changed = sorted(int(b) for b in now.keys() | built_from.keys() if now.get(b) != built_from.get(b))
    if changed:
        history = dim_hospital_history(rows.where(F.col(BUCKET).isin(changed)).drop(BUCKET))
        history = history.withColumn(BUCKET, bucket_of(buckets, "facility_id"))
        replace_buckets(spark, with_markers(history, changed), f"{base}/history", changed)
        files.write_text(spark, f"{base}/_BUILT_FROM", json.dumps(now))
    stored = read_state(spark, f"{base}/history")
    if stored is None:
        return dim_hospital_history(hospital_info)
    return stored.where("facility_id IS NOT NULL").select(*HISTORY_COLUMNS)


def snapshot_results(readmission_records: DataFrame, dim: DataFrame) -> DataFrame:
    """Each facility's conditions, discharges and risk tier in every snapshot with an accepted readmission row."""
    accepted = assess_readmission_snapshots(readmission_records, dim).filter(F.col("reject_reason").isNull())
    ratio = F.expr(parse_decimal_sql("excess_readmission_ratio"))
    discharges = F.expr(parse_whole_sql("number_of_discharges", INT_MIN, INT_MAX, "INT"))
    counts = accepted.groupBy("facility_id", "snapshot_stamp").agg(
        F.count_if(ratio > OVER_EXPECTED).alias("conditions_over_expected"),
        F.count("measure_name").alias("conditions_reported"), F.sum(discharges).alias("total_discharges"))
    return counts.withColumn("risk_tier", tier(F.col("conditions_over_expected")))


def facility_tier_history(readmission_records: DataFrame, dim: DataFrame) -> DataFrame:
    """Risk tier of each facility in every snapshot with an accepted readmission row.

    Tiers are those of :func:`carerisk.plans.analyses.risk_tiers`, over one snapshot's rows.
    """
    return snapshot_results(readmission_records, dim).drop("total_discharges")


def facility_tier_trend(tiers: DataFrame, dim: DataFrame) -> DataFrame:
    """Each row of the tier history beside the facility's previous one, and whether the risk rose or fell."""
    by_time = Window.partitionBy("facility_id").orderBy("snapshot_stamp")
    rank = lambda c: F.array_position(F.array(*map(F.lit, ("Low", "Medium", "High"))), F.col(c))
    before = tiers.withColumn("previous_snapshot", F.lag("snapshot_stamp").over(by_time)).withColumn(
        "previous_tier", F.lag("risk_tier").over(by_time))
    change = (F.when(rank("risk_tier") > rank("previous_tier"), "rose")
              .when(rank("risk_tier") < rank("previous_tier"), "fell")
              .when(F.col("risk_tier") == F.col("previous_tier"), "same"))
    return before.join(dim.select("facility_id", "facility_name", "state"), "facility_id").select(
        "facility_id", "facility_name", "state", "snapshot_stamp", "risk_tier", "previous_snapshot", "previous_tier",
        change.alias("change"))
