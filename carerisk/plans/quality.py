"""Data-quality reports on the raw record tables.

They describe what the loads will meet: repeated and conflicting rows,
column profiles, late arrivals, snapshot coverage, and the values, required
fields, keys and references that the star load rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerisk.functions.cleaning import (
    NULL_MARKERS, READMISSION_NULL_MARKERS, clean_sql, clean_text, q, stamp_to_timestamp, strip,
)
from carerisk.functions.rules import HOSPITAL_RULES, READMISSION_RULES, SUMMARY_RULES, violations_sql
from carerisk.operators.latest import latest_snapshot_rows
from carerisk.plans.load import clean_hospital_info, clean_readmission_records

INFO, READM = "hospital_info", "readmission_records"
LATE_AFTER_SECONDS = 24 * 3600  # a row landing more than a day after its run is late
VERY_LATE_AFTER_SECONDS = 120 * 24 * 3600  # ... and more than 120 days very late


def _raw_key(table: str) -> list[Column]:
    """The duplicate key of a raw table, on trimmed values."""
    if table == INFO:
        return [strip("facility_id").alias("_k1")]
    return [strip("facility_id").alias("_k1"), F.upper(strip("measure_name")).alias("_k2"),
            strip("start_date").alias("_k3")]


def _duplicates(raw: DataFrame, table: str) -> DataFrame:
    totals = raw.groupBy("snapshot_stamp").agg(F.count(F.lit(1)).alias("rows"))
    keyed = raw.drop("received_at").distinct().select("snapshot_stamp", *_raw_key(table))
    key_cols = [c for c in keyed.columns if c != "snapshot_stamp"]
    per_key = keyed.groupBy("snapshot_stamp", *key_cols).agg(F.count(F.lit(1)).alias("_n"))
    per_snapshot = per_key.groupBy("snapshot_stamp").agg(
        F.sum("_n").alias("distinct_rows"), F.count_if(F.col("_n") > 1).alias("conflicting_keys"))
    out = totals.join(per_snapshot, "snapshot_stamp")
    return out.select(F.lit(table).alias("table_name"), "snapshot_stamp", "rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "conflicting_keys")


def raw_duplicate_report(hospital_info: DataFrame, readmission_records: DataFrame) -> DataFrame:
    """Per raw table and snapshot: rows, distinct rows, repeats and conflicting keys."""
    return _duplicates(hospital_info, INFO).unionByName(_duplicates(readmission_records, READM))


def _profile(raw: DataFrame, table: str) -> DataFrame:
    string_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    total = raw.agg(F.count(F.lit(1))).scalar()
    long = raw.select(*string_cols).unpivot([], string_cols, "column_name", "value")
    markers = [m.upper() for m in READMISSION_NULL_MARKERS]
    trimmed = strip(F.col("value"))
    agg = long.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("value").isNotNull() & F.upper(trimmed).isin(*markers)).alias("marker_values"),
        F.count_if(F.col("value").isNotNull() & (F.col("value") != trimmed)).alias("padded_values"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"))
    return agg.select(F.lit(table).alias("table_name"), "column_name", total.alias("rows"), "null_values",
                      "marker_values", "padded_values", "distinct_values", "max_length")


def raw_column_profile(hospital_info: DataFrame, readmission_records: DataFrame) -> DataFrame:
    """Nulls, null markers, padding, distinct values and longest value of every raw string column."""
    return _profile(hospital_info, INFO).unionByName(_profile(readmission_records, READM))


def _lateness(raw: DataFrame, table: str) -> DataFrame:
    snap = stamp_to_timestamp("snapshot_stamp")
    delay_us = F.unix_micros("received_at") - F.unix_micros(snap)
    agg = raw.groupBy("snapshot_stamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > LATE_AFTER_SECONDS * 1_000_000).alias("late_rows"),
        F.count_if(delay_us > VERY_LATE_AFTER_SECONDS * 1_000_000).alias("very_late_rows"),
        F.max(delay_us).alias("_max_us"),
        F.count_if(delay_us < 0).alias("early_rows"))
    max_s = F.floor(F.col("_max_us") / F.lit(1_000_000)).cast("long")
    return agg.select(F.lit(table).alias("table_name"), "snapshot_stamp", "rows", "late_rows",
                      "very_late_rows", max_s.alias("max_delay_seconds"), "early_rows")


def late_arrival_report(hospital_info: DataFrame, readmission_records: DataFrame) -> DataFrame:
    """How late raw rows land after their snapshot run, per table and snapshot."""
    return _lateness(hospital_info, INFO).unionByName(_lateness(readmission_records, READM))


def _presence(hospital_info: DataFrame, readmission_records: DataFrame) -> DataFrame:
    """Distinct (trimmed id, snapshot) pairs with the table each comes from."""
    info = hospital_info.select(strip("facility_id").alias("facility_id"), "snapshot_stamp",
                                F.lit(True).alias("in_info"), F.lit(False).alias("in_readm"))
    readm = readmission_records.select(strip("facility_id").alias("facility_id"), "snapshot_stamp",
                                       F.lit(False).alias("in_info"), F.lit(True).alias("in_readm"))
    return info.unionByName(readm).groupBy("facility_id", "snapshot_stamp").agg(
        F.max("in_info").alias("in_info"), F.max("in_readm").alias("in_readm"))


def snapshot_coverage(hospital_info: DataFrame, readmission_records: DataFrame) -> DataFrame:
    """Per snapshot: facilities in each raw table, in both and in only one."""
    pairs = _presence(hospital_info, readmission_records)
    return pairs.groupBy("snapshot_stamp").agg(
        F.count_if("in_info").alias("info_facilities"),
        F.count_if("in_readm").alias("readmission_facilities"),
        F.count_if(F.col("in_info") & F.col("in_readm")).alias("both_facilities"),
        F.count_if(F.col("in_info") & ~F.col("in_readm")).alias("info_only"),
        F.count_if(~F.col("in_info") & F.col("in_readm")).alias("readmission_only"))


def facility_presence_spans(hospital_info: DataFrame, readmission_records: DataFrame) -> DataFrame:
    """Per facility id: first and last snapshot listing it, and snapshots per raw table."""
    pairs = _presence(hospital_info, readmission_records)
    return pairs.groupBy("facility_id").agg(
        F.min("snapshot_stamp").alias("first_snapshot"), F.max("snapshot_stamp").alias("last_snapshot"),
        F.count_if("in_info").alias("info_snapshots"),
        F.count_if("in_readm").alias("readmission_snapshots"))


# --------------------------------------------------------------------------
# What the load rejects
# --------------------------------------------------------------------------

def _chosen_raw(raw: DataFrame, cleaned_key: Column) -> DataFrame:
    """Distinct raw rows (arrival time ignored) of each cleaned key's latest snapshot."""
    return latest_snapshot_rows(raw.drop("received_at").withColumn("_key", cleaned_key), "_key", count_col=None)


def _clean_column(df: DataFrame, name: str, markers: tuple[str, ...]) -> Column:
    value = clean_text(df[name], markers)
    if markers == READMISSION_NULL_MARKERS and name in ("measure_name", "state"):
        value = F.upper(value)
    return value


def _clean_value_sql(name: str, markers: tuple[str, ...]) -> str:
    value = clean_sql(q(name), markers)
    if markers == READMISSION_NULL_MARKERS and name in ("measure_name", "state"):
        value = f"upper({value})"
    return value


def type_length_violations(hospital_info: DataFrame, readmission_records: DataFrame) -> DataFrame:
    """Every chosen raw value that is too long, unparsable or out of range for its typed column.

    Values are checked after cleaning; the reported value is the raw string.
    """
    parts = []
    for table, raw, rules, markers in (
            (INFO, hospital_info, HOSPITAL_RULES + SUMMARY_RULES, NULL_MARKERS),
            (READM, readmission_records, READMISSION_RULES, READMISSION_NULL_MARKERS)):
        chosen = _chosen_raw(raw, _clean_column(raw, "facility_id", markers))
        checked = chosen.select(
            "_key", "snapshot_stamp",
            F.explode(F.expr(violations_sql(rules, lambda name, m=markers: _clean_value_sql(name, m)))).alias("v"),
            *[F.col(r.name).alias(f"_raw_{r.name}") for r in rules])
        raw_value = F.coalesce(*[F.when(F.col("v.column_name") == r.name, F.col(f"_raw_{r.name}"))
                                 for r in rules])
        parts.append(checked.select(
            F.lit(table).alias("table_name"), F.col("_key").alias("facility_id"), "snapshot_stamp",
            F.col("v.column_name").alias("column_name"), raw_value.alias("value"),
            F.col("v.reason").alias("reason")))
    return parts[0].unionByName(parts[1])


def _chosen_clean(hospital_info: DataFrame | None = None,
                  readmission_records: DataFrame | None = None) -> DataFrame:
    if hospital_info is not None:
        return latest_snapshot_rows(clean_hospital_info(hospital_info).drop("received_at"), "facility_id")
    return latest_snapshot_rows(clean_readmission_records(readmission_records).drop("received_at"), "facility_id",
                                count_col=None)


def null_key_violations(hospital_info: DataFrame, readmission_records: DataFrame) -> DataFrame:
    """Chosen rows lacking a value the star schema requires, one row per missing column."""
    parts = []
    for table, chosen, required in (
            (INFO, _chosen_clean(hospital_info=hospital_info), ("facility_id", "facility_name")),
            (READM, _chosen_clean(readmission_records=readmission_records),
             ("facility_id", "measure_name", "start_date"))):
        missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                           lambda c: c.isNotNull())
        parts.append(chosen.select(F.lit(table).alias("table_name"), "facility_id", "snapshot_stamp",
                                   F.explode(missing).alias("column_name")))
    return parts[0].unionByName(parts[1])


def duplicate_key_violations(hospital_info: DataFrame, readmission_records: DataFrame) -> DataFrame:
    """Star keys that the chosen raw rows would fill with two or more different rows."""
    info = (_chosen_clean(hospital_info=hospital_info)
            .groupBy("facility_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(INFO).alias("table_name"), "facility_id",
                    F.lit(None).cast("string").alias("measure_name"),
                    F.lit(None).cast("string").alias("start_date"), "distinct_rows"))
    readm = (_chosen_clean(readmission_records=readmission_records)
             .groupBy("facility_id", "measure_name", "start_date").agg(F.count(F.lit(1)).alias("distinct_rows"))
             .select(F.lit(READM).alias("table_name"), "facility_id", "measure_name", "start_date",
                     "distinct_rows"))
    return info.unionByName(readm).filter(F.col("distinct_rows") >= 2)


def orphan_detail_rows(readmission_records: DataFrame, hospital_info: DataFrame, dim: DataFrame) -> DataFrame:
    """Readmission facilities missing from the dimension, and whether the facility records list them."""
    chosen = _chosen_clean(readmission_records=readmission_records)
    per_key = chosen.groupBy("facility_id").agg(
        F.max("snapshot_stamp").alias("snapshot_stamp"), F.count(F.lit(1)).alias("rows"))
    known = dim.select("facility_id").distinct()
    orphans = per_key.join(known, "facility_id", "left_anti")
    listed = (hospital_info.select(strip("facility_id").alias("facility_id")).distinct()
              .withColumn("in_hospital_info", F.lit(True)))
    return (orphans.join(listed, "facility_id", "left")
            .select("facility_id", "snapshot_stamp", "rows",
                    F.coalesce("in_hospital_info", F.lit(False)).alias("in_hospital_info")))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rows rejected by the star load per table and reason."""
    return quarantine.groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("facility_id").alias("facilities"))
