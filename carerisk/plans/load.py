"""Load the star schema from the raw record tables.

Three typed tables come out of the two raw tables:

* ``dim_hospital`` -- one row per facility, from each facility's latest
  snapshot in ``hospital_info``;
* ``fact_measure_summary`` -- one row per facility and measure group, from
  the same chosen facility row;
* ``fact_readmission_detail`` -- one row per facility, condition and
  reporting period, from each facility's latest snapshot in
  ``readmission_records``.

Values are trimmed, missing-value markers become NULL, and every value is
checked against the typed column it fills.  Rows that cannot be loaded go
to a quarantine with a reason instead of failing the load; an older snapshot
never stands in for a rejected facility.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carerisk.functions.cleaning import (
    NULL_MARKERS, READMISSION_NULL_MARKERS, clean_sql, parse_decimal_sql, parse_raw_date_sql, parse_whole_sql,
    parse_yes_no_sql, q,
)
from carerisk.functions.rules import HOSPITAL_RULES, READMISSION_RULES, violations_sql
from carerisk.operators.latest import distinct_with_repeats, latest_snapshot_rows
from carerisk.sources.tables import GROUP_COUNT_FIELDS, GROUP_FIELDS, MEASURE_GROUPS


def load_time() -> _dt.datetime:
    """The wall-clock load time (UTC, no zone) stamped on a load."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


# --------------------------------------------------------------------------
# Cleaning and choosing
# --------------------------------------------------------------------------

def clean_hospital_info(raw: DataFrame) -> DataFrame:
    """Trim every string column and turn missing-value markers into NULL.

    ``snapshot_stamp`` and ``received_at`` are kept as they are.
    """
    keep = ("snapshot_stamp", "received_at")
    return raw.selectExpr(*[q(c) if c in keep else f"{clean_sql(q(c), NULL_MARKERS)} AS {q(c)}"
                            for c in raw.columns])


def clean_readmission_records(raw: DataFrame) -> DataFrame:
    """As :func:`clean_hospital_info`, with the readmission markers and
    ``measure_name`` and ``state`` upper-cased."""
    keep = ("snapshot_stamp", "received_at")
    out = []
    for c in raw.columns:
        if c in keep:
            out.append(q(c))
        elif c in ("measure_name", "state"):
            out.append(f"upper({clean_sql(q(c), READMISSION_NULL_MARKERS)}) AS {q(c)}")
        else:
            out.append(f"{clean_sql(q(c), READMISSION_NULL_MARKERS)} AS {q(c)}")
    return raw.selectExpr(*out)


def chosen_hospital_rows(hospital_info: DataFrame) -> DataFrame:
    """Each facility's distinct cleaned rows of its latest snapshot.

    ``key_rows`` is how many distinct rows the facility has there; more than
    one means the snapshot contradicts itself.  ``raw_rows`` is how many raw
    rows each one stands for.
    """
    cleaned = clean_hospital_info(hospital_info).drop("received_at")
    return latest_snapshot_rows(cleaned, "facility_id", repeats_col="raw_rows")


def chosen_readmission_rows(readmission_records: DataFrame) -> DataFrame:
    """Each facility's distinct cleaned readmission rows of its latest snapshot, with ``raw_rows``."""
    cleaned = clean_readmission_records(readmission_records).drop("received_at")
    return latest_snapshot_rows(cleaned, "facility_id", count_col=None, repeats_col="raw_rows")


def record_json(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """A row's values as one JSON text, for the quarantine."""
    return F.expr("to_json(struct(" + ", ".join(q(c) for c in df.columns if c not in exclude) + "))")


# --------------------------------------------------------------------------
# dim_hospital
# --------------------------------------------------------------------------

_REASONS_OF = "concat_ws('; ', transform(_violations, v -> concat_ws(' ', v.column_name, v.reason)))"


def _dim_reason_sql() -> str:
    return ("CASE WHEN facility_id IS NULL THEN 'missing facility_id' "
            "WHEN length(facility_id) > 10 THEN 'facility_id too_long' "
            "WHEN key_rows > 1 THEN 'conflicting rows in snapshot' "
            "WHEN facility_name IS NULL THEN 'missing facility_name' "
            f"WHEN size(_violations) > 0 THEN {_REASONS_OF} END")


def assess_chosen_hospitals(chosen: DataFrame) -> DataFrame:
    """Chosen facility rows (with ``key_rows``) with ``reject_reason``."""
    checked = chosen.withColumn("_violations", F.expr(violations_sql(HOSPITAL_RULES, q)))
    return checked.withColumn("reject_reason", F.expr(_dim_reason_sql())).drop("_violations")


def assess_hospitals(hospital_info: DataFrame) -> DataFrame:
    """Chosen facility rows with ``reject_reason`` (NULL for an accepted facility)."""
    return assess_chosen_hospitals(chosen_hospital_rows(hospital_info))


def assess_hospital_snapshots(hospital_info: DataFrame) -> DataFrame:
    """Every snapshot's distinct cleaned facility rows with ``reject_reason``.

    As :func:`assess_hospitals`, but each (facility, snapshot) is judged on
    its own instead of only the latest snapshot.
    """
    rows = clean_hospital_info(hospital_info).drop("received_at").repartition("facility_id")
    of_snapshot = Window.partitionBy("facility_id", "snapshot_stamp")
    distinct = distinct_with_repeats(rows, "raw_rows")
    return assess_chosen_hospitals(distinct.withColumn("key_rows", F.count(F.lit(1)).over(of_snapshot)))


def typed_dim(accepted: DataFrame, loaded_at: _dt.datetime | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed dimension columns from accepted, cleaned facility rows (plus ``keep`` columns)."""
    stamp = f"CAST(TIMESTAMP_NTZ '{loaded_at.isoformat(sep=' ')}' AS TIMESTAMP_NTZ)" if loaded_at \
        else "localtimestamp()"
    return accepted.selectExpr(
        *[q(k) for k in keep], "facility_id", "facility_name", "address", "citytown", "countyparish",
        "upper(state) AS state", "zip_code", "telephone_number", "hospital_type", "hospital_ownership",
        f"{parse_yes_no_sql('emergency_services')} AS emergency_services",
        f"{parse_whole_sql('hospital_overall_rating', 1, 5, 'SMALLINT')} AS hospital_overall_rating",
        "hospital_overall_rating_footnote", "meets_criteria_for_birthing_friendly_designation",
        f"{stamp} AS loaded_at",
    )


def load_dim_hospital(hospital_info: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """The typed facility dimension: one row per accepted facility."""
    assessed = assess_hospitals(hospital_info)
    return typed_dim(assessed.filter(F.col("reject_reason").isNull()), loaded_at)


def dim_quarantine(assessed: DataFrame) -> DataFrame:
    """Rejected facility rows with their reason, and how many raw rows each stands for."""
    rejected = assessed.filter(F.col("reject_reason").isNotNull())
    return rejected.select(
        F.lit("dim_hospital").alias("table_name"), "facility_id", "snapshot_stamp",
        F.col("reject_reason").alias("reason"),
        record_json(rejected, ("key_rows", "raw_rows", "reject_reason")).alias("record"), "raw_rows")


# --------------------------------------------------------------------------
# fact_measure_summary
# --------------------------------------------------------------------------

def _group_rows(accepted: DataFrame) -> DataFrame:
    """One row per accepted facility and measure group, values still text."""
    structs = ", ".join(
        "named_struct('measure_group', '" + g + "', " +
        ", ".join(f"'{f}', {q(g + '_' + f)}" for f in GROUP_FIELDS) + ")"
        for g in MEASURE_GROUPS)
    return accepted.selectExpr("facility_id", "snapshot_stamp", f"inline(array({structs}))")


def assess_measure_groups(assessed_hospitals: DataFrame) -> DataFrame:
    """Reported measure-group rows of accepted facilities with ``reject_reason``.

    A group is not reported when its counts and footnote are all NULL.  A
    count that is not a whole number from 0 to 32767 rejects the row.
    """
    accepted = assessed_hospitals.filter(F.col("reject_reason").isNull())
    rows = _group_rows(accepted)
    reported = " OR ".join(f"{f} IS NOT NULL" for f in
                           ("facility_measure_count", "count_better", "count_no_different", "count_worse",
                            "group_footnote"))
    bad = ", ".join(f"CASE WHEN {f} IS NOT NULL AND {parse_whole_sql(f, 0, 32767, 'SMALLINT')} IS NULL "
                    f"THEN '{f} not a count' END" for f in GROUP_COUNT_FIELDS)
    reason = f"nullif(concat_ws('; ', {bad}), '')"
    return rows.filter(F.expr(reported)).withColumn("reject_reason", F.expr(reason))


def typed_summary(accepted_groups: DataFrame) -> DataFrame:
    return accepted_groups.selectExpr(
        "facility_id", "measure_group",
        *[f"{parse_whole_sql(f, 0, 32767, 'SMALLINT')} AS {f}" for f in GROUP_COUNT_FIELDS],
        "group_footnote",
    )


def load_measure_summary(hospital_info: DataFrame) -> DataFrame:
    """The typed measure-group summary of every accepted facility."""
    groups = assess_measure_groups(assess_hospitals(hospital_info))
    return typed_summary(groups.filter(F.col("reject_reason").isNull()))


def summary_quarantine(assessed_groups: DataFrame) -> DataFrame:
    rejected = assessed_groups.filter(F.col("reject_reason").isNotNull())
    return rejected.select(
        F.lit("fact_measure_summary").alias("table_name"), "facility_id", "snapshot_stamp",
        F.col("reject_reason").alias("reason"),
        record_json(rejected, ("reject_reason",)).alias("record"), F.lit(1).cast("long").alias("raw_rows"))


# --------------------------------------------------------------------------
# fact_readmission_detail
# --------------------------------------------------------------------------

def assess_readmissions(readmission_records: DataFrame, dim: DataFrame) -> DataFrame:
    """Chosen readmission rows with ``reject_reason`` (NULL when loadable).

    Rejected: NULL measure or start date, values that do not fit their typed
    column, facilities missing from ``dim``, and every row of a key
    (facility, measure, start date) that has two differing rows.
    """
    return assess_chosen_readmissions(chosen_readmission_rows(readmission_records), dim)


def assess_readmission_snapshots(readmission_records: DataFrame, dim: DataFrame) -> DataFrame:
    """As :func:`assess_readmissions`, for every snapshot of a facility; keys conflict within a snapshot."""
    rows = clean_readmission_records(readmission_records).drop("received_at").repartition("facility_id")
    rows = distinct_with_repeats(rows, "raw_rows")
    return assess_chosen_readmissions(rows, dim, ("snapshot_stamp",))


def assess_chosen_readmissions(chosen: DataFrame, dim: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Chosen readmission rows with ``reject_reason``, checked against ``dim``; keys are unique ``within`` more columns."""
    key = ["facility_id", "measure_name", "start_date", *within]
    chosen = chosen.withColumn("rows_per_key", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    known = dim.select("facility_id").distinct().withColumn("in_dim", F.lit(True))
    chosen = chosen.join(known, "facility_id", "left")
    checked = chosen.withColumn("_violations", F.expr(violations_sql(READMISSION_RULES, q)))
    reason = ("CASE WHEN measure_name IS NULL THEN 'missing measure_name' "
              "WHEN start_date IS NULL THEN 'missing start_date' "
              f"WHEN size(_violations) > 0 THEN {_REASONS_OF} "
              "WHEN in_dim IS NULL THEN 'facility not in dim_hospital' "
              "WHEN rows_per_key > 1 THEN 'conflicting rows for key' END")
    return checked.withColumn("reject_reason", F.expr(reason)).drop("in_dim", "_violations")


def typed_detail(accepted: DataFrame) -> DataFrame:
    return accepted.selectExpr(
        "facility_id", "measure_name", "state",
        *[f"{parse_decimal_sql(c)} AS {c}" for c in
          ("excess_readmission_ratio", "predicted_readmission_rate", "expected_readmission_rate")],
        *[f"{parse_whole_sql(c, -2147483648, 2147483647, 'INT')} AS {c}" for c in
          ("number_of_discharges", "number_of_readmissions")],
        f"{parse_raw_date_sql('start_date')} AS start_date",
        f"{parse_raw_date_sql('end_date')} AS end_date",
        "footnote",
    )


def load_readmission_detail(readmission_records: DataFrame, dim: DataFrame) -> DataFrame:
    """The typed condition-level readmission fact, checked against ``dim``."""
    assessed = assess_readmissions(readmission_records, dim)
    return typed_detail(assessed.filter(F.col("reject_reason").isNull()))


def detail_quarantine(assessed: DataFrame) -> DataFrame:
    rejected = assessed.filter(F.col("reject_reason").isNotNull())
    return rejected.select(
        F.lit("fact_readmission_detail").alias("table_name"), "facility_id", "snapshot_stamp",
        F.col("reject_reason").alias("reason"),
        record_json(rejected, ("rows_per_key", "raw_rows", "reject_reason")).alias("record"), "raw_rows")


# --------------------------------------------------------------------------
# All three together
# --------------------------------------------------------------------------

@dataclass
class StarTables:
    """The three star tables and the quarantine of one load (lazy DataFrames)."""

    dim_hospital: DataFrame
    fact_measure_summary: DataFrame
    fact_readmission_detail: DataFrame
    quarantine: DataFrame


def build_star(hospital_info: DataFrame, readmission_records: DataFrame,
               loaded_at: _dt.datetime | None = None) -> StarTables:
    """Plans for the three typed tables and their shared quarantine."""
    loaded_at = loaded_at or load_time()
    hospitals = assess_hospitals(hospital_info)
    dim = typed_dim(hospitals.filter(F.col("reject_reason").isNull()), loaded_at)
    groups = assess_measure_groups(hospitals)
    summary = typed_summary(groups.filter(F.col("reject_reason").isNull()))
    readm = assess_readmissions(readmission_records, dim)
    detail = typed_detail(readm.filter(F.col("reject_reason").isNull()))
    quarantine = dim_quarantine(hospitals).unionByName(summary_quarantine(groups)).unionByName(
        detail_quarantine(readm))
    return StarTables(dim, summary, detail, quarantine)


def star_from_raw(hospital_info: DataFrame, readmission_records: DataFrame,
                  loaded_at: _dt.datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(dim_hospital, fact_measure_summary, fact_readmission_detail)`` plans."""
    loaded_at = loaded_at or load_time()
    hospitals = assess_hospitals(hospital_info)
    dim = typed_dim(hospitals.filter(F.col("reject_reason").isNull()), loaded_at)
    groups = assess_measure_groups(hospitals)
    summary = typed_summary(groups.filter(F.col("reject_reason").isNull()))
    readm = assess_readmissions(readmission_records, dim)
    detail = typed_detail(readm.filter(F.col("reject_reason").isNull()))
    return dim, summary, detail

