"""The nine readmission-risk analyses over the star schema.

Inputs are the typed star tables: ``dim`` (dim_hospital), ``summary``
(fact_measure_summary) and ``detail`` (fact_readmission_detail).  Facility
ids are unique in ``dim``, so per-facility aggregates are computed on the
fact side *before* the join: the shuffle then carries one row per facility
instead of one per fact row.

Means and percentages are exact and rounded half away from zero; sorts spell
out their NULL order and end with a unique tie-breaker so that limits pick
the same rows on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerisk.functions.numeric import exact_mean, mean_parts, round_ratio

READMISSION_GROUP = "readmission"
OVER_EXPECTED = 1  # an excess readmission ratio strictly above this is worse than expected
HIGH_TIER_MIN = 4  # conditions over expected for the High tier
MEDIUM_TIER_MIN = 2  # ... and for the Medium tier


def tier(over: Column, high: int = HIGH_TIER_MIN, medium: int = MEDIUM_TIER_MIN) -> Column:
    """Risk tier from the number of conditions over expected."""
    return (F.when(over >= high, F.lit("High"))
            .when(over >= medium, F.lit("Medium"))
            .otherwise(F.lit("Low")))


def _group_rows(summary: DataFrame, group: str) -> DataFrame:
    return summary.filter(F.col("measure_group") == group)


def _rated(detail: DataFrame) -> DataFrame:
    return detail.filter(F.col("excess_readmission_ratio").isNotNull())


def worse_by_state(dim: DataFrame, summary: DataFrame, group: str = READMISSION_GROUP,
                   k: int = 15) -> DataFrame:
    """States with the most facilities reporting a worse-than-national measure."""
    worse = _group_rows(summary, group).filter(F.col("count_worse") > 0).select("facility_id", "count_worse")
    joined = worse.join(dim.select("facility_id", "state"), "facility_id")
    return (joined.groupBy("state")
            .agg(F.count_distinct("facility_id").alias("hospitals_with_worse_readmissions"),
                 F.sum("count_worse").cast("long").alias("total_worse_measures"))
            .orderBy(F.col("hospitals_with_worse_readmissions").desc(), F.col("state").asc_nulls_last())
            .limit(k))


def performance_by_ownership(dim: DataFrame, summary: DataFrame,
                             group: str = READMISSION_GROUP) -> DataFrame:
    """Per ownership: facilities and mean worse and better counts (2 places)."""
    rows = _group_rows(summary, group).select("facility_id", "count_worse", "count_better")
    joined = rows.join(dim.select("facility_id", "hospital_ownership"), "facility_id")
    worse_sum, worse_n = mean_parts(F.col("count_worse"), 0)
    better_sum, better_n = mean_parts(F.col("count_better"), 0)
    agg = joined.groupBy("hospital_ownership").agg(
        F.count_distinct("facility_id").alias("num_hospitals"),
        worse_sum.alias("_ws"), worse_n.alias("_wn"), better_sum.alias("_bs"), better_n.alias("_bn"))
    return (agg.select(
        "hospital_ownership", "num_hospitals",
        exact_mean(F.col("_ws"), F.col("_wn"), 0, 2).alias("avg_worse_measures"),
        exact_mean(F.col("_bs"), F.col("_bn"), 0, 2).alias("avg_better_measures"))
        .orderBy(F.col("avg_worse_measures").desc_nulls_first(), F.col("hospital_ownership").asc_nulls_last()))


def performance_by_rating(dim: DataFrame, summary: DataFrame,
                          group: str = READMISSION_GROUP) -> DataFrame:
    """Per overall star rating: facilities and mean worse count (2 places)."""
    rows = _group_rows(summary, group).select("facility_id", "count_worse")
    rated = dim.filter(F.col("hospital_overall_rating").isNotNull()).select("facility_id", "hospital_overall_rating")
    joined = rows.join(rated, "facility_id")
    total, n = mean_parts(F.col("count_worse"), 0)
    agg = joined.groupBy("hospital_overall_rating").agg(
        F.count_distinct("facility_id").alias("num_hospitals"), total.alias("_s"), n.alias("_n"))
    return (agg.select("hospital_overall_rating", "num_hospitals",
                       exact_mean(F.col("_s"), F.col("_n"), 0, 2).alias("avg_worse_readmission_measures"))
            .orderBy(F.col("hospital_overall_rating").asc()))


def watch_list_candidates(dim: DataFrame, summary: DataFrame, min_worse: int = 1,
                          group: str = READMISSION_GROUP) -> DataFrame:
    """Facilities without emergency services that report worse readmission measures."""
    worse = (_group_rows(summary, group).filter(F.col("count_worse") >= min_worse)
             .select("facility_id", "count_worse"))
    no_er = dim.filter(F.col("emergency_services") == F.lit(False)).select(
        "facility_id", "facility_name", "state", "hospital_type", "hospital_overall_rating")
    return worse.join(no_er, "facility_id")


def watch_list(dim: DataFrame, summary: DataFrame, min_worse: int = 1, k: int = 25) -> DataFrame:
    """The k facilities without emergency services with the most worse readmission measures.

    Lower ratings come first among equal counts; the rating orders the list
    but does not filter it.
    """
    return (watch_list_candidates(dim, summary, min_worse)
            .orderBy(F.col("count_worse").desc(), F.col("hospital_overall_rating").asc_nulls_last(),
                     F.col("facility_id").asc())
            .limit(k)
            .select("facility_name", "state", "hospital_type", "hospital_overall_rating",
                    F.col("count_worse").alias("worse_readmission_measures")))


def missing_readmission_data(dim: DataFrame, summary: DataFrame,
                             group: str = READMISSION_GROUP) -> DataFrame:
    """Count of facilities with no readmission row, or one reporting zero measures."""
    rows = _group_rows(summary, group).select(
        "facility_id", "facility_measure_count", F.lit(True).alias("_matched"))
    joined = dim.select("facility_id").join(rows, "facility_id", "left")
    missing = joined.filter(F.col("_matched").isNull() | (F.col("facility_measure_count") == 0))
    return missing.agg(F.count_distinct("facility_id").alias("hospitals_with_no_readmission_data"))


def rated_facility_stats(detail: DataFrame) -> DataFrame:
    """Per facility over rated rows: row count, exact ratio sum parts, discharges."""
    total, n = mean_parts(F.col("excess_readmission_ratio"), 4)
    return _rated(detail).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("conditions_reported"), total.alias("_ratio_sum"), n.alias("_ratio_n"),
        F.sum("number_of_discharges").cast("long").alias("total_discharges"))


def high_volume_facilities(dim: DataFrame, detail: DataFrame, min_discharges: int = 100) -> DataFrame:
    """Facilities in ``dim`` whose rated rows sum to more than ``min_discharges``.

    Carries ``facility_id`` and the rounded mean ratio (3 places).
    """
    stats = rated_facility_stats(detail).filter(F.col("total_discharges") > min_discharges)
    joined = stats.join(dim.select("facility_id", "facility_name", "state", "hospital_ownership"), "facility_id")
    return joined.select(
        "facility_id", "facility_name", "state", "hospital_ownership", "conditions_reported",
        exact_mean(F.col("_ratio_sum"), F.col("_ratio_n"), 4, 3).alias("avg_excess_readmission_ratio"),
        "total_discharges")


def highest_risk_facilities(dim: DataFrame, detail: DataFrame, min_discharges: int = 100,
                            k: int = 25) -> DataFrame:
    """The k high-volume facilities with the highest mean excess readmission ratio."""
    return (high_volume_facilities(dim, detail, min_discharges)
            .orderBy(F.col("avg_excess_readmission_ratio").desc(), F.col("facility_id").asc())
            .limit(k)
            .select("facility_name", "state", "hospital_ownership", "conditions_reported",
                    "avg_excess_readmission_ratio", "total_discharges"))


def risk_by_condition(detail: DataFrame, threshold: float = OVER_EXPECTED) -> DataFrame:
    """Per condition: rated rows, mean ratio (3 places) and rows over expected."""
    total, n = mean_parts(F.col("excess_readmission_ratio"), 4)
    agg = _rated(detail).groupBy("measure_name").agg(
        F.count(F.lit(1)).alias("hospitals_reporting"), total.alias("_s"), n.alias("_n"),
        F.count_if(F.col("excess_readmission_ratio") > threshold).alias("hospitals_worse_than_expected"))
    return (agg.select("measure_name", "hospitals_reporting",
                       exact_mean(F.col("_s"), F.col("_n"), 4, 3).alias("avg_ratio"),
                       "hospitals_worse_than_expected")
            .orderBy(F.col("avg_ratio").desc(), F.col("measure_name").asc()))


def state_exposure_all(detail: DataFrame, threshold: float = OVER_EXPECTED) -> DataFrame:
    """Per fact state: facilities reporting, those with a row over expected, the share (1 place).

    Distinct facilities are counted in two steps -- per (state, facility),
    then per state -- so no row is duplicated for the two distinct counts.
    """
    per_facility = _rated(detail).groupBy("state", "facility_id").agg(
        F.max(F.col("excess_readmission_ratio") > threshold).alias("_at_risk"))
    agg = per_facility.groupBy("state").agg(
        F.count(F.lit(1)).alias("hospitals_reporting"),
        F.count_if(F.col("_at_risk")).alias("hospitals_at_risk"))
    return agg.select("state", "hospitals_reporting", "hospitals_at_risk",
                      round_ratio(F.lit(100) * F.col("hospitals_at_risk"), F.col("hospitals_reporting"), 1)
                      .alias("pct_hospitals_at_risk"))


def state_risk_exposure(detail: DataFrame, threshold: float = OVER_EXPECTED, k: int = 15) -> DataFrame:
    """The k states with the highest share of facilities with a condition over expected."""
    return (state_exposure_all(detail, threshold)
            .orderBy(F.col("pct_hospitals_at_risk").desc(), F.col("state").asc_nulls_last())
            .limit(k))


def facility_condition_counts(detail: DataFrame, threshold: float = OVER_EXPECTED) -> DataFrame:
    """Per facility: rows over expected, all rows, and summed discharges."""
    return detail.groupBy("facility_id").agg(
        F.count_if(F.col("excess_readmission_ratio") > threshold).alias("conditions_over_expected"),
        F.count("measure_name").alias("conditions_reported"),
        F.sum("number_of_discharges").cast("long").alias("total_discharges"))


def risk_tiers_unordered(dim: DataFrame, detail: DataFrame, threshold: float = OVER_EXPECTED,
                         high: int = HIGH_TIER_MIN, medium: int = MEDIUM_TIER_MIN) -> DataFrame:
    """Risk tier of every facility with detail rows (no sort)."""
    counts = facility_condition_counts(detail, threshold)
    joined = counts.join(dim.select("facility_id", "facility_name", "state"), "facility_id")
    return joined.select("facility_id", "facility_name", "state", "conditions_over_expected",
                         "conditions_reported",
                         tier(F.col("conditions_over_expected"), high, medium).alias("risk_tier"))


def risk_tiers(dim: DataFrame, detail: DataFrame, threshold: float = OVER_EXPECTED,
               high: int = HIGH_TIER_MIN, medium: int = MEDIUM_TIER_MIN) -> DataFrame:
    """Risk tier per facility, most conditions over expected first."""
    return (risk_tiers_unordered(dim, detail, threshold, high, medium)
            .orderBy(F.col("conditions_over_expected").desc(), F.col("facility_id").asc()))


ANALYSES = (
    "worse_by_state", "performance_by_ownership", "performance_by_rating", "watch_list",
    "missing_readmission_data", "highest_risk_facilities", "risk_by_condition",
    "state_risk_exposure", "risk_tiers",
)


def run_analysis(name: str, dim: DataFrame, summary: DataFrame, detail: DataFrame) -> DataFrame:
    """One of the nine analyses by name, on the given star tables."""
    runs = {
        "worse_by_state": lambda: worse_by_state(dim, summary),
        "performance_by_ownership": lambda: performance_by_ownership(dim, summary),
        "performance_by_rating": lambda: performance_by_rating(dim, summary),
        "watch_list": lambda: watch_list(dim, summary),
        "missing_readmission_data": lambda: missing_readmission_data(dim, summary),
        "highest_risk_facilities": lambda: highest_risk_facilities(dim, detail),
        "risk_by_condition": lambda: risk_by_condition(detail),
        "state_risk_exposure": lambda: state_risk_exposure(detail),
        "risk_tiers": lambda: risk_tiers(dim, detail),
    }
    return runs[name]()
