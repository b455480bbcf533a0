"""Further reports over the star schema.

Same inputs as :mod:`carerisk.plans.analyses`: ``dim`` (dim_hospital),
``summary`` (fact_measure_summary) and ``detail`` (fact_readmission_detail).
Per-facility figures are aggregated on the fact side first and joined to the
dimension afterwards; group-wide figures use aggregates with map-side
partial aggregation, so a hot state or condition never lands whole in one
task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carerisk.functions.numeric import (
    exact_mean, exact_mean_decimal, mean_parts, percent, round_ratio, unscaled,
)
from carerisk.plans.analyses import (
    OVER_EXPECTED, READMISSION_GROUP, facility_condition_counts, high_volume_facilities,
    risk_tiers_unordered, tier, watch_list_candidates,
)

# Condition measures and the column suffix each gets in the state matrix.
CONDITION_COLUMNS = (
    ("READM-30-AMI-HRRP", "ami"),
    ("READM-30-HF-HRRP", "hf"),
    ("READM-30-PN-HRRP", "pn"),
    ("READM-30-COPD-HRRP", "copd"),
    ("READM-30-HIP-KNEE-HRRP", "hip_knee"),
    ("READM-30-CABG-HRRP", "cabg"),
)

HISTOGRAM_WIDTH_UNITS = 500  # bucket width 0.05 in units of 0.0001


def _rated(detail: DataFrame) -> DataFrame:
    return detail.filter(F.col("excess_readmission_ratio").isNotNull())


def _readmission_rows(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("measure_group") == READMISSION_GROUP)


def duplicate_facility_names(dim: DataFrame) -> DataFrame:
    """Facility names, compared ignoring case, that more than one facility carries."""
    keyed = dim.withColumn("name_key", F.lower("facility_name"))
    return (keyed.filter(F.col("name_key").isNotNull()).groupBy("name_key")
            .agg(F.count_distinct("facility_id").alias("facilities"),
                 F.count_distinct("facility_name").alias("spellings"),
                 F.count_distinct("state").alias("states"))
            .filter(F.col("facilities") >= 2))


def state_mismatch_report(dim: DataFrame, detail: DataFrame) -> DataFrame:
    """Facilities whose readmission rows carry another state than the dimension."""
    per_state = (detail.filter(F.col("state").isNotNull())
                 .groupBy("facility_id", F.col("state").alias("detail_state"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    dims = dim.filter(F.col("state").isNotNull()).select("facility_id", F.col("state").alias("dim_state"))
    return (per_state.join(dims, "facility_id")
            .filter(F.col("dim_state") != F.col("detail_state"))
            .select("facility_id", "dim_state", "detail_state", "rows"))


def measure_group_coverage(dim: DataFrame, summary: DataFrame) -> DataFrame:
    """Per measure group: facilities with a row, reporting, compared, and the share reporting."""
    facilities = dim.agg(F.count(F.lit(1))).scalar()
    agg = summary.groupBy("measure_group").agg(
        F.count(F.lit(1)).alias("facilities_with_row"),
        F.count_if(F.col("facility_measure_count") > 0).alias("facilities_reporting"),
        F.count("count_worse").alias("facilities_compared"),
        F.sum("count_worse").cast("long").alias("total_worse"))
    return agg.withColumn("pct_reporting", percent(F.col("facilities_reporting"), facilities))


def summary_detail_agreement(dim: DataFrame, summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Facilities by whether the group summary shows worse measures and by risk tier."""
    compared = (_readmission_rows(summary).filter(F.col("count_worse").isNotNull())
                .select("facility_id", (F.col("count_worse") > 0).alias("has_worse")))
    tiers = risk_tiers_unordered(dim, detail).select("facility_id", "risk_tier")
    return (tiers.join(compared, "facility_id")
            .groupBy("has_worse", "risk_tier").agg(F.count(F.lit(1)).alias("facilities")))


def condition_ratio_histogram(detail: DataFrame) -> DataFrame:
    """Rated rows per condition in ratio buckets of width 0.05."""
    units = unscaled(F.col("excess_readmission_ratio"), 4)
    low = F.floor(units / F.lit(HISTOGRAM_WIDTH_UNITS)) * F.lit(HISTOGRAM_WIDTH_UNITS)
    bucket = (low.cast("decimal(20,0)") / F.lit(10000)).cast("decimal(6,4)")
    return (_rated(detail).groupBy("measure_name", bucket.alias("bucket_low"))
            .agg(F.count(F.lit(1)).alias("rows")))


def watch_list_risk_tiers(dim: DataFrame, summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Every watch-list facility, without the limit, with its condition-level tier."""
    candidates = watch_list_candidates(dim, summary)
    tiers = facility_condition_counts(detail).select(
        "facility_id", "conditions_over_expected", tier(F.col("conditions_over_expected")).alias("risk_tier"))
    return (candidates.join(tiers, "facility_id", "left")
            .select("facility_id", "facility_name",
                    F.col("count_worse").alias("worse_readmission_measures"),
                    "hospital_overall_rating", "risk_tier", "conditions_over_expected"))


def readmission_volume_by_condition(detail: DataFrame) -> DataFrame:
    """Per condition: discharges, readmissions, observed rate (2 places) and suppressed rows."""
    both = F.col("number_of_discharges").isNotNull() & F.col("number_of_readmissions").isNotNull()
    agg = detail.groupBy("measure_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("number_of_discharges").cast("long").alias("discharges"),
        F.sum("number_of_readmissions").cast("long").alias("readmissions"),
        F.sum(F.when(both, F.col("number_of_readmissions"))).cast("long").alias("_r"),
        F.sum(F.when(both, F.col("number_of_discharges"))).cast("long").alias("_d"),
        F.count_if(F.col("number_of_readmissions").isNull()).alias("suppressed_rows"))
    return agg.select("measure_name", "rows", "discharges", "readmissions",
                      round_ratio(F.lit(100) * F.col("_r"), F.col("_d"), 2).alias("observed_rate"),
                      "suppressed_rows")


def national_kpis(dim: DataFrame, detail: DataFrame) -> DataFrame:
    """One row: facilities, tiered facilities by tier, high-risk share, rated rows over expected.

    One pass: per-facility counts from the fact, joined to the dimension,
    then a single global aggregate.
    """
    per_facility = detail.groupBy("facility_id").agg(
        F.count_if(F.col("excess_readmission_ratio") > OVER_EXPECTED).alias("_over"),
        F.count("excess_readmission_ratio").alias("_rated"))
    rows = dim.select("facility_id").join(per_facility, "facility_id", "left")
    tier_of = tier(F.col("_over"))
    has_rows = F.col("_rated").isNotNull()
    agg = rows.agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count_if(has_rows).alias("tiered"),
        F.count_if(has_rows & (tier_of == "High")).alias("high"),
        F.count_if(has_rows & (tier_of == "Medium")).alias("medium"),
        F.count_if(has_rows & (tier_of == "Low")).alias("low"),
        F.coalesce(F.sum("_rated"), F.lit(0)).cast("long").alias("rated_rows"),
        F.coalesce(F.sum("_over"), F.lit(0)).cast("long").alias("over_expected_rows"))
    return agg.select("facilities", "tiered", "high", "medium", "low",
                      percent(F.col("high"), F.col("tiered")).alias("pct_high"), "rated_rows", "over_expected_rows")


def _facility_flags(dim: DataFrame, summary: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per dim facility with its readmission summary, condition counts and tier.

    Condition counts, discharges and the exact-mean parts of the ratio come
    from one aggregation of the fact; the tier is NULL for a facility without
    fact rows.
    """
    worse = (_readmission_rows(summary).select(
        "facility_id", F.col("count_worse").alias("readmission_count_worse")))
    ratio_sum, ratio_n = mean_parts(F.col("excess_readmission_ratio"), 4)
    counts = detail.groupBy("facility_id").agg(
        F.count_if(F.col("excess_readmission_ratio") > OVER_EXPECTED).alias("conditions_over_expected"),
        F.count("measure_name").alias("conditions_reported"),
        F.sum("number_of_discharges").cast("long").alias("total_discharges"),
        ratio_sum.alias("_rs"), ratio_n.alias("_rn"))
    return (dim.select("facility_id", "facility_name", "state", "hospital_overall_rating")
            .join(worse, "facility_id", "left")
            .join(counts, "facility_id", "left")
            .withColumn("risk_tier", F.when(F.col("conditions_reported").isNotNull(),
                                            tier(F.col("conditions_over_expected")))))


def state_scorecard(dim: DataFrame, summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Per dimension state: facilities, worse summaries, tiers and mean rating."""
    flags = _facility_flags(dim, summary, detail).filter(F.col("state").isNotNull())
    agg = flags.groupBy("state").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count_if(F.col("readmission_count_worse") > 0).alias("worse_readmission_facilities"),
        F.count("risk_tier").alias("tiered"),
        F.count_if(F.col("risk_tier") == "High").alias("high_risk"),
        F.avg("hospital_overall_rating").alias("avg_rating"))
    return agg.select("state", "facilities", "worse_readmission_facilities", "tiered", "high_risk",
                      percent(F.col("high_risk"), F.col("tiered")).alias("pct_high_risk"), "avg_rating")


def facility_profile(dim: DataFrame, summary: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per facility: attributes, readmission summary and condition-level results."""
    flags = _facility_flags(dim, summary, detail)
    return flags.select(
        "facility_id", "facility_name", "state", "hospital_overall_rating", "readmission_count_worse",
        F.coalesce("conditions_reported", F.lit(0).cast("long")).alias("conditions_reported"),
        F.coalesce("conditions_over_expected", F.lit(0).cast("long")).alias("conditions_over_expected"),
        "risk_tier",
        exact_mean_decimal(F.col("_rs"), F.col("_rn"), 4, 4, 10).alias("mean_ratio"),
        "total_discharges")


def condition_by_state_matrix(detail: DataFrame) -> DataFrame:
    """Mean excess ratio (3 places) by fact state, one column per condition."""
    ratio_units = unscaled(F.col("excess_readmission_ratio"), 4)
    aggs = [F.count(F.lit(1)).alias("rated_rows")]
    for measure, suffix in CONDITION_COLUMNS:
        hit = F.col("measure_name") == measure
        aggs += [F.sum(F.when(hit, ratio_units)).alias(f"_s_{suffix}"),
                 F.count(F.when(hit, ratio_units)).alias(f"_n_{suffix}")]
    agg = _rated(detail).groupBy("state").agg(*aggs)
    return agg.select("state", "rated_rows", *[
        exact_mean(F.col(f"_s_{s}"), F.col(f"_n_{s}"), 4, 3).alias(f"avg_{s}") for _, s in CONDITION_COLUMNS])


def period_ratio_change(detail: DataFrame) -> DataFrame:
    """Change of the excess ratio between consecutive reporting periods of a facility's condition.

    (facility, condition, start date) is the fact's key, so each window
    partition holds only one facility-condition's few periods.
    """
    w = Window.partitionBy("facility_id", "measure_name").orderBy("start_date")
    rated = _rated(detail).select("facility_id", "measure_name", "start_date", "excess_readmission_ratio")
    paired = rated.select(
        "facility_id", "measure_name",
        F.lag("start_date").over(w).alias("earlier_start"),
        F.col("start_date").alias("later_start"),
        F.lag("excess_readmission_ratio").over(w).alias("earlier_ratio"),
        F.col("excess_readmission_ratio").alias("later_ratio"))
    paired = paired.filter(F.col("earlier_start").isNotNull())
    change = (F.col("later_ratio") - F.col("earlier_ratio")).cast("decimal(7,4)")
    return paired.select(
        "facility_id", "measure_name", "earlier_start", "later_start", "earlier_ratio", "later_ratio",
        change.alias("change"),
        F.when(change > 0, F.lit("worse")).when(change < 0, F.lit("better")).otherwise(F.lit("same"))
        .alias("direction"))


def ratio_consistency_check(detail: DataFrame, tolerance: str = "0.001") -> DataFrame:
    """Rows whose excess ratio differs from predicted / expected by more than ``tolerance``.

    The test ``|predicted / expected - ratio| > tolerance`` is evaluated
    exactly as ``|predicted - ratio * expected| > tolerance * expected``.
    """
    r, p, e = (F.col("excess_readmission_ratio"), F.col("predicted_readmission_rate"),
               F.col("expected_readmission_rate"))
    considered = detail.filter(r.isNotNull() & p.isNotNull() & e.isNotNull() & (e > 0))
    off = F.abs(p - r * e) > F.lit(tolerance).cast("decimal(10,4)") * e
    return considered.filter(off).select(
        "facility_id", "measure_name", "start_date", "excess_readmission_ratio",
        "predicted_readmission_rate", "expected_readmission_rate",
        (p.cast("double") / e.cast("double")).alias("implied_ratio"))


def weighted_ratio_by_state(dim: DataFrame, detail: DataFrame) -> DataFrame:
    """Discharge-weighted and plain mean excess ratio (4 places) per dimension state."""
    rows = _rated(detail).filter(F.col("number_of_discharges") > 0)
    units = unscaled(F.col("excess_readmission_ratio"), 4)
    per_facility = rows.groupBy("facility_id").agg(
        F.sum(units * F.col("number_of_discharges").cast("long")).alias("_wsum"),
        F.sum(F.col("number_of_discharges").cast("long")).alias("_dis"),
        F.sum(units).alias("_rsum"), F.count(F.lit(1)).alias("_n"))
    joined = per_facility.join(dim.select("facility_id", "state"), "facility_id")
    agg = joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("facilities"), F.sum("_dis").alias("total_discharges"),
        F.sum("_wsum").alias("_wsum"), F.sum("_rsum").alias("_rsum"), F.sum("_n").alias("_n"))
    return agg.select(
        "state", "facilities", "total_discharges",
        round_ratio(F.col("_wsum"), F.col("total_discharges") * F.lit(10000), 4).alias("weighted_ratio"),
        exact_mean(F.col("_rsum"), F.col("_n"), 4, 4).alias("plain_ratio"))


def rating_ratio_correlation(dim: DataFrame, detail: DataFrame) -> DataFrame:
    """Pearson correlation of star rating and a facility's mean excess ratio."""
    total, n = mean_parts(F.col("excess_readmission_ratio"), 4)
    per_facility = _rated(detail).groupBy("facility_id").agg(total.alias("_s"), n.alias("_n"))
    rated_dim = dim.filter(F.col("hospital_overall_rating").isNotNull()).select(
        "facility_id", F.col("hospital_overall_rating").cast("double").alias("x"))
    pts = per_facility.join(rated_dim, "facility_id").select(
        "x", (F.col("_s").cast("double") / (F.col("_n").cast("double") * F.lit(10000.0))).alias("y"))
    agg = pts.agg(F.count(F.lit(1)).alias("facilities"),
                  F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"), F.corr("x", "y").alias("_r"))
    r = F.when((F.col("facilities") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r"))
    return agg.select("facilities", r.alias("pearson_r"))


def facility_rank_in_state(dim: DataFrame, detail: DataFrame, min_discharges: int = 100) -> DataFrame:
    """Rank of every high-volume facility within its state by rounded mean ratio.

    Ties share a rank.  Ranks are computed over the distinct rounded means
    per state (a bounded set), then joined back, so a large state is never
    sorted whole in one task.
    """
    facilities = high_volume_facilities(dim, detail, min_discharges).select(
        "facility_id", "state", "avg_excess_readmission_ratio")
    per_value = facilities.groupBy("state", "avg_excess_readmission_ratio").agg(
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("state").orderBy(F.col("avg_excess_readmission_ratio").desc())
    ranked = per_value.select(
        "state", "avg_excess_readmission_ratio",
        (F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_greater"),
        F.sum("_n").over(Window.partitionBy("state")).alias("state_facilities"))
    ranked = ranked.withColumn(
        "rank_in_state", (F.coalesce(F.col("_greater"), F.lit(0)) + F.lit(1)).cast("int"))
    out = facilities.join(
        ranked.select(F.col("state").alias("_state"), F.col("avg_excess_readmission_ratio").alias("_avg"),
                      "rank_in_state", "state_facilities"),
        F.col("state").eqNullSafe(F.col("_state"))
        & (F.col("avg_excess_readmission_ratio") == F.col("_avg")))
    return out.select("facility_id", "state", "avg_excess_readmission_ratio", "rank_in_state",
                      F.col("state_facilities").cast("long").alias("state_facilities"))


def approx_distinct_facilities_by_state(detail: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct facilities with rated rows per fact state (theta sketch).

    The sketch is exact while a state has fewer than 2^lg_nom_entries
    facilities and has about 1% relative error beyond; the estimate is
    capped at the exact row count.
    """
    agg = _rated(detail).groupBy("state").agg(
        F.count(F.lit(1)).alias("rated_rows"),
        F.theta_sketch_agg("facility_id", lg_nom_entries).alias("_sketch"))
    estimate = F.round(F.theta_sketch_estimate("_sketch")).cast("long")
    return agg.select("state", "rated_rows", F.least(estimate, F.col("rated_rows")).alias("approx_facilities"))


def approx_ratio_quantiles_by_condition(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile excess ratio per condition.

    ``percentile_approx`` returns values present in the group with rank error
    at most ``n / accuracy``.
    """
    agg = _rated(detail).groupBy("measure_name").agg(
        F.count(F.lit(1)).alias("rated_rows"),
        F.percentile_approx("excess_readmission_ratio", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("measure_name", "rated_rows",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def ratio_median_by_state(detail: DataFrame) -> DataFrame:
    """Exact lower median excess ratio per fact state, with row and facility counts.

    ``percentile_disc`` keeps one counter per distinct value, and a ratio
    with four places has a bounded number of values, so memory per group
    does not grow with the rows.
    """
    rated = _rated(detail)
    agg = rated.groupBy("state").agg(
        F.count(F.lit(1)).alias("rated_rows"),
        F.count_distinct("facility_id").alias("facilities"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY excess_readmission_ratio)").alias("median_ratio"))
    return agg.select("state", "rated_rows", "facilities", F.col("median_ratio").cast("decimal(6,4)").alias("median_ratio"))


def facility_excess_readmissions(dim: DataFrame, detail: DataFrame) -> DataFrame:
    """Per facility, readmissions expected and those beyond, from each condition's latest reported period.

    Rates are percentages of discharges; conditions better than expected count negatively.
    """
    values = ("number_of_discharges", "predicted_readmission_rate", "expected_readmission_rate")
    latest = detail.dropna(subset=list(values)).groupBy("facility_id", "measure_name").agg(
        F.max_by(F.struct(*values), "start_date").alias("_latest")).select("facility_id", "_latest.*")
    discharges = F.col("number_of_discharges").cast("decimal(10,0)")
    of_rate = lambda rate: (F.sum(discharges * rate).cast("decimal(24,4)") * F.lit(Decimal("0.01"))).cast("decimal(20,6)")
    expected = F.col("expected_readmission_rate")
    sums = latest.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("conditions"), F.sum("number_of_discharges").alias("discharges"),
        of_rate(expected).alias("expected_readmissions"),
        of_rate(F.col("predicted_readmission_rate") - expected).alias("excess_readmissions"))
    return dim.select("facility_id", "facility_name", "state").join(sums, "facility_id")
