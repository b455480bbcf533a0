"""What the readmission penalty costs: the payment fact and the reports on it.

A yearly supplement, published apart from the records, states for each facility
the payments of a fiscal year and the factor that the penalty multiplies them
by.  A year has a full first release and later corrections that list only some
facilities, so each facility and year counts from its own latest release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carerisk.functions.cleaning import clean_text
from carerisk.operators.latest import latest_snapshot_rows
from carerisk.plans.load import record_json

KEY = ["facility_id", "fiscal_year"]
VALUES = ("payment_adjustment_factor", "base_operating_payments")
ID_LENGTH = 10  # ids that were saved as numbers have lost leading zeros


def clean_payments(raw: DataFrame) -> DataFrame:
    """Trimmed values with missing-value markers as NULL, ids at their full length, no arrival time."""
    cleaned = raw.select("release_stamp", *[clean_text(c).alias(c) for c in (*KEY, *VALUES)])
    full_id = F.when(F.col("facility_id").rlike(f"^[0-9]{{1,{ID_LENGTH - 1}}}$"), F.lpad("facility_id", ID_LENGTH, "0"))
    return cleaned.withColumn("facility_id", F.coalesce(full_id, "facility_id"))


def assess_payments(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Each facility and year's distinct rows of its latest release, with ``reject_reason`` (NULL when loadable).

    An older release never stands in for rejected rows.  Rows without a facility or
    year belong to no key: each is rejected on its own, whatever its release.
    """
    rows = clean_payments(raw)
    keyless = F.col("facility_id").isNull() | F.col("fiscal_year").isNull()
    rows = rows.withColumn("_alone", F.when(keyless, F.xxhash64(*rows.columns)))
    chosen = latest_snapshot_rows(rows, [*KEY, "_alone"], "release_stamp", repeats_col="raw_rows").drop("_alone")
    known = dim.select("facility_id", F.lit(True).alias("in_dim"))
    reason = F.expr(
        "CASE WHEN facility_id IS NULL THEN 'missing facility_id' "
        "WHEN fiscal_year IS NULL THEN 'missing fiscal_year' "
        "WHEN NOT fiscal_year RLIKE '^[0-9]{4}$' THEN 'fiscal_year not a year' "
        "WHEN payment_adjustment_factor IS NOT NULL AND NOT (payment_adjustment_factor RLIKE '^[0-9]+([.][0-9]{1,4})?$' "
        "  AND coalesce(try_cast(payment_adjustment_factor AS DECIMAL(6,4)) <= 1, false)) "
        "THEN 'payment_adjustment_factor not a factor' "
        "WHEN base_operating_payments IS NOT NULL AND NOT (base_operating_payments RLIKE '^[0-9]+([.][0-9]{1,2})?$' "
        "  AND try_cast(base_operating_payments AS DECIMAL(14,2)) IS NOT NULL) "
        "THEN 'base_operating_payments not an amount' "
        "WHEN in_dim IS NULL THEN 'facility not in dim_hospital' "
        "WHEN key_rows > 1 THEN 'conflicting rows for key' END")
    return chosen.join(known, "facility_id", "left").withColumn("reject_reason", reason).drop("in_dim")


def typed_payments(assessed: DataFrame) -> DataFrame:
    """The payment fact: accepted rows with their typed columns.

    Spark may convert a value before it drops the rejected rows, so conversions must not fail.
    """
    return assessed.where("reject_reason IS NULL").selectExpr(
        "facility_id", "try_cast(fiscal_year AS SMALLINT) AS fiscal_year",
        "try_cast(payment_adjustment_factor AS DECIMAL(6,4)) AS payment_adjustment_factor",
        "try_cast(base_operating_payments AS DECIMAL(14,2)) AS base_operating_payments", "release_stamp")


def payment_quarantine(assessed: DataFrame) -> DataFrame:
    """Rejected payment rows with their reason; the release stands in the column for the snapshot."""
    rejected = assessed.where("reject_reason IS NOT NULL")
    return rejected.select(
        F.lit("fact_payment_adjustment").alias("table_name"), "facility_id", F.col("release_stamp").alias("snapshot_stamp"),
        F.col("reject_reason").alias("reason"),
        record_json(rejected, ("key_rows", "raw_rows", "reject_reason")).alias("record"), "raw_rows")


def facility_financial_exposure(payments: DataFrame, dim: DataFrame, tiers: DataFrame) -> DataFrame:
    """Payments that each facility loses per fiscal year, the change since the year before, and its current risk tier.

    A facility's years are few, so the window over them stays small.
    """
    reduction = (F.col("base_operating_payments") * (1 - F.col("payment_adjustment_factor"))).cast("decimal(18,6)")
    by_year = Window.partitionBy("facility_id").orderBy("fiscal_year")
    year_before = F.lag("fiscal_year").over(by_year) == F.col("fiscal_year") - 1
    change = F.col("payment_reduction") - F.lag("payment_reduction").over(by_year)
    rows = payments.withColumn("payment_reduction", reduction).withColumn(
        "reduction_change", F.when(year_before, change).cast("decimal(18,6)"))
    return (rows.join(dim.select("facility_id", "facility_name", "state"), "facility_id")
            .join(tiers.select("facility_id", "risk_tier"), "facility_id", "left")
            .select(*KEY, "facility_name", "state", *VALUES, "payment_reduction", "reduction_change", "risk_tier"))


def state_financial_exposure(exposure: DataFrame) -> DataFrame:
    """Per fiscal year and state: facilities with a known reduction, those that lose payments, and how much."""
    sums = exposure.where("payment_reduction IS NOT NULL").groupBy("fiscal_year", "state").agg(
        F.count(F.lit(1)).alias("facilities"), F.count_if(F.col("payment_reduction") > 0).alias("facilities_reduced"),
        F.sum("base_operating_payments").alias("base_operating_payments"), F.sum("payment_reduction").alias("payment_reduction"))
    share = 100 * F.col("payment_reduction").cast("double") / F.col("base_operating_payments").cast("double")
    return sums.withColumn("pct_reduction", F.when(F.col("base_operating_payments") > 0, share))


def tier_penalty_agreement(exposure: DataFrame) -> DataFrame:
    """Per fiscal year and risk tier: how many facilities were penalised, and how strongly on average.

    Shows how well the tiers, which only approximate the penalty, agree with it.
    """
    known = exposure.where("payment_adjustment_factor IS NOT NULL AND risk_tier IS NOT NULL")
    cut = 1 - F.col("payment_adjustment_factor")
    counts = known.groupBy("fiscal_year", "risk_tier").agg(
        F.count(F.lit(1)).alias("facilities"), F.count_if(cut > 0).alias("penalised"), F.sum(100 * cut).alias("_cuts"))
    return counts.select("fiscal_year", "risk_tier", "facilities", "penalised",
                         (100.0 * F.col("penalised") / F.col("facilities")).alias("pct_penalised"),
                         (F.col("_cuts").cast("double") / F.col("facilities")).alias("avg_reduction_pct"))
