"""Forecast the risk tier that a facility will have in its next snapshot.

Unlike :mod:`carerisk.plans.model`, which explains today's tier by a facility's
characteristics, this learns from past snapshots what came next.  Every feature
is known at the snapshot that it describes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIERS = ("High", "Low", "Medium")
CHARACTERISTICS = ("hospital_ownership", "hospital_type", "emergency_services", "hospital_overall_rating")
OUTCOME = ("next_snapshot", "next_tier")

# Counts of conditions are few, so each number is a category of its own.
CATEGORICAL = ("risk_tier", "conditions_over_expected", "hospital_ownership", "hospital_type", "emergency_services",
               "hospital_overall_rating")
NUMERIC = ("share_over", "past_share_over", "snapshots_before", "conditions_reported", "log_discharges")


def build_forecast_dataset(results: DataFrame, versions: DataFrame) -> DataFrame:
    """Each facility's characteristics and results as of every snapshot, beside its tier in the next one.

    ``results`` are those of :func:`carerisk.plans.history.snapshot_results`, ``versions`` the intervals of
    the facility history.  A facility's intervals don't overlap, so each result meets one at most.
    """
    by_time = Window.partitionBy("facility_id").orderBy("snapshot_stamp")
    rows = results.withColumn("next_snapshot", F.lead("snapshot_stamp").over(by_time)).withColumn(
        "next_tier", F.lead("risk_tier").over(by_time))
    valid = ((F.col("v.facility_id") == F.col("r.facility_id")) & (F.col("v.valid_from") <= F.col("r.snapshot_stamp"))
             & (F.col("v.valid_to").isNull() | (F.col("v.valid_to") > F.col("r.snapshot_stamp"))))
    return rows.alias("r").join(versions.alias("v"), valid, "left").select(
        "r.facility_id", "r.snapshot_stamp", *[f"v.{c}" for c in CHARACTERISTICS], "r.total_discharges",
        "r.conditions_reported", "r.conditions_over_expected", "r.risk_tier", *[f"r.{c}" for c in OUTCOME])


def with_roles(dataset: DataFrame) -> DataFrame:
    """Complete rows with their role: the outcomes of the last snapshot test the model, earlier ones train it."""
    complete = dataset.dropna(subset=[c for c in dataset.columns if c not in OUTCOME])
    last = complete.agg(F.max("next_snapshot")).first()[0]
    role = F.when(F.col("next_tier").isNull(), "forecast").when(F.col("next_snapshot") == F.lit(last), "test").otherwise("train")
    return complete.withColumn("role", role)


def _features(rows: DataFrame) -> DataFrame:
    """Model inputs: the snapshot's own values and how the facility did in the snapshots before it."""
    before = Window.partitionBy("facility_id").orderBy("snapshot_stamp").rowsBetween(Window.unboundedPreceding, -1)
    share = F.col("conditions_over_expected") / F.greatest("conditions_reported", F.lit(1))
    rows = rows.withColumn("share_over", share)
    rows = rows.withColumn("past_share_over", F.coalesce(F.avg("share_over").over(before), "share_over"))
    rows = rows.withColumn("snapshots_before", F.least(F.count(F.lit(1)).over(before), F.lit(5)).cast("double"))
    rows = rows.withColumn("log_discharges", F.log1p(F.greatest("total_discharges", F.lit(0))))
    return rows.select("*", *[F.col(c).cast("string").alias(f"_txt_{c}") for c in CATEGORICAL])


def fit_forecast(rows: DataFrame, penalty: float = 1e-3) -> PipelineModel:
    """Logistic regression of the next tier, fitted on the rows whose role is 'train'; fails without any."""
    train = _features(rows).where("role = 'train'")
    if train.isEmpty():
        raise ValueError("no facility has two snapshots before the last one, so there is nothing to learn from")
    names = lambda kind: [f"_{kind}_{c}" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCol="next_tier", outputCol="_label", stringOrderType="alphabetAsc"),
        StringIndexer(inputCols=names("txt"), outputCols=names("idx"), stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=names("idx"), outputCols=names("vec")),
        VectorAssembler(inputCols=[*names("vec"), *NUMERIC], outputCol="features"),
        LogisticRegression(labelCol="_label", regParam=penalty, family="multinomial", maxIter=200),
    ]).fit(train)


def forecast_tiers(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Each row's role and outcome, the probabilities of its next tier and the most probable one.

    A tier that never came next in the training rows has probability 0; ties go to the
    alphabetically first tier.
    """
    known = model.stages[0].labels
    scored = PipelineModel(model.stages[1:]).transform(_features(rows)).withColumn("_p", vector_to_array("probability"))
    chance = {t: F.col("_p")[known.index(t)] if t in known else F.lit(0.0) for t in TIERS}
    out = scored.select("facility_id", "snapshot_stamp", "role", "next_tier",
                        *[chance[t].alias(f"p_{t.lower()}") for t in ("High", "Medium", "Low")])
    best = F.greatest("p_high", "p_medium", "p_low")
    return out.withColumn("forecast_tier", F.coalesce(*[F.when(F.col(f"p_{t.lower()}") == best, t) for t in TIERS]))
