"""The risk-tier classifier.

Facilities are classified into risk tiers from their characteristics:
ownership, type and emergency-services flag (one-hot, one indicator per
category seen in training, unseen categories encode as all zeros), and the
unscaled star rating, discharge volume and number of conditions reported.

The model is a class-weighted (balanced) multinomial logistic regression
with an L2 penalty of one half the squared coefficients and an unpenalised
intercept, i.e. it minimises ``sum_i w_i * CE_i + 0.5 * |W|^2``.  MLlib's
objective is ``(1 / sum w) * sum_i w_i * CE_i + regParam / 2 * |W|^2``, so
``regParam = 1 / sum w`` gives the same minimiser; with balanced weights
``sum w`` is the number of training rows.

Note: ``conditions_reported`` bounds the count that defines the tier, so
the model sees part of its own target through that feature.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LABEL = "risk_tier"
KEY = "facility_id"
CATEGORICAL = ("hospital_ownership", "hospital_type", "emergency_services")
CATEGORY_PREFIX = {"hospital_ownership": "ownership", "hospital_type": "type", "emergency_services": "emergency"}
NUMERIC = ("hospital_overall_rating", "total_discharges", "conditions_reported")
SEED = 42
TEST_SHARE = Fraction(1, 4)


# --------------------------------------------------------------------------
# Split
# --------------------------------------------------------------------------

def _order_hash(seed: int, key: str = KEY):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))


def _div(a, b):
    """Exact floor division of non-negative integer columns."""
    return ((a - a % b) / b).cast("long")


def class_quotas(rows: DataFrame, test_share: Fraction = TEST_SHARE, label: str = LABEL) -> DataFrame:
    """Test rows per class: floor shares of ceil(share * n), the rest by largest remainder.

    Raises (when evaluated) if a class has fewer than two rows.
    """
    num, den = test_share.numerator, test_share.denominator
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("class_rows"))
    everything = Window.partitionBy()  # the class table has one row per class
    counts = counts.withColumn("_n", F.sum("class_rows").over(everything))
    counts = counts.withColumn("_t", _div(F.col("_n") * num + (den - 1), F.lit(den)))
    counts = counts.withColumn("_base", _div(F.col("_t") * F.col("class_rows"), F.col("_n")))
    counts = counts.withColumn("_rem", F.col("_t") * F.col("class_rows") - F.col("_base") * F.col("_n"))
    left = F.col("_t") - F.sum("_base").over(everything)
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label).asc())
    extra = F.when(F.row_number().over(order) <= left, F.lit(1)).otherwise(F.lit(0))
    quota = F.col("_base") + extra
    checked = F.when(F.col("class_rows") < 2,
                     F.raise_error(F.concat(F.lit("class has fewer than 2 rows: "), F.col(label)))).otherwise(quota)
    return counts.select(label, "class_rows", checked.cast("long").alias("test_rows"))


def stratified_holdout_split(rows: DataFrame, seed: int = SEED, test_share: Fraction = TEST_SHARE,
                             label: str = LABEL, key: str = KEY) -> DataFrame:
    """Seeded, exact stratified split: ``facility_id, risk_tier, is_test``.

    Within a class, rows are ranked by ``md5("<seed>:<facility_id>")``, which
    depends only on the seed and the key.  The rank is computed per (class,
    hash prefix) and offset by the sizes of earlier prefixes, so no window
    partition holds a whole class.
    """
    h = _order_hash(seed, key)
    keyed = rows.select(key, label, h.alias("_h")).withColumn(
        "_bucket", F.conv(F.substring("_h", 1, 2), 16, 10).cast("int"))
    sizes = keyed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    within = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    ranked = keyed.withColumn("_r", F.row_number().over(within)).join(
        offsets.select(label, "_bucket", "_offset"), [label, "_bucket"])
    quotas = class_quotas(rows, test_share, label)
    out = ranked.join(quotas.select(label, "test_rows"), label)
    return out.select(key, label, ((F.col("_offset") + F.col("_r")) <= F.col("test_rows")).alias("is_test"))


# --------------------------------------------------------------------------
# Features and weights
# --------------------------------------------------------------------------

def _as_text(df: DataFrame) -> DataFrame:
    """Categorical columns as text (the flag as 'false'/'true')."""
    return df.select("*", *[F.col(c).cast("string").alias(f"_txt_{c}") for c in CATEGORICAL])


def feature_stages() -> list:
    """Indexers, one-hot encoder and assembler producing the ``features`` vector."""
    indexer = StringIndexer(inputCols=[f"_txt_{c}" for c in CATEGORICAL],
                            outputCols=[f"_idx_{c}" for c in CATEGORICAL],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"_idx_{c}" for c in CATEGORICAL],
                            outputCols=[f"_vec_{c}" for c in CATEGORICAL], dropLast=True)
    assembler = VectorAssembler(inputCols=[f"_vec_{c}" for c in CATEGORICAL] + [f"_num_{c}" for c in NUMERIC],
                                outputCol="features", handleInvalid="skip")
    return [indexer, encoder, assembler]


def _with_numeric(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"_num_{c}") for c in NUMERIC])


def prepare(df: DataFrame) -> DataFrame:
    return _with_numeric(_as_text(df))


def one_hot_features(rows: DataFrame, fit_rows: DataFrame) -> DataFrame:
    """``facility_id, features (array<double>), risk_tier`` with categories fitted on ``fit_rows``."""
    model = Pipeline(stages=feature_stages()).fit(prepare(fit_rows))
    encoded = model.transform(prepare(rows))
    return encoded.select(KEY, vector_to_array("features").alias("features"), LABEL)


def balanced_class_weights(split: DataFrame, label: str = LABEL) -> DataFrame:
    """Per training class: rows and weight ``N / (K * rows)``."""
    train = split.filter(~F.col("is_test"))
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    everything = Window.partitionBy()  # one row per class
    n = F.sum("train_rows").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return counts.select(label, "train_rows", (n.cast("double") / (k * F.col("train_rows")).cast("double"))
                         .alias("weight"))


# --------------------------------------------------------------------------
# Fit, predict, report
# --------------------------------------------------------------------------

@dataclass
class TierModel:
    """A fitted pipeline with its class labels."""

    pipeline: PipelineModel
    labels: list[str]

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)

    @staticmethod
    def load(path: str) -> "TierModel":
        pipeline = PipelineModel.load(path)
        return TierModel(pipeline, list(pipeline.stages[3].labels))


def fit_risk_tier_model(train: DataFrame, weights: DataFrame, c: float = 1.0, max_iter: int = 1000,
                        tol: float = 1e-10) -> TierModel:
    """Fit the weighted, L2-penalised logistic regression on training rows."""
    meta = weights.agg(F.sum(F.col("weight") * F.col("train_rows")).alias("w"),
                       F.count(F.lit(1)).alias("k")).first()
    total_weight, classes = float(meta["w"]), int(meta["k"])
    data = train.join(weights.select(LABEL, "weight"), LABEL)
    label_indexer = StringIndexer(inputCol=LABEL, outputCol="_label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="_label", weightCol="weight",
                            regParam=1.0 / (c * total_weight), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol,
                            family="binomial" if classes == 2 else "multinomial")
    pipeline = Pipeline(stages=[*feature_stages(), label_indexer, lr]).fit(prepare(data))
    return TierModel(pipeline, list(pipeline.stages[3].labels))


def feature_names(model: TierModel) -> list[str]:
    """Names of the feature vector's entries, in order."""
    names = []
    indexer = model.pipeline.stages[0]
    for column, labels in zip(CATEGORICAL, indexer.labelsArray):
        names += [f"{CATEGORY_PREFIX[column]}={v}" for v in labels]
    return names + list(NUMERIC)


def coefficients(spark: SparkSession, model: TierModel) -> DataFrame:
    """One row per class and feature (and intercept) of the fitted model."""
    lr = model.pipeline.stages[-1]
    names = feature_names(model)
    rows = []
    if lr.numClasses == 2 and lr.getFamily() == "binomial":
        label = model.labels[1]
        rows += [(label, n, float(v)) for n, v in zip(names, lr.coefficients.toArray())]
        rows.append((label, "(intercept)", float(lr.intercept)))
    else:
        matrix = lr.coefficientMatrix.toArray()
        for i, label in enumerate(model.labels):
            rows += [(label, n, float(v)) for n, v in zip(names, matrix[i])]
            rows.append((label, "(intercept)", float(lr.interceptVector[i])))
    return spark.createDataFrame(rows, "risk_tier string, feature string, coefficient double")


def score(model: TierModel, rows: DataFrame) -> DataFrame:
    """Rows with ``_probs`` (array, class order) and ``predicted_tier``."""
    scored = model.pipeline.transform(prepare(rows))
    labels = F.array(*[F.lit(x) for x in model.labels])
    return scored.select(*rows.columns, vector_to_array("probability").alias("_probs"),
                         labels[F.col("prediction").cast("int")].alias("predicted_tier"))


def predict_risk_tier(model: TierModel, rows: DataFrame, split: DataFrame) -> DataFrame:
    """Most probable tier of every complete row, with its split side."""
    scored = score(model, rows).select(KEY, "predicted_tier")
    return scored.join(split.select(KEY, "is_test"), KEY).select(KEY, "is_test", "predicted_tier")


def risk_tier_probabilities(model: TierModel, rows: DataFrame) -> DataFrame:
    """One row per facility and class with its probability and rank."""
    scored = score(model, rows).select(KEY, F.posexplode("_probs").alias("_i", "probability"))
    labels = F.array(*[F.lit(x) for x in model.labels])
    with_label = scored.select(KEY, labels[F.col("_i")].alias(LABEL), "probability")
    w = Window.partitionBy(KEY).orderBy(F.col("probability").desc(), F.col(LABEL).asc())
    return with_label.withColumn("rank", F.row_number().over(w).cast("int"))


def classification_report(pairs: DataFrame, truth: str = LABEL, predicted: str = "predicted_tier",
                          places: int = 2) -> DataFrame:
    """Per-label precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Works on the confusion counts (labels x labels), so its size does not
    depend on the number of rows.  Undefined ratios are 0; metrics are
    rounded half to even.
    """
    confusion = pairs.groupBy(truth, predicted).agg(F.count(F.lit(1)).alias("n"))
    labels = (confusion.select(F.col(truth).alias("label"))
              .union(confusion.select(F.col(predicted).alias("label"))).distinct())
    true_counts = confusion.groupBy(F.col(truth).alias("label")).agg(F.sum("n").alias("support"))
    pred_counts = confusion.groupBy(F.col(predicted).alias("label")).agg(F.sum("n").alias("predicted"))
    hits = confusion.filter(F.col(truth) == F.col(predicted)).select(F.col(truth).alias("label"),
                                                                     F.col("n").alias("hits"))
    per = (labels.join(true_counts, "label", "left").join(pred_counts, "label", "left").join(hits, "label", "left")
           .fillna(0, ["support", "predicted", "hits"]))
    precision = F.when(F.col("predicted") > 0, F.col("hits") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.when(F.col("support") > 0, F.col("hits") / F.col("support")).otherwise(F.lit(0.0))
    per = per.withColumn("precision", precision).withColumn("recall", recall)
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                         .otherwise(F.lit(0.0)))
    total = F.sum("support")
    acc = per.agg((F.sum("hits") / total).alias("a"), total.alias("support"))
    accuracy = acc.select(F.lit("accuracy").alias("label"), F.col("a").alias("precision"),
                          F.col("a").alias("recall"), F.col("a").alias("f1"), "support")
    macro = per.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.alias("support"))
    weighted = per.agg(F.lit("weighted avg").alias("label"),
                       (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
                       (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
                       (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"), total.alias("support"))
    report = per.select("label", "precision", "recall", "f1", "support").unionByName(accuracy) \
        .unionByName(macro).unionByName(weighted)
    return report.select("label", *[F.bround(F.col(c), places).alias(c) for c in ("precision", "recall", "f1")],
                         F.col("support").cast("long").alias("support"))


def training_rows(complete: DataFrame, split: DataFrame) -> DataFrame:
    return complete.join(split.filter(~F.col("is_test")).select(KEY), KEY)


def test_rows(complete: DataFrame, split: DataFrame) -> DataFrame:
    return complete.join(split.filter(F.col("is_test")).select(KEY), KEY)


def dataset_version(complete: DataFrame) -> str:
    """A content hash of the modeling rows (order-independent), naming the trained model."""
    digest = complete.select(F.xxhash64(*complete.columns).alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("s"),
        F.sum(F.xxhash64(F.col("h"), F.lit(SEED)).cast("decimal(38,0)")).alias("s2")).first()
    return f"{digest['n']}-{abs(int(digest['s'] or 0)):x}-{abs(int(digest['s2'] or 0)):x}"
