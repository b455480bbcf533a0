"""Risk-tier model: split sizes, weights, encoding laws, optimality of the fit, report."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carerisk import jobs
from carerisk.plans import dashboard, model


@pytest.fixture(scope="module")
def complete(spark, mid_dir):
    return dashboard.complete_modeling_rows(jobs.modeling_dataset(spark, mid_dir)).cache()


def test_split_sizes_follow_largest_remainder(spark):
    rows = [(f"{i:06d}", "High") for i in range(40)] + [(f"{i:06d}", "Low") for i in range(40, 80)] + \
        [(f"{i:06d}", "Medium") for i in range(80, 100)]
    df = spark.createDataFrame(rows, "facility_id string, risk_tier string")
    split = model.stratified_holdout_split(df).collect()
    per = {}
    for r in split:
        per.setdefault(r.risk_tier, 0)
        per[r.risk_tier] += int(r.is_test)
    assert per == {"High": 10, "Low": 10, "Medium": 5}


def test_split_is_complete_and_exact(complete):
    split = model.stratified_holdout_split(complete).collect()
    n = complete.count()
    assert len(split) == n and len({r.facility_id for r in split}) == n
    assert sum(r.is_test for r in split) == math.ceil(n / 4)


def test_split_does_not_depend_on_partitioning(complete):
    a = {tuple(r) for r in model.stratified_holdout_split(complete).collect()}
    b = {tuple(r) for r in model.stratified_holdout_split(complete.repartition(7)).collect()}
    assert a == b


def test_split_rejects_tiny_class(spark):
    df = spark.createDataFrame([("1", "High"), ("2", "Low"), ("3", "Low")], "facility_id string, risk_tier string")
    with pytest.raises(Exception):
        model.stratified_holdout_split(df).collect()


def test_balanced_weights(spark):
    rows = [(str(i), "High", False) for i in range(30)] + [(str(i), "Low", False) for i in range(30, 60)] + \
        [(str(i), "Medium", False) for i in range(60, 75)]
    split = spark.createDataFrame(rows, "facility_id string, risk_tier string, is_test boolean")
    w = {r.risk_tier: r.weight for r in model.balanced_class_weights(split).collect()}
    assert w == pytest.approx({"High": 5 / 6, "Low": 5 / 6, "Medium": 5 / 3})


def test_one_hot_blocks_and_unseen_category(spark, complete):
    encoded = model.one_hot_features(complete, complete).collect()
    size = len(encoded[0].features)
    assert all(len(r.features) == size for r in encoded)
    assert all(sum(r.features[:size - 3]) == 3.0 for r in encoded)
    unseen = complete.limit(1).withColumn("hospital_ownership", F.lit("Ownership never seen"))
    row = model.one_hot_features(unseen, complete).first()
    assert sum(row.features[:size - 3]) == 2.0


def test_fit_reaches_the_penalised_optimum(spark, complete):
    split = model.stratified_holdout_split(complete)
    weights = model.balanced_class_weights(split)
    train = model.training_rows(complete, split)
    fitted = model.fit_risk_tier_model(train, weights)
    prepared = fitted.pipeline.transform(model.prepare(train.join(weights, "risk_tier")))
    rows = prepared.select("features", "_label", "weight").collect()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([int(r._label) for r in rows])
    w = np.array([r.weight for r in rows])
    lr = fitted.pipeline.stages[-1]
    coef = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()
    scores = x @ coef.T + b
    scores -= scores.max(axis=1, keepdims=True)
    p = np.exp(scores)
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.eye(coef.shape[0])[y]
    resid = (p - onehot) * w[:, None]
    grad_w = resid.T @ x + coef
    grad_b = resid.sum(axis=0)
    n = len(rows)
    assert np.abs(grad_w / n).max() < 1e-3
    assert np.abs(grad_b / n).max() < 1e-3


def test_probabilities_sum_to_one_and_ranks(spark, complete):
    split = model.stratified_holdout_split(complete)
    fitted = model.fit_risk_tier_model(model.training_rows(complete, split), model.balanced_class_weights(split))
    probs = model.risk_tier_probabilities(fitted, complete).collect()
    by = {}
    for r in probs:
        by.setdefault(r.facility_id, []).append(r)
    for rs in by.values():
        assert abs(sum(r.probability for r in rs) - 1.0) < 1e-9
        assert sorted(r.rank for r in rs) == list(range(1, len(rs) + 1))
    preds = {r.facility_id: r.predicted_tier for r in model.predict_risk_tier(fitted, complete, split).collect()}
    for fid, rs in by.items():
        assert preds[fid] == min(rs, key=lambda r: r.rank).risk_tier


def test_report_of_a_rule_based_prediction(spark):
    pairs = spark.createDataFrame(
        [("High", "Medium"), ("High", "Medium"), ("Medium", "Medium"), ("Low", "Low"), ("Low", "Medium")],
        "risk_tier string, predicted_tier string")
    rep = {r.label: r for r in model.classification_report(pairs).collect()}
    assert (rep["High"].precision, rep["High"].recall, rep["High"].f1, rep["High"].support) == (0.0, 0.0, 0.0, 2)
    assert rep["Medium"].precision == 0.25 and rep["Medium"].recall == 1.0 and rep["Medium"].f1 == 0.4
    assert rep["Low"].precision == 1.0 and rep["Low"].recall == 0.5
    assert rep["accuracy"].precision == 0.4 and rep["accuracy"].support == 5
    assert rep["macro avg"].recall == 0.5
    assert rep["weighted avg"].support == 5
