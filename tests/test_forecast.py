"""The forecast of the next snapshot's tier, and the data it learns from."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carerisk import jobs
from carerisk.plans import forecast

RESULTS = "facility_id string, snapshot_stamp string, conditions_over_expected long, conditions_reported long, total_discharges long, risk_tier string"


def test_dataset_takes_characteristics_as_of_the_snapshot(spark):
    results = spark.createDataFrame(
        [("A", "1", 0, 4, 10, "Low"), ("A", "3", 2, 4, None, "Medium"), ("A", "6", 4, 4, 30, "High"), ("B", "3", 0, 1, 5, "Low")], RESULTS)
    version = lambda f, start, end, owner: (f, start, end, end is None, "Name", "TX", "Acute", owner, True, 3)
    versions = spark.createDataFrame(
        [version("A", "2", "4", "Public"), version("A", "4", None, "Private"), version("B", "3", None, None)],
        "facility_id string, valid_from string, valid_to string, is_current boolean, facility_name string, state string, "
        "hospital_type string, hospital_ownership string, emergency_services boolean, hospital_overall_rating smallint")
    got = forecast.build_forecast_dataset(results, versions).orderBy("facility_id", "snapshot_stamp")
    assert [tuple(r) for r in got.collect()] == [
        ("A", "1", None, None, None, None, 10, 4, 0, "Low", "3", "Medium"),
        ("A", "3", "Public", "Acute", True, 3, None, 4, 2, "Medium", "6", "High"),
        ("A", "6", "Private", "Acute", True, 3, 30, 4, 4, "High", None, None),
        ("B", "3", None, "Acute", True, 3, 5, 1, 0, "Low", None, None)]


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_dataset_has_a_row_for_each_tier_of_the_history(spark, request, scale):
    root = request.getfixturevalue(scale)
    dataset = jobs.build_forecast_dataset(spark, root).cache()
    columns = ["facility_id", "snapshot_stamp", "conditions_over_expected", "conditions_reported", "risk_tier"]
    assert sorted(dataset.select(columns).collect()) == sorted(jobs.facility_tier_history(spark, root).select(columns).collect())
    assert dataset.where("next_tier IS NULL").count() == dataset.select("facility_id").distinct().count()


def test_forecast_beats_the_shares_of_each_tier(spark, mid_dir):
    rows = jobs.forecast_risk_tiers(spark, mid_dir).join(
        jobs.build_forecast_dataset(spark, mid_dir).select("facility_id", "snapshot_stamp", "risk_tier"), ["facility_id", "snapshot_stamp"]).collect()
    chance = lambda r: {"High": r.p_high, "Medium": r.p_medium, "Low": r.p_low}
    for r in rows:
        assert min(chance(r).values()) >= 0 and abs(sum(chance(r).values()) - 1) < 1e-9
        assert r.forecast_tier == min(chance(r), key=lambda t: (-chance(r)[t], t))
    shares = defaultdict(Counter)
    for r in rows:
        if r.role == "train":
            shares[r.risk_tier][r.next_tier] += 1
    test = [r for r in rows if r.role == "test"]
    loss = sum(-math.log(chance(r)[r.next_tier]) for r in test) / len(test)
    by_share = sum(-math.log(shares[r.risk_tier][r.next_tier] / shares[r.risk_tier].total()) for r in test) / len(test)
    assert len(test) >= 400 and loss < by_share


def _dataset(spark, *snapshots: str):
    """Facilities that are always of one tier."""
    rows = [(f"F{i}", s, "Public", "Acute", True, 3, 100, 4, 0, "Low", n, n and "Low")
            for i in range(4) for s, n in zip(snapshots, [*snapshots[1:], None])]
    return spark.createDataFrame(
        rows, "facility_id string, snapshot_stamp string, hospital_ownership string, hospital_type string, emergency_services boolean, "
        "hospital_overall_rating smallint, total_discharges long, conditions_reported long, conditions_over_expected long, risk_tier string, "
        "next_snapshot string, next_tier string")


def test_outcomes_of_test_rows_do_not_shape_the_forecast(spark):
    dataset = _dataset(spark, "1", "2", "3", "4")
    changed = dataset.withColumn("next_tier", F.when(F.col("next_snapshot") == "4", "High").otherwise(F.col("next_tier")))
    both = [forecast.forecast_tiers(forecast.fit_forecast(rows), rows).drop("next_tier").collect()
            for rows in (forecast.with_roles(dataset), forecast.with_roles(changed))]
    assert sorted(both[0]) == sorted(both[1])
    assert Counter(r.role for r in both[0]) == {"train": 8, "test": 4, "forecast": 4}
    assert {(r.p_high, r.p_medium, r.p_low, r.forecast_tier) for r in both[0]} == {(0.0, 0.0, 1.0, "Low")}


def test_nothing_to_learn_from_fails(spark):
    with pytest.raises(ValueError, match="nothing to learn"):
        forecast.fit_forecast(forecast.with_roles(_dataset(spark, "1", "2")))
