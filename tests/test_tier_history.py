"""Tiers per snapshot, their changes, and readmissions beyond the expected number."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carerisk import jobs
from carerisk.plans import analyses, history, load, reports

DIM = "facility_id string, facility_name string, state string"


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_every_snapshot_alone_gives_its_tiers(spark, request, scale):
    """The history of a snapshot equals the ordinary tiers of a load that holds nothing else."""
    root = request.getfixturevalue(scale)
    info, readm = jobs.raw_tables(spark, root)
    dim = load.load_dim_hospital(info, load.load_time()).cache()
    columns = ["facility_id", "conditions_over_expected", "conditions_reported", "risk_tier"]
    tiers = history.facility_tier_history(readm, dim).cache()
    stamps = [r[0] for r in readm.select("snapshot_stamp").distinct().orderBy(F.desc("snapshot_stamp")).limit(3).collect()]
    for stamp in stamps:
        only = readm.where(F.col("snapshot_stamp") == stamp)
        want = analyses.risk_tiers(dim, load.load_readmission_detail(only, dim)).select(columns)
        got = tiers.where(F.col("snapshot_stamp") == stamp).select(columns)
        assert sorted(got.collect()) == sorted(want.collect())


def test_tier_changes(spark):
    dim = spark.createDataFrame([("A", "Facility A", "TX"), ("B", None, None)], DIM)
    tiers = spark.createDataFrame(
        [("A", "3", "High"), ("A", "1", "Low"), ("A", "4", "Medium"), ("A", "7", "Medium"), ("B", "4", "High")],
        "facility_id string, snapshot_stamp string, risk_tier string")
    got = history.facility_tier_trend(tiers, dim).orderBy("facility_id", "snapshot_stamp").collect()
    assert [tuple(r) for r in got] == [
        ("A", "Facility A", "TX", "1", "Low", None, None, None), ("A", "Facility A", "TX", "3", "High", "1", "Low", "rose"),
        ("A", "Facility A", "TX", "4", "Medium", "3", "High", "fell"),
        ("A", "Facility A", "TX", "7", "Medium", "4", "Medium", "same"), ("B", None, None, "4", "High", None, None, None)]


def test_excess_readmissions_of_the_latest_period(spark):
    dim = spark.createDataFrame([("A", "Facility A", "TX"), ("B", "Facility B", "CA")], DIM)
    early, late = dt.date(2020, 7, 1), dt.date(2021, 7, 1)
    rows = [("A", "HF", 100, "20.0001", "18.0000", early), ("A", "HF", 333, "20.1111", "18.0000", late),
            ("A", "PN", 50, "10.0000", "12.0000", early), ("A", "PN", None, "99.0000", "1.0000", late), ("B", "HF", 9, None, "1.0000", late)]
    detail = spark.createDataFrame(
        [(f, m, n, p and Decimal(p), Decimal(e), s) for f, m, n, p, e, s in rows],
        "facility_id string, measure_name string, number_of_discharges int, predicted_readmission_rate decimal(6,4), "
        "expected_readmission_rate decimal(6,4), start_date date")
    got = reports.facility_excess_readmissions(dim, detail)
    assert [tuple(r) for r in got.collect()] == [
        ("A", "Facility A", "TX", 2, 383, Decimal("65.940000"), Decimal("6.029963"))]
    assert got.schema["excess_readmissions"].dataType.simpleString() == "decimal(20,6)"
