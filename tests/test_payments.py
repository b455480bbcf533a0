"""The payment fact and the penalty reports."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carerisk import jobs
from carerisk.plans import payments, refresh
from carerisk.plans.reference_sql import reference_sql
from tests.helpers import assert_same_rows

RAW = ("release_stamp string, fiscal_year string, facility_id string, payment_adjustment_factor string, "
       "base_operating_payments string, received_at timestamp")
FACT = ("facility_id string, fiscal_year smallint, payment_adjustment_factor decimal(6,4), "
        "base_operating_payments decimal(14,2), release_stamp string")
DIM = "facility_id string, facility_name string, state string"
A, B, C = "0100000001", "0100000002", "AB"


def supplement(spark, *rows):
    return spark.createDataFrame([(*row, None) for row in rows], RAW)


def facilities(spark):
    return spark.createDataFrame([(A, "Facility A", "TX"), (B, "Facility B", "TX"), (C, "Facility C", None)], DIM)


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_payment_fact_equals_its_statement(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(jobs.load_payment_adjustments(spark, root), root, reference_sql("load_payment_adjustments"))


def test_latest_release_of_each_facility_and_year_counts(spark):
    raw = supplement(
        spark,
        ("1", "2024", A, "0.9900", "100"), ("2", "2024", "100000001 ", "0.9800", "200.5"),  # an id that lost its zero
        ("1", "2025", A, " n/a ", "Not Available"), ("1", "2025", "100000001", "N/A", ""),  # equal once cleaned
        ("1", "2024", B, "1", "0"), ("1", "2024", C, "0", "999999999999.99"))
    assessed = payments.assess_payments(raw, facilities(spark))
    assert sorted(tuple(r) for r in payments.typed_payments(assessed).collect()) == [
        (A, 2024, Decimal("0.9800"), Decimal("200.50"), "2"), (A, 2025, None, None, "1"),
        (B, 2024, Decimal("1.0000"), Decimal("0.00"), "1"), (C, 2024, Decimal("0.0000"), Decimal("999999999999.99"), "1")]
    assert payments.payment_quarantine(assessed).count() == 0


def test_rejected_payments_have_a_reason_and_no_older_stand_in(spark):
    factor, amount = "payment_adjustment_factor not a factor", "base_operating_payments not an amount"
    raw = supplement(
        spark,
        ("1", "2024", A, "0.9900", "100"), ("2", "2024", A, "See note", "100"), ("2", "2024", A, "See note", "100"),
        ("1", "2025", A, "0.9900", "100"), ("1", "2025", A, "0.9800", "100"),
        ("1", "2026", A, "1.0001", None), ("1", "2027", A, "0.99001", None), ("1", "2028", A, "99999", None),
        ("1", "2026", B, None, "-1"), ("1", "2027", B, None, "1.234"), ("1", "2028", B, None, "1000000000000"), ("1", "28", B, None, None),
        ("1", "N/A", B, None, None), ("1", "2024", "", None, None), ("2", "2024", None, "1", None), ("1", "2024", "0999999999", None, None))
    assessed = payments.assess_payments(raw, facilities(spark))
    assert payments.typed_payments(assessed).count() == 0
    got = payments.payment_quarantine(assessed).select("facility_id", F.get_json_object("record", "$.fiscal_year"), "reason", "raw_rows")
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted([
        (A, "2024", factor, 2), (A, "2025", "conflicting rows for key", 1), (A, "2025", "conflicting rows for key", 1),
        (A, "2026", factor, 1), (A, "2027", factor, 1), (A, "2028", factor, 1),
        (B, "2026", amount, 1), (B, "2027", amount, 1), (B, "2028", amount, 1), (B, "28", "fiscal_year not a year", 1),
        (B, None, "missing fiscal_year", 1), (None, "2024", "missing facility_id", 1), (None, "2024", "missing facility_id", 1),
        ("0999999999", "2024", "facility not in dim_hospital", 1)], key=repr)


@pytest.fixture
def exposure(spark):
    number = lambda text: text and Decimal(text)
    fact = [(A, 2024, "0.9900", "1000.00"), (A, 2025, "1.0000", "500.00"), (A, 2027, "0.9700", "0.01"),
            (B, 2024, None, "10.00"), (B, 2025, "0.9800", None), (C, 2024, "1.0000", "0.00")]
    paid = spark.createDataFrame([(f, y, number(p), number(b), "1") for f, y, p, b in fact], FACT)
    tiers = spark.createDataFrame([(A, "High"), (B, "Low")], "facility_id string, risk_tier string")
    return payments.facility_financial_exposure(paid, facilities(spark), tiers)


def test_facility_exposure(exposure):
    got = exposure.select("facility_id", "fiscal_year", "facility_name", "state", "payment_reduction", "reduction_change", "risk_tier")
    assert sorted(tuple(r) for r in got.collect()) == [
        (A, 2024, "Facility A", "TX", Decimal("10"), None, "High"), (A, 2025, "Facility A", "TX", Decimal(0), Decimal("-10"), "High"),
        (A, 2027, "Facility A", "TX", Decimal("0.0003"), None, "High"),  # 2026 is missing
        (B, 2024, "Facility B", "TX", None, None, "Low"), (B, 2025, "Facility B", "TX", None, None, "Low"),
        (C, 2024, "Facility C", None, Decimal(0), None, None)]
    assert exposure.schema["reduction_change"].dataType.simpleString() == "decimal(18,6)"


def test_state_exposure(exposure):
    got = sorted((tuple(r) for r in payments.state_financial_exposure(exposure).collect()), key=repr)
    assert got == [
        (2024, "TX", 1, 1, Decimal("1000.00"), Decimal("10.000000"), 1.0), (2024, None, 1, 0, Decimal("0.00"), Decimal("0.000000"), None),
        (2025, "TX", 1, 0, Decimal("500.00"), Decimal("0.000000"), 0.0), (2027, "TX", 1, 1, Decimal("0.01"), Decimal("0.000300"), 3.0)]


def test_tiers_against_penalties(exposure):
    got = sorted(tuple(r) for r in payments.tier_penalty_agreement(exposure).collect())
    assert got == [(2024, "High", 1, 1, 100.0, 1.0), (2025, "High", 1, 0, 0.0, 0.0), (2025, "Low", 1, 1, 100.0, 2.0),
                   (2027, "High", 1, 1, 100.0, 3.0)]


def test_refresh_writes_every_report_and_can_be_repeated(spark, small_dir, tmp_path):
    info, readm = jobs.raw_tables(spark, small_dir)
    paid = spark.read.parquet(f"{small_dir}/payment_adjustments.parquet")
    first = sorted(tuple(r) for r in refresh.refresh_financial_exposure(spark, info, readm, paid, str(tmp_path)).collect())
    assert [name for name, _ in first] == ["facility_financial_exposure", "state_financial_exposure", "tier_penalty_agreement"]
    stored = spark.read.parquet(f"{tmp_path}/reports/facility_financial_exposure")
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, jobs.facility_financial_exposure(spark, small_dir).collect()))
    again = refresh.refresh_financial_exposure(spark, info, readm, paid.orderBy(F.desc("facility_id")), str(tmp_path))
    assert sorted(tuple(r) for r in again.collect()) == first
    none = refresh.refresh_financial_exposure(spark, info, readm, paid.limit(0), str(tmp_path))
    assert {r.rows for r in none.collect()} == {0}
