"""The dashboard's data against rows worked out by hand, with NULLs and ties."""

from __future__ import annotations

import pytest

from carerisk.plans import analyses, dashboard
from tests.test_edge_cases import AMI, COPD, DETAIL, DIM, HF, P2, PN, SUMMARY, detail_row, dim_row, summary_row

MODEL = ("facility_id string, facility_name string, state string, hospital_ownership string, hospital_type string, "
         "emergency_services boolean, hospital_overall_rating smallint, total_discharges bigint, conditions_reported bigint, "
         "conditions_over_expected bigint, risk_tier string")
SELECTIONS = "selection_id bigint, states array<string>, ownerships array<string>, tiers array<string>, facility_name string"
CARE = "Acute Care"


@pytest.fixture(scope="module")
def model(spark):
    """Six facilities made up for the test: a shared name, a missing state, owner and rating, and tied counts."""
    rows = [("F1", "Mercy", "TX", "Public", CARE, True, 5, 900, 6, 4, "High"),
            ("F2", "Mercy", "TX", "Private", CARE, False, None, 100, 6, 2, "Medium"),
            ("F3", "Hope", "TX", None, CARE, None, 3, None, 5, 0, "Low"),
            ("F4", "Grace", "CA", "Public", None, True, 5, 50, 4, 4, "High"),
            ("F5", "Mercy", None, "Public", CARE, True, 1, 70, 2, 2, "Medium"),
            ("F6", None, "CA", "Private", CARE, True, 1, 10, 1, 1, "Low")]
    return spark.createDataFrame(rows[::-1], MODEL).repartition(3)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_modeling_dataset(spark):
    """Both periods of a condition count; a facility without results or outside the dimension is left out."""
    dim = spark.createDataFrame([dim_row("A"), dim_row("B", state=None, rating=None), dim_row("C")], DIM)
    detail = spark.createDataFrame([
        detail_row("A", AMI, "1.2000", 10), detail_row("A", AMI, "1.3000", 20, start=P2), detail_row("A", HF, None, 5),
        detail_row("B", PN, "1.0000", None), detail_row("X", COPD, "2.0000", 7)], DETAIL)
    assert sorted(rows_of(dashboard.build_modeling_dataset(dim, detail))) == [
        ("A", "Facility A", "TX", "Proprietary", "Acute Care Hospitals", True, 3, 35, 3, 2, "Medium"),
        ("B", "Facility B", None, "Proprietary", "Acute Care Hospitals", True, None, None, 1, 0, "Low")]


def test_facet_options(model):
    assert rows_of(dashboard.facet_options(model)) == [
        ("hospital_ownership", "Private"), ("hospital_ownership", "Public"), ("state", "CA"), ("state", "TX")]


def test_facets_filter_together(model):
    ids = lambda **chosen: sorted(r.facility_id for r in dashboard.apply_facets(model, **chosen).collect())
    assert ids() == ["F1", "F2", "F3", "F4", "F5", "F6"]
    assert ids(states=["TX"]) == ["F1", "F2", "F3"]
    assert ids(states=["TX", "CA"], ownerships=["Public"]) == ["F1", "F4"]
    assert ids(ownerships=["Public"], tiers=["Medium", "Low"]) == ["F5"]
    assert ids(states=["tx"]) == []


def test_state_summary(model):
    """Facilities without a state belong to none; shares are not rounded."""
    got = rows_of(dashboard.state_high_risk_summary(model))
    assert [tuple(r) for r in got] == [("CA", 2, 1, 50.0), ("TX", 3, 1, pytest.approx(100 / 3))]


def test_facility_table_orders_ties_by_id(model):
    table = rows_of(dashboard.facility_table(model))
    assert [(r[0], r[1], r[6]) for r in table] == [
        ("Mercy", "TX", 4), ("Grace", "CA", 4), ("Mercy", "TX", 2), ("Mercy", None, 2), (None, "CA", 1), ("Hope", "TX", 0)]
    assert table[0] == ("Mercy", "TX", "Public", CARE, 5, 6, 4, "High")


def test_saved_selections(spark, model):
    """Figures, labels and the first facility of a name, for lists that are empty, unmatched or hold several values."""
    selections = spark.createDataFrame([
        (1, [], [], [], "Mercy"), (2, ["TX"], ["Private", "Private"], [], "Mercy"), (3, ["TX", "CA"], ["Public"], ["High"], "Hope"),
        (4, ["ZZ"], [], [], "Mercy"), (5, [], ["Public"], ["Medium"], "Mercy"), (6, [], [], ["Low"], None)], SELECTIONS)
    kpis = dashboard.selection_kpis(model, selections)
    assert [(r[0], r[1], r[2], r[4]) for r in sorted(rows_of(kpis))] == [
        (1, 6, 2, 2), (2, 1, 0, 1), (3, 2, 2, 2), (4, 0, 0, 0), (5, 1, 0, 0), (6, 2, 0, 2)]
    assert sorted(rows_of(dashboard.kpi_labels(kpis)))[:4] == [
        (1, "6", "2", "33.3%", "2"), (2, "1", "0", "0.0%", "1"), (3, "2", "2", "100.0%", "2"), (4, "0", "0", "—", "0")]
    found = dashboard.facility_lookup(model, selections).select("selection_id", "facility_id")
    assert sorted(rows_of(found)) == [(1, "F1"), (2, "F2"), (5, "F5")]


def test_complete_rows_and_crosstabs(model):
    assert sorted(r.facility_id for r in dashboard.complete_modeling_rows(model).collect()) == ["F1", "F5", "F6"]
    assert sorted(rows_of(dashboard.ownership_tier_crosstab(model)), key=str) == [
        ("Private", 0, 1, 1, 2), ("Public", 2, 1, 0, 3), (None, 0, 0, 1, 1)]
    ratings = {r[0]: (*r[1:5], float(r[5])) for r in rows_of(dashboard.rating_tier_crosstab(model))}
    assert ratings == {5: (2, 0, 0, 2, 100.0), 3: (0, 0, 1, 1, 0.0), 1: (0, 1, 1, 2, 0.0), None: (0, 1, 0, 1, 0.0)}


def test_rollup(model):
    """A missing state is a group of its own beside the grand total."""
    got = rows_of(dashboard.risk_tier_rollup(model))
    assert len(got) == 10 and ("all", None, None, 6, 2, 2, 2) in got
    assert {r[1:] for r in got if r[0] == "state"} == {("TX", None, 3, 1, 1, 1), ("CA", None, 2, 1, 0, 1), (None, None, 1, 0, 1, 0)}
    assert ("state_ownership", "TX", None, 1, 0, 0, 1) in got


def test_performance_by_rating(spark):
    """Facilities without a rating or a readmission group are left out; a missing count lowers no mean."""
    dim = spark.createDataFrame([dim_row("A", rating=1), dim_row("B", rating=1), dim_row("C", rating=4), dim_row("D", rating=4),
                                 dim_row("E", rating=None), dim_row("F", rating=5), dim_row("G", rating=1)], DIM)
    summary = spark.createDataFrame([
        summary_row("A", 2), summary_row("B", 1), summary_row("G", 1), summary_row("C", None), summary_row("D", 3),
        summary_row("E", 9), summary_row("F", 7, group="mortality")], SUMMARY)
    got = rows_of(analyses.performance_by_rating(dim, summary))
    assert [(r, n, float(mean)) for r, n, mean in got] == [(1, 3, 1.33), (4, 2, 3.0)]
