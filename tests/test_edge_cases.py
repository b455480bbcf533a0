"""Hand-made star rows for the boundaries of the analyses and dashboard figures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carerisk.plans import analyses, dashboard, reports
from carerisk.sources import api_pages

DIM = ("facility_id string, facility_name string, state string, hospital_type string, "
       "hospital_ownership string, emergency_services boolean, hospital_overall_rating smallint")
SUMMARY = ("facility_id string, measure_group string, facility_measure_count smallint, group_measure_count smallint, "
           "count_better smallint, count_no_different smallint, count_worse smallint, group_footnote string")
DETAIL = ("facility_id string, measure_name string, state string, excess_readmission_ratio decimal(6,4), "
          "predicted_readmission_rate decimal(6,4), expected_readmission_rate decimal(6,4), "
          "number_of_discharges int, number_of_readmissions int, start_date date, end_date date, footnote string")
P1, P2 = dt.date(2020, 7, 1), dt.date(2021, 7, 1)
AMI, HF, PN, COPD, HK, CABG = (f"READM-30-{c}-HRRP" for c in ("AMI", "HF", "PN", "COPD", "HIP-KNEE", "CABG"))


def dim_row(fid, name=None, state="TX", ownership="Proprietary", er=True, rating=3, kind="Acute Care Hospitals"):
    return (fid, name or f"Facility {fid}", state, kind, ownership, er, rating)


def detail_row(fid, measure, ratio, discharges=50, state="TX", start=P1, readmissions=5):
    r = Decimal(ratio) if ratio is not None else None
    return (fid, measure, state, r, None, None, discharges, readmissions, start, None, None)


def summary_row(fid, worse, better=0, count=5, group="readmission"):
    return (fid, group, count, 11, better, 1, worse, None)


def test_ratio_and_tier_boundaries(spark):
    dim = spark.createDataFrame([dim_row(f"F{i}") for i in range(6)], DIM)
    rows = [detail_row("F0", AMI, "1.0000"), detail_row("F0", HF, "1.0001")]
    ratios_above = {"F1": 0, "F2": 1, "F3": 2, "F4": 3, "F5": 4}
    measures = [AMI, HF, PN, COPD, HK, CABG]
    for fid, k in ratios_above.items():
        rows += [detail_row(fid, measures[i], "1.2000" if i < k else "0.9000") for i in range(5)]
    tiers = {r.facility_id: (r.conditions_over_expected, r.risk_tier)
             for r in analyses.risk_tiers(dim, spark.createDataFrame(rows, DETAIL)).collect()}
    assert tiers["F0"] == (1, "Low")
    assert [tiers[f][1] for f in ("F1", "F2", "F3", "F4", "F5")] == ["Low", "Low", "Medium", "Medium", "High"]


def test_all_null_ratios_and_missing_detail(spark):
    dim = spark.createDataFrame([dim_row("A"), dim_row("B")], DIM)
    detail = spark.createDataFrame([detail_row("A", m, None, 200) for m in (AMI, HF, PN, COPD, HK, CABG)], DETAIL)
    tiers = analyses.risk_tiers(dim, detail).collect()
    assert [(r.facility_id, r.conditions_reported, r.conditions_over_expected, r.risk_tier) for r in tiers] == \
        [("A", 6, 0, "Low")]
    assert analyses.highest_risk_facilities(dim, detail).count() == 0


def test_two_periods_count_twice_per_condition_once_per_state(spark):
    detail = spark.createDataFrame([detail_row("A", AMI, "1.1000", start=P1), detail_row("A", AMI, "1.2000", start=P2)],
                                   DETAIL)
    cond = analyses.risk_by_condition(detail).first()
    assert cond.hospitals_reporting == 2 and cond.hospitals_worse_than_expected == 2 and cond.avg_ratio == 1.15
    exposure = analyses.state_risk_exposure(detail).first()
    assert (exposure.hospitals_reporting, exposure.hospitals_at_risk, exposure.pct_hospitals_at_risk) == (1, 1, 100.0)
    change = reports.period_ratio_change(detail).first()
    assert change.change == Decimal("0.1000") and change.direction == "worse"


def test_volume_boundary(spark):
    dim = spark.createDataFrame([dim_row("A"), dim_row("B"), dim_row("C")], DIM)
    detail = spark.createDataFrame([detail_row("A", AMI, "1.1000", 100), detail_row("B", AMI, "1.1000", 101),
                                    detail_row("C", AMI, "1.1000", None)], DETAIL)
    rows = analyses.highest_risk_facilities(dim, detail).collect()
    assert [r.facility_name for r in rows] == ["Facility B"]


def test_missing_readmission_data_counts_no_row_and_zero(spark):
    dim = spark.createDataFrame([dim_row(f) for f in ("none", "zero", "null", "three")], DIM)
    summary = spark.createDataFrame([("zero", "readmission", 0, 11, 0, 0, 0, None),
                                     ("null", "readmission", None, 11, None, None, None, "x"),
                                     ("three", "readmission", 3, 11, 0, 3, 0, None),
                                     ("none", "mortality", 3, 7, 0, 3, 0, None)], SUMMARY)
    assert analyses.missing_readmission_data(dim, summary).first()[0] == 2
    empty = summary.limit(0)
    assert analyses.missing_readmission_data(dim.limit(0), empty).first()[0] == 0


def test_watch_list_order_and_emergency_filter(spark):
    dim = spark.createDataFrame([dim_row("A", rating=1, er=False), dim_row("B", rating=5, er=False),
                                 dim_row("C", rating=None, er=False), dim_row("D", rating=1, er=None)], DIM)
    summary = spark.createDataFrame([summary_row(f, 2) for f in "ABCD"], SUMMARY)
    rows = analyses.watch_list(dim, summary).collect()
    assert [r.facility_name for r in rows] == ["Facility A", "Facility B", "Facility C"]


def test_null_average_first_and_half_up_rounding(spark):
    dim = spark.createDataFrame([dim_row(f"N{i}", ownership="Tribal") for i in range(2)]
                                + [dim_row(f"R{i}", ownership="Physician") for i in range(40)], DIM)
    worse = [1] * 23 + [0] * 17
    summary = spark.createDataFrame([summary_row("N0", None), summary_row("N1", None)]
                                    + [summary_row(f"R{i}", w) for i, w in enumerate(worse)], SUMMARY)
    rows = analyses.performance_by_ownership(dim, summary).collect()
    assert rows[0].hospital_ownership == "Tribal" and rows[0].avg_worse_measures is None
    assert rows[1].avg_worse_measures == 0.58


def test_mean_is_exact_before_rounding(spark):
    # 29,999 ratios of 1.0005 and one of 1.0004: the exact mean 1.00049999... rounds to 1.000,
    # while a mean kept to 8 places (1.00050000) would round to 1.001.
    many = spark.range(29999).selectExpr(
        "concat('F', id) AS facility_id", f"'{AMI}' AS measure_name", "'TX' AS state",
        "CAST(1.0005 AS DECIMAL(6,4)) AS excess_readmission_ratio")
    one = spark.createDataFrame([("G", AMI, "TX", Decimal("1.0004"))],
                                "facility_id string, measure_name string, state string, "
                                "excess_readmission_ratio decimal(6,4)")
    assert analyses.risk_by_condition(many.unionByName(one)).first().avg_ratio == 1.0
    detail = spark.createDataFrame([detail_row("A", AMI, "1.0005"), detail_row("B", AMI, "1.0004")], DETAIL)
    assert analyses.risk_by_condition(detail).first().avg_ratio == 1.0


def test_percent_tie_and_kpi_label(spark):
    detail = spark.createDataFrame([detail_row(f"F{i}", AMI, "1.1000" if i == 0 else "0.9000") for i in range(16)],
                                   DETAIL)
    assert analyses.state_risk_exposure(detail).first().pct_hospitals_at_risk == 6.3
    model = spark.createDataFrame(
        [(f"F{i}", "n", "TX", "Proprietary", "Acute", True, 3, 100, 6, 4 if i == 0 else 0,
          "High" if i == 0 else "Low") for i in range(16)],
        ", ".join(f"{c} {t}" for c, t in zip(dashboard.MODEL_COLUMNS,
                                              ["string"] * 5 + ["boolean", "smallint", "bigint", "bigint", "bigint",
                                                                "string"])))
    selections = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), [], [], [], None), (2, dt.datetime(2026, 1, 1), ["tx"], [], [], None),
         (3, dt.datetime(2026, 1, 1), ["TX", "TX"], [], ["High", "Medium", "Low"], "n")],
        "selection_id bigint, created_at timestamp, states array<string>, ownerships array<string>, "
        "tiers array<string>, facility_name string")
    kpis = {r.selection_id: r for r in dashboard.selection_kpis(model, selections).collect()}
    assert (kpis[1].hospitals_shown, kpis[1].high_risk, kpis[1].states_covered) == (16, 1, 1)
    assert (kpis[2].hospitals_shown, kpis[2].high_risk, kpis[2].pct_high_risk, kpis[2].states_covered) == (0, 0, None, 0)
    assert kpis[3].hospitals_shown == 16
    labels = {r.selection_id: r for r in dashboard.kpi_labels(dashboard.selection_kpis(model, selections)).collect()}
    assert labels[1].pct_label == "6.2%" and labels[2].pct_label == "—" and labels[2].shown_label == "0"
    looked = dashboard.facility_lookup(model, selections).collect()
    assert [(r.selection_id, r.facility_id) for r in looked] == [(3, "F0")]


def test_state_mismatch_and_null_state(spark):
    dim = spark.createDataFrame([dim_row("A", state="TX"), dim_row("B", state=None)], DIM)
    detail = spark.createDataFrame([detail_row("A", AMI, "1.1000", state="OK"), detail_row("B", AMI, "1.1000")],
                                   DETAIL)
    mism = reports.state_mismatch_report(dim, detail).collect()
    assert [(r.facility_id, r.dim_state, r.detail_state, r.rows) for r in mism] == [("A", "TX", "OK", 1)]
    exposure = {r.state for r in analyses.state_risk_exposure(detail).collect()}
    assert exposure == {"OK", "TX"}
    summary = spark.createDataFrame([summary_row("A", 1), summary_row("B", 1)], SUMMARY)
    states = [r.state for r in analyses.worse_by_state(dim, summary).collect()]
    assert states == ["TX", None]


@pytest.mark.parametrize("predicted,flagged", [("11.0000", False), ("11.0200", True)])
def test_ratio_consistency_flags_disagreement(spark, predicted, flagged):
    row = ("A", AMI, "TX", Decimal("1.0000"), Decimal(predicted), Decimal("11.0000"), 10, 1, P1, None, None)
    detail = spark.createDataFrame([row], DETAIL)
    assert (reports.ratio_consistency_check(detail).count() == 1) is flagged


def test_run_stamps_are_read_as_utc_in_any_session_time_zone(spark, small_dir):
    from carerisk import jobs

    before = sorted(map(tuple, jobs.late_arrival_report(spark, small_dir).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(map(tuple, jobs.late_arrival_report(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_modeling_csv_round_trip_keeps_odd_values(spark, tmp_path):
    # Facility names made up for the test, with commas, quotes, a line break and accents.
    schema = ", ".join(f"{c} {t}" for c, t in zip(
        dashboard.MODEL_COLUMNS, ["string"] * 5 + ["boolean", "smallint", "bigint", "bigint", "bigint", "string"]))
    rows = [("0010001", 'Mercy "North", Inc.', "TX", None, "Acute", True, None, 1200, 6, 4, "High"),
            ("0000002", "Line one\nline two", None, "Tribal", None, None, 5, None, 0, 0, "Low"),
            ("0300003", "Hôpital Sainte-Thérèse", "PR", "Proprietary", "Acute", False, 1, 0, 2, 2, "Medium")]
    model = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "modeling_csv")
    dashboard.write_modeling_csv(model, path)
    back = dashboard.read_modeling_csv(spark, path)
    assert back.dtypes == model.dtypes
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, model.collect()), key=repr)
    with pytest.raises(Exception):
        dashboard.read_modeling_csv(spark, str(tmp_path / "missing")).collect()


def test_selection_of_null_only_matches_nothing(spark):
    model = spark.createDataFrame([("None", "TX", None, "High"), ("B", None, "Gov", "Low")],
                                  "facility_name string, state string, hospital_ownership string, risk_tier string")
    assert dashboard.apply_facets(model, states=[None]).count() == 0
    assert dashboard.apply_facets(model).count() == 2
    assert [r[0] for r in dashboard.facility_name_choices(model).collect()] == ["B", "None"]


def test_page_bodies_with_line_breaks_and_trailing_text(spark):
    bodies = ['\n [{"a": "1"}]\r\n', '[{"a": "1"}] and more', '\t{"results": []} ', '{"results": []} x', None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = [r[0] for r in df.orderBy("i").select(api_pages.parse_page_records(F.col("body"))).collect()]
    assert got == [[{"a": "1"}], None, [], None, None]


def test_sketches_of_small_groups_are_exact(spark):
    """Facilities repeat within a state; unrated rows count for nothing; percentiles are values of the group."""
    rows = [detail_row(f"F{i % 40}", AMI, f"{1 + i / 1000:.4f}", state="TX" if i % 40 < 30 else None) for i in range(100)]
    detail = spark.createDataFrame(rows + [detail_row("F99", HF, None)], DETAIL)
    states = {tuple(r) for r in reports.approx_distinct_facilities_by_state(detail).collect()}
    assert states == {("TX", 80, 30), (None, 20, 10)}
    got = [tuple(r) for r in reports.approx_ratio_quantiles_by_condition(detail).collect()]
    assert got == [(AMI, 100, Decimal("1.0490"), Decimal("1.0890"), Decimal("1.0980"))]


def test_correlation_of_rating_and_ratio(spark):
    dim = spark.createDataFrame([dim_row("A", rating=1), dim_row("B", rating=3), dim_row("C", rating=5), dim_row("D", rating=None)], DIM)
    rows = [detail_row("A", AMI, "1.2000"), detail_row("A", HF, "1.4000"), detail_row("B", AMI, "1.1000"),
            detail_row("C", AMI, "0.9000"), detail_row("D", AMI, "3.0000"), detail_row("C", HF, None)]
    falling = reports.rating_ratio_correlation(dim, spark.createDataFrame(rows, DETAIL)).first()
    assert falling.facilities == 3 and falling.pearson_r == pytest.approx(-1.0)
    one = reports.rating_ratio_correlation(dim, spark.createDataFrame(rows[:2], DETAIL)).first()
    assert tuple(one) == (1, None)


def test_ratio_weighted_by_discharges(spark):
    """Weighted ratios: (1.2 * 100 + 0.9 * 300) / 400 for the state; a row without discharges has no weight."""
    dim = spark.createDataFrame([dim_row("A"), dim_row("B")], DIM)
    rows = [detail_row("A", AMI, "1.2000", 100), detail_row("B", AMI, "0.9000", 300), detail_row("B", HF, "2.0000", None)]
    got = reports.weighted_ratio_by_state(dim, spark.createDataFrame(rows, DETAIL)).collect()
    assert [tuple(r) for r in got] == [("TX", 2, 400, 0.975, 1.05)]
