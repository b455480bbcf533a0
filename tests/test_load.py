"""Cleaning, latest-snapshot choice and rejection rules of the star load, on made-up raw rows."""

from __future__ import annotations

import datetime as dt

from carerisk.plans import load, quality, refresh
from carerisk.sources.tables import GROUP_FIELDS, MEASURE_GROUPS

INFO_COLS = ["snapshot_stamp", "facility_id", "facility_name", "address", "citytown", "countyparish", "state",
             "zip_code", "telephone_number", "hospital_type", "hospital_ownership", "emergency_services",
             "meets_criteria_for_birthing_friendly_designation", "hospital_overall_rating",
             "hospital_overall_rating_footnote"] + [f"{g}_{f}" for g in MEASURE_GROUPS for f in GROUP_FIELDS]
READM_COLS = ["snapshot_stamp", "facility_id", "facility_name", "state", "measure_name", "number_of_discharges",
              "footnote", "excess_readmission_ratio", "predicted_readmission_rate", "expected_readmission_rate",
              "number_of_readmissions", "start_date", "end_date"]
T = dt.datetime(2026, 1, 1, 6, 0, 0)


def info_df(spark, rows):
    """Facility records (made up for the test); unspecified fields are 'Not Available'."""
    full = []
    for r in rows:
        values = {c: "Not Available" for c in INFO_COLS}
        values.update({"hospital_type": "Acute Care Hospitals", "emergency_services": "Yes",
                       "readmission_facility_measure_count": "5", "readmission_count_worse": "1"})
        values.update(r)
        full.append(tuple(values[c] for c in INFO_COLS) + (T,))
    schema = ", ".join(f"{c} string" for c in INFO_COLS) + ", received_at timestamp"
    return spark.createDataFrame(full, schema)


def readm_df(spark, rows):
    """Readmission records (made up for the test)."""
    full = []
    for r in rows:
        values = {c: "N/A" for c in READM_COLS}
        values.update({"state": "TX", "measure_name": "READM-30-AMI-HRRP", "start_date": "07/01/2021",
                       "end_date": "06/30/2024", "excess_readmission_ratio": "1.0100", "number_of_discharges": "50"})
        values.update(r)
        full.append(tuple(values[c] for c in READM_COLS) + (T,))
    schema = ", ".join(f"{c} string" for c in READM_COLS) + ", received_at timestamp"
    return spark.createDataFrame(full, schema)


def test_cleaning_latest_snapshot_and_rejections(spark):
    s1, s2 = "20250101_060000", "20260101_060000"
    info = info_df(spark, [
        {"snapshot_stamp": s1, "facility_id": "0000000001", "facility_name": "Old name"},
        {"snapshot_stamp": s2, "facility_id": " 0000000001 ", "facility_name": "New name", "state": " tx",
         "emergency_services": "no", "hospital_overall_rating": "4"},
        {"snapshot_stamp": s2, "facility_id": "0000000001", "facility_name": "New name ", "state": "tx",
         "emergency_services": "no", "hospital_overall_rating": " 4"},
        {"snapshot_stamp": s2, "facility_id": "0000000002", "facility_name": None},
        {"snapshot_stamp": s2, "facility_id": "0000000003X", "facility_name": "Too long id"},
        {"snapshot_stamp": s2, "facility_id": "0000000004", "facility_name": "Conflict", "hospital_overall_rating": "2"},
        {"snapshot_stamp": s2, "facility_id": "0000000004", "facility_name": "Conflict", "hospital_overall_rating": "3"},
        {"snapshot_stamp": s1, "facility_id": "0000000005", "facility_name": "Bad rating", "hospital_overall_rating": "7"},
        {"snapshot_stamp": s1, "facility_id": "0000000006", "facility_name": "Fine", "readmission_count_worse": "x"},
    ])
    dim = {r.facility_id: r for r in load.load_dim_hospital(info, T).collect()}
    assert set(dim) == {"0000000001", "0000000006"}
    one = dim["0000000001"]
    assert (one.facility_name, one.state, one.emergency_services, one.hospital_overall_rating) == \
        ("New name", "TX", False, 4)
    assert one.address is None and one.loaded_at == T
    summary = {(r.facility_id, r.measure_group) for r in load.load_measure_summary(info).collect()}
    assert ("0000000001", "readmission") in summary and ("0000000006", "readmission") not in summary
    assert ("0000000001", "mortality") not in summary
    star = load.build_star(info, readm_df(spark, []), T)
    reasons = {(r.table_name, r.facility_id): r.reason for r in star.quarantine.collect()}
    assert reasons[("dim_hospital", "0000000002")] == "missing facility_name"
    assert reasons[("dim_hospital", "0000000003X")] == "facility_id too_long"
    assert reasons[("dim_hospital", "0000000004")] == "conflicting rows in snapshot"
    assert reasons[("dim_hospital", "0000000005")] == "hospital_overall_rating out_of_range"
    assert reasons[("fact_measure_summary", "0000000006")] == "count_worse not a count"


def test_readmission_rejections(spark):
    s = "20260101_060000"
    info = info_df(spark, [{"snapshot_stamp": s, "facility_id": f"000000000{i}", "facility_name": f"F{i}"}
                           for i in range(1, 4)])
    readm = readm_df(spark, [
        {"snapshot_stamp": s, "facility_id": "0000000001"},
        {"snapshot_stamp": s, "facility_id": "0000000001", "measure_name": " readm-30-hf-hrrp",
         "number_of_readmissions": "Too Few to Report"},
        {"snapshot_stamp": s, "facility_id": "0000000001", "measure_name": "READM-30-PN-HRRP", "start_date": None},
        {"snapshot_stamp": s, "facility_id": "0000000002", "excess_readmission_ratio": "100.0000"},
        {"snapshot_stamp": s, "facility_id": "0000000002", "measure_name": "READM-30-COPD-HRRP",
         "start_date": "2021-07-01"},
        {"snapshot_stamp": s, "facility_id": "0000000003", "excess_readmission_ratio": "1.2000"},
        {"snapshot_stamp": s, "facility_id": "0000000003", "excess_readmission_ratio": "1.3000"},
        {"snapshot_stamp": s, "facility_id": "0000000009"},
    ])
    dim = load.load_dim_hospital(info, T)
    detail = sorted((r.facility_id, r.measure_name, r.number_of_readmissions)
                    for r in load.load_readmission_detail(readm, dim).collect())
    assert detail == [("0000000001", "READM-30-AMI-HRRP", None), ("0000000001", "READM-30-HF-HRRP", None)]
    reasons = sorted((r.facility_id, r.reason) for r in load.build_star(info, readm, T).quarantine.collect()
                     if r.table_name == "fact_readmission_detail")
    assert reasons == [
        ("0000000001", "missing start_date"),
        ("0000000002", "excess_readmission_ratio out_of_range"),
        ("0000000002", "start_date unparsable"),
        ("0000000003", "conflicting rows for key"),
        ("0000000003", "conflicting rows for key"),
        ("0000000009", "facility not in dim_hospital"),
    ]
    orphans = quality.orphan_detail_rows(readm, info, dim).collect()
    assert [(r.facility_id, r.rows, r.in_hospital_info) for r in orphans] == [("0000000009", 1, False)]


def test_each_load_replaces_its_table_and_quarantine(spark, tmp_path):
    """A load leaves its typed rows and the rejected ones, with how many raw rows each stands for."""
    s = "20260101_060000"
    info = info_df(spark, [{"snapshot_stamp": s, "facility_id": "0000000001", "facility_name": "One"}] * 2
                   + [{"snapshot_stamp": s, "facility_id": "0000000002"}] * 3
                   + [{"snapshot_stamp": s, "facility_id": "0000000003", "facility_name": "Three", "readmission_count_worse": "-1"}] * 2)
    readm = readm_df(spark, [{"snapshot_stamp": s, "facility_id": "0000000001"}] * 2
                     + [{"snapshot_stamp": s, "facility_id": "0000000002"}] * 4)
    loads = {"dim_hospital": lambda *x: refresh.load_dim_hospital(spark, info, *x),
             "fact_measure_summary": lambda *x: refresh.load_measure_summary(spark, info, *x),
             "fact_readmission_detail": lambda *x: refresh.load_readmission_detail(spark, info, readm, *x)}
    want = {"dim_hospital": (["0000000001", "0000000003"], [("0000000002", "missing facility_name", 3)]),
            "fact_measure_summary": (["0000000001"], [("0000000003", "count_worse not a count", 1)]),
            "fact_readmission_detail": (["0000000001"], [("0000000002", "facility not in dim_hospital", 4)])}
    for name, run in loads.items():
        root = str(tmp_path / name)
        first = refresh.current_star_version(spark, root)
        for _ in range(2):
            got = run(root)
            folder = refresh.current_star_version(spark, root)
            assert folder != first
            first = folder
            assert sorted(r.facility_id for r in got.collect()) == want[name][0]
            rejected = refresh.read_loaded(spark, root, refresh.QUARANTINE)
            assert [(r.facility_id, r.reason, r.raw_rows) for r in rejected.collect()] == want[name][1]
            assert {r.table_name for r in rejected.collect()} == {name}
    manifest = {r.table_name: tuple(r)[1:] for r in refresh.load_star_schema(spark, info, readm, str(tmp_path / "star")).collect()}
    assert manifest == {"dim_hospital": (2, 3), "fact_measure_summary": (1, 1), "fact_readmission_detail": (1, 4)}


def test_values_that_do_not_fit(spark):
    """States, counts and lengths at their limits; the raw value is reported, a missing one never is."""
    s = "20260101_060000"
    info = info_df(spark, [{"snapshot_stamp": s, "facility_id": f"000000000{i}", "facility_name": "F", **values} for i, values in enumerate([
        {"state": " tx "}, {"state": "T"}, {"state": "T1"}, {"state": "Texas"}, {"zip_code": "1234567890"}, {"zip_code": " 12345678901"},
        {"mortality_count_better": "32767"}, {"mortality_count_better": "32768"}, {"mortality_count_better": "-1"}, {"hospital_overall_rating": "0"}])])
    readm = readm_df(spark, [{"snapshot_stamp": s, "facility_id": f"000000000{i}", **values} for i, values in enumerate([
        {"state": "T1"}, {"state": "T"}, {"state": "TEX"}, {"end_date": "2024-06-30"}, {"number_of_discharges": "1.5"},
        {"excess_readmission_ratio": "99.99999"}, {"excess_readmission_ratio": "1e0"}])])
    got = sorted((r.table_name, r.facility_id[-1], r.column_name, r.value, r.reason)
                 for r in quality.type_length_violations(info, readm).collect())
    assert got == [
        ("hospital_info", "1", "state", "T", "unparsable"), ("hospital_info", "2", "state", "T1", "unparsable"),
        ("hospital_info", "3", "state", "Texas", "too_long"), ("hospital_info", "5", "zip_code", " 12345678901", "too_long"),
        ("hospital_info", "7", "mortality_count_better", "32768", "out_of_range"),
        ("hospital_info", "8", "mortality_count_better", "-1", "out_of_range"),
        ("hospital_info", "9", "hospital_overall_rating", "0", "out_of_range"),
        ("readmission_records", "2", "state", "TEX", "too_long"), ("readmission_records", "3", "end_date", "2024-06-30", "unparsable"),
        ("readmission_records", "4", "number_of_discharges", "1.5", "unparsable"),
        ("readmission_records", "5", "excess_readmission_ratio", "99.99999", "out_of_range"),
        ("readmission_records", "6", "excess_readmission_ratio", "1e0", "unparsable")]
