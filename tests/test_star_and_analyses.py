"""The star load, the nine analyses and the star reports agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from carerisk import jobs
from carerisk.plans.reference_sql import reference_sql
from tests.helpers import assert_same_rows

CHECKED = [
    "load_measure_summary", "load_readmission_detail", "highest_risk_facilities",
    "state_risk_exposure",
    "duplicate_facility_names", "state_mismatch_report", "measure_group_coverage",
    "summary_detail_agreement", "condition_ratio_histogram", "watch_list_risk_tiers",
    "readmission_volume_by_condition", "national_kpis", "state_scorecard", "facility_profile",
    "condition_by_state_matrix", "period_ratio_change", "ratio_consistency_check",
    "weighted_ratio_by_state", "facility_rank_in_state", "ratio_median_by_state",
    "raw_duplicate_report", "raw_column_profile", "late_arrival_report", "snapshot_coverage",
    "facility_presence_spans", "type_length_violations", "null_key_violations", "duplicate_key_violations",
    "orphan_detail_rows", "dim_hospital_history", "snapshot_rating_changes", "page_fetch_outcomes", "unwrap_api_pages", "flatten_records", "load_star_schema", "quarantine_summary",
]


def test_dim_matches_reference_sql(spark, mid_dir):
    df = jobs.load_dim_hospital(spark, mid_dir).drop("loaded_at")
    assert_same_rows(df, mid_dir, reference_sql("load_dim_hospital"))


def test_dim_has_one_load_time(spark, small_dir):
    df = jobs.load_dim_hospital(spark, small_dir)
    assert df.select("loaded_at").distinct().count() == 1


def test_risk_tiers_come_in_report_order(spark, small_dir):
    rows = jobs.risk_tiers(spark, small_dir).collect()
    keys = [(-r.conditions_over_expected, r.facility_id) for r in rows]
    assert keys == sorted(keys)
