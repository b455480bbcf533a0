"""Entry jobs that write tables: the star load, the analysis refresh and the dashboard refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carerisk import jobs
from carerisk.plans import analyses, refresh
from carerisk.sources.tables import read_table
from tests.helpers import as_multiset


def test_load_star_schema_writes_what_the_loads_define(spark, small_dir, tmp_path):
    info = read_table(spark, small_dir, "hospital_info")
    readm = read_table(spark, small_dir, "readmission_records")
    root = str(tmp_path / "star")
    when = dt.datetime(2026, 9, 1, 12, 0, 0)
    manifest = {r.table_name: r for r in refresh.load_star_schema(spark, info, readm, root, when).collect()}
    dim, summary, detail = refresh.read_star(spark, root)
    assert manifest["dim_hospital"].rows_written == dim.count() == jobs.load_dim_hospital(spark, small_dir).count()
    assert manifest["fact_measure_summary"].rows_written == summary.count()
    assert manifest["fact_readmission_detail"].rows_written == detail.count()
    assert dim.select("loaded_at").distinct().collect()[0][0] == when
    expected = jobs.load_readmission_detail(spark, small_dir)
    assert as_multiset(list(map(tuple, detail.collect()))) == as_multiset(list(map(tuple, expected.collect())))
    # a second run replaces the tables with the same content
    refresh.load_star_schema(spark, info, readm, root, when)
    dim2, _, detail2 = refresh.read_star(spark, root)
    assert as_multiset(list(map(tuple, detail2.collect()))) == as_multiset(list(map(tuple, detail.collect())))
    assert dim2.count() == dim.count()


def test_create_tables_makes_empty_typed_tables(spark, tmp_path):
    root = str(tmp_path / "star")
    refresh.create_tables(spark, root)
    dim, summary, detail = refresh.read_star(spark, root)
    assert dim.count() == summary.count() == detail.count() == 0
    assert dict(detail.dtypes)["excess_readmission_ratio"] == "decimal(6,4)"
    assert dict(dim.dtypes)["loaded_at"] == "timestamp_ntz"


def test_refresh_writes_each_analysis_in_report_order(spark, small_dir, tmp_path):
    info = read_table(spark, small_dir, "hospital_info")
    readm = read_table(spark, small_dir, "readmission_records")
    root = str(tmp_path / "warehouse")
    manifest = {r.analysis: r.rows for r in refresh.refresh_all_analyses(spark, info, readm, root).collect()}
    assert set(manifest) == set(analyses.ANALYSES)
    tiers = spark.read.parquet(f"{root}/analyses/risk_tiers").collect()
    assert manifest["risk_tiers"] == len(tiers)
    keys = [(-r.conditions_over_expected, r.facility_id) for r in tiers]
    assert keys == sorted(keys)


def test_dashboard_refresh_writes_every_view(spark, small_dir, tmp_path):
    info = read_table(spark, small_dir, "hospital_info")
    readm = read_table(spark, small_dir, "readmission_records")
    sel = read_table(spark, small_dir, "dashboard_selections")
    views = {r.view: r.rows for r in refresh.dashboard_refresh(spark, info, readm, sel, str(tmp_path)).collect()}
    assert views["selection_kpis"] == sel.count()
    assert views["holdout_report"] >= 3
    assert "selection_facility_tables" not in views
