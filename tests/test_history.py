"""Merging new snapshots into a history equals rebuilding it from all snapshots."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from carerisk.plans import history
from carerisk.sources.tables import read_table
from tests.helpers import as_multiset


def test_merge_of_later_snapshots_equals_full_rebuild(spark, mid_dir):
    info = read_table(spark, mid_dir, "hospital_info")
    stamps = sorted(r[0] for r in info.select("snapshot_stamp").distinct().collect())
    cut = stamps[len(stamps) // 2]
    older = info.filter(F.col("snapshot_stamp") < cut)
    newer = info.filter(F.col("snapshot_stamp") >= cut)
    merged = history.merge_history(history.dim_hospital_history(older), newer)
    full = history.dim_hospital_history(info)
    assert as_multiset([tuple(r) for r in merged.collect()]) == as_multiset([tuple(r) for r in full.collect()])


def test_versions_are_contiguous(spark, small_dir):
    hist = history.dim_hospital_history(read_table(spark, small_dir, "hospital_info")).collect()
    by_facility = {}
    for r in hist:
        by_facility.setdefault(r.facility_id, []).append(r)
    for versions in by_facility.values():
        versions.sort(key=lambda r: r.valid_from)
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from
        assert [v.is_current for v in versions] == [False] * (len(versions) - 1) + [True]


def test_refresh_history_merges_only_newer_snapshots(spark, small_dir, tmp_path):
    info = read_table(spark, small_dir, "hospital_info")
    stamps = sorted(r[0] for r in info.select("snapshot_stamp").distinct().collect())
    root = str(tmp_path / "history")
    history.refresh_history(spark, info.filter(F.col("snapshot_stamp") <= stamps[2]), root)
    merged = history.refresh_history(spark, info, root)
    again = history.refresh_history(spark, info, root)
    full = history.dim_hospital_history(info)
    expected = as_multiset([tuple(r) for r in full.collect()])
    assert as_multiset([tuple(r) for r in merged.collect()]) == expected
    assert as_multiset([tuple(r) for r in again.collect()]) == expected


def test_late_rows_of_an_old_snapshot_are_merged(spark, small_dir, tmp_path):
    info = read_table(spark, small_dir, "hospital_info")
    oldest = info.agg(F.min("snapshot_stamp")).first()[0]
    late = (F.col("snapshot_stamp") == oldest) & (F.crc32(F.col("facility_id")) % 2 == 0)
    history.refresh_history(spark, info.filter(~late), str(tmp_path))
    merged = history.refresh_history(spark, info, str(tmp_path))
    full = history.dim_hospital_history(info)
    assert as_multiset([tuple(r) for r in merged.collect()]) == as_multiset([tuple(r) for r in full.collect()])


def test_a_late_row_rewrites_only_its_bucket(spark, small_dir, tmp_path):
    info = read_table(spark, small_dir, "hospital_info")
    one = info.where("trim(facility_id) <> ''").agg(F.min("facility_id")).first()[0]
    history.refresh_history(spark, info.where(F.col("facility_id") != one), str(tmp_path))
    before = json.loads((tmp_path / "history/_CURRENT").read_text())
    merged = history.refresh_history(spark, info, str(tmp_path))
    after = json.loads((tmp_path / "history/_CURRENT").read_text())
    assert sum(before.get(bucket) != version for bucket, version in after.items()) == 1
    assert as_multiset([tuple(r) for r in merged.collect()]) == as_multiset([tuple(r) for r in history.dim_hospital_history(info).collect()])


def test_history_follows_removed_rows_and_empty_tables(spark, small_dir, tmp_path):
    info = read_table(spark, small_dir, "hospital_info")
    assert history.refresh_history(spark, info.limit(0), str(tmp_path)).count() == 0
    assert history.refresh_history(spark, info, str(tmp_path)).count() > 0
    assert history.refresh_history(spark, info.limit(0), str(tmp_path)).count() == 0
