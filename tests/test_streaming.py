"""Streaming jobs: any batch boundaries, arrival order and restarts give the batch results."""

from __future__ import annotations

import glob
import json
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from carerisk import jobs
from carerisk.plans import analyses, load
from carerisk.sources import api_pages, buckets
from carerisk.sources.tables import read_table
from carerisk.streaming import arrivals, pages, upsert
from tests.helpers import as_multiset
from tests.test_load import info_df, readm_df


def _rows(df):
    return as_multiset([tuple(r) for r in df.collect()])


def _split_into_files(df, folder, name, order_col, parts):
    """Write ``df`` as ``parts`` files in arrival order (file i holds the i-th slice)."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        (ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/_tmp_{name}_{i}"))
    return [f"{folder}/_tmp_{name}_{i}" for i in range(1, parts + 1)]


def _publish(spark, staged, target_dir, name, upto):
    """Expose the first ``upto`` slices as ``<name>_<i>.parquet`` files in ``target_dir``."""
    for i, folder in enumerate(staged[:upto], start=1):
        part = sorted(glob.glob(f"{folder}/part-*.parquet"))[0]
        shutil.copyfile(part, f"{target_dir}/{name}_{i:03d}.parquet")


def test_upserts_over_many_batches_with_a_restart(spark, small_dir, tmp_path):
    info = read_table(spark, small_dir, "hospital_info")
    readm = read_table(spark, small_dir, "readmission_records")
    staging, feed, work = tmp_path / "staging", tmp_path / "feed", str(tmp_path / "work")
    staging.mkdir()
    feed.mkdir()
    info_files = _split_into_files(info, str(staging), "hospital_info", "received_at", 5)
    readm_files = _split_into_files(readm, str(staging), "readmission_records", "received_at", 5)
    tier_hook = {"h": lambda b, t: upsert.refresh_tier_buckets(spark, work, t),
                 "r": lambda b, t: upsert.refresh_tier_buckets(spark, work, t)}
    # first run sees two slices of each table, one file per batch
    _publish(spark, info_files, str(feed), "hospital_info", 2)
    _publish(spark, readm_files, str(feed), "readmission_records", 2)
    upsert.stream_hospital_state(spark, str(feed), f"{work}/state/hospital_info", work, 1, tier_hook["h"])
    upsert.stream_readmission_state(spark, str(feed), f"{work}/state/readmission_records", work, 1, tier_hook["r"])
    # restart after the remaining slices landed
    _publish(spark, info_files, str(feed), "hospital_info", 5)
    _publish(spark, readm_files, str(feed), "readmission_records", 5)
    upsert.stream_hospital_state(spark, str(feed), f"{work}/state/hospital_info", work, 2, tier_hook["h"])
    upsert.stream_readmission_state(spark, str(feed), f"{work}/state/readmission_records", work, 2, tier_hook["r"])

    dim_stream = upsert.dim_from_state(upsert.read_state(spark, f"{work}/state/hospital_info"))
    dim_batch = load.load_dim_hospital(info).drop("loaded_at")
    assert _rows(dim_stream) == _rows(dim_batch)
    detail_stream = upsert.detail_from_state(upsert.read_state(spark, f"{work}/state/readmission_records"),
                                             dim_stream)
    assert _rows(detail_stream) == _rows(load.load_readmission_detail(readm, load.load_dim_hospital(info)))
    tiers_batch = analyses.risk_tiers_unordered(*[load.star_from_raw(info, readm)[i] for i in (0, 2)])
    assert _rows(upsert.read_tiers(spark, work)) == _rows(tiers_batch)


def test_older_snapshot_arriving_late_changes_nothing(spark, small_dir, tmp_path):
    info = read_table(spark, small_dir, "hospital_info")
    latest = info.agg(F.max("snapshot_stamp")).first()[0]
    newest, older = info.filter(F.col("snapshot_stamp") == latest), info.filter(F.col("snapshot_stamp") < latest)
    feed, work = tmp_path / "feed", str(tmp_path / "work")
    feed.mkdir()
    newest.coalesce(1).write.parquet(str(tmp_path / "a"))
    older.coalesce(1).write.parquet(str(tmp_path / "b"))
    shutil.copyfile(sorted(glob.glob(str(tmp_path / "a" / "part-*.parquet")))[0], f"{feed}/hospital_info_1.parquet")
    upsert.stream_hospital_state(spark, str(feed), f"{work}/state/hospital_info", work)
    shutil.copyfile(sorted(glob.glob(str(tmp_path / "b" / "part-*.parquet")))[0], f"{feed}/hospital_info_2.parquet")
    upsert.stream_hospital_state(spark, str(feed), f"{work}/state/hospital_info", work)
    dim_stream = upsert.dim_from_state(upsert.read_state(spark, f"{work}/state/hospital_info"))
    assert _rows(dim_stream) == _rows(load.load_dim_hospital(info).drop("loaded_at"))


def test_a_stop_before_new_versions_count_loses_nothing(spark, small_dir, tmp_path, monkeypatch):
    work = str(tmp_path / "work")
    state = f"{work}/state/hospital_info"
    info = read_table(spark, small_dir, "hospital_info")
    cleaned = load.clean_hospital_info(info).drop("received_at")
    half = F.pmod(F.hash("facility_id"), F.lit(2)) == 0
    upsert.merge_snapshot_rows(spark, cleaned.filter(half), state)
    before = _rows(upsert.read_state(spark, state))
    with monkeypatch.context() as patch:
        def stop(*_):
            raise OSError("stopped")
        patch.setattr(buckets.files, "write_text", stop)
        with pytest.raises(OSError, match="stopped"):
            upsert.merge_snapshot_rows(spark, cleaned.filter(~half), state)
    assert _rows(upsert.read_state(spark, state)) == before
    touched = upsert.merge_snapshot_rows(spark, cleaned, state)
    upsert.refresh_dim_buckets(spark, work, touched)
    assert _rows(upsert.read_dim(spark, work)) == _rows(load.load_dim_hospital(info).drop("loaded_at"))


def test_fact_and_quarantine_match_batch_when_a_batch_runs_again(spark, tmp_path):
    """Made-up rows: rejected ones repeat within a file and across files, and the second file's batch stops once after its merge."""
    old, new = "20250101_060000", "20260101_060000"
    info = info_df(spark, [{"snapshot_stamp": new, "facility_id": f"000000000{i}", "facility_name": "F"} for i in (1, 2)])
    fine, orphan = {"snapshot_stamp": new, "facility_id": "0000000001"}, {"snapshot_stamp": new, "facility_id": "0000000009"}
    unparsable = {"snapshot_stamp": new, "facility_id": "0000000002", "start_date": "soon"}
    parts = [[fine, orphan, orphan, unparsable, {**orphan, "snapshot_stamp": old}],
             [fine, orphan, orphan, {**unparsable, "snapshot_stamp": old}],
             [orphan, unparsable, unparsable, unparsable]]
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    info.coalesce(1).write.parquet(f"{feed}/hospital_info.parquet")
    stops = [OSError("stopped")]

    def refresh(batch_id, touched):
        if batch_id == 1 and stops:
            raise stops.pop()
        upsert.refresh_fact_buckets(spark, work, touched)

    upsert.stream_hospital_state(spark, feed, f"{work}/state/hospital_info", work, on_batch=refresh)
    for i, rows in enumerate(parts):
        readm_df(spark, rows).coalesce(1).write.parquet(f"{feed}/readmission_records_{i}.parquet")
        run = lambda: upsert.stream_readmission_state(spark, feed, f"{work}/state/readmission_records", work, on_batch=refresh)
        if i == 1:
            with pytest.raises(StreamingQueryException, match="stopped"):
                run()
        run()
    star = load.build_star(info, readm_df(spark, sum(parts, [])))
    assert _rows(upsert.read_fact(spark, work)) == _rows(star.fact_readmission_detail)
    rejected = upsert.read_state(spark, f"{work}/quarantine").where("table_name IS NOT NULL").drop(buckets.BUCKET)
    assert sorted((r.facility_id, r.raw_rows) for r in rejected.collect()) == [("0000000002", 4), ("0000000009", 5)]
    assert _rows(rejected) == _rows(star.quarantine.where("table_name = 'fact_readmission_detail'"))


def test_fact_job_starts_over_when_its_tables_have_an_older_layout(spark, tmp_path):
    """Made-up rows; the folder holds a state without counts, as an earlier version left it."""
    stamp, root = "20260101_060000", str(tmp_path / "raw")
    info = info_df(spark, [{"snapshot_stamp": stamp, "facility_id": "0000000001", "facility_name": "F"}])
    readm = readm_df(spark, [{"snapshot_stamp": stamp, "facility_id": f"000000000{i}"} for i in (1, 1, 9)])
    info.coalesce(1).write.parquet(f"{root}/hospital_info.parquet")
    readm.coalesce(1).write.parquet(f"{root}/readmission_records.parquet")
    work = jobs._stream_work(spark, "readmission_detail", root, "hospital_info", "readmission_records")
    upsert.merge_snapshot_rows(spark, load.clean_readmission_records(readm).drop("received_at"), f"{work}/state/readmission_records")
    known = f"{work.rpartition('/')[0]}/_INPUT"
    seen = json.loads(buckets.files.read_text(spark, known))
    del seen["layout"]
    buckets.files.write_text(spark, known, json.dumps(seen))
    for _ in range(2):
        assert _rows(jobs.stream_readmission_upsert(spark, root)) == _rows(load.build_star(info, readm).fact_readmission_detail)
        assert json.loads(buckets.files.read_text(spark, known))["run"] == 1


def test_storage_stays_level_over_many_batches(spark, small_dir, tmp_path):
    state = str(tmp_path / "state")
    cleaned = load.clean_hospital_info(read_table(spark, small_dir, "hospital_info")).drop("received_at").where("facility_id < '2'").cache()
    held = []
    for _ in range(8):
        upsert.merge_snapshot_rows(spark, cleaned, state)
        held.append(len(glob.glob(f"{state}/_version=*/_bucket=*/*.parquet")))
    assert held[2] == 3 * held[0] and set(held[2:]) == {held[2]}
    assert upsert.dim_from_state(upsert.read_state(spark, state)).count() == load.typed_dim(
        load.assess_chosen_hospitals(load.latest_snapshot_rows(cleaned, "facility_id")).where("reject_reason IS NULL"), None).count()


def test_state_exposure_matches_batch(spark, small_dir, tmp_path):
    work = str(tmp_path / "work")
    refresh = lambda _, touched: upsert.refresh_exposure(spark, work, touched)
    upsert.stream_hospital_state(spark, small_dir, f"{work}/state/hospital_info", work, on_batch=refresh)
    upsert.stream_readmission_state(spark, small_dir, f"{work}/state/readmission_records", work, on_batch=refresh)
    dim, _, detail = load.star_from_raw(*(read_table(spark, small_dir, t) for t in ("hospital_info", "readmission_records")))
    facilities = {}
    for r in detail.join(dim.select("facility_id"), "facility_id").filter("excess_readmission_ratio IS NOT NULL").collect():
        seen = facilities.setdefault(r.state, {})
        seen[r.facility_id] = seen.get(r.facility_id, False) or r.excess_readmission_ratio > 1
    got = {r.state: (r.hospitals_reporting, r.hospitals_at_risk) for r in upsert.read_exposure(spark, work).collect()}
    assert got == {state: (len(x), sum(x.values())) for state, x in facilities.items()}


def test_hourly_arrivals_and_page_ingest_match_batch(spark, small_dir, tmp_path):
    out = arrivals.stream_hourly_arrivals(spark, small_dir, str(tmp_path / "arr"))
    batch = arrivals.hourly_arrivals(read_table(spark, small_dir, "readmission_records"))
    assert _rows(out) == _rows(batch)
    emitted = pages.stream_page_ingest(spark, small_dir, str(tmp_path / "pages"))
    assert _rows(emitted) == _rows(api_pages.unwrap_api_pages(read_table(spark, small_dir, "api_pages")))


def test_page_ingest_over_many_batches_with_a_restart(spark, mid_dir, tmp_path):
    attempts = read_table(spark, mid_dir, "api_pages")
    staging, feed = tmp_path / "staging", tmp_path / "feed"
    staging.mkdir()
    feed.mkdir()
    slices = _split_into_files(attempts, str(staging), "api_pages", "requested_at", 4)
    work = str(tmp_path / "work")
    _publish(spark, slices, str(feed), "api_pages", 2)
    pages.stream_page_ingest(spark, str(feed), work, max_files_per_trigger=1)
    _publish(spark, slices, str(feed), "api_pages", 4)
    emitted = pages.stream_page_ingest(spark, str(feed), work, max_files_per_trigger=1)
    assert _rows(emitted) == _rows(api_pages.unwrap_api_pages(attempts))


def test_a_run_that_a_later_attempt_makes_incomplete_goes_again(spark, tmp_path):
    """Made-up pages: a short first page ends the run, then a second attempt fills it and no next page follows."""
    schema = ("page_id long, dataset_id string, run_stamp string, page_offset int, page_limit int, attempt int,"
              " requested_at timestamp, http_status int, body string")
    feed = tmp_path / "feed"
    feed.mkdir()
    counts = []
    for attempt, body in enumerate(['[{"a": "1"}]', '[{"a": "1"}, {"a": "2"}]'], start=1):
        rows = [(attempt, "d", "r", 0, 2, attempt, None, 200, body)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{feed}/api_pages_{attempt}.parquet")
        counts.append(pages.stream_page_ingest(spark, str(feed), str(tmp_path / "work")).count())
    assert counts == [1, 0]
