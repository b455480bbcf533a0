"""The raw tables, served again as pages, lead to the same modeling dataset."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from carerisk import jobs
from carerisk.plans import dashboard, load, refresh

PAGES = ("dataset_id string, run_stamp string, page_offset bigint, page_limit int, attempt int, "
         "requested_at timestamp, http_status int, body string")


def pages_of(dataset_id, rows, limit=100):
    """Page attempts for rows of a raw table: a failed one first, then the records in pages."""
    runs = {}
    for row in rows:
        record = {k: v for k, v in row.asDict().items() if k not in ("snapshot_stamp", "received_at")}
        runs.setdefault(row.snapshot_stamp, []).append(record | {"Facility_ID": "another key"})
    for stamp, records in runs.items():
        yield (dataset_id, stamp, 0, limit, 1, None, 503, None)
        for at in range(0, len(records) + 1, limit):
            yield (dataset_id, stamp, at, limit, 2, None, 200, json.dumps(records[at: at + limit]))


def test_pages_lead_to_the_same_dataset(spark, small_dir, tmp_path):
    info, readm = (t.where(F.col("snapshot_stamp").isNotNull()) for t in jobs.raw_tables(spark, small_dir))
    info_stamps, readm_stamps = ([r[0] for r in t.select("snapshot_stamp").distinct().orderBy(F.desc("snapshot_stamp")).limit(3).collect()]
                                 for t in (info, readm))
    info, readm = info.where(F.col("snapshot_stamp").isin(info_stamps)), readm.where(F.col("snapshot_stamp").isin(readm_stamps))
    attempts = [*pages_of("i", info.collect()), *pages_of("r", readm.collect())]
    # A made-up later run whose second page never came.
    attempts.append(("i", "99990101_000000", 0, 1, 1, None, 200, json.dumps([{"facility_id": "LATE", "facility_name": "Late"}])))
    registry = spark.createDataFrame([("hospital_general_info", "i"), ("hrrp_readmissions", "r")], "dataset_name string, dataset_id string")
    got = refresh.refresh_from_download(spark, registry, spark.createDataFrame(attempts, PAGES), str(tmp_path))
    dim, _, detail = load.star_from_raw(info, readm)
    want = dashboard.build_modeling_dataset(dim, detail)
    assert got.columns == want.columns and want.count() > 0
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    saved = {p.name for p in (tmp_path / "snapshots").iterdir()}
    assert saved == {f"{name}_{stamp}.{kind}" for name, stamps in (("hospital_general_info", info_stamps), ("hrrp_readmissions", readm_stamps))
                     for stamp in stamps for kind in ("json", "csv")}
