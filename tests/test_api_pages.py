"""Page unwrapping, run outcomes, flattening and snapshot ingest against a plain-Python walk."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os

import pytest

from carerisk.sources import api_pages, snapshots
from carerisk.sources.tables import read_table

PAGE_SCHEMA = ("page_id bigint, dataset_id string, run_stamp string, page_offset bigint, page_limit int, "
               "attempt int, requested_at timestamp, http_status int, error string, body string")


def _records(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if isinstance(doc, dict):
        doc = doc.get("results")
    if not isinstance(doc, list) or not all(isinstance(r, dict) for r in doc):
        return None
    return [{k: (v if isinstance(v, str) or v is None else json.dumps(v)) for k, v in r.items()} for r in doc]


def brute_force_unwrap(rows):
    """The page walk of every run, in plain Python."""
    runs = {}
    for r in rows:
        runs.setdefault((r["dataset_id"], r["run_stamp"]), []).append(r)
    out = []
    for key, attempts in runs.items():
        limit = min(a["page_limit"] for a in attempts)
        best = {}
        for a in attempts:
            recs = _records(a["body"]) if a["http_status"] == 200 else None
            if recs is None:
                continue
            if a["page_offset"] not in best or a["attempt"] > best[a["page_offset"]][0]:
                best[a["page_offset"]] = (a["attempt"], recs)
        offset, pages = 0, []
        while offset in best:
            recs = best[offset][1]
            pages.append((offset, recs))
            if len(recs) < limit:
                break
            offset += limit
        else:
            continue
        for page_offset, recs in pages:
            for i, rec in enumerate(recs):
                out.append((key[0], key[1], page_offset, i, page_offset + i, tuple(sorted(rec.items()))))
    return sorted(out, key=repr)


def _spark_unwrap(df):
    return sorted(((r.dataset_id, r.run_stamp, r.page_offset, r.record_index, r.record_number,
                    tuple(sorted(r.record.items()))) for r in api_pages.unwrap_api_pages(df).collect()), key=repr)


def _made_up_pages(spark):
    # Page captures made up for the test: a retried run, a run of an exact
    # multiple of the limit, a truncated body, a non-string value and a null.
    t = dt.datetime(2026, 1, 1, 6, 0, 0)
    rows = [
        (1, "ds1", "r1", 0, 2, 1, t, 503, "503", None),
        (2, "ds1", "r1", 0, 2, 2, t, 200, None, '[{"a": "1", "b": null}, {"a": "2", "n": 7}]'),
        (3, "ds1", "r1", 2, 2, 1, t, 200, None, '{"count": 1, "results": [{"c": "x"}]}'),
        (4, "ds1", "r1", 4, 2, 1, t, 200, None, '[{"ignored": "beyond the end"}]'),
        (5, "ds2", "r1", 0, 2, 1, t, 200, None, '[{"a": "1"}, {"a": "2"}]'),
        (6, "ds2", "r1", 2, 2, 1, t, 200, None, '[]'),
        (7, "ds3", "r1", 0, 2, 1, t, 200, None, '[{"a": "1"}, {"a": '),
        (8, "ds4", "r1", 0, 2, 1, t, 400, "400", '{"message": "Dataset not found."}'),
        (9, "ds5", "r1", 0, 2, 1, t, 200, None, '[{"a": "1"}, {"a": "2"}]'),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_unwrap_matches_plain_walk_on_made_up_pages(spark):
    df = _made_up_pages(spark)
    rows = [r.asDict() for r in df.collect()]
    expected = brute_force_unwrap(rows)
    assert _spark_unwrap(df) == expected
    runs = {(e[0]) for e in expected}
    assert runs == {"ds1", "ds2"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unwrap_matches_plain_walk_on_captured_pages(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = read_table(spark, root, "api_pages")
    rows = [r.asDict() for r in df.collect()]
    assert _spark_unwrap(df) == brute_force_unwrap(rows)


def test_outcomes_and_flatten(spark):
    df = _made_up_pages(spark)
    out = {r.dataset_id: r for r in api_pages.page_fetch_outcomes(df).collect()}
    assert out["ds1"].outcome == "complete" and out["ds1"].records == 3
    assert out["ds1"].attempts == 4 and out["ds1"].failed_attempts == 1 and out["ds1"].retried_pages == 1
    assert out["ds2"].outcome == "complete" and out["ds2"].records == 2
    assert out["ds3"].outcome == "incomplete" and out["ds3"].records == 0
    assert out["ds4"].outcome == "incomplete"
    assert out["ds5"].outcome == "incomplete"
    flat = api_pages.flatten_records(api_pages.unwrap_api_pages(df)).filter("dataset_id = 'ds1'").collect()
    by_record = {}
    for r in flat:
        by_record.setdefault(r.record_number, {})[r.column_name] = r.value
    assert by_record[0] == {"a": "1", "b": "", "c": "", "n": ""}
    assert by_record[1] == {"a": "2", "b": "", "c": "", "n": "7"}
    assert by_record[2] == {"a": "", "b": "", "c": "x", "n": ""}


def test_snapshot_ingest_statuses_and_files(spark, tmp_path):
    pages = _made_up_pages(spark)
    registry = spark.createDataFrame(
        [("one", "ds1", 2, None), ("two", "ds2", 2, None), ("three", "ds3", 2, None),
         ("later", "REPLACE_WITH_ID", 2, "placeholder")],
        "dataset_name string, dataset_id string, page_size int, note string")
    out = str(tmp_path / "snapshots")
    status = {r.dataset_name: r for r in snapshots.ingest_snapshots(spark, registry, pages, out).collect()}
    assert status["one"].status == "saved" and status["one"].records == 3
    assert status["one"].snapshot == "one_r1"
    assert status["two"].status == "saved"
    assert status["three"].status == "failed" and status["three"].snapshot is None
    assert status["later"].status == "skipped"
    lines = []
    for part in sorted(glob.glob(f"{out}/one_r1.json/part-*")):
        lines += [json.loads(x) for x in open(part, encoding="utf-8") if x.strip()]
    assert lines == [{"a": "1", "b": None}, {"a": "2", "n": "7"}, {"c": "x"}]
    csv_text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/one_r1.csv/part-*")))
    assert csv_text.splitlines()[0] == "a,b,c,n"
    before = os.path.getmtime(f"{out}/one_r1.json/_SUCCESS")
    snapshots.ingest_snapshots(spark, registry, pages, out).collect()
    assert os.path.getmtime(f"{out}/one_r1.json/_SUCCESS") == before


def test_snapshots_of_many_runs_in_several_files(spark, tmp_path, monkeypatch):
    """Runs of other sizes and headers, cells that need quotes, and a resumed write; values are made up."""
    monkeypatch.setattr(snapshots, "FILE_RECORDS", 3)
    odd = ['plain', 'a,b', 'say "so"', 'two\nlines', ' padded ', '', None, 'é']
    runs = {"long": [{"id": str(i), "text": odd[i % len(odd)]} for i in range(20)],
            "one column": [{"only": v} for v in odd], "keys": [{"b,1": "x"}, {'a"2': "y"}, {}]}
    rows = [(name, i, record) for name, records in runs.items() for i, record in enumerate(records)]
    records = spark.createDataFrame(rows, "snapshot string, record_number long, record map<string,string>").repartition(4)
    out, sizes = str(tmp_path), {name: len(records) for name, records in runs.items()}
    snapshots.save_snapshots(spark, records, {"keys": 3}, out)
    before = os.path.getmtime(f"{out}/keys.csv/_SUCCESS")
    snapshots.save_snapshots(spark, records, sizes, out)
    assert os.path.getmtime(f"{out}/keys.csv/_SUCCESS") == before
    assert {p for p in os.listdir(out) if not p.startswith(".")} == {f"{name}.{kind}" for name in runs for kind in ("json", "csv")}
    for name, want in runs.items():
        parts = sorted(glob.glob(f"{out}/{name}.json/part-*"))
        assert len(parts) == -(-len(want) // 3)
        assert [json.loads(line) for p in parts for line in open(p, encoding="utf-8")] == want
        header = sorted({k for r in want for k in r})
        got = []
        for part in sorted(glob.glob(f"{out}/{name}.csv/part-*")):
            with open(part, encoding="utf-8", newline="") as lines:
                table = list(csv.reader(lines))
            assert table[0] == header
            got += table[1:]
        assert got == [[r.get(k) or "" for k in header] for r in want]
