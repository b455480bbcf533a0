"""The partitioned paged reader: page walk, retries with back-off, and agreement with the captures."""

from __future__ import annotations

import io
import json

import pytest

from carerisk.sources import paged_rest, snapshots


class FlakyTransport:
    """Fails a given number of times per offset, then serves made-up pages of ``total`` records."""

    def __init__(self, total: int, failures: int):
        self.total, self.failures, self.calls = total, failures, []

    def get(self, dataset_id, offset, limit, attempt):
        self.calls.append((offset, attempt))
        if attempt <= self.failures:
            raise OSError("made-up timeout")
        rows = [{"n": str(i)} for i in range(offset, min(offset + limit, self.total))]
        return json.dumps(rows if offset % 2 == 0 else {"results": rows})


def test_retries_wait_with_doubling_back_off():
    waits = []
    records = paged_rest.fetch_page(FlakyTransport(3, 3), "ds", 0, 10, 4, 2.0, sleep=waits.append)
    assert len(records) == 3 and waits == [2.0, 4.0, 8.0]
    with pytest.raises(paged_rest.FetchError):
        paged_rest.fetch_page(FlakyTransport(3, 4), "ds", 0, 10, 4, 2.0, sleep=waits.append)


@pytest.mark.parametrize("total", [0, 499, 500, 1001])
def test_serial_walk_requests(total):
    transport = FlakyTransport(total, 0)
    reader = paged_rest.PagedRestReader({"dataset_id": "ds", "page_size": "500", "pause": "0"})
    reader._transport = lambda: transport
    rows = list(reader.read(paged_rest.InputPartition(0)))
    assert [r[3] for r in rows] == list(range(total))
    assert len(transport.calls) == {0: 1, 499: 1, 500: 2, 1001: 3}[total]


def test_http_requests_name_dataset_and_page(monkeypatch):
    asked = []

    def urlopen(url, timeout):
        asked.append((url, timeout))
        return io.BytesIO(b'[{"made": "up"}]')

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    body = paged_rest.HttpTransport("https://example.org/{dataset_id}", 30.0).get("ds", 500, 100, 1)
    assert json.loads(body) == [{"made": "up"}]
    assert asked == [("https://example.org/ds?limit=100&offset=500", 30.0)]


def test_download_saves_every_dataset_it_can(spark, tmp_path):
    """Made-up pages served from files whose names are the requests; one dataset is missing, one not configured."""
    pages = {("good", 0): [{"b": "1", "a": None}, {"c": "x,y"}], ("good", 2): [{"a": "3"}], ("none", 0): []}
    for (name, offset), records in pages.items():
        (tmp_path / f"{name}?limit=2&offset={offset}").write_text(json.dumps(records))
    registry = spark.createDataFrame(
        [("first", "gone", 2), ("second", "good", 2), ("third", "none", 2), ("fourth", "REPLACE_WITH_ID", 2)],
        "dataset_name string, dataset_id string, page_size int")
    got = snapshots.download_snapshots(spark, registry, f"{tmp_path}/out", "20250101_000000",
                                       base_url=f"file://{tmp_path}/{{dataset_id}}", attempts=1, pause=0)
    assert {r.dataset_name: (r.status, r.records, r.snapshot, r.error is None) for r in got.collect()} == {
        "first": ("failed", 0, None, False), "second": ("saved", 3, "second_20250101_000000", True),
        "third": ("empty", 0, None, True), "fourth": ("skipped", 0, None, True)}
    saved = spark.read.option("header", True).csv(f"{tmp_path}/out/second_20250101_000000.csv").fillna("")
    assert sorted(map(tuple, saved.select("a", "b", "c").collect())) == [("", "", "x,y"), ("", "1", ""), ("3", "", "")]
    lines = spark.read.text(f"{tmp_path}/out/second_20250101_000000.json").collect()
    assert {"b": "1", "a": None} in [json.loads(r.value) for r in lines] and len(lines) == 3
