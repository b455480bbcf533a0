"""Read a dataset from the paged hospital-data service as a Spark data source.

The service pages by ``limit`` and ``offset`` and gives no total, so the end
is found by reaching it: the first page holding fewer than ``limit`` records.
The read is split into ``partitions`` input partitions; partition ``i`` of
``P`` fetches pages ``i, i + P, i + 2P, ...`` (offsets ``i * limit``, ...)
and stops at its own first short or empty page, so the pages are fetched in
parallel by executors and each record is emitted once with its offset.
(This assumes the dataset does not change during the read, and that only
its last page is short.)  ``P`` multiplies the request rate; keep it small
for a public service.

Every request is retried on any error -- HTTP 4xx included -- with waits of
``backoff``, ``2 * backoff``, ... seconds, at most ``attempts`` times; after
that the task fails, and with it the read of that dataset.  Between pages a
partition pauses ``pause`` seconds.

Requests are ``GET <base_url>?limit=..&offset=..``, where ``base_url`` is the
service's query address with ``{dataset_id}`` in place of the id.

Usage::

    register(spark)
    spark.read.format("paged_rest").option("dataset_id", "xxxx-xxxx").load()
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "dataset_id string, page_offset bigint, record_index int, record_number bigint, record map<string,string>"
PAGE_SIZE = 500  # the service's largest accepted page size
ATTEMPTS = 4
BACKOFF_SECONDS = 2.0
TIMEOUT_SECONDS = 30.0
PAUSE_SECONDS = 0.5


class FetchError(RuntimeError):
    """A page could not be fetched after every attempt."""


def records_of(doc) -> list[dict] | None:
    """The records of a decoded page: a bare array, or the ``results`` array of an object."""
    if isinstance(doc, dict):
        doc = doc.get("results")
    if isinstance(doc, list) and all(isinstance(r, dict) for r in doc):
        return doc
    return None


def as_text_map(record: dict) -> dict:
    """Record values as text: strings unchanged, NULL kept, anything else as JSON text."""
    return {k: (v if v is None or isinstance(v, str) else json.dumps(v)) for k, v in record.items()}


class HttpTransport:
    def __init__(self, base_url: str, timeout: float):
        self.base_url, self.timeout = base_url, timeout

    def get(self, dataset_id: str, offset: int, limit: int, attempt: int) -> str:
        url = self.base_url.format(dataset_id=dataset_id)
        query = urllib.parse.urlencode({"limit": limit, "offset": offset})
        with urllib.request.urlopen(f"{url}?{query}", timeout=self.timeout) as resp:
            return resp.read().decode("utf-8")


def fetch_page(transport, dataset_id: str, offset: int, limit: int, attempts: int, backoff: float,
               sleep=time.sleep) -> list[dict]:
    """One page's records, retrying every kind of failure with doubling waits."""
    last = None
    for attempt in range(1, attempts + 1):
        try:
            body = transport.get(dataset_id, offset, limit, attempt)
            records = records_of(json.loads(body))
            if records is None:
                raise ValueError("page body holds no record array")
            return records
        except Exception as exc:  # any request, status or decoding error is retried
            last = exc
            if attempt < attempts:
                sleep(backoff * (2 ** (attempt - 1)))
    raise FetchError(f"dataset {dataset_id} offset {offset}: {attempts} attempts failed: {last}")


class PagedRestReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.dataset_id = options["dataset_id"]
        self.limit = int(options.get("page_size", PAGE_SIZE))
        self.attempts = int(options.get("attempts", ATTEMPTS))
        self.backoff = float(options.get("backoff", BACKOFF_SECONDS))
        self.pause = float(options.get("pause", PAUSE_SECONDS))
        self.parts = int(options.get("partitions", 1))

    def partitions(self):
        return [InputPartition(i) for i in range(self.parts)]

    def _transport(self):
        return HttpTransport(self.options["base_url"],
                             float(self.options.get("timeout", TIMEOUT_SECONDS)))

    def read(self, partition):
        transport = self._transport()
        page = partition.value
        while True:
            offset = page * self.limit
            records = fetch_page(transport, self.dataset_id, offset, self.limit, self.attempts, self.backoff)
            for index, record in enumerate(records):
                yield (self.dataset_id, offset, index, offset + index, as_text_map(record))
            if len(records) < self.limit:
                return
            page += self.parts
            if self.pause > 0:
                time.sleep(self.pause)


class PagedRestDataSource(DataSource):
    """``spark.read.format("paged_rest")``: records of one dataset of the paged service."""

    @classmethod
    def name(cls) -> str:
        return "paged_rest"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return PagedRestReader(dict(self.options))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PagedRestDataSource)


def read_paged(spark: SparkSession, dataset_id: str, **options):
    """Records of one dataset; options as described in the module documentation."""
    register(spark)
    reader = spark.read.format("paged_rest").option("dataset_id", dataset_id)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
