"""Snapshot ingest: unwrap captured pages per dataset run and save JSON and CSV snapshots.

For every configured dataset and every captured run, the job decides a
status -- ``skipped`` (placeholder id), ``failed`` (no pages, or the page
walk did not complete), ``empty`` or ``saved`` -- and writes two snapshots
for each saved run:

* ``<dataset_name>_<run_stamp>.json/`` -- JSON Lines, one record per line,
  keys as delivered (NULL values kept, missing keys absent);
* ``<dataset_name>_<run_stamp>.csv/`` -- headered CSV whose header is the
  run's sorted union of record keys; a missing key or NULL is an empty cell.

All runs are written together, one job for each format, and then moved into place
one by one.  A snapshot folder holds Spark's ``_SUCCESS`` marker from the start and is
not rewritten, so a stopped ingest resumes where it left off.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.session import shared_dir
from carerisk.sources.api_pages import RUN_KEY, page_counts, run_outcomes, unwrap_api_pages
from carerisk.sources.files import Workspace, is_complete, move, write_text
from carerisk.sources.paged_rest import read_paged

PLACEHOLDER_PREFIX = "REPLACE_WITH"  # dataset ids not configured yet start with this

#: Records in one file of a snapshot.
FILE_RECORDS = 100_000


def snapshot_statuses(registry: DataFrame, counts: DataFrame) -> DataFrame:
    """One status row per registry dataset and run stamp in the captured pages' ``page_counts``."""
    stamps = counts.agg(F.array_sort(F.collect_set("run_stamp"))).scalar()
    grid = registry.select("dataset_name", "dataset_id", F.explode(stamps).alias("run_stamp"))
    joined = grid.join(run_outcomes(counts), list(RUN_KEY), "left")
    n = F.coalesce(F.col("records"), F.lit(0))
    status = (F.when(F.col("dataset_id").startswith(PLACEHOLDER_PREFIX), F.lit("skipped"))
              .when(F.col("complete").isNull() | ~F.col("complete"), F.lit("failed"))
              .when(n == 0, F.lit("empty"))
              .otherwise(F.lit("saved")))
    saved = status == "saved"
    return joined.select(
        "dataset_name", "run_stamp", status.alias("status"), F.when(saved, n).otherwise(F.lit(0)).alias("records"),
        F.when(saved, F.concat_ws("_", "dataset_name", "run_stamp")).alias("snapshot"), "dataset_id")


def _csv_line(cells: Column, alone: Column) -> Column:
    """A CSV line; cells with commas, quotes or line breaks are quoted, and so is an empty cell that stands ``alone``."""
    quoted = lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.array_join(F.transform(cells, lambda c: F.when(
        F.regexp_like(c, F.lit('[",\\r\\n]')) | (alone & (c == "")), quoted(c)).otherwise(c)), ",")


def json_lines(records: DataFrame) -> DataFrame:
    """One line for each record."""
    return records.select("run", "file", F.col("record_number").alias("line"), F.to_json("record").alias("value"))


def csv_lines(records: DataFrame) -> DataFrame:
    """One line for each record, with the run's header before the first one of each file."""
    keys = records.select("run", F.explode(F.map_keys("record")).alias("key")).distinct()
    headers = keys.groupBy("run").agg(F.array_sort(F.collect_list("key")).alias("header"))
    alone = F.size("header") == 1
    cells = F.transform("header", lambda k: F.coalesce(F.try_element_at("record", k), F.lit("")))
    lines = records.join(headers, "run").select("run", "file", F.col("record_number").alias("line"), _csv_line(cells, alone).alias("value"))
    first = records.select("run", "file").distinct().join(headers, "run").select(
        "run", "file", F.lit(-1).cast("long").alias("line"), _csv_line(F.col("header"), alone).alias("value"))
    return first.unionByName(lines)


def save_snapshots(spark: SparkSession, records: DataFrame, sizes: dict[str, int], out_root: str) -> None:
    """Write the JSON and CSV snapshots of many runs at once, except those that are complete already.

    ``records`` has snapshot, record_number and record; ``sizes`` gives the number of records of
    each snapshot to write.  Every file has a task of its own, whatever the sizes of the runs.
    """
    base = out_root.rstrip("/")
    for kind, lines in (("json", json_lines), ("csv", csv_lines)):
        todo = [name for name in sorted(sizes) if not is_complete(spark, f"{base}/{name}.{kind}")]
        if not todo:
            continue
        firsts = [0, *accumulate(-(-sizes[name] // FILE_RECORDS) for name in todo)]
        runs = spark.createDataFrame(list(zip(todo, range(len(todo)), firsts)), "snapshot string, run int, first long")
        some = records.join(runs, "snapshot").withColumn("file", (F.col("first") + F.expr(f"record_number DIV {FILE_RECORDS}")).cast("int"))
        placed = lines(some).repartitionById(firsts[-1], F.col("file")).sortWithinPartitions("run", "line")
        with Workspace(spark, base) as made:
            placed.select("run", "value").write.partitionBy("run").text(made)
            for run, name in enumerate(todo):
                write_text(spark, f"{made}/run={run}/_SUCCESS", "")
                move(spark, f"{made}/run={run}", f"{base}/{name}.{kind}")


def ingest_snapshots(spark: SparkSession, registry: DataFrame, pages: DataFrame, out_root: str,
                     counts: DataFrame | None = None, records: DataFrame | None = None) -> DataFrame:
    """Write the snapshots of every saved dataset run under ``out_root``; return the statuses.

    Pages are read twice, however many runs they hold: for their ``page_counts`` and for the
    records of complete runs, which are stored once and can be passed in when the caller has
    them.  The status table is small (datasets x runs) and is the only thing collected to
    the driver.
    """
    counts = counts if counts is not None else page_counts(pages)
    records = records if records is not None else unwrap_api_pages(pages, counts).checkpoint()
    statuses = snapshot_statuses(registry, counts)
    saved = statuses.filter(F.col("status") == "saved").select(*RUN_KEY, "snapshot", "records").collect()
    if saved:
        names = spark.createDataFrame([(r.dataset_id, r.run_stamp, r.snapshot) for r in saved],
                                      "dataset_id string, run_stamp string, snapshot string")
        save_snapshots(spark, records.join(names, list(RUN_KEY)), {r.snapshot: r.records for r in saved}, out_root)
    return statuses.drop("dataset_id")


def download_snapshots(spark: SparkSession, registry: DataFrame, out_root: str, run_stamp: str | None = None,
                       **options) -> DataFrame:
    """Fetch every configured dataset from the paged service and save its snapshots under ``out_root``.

    ``options`` are those of the paged reader (``base_url`` above all).  Each
    dataset is fetched once, into the shared folder, and both snapshots are
    written from there.  Returns one row per dataset: dataset_name, run_stamp,
    status (saved, empty, skipped or failed), records, snapshot and error.
    """
    run_stamp = run_stamp or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    shared_dir(spark)
    rows = []
    for dataset in registry.select("dataset_name", "dataset_id", "page_size").orderBy("dataset_name").collect():
        status, count, snapshot, problem = "skipped", 0, None, None
        if not dataset.dataset_id.startswith(PLACEHOLDER_PREFIX):
            try:
                records = read_paged(spark, dataset.dataset_id, page_size=dataset.page_size, **options).checkpoint()
                count = records.count()
                status = "saved" if count else "empty"
                if count:
                    snapshot = f"{dataset.dataset_name}_{run_stamp}"
                    save_snapshots(spark, records.withColumn("snapshot", F.lit(snapshot)), {snapshot: count}, out_root)
            except PySparkException as error:
                status, count, snapshot, problem = "failed", 0, None, str(error)
        rows.append((dataset.dataset_name, run_stamp, status, count, snapshot, problem))
    return spark.createDataFrame(
        rows, "dataset_name string, run_stamp string, status string, records long, snapshot string, error string")
