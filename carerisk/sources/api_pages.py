"""Captured responses of the paged hospital-data API.

A dataset run (dataset id, run stamp) is pulled page by page with ``limit``
and ``offset``; each request attempt is one row of the captured pages table
(status, error, JSON body).  A page body is either a bare JSON array of
records or an object whose ``results`` field holds the array.

The page walk of a run visits offsets 0, L, 2L, ... and stops at the first
page holding fewer than L records; it is complete when every visited offset
has a successful attempt.  Completeness is decided with aggregates per run
(no run is ever collected to the driver), and records are exploded from the
chosen pages in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carerisk.session import shared_dir
from carerisk.sources.page_bodies import count_page_records, parse_page_records

RUN_KEY = ("dataset_id", "run_stamp")


def page_counts(pages: DataFrame) -> DataFrame:
    """One narrow row per run and page offset: attempts, times, and the chosen attempt.

    The highest succeeding attempt is chosen; ``chosen`` holds its number and its
    record count, NULL when none succeeded.  The rows are stored in the shared
    folder, so every later decision on the run costs no parsing of bodies.
    """
    count = count_page_records(F.when(F.col("http_status") == 200, F.col("body")))
    attempts = pages.select(*RUN_KEY, "page_offset", "page_limit", "attempt", "requested_at", "http_status",
                            count.alias("records"))
    shared_dir(pages.sparkSession)
    return attempts.groupBy(*RUN_KEY, "page_offset").agg(
        F.min("page_limit").alias("page_limit"), F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.coalesce(F.col("http_status") != 200, F.lit(True))).alias("failed_attempts"),
        F.min("requested_at").alias("first_request_at"), F.max("requested_at").alias("last_request_at"),
        F.max(F.when(F.col("records").isNotNull(), F.struct("attempt", "records"))).alias("chosen"),
    ).checkpoint()


def run_outcomes(counts: DataFrame) -> DataFrame:
    """Per run of ``page_counts``: page limit, last offset of the walk, its records, and whether it completed.

    With L the run's page limit, the walk ends at the smallest offset that is
    a multiple of L and holds fewer than L records; it is complete when every
    multiple of L below that offset has a successful, full page.
    """
    limits = counts.groupBy(*RUN_KEY).agg(F.min("page_limit").alias("limit"))
    on_walk = counts.join(limits, list(RUN_KEY)).filter(
        F.col("chosen").isNotNull() & (F.col("page_offset") % F.col("limit") == 0))
    ends = on_walk.filter(F.col("chosen.records") < F.col("limit")).groupBy(*RUN_KEY).agg(
        F.min("page_offset").alias("end_offset"))
    walked = on_walk.join(ends, list(RUN_KEY)).filter(F.col("page_offset") <= F.col("end_offset"))
    totals = walked.groupBy(*RUN_KEY).agg(
        F.first("end_offset").alias("end_offset"), F.count(F.lit(1)).alias("_pages"),
        F.sum("chosen.records").alias("records"))
    complete = F.coalesce((F.col("_pages") - 1) * F.col("limit") == F.col("end_offset"), F.lit(False))
    return limits.join(totals, list(RUN_KEY), "left").select(
        *RUN_KEY, "limit", "end_offset", complete.alias("complete"),
        F.when(complete, F.col("records")).otherwise(F.lit(0)).cast("long").alias("records"))


def unwrap_api_pages(pages: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One row per record of every completed run, with its place in the run.

    ``counts`` are the pages' ``page_counts``, when the caller has them already.
    """
    counts = counts if counts is not None else page_counts(pages)
    walked = counts.join(run_outcomes(counts).filter(F.col("complete")), list(RUN_KEY)).filter(
        (F.col("page_offset") <= F.col("end_offset")) & (F.col("page_offset") % F.col("limit") == 0))
    chosen = walked.select(*RUN_KEY, "page_offset", "chosen.attempt")
    bodies = pages.filter(F.col("http_status") == 200).select(*RUN_KEY, "page_offset", "attempt", "body")
    bodies = bodies.join(chosen, [*RUN_KEY, "page_offset", "attempt"])
    exploded = bodies.select(*RUN_KEY, "page_offset",
                             F.posexplode(parse_page_records(F.col("body"))).alias("record_index", "record"))
    return exploded.select(*RUN_KEY, "page_offset", F.col("record_index").cast("int").alias("record_index"),
                           (F.col("page_offset") + F.col("record_index")).alias("record_number"), "record")


def page_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Per run: pages, attempts, failures, retries, timing, outcome and records."""
    counts = page_counts(pages)
    stats = counts.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("attempts").alias("attempts"),
        F.sum("failed_attempts").alias("failed_attempts"), F.count_if(F.col("attempts") > 1).alias("retried_pages"),
        F.min("first_request_at").alias("first_request_at"), F.max("last_request_at").alias("last_request_at"))
    return stats.join(run_outcomes(counts), list(RUN_KEY)).select(
        *stats.columns, F.when(F.col("complete"), F.lit("complete")).otherwise(F.lit("incomplete")).alias("outcome"),
        "records")


def run_headers(records: DataFrame) -> DataFrame:
    """Per run, the union of its record keys (one row per key)."""
    return records.select(*RUN_KEY, F.explode(F.map_keys("record")).alias("column_name")).distinct()


def flatten_records(records: DataFrame) -> DataFrame:
    """One value per record and header column; a missing key or a NULL value gives ''."""
    headers = run_headers(records)
    joined = records.select(*RUN_KEY, "record_number", "record").join(headers, list(RUN_KEY))
    value = F.coalesce(F.try_element_at(F.col("record"), F.col("column_name")), F.lit(""))
    return joined.select(*RUN_KEY, "record_number", "column_name", value.alias("value"))
