"""Emit dataset runs from a stream of captured page attempts once their page walk completes.

Attempts and records are kept in buckets of whole runs.  A micro-batch adds its
attempts to the buckets it touches and walks the pages of the runs there anew;
the records of complete runs replace the bucket's records.  A run is therefore
emitted whole or not at all, one that a later attempt makes incomplete goes
again, and the store after the last batch equals the batch unwrapping of all attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.sources.api_pages import RUN_KEY, unwrap_api_pages
from carerisk.sources.buckets import BUCKET, bucket_count, bucket_of, read_state, replace_buckets, with_markers
from carerisk.streaming.upsert import raw_stream, run_available


def stream_page_ingest(spark: SparkSession, root: str, work: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    base = work.rstrip("/")
    attempts, store = f"{base}/attempts", f"{base}/records"
    bucket = bucket_of(bucket_count(spark, base), *RUN_KEY)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn(BUCKET, bucket)
        touched = sorted(r[0] for r in batch.select(BUCKET).distinct().collect())
        if not touched:
            return
        earlier = read_state(spark, attempts)
        if earlier is not None:
            batch = earlier.filter(F.col(BUCKET).isin(touched)).unionByName(batch)
        replace_buckets(spark, batch.dropDuplicates(["page_id"]), attempts, touched)
        runs = read_state(spark, attempts).filter(F.col(BUCKET).isin(touched))
        records = unwrap_api_pages(runs).withColumn(BUCKET, bucket)
        replace_buckets(spark, with_markers(records, touched), store, touched)

    run_available(raw_stream(spark, root, "api_pages", max_files_per_trigger).writeStream.foreachBatch(apply),
                  f"{base}/checkpoints/api_pages")
    stored = read_state(spark, store)
    if stored is None:
        return unwrap_api_pages(spark.read.parquet(f"{root.rstrip('/')}/api_pages*.parquet").limit(0))
    return stored.filter(F.col("record_index").isNotNull()).drop(BUCKET)
