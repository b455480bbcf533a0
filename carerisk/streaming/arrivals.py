"""Hourly arrival counts of raw readmission rows, maintained by a streaming aggregation.

Rows are counted in tumbling one-hour windows of their arrival time (UTC)
per snapshot.  There is no watermark: a late row is counted in its own
arrival hour and never dropped; the aggregation state holds one counter per
(hour, snapshot), which grows with time, not with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.streaming.upsert import raw_stream, run_available


def hourly_arrivals(stream: DataFrame) -> DataFrame:
    """Counts per arrival hour and snapshot (a streaming or batch DataFrame)."""
    return (stream.groupBy(F.window("received_at", "1 hour").alias("w"), "snapshot_stamp")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("w.start").alias("window_start"), "snapshot_stamp", "rows"))


def stream_hourly_arrivals(spark: SparkSession, root: str, work: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the arrival counts over every available file and return the result table."""
    out = f"{work.rstrip('/')}/hourly_arrivals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    counts = hourly_arrivals(raw_stream(spark, root, "readmission_records", max_files_per_trigger))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish),
                  f"{work.rstrip('/')}/checkpoints/hourly_arrivals")
    return spark.read.parquet(out)
