"""Keep the star tables current while raw records stream in.

Raw facility and readmission records arrive as files (any batch sizes, any
arrival order).  Each micro-batch is merged into a *snapshot state*: for
every facility, the distinct cleaned rows of the newest snapshot seen so
far.  Merging is "keep the newest snapshot, take the union of its rows", so
it is associative, commutative and idempotent: the state after all batches
is the same whatever the batch boundaries or order, a late row of an older
snapshot changes nothing, and re-running a batch after a failure never applies
it twice.  The star tables are derived from the state exactly as the batch
load derives them from the raw tables.

The readmission state also counts the raw rows that each of its rows stands for, as the
quarantine reports them.  The counts are kept per batch, so a batch that runs again
replaces its own counts.

State and results are tables in hash buckets of the facility id (see
:mod:`carerisk.sources.buckets`).  A batch reads and rewrites only the buckets it
touches, and a stop at any point leaves the table of the last whole batch.
Streaming progress is checkpointed by Structured Streaming under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.functions.numeric import round_ratio
from carerisk.operators.latest import latest_snapshot_rows
from carerisk.plans import analyses, load
from carerisk.sources.buckets import BUCKET, MIN_BUCKETS, bucket_count, bucket_of, read_state, replace_buckets, with_markers

BATCH = "_batch"
RAW_ROWS = "raw_rows"


def merge_snapshot_rows(spark: SparkSession, cleaned_batch: DataFrame, state_path: str, buckets: int = MIN_BUCKETS,
                        batch_id: int | None = None) -> list[int]:
    """Merge cleaned rows (arrival time dropped) into the snapshot state; return touched buckets.

    With a ``batch_id``, the state holds a row once for each batch that brought it, with
    the number of times it came there in ``raw_rows``.
    """
    batch = cleaned_batch.withColumn(BUCKET, bucket_of(buckets, "facility_id"))
    touched = sorted(r[0] for r in batch.select(BUCKET).distinct().collect())
    if not touched:
        return []
    if batch_id is not None:
        batch = latest_snapshot_rows(batch, "facility_id", count_col=None, repeats_col=RAW_ROWS).withColumn(
            BATCH, F.lit(batch_id).cast("long"))
    state = read_state(spark, state_path)
    rows = batch
    if state is not None:
        held = state.filter(F.col(BUCKET).isin(touched))
        if batch_id is not None:
            held = held.filter(F.col(BATCH) != batch_id)
        rows = held.unionByName(batch)
    merged = latest_snapshot_rows(rows, "facility_id", count_col=None)
    replace_buckets(spark, merged, state_path, touched)
    return touched


def dim_from_state(hospital_state: DataFrame) -> DataFrame:
    """The facility dimension (without load time) from the facility snapshot state."""
    chosen = latest_snapshot_rows(hospital_state.drop(BUCKET), "facility_id")
    assessed = load.assess_chosen_hospitals(chosen)
    return load.typed_dim(assessed.filter(F.col("reject_reason").isNull()), None).drop("loaded_at")


def detail_from_state(readmission_state: DataFrame, dim: DataFrame) -> DataFrame:
    """The readmission fact from the readmission snapshot state and a dimension."""
    chosen = latest_snapshot_rows(readmission_state.drop(BUCKET, BATCH, RAW_ROWS), "facility_id", count_col=None)
    assessed = load.assess_chosen_readmissions(chosen, dim)
    return load.typed_detail(assessed.filter(F.col("reject_reason").isNull()))


def detail_quarantine_from_state(readmission_state: DataFrame, dim: DataFrame) -> DataFrame:
    """The rejected rows of the readmission snapshot state, with how many raw rows each stands for."""
    rows = readmission_state.drop(BUCKET, BATCH).repartition("facility_id")
    chosen = rows.groupBy(*[c for c in rows.columns if c != RAW_ROWS]).agg(F.sum(RAW_ROWS).alias(RAW_ROWS))
    return load.detail_quarantine(load.assess_chosen_readmissions(chosen, dim))


# --------------------------------------------------------------------------
# Running the streams
# --------------------------------------------------------------------------

def raw_stream(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the tables named ``<table>*.parquet`` in ``root``, single files or folders of part files."""
    path = f"{root.rstrip('/')}/{table}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(query_builder, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (restartable)."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_hospital_state(spark: SparkSession, root: str, state_path: str, work: str,
                          max_files_per_trigger: int | None = None, on_batch=None) -> None:
    """Merge the facility record stream into the facility snapshot state."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        cleaned = load.clean_hospital_info(batch).drop("received_at")
        touched = merge_snapshot_rows(spark, cleaned, state_path, bucket_count(spark, work))
        if on_batch:
            on_batch(batch_id, touched)

    stream = raw_stream(spark, root, "hospital_info", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(apply), f"{work}/checkpoints/hospital_info")


def stream_readmission_state(spark: SparkSession, root: str, state_path: str, work: str,
                             max_files_per_trigger: int | None = None, on_batch=None) -> None:
    """Merge the readmission record stream into the readmission snapshot state."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        cleaned = load.clean_readmission_records(batch).drop("received_at")
        touched = merge_snapshot_rows(spark, cleaned, state_path, bucket_count(spark, work), batch_id)
        if on_batch:
            on_batch(batch_id, touched)

    stream = raw_stream(spark, root, "readmission_records", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(apply), f"{work}/checkpoints/readmission_records")


def refresh_tier_buckets(spark: SparkSession, work: str, touched: list[int]) -> None:
    """Recompute the tier table for the touched facility buckets from both states."""
    hospitals = read_state(spark, f"{work}/state/hospital_info")
    readm = read_state(spark, f"{work}/state/readmission_records")
    if hospitals is None or readm is None or not touched:
        return
    hospitals = hospitals.filter(F.col(BUCKET).isin(touched))
    readm = readm.filter(F.col(BUCKET).isin(touched))
    dim = dim_from_state(hospitals)
    detail = detail_from_state(readm, dim)
    tiers = analyses.risk_tiers_unordered(dim, detail).withColumn(BUCKET, bucket_of(bucket_count(spark, work), "facility_id"))
    replace_buckets(spark, with_markers(tiers, touched), f"{work}/tiers", touched)


def refresh_dim_buckets(spark: SparkSession, work: str, touched: list[int]) -> None:
    """Recompute the facility dimension for the touched facility buckets."""
    if not touched:
        return
    hospitals = read_state(spark, f"{work}/state/hospital_info").filter(F.col(BUCKET).isin(touched))
    dim = dim_from_state(hospitals).withColumn(BUCKET, bucket_of(bucket_count(spark, work), "facility_id"))
    replace_buckets(spark, with_markers(dim, touched), f"{work}/dim", touched)


def read_dim(spark: SparkSession, work: str) -> DataFrame:
    return read_state(spark, f"{work}/dim").filter(F.col("facility_id").isNotNull()).drop(BUCKET)


def refresh_fact_buckets(spark: SparkSession, work: str, touched: list[int]) -> None:
    """Recompute the readmission fact and its quarantine for the touched facility buckets."""
    hospitals = read_state(spark, f"{work}/state/hospital_info")
    readm = read_state(spark, f"{work}/state/readmission_records")
    if hospitals is None or readm is None or not touched:
        return
    dim = dim_from_state(hospitals.filter(F.col(BUCKET).isin(touched)))
    readm = readm.filter(F.col(BUCKET).isin(touched))
    fact = detail_from_state(readm, dim).withColumn(BUCKET, bucket_of(bucket_count(spark, work), "facility_id"))
    replace_buckets(spark, with_markers(fact, touched), f"{work}/fact", touched)
    rejected = detail_quarantine_from_state(readm, dim).withColumn(BUCKET, bucket_of(bucket_count(spark, work), "facility_id"))
    replace_buckets(spark, with_markers(rejected, touched), f"{work}/quarantine", touched)


def read_fact(spark: SparkSession, work: str) -> DataFrame:
    fact = read_state(spark, f"{work}/fact")
    return fact.filter(F.col("facility_id").isNotNull() | F.col("measure_name").isNotNull()).drop(BUCKET)


def read_tiers(spark: SparkSession, work: str) -> DataFrame:
    tiers = read_state(spark, f"{work}/tiers")
    return tiers.filter(F.col("facility_id").isNotNull()).drop(BUCKET)


def refresh_exposure(spark: SparkSession, work: str, touched: list[int]) -> None:
    """Update per-facility state exposure for touched buckets, then the per-state table."""
    hospitals = read_state(spark, f"{work}/state/hospital_info")
    readm = read_state(spark, f"{work}/state/readmission_records")
    if hospitals is None or readm is None or not touched:
        return
    dim = dim_from_state(hospitals.filter(F.col(BUCKET).isin(touched)))
    detail = detail_from_state(readm.filter(F.col(BUCKET).isin(touched)), dim)
    per_facility = (detail.filter(F.col("excess_readmission_ratio").isNotNull())
                    .groupBy("state", "facility_id")
                    .agg(F.max(F.col("excess_readmission_ratio") > analyses.OVER_EXPECTED).alias("at_risk"))
                    .withColumn(BUCKET, bucket_of(bucket_count(spark, work), "facility_id")))
    replace_buckets(spark, with_markers(per_facility, touched), f"{work}/exposure_facilities", touched)
    facilities = read_state(spark, f"{work}/exposure_facilities").filter(F.col("facility_id").isNotNull())
    states = facilities.groupBy("state").agg(
        F.count(F.lit(1)).alias("hospitals_reporting"), F.count_if("at_risk").alias("hospitals_at_risk"))
    out = states.select("state", "hospitals_reporting", "hospitals_at_risk",
                        round_ratio(F.lit(100) * F.col("hospitals_at_risk"), F.col("hospitals_reporting"), 1)
                        .alias("pct_hospitals_at_risk"))
    replace_buckets(spark, with_markers(out.withColumn(BUCKET, F.lit(0)), [0]), f"{work}/state_exposure", [0])


def read_exposure(spark: SparkSession, work: str) -> DataFrame:
    return read_state(spark, f"{work}/state_exposure").filter(F.col("hospitals_reporting").isNotNull()).drop(BUCKET)
