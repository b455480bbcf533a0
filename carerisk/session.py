"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "carerisk",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    AQE is on so that shuffle partition counts, join strategies (broadcast
    only when the runtime size is below the threshold) and skewed join
    partitions are re-planned from real statistics.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Jobs that write tables or checkpoints put them under
    ``spark.checkpoint.dir``.  When the setting is missing on a local
    session (tests, a laptop) a fresh temporary folder is created and
    registered as the checkpoint directory; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    The same setting gives the same folder in every application, so jobs find
    what earlier runs kept.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and sc.getCheckpointDir():
        # Spark adds a new folder for each application to the directory it was given.
        base = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="carerisk-")
        sc.setCheckpointDir(base)
    path = base.rstrip("/")
    for part in parts:
        path = f"{path}/{part}"
    return path
