"""Tables that are replaced bucket by bucket.

A table is partitioned by a hash bucket of its key.  Rewriting some buckets puts
new versions of them in a folder of their own; a small file that names each
bucket's version is replaced last, so a stop at any point leaves the table as it
was.  Work and storage follow the buckets that change, not the table.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.sources import files

BUCKET = "_bucket"
VERSION = "_version"
MIN_BUCKETS = 64
BUCKET_BYTES = 128 << 20  # input for each bucket, when there is more than the fewest buckets hold

#: Versions of a bucket that stay beside the current one, for readers that began with them.
KEPT_VERSIONS = 2

# Folders of each bucket that this process wrote, oldest first.  Only these are ever removed.
_own_folders: dict[tuple[str, int], deque[str]] = defaultdict(deque)


def bucket_count(spark: SparkSession, folder: str, input_bytes: int = 0) -> int:
    """The number of buckets that all tables under ``folder`` share.

    The first call that knows the input's size fixes it; until then it is the smallest number.
    """
    path = f"{folder.rstrip('/')}/_BUCKETS"
    stored = files.read_text(spark, path)
    if stored is None and input_bytes:
        stored = str(max(MIN_BUCKETS, -(-input_bytes // BUCKET_BYTES)))
        files.write_text(spark, path, stored)
    return int(stored or MIN_BUCKETS)


def bucket_of(buckets: int, *keys: Column | str) -> Column:
    """The bucket of a key; a missing value counts as an empty text."""
    columns = [F.col(key) if isinstance(key, str) else key for key in keys]
    return F.pmod(F.xxhash64(*[F.coalesce(c, F.lit("")) for c in columns]), F.lit(buckets)).cast("int")


def _versions(spark: SparkSession, path: str) -> dict[str, str]:
    """The current version of every bucket that the table has."""
    return json.loads(files.read_text(spark, f"{path}/_CURRENT") or "{}")


def read_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The current buckets of a table, or None before anything was written."""
    current = _versions(spark, path)
    if not current:
        return None
    folders = [f"{path}/{VERSION}={version}/{BUCKET}={bucket}" for bucket, version in current.items()]
    return spark.read.option("basePath", path).parquet(*folders).drop(VERSION)


def replace_buckets(spark: SparkSession, df: DataFrame, path: str, touched: list[int]) -> None:
    """Write new versions of the touched buckets, each of which has a row, then make them the current ones.

    Versions that this process wrote are removed once :data:`KEPT_VERSIONS` newer ones were replaced too.
    """
    version = uuid.uuid4().hex
    df.write.partitionBy(BUCKET).parquet(f"{path}/{VERSION}={version}")
    current = _versions(spark, path) | {str(bucket): version for bucket in touched}
    files.write_text(spark, f"{path}/_CURRENT", json.dumps(current))
    for bucket in touched:
        own = _own_folders[path, bucket]
        own.append(f"{path}/{VERSION}={version}/{BUCKET}={bucket}")
        while len(own) > KEPT_VERSIONS + 1:
            files.remove(spark, own.popleft())


def with_markers(df: DataFrame, touched: list[int]) -> DataFrame:
    """Add a row of NULLs to each touched bucket, so that one which lost all its rows is still replaced."""
    marker = df.sparkSession.createDataFrame([(b,) for b in touched], f"{BUCKET} int")
    return df.unionByName(marker, allowMissingColumns=True)
