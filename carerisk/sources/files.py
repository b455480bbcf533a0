"""Small file operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark output folder was committed (holds ``_SUCCESS``)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file: write a sibling, then rename it over the target in one step."""
    target, fs = _fs(spark, path)
    tmp, _ = _fs(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(target), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The first line of a small text file, or None when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; the target must not exist."""
    src, fs = _fs(spark, source)
    dst, _ = _fs(spark, target)
    if fs.exists(dst) or not fs.rename(src, dst):
        raise FileExistsError(f"cannot move {source} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made itself in this process."""
    made, fs = _fs(spark, folder)
    fs.delete(made, True)


class Workspace:
    """A new folder that is removed, with all it holds, when the ``with`` block ends."""

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.path = f"{parent.rstrip('/')}/_writing-{uuid.uuid4().hex}"

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        remove(self.spark, self.path)
