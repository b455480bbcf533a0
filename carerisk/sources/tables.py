"""Scans of the raw Parquet tables and writes of derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOSPITAL_INFO = "hospital_info"
READMISSION_RECORDS = "readmission_records"
API_PAGES = "api_pages"
DATASET_REGISTRY = "dataset_registry"
DASHBOARD_SELECTIONS = "dashboard_selections"
PAYMENT_ADJUSTMENTS = "payment_adjustments"

MEASURE_GROUPS = ("mortality", "readmission", "safety", "patient_experience", "timely_effective")
GROUP_COUNT_FIELDS = ("facility_measure_count", "group_measure_count", "count_better",
                      "count_no_different", "count_worse")
GROUP_FIELDS = GROUP_COUNT_FIELDS + ("group_footnote",)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table by name from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as Parquet (overwrite replaces the previous contents)."""
    df.write.mode(mode).parquet(path)
