"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

RAW_TABLES = ("hospital_info", "readmission_records", "api_pages", "dataset_registry",
              "dashboard_selections", "payment_adjustments")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the raw tables of ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def norm(value):
    """A comparable, hashable form of a value from either engine."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return ("f", value)
    if isinstance(value, decimal.Decimal):
        return ("d", value.normalize())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def as_multiset(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, root: str, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB result (columns, then rows)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols
    if ordered:
        assert [tuple(norm(v) for v in r) for r in s_rows] == [tuple(norm(v) for v in r) for r in d_rows]
    else:
        s, d = as_multiset(s_rows), as_multiset(d_rows)
        if s != d:
            only_s = [r for r in s if r not in d][:5]
            only_d = [r for r in d if r not in s][:5]
            raise AssertionError(f"{len(s)} vs {len(d)} rows; spark only {only_s}; duckdb only {only_d}")
