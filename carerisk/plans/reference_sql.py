"""DuckDB statements that restate what some jobs compute.

Each ``<name>.sql`` file beside the job code is a plain SQL statement over
the raw tables or over the star tables ``dim_hospital``,
``fact_measure_summary`` and ``fact_readmission_detail``; the star tables are
supplied by ``star_schema.sql``, a restatement of the load.  Tests run these
statements in DuckDB over the same Parquet tables and compare the results
with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("carerisk.plans", "carerisk.streaming", "carerisk.sources")
_SHARED = ("star_schema.sql",)


def _read(file_name: str) -> str:
    for package in _PACKAGES:
        entry = resources.files(package).joinpath(file_name)
        if entry.is_file():
            return entry.read_text(encoding="utf-8")
    raise FileNotFoundError(file_name)


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            name = entry.name
            if name.endswith(".sql") and name not in _SHARED:
                names.append(name[: -len(".sql")])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job ``name`` over the raw tables."""
    body = _read(f"{name}.sql").strip().rstrip(";")
    star = _read("star_schema.sql").strip()
    return f"WITH\n{star}\nSELECT * FROM (\n{body}\n) AS result"
