"""Type and length rules of the star schema's typed columns.

Each raw string column that fills a typed star column has a rule.  A rule
turns a cleaned value into a violation reason -- ``too_long``,
``unparsable`` or ``out_of_range`` -- or NULL when the value is acceptable.
NULL is never a violation here; required fields are checked separately.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from carerisk.functions.cleaning import (
    DECIMAL_NUMBER_SQL, INT_MAX, INT_MIN, SMALLINT_MAX, WHOLE_NUMBER_SQL, parse_raw_date_sql, q,
)
from carerisk.sources.tables import GROUP_COUNT_FIELDS, MEASURE_GROUPS

@dataclass(frozen=True)
class ColumnRule:
    """How one raw column must look to fit its typed star column."""

    name: str
    kind: str = "text"  # text, state, yes_no, rating, count, int, decimal, date
    max_length: int | None = None


# Facility attributes; lengths are the VARCHAR/CHAR sizes of dim_hospital.
HOSPITAL_RULES = (
    ColumnRule("facility_id", max_length=10),
    ColumnRule("facility_name"),
    ColumnRule("address"),
    ColumnRule("citytown", max_length=100),
    ColumnRule("countyparish", max_length=100),
    ColumnRule("state", "state", 2),
    ColumnRule("zip_code", max_length=10),
    ColumnRule("telephone_number", max_length=20),
    ColumnRule("hospital_type", max_length=100),
    ColumnRule("hospital_ownership", max_length=100),
    ColumnRule("emergency_services", "yes_no"),
    ColumnRule("hospital_overall_rating", "rating"),
    ColumnRule("hospital_overall_rating_footnote"),
    ColumnRule("meets_criteria_for_birthing_friendly_designation", max_length=10),
)

# Measure-group counts of the facility records (smallint columns of the summary, never negative).
SUMMARY_RULES = tuple(
    ColumnRule(f"{group}_{field}", "count")
    for group in MEASURE_GROUPS for field in GROUP_COUNT_FIELDS
)

# Condition-level readmission values; lengths from fact_readmission_detail.
READMISSION_RULES = (
    ColumnRule("facility_id", max_length=10),
    ColumnRule("state", max_length=2),
    ColumnRule("measure_name", max_length=100),
    ColumnRule("excess_readmission_ratio", "decimal"),
    ColumnRule("predicted_readmission_rate", "decimal"),
    ColumnRule("expected_readmission_rate", "decimal"),
    ColumnRule("number_of_discharges", "int"),
    ColumnRule("number_of_readmissions", "int"),
    ColumnRule("start_date", "date"),
    ColumnRule("end_date", "date"),
    ColumnRule("footnote"),
)


def rule_violation_sql(rule: ColumnRule, value: str) -> str:
    """SQL for the violation reason of the cleaned SQL value ``value`` under ``rule``, or NULL."""
    checks: list[tuple[str, str]] = []
    wide = f"try_cast({value} AS DECIMAL(38,0))"
    if rule.max_length is not None:
        checks.append((f"length({value}) > {rule.max_length}", "too_long"))
    if rule.kind == "state":
        checks.append((f"NOT ({value} RLIKE '^[A-Za-z]{{2}}$')", "unparsable"))
    elif rule.kind == "yes_no":
        checks.append((f"upper({value}) NOT IN ('YES', 'NO')", "unparsable"))
    elif rule.kind in ("rating", "count", "int"):
        lo, hi = {"rating": (1, 5), "count": (0, SMALLINT_MAX), "int": (INT_MIN, INT_MAX)}[rule.kind]
        checks += [(f"NOT ({value} RLIKE {WHOLE_NUMBER_SQL})", "unparsable"),
                   (f"NOT coalesce({wide} BETWEEN {lo} AND {hi}, false)", "out_of_range")]
    elif rule.kind == "decimal":
        checks += [(f"NOT ({value} RLIKE {DECIMAL_NUMBER_SQL})", "unparsable"),
                   (f"try_cast({value} AS DECIMAL(6,4)) IS NULL", "out_of_range")]
    elif rule.kind == "date":
        checks.append((f"{parse_raw_date_sql(value)} IS NULL", "unparsable"))
    if not checks:
        return "CAST(NULL AS STRING)"
    whens = " ".join(f"WHEN {cond} THEN '{reason}'" for cond, reason in checks)
    return f"CASE WHEN {value} IS NULL THEN CAST(NULL AS STRING) {whens} ELSE CAST(NULL AS STRING) END"


def violations_sql(rules: tuple[ColumnRule, ...], value_of) -> str:
    """SQL for the array of ``(column_name, value, reason)`` of every violated rule of a row.

    ``value_of(name)`` gives the SQL of the cleaned value that is checked and reported.
    """
    items = ", ".join(
        f"named_struct('column_name', '{r.name}', 'value', {value_of(r.name)}, "
        f"'reason', {rule_violation_sql(r, value_of(r.name))})"
        for r in rules)
    return f"filter(array({items}), v -> v.reason IS NOT NULL)"


def violations(rules: tuple[ColumnRule, ...], value_of=q) -> Column:
    """:func:`violations_sql` as a column."""
    return F.expr(violations_sql(rules, value_of))
