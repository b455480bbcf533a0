"""Cleaning and parsing of raw, all-string record values.

Raw records arrive as text with padding, varying case and several spellings
of "missing".  Every expression here is a built-in Spark expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every raw value.
WHITESPACE = " \t\n\r\f\u000b"

# Values that mean "missing" in the facility records, compared after
# trimming and ignoring case.
NULL_MARKERS = ("", "Not Available", "N/A")

# The readmission records also suppress small counts with this marker.
READMISSION_NULL_MARKERS = NULL_MARKERS + ("Too Few to Report",)

RAW_DATE_FORMAT = "MM/dd/yyyy"
SNAPSHOT_STAMP_FORMAT = "yyyyMMdd_HHmmss"

SMALLINT_MAX = 32767
INT_MIN, INT_MAX = -2147483648, 2147483647


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove white space from both ends."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def clean_text(c: Column | str, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """Trimmed value, or NULL when it is a missing-value marker (any case)."""
    s = strip(c)
    upper_markers = [m.upper() for m in markers]
    return F.when(F.upper(s).isin(*upper_markers), F.lit(None).cast("string")).otherwise(s)


def stamp_to_timestamp(c: Column | str) -> Column:
    """A ``yyyyMMdd_HHmmss`` run stamp (UTC) as a timestamp, whatever the session time zone.

    NULL when the stamp does not have that form.
    """
    s = col_(c)
    ok = s.rlike(r"^[0-9]{8}_[0-9]{6}$")
    parts = [F.substring(s, start, length).cast("int") for start, length in
             ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))]
    return F.when(ok, F.try_make_timestamp(*parts, timezone=F.lit("UTC")))


# --------------------------------------------------------------------------
# The same expressions as SQL text.  Wide projections (dozens of columns)
# are built from these and passed to ``selectExpr`` / ``F.expr`` in one call,
# which keeps plan construction cheap on the driver.
# --------------------------------------------------------------------------

WHITESPACE_SQL = "concat(' ', char(9), char(10), char(13), char(12), char(11))"
WHOLE_NUMBER_SQL = "'^[+-]?[0-9]+$'"
DECIMAL_NUMBER_SQL = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"
RAW_DATE_SQL = "'^[0-9]{2}/[0-9]{2}/[0-9]{4}$'"


def q(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_sql(value: str) -> str:
    return f"btrim({value}, {WHITESPACE_SQL})"


def clean_sql(value: str, markers: tuple[str, ...] = NULL_MARKERS) -> str:
    """SQL for :func:`clean_text` of the SQL expression ``value``."""
    listed = ", ".join(sql_str(m.upper()) for m in markers)
    return (f"CASE WHEN upper({strip_sql(value)}) IN ({listed}) THEN CAST(NULL AS STRING) "
            f"ELSE {strip_sql(value)} END")


def parse_whole_sql(value: str, lo: int, hi: int, type_name: str) -> str:
    wide = f"try_cast({value} AS DECIMAL(38,0))"
    return (f"CASE WHEN {value} RLIKE {WHOLE_NUMBER_SQL} AND {wide} BETWEEN {lo} AND {hi} "
            f"THEN CAST({wide} AS {type_name}) END")


def parse_decimal_sql(value: str, precision: int = 6, scale: int = 4) -> str:
    return f"CASE WHEN {value} RLIKE {DECIMAL_NUMBER_SQL} THEN try_cast({value} AS DECIMAL({precision},{scale})) END"


def parse_raw_date_sql(value: str) -> str:
    return f"CASE WHEN {value} RLIKE {RAW_DATE_SQL} THEN try_to_date({value}, {sql_str(RAW_DATE_FORMAT)}) END"


def parse_yes_no_sql(value: str) -> str:
    return f"CASE upper({value}) WHEN 'YES' THEN true WHEN 'NO' THEN false END"
