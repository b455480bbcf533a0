"""Exact rounding of ratios of integers.

Means and percentages in the reports are defined on exact values and rounded
half away from zero.  Averaging a decimal in Spark keeps a limited number of
places, and doubles cannot hold most decimal fractions, so both would round
some results wrongly.  These helpers keep an integer numerator and
denominator (decimals are scaled to integers first) and round with integer
arithmetic on ``decimal(38,0)``, which is exact for any group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def unscaled(c: Column, scale: int) -> Column:
    """A decimal with ``scale`` places as the integer ``c * 10^scale``."""
    return (c * F.lit(10 ** scale)).cast("long")


def _rounded_units(num: Column, den: Column, places: int) -> Column:
    """``round(num / den * 10^places)`` half away from zero, as an exact integer."""
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    twice = (F.lit(2 * 10 ** places).cast(_WIDE) * F.abs(n) + d).cast(_WIDE)
    step = (F.lit(2).cast(_WIDE) * d).cast(_WIDE)
    # floor(twice / step) with exact integer arithmetic: subtract the remainder
    # first so the decimal division below has no fraction to round.
    q = ((twice - twice % step) / step).cast(_WIDE)
    return F.when(d != 0, F.when(n < 0, -q).otherwise(q))


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    ``num`` and ``den`` are integer-valued; NULL when ``den`` is 0 or NULL.
    """
    return _rounded_units(num, den, places).cast("double") / F.lit(float(10 ** places))


def round_ratio_decimal(num: Column, den: Column, places: int, precision: int = 10) -> Column:
    """As :func:`round_ratio`, returned as ``decimal(precision, places)``."""
    units = _rounded_units(num, den, places)
    return (units / F.lit(10 ** places).cast(_WIDE)).cast(f"decimal({precision},{places})")


def mean_parts(value: Column, scale: int) -> tuple[Column, Column]:
    """Aggregates (sum of unscaled non-NULL values, their count) for an exact mean."""
    return F.sum(unscaled(value, scale)), F.count(value)


def exact_mean(total: Column, count: Column, scale: int, places: int) -> Column:
    """Mean ``total / (count * 10^scale)`` rounded to ``places``; NULL for no values."""
    return F.when(count > 0, round_ratio(total, count * F.lit(10 ** scale), places))


def exact_mean_decimal(total: Column, count: Column, scale: int, places: int,
                       precision: int = 10) -> Column:
    """As :func:`exact_mean`, returned as ``decimal(precision, places)``."""
    return F.when(count > 0, round_ratio_decimal(total, count * F.lit(10 ** scale), places, precision))


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as an unrounded double; NULL when ``whole`` is 0."""
    return F.when(whole != 0, (F.lit(100) * part).cast("double") / whole.cast("double"))
