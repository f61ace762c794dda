"""Exact decimal rounding for shares, means and ratings.

Every share and mean in the reports is rounded half away from zero on the
exact value.  Spark's ``avg`` of a decimal first rounds to a fixed scale, and
floating-point division drifts, so neither is used: sums run over unscaled
integers (``long``) and one integer division applies the rounding.  The
expressions stay inside whole-stage codegen and are exact up to 4.6e18
unscaled units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def round_ratio(num: Column, den: Column, places: int, dtype: str) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` are integral columns.  NULL when either is NULL or
    ``den`` is 0.
    """
    scaled = num.cast("long") * F.lit(10 ** places).cast("long")
    den = den.cast("long")
    magnitude = _div(F.abs(scaled) * 2 + F.abs(den), F.abs(den) * 2)
    signed = F.when((scaled < 0) != (den < 0), -magnitude).otherwise(magnitude)
    value = signed.cast("decimal(20,0)") / F.lit(10 ** places).cast("decimal(20,0)")
    return F.when(den != 0, value.cast(dtype))


def pct(count: Column, total: Column, places: int = 2, dtype: str = "decimal(5,2)") -> Column:
    """100 x count / total, rounded half away from zero; NULL when total is 0."""
    return round_ratio(count.cast("long") * 100, total, places, dtype)


def unscaled(col: Column, scale: int) -> Column:
    """A decimal column of the given scale as its integer count of units."""
    return (col * F.lit(10 ** scale)).cast("long")


def exact_mean(col: Column, scale: int, places: int, dtype: str, times: int = 1) -> Column:
    """Aggregate: ``times`` x the exact mean of non-NULL decimals, rounded.

    ``scale`` is the column's decimal scale; NULL when no value is present.
    """
    return round_ratio(F.sum(unscaled(col, scale)) * times,
                       F.count(col) * (10 ** scale), places, dtype)


def count_where(cond: Column) -> Column:
    """Aggregate: number of rows where ``cond`` is true, 0 when none."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
