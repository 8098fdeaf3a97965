"""Exact percentages for quality-check results.

A percentage ``100 * part / whole`` rounded half away from zero to ``scale``
decimals equals ``(2 * 100 * 10**scale * part + whole) div (2 * whole)``
units of ``10**-scale`` for non-negative counts.  Computing it in integer
arithmetic avoids floating point and intermediate decimal rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div_sql(a: str, b: str) -> str:
    """Integer floor division of two non-negative long expressions."""
    return f"(cast({a} AS bigint) div cast({b} AS bigint))"


def exact_percent_sql(part: str, whole: str, scale: int = 2,
                      result_type: str = "decimal(5,2)") -> str:
    """``round(100 * part / whole, scale)``; NULL when ``whole`` is 0 or NULL.

    A result that does not fit ``result_type`` becomes NULL instead of failing.
    """
    factor = 2 * 100 * 10 ** scale
    units = int_div_sql(f"{factor} * ({part}) + ({whole})", f"2 * ({whole})")
    unit = f"{10 ** -scale:.{scale}f}BD" if scale else "1BD"
    return (f"CASE WHEN ({whole}) > 0 THEN try_cast(cast({units} AS decimal(30,0)) * {unit} "
            f"AS {result_type}) END")


def percent_or_zero_sql(part: str, whole: str) -> str:
    """Staging pass rate: :func:`exact_percent_sql`, but 0 for an empty table."""
    return f"coalesce({exact_percent_sql(part, whole)}, 0.00BD)"


def exact_percent(part: str, whole: str) -> Column:
    """Column form of :func:`exact_percent_sql`."""
    return F.expr(exact_percent_sql(part, whole))


def percent_or_zero(part: str, whole: str) -> Column:
    """Column form of :func:`percent_or_zero_sql`."""
    return F.expr(percent_or_zero_sql(part, whole))


def percent_or_null(part: str, whole: str) -> Column:
    """Warehouse issue percentage: :func:`exact_percent`, NULL for an empty table."""
    return exact_percent(part, whole)
