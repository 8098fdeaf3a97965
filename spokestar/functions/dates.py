"""Calendar attributes of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_of_year_sunday_sql(d: str) -> str:
    """Week number with weeks starting on Sunday, 0 to 53.

    Days before the year's first Sunday are week 0 and that Sunday starts
    week 1 (2017-01-01 is 1, 2017-12-31 is 53, 2018-12-31 is 52).  This is not
    ISO ``weekofyear``.  ``dayofweek`` is 1 for Sunday, so
    ``(dayofyear + 7 - dayofweek) div 7`` counts the Sundays up to the day.
    """
    return f"cast((dayofyear({d}) + 7 - dayofweek({d})) div 7 AS int)"


def week_of_year_sunday(d: str) -> Column:
    """Column form of :func:`week_of_year_sunday_sql`."""
    return F.expr(week_of_year_sunday_sql(d))


def month_name(d: str) -> Column:
    """Full English month name, such as ``January``."""
    return F.expr(f"date_format({d}, 'MMMM')")
