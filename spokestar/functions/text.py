"""Text cleaning used by the staging layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and carriage returns stay.

    Spark's ``trim`` removes exactly the space character, which is the
    behaviour the warehouse keeps for names and cities.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col)


def full_name_sql(first: str, last: str) -> str:
    """``trim(first || ' ' || last)``; NULL when either part is NULL.

    ``concat`` propagates NULL, unlike ``concat_ws``, which is what makes a
    missing name part give a missing full name.  Inner spaces stay.
    """
    return f"trim(concat({first}, ' ', {last}))"


def full_name(first: str, last: str) -> Column:
    """Column form of :func:`full_name_sql` over column names."""
    return F.expr(full_name_sql(first, last))


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
