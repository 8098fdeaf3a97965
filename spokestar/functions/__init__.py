"""Scalar expressions shared by the operators.

Each helper comes in two forms: ``*_sql`` returns Spark SQL expression text
over column names (or other expression text), and the plain form returns the
parsed :class:`pyspark.sql.Column`.  Both compile to the same built-in
Catalyst expressions, which run inside whole-stage code generation and never
call back into Python.  Composing expression text and parsing it once keeps
the driver-side cost of building large check plans low.
"""

from spokestar.functions.codes import (STATE_LABEL_DEFAULT, STATE_LABELS, state_label,
                                       state_label_sql)
from spokestar.functions.dates import month_name, week_of_year_sunday, week_of_year_sunday_sql
from spokestar.functions.money import (line_amount, line_amount_sql, line_amount_unrounded_sql,
                                       line_sales, line_sales_sql)
from spokestar.functions.rates import (exact_percent, exact_percent_sql, int_div_sql,
                                       percent_or_null, percent_or_zero, percent_or_zero_sql)
from spokestar.functions.text import full_name, full_name_sql, trim_spaces

__all__ = [
    "STATE_LABELS",
    "STATE_LABEL_DEFAULT",
    "exact_percent",
    "exact_percent_sql",
    "full_name",
    "full_name_sql",
    "int_div_sql",
    "line_amount",
    "line_amount_sql",
    "line_amount_unrounded_sql",
    "line_sales",
    "line_sales_sql",
    "month_name",
    "percent_or_null",
    "percent_or_zero",
    "percent_or_zero_sql",
    "state_label",
    "state_label_sql",
    "trim_spaces",
    "week_of_year_sunday",
    "week_of_year_sunday_sql",
]
