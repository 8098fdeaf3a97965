"""Expansion of two-letter state codes into the labels used in staging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# State code -> label written to staging.  These labels, including the
# spelling 'Carlifornia', are the warehouse's established values.
STATE_LABELS: dict[str, str] = {
    "NY": "New York",
    "CA": "Carlifornia",
}
# Label given to every other value, NULL and unknown codes included.
STATE_LABEL_DEFAULT = "Texas"


def code_label_sql(code: str, mapping: dict[str, str], default: str | None) -> str:
    """Label of a raw code under ``mapping`` (upper-case codes), as SQL text.

    A code matches ignoring case and trailing spaces (not leading ones), the
    way a case-insensitive, pad-space comparison does.  Anything that matches
    no code, NULL included, takes ``default``; with ``default`` None it keeps
    its raw value.
    """
    from spokestar.functions.text import sql_literal

    cases = " ".join(f"WHEN {sql_literal(raw)} THEN {sql_literal(label)}"
                     for raw, label in mapping.items())
    fallback = sql_literal(default) if default is not None else code
    return f"CASE upper(rtrim({code})) {cases} ELSE {fallback} END"


def state_label_sql(code: str) -> str:
    """Label of a raw state code, as SQL text (see :func:`code_label_sql`)."""
    return code_label_sql(code, STATE_LABELS, STATE_LABEL_DEFAULT)


def state_label(code: str) -> Column:
    """Column form of :func:`state_label_sql` over a column name."""
    return F.expr(state_label_sql(code))
