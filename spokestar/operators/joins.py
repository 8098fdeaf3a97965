"""Joins to lookup tables.

Broadcasting copies a whole side to every executor, so it is only safe for a
side of known, small size.  The warehouse leaves that decision to Spark's own
size checks rather than hard-coding hints: the planner broadcasts a side only
when its estimated size, which for filters, projections and aggregates of a
scan is an upper bound, is below ``spark.sql.autoBroadcastJoinThreshold``; and
adaptive execution re-plans a sort-merge join as a broadcast join once the
runtime size of a finished stage is known to be small.  Beyond the threshold
the join shuffles both sides, and adaptive skew handling splits hot keys.
Nothing is counted up front, so no extra job runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def lookup_join(facts: DataFrame, lookup: DataFrame, on: str | list[str] | Column,
                how: str = "inner") -> DataFrame:
    """Join a large ``facts`` side to a ``lookup`` side keyed by ``on``.

    The lookup side is broadcast by the planner when its size bound is below
    the broadcast threshold, and shuffled otherwise.
    """
    return facts.join(lookup, on, how)
