"""Reporting chains of the staff hierarchy.

Following manager links one hop per join would need as many joins as the
deepest chain.  :func:`reporting_chain` uses pointer jumping instead: every
round, each unresolved member jumps to the current target of its current
target, so the covered path length doubles and ``ceil(log2(depth)) + 1``
rounds resolve every chain.  Each round joins only the unresolved members to
their targets, so the few heads that most resolved members share cost nothing.
Its result is written to the shared folder, which cuts the lineage so each
round plans and runs over a stored table.

A member on or leading into a cycle never resolves.  While any resolvable
member is left, every round resolves at least one more member, so the job
stops as soon as a round resolves nobody; the rest are cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.session import materialize


def reporting_chain(staffs: DataFrame) -> DataFrame:
    """For each staff id, the top of its reporting chain and the links followed.

    A member's manager is its smallest ``manager_id``; a link is followed while
    it is not 0 and names an existing staff id.  Returns staff_id,
    top_manager_id and levels; both are NULL for members caught in a cycle.
    """
    members = (staffs.where(F.col("staff_id").isNotNull())
               .groupBy("staff_id").agg(F.min("manager_id").alias("manager_id")))
    known = members.select(F.col("staff_id").alias("_known_id"))
    linked = members.join(known, members["manager_id"] == known["_known_id"], "left")
    valid = (F.col("manager_id") != 0) & F.col("_known_id").isNotNull()
    state = materialize(linked.select(
        "staff_id",
        F.when(valid, F.col("manager_id")).otherwise(F.col("staff_id")).alias("top"),
        F.when(valid, F.lit(1)).otherwise(F.lit(0)).alias("levels"),
        (~valid).alias("done")), "chain")

    unresolved = state.where(~F.col("done")).count()
    while unresolved:
        target = state.select(F.col("staff_id").alias("_t"), F.col("top").alias("_t_top"),
                              F.col("levels").alias("_t_levels"), F.col("done").alias("_t_done"))
        moved = state.where(~F.col("done")).join(target, F.col("top") == F.col("_t")).select(
            "staff_id", F.col("_t_top").alias("top"), (F.col("levels") + F.col("_t_levels")).alias("levels"),
            F.col("_t_done").alias("done"))
        state = materialize(state.where("done").union(moved), "chain")
        left = state.where(~F.col("done")).count()
        if left == unresolved:
            break
        unresolved = left

    return state.select(
        "staff_id",
        F.when(F.col("done"), F.col("top")).cast("bigint").alias("top_manager_id"),
        F.when(F.col("done"), F.col("levels")).cast("int").alias("levels"))
