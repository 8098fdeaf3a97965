"""The staff dimension with its history of stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def staff_store_history(staffs: DataFrame, assignments: DataFrame) -> DataFrame:
    """One row per staff member and stay at a store; exactly one of them is current.

    A store that is confirmed again without a move continues the stay.  Members
    without a usable assignment have one open row without a store.
    """
    members = staffs.groupBy("staff_id").agg(
        F.min("staff_name").alias("staff_name"), F.min("manager_id").alias("manager_id"))
    in_time = Window.partitionBy("staff_id").orderBy("valid_from")
    stays = (assignments.where("staff_id IS NOT NULL AND store_id IS NOT NULL AND effective_from IS NOT NULL")
             .groupBy("staff_id", F.col("effective_from").alias("valid_from")).agg(F.min("store_id").alias("store_id"))
             .withColumn("before", F.lag("store_id").over(in_time))
             .where("before IS NULL OR before <> store_id")
             .withColumn("valid_to", F.lead("valid_from").over(in_time)))
    return members.join(stays, "staff_id", "left").select(
        "staff_id", "staff_name", "manager_id", "store_id", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"))
