"""Runs of days without sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sales_gaps_by_store(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each run of days on which a store sold nothing: ``store_id, gap_start, gap_end, days``.

    Days count from a store's first sale up to the last order date of all
    stores, so a gap may still be open.  Orders without lines are no sales, and
    those without a store or date are left out.  Sales are first reduced to the
    days of each store, of which there are few.
    """
    dated = orders.where("order_date IS NOT NULL")
    last = dated.select(F.max("order_date")).scalar()
    days = (dated.where("store_id IS NOT NULL").select("order_id", "store_id", F.col("order_date").alias("day"))
            .join(items.select("order_id"), "order_id", "left_semi").select("store_id", "day").distinct())
    following = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    return (days.select("store_id", F.date_add("day", 1).alias("gap_start"), F.date_sub(F.coalesce(following, F.date_add(last, 1)), 1).alias("gap_end"))
            .where("gap_start <= gap_end").withColumn("days", F.datediff("gap_end", "gap_start") + 1))
