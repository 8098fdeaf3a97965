"""How many customers come back after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_retention(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyers by month of first purchase and months since then.

    Returns ``cohort_year, cohort_month, months_since, customers, retention``,
    the last one as the exact share of the cohort, rounded to 4 decimals.
    Orders without lines, customer or date are no purchases.  Purchases are
    first reduced to the months of each customer, of which there are few.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    months = (orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("order_id", "customer_id", month.alias("month"))
              .join(items.select("order_id"), "order_id", "left_semi").select("customer_id", "month").distinct())
    counted = (months.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
               .groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("customers")))
    # All of a cohort buy in its first month.
    sized = counted.withColumn("size", F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first")))
    return sized.selectExpr(
        "CAST(first DIV 12 AS int) AS cohort_year", "first % 12 + 1 AS cohort_month", "months_since", "customers",
        "CAST(CAST((20000 * customers + size) DIV (2 * size) AS decimal(10,0)) * 0.0001BD AS decimal(5,4)) AS retention")
