"""Account for raw order lines on their way to the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.functions import line_amount_sql, line_sales_sql
from spokestar.schemas import feed_schema

OUTCOMES = ("no_order_id", "repeated", "unknown_order", "no_order_date", "loaded_once", "loaded_repeatedly")
AMOUNT = "decimal(20,2)"


def sales_load_reconciliation(raw_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines and amounts for each outcome of the load, always six rows.

    Equal raw lines are merged with their number first, so each reaches the
    staged orders once.  A staged order row with a date makes one fact row of
    each of its lines.
    """
    lines = (raw_items.groupBy(*feed_schema("order_items").names).agg(F.count(F.lit(1)).alias("copies"))
             .selectExpr("order_id", "copies", line_sales_sql() + " AS sales", line_amount_sql() + " AS amount"))
    staged = orders.groupBy(F.col("order_id").alias("staged_id")).agg(F.count("order_date").alias("dated"))
    outcome = """CASE WHEN order_id IS NULL THEN 'no_order_id' WHEN staged_id IS NULL THEN 'unknown_order'
        WHEN dated = 0 THEN 'no_order_date' WHEN dated = 1 THEN 'loaded_once' ELSE 'loaded_repeatedly' END"""
    # A merged line with an order id has one outcome for itself and one for its repeats.
    outcomes = lines.join(staged, F.col("order_id") == F.col("staged_id"), "left").selectExpr(
        "sales", "amount", f"""inline(array(
            struct({outcome} AS outcome, IF(order_id IS NULL, copies, 1L) AS lines, coalesce(dated, 0L) AS facts),
            struct('repeated' AS outcome, IF(order_id IS NULL, 0L, copies - 1) AS lines, 0L AS facts)))""")
    # One row without lines keeps each outcome in the result.
    none = orders.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string").selectExpr(
        "cast(NULL AS decimal(10,2)) AS sales", "cast(NULL AS decimal(10,2)) AS amount", "outcome", "0L AS lines", "0L AS facts")
    total = lambda value, times: F.expr(f"cast(coalesce(sum({value} * cast({times} AS decimal(10,0))), 0) AS {AMOUNT})")
    return outcomes.union(none).groupBy("outcome").agg(
        F.sum("lines").alias("line_count"), total("sales", "lines").alias("line_amount"),
        F.sum("facts").alias("fact_rows"), total("amount", "facts").alias("fact_amount"))
