"""Sales roll-ups computed straight from staged lines and orders.

The reports need calendar dates, not date ids.  The date dimension holds
exactly one row for every non-NULL order date, so joining the sales fact to
it by id and reading the date back is the same as keeping the dated orders;
these roll-ups skip the numbering and join on the date itself.

Most also aggregate before every join.  Lines are first totalled per order
(a map-side combined aggregate: a large order costs one partial row per
task), so the one large join, lines to orders, shuffles one row per order
instead of one per line; the result is rolled up per store and day before
it meets the store dimension.  Sums of exact decimals are associative, and a
NULL amount is ignored at every level, so the totals equal those over the
row-level fact.  Each staged order row pairs with its lines exactly as in
the fact, so orders staged twice count twice there and here.

Reports by product don't total lines per order first: an order has few lines
of one product, so that would take much memory and drop few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.functions import line_amount_sql
from spokestar.operators.analytics import SALES_TYPE
from spokestar.operators.joins import lookup_join


def order_totals(items: DataFrame) -> DataFrame:
    """Sum of ``total_amount`` per order id over staged lines."""
    return (items.selectExpr("order_id", line_amount_sql() + " AS _amount")
            .groupBy("order_id").agg(F.sum("_amount").alias("_amount")))


def daily_store_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales per (store_id, order date) over dated staged orders with lines."""
    dated = orders.where("order_date IS NOT NULL").select("order_id", "store_id", "order_date")
    return (order_totals(items).join(dated, "order_id")
            .groupBy("store_id", "order_date").agg(F.sum("_amount").alias("_amount")))


def sales_by_month(items: DataFrame, orders: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Total sales per calendar year, month and store name."""
    daily = lookup_join(daily_store_sales(items, orders),
                        dim_stores.select("store_id", "store_name"), "store_id")
    return (daily.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                          "store_name")
            .agg(F.sum("_amount").cast(SALES_TYPE).alias("monthly_sales")))


def sales_by_store(items: DataFrame, orders: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Total sales per store name."""
    per_store = (daily_store_sales(items, orders).groupBy("store_id")
                 .agg(F.sum("_amount").alias("_amount")))
    joined = lookup_join(per_store, dim_stores.select("store_id", "store_name"), "store_id")
    return joined.groupBy("store_name").agg(F.sum("_amount").cast(SALES_TYPE).alias("total_sales"))


def sales_rows_with_dates(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Row-level sales (the fact without ids) carrying the order date itself."""
    dated = orders.where("order_date IS NOT NULL").select(
        "order_id", "customer_id", "store_id", "staff_id", "order_date")
    return items.join(dated, "order_id").selectExpr(
        "order_id", "item_id", "customer_id", "product_id", "store_id", "staff_id", "order_date",
        "quantity", "list_price", "sales", "discount", line_amount_sql() + " AS total_amount")


def monthly_sales_by_category(items: DataFrame, orders: DataFrame,
                              dim_products: DataFrame) -> DataFrame:
    """Total sales per calendar year, month and product category name."""
    amounts = items.selectExpr("order_id", "product_id", line_amount_sql() + " AS _amount")
    dated = orders.where("order_date IS NOT NULL").select("order_id", "order_date")
    monthly = (amounts.join(dated, "order_id")
               .groupBy("product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
               .agg(F.sum("_amount").alias("_amount")))
    joined = lookup_join(monthly, dim_products.select("product_id", "category_name"), "product_id")
    return joined.groupBy("year", "month", "category_name").agg(F.sum("_amount").cast(SALES_TYPE).alias("monthly_sales"))


def sales_summary(items: DataFrame, orders: DataFrame, dim_products: DataFrame,
                  dim_customers: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Every sale with store, product and customer names and its date.

    The largest lookup comes first: it is the likeliest to move the sales, and
    they carry no names yet.
    """
    s = lookup_join(sales_rows_with_dates(items, orders),
                    dim_customers.select("customer_id", "customer_name"), "customer_id")
    s = lookup_join(s, dim_products.select("product_id", "product_name"), "product_id")
    s = lookup_join(s, dim_stores.select("store_id", "store_name"), "store_id")
    return s.selectExpr("store_name", "product_name", "customer_name", "order_date AS full_date",
                        "quantity", "list_price", "total_amount")


def distinct_customers_by_store_month(items: DataFrame, orders: DataFrame, dim_stores: DataFrame,
                                      lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per calendar month and store name.

    A sale exists for every dated order row with at least one line, so the
    customers are those of such orders: orders are semi-joined to the
    distinct order ids of the lines, summarised per store and month in mergeable
    HyperLogLog sketches, and the sketches are unioned per store name.
    """
    with_lines = items.select("order_id").distinct()
    sold = (orders.where("order_date IS NOT NULL")
            .join(with_lines, "order_id", "left_semi")
            .groupBy("store_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("_sketch")))
    joined = lookup_join(sold, dim_stores.select("store_id", "store_name"), "store_id")
    return (joined.groupBy("year", "month", "store_name")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)).cast("bigint")
                 .alias("customers")))


def sales_row_count(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row, one column ``rows``: the number of sales fact rows."""
    lines = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    dated = orders.where("order_date IS NOT NULL").select("order_id")
    return lines.join(dated, "order_id").agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("rows"))


def monthly_sales_by_staff(items: DataFrame, orders: DataFrame, dim_stores: DataFrame,
                           staffs: DataFrame) -> DataFrame:
    """Total sales per calendar month, store name and staff member.

    Names come from the staged staff, so a rejected staff dimension loses none;
    of several names the smallest is shown.
    """
    dated = orders.where("order_date IS NOT NULL").select("order_id", "store_id", "staff_id", "order_date")
    month = [F.year("order_date").alias("year"), F.month("order_date").alias("month")]
    per_store = order_totals(items).join(dated, "order_id").groupBy("store_id", "staff_id", *month).agg(F.sum("_amount").alias("_amount"))
    named = lookup_join(per_store, dim_stores.select("store_id", "store_name"), "store_id")
    names = staffs.groupBy("staff_id").agg(F.min("staff_name").alias("staff_name"))
    return (named.groupBy("year", "month", "store_name", "staff_id").agg(F.sum("_amount").cast(SALES_TYPE).alias("monthly_sales"))
            .join(names, "staff_id", "left")
            .select("year", "month", "store_name", "staff_id", "staff_name", "monthly_sales"))


def stock_coverage_by_category(items: DataFrame, orders: DataFrame, stocks: DataFrame, dim_products: DataFrame,
                               dim_stores: DataFrame, days: int = 90) -> DataFrame:
    """Current stock against the units sold in the last ``days`` days, per category and store name.

    The window ends with the latest order date.  Stock and sales are summed per
    store and product before they meet the dimensions.
    """
    latest = orders.select(F.max("order_date")).scalar()
    recent = orders.where(F.col("order_date") > F.date_sub(latest, days)).select("order_id", "store_id")
    sold = (items.select("order_id", "product_id", "quantity").join(recent, "order_id")
            .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units_sold")))
    stock = stocks.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("current_stock"))
    both = stock.unionByName(sold, allowMissingColumns=True)
    both = lookup_join(both, dim_products.select("product_id", "category_name"), "product_id")
    both = lookup_join(both, dim_stores.select("store_id", "store_name"), "store_id")
    cents = "(200 * abs(current_stock) + abs(units_sold)) div (2 * abs(units_sold))"
    return (both.groupBy("category_name", "store_name").agg(F.sum("current_stock").alias("current_stock"), F.sum("units_sold").alias("units_sold"))
            .selectExpr("*", f"CASE WHEN units_sold <> 0 THEN cast(sign(current_stock) * sign(units_sold) AS int) "
                             f"* cast({cents} AS decimal(17,0)) * 0.01BD END AS coverage")
            .withColumn("coverage", F.col("coverage").cast("decimal(20,2)")))
