"""Sales and stock reports over the star schema.

Store totals group by store *name*, so stores trading under one name merge.
All joins are inner joins.  Reports that aggregate first reduce the fact to
one partial row per (dimension key, date key) with a map-side combined
aggregate and only then join the small dimensions, so the fact is never
shuffled for a join: the shuffle carries at most one row per key group and
task, and a hot store or product cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestar.operators.joins import lookup_join

SALES_TYPE = "decimal(20,2)"


def _by_store_and_date(fact: DataFrame) -> DataFrame:
    return fact.groupBy("store_id", "date_id").agg(F.sum("total_amount").alias("_amount"))


def sales_by_month(fact_sales: DataFrame, dim_stores: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Total sales per calendar year, month and store name."""
    partial = _by_store_and_date(fact_sales)
    joined = lookup_join(partial, dim_stores.select("store_id", "store_name"), "store_id")
    joined = lookup_join(joined, dim_dates.select("date_id", "full_date"), "date_id")
    return (joined.groupBy(F.year("full_date").alias("year"), F.month("full_date").alias("month"),
                           "store_name")
            .agg(F.sum("_amount").cast(SALES_TYPE).alias("monthly_sales")))


def sales_by_store(fact_sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Total sales per store name over all time."""
    partial = fact_sales.groupBy("store_id").agg(F.sum("total_amount").alias("_amount"))
    joined = lookup_join(partial, dim_stores.select("store_id", "store_name"), "store_id")
    return joined.groupBy("store_name").agg(F.sum("_amount").cast(SALES_TYPE).alias("total_sales"))


def sales_summary(fact_sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                  dim_stores: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Every sale with its store, product, customer and date; not aggregated."""
    s = lookup_join(fact_sales, dim_stores.select("store_id", "store_name"), "store_id")
    s = lookup_join(s, dim_products.select("product_id", "product_name"), "product_id")
    s = lookup_join(s, dim_customers.select("customer_id", "customer_name"), "customer_id")
    s = lookup_join(s, dim_dates.select("date_id", "full_date"), "date_id")
    return s.select("store_name", "product_name", "customer_name", "full_date",
                    "quantity", "list_price", "total_amount")


def inventory_details(fact_inventory: DataFrame, dim_products: DataFrame,
                      dim_stores: DataFrame) -> DataFrame:
    """Every stock row with its product and store names."""
    s = lookup_join(fact_inventory, dim_products.select("product_id", "product_name"), "product_id")
    s = lookup_join(s, dim_stores.select("store_id", "store_name"), "store_id")
    return s.select("inventory_id", "product_name", "store_name", "stock_quantity")


def stock_by_store_name(fact_inventory: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Current stock per store name, unordered."""
    partial = fact_inventory.groupBy("store_id").agg(F.sum("stock_quantity").alias("_stock"))
    joined = lookup_join(partial, dim_stores.select("store_id", "store_name"), "store_id")
    return joined.groupBy("store_name").agg(F.sum("_stock").cast("bigint").alias("current_stock"))


def inventory_by_store(fact_inventory: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Current stock per store name, largest first."""
    return (stock_by_store_name(fact_inventory, dim_stores)
            .orderBy(F.col("current_stock").desc_nulls_last()))


def store_scorecard(fact_sales: DataFrame, fact_inventory: DataFrame,
                    dim_stores: DataFrame) -> DataFrame:
    """One line per store name with all-time sales and current stock.

    A name missing on one side gets NULL there; the NULL name matches itself.
    """
    return combine_scorecard(sales_by_store(fact_sales, dim_stores),
                             stock_by_store_name(fact_inventory, dim_stores))


def combine_scorecard(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Full outer join of per-name sales and stock; the NULL name matches itself."""
    s = sales.withColumnRenamed("store_name", "_s")
    i = stock.withColumnRenamed("store_name", "_i")
    joined = s.join(i, s["_s"].eqNullSafe(i["_i"]), "full_outer")
    return joined.select(F.coalesce("_s", "_i").alias("store_name"), "total_sales", "current_stock")


def monthly_sales_by_category(fact_sales: DataFrame, dim_products: DataFrame,
                              dim_dates: DataFrame) -> DataFrame:
    """Total sales per calendar year, month and product category name."""
    partial = fact_sales.groupBy("product_id", "date_id").agg(F.sum("total_amount").alias("_amount"))
    joined = lookup_join(partial, dim_products.select("product_id", "category_name"), "product_id")
    joined = lookup_join(joined, dim_dates.select("date_id", "full_date"), "date_id")
    return (joined.groupBy(F.year("full_date").alias("year"), F.month("full_date").alias("month"),
                           "category_name")
            .agg(F.sum("_amount").cast(SALES_TYPE).alias("monthly_sales")))


def approx_distinct_customers_by_store_month(fact_sales: DataFrame, dim_stores: DataFrame,
                                             dim_dates: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per calendar month and store name.

    Customers are summarised per (store, date) in mergeable HyperLogLog
    sketches, which are then joined to the dimensions and unioned per month
    and store name.  With ``lg_config_k`` 14 the relative standard error is
    under 1%; small groups are counted exactly by the sketch.
    """
    partial = (fact_sales.groupBy("store_id", "date_id")
               .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("_sketch")))
    joined = lookup_join(partial, dim_stores.select("store_id", "store_name"), "store_id")
    joined = lookup_join(joined, dim_dates.select("date_id", "full_date"), "date_id")
    return (joined.groupBy(F.year("full_date").alias("year"), F.month("full_date").alias("month"),
                           "store_name")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)).cast("bigint")
                 .alias("customers")))


def warehouse_volumes(spark: SparkSession, fact_sales: DataFrame, fact_inventory: DataFrame,
                      dim_customers: DataFrame) -> DataFrame:
    """One row: sales rows, inventory rows and customers with an id.

    Each figure is an uncorrelated scalar subquery, so the three counts run
    as independent aggregates and meet in a one-row projection.
    """
    return spark.range(1).select(
        fact_sales.select(F.count(F.lit(1))).scalar().cast("bigint").alias("sales_volume"),
        fact_inventory.select(F.count(F.lit(1))).scalar().cast("bigint").alias("inventory_volume"),
        dim_customers.select(F.count("customer_id")).scalar().cast("bigint").alias("no_of_customers"))


def stock_value_by_store(fact_inventory: DataFrame, dim_products: DataFrame,
                         dim_stores: DataFrame) -> DataFrame:
    """Current stock units and their value at catalogue price, per store name.

    Stock rows join their product (for the list price) and their store; rows
    without either drop out.  The value is exact: each row's quantity times
    the list price, summed; NULL quantities or prices add nothing.  Stock is
    first totalled per (store, product), so the product join sees one row
    per stocked pair.
    """
    per_pair = (fact_inventory.groupBy("store_id", "product_id")
                .agg(F.sum("stock_quantity").alias("_units")))
    priced = lookup_join(per_pair, dim_products.select("product_id", "list_price"), "product_id")
    named = lookup_join(priced, dim_stores.select("store_id", "store_name"), "store_id")
    return (named.groupBy("store_name")
            .agg(F.sum("_units").cast("bigint").alias("stock_units"),
                 F.sum(F.col("_units").cast("decimal(20,0)") * F.col("list_price"))
                 .cast(SALES_TYPE).alias("stock_value")))
