"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products in the same order, with their number of shared orders and lift.

    Each order's products are listed once; its pairs follow from the list, so
    lines are shuffled by order only and a best seller makes no hot join key.
    A lift above 1 means that two products share more orders than by chance.
    """
    orders = (items.where("order_id IS NOT NULL AND product_id IS NOT NULL")
              .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")))
    pairs = (orders.selectExpr("products", "posexplode(products) AS (place, product_a)")
             .selectExpr("product_a", "explode(slice(products, place + 2, size(products))) AS product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    held = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    of = lambda side: held.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    return (pairs.join(of("a"), "product_a").join(of("b"), "product_b")
            .withColumn("n", orders.select(F.count(F.lit(1))).scalar())
            .selectExpr("product_a", "product_b", "orders_together",
                        "cast(orders_together AS double) * n / (cast(orders_a AS double) * orders_b) AS lift"))
