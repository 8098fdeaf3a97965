"""Order-line rules and incremental order merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _line_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_required", F.col("order_id").isNull() | F.col("product_id").isNull()
         | F.col("quantity").isNull() | F.col("list_price").isNull()),
        ("negative_quantity", F.col("quantity") < 0),
        ("negative_price", F.col("list_price") < 0),
        ("discount_out_of_range", (F.col("discount") < 0) | (F.col("discount") > 1)),
    ]


def line_violations(lines: DataFrame) -> Column:
    """Names of the rules a line breaks, joined by ',' in rule order; '' if none."""
    reasons = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _line_rules()]
    return F.concat_ws(",", *reasons)


def split_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: every line lands in exactly one of the two.

    Quarantined lines carry a ``reason`` column.  Both outputs come from one
    projection of the input, so writing them together reads the lines once
    if the input is cached or materialised.
    """
    tagged = lines.withColumn("reason", line_violations(lines))
    valid = tagged.where(F.col("reason") == "").drop("reason")
    quarantined = tagged.where(F.col("reason") != "")
    return valid, quarantined


def merge_orders(current: DataFrame, newer: DataFrame) -> DataFrame:
    """Upsert ``newer`` staged orders into ``current`` by ``order_id``.

    The result holds every newer row plus the current rows whose order id
    does not occur among the newer ones; merging the same batch twice
    changes nothing.  The anti join reads only the distinct newer ids.
    """
    newer_ids = newer.select("order_id").distinct()
    kept = current.join(newer_ids, "order_id", "left_anti")
    return newer.unionByName(kept.select(*newer.columns))
