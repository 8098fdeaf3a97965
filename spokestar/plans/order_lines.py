"""Jobs on staged order lines and order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokestar.operators.order_lines import merge_orders, split_order_lines
from spokestar.operators.staging import stg_orders
from spokestar.session import materialize
from spokestar.sources.layers import LayerStore

VALID_LINES = "stg_order_items_valid"
QUARANTINE = "quarantine_order_items"


def quarantine_order_lines(spark: SparkSession, store: LayerStore,
                           lines: DataFrame | None = None) -> DataFrame:
    """Publish valid staged lines and a quarantine of rule-breaking lines.

    Both tables are committed together.  Returns the quarantine table.
    """
    # Both outputs read the cleaned lines, so these are stored once.
    lines = materialize(lines, "order-lines") if lines is not None else store.table("stg_order_items")
    valid, quarantined = split_order_lines(lines)
    store.commit_many([(VALID_LINES, *store.write_version(VALID_LINES, valid)),
                       (QUARANTINE, *store.write_version(QUARANTINE, quarantined))])
    return store.table(QUARANTINE)


def merge_order_batch(spark: SparkSession, store: LayerStore, raw_batch: DataFrame) -> DataFrame:
    """Clean a later batch of raw order headers and upsert it into staged orders.

    The staged orders table is replaced by the merged rows; returns them.
    """
    merged = merge_orders(store.table("stg_orders"), stg_orders(raw_batch))
    store.publish("stg_orders", merged)
    return store.table("stg_orders")
