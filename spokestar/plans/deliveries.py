"""Audit deliveries of orders against all earlier ones without reading these again.

What later audits need to know of a delivery is which order ids it held.  These
are kept as bitmaps, one bit for each id, which Spark merges exactly.  Ids that
follow each other share bitmaps, so a store of n orders takes about n / 8 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.sources.layers import LayerStore

IDS = "bucket bigint, bits binary, rows bigint, orders bigint, new_orders bigint"


class OrderDeliveries:
    """The deliveries of orders that a store has seen."""

    def __init__(self, store: LayerStore, name: str = "order_deliveries"):
        self.store, self.name = store, name

    def _seen(self) -> list[str]:
        return [self.store.path(table) for table in self.store.tables() if table.startswith(f"{self.name}/")]

    def _read(self, paths: list[str]) -> DataFrame:
        spark = self.store.spark
        return spark.read.schema(IDS).parquet(*paths) if paths else spark.createDataFrame([], IDS)

    def audit(self, orders: DataFrame) -> dict[str, int]:
        """Record a delivery and count its repeats, within it and against earlier ones.

        Returns ``row_count``, ``new_orders`` and ``known_orders`` (distinct ids
        that no earlier delivery held, or that one did), and ``duplicate_count``:
        all rows delivered so far less their distinct ids.  Rows without
        ``order_id`` are left out.  A delivery counts once its commit is made, so
        one that was interrupted can be audited again.
        """
        paths = self._seen()
        held = (orders.where("order_id IS NOT NULL").groupBy(F.bitmap_bucket_number("order_id").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("order_id")).alias("bits"), F.count("*").alias("rows")))
        before = self._read(paths).groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("known"))
        both = held.join(before, "bucket", "left")
        # Spark merges bitmaps of rows, so each pair becomes two rows.
        merged = (both.select("bucket", "rows", "known", "bits", F.explode(F.array("bits", F.coalesce("known", "bits"))).alias("either"))
                  .groupBy("bucket").agg(F.first("bits").alias("bits"), F.first("rows").alias("rows"), F.first("known").alias("known"),
                                         F.bitmap_or_agg("either").alias("all")))
        counted = merged.select("bucket", "bits", "rows", F.bitmap_count("bits").alias("orders"),
                                (F.bitmap_count("all") - F.coalesce(F.bitmap_count("known"), F.lit(0))).alias("new_orders"))
        table = f"{self.name}/{len(paths):06d}"
        self.store.publish(table, counted)
        totals = "coalesce(sum(rows), 0) AS rows", "coalesce(sum(orders), 0) AS orders", "coalesce(sum(new_orders), 0) AS new_orders"
        own, every = (self._read(x).selectExpr(*totals).first() for x in ([self.store.path(table)], self._seen()))
        return {"row_count": own["rows"], "new_orders": own["new_orders"], "known_orders": own["orders"] - own["new_orders"],
                "duplicate_count": every["rows"] - every["new_orders"]}
