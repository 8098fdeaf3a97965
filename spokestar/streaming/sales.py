"""The sales fact from two streams: order headers and order lines.

Either may come first.  Both are cleaned like in the batch jobs, each distinct
row once over the whole stream, and joined with all rows of the other side that
have arrived, however long ago.

All distinct orders and lines are kept, as no row may be dropped for being late.
They lie in plain tables beside the checkpoint, and every micro-batch meets them in
ordinary joins.  This moves far less than a lookup for each row in a state store,
but reads the kept rows once for each micro-batch: let many files arrive between two.

A micro-batch that was interrupted is done again.  Kept rows are committed by its
number, and sales carry it, so those that the first attempt stored are not repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokestar.operators.staging import STAGING_RULES, staged_rows
from spokestar.plans.monthly_sales import SALES, dated_sales
from spokestar.schemas import feed_schema
from spokestar.sources.layers import LayerStore

FEEDS = ("orders", "order_items")
#: Stored sales have the number of their micro-batch as a further column.
STORED_SALES = SALES + ", batch bigint"


class ArrivingSales:
    """Orders and lines that have arrived so far, and the sales that they make."""

    def __init__(self, spark: SparkSession, kept_dir: str, sales_dir: str):
        self.spark, self.store, self.sales_dir = spark, LayerStore(spark, kept_dir), sales_dir
        spark.createDataFrame([], STORED_SALES).write.mode("ignore").parquet(sales_dir)

    def earlier(self, feed: str, batch_id: int) -> DataFrame | None:
        """Distinct rows of ``feed`` from all micro-batches before this one; None if there are none."""
        before = [name for name in self.store.tables() if name.startswith(f"{feed}/") and int(name.split("/")[1]) < batch_id]
        if not before:
            return None
        return self.spark.read.schema(self.store.table(before[0]).schema).parquet(*map(self.store.path, before))

    def keep_new(self, feed: str, raw: DataFrame, batch_id: int) -> DataFrame | None:
        """Store the cleaned rows that have not arrived before; returns them, or None if there are none."""
        if raw.isEmpty():
            return None
        rows, known = staged_rows(raw, feed), self.earlier(feed, batch_id)
        if feed == "order_items":
            rows = rows.drop("sales")  # follows from the other columns
        if known is None:
            new = rows.distinct()
        else:
            new = (known.withColumn("known", F.lit(True)).union(rows.withColumn("known", F.lit(False)))
                   .groupBy(*rows.columns).agg(F.max("known").alias("known")).where("NOT known").drop("known"))
        name = f"{feed}/{batch_id}"
        return self.store.table(name) if self.store.publish(name, new) else None

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store the sales that the rows of a micro-batch complete."""
        orders, lines = (self.keep_new(feed, batch.where(f"{feed} IS NOT NULL").select(f"{feed}.*"), batch_id) for feed in FEEDS)
        old_orders, old_lines = (self.earlier(feed, batch_id) for feed in FEEDS)
        pairs = [(lines, orders), (lines, old_orders), (old_lines, orders)]
        found = [dated_sales(some.selectExpr(*STAGING_RULES["order_items"][1]), others)
                 for some, others in pairs if some is not None and others is not None]
        if not found:
            return
        sales = found[0]
        for more in found[1:]:
            sales = sales.union(more)
        sales = sales.withColumn("batch", F.lit(batch_id).cast("bigint"))
        stored = self.spark.read.schema(STORED_SALES).parquet(self.sales_dir).where(F.col("batch") == batch_id)
        if not stored.isEmpty():
            sales = sales.exceptAll(stored)
        sales.write.mode("append").parquet(self.sales_dir)


def run_sales_stream(spark: SparkSession, orders_dir: str, lines_dir: str, sales_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, until_caught_up: bool = True) -> StreamingQuery:
    """Start (or resume) the stream of sales from raw Parquet files in two folders.

    ``sales_dir`` receives each sale as soon as its order and line are both
    there, with ``order_date`` in place of surrogate ids.
    """
    def arriving(feed: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(feed_schema(feed))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        whole = lambda name: F.struct("*") if name == feed else F.lit(None).cast(feed_schema(name))
        return reader.parquet(path).select(*(whole(name).alias(name) for name in FEEDS))

    sales = ArrivingSales(spark, f"{checkpoint_dir}/arrived", sales_dir)
    writer = (arriving("orders", orders_dir).union(arriving("order_items", lines_dir))
              .writeStream.foreachBatch(sales.add).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer
    return writer.start()
