"""Streaming staging of order lines and live monthly sales per store.

Two chained queries keep the warehouse current while order lines arrive:

1. :func:`run_order_line_staging_stream` cleans raw lines exactly like the
   batch staging job and drops rows already seen anywhere in the stream
   (streaming ``dropDuplicates`` on every column, its state kept in the
   checkpoint), writing each new row once to a Parquet file sink.  The file
   sink's commit log makes the output exactly-once across restarts.
2. :func:`run_monthly_store_sales_stream` reads the staged lines as a file
   stream, joins each micro-batch to a static order context (order, date
   and store of every staged order), and maintains totals per calendar
   month and store name.  There is no watermark: a late line is never
   dropped, it simply updates its month.  After every micro-batch the
   complete totals are published whole through the layer store, which is
   idempotent when a batch is replayed after a restart.

State: the deduplication state holds one entry per distinct staged line,
so it grows with the table.  That query therefore uses the RocksDB state
store, which keeps it on local disk and checkpoints it incrementally.  The totals state is one row per month and store name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokestar.operators.analytics import SALES_TYPE
from spokestar.operators.model import dim_dates, dim_stores
from spokestar.operators.staging import stg_order_items
from spokestar.schemas import feed_schema
from spokestar.functions import line_amount_sql
from spokestar.sources.layers import LayerStore

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def read_order_line_stream(spark: SparkSession, landing_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order lines arriving as Parquet files in ``landing_dir``."""
    reader = spark.readStream.schema(feed_schema("order_items"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def staged_order_line_stream(raw_lines: DataFrame) -> DataFrame:
    """Staged lines, each distinct row emitted once over the whole stream."""
    # The cleaner ends in DISTINCT, which on a stream remembers all rows.
    return stg_order_items(raw_lines)


def run_order_line_staging_stream(spark: SparkSession, landing_dir: str, staged_dir: str,
                                  checkpoint_dir: str, max_files_per_trigger: int | None = None,
                                  until_caught_up: bool = True) -> StreamingQuery:
    """Start (or resume) the staging stream from ``landing_dir`` to ``staged_dir``.

    With ``until_caught_up`` the query processes everything that has arrived
    and stops (an ``availableNow`` trigger); otherwise it keeps running.
    """
    staged = staged_order_line_stream(read_order_line_stream(spark, landing_dir,
                                                             max_files_per_trigger))
    return start_append_stream(spark, staged, staged_dir, checkpoint_dir, until_caught_up)


def start_append_stream(spark: SparkSession, rows: DataFrame, path: str, checkpoint_dir: str,
                        until_caught_up: bool) -> StreamingQuery:
    """Append the rows of a stream to Parquet files, with its state in RocksDB."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer
    # A query keeps the settings that it started with.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)
    try:
        return writer.start(path)
    finally:
        spark.conf.set(STATE_STORE, before)


def read_staged_lines(spark: SparkSession, staged_dir: str) -> DataFrame:
    """The staged lines written so far (only committed files are read)."""
    return spark.read.parquet(staged_dir)


def order_context(stg_orders: DataFrame, stg_stores: DataFrame) -> DataFrame:
    """Per staged order row: order id, calendar year and month, store name.

    Orders without a date or without a known store are absent, exactly as
    they drop out of monthly sales per store.  Stores pass their key guard.
    """
    dates = dim_dates(stg_orders).select("date_id", F.col("full_date").alias("order_date"))
    stores = dim_stores(stg_stores).select("store_id", "store_name")
    return (stg_orders.join(dates, "order_date").join(stores, "store_id")
            .select("order_id", F.year("order_date").alias("year"),
                    F.month("order_date").alias("month"), "store_name"))


def run_monthly_store_sales_stream(spark: SparkSession, staged_dir: str, context: DataFrame,
                                   results: LayerStore, checkpoint_dir: str,
                                   table: str = "stream_monthly_store_sales",
                                   max_files_per_trigger: int | None = None,
                                   until_caught_up: bool = True) -> StreamingQuery:
    """Start (or resume) live monthly sales per store over the staged lines.

    ``context`` is a static table from :func:`order_context`, best read from a
    published table so micro-batches do not recompute it.  Totals are
    published to ``results`` as ``table`` after every micro-batch.
    """
    reader = spark.readStream.schema(
        "order_id bigint, item_id bigint, product_id bigint, quantity int, "
        "list_price decimal(10,2), discount decimal(10,2), sales decimal(10,2)")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(staged_dir)
    amounts = lines.selectExpr("order_id", line_amount_sql() + " AS total_amount")
    totals = (amounts.join(context, "order_id")
              .groupBy("year", "month", "store_name")
              .agg(F.sum("total_amount").cast(SALES_TYPE).alias("monthly_sales")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        results.publish(table, batch)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer
    return writer.start()
