"""Typed scans of the nine raw feeds.

CSV feeds bind to their declared schema by position, the way the source
files are delivered: the n-th field becomes the n-th declared column.
Parquet feeds carry their column names and bind by name to the declared
schema, which also spares the scan from inferring a schema from file
footers.  Scans are lazy, so column pruning and filter pushdown reach the
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokestar.schemas import FEED_ORDER, feed_schema, raw_table_name


def csv_feed_path(source_dir: str, feed: str) -> str:
    """Where a feed lies in a folder of CSV feeds."""
    return f"{source_dir.rstrip('/')}/{feed}.csv"


def read_feed(spark: SparkSession, source_dir: str, feed: str,
              source_format: str = "parquet") -> DataFrame:
    """Scan one feed from ``source_dir``.

    ``parquet`` reads ``raw_<feed>.parquet``; ``csv`` reads ``<feed>.csv`` in
    the source delivery format (see :mod:`spokestar.sources.csv_feeds`).
    """
    if source_format == "parquet":
        return spark.read.schema(feed_schema(feed)).parquet(
            f"{source_dir.rstrip('/')}/{raw_table_name(feed)}.parquet")
    if source_format == "csv":
        from spokestar.sources.csv_feeds import read_csv_feed
        return read_csv_feed(spark, csv_feed_path(source_dir, feed), feed_schema(feed))
    raise ValueError(f"unknown feed format {source_format!r}")


def read_raw_tables(spark: SparkSession, source_dir: str,
                    feeds: tuple[str, ...] = FEED_ORDER,
                    source_format: str = "parquet") -> dict[str, DataFrame]:
    """All raw feeds of ``source_dir``, keyed by feed name (``orders``, ...)."""
    return {feed: read_feed(spark, source_dir, feed, source_format) for feed in feeds}
