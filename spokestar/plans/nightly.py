"""The nightly full refresh: every step in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokestar.plans.layers import ingest_raw_feeds, refresh_staging, refresh_warehouse
from spokestar.plans.publishing import publish_analytics
from spokestar.plans.quality import staging_quality_suite, warehouse_quality_suite
from spokestar.plans.run import RunContext
from spokestar.sources.layers import LayerStore


def nightly_full_refresh(spark: SparkSession, source_dir: str, store: LayerStore,
                         run: RunContext | None = None,
                         source_format: str = "parquet") -> DataFrame:
    """Load, clean, model, publish and check; returns this run's 25 load-log rows.

    Each step works on whatever the previous steps published, so a failed
    table is logged and the rest of the run still completes.  Every
    published table is replaced whole, so rerunning after an interruption
    converges to the state of one uninterrupted run.
    """
    run = run or RunContext()
    raw_log = ingest_raw_feeds(spark, source_dir, store, run, source_format)
    stg_log = refresh_staging(spark, store, run)
    dw_log = refresh_warehouse(spark, store, run)
    publish_analytics(spark, store)
    staging_quality_suite(spark, store, run)
    warehouse_quality_suite(spark, store, run)
    return raw_log.unionByName(stg_log).unionByName(dw_log)
