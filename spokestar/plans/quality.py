"""Quality suites over the published layers.

The staging suite appends its 32 results to a history under one batch tag,
keeping earlier batches; the warehouse suite replaces its 26 stored results.
Checks only report: a failing check stops nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokestar.operators.quality_staging import RESULT_COLUMNS, staging_checks
from spokestar.operators.quality_warehouse import warehouse_checks
from spokestar.plans.layers import published_raw, published_staging, published_warehouse
from spokestar.plans.run import RunContext
from spokestar.sources.layers import LayerStore

STAGING_RESULTS = "quality_check_results"
STAGING_RESULTS_SCHEMA = (
    "check_id bigint, check_date timestamp, table_name_ string, check_type string, "
    "check_description string, check_status string, record_count bigint, failed_count bigint, "
    "pass_rate decimal(5,2), batch_tag string")
WAREHOUSE_RESULTS = "dw_quality_check_results"


def number_staging_results(results: DataFrame, first_id: int, checked_at, batch_tag: str) -> DataFrame:
    """Give one batch of staging results ids from ``first_id``, a time and a tag.

    A batch is 32 rows, so numbering it in one window partition is cheap.
    """
    ordered = results.withColumn("_pos", F.monotonically_increasing_id())
    w = Window.orderBy("_pos")
    return ordered.select(
        (F.row_number().over(w) + F.lit(first_id - 1)).cast("bigint").alias("check_id"),
        F.lit(checked_at).cast("timestamp").alias("check_date"),
        *RESULT_COLUMNS, F.lit(batch_tag).alias("batch_tag"))


def staging_quality_suite(spark: SparkSession, store: LayerStore, run: RunContext) -> DataFrame:
    """Run the 32 staging checks, append them to the history and return them."""
    raw, stg = published_raw(store), published_staging(store)
    first = store.next_id(STAGING_RESULTS, STAGING_RESULTS_SCHEMA, "check_id", 32, "batch_tag")
    tag = run.batch_tag("QualityCheck_")
    batch = number_staging_results(staging_checks(raw, stg, run.as_of), first, RunContext.now(), tag)
    store.append(STAGING_RESULTS, batch, partition_by="batch_tag")
    return (staging_results(store).where(F.col("batch_tag") == tag)
            .where(F.col("check_id") >= first))


def staging_results(store: LayerStore) -> DataFrame:
    """The whole staging check history, laid out by batch tag.

    Reports filter it by ``batch_tag``, which prunes to that batch's folder.
    """
    return store.history(STAGING_RESULTS, STAGING_RESULTS_SCHEMA, "batch_tag").select(
        "check_id", "check_date", "table_name_", "check_type", "check_description",
        "check_status", "record_count", "failed_count", "pass_rate", "batch_tag")


def warehouse_quality_suite(spark: SparkSession, store: LayerStore, run: RunContext) -> DataFrame:
    """Run the 26 warehouse checks and replace the stored results with them."""
    results = warehouse_checks(published_warehouse(store)).withColumn(
        "checked_at", F.lit(RunContext.now()).cast("timestamp"))
    store.publish(WAREHOUSE_RESULTS, results)
    return store.table(WAREHOUSE_RESULTS)
