"""Reports over stored quality-check results.

Staging reports read one batch of the staging check history; warehouse
reports read the stored warehouse results.  Both inputs are small (tens of
rows per run), and filtering the history by ``batch_tag`` prunes partitions
when the history is partitioned by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.functions.rates import int_div_sql
from spokestar.operators.quality_staging import RESULT_COLUMNS as STAGING_COLUMNS


def _batch(results: DataFrame, batch_tag: str | None) -> DataFrame:
    return results if batch_tag is None else results.where(F.col("batch_tag") == batch_tag)


def _count_status(col: str, status: str):
    return F.count_if(F.col(col) == status).cast("bigint")


def _avg_rate(col: str):
    return F.round(F.avg(col), 2).cast("decimal(9,2)")


def staging_health_by_table(results: DataFrame, batch_tag: str | None = None) -> DataFrame:
    """Per staging table: check counts by status, average pass rate and a health label."""
    per = (_batch(results, batch_tag).groupBy("table_name_")
           .agg(F.count(F.lit(1)).alias("total_checks"),
                _count_status("check_status", "PASS").alias("passed_checks"),
                _count_status("check_status", "FAIL").alias("failed_checks"),
                _count_status("check_status", "WARNING").alias("warning_checks"),
                _avg_rate("pass_rate").alias("avg_pass_rate")))
    label = (F.when(F.col("failed_checks") == 0, "HEALTHY")
             .when(F.col("failed_checks") <= 2, "NEEDS ATTENTION")
             .otherwise("CRITICAL"))
    return (per.withColumn("data_quality_status", label)
            .orderBy(F.col("failed_checks").desc(), F.col("table_name_").asc()))


def staging_summary_by_check_type(results: DataFrame, batch_tag: str | None = None) -> DataFrame:
    """Per check type: counts by status and average pass rate."""
    return (_batch(results, batch_tag).groupBy("check_type")
            .agg(F.count(F.lit(1)).alias("total_checks"),
                 _count_status("check_status", "PASS").alias("passed"),
                 _count_status("check_status", "FAIL").alias("failed"),
                 _count_status("check_status", "WARNING").alias("warnings"),
                 _avg_rate("pass_rate").alias("avg_pass_rate"))
            .orderBy("check_type"))


def staging_failures(results: DataFrame, batch_tag: str | None = None) -> DataFrame:
    """Failed and warned checks: WARNING before FAIL, larger failure counts first."""
    return (_batch(results, batch_tag).where(F.col("check_status").isin("FAIL", "WARNING"))
            .select(*STAGING_COLUMNS)
            .orderBy(F.col("check_status").desc(), F.col("failed_count").desc()))


def staging_detail_report(results: DataFrame, batch_tag: str | None = None) -> DataFrame:
    """Every result of the batch with its check time, by table, type and status."""
    return (_batch(results, batch_tag).select(*STAGING_COLUMNS, "check_date")
            .orderBy("table_name_", "check_type", "check_status"))


def warehouse_summary_by_category(results: DataFrame) -> DataFrame:
    """Per category: counts by result and the passed share as text like ``87.5%``."""
    per = (results.groupBy("check_category")
           .agg(F.count(F.lit(1)).cast("bigint").alias("total_checks"),
                _count_status("test_result", "PASS").alias("passed"),
                _count_status("test_result", "FAIL").alias("failed"),
                _count_status("test_result", "WARNING").alias("warnings")))
    # round(100 * passed / total, 1), half away from zero, in integer tenths
    tenths = int_div_sql("2000 * passed + total_checks", "2 * total_checks")
    return per.withColumn("pass_rate", F.expr(
        f"concat(cast(cast({tenths} AS decimal(30,0)) * 0.1BD AS string), '%')"))


def warehouse_failures(results: DataFrame) -> DataFrame:
    """Failed and warned warehouse checks, without check_id and total_rows."""
    return (results.where(F.col("test_result").isin("FAIL", "WARNING"))
            .select("check_category", "check_name", "table_name", "test_result", "issue_count",
                    "issue_percentage", "message", "checked_at"))


def warehouse_detail_report(results: DataFrame) -> DataFrame:
    """All ten stored columns of every warehouse check."""
    return results.select("check_id", "check_category", "check_name", "table_name", "test_result",
                          "total_rows", "issue_count", "issue_percentage", "message", "checked_at")
