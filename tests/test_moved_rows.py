"""Jobs move no more and no wider rows than they need."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import spokestar.queries as q
from spokestar.operators.keys import dense_ids, partition_ids
from spokestar.operators.rollups import monthly_sales_by_category, sales_summary, stock_coverage_by_category
from spokestar.operators.staging import CLEANERS, duplicate_audit, stg_order_items
from spokestar.plans import RunContext, refresh_staging
from spokestar.schemas import feed_schema
from spokestar.sources.feeds import read_raw_tables
from spokestar.sources.layers import LayerStore


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sales_meet_customers_before_they_carry_names(spark):
    empty = lambda schema: spark.createDataFrame([], schema)
    found = plan(sales_summary(
        empty("order_id long, item_id long, product_id long, quantity int, list_price decimal(10,2), discount decimal(10,2), sales decimal(10,2)")
        .repartition(2), empty("order_id long, customer_id long, store_id long, staff_id long, order_date date").repartition(2),
        *(empty(f"{x}_id long, {x}_name string").repartition(2) for x in ("product", "customer", "store"))))
    joins = [line for line in found.splitlines() if "Join Inner" in line]
    assert ["customer_id" in line for line in joins] == [False, False, True, False]


def test_repeated_lines_are_dropped_without_their_amount(spark):
    lines = spark.createDataFrame([], feed_schema("order_items")).repartition(2)
    grouping = next(line for line in plan(stg_order_items(lines)).splitlines() if "Aggregate [" in line)
    assert "sales" not in grouping.split("], [")[0]


def test_staged_orders_meet_their_lines_where_they_are(spark, odd_dir, scratch_dir):
    store, raw = LayerStore(spark, scratch_dir), read_raw_tables(spark, odd_dir)
    for feed in ("orders", "order_items"):
        store.publish(f"raw_{feed}", raw[feed])
    refresh_staging(spark, store, RunContext())
    lines, orders = store.table("stg_order_items"), store.table("stg_orders")
    joined = lines.join(orders.hint("merge"), "order_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    # Another store object reads the same files without knowing how they are laid out.
    plain = LayerStore(spark, scratch_dir)
    assert joined.count() == plain.table("stg_order_items").join(plain.table("stg_orders"), "order_id").count() > 0


def test_empty_clustered_table_tells_its_columns(spark, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    store.commit("sales", *store.write_version("sales", spark.range(0).withColumn("amount", F.lit(1)), "id"))
    assert spark.read.parquet(store.path("sales")).columns == ["id", "amount"]


def test_audit_finds_the_same_in_staged_tables(spark, odd_dir):
    raw = read_raw_tables(spark, odd_dir)
    staged = {feed: CLEANERS[feed](rows) for feed, rows in raw.items()}
    assert duplicate_audit(raw, staged=staged).collect() == duplicate_audit(raw).collect()


def test_numbered_rows_stay_where_they_are(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables whose size is not known to be small
    try:
        numbered = partition_ids(spark.range(100).repartition(3), "number")
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["number"] for r in numbered.collect()) == list(range(1, 101))
    finally:
        spark.conf.set(threshold, before)


def test_distinct_rows_are_numbered_without_grouping_them(spark):
    rows = spark.range(50).selectExpr("id", "nullif(id % 7, 3) AS rest").repartition(3)
    numbered = dense_ids(rows, "number", distinct=True)
    assert "count(1)" not in plan(numbered)
    assert sorted(numbered.collect()) == sorted(dense_ids(rows, "number").collect())


def test_large_tables_are_dealt_to_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(q, "TASK_ROWS", 100)
    largest = spark.read.parquet(os.path.join(small_dir, "raw_order_items.parquet")).count()
    staged = q.sales_staging(spark, small_dir)
    for feed in ("orders", "order_items"):
        dealt = next(line for line in plan(staged[feed]).splitlines() if "RepartitionByExpression" in line)
        assert dealt.endswith(f", {largest // 100 + 1}")


def test_reports_by_product_do_not_group_lines_per_order(spark):
    empty = lambda schema: spark.createDataFrame([], schema).repartition(2)
    lines = empty("order_id long, item_id long, product_id long, quantity int, list_price decimal(10,2), discount decimal(10,2), sales decimal(10,2)")
    orders = empty("order_id long, store_id long, order_date date")
    products, stores = empty("product_id long, category_name string"), empty("store_id long, store_name string")
    stocks = empty("store_id long, product_id long, quantity int")
    for report in (monthly_sales_by_category(lines, orders, products), stock_coverage_by_category(lines, orders, stocks, products, stores)):
        assert not [line for line in plan(report).splitlines() if "Aggregate [order_id" in line]
