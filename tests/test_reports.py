"""Hand-computed rows of reports and facts on the small invented feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from spokestar.operators import analytics, baskets, model, reconciliation, rollups, staff_history, staging
from spokestar.operators import quality_reports
from spokestar.operators import quality_warehouse as qw
from tests.fixtures import day, small_store_feeds

AS_OF = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def stg(spark):
    return staging.build_staging(small_store_feeds(spark))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fact_rows(stg):
    wh = model.build_warehouse(stg, AS_OF)
    assert rows(wh["fact_sales"].drop("sales_id")) == rows_of([
        (1, 1, 1, 1, 1, 1, 1, 2, D("100.00"), D("180.00"), D("0.10"), D("180.00")),
        (1, 2, 1, 2, 1, 1, 1, 1, D("1.05"), D("0.95"), D("0.10"), D("0.95")),
        (2, 1, 2, 1, 2, 2, 1, 1, D("100.00"), D("100.00"), D("0.00"), D("100.00")),
        (3, 1, 99, 2, 1, 1, 2, 3, D("1.05"), D("2.52"), D("0.20"), D("2.52"))])
    assert sorted(r[0] for r in wh["fact_inventory"].collect()) == [1, 2]
    assert rows(wh["fact_inventory"].drop("inventory_id")) == rows_of([(1, 1, 5, AS_OF), (2, 1, 3, AS_OF)])
    assert rows(analytics.inventory_details(wh["fact_inventory"], wh["dim_products"], wh["dim_stores"]).select(
        "store_name", "product_name", "stock_quantity")) == rows_of(
            [("North Shop", "Alpha Bike - 2016", 5), ("South Shop", "Alpha Bike - 2016", 3)])
    assert rows(qw.orphan_sales(wh["fact_sales"], wh["dim_customers"])) == [(3, 99, 2, 3, D("2.52"))]
    assert qw.orphan_sales(wh["fact_sales"], wh["dim_customers"].where("false"), limit=3).count() == 3


def rows_of(expected):
    return sorted(expected, key=repr)


def test_sales_by_staff(stg):
    found = rollups.monthly_sales_by_staff(stg["order_items"], stg["orders"], model.dim_stores(stg["stores"]), stg["staffs"])
    assert rows(found) == [(2016, 1, "North Shop", 1, "Head One", D("183.47")), (2016, 1, "South Shop", 2, "Lead Two", D("100.00"))]


def test_stock_coverage(stg):
    products = model.dim_products(stg["products"], stg["brands"], stg["categories"])
    args = (stg["order_items"], stg["orders"], stg["stocks"], products, model.dim_stores(stg["stores"]))
    assert rows(rollups.stock_coverage_by_category(*args)) == [
        ("Road", "North Shop", 5, 6, D("0.83")), ("Road", "South Shop", 3, 1, D("3.00"))]
    # Only order 3 lies in the last 30 days with sales.
    assert rows(rollups.stock_coverage_by_category(*args, days=30)) == [
        ("Road", "North Shop", 5, 3, D("1.67")), ("Road", "South Shop", 3, None, None)]


def test_products_bought_together(stg):
    assert rows(baskets.products_bought_together(stg["order_items"])) == [(1, 2, 1, pytest.approx(4 / 6))]


def test_load_reconciliation(spark, stg):
    found = reconciliation.sales_load_reconciliation(small_store_feeds(spark)["order_items"], stg["orders"])
    none = D("0.00")
    assert rows(found) == rows_of([
        ("no_order_id", 1, D("100.00"), 0, none), ("repeated", 1, D("180.00"), 0, none),
        ("unknown_order", 1, D("100.00"), 0, none), ("no_order_date", 0, none, 0, none),
        ("loaded_once", 4, D("283.47"), 4, D("283.47")), ("loaded_repeatedly", 0, none, 0, none)])


def test_staff_history(spark, stg):
    moves = spark.createDataFrame([
        (1, 1, day("2015-01-01")), (1, 1, day("2016-01-01")), (1, 2, day("2017-01-01")), (1, 3, day("2017-01-01")),
        (1, None, day("2018-01-01")), (9, 1, day("2015-01-01"))], "staff_id bigint, store_id bigint, effective_from date")
    assert rows(staff_history.staff_store_history(stg["staffs"], moves)) == rows_of([
        (1, "Head One", 0, 1, day("2015-01-01"), day("2017-01-01"), False),
        (1, "Head One", 0, 2, day("2017-01-01"), None, True), (2, "Lead Two", 1, None, None, None, True)])


def test_check_reports(spark):
    # Check results made up for the test, in no order.
    at, earlier = dt.datetime(2020, 1, 2, 3), dt.datetime(2020, 1, 1)
    found = [("stg_orders", "NULL", "PASS", 0, "new", at), ("stg_orders", "DATE", "FAIL", 3, "new", at),
             ("stg_brands", "NULL", "WARNING", 2, "new", at), ("stg_orders", "DATE", "PASS", 0, "new", at), ("stg_brands", "NULL", "FAIL", 9, "old", earlier)]
    columns = {"table_name_": 0, "check_type": 1, "check_status": 2, "failed_count": 3, "batch_tag": 4, "check_date": 5}
    results = spark.createDataFrame(
        [tuple(row[columns[c]] if c in columns else None for c in (*quality_reports.STAGING_COLUMNS, "batch_tag", "check_date")) for row in found],
        ", ".join(f"{c} " + {"failed_count": "bigint", "check_date": "timestamp"}.get(c, "string") for c in (*quality_reports.STAGING_COLUMNS, "batch_tag", "check_date")))
    detail = quality_reports.staging_detail_report(results, "new")
    assert detail.columns == [*quality_reports.STAGING_COLUMNS, "check_date"]
    assert [(r["table_name_"], r["check_type"], r["check_status"], r["failed_count"], r["check_date"]) for r in detail.collect()] == [
        ("stg_brands", "NULL", "WARNING", 2, at), ("stg_orders", "DATE", "FAIL", 3, at), ("stg_orders", "DATE", "PASS", 0, at), ("stg_orders", "NULL", "PASS", 0, at)]

    stored = [(1, "Keys", "a", "dim_stores", "PASS", 5, 0, D("0.00"), "fine", at), (2, "Keys", "b", "dim_dates", "FAIL", 4, 1, D("25.00"), "bad", at),
              (3, "Values", "c", "fact_sales", "WARNING", 8, 2, D("25.00"), "odd", at)]
    results = spark.createDataFrame(stored, "check_id bigint, check_category string, check_name string, table_name string, test_result string, "
                                            "total_rows bigint, issue_count bigint, issue_percentage decimal(5,2), message string, checked_at timestamp")
    assert rows(quality_reports.warehouse_detail_report(results)) == stored
    assert rows(quality_reports.warehouse_failures(results)) == rows_of([(*r[1:5], *r[6:]) for r in stored[1:]])


def test_failures_come_by_status_and_size(spark):
    kept = [(status, count) for status in ("WARNING", "FAIL") for count in (7, 2)]
    results = spark.createDataFrame([("new", *x) for x in [*reversed(kept), ("PASS", 0)]], "batch_tag string, check_status string, failed_count bigint")
    for name in quality_reports.STAGING_COLUMNS:
        if name not in results.columns:
            results = results.selectExpr("*", f"'x' AS {name}")
    assert [(r["check_status"], r["failed_count"]) for r in quality_reports.staging_failures(results, "new").collect()] == kept
