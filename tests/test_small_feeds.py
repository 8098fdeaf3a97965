"""Hand-computed results on the small invented feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spokestar.operators import analytics, model, staging
from spokestar.operators import quality_staging as qs
from spokestar.operators import quality_warehouse as qw
from tests.fixtures import small_store_feeds

AS_OF = dt.date(2020, 1, 1)


def _rows(df, key):
    return {r[key]: r for r in df.collect()}


def test_customer_names_and_states(spark):
    stg = staging.build_staging(small_store_feeds(spark))
    got = _rows(stg["customers"], "customer_id")
    assert got[1]["customer_name"] == "Ada Stone"
    assert got[1]["city"] == "Albany"
    assert got[2]["customer_name"] is None
    assert got[3]["customer_name"] == "Cy Reed"
    assert [got[i]["state"] for i in (1, 2, 3)] == ["New York", "Carlifornia", "Texas"]
    assert len(got) == 3 and stg["customers"].count() == 3


def test_order_lines_and_rounding(spark):
    lines = staging.build_staging(small_store_feeds(spark))["order_items"]
    assert lines.count() == 5
    sales = {(r["order_id"], r["item_id"]): r["sales"] for r in lines.collect()}
    # 1.05 * 1 * 0.90 = 0.945 rounds half away from zero
    assert sales[(1, 2)] == Decimal("0.95")
    assert sales[(1, 1)] == Decimal("180.00")


def test_shipped_date_defaults_to_required_date(spark):
    orders = _rows(staging.build_staging(small_store_feeds(spark))["orders"], "order_id")
    assert orders[2]["shipped_date"] == dt.date(2016, 1, 4)
    assert orders[4]["shipped_date"] == dt.date(2016, 2, 3)


def test_duplicate_audit(spark):
    audit = _rows(staging.duplicate_audit(small_store_feeds(spark)), "table_name_")
    assert audit["stg_customers"]["duplicate_count"] == 1
    assert audit["stg_orders"]["duplicate_count"] == 0
    assert audit["stg_order_items"]["duplicate_count"] == 1
    assert audit["stg_orders"]["duplicate_status"] == "NO DUPLICATE"
    assert audit["stg_customers"]["duplicate_status"] == "DUPLICATE FOUND"


def test_staging_checks(spark):
    raw = small_store_feeds(spark)
    stg = staging.build_staging(raw)
    results = {(r["table_name_"], r["check_type"], r["check_description"]): r
               for r in qs.staging_checks(raw, stg, AS_OF).collect()}
    assert len(results) == 32
    null = results[("stg_customers", "NULL_CHECK",
                    "Check for NULL in required fields (customer_id, customer_name)")]
    assert (null["record_count"], null["failed_count"], null["pass_rate"], null["check_status"]) == (
        3, 1, Decimal("66.67"), "FAIL")
    count = results[("stg_customers", "COUNT_VALIDATION", "Raw count: 4, Staging count: 3")]
    assert (count["failed_count"], count["pass_rate"], count["check_status"]) == (1, Decimal("75.00"),
                                                                                 "WARNING")
    early = results[("stg_orders", "INVALID_DATE_RANGE", "Check shipped_date is not before order_date")]
    assert (early["failed_count"], early["pass_rate"], early["check_status"]) == (1, Decimal("75.00"),
                                                                                 "FAIL")
    missing = results[("stg_orders", "COMPLETENESS_CHECK", "Orders without order items: 1 out of 4")]
    assert (missing["pass_rate"], missing["check_status"]) == (Decimal("75.00"), "WARNING")


def test_model_and_reports(spark):
    stg = staging.build_staging(small_store_feeds(spark))
    wh = model.build_warehouse(stg, AS_OF)
    dates = wh["dim_dates"].orderBy("date_id").collect()
    assert [r["week_of_year"] for r in dates] == [0, 1, 5]
    assert [r["date_id"] for r in dates] == [1, 2, 3]
    assert dates[0]["month_name"] == "January"
    assert wh["fact_sales"].count() == 4
    by_store = _rows(analytics.sales_by_store(wh["fact_sales"], wh["dim_stores"]), "store_name")
    assert by_store["North Shop"]["total_sales"] == Decimal("183.47")
    assert by_store["South Shop"]["total_sales"] == Decimal("100.00")
    checks = {(r["check_name"], r["table_name"]): r for r in qw.warehouse_checks(wh).collect()}
    orphan = checks[("Orphaned Customer Records", "fact_sales")]
    assert (orphan["issue_count"], orphan["total_rows"], orphan["issue_percentage"],
            orphan["test_result"]) == (1, 4, Decimal("25.00"), "FAIL")
    assert checks[("Date Dimension Continuity", "dim_dates")]["test_result"] == "PASS"
    assert checks[("Fact Grain Validation", "fact_sales")]["issue_count"] == 0


def test_warehouse_check_ids_follow_report_order(spark):
    stg = staging.build_staging(small_store_feeds(spark))
    rows = qw.warehouse_checks(model.build_warehouse(stg, AS_OF)).orderBy("check_id").collect()
    assert [r["check_id"] for r in rows] == list(range(1, 27))
    assert rows[0]["table_name"] == "dim_customers" and rows[4]["table_name"] == "dim_dates"
    assert rows[13]["check_name"] == "NULL Foreign Keys"
    assert rows[23]["check_name"] == "Negative Stock Quantities"
    assert rows[25]["table_name"] == "fact_inventory"


def test_monthly_totals_reconcile_with_store_totals(spark):
    stg = staging.build_staging(small_store_feeds(spark))
    wh = model.build_warehouse(stg, AS_OF)
    monthly = analytics.sales_by_month(wh["fact_sales"], wh["dim_stores"], wh["dim_dates"])
    stores = analytics.sales_by_store(wh["fact_sales"], wh["dim_stores"])
    assert (sum(r["monthly_sales"] for r in monthly.collect())
            == sum(r["total_sales"] for r in stores.collect()))
