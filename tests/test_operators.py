"""Reporting chains, quarantine, order merges and check edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spokestar.operators import model, staging
from spokestar.operators import quality_reports as reports
from spokestar.operators import quality_staging as qs
from spokestar.operators import quality_warehouse as qw
from spokestar.operators.hierarchy import reporting_chain
from spokestar.operators.order_lines import merge_orders, split_order_lines
from tests.fixtures import D, raw_tables


def _walk(managers: dict[int, int]) -> dict[int, tuple[int | None, int | None]]:
    """Follow manager links one hop at a time; None for members in a cycle."""
    out = {}
    for start in managers:
        seen, node, levels = {start}, start, 0
        while True:
            nxt = managers.get(node, 0)
            if nxt == 0 or nxt not in managers:
                out[start] = (node, levels)
                break
            if nxt in seen:
                out[start] = (None, None)
                break
            seen.add(nxt)
            node, levels = nxt, levels + 1
    return out


def test_reporting_chain_matches_a_walk(spark):
    # invented hierarchy: a 9-deep chain, a second tree, an unknown manager,
    # a two-member cycle with a follower, and a member listed with two managers
    rows = [(1, "a", 1, 0)] + [(i, "x", 1, i - 1) for i in range(2, 11)]
    rows += [(20, "b", 2, 0), (21, "c", 2, 20), (22, "d", 2, 21), (23, "e", 2, 77)]
    rows += [(30, "f", 3, 31), (31, "g", 3, 30), (32, "h", 3, 31)]
    rows += [(40, "i", 3, 22), (40, "i", 3, 5)]
    staffs = spark.createDataFrame(rows, "staff_id bigint, staff_name string, store_id bigint, manager_id bigint")
    managers: dict[int, int] = {}
    for sid, _, _, mid in rows:
        managers[sid] = min(mid, managers.get(sid, mid))
    want = _walk(managers)
    got = {r["staff_id"]: (r["top_manager_id"], r["levels"]) for r in reporting_chain(staffs).collect()}
    assert got == want
    assert got[10] == (1, 9) and got[40] == (1, 5) and got[30] == (None, None)


def test_quarantine_splits_every_line_once(spark):
    lines = spark.createDataFrame([
        (1, 1, 1, 1, D("10.00"), D("0.10"), None),
        (1, 2, None, -1, D("-5.00"), D("1.10"), None),
        (2, 1, 3, 2, D("4.00"), None, None),
        (None, 1, 3, 2, D("4.00"), D("-0.05"), None),
        (3, 1, 3, 0, D("4.00"), D("1.00"), None),
    ], "order_id bigint, item_id bigint, product_id bigint, quantity int, list_price decimal(10,2), "
       "discount decimal(10,2), sales decimal(10,2)")
    valid, bad = split_order_lines(lines)
    reasons = {(r["order_id"], r["item_id"]): r["reason"] for r in bad.collect()}
    assert reasons == {
        (1, 2): "missing_required,negative_quantity,negative_price,discount_out_of_range",
        (None, 1): "missing_required,discount_out_of_range",
    }
    assert valid.count() + bad.count() == lines.count()
    assert valid.join(bad.drop("reason"), ["order_id", "item_id"], "inner").count() == 0


def test_order_merge_replaces_and_is_idempotent(spark):
    schema = ("order_id bigint, customer_id bigint, order_date date, shipped_date date, "
              "store_id bigint, staff_id bigint")
    d = dt.date(2018, 1, 1)
    base = spark.createDataFrame([(1, 1, d, None, 1, 1), (2, 2, d, None, 1, 1)], schema)
    delta = spark.createDataFrame([(2, 2, d, d, 1, 1), (3, 3, d, d, 2, 2)], schema)
    once = merge_orders(base, delta)
    twice = merge_orders(once, delta)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {(r["order_id"], r["shipped_date"]) for r in once.collect()} == {(1, None), (2, d), (3, d)}


def test_empty_tables_pass_every_check(spark):
    raw = raw_tables(spark)
    stg = staging.build_staging(raw)
    results = qs.staging_checks(raw, stg, dt.date(2020, 1, 1)).collect()
    assert len(results) == 32
    assert all(r["check_status"] == "PASS" and r["pass_rate"] == Decimal("0.00") for r in results)
    wh = model.build_warehouse(stg, dt.date(2020, 1, 1), with_ids=False)
    checks = {r["check_id"]: r for r in qw.warehouse_checks(wh).collect()}
    assert len(checks) == 26
    assert checks[15]["test_result"] == "WARNING" and checks[15]["message"] is None
    assert all(checks[i]["test_result"] == "PASS" for i in checks if i != 15)
    assert all(checks[i]["issue_percentage"] is None for i in checks)


def test_row_count_tolerance_is_five_percent(spark):
    def lines(n):
        return [(i, 1, 1, 1, D("1.00"), D("0.00")) for i in range(n)]
    for lost, status in ((5, "PASS"), (6, "WARNING")):
        # 100 raw rows of which ``lost`` repeat earlier ones: 100 - lost staged rows
        raw = raw_tables(spark, order_items=lines(100 - lost) + lines(lost))
        stg = staging.build_staging(raw)
        row = qs.check_row_counts({"order_items": raw["order_items"]},
                                  {"order_items": stg["order_items"]}).collect()[0]
        assert (row["record_count"], row["failed_count"], row["check_status"]) == (100, lost, status)


def test_discount_and_amount_rules(spark):
    rows = [(1, i, 1, 1, 1, 1, 1, 1, 1, D("10.00"), D("0"), disc, amt) for i, (disc, amt) in enumerate([
        (D("-0.01"), D("10.10")), (D("0.00"), D("10.00")), (D("1.00"), D("0.00")),
        (D("1.01"), D("-0.10")), (None, None), (D("0.10"), D("9.01")), (D("0.10"), D("9.02"))])]
    fact = spark.createDataFrame(rows, "sales_id bigint, order_id bigint, item_id bigint, customer_id bigint, "
                                 "product_id bigint, store_id bigint, staff_id bigint, date_id bigint, "
                                 "quantity int, list_price decimal(10,2), sales decimal(10,2), "
                                 "discount decimal(10,2), total_amount decimal(10,2)")
    discount = qw.check_discount_range(fact).collect()[0]
    assert discount["issue_count"] == 2 and discount["test_result"] == "FAIL"
    amount = qw.check_total_amount(fact).collect()[0]
    assert amount["issue_count"] == 1 and amount["test_result"] == "WARNING"


def test_key_three_times_counts_two_rows_and_one_group(spark):
    rows = [(1, i, 7, 1, D("1.00"), D("0.00")) for i in range(3)]
    stg = staging.build_staging(raw_tables(spark, order_items=rows))
    dup = qs.check_duplicate_keys({"order_items": stg["order_items"]}).collect()[0]
    assert dup["failed_count"] == 2
    fact = stg["order_items"].selectExpr("order_id", "product_id")
    grain = qw.check_fact_grain(fact, "fact_sales", ("order_id", "product_id")).collect()[0]
    assert grain["issue_count"] == 1


def test_health_labels(spark):
    def result(table, status):
        return (1, dt.datetime(2020, 1, 1), table, "NULL_CHECK", "x", status, 1, 0, D("100.00"), "b")
    rows = ([result("a", "PASS")] * 3 + [result("b", "FAIL")] * 2 + [result("b", "PASS")]
            + [result("c", "FAIL")] * 3)
    df = spark.createDataFrame(rows, "check_id bigint, check_date timestamp, table_name_ string, "
                               "check_type string, check_description string, check_status string, "
                               "record_count bigint, failed_count bigint, pass_rate decimal(5,2), "
                               "batch_tag string")
    got = [(r["table_name_"], r["data_quality_status"])
           for r in reports.staging_health_by_table(df, "b").collect()]
    assert got == [("c", "CRITICAL"), ("b", "NEEDS ATTENTION"), ("a", "HEALTHY")]
