"""Estimating queries stay within their stated error of the exact answer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import spokestar.queries as q
from spokestar.operators import staging


def test_approx_duplicate_audit_within_two_percent(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    exact = {r["table_name_"]: r["duplicate_count"] for r in q.duplicate_audit(spark, source).collect()}
    raw = q.raw_layer(spark, source)
    estimate = {r["table_name_"]: r for r in q.approx_duplicate_audit(spark, source).collect()}
    for feed, (required, keys) in staging.AUDIT_RULES.items():
        rows = raw[feed]
        for c in required:
            rows = rows.where(f"{c} IS NOT NULL")
        distinct_keys = rows.selectExpr(f"count(DISTINCT {', '.join(keys)})").first()[0]
        name = f"stg_{feed}"
        got = estimate[name]
        assert abs(got["duplicate_count"] - exact[name]) <= 0.02 * distinct_keys
        assert got["duplicate_count"] >= 0
        assert got["duplicate_status"] == ("DUPLICATE FOUND" if got["duplicate_count"] > 0
                                           else "NO DUPLICATE")


def test_distinct_customers_within_five_percent(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    wh = q.warehouse_layer(spark, source, "fact_sales", "dim_stores", "dim_dates")
    fact = wh["fact_sales"].join(wh["dim_stores"], "store_id").join(wh["dim_dates"], "date_id")
    exact = {(r["year_"], r["month_"], r["store_name"]): r["n"] for r in fact.groupBy(
        "year_", "month_", "store_name").agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {(r["year"], r["month"], r["store_name"]): r["customers"]
           for r in q.approx_distinct_customers_by_store_month(spark, source).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
