"""Physical plans stay inside the JVM, push filters down and read few columns."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

import spokestar.queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "sales_by_month", "sales_by_store", "sales_summary", "monthly_sales_by_category",
    "approx_distinct_customers_by_store_month", "stg_order_items", "duplicate_audit",
    "approx_duplicate_audit", "check_required_fields", "primary_key_violations", "dense_surrogate_ids",
])
def test_no_python_in_plans(spark, small_dir, name):
    plan = _plan(getattr(q, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_pushes_filters_and_prunes_columns(spark, small_dir):
    plan = _plan(q.sales_by_month(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_id)" in plan
    # the store scan reads only what the staged store row needs, not contact columns
    store_scans = [line for line in plan.splitlines()
                   if line.startswith("ReadSchema:") and "store_name" in line]
    assert store_scans and all("phone" not in line and "email" not in line for line in store_scans)
    # lines are totalled per order before the one large join
    assert plan.index("HashAggregate") < plan.index("Join")


def test_one_scan_per_table_for_row_checks(spark, small_dir):
    plan = _plan(q.check_required_fields(spark, small_dir))
    scans = [line for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 9
