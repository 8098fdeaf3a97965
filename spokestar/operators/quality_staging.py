"""The 32 staging quality checks.

Every check yields rows of one layout: table_name_, check_type,
check_description, check_status, record_count, failed_count, pass_rate.

All row-level measures of one staging table (row count, rows missing a
required field, distinct keys, date rules) are computed by a single
aggregate, so each staging table is scanned once for its checks; the raw
row count is a scalar subquery on the raw table.  The measures are then
unpivoted into result rows with ``inline``.  pass_rate is
``(record - failed) / record * 100`` rounded half away from zero, 0 for an
empty table, except for the count validation, which reports
``staging / raw * 100``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.functions import percent_or_zero_sql
from spokestar.functions.text import sql_literal
from spokestar.operators.staging import AUDIT_RULES, build_staging, staged_with_copies
from spokestar.schemas import staging_table_name

# Columns that must be present on a staged row, per feed.
REQUIRED_FIELDS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "customer_name"),
    "products": ("product_id", "product_name", "brand_id", "category_id"),
    "orders": ("order_id", "customer_id", "order_date"),
    "order_items": ("order_id", "product_id", "quantity", "list_price"),
    "stores": ("store_id", "store_name"),
    "staffs": ("staff_id", "staff_name", "store_id"),
    "stocks": ("store_id", "product_id", "quantity"),
    "brands": ("brand_id", "brand_name"),
    "categories": ("category_id", "category_name"),
}

# Key whose repetition is a staging duplicate, per feed.
DUPLICATE_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "orders": ("order_id",),
    "order_items": ("order_id", "product_id"),
    "stores": ("store_id",),
    "staffs": ("staff_id",),
    "stocks": ("store_id", "product_id"),
    "brands": ("brand_id",),
    "categories": ("category_id",),
}

# Order in which the suite reports tables.
SUITE_TABLE_ORDER: tuple[str, ...] = (
    "customers", "products", "orders", "order_items", "stores", "staffs", "stocks",
    "brands", "categories")

# Completeness rules: parent feed, its key, child feed, child column, label.
COMPLETENESS_RULES: tuple[tuple[str, str, str, str, str], ...] = (
    ("products", "product_id", "stocks", "product_id", "Products without stock info"),
    ("orders", "order_id", "order_items", "order_id", "Orders without order items"),
    ("stores", "store_id", "staffs", "store_id", "Stores without staff"),
)

RESULT_COLUMNS = ("table_name_", "check_type", "check_description", "check_status",
                  "record_count", "failed_count", "pass_rate")


def _result(table: str, check_type: str, description: str, status: str, record: str, failed: str,
            rate: str) -> str:
    """One result row as a ``named_struct`` expression."""
    return (f"named_struct('table_name_', {sql_literal(table)}, 'check_type', {sql_literal(check_type)}, "
            f"'check_description', {description}, 'check_status', {status}, "
            f"'record_count', cast({record} AS bigint), 'failed_count', cast({failed} AS bigint), "
            f"'pass_rate', cast({rate} AS decimal(5,2)))")


def _pass_fail(failed: str, bad: str = "FAIL") -> str:
    return f"CASE WHEN {failed} = 0 THEN 'PASS' ELSE '{bad}' END"


def _duplicate_description(feed: str) -> str:
    keys = DUPLICATE_KEYS[feed]
    return "Check for duplicate " + (keys[0] if len(keys) == 1 else "(" + ", ".join(keys) + ")")


def _null_description(feed: str) -> str:
    base = "Check for NULL in required fields"
    if feed == "customers":
        return base + " (" + ", ".join(REQUIRED_FIELDS[feed]) + ")"
    return base


def _null_result(feed: str) -> str:
    return _result(staging_table_name(feed), "NULL_CHECK", sql_literal(_null_description(feed)),
                   _pass_fail("_null_failed"), "_rows", "_null_failed",
                   percent_or_zero_sql("_rows - _null_failed", "_rows"))


def _duplicate_result(feed: str) -> str:
    return _result(staging_table_name(feed), "DUPLICATE_CHECK", sql_literal(_duplicate_description(feed)),
                   _pass_fail("(_rows - _keys)"), "_rows", "_rows - _keys",
                   percent_or_zero_sql("_keys", "_rows"))


def _count_result(feed: str) -> str:
    return _result(staging_table_name(feed), "COUNT_VALIDATION",
                   "concat('Raw count: ', _raw_rows, ', Staging count: ', _rows)",
                   "CASE WHEN abs(_raw_rows - _rows) * 100 <= _raw_rows * 5 THEN 'PASS' ELSE 'WARNING' END",
                   "_raw_rows", "abs(_raw_rows - _rows)", percent_or_zero_sql("_rows", "_raw_rows"))


def _ship_before_order_result() -> str:
    return _result("stg_orders", "INVALID_DATE_RANGE",
                   sql_literal("Check shipped_date is not before order_date"),
                   _pass_fail("_early_ship"), "_rows", "_early_ship",
                   percent_or_zero_sql("_rows - _early_ship", "_rows"))


def _future_dates_result() -> str:
    return _result("stg_orders", "INVALID_DATE_RANGE", sql_literal("Check for future order/shipped dates"),
                   _pass_fail("_future"), "_rows", "_future",
                   percent_or_zero_sql("_rows - _future", "_rows"))


def raw_counted_rows(raw: DataFrame, feed: str):
    """Scalar subquery: raw rows that pass the staging key filter of ``feed``."""
    required = ("order_id",) if feed == "order_items" else AUDIT_RULES[feed][0]
    rows = raw.where(" AND ".join(f"{c} IS NOT NULL" for c in required)) if required else raw
    return rows.selectExpr("count(1)").scalar()


def _measure_exprs(feed: str, as_of: dt.date | None) -> list[str]:
    any_null = " OR ".join(f"{c} IS NULL" for c in REQUIRED_FIELDS[feed])
    measures = ["count(1) AS _rows",
                f"count_if({any_null}) AS _null_failed",
                f"count(DISTINCT {', '.join(DUPLICATE_KEYS[feed])}) AS _keys"]
    if feed == "orders":
        measures.append("count_if(shipped_date < order_date) AS _early_ship")
        if as_of is not None:
            limit = f"DATE'{as_of.isoformat()}'"
            measures.append(f"count_if(order_date > {limit} OR shipped_date > {limit}) AS _future")
    return measures


def staging_measures(stg: DataFrame, feed: str, as_of: dt.date | None = None,
                     raw: DataFrame | None = None) -> DataFrame:
    """One row of all row-level measures of staging table ``feed``."""
    out = stg.selectExpr(*_measure_exprs(feed, as_of))
    if raw is not None:
        out = out.withColumn("_raw_rows", raw_counted_rows(raw, feed))
    return out


def _measures_with_copies(counted: DataFrame, feed: str, as_of: dt.date | None) -> DataFrame:
    """Staging measures plus the raw count, from staged rows with raw multiplicities.

    Staging rows are the groups of identical staged projections, so the raw
    row count after the staging filter is the sum of the group sizes: one
    scan and one shuffle of the raw table serve every measure.
    """
    return counted.selectExpr(*_measure_exprs(feed, as_of), "coalesce(sum(_copies), 0) AS _raw_rows")


def _unpivot(measures: DataFrame, results: list[str]) -> DataFrame:
    return measures.selectExpr(f"inline(array({', '.join(results)}))")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_required_fields(stg: dict[str, DataFrame]) -> DataFrame:
    """NULL_CHECK for each staging table: rows missing a required field."""
    return _union([_unpivot(staging_measures(stg[f], f), [_null_result(f)])
                   for f in SUITE_TABLE_ORDER if f in stg])


def check_duplicate_keys(stg: dict[str, DataFrame]) -> DataFrame:
    """DUPLICATE_CHECK for each staging table: rows minus distinct keys."""
    return _union([_unpivot(staging_measures(stg[f], f), [_duplicate_result(f)])
                   for f in SUITE_TABLE_ORDER if f in stg])


def check_row_counts(raw: dict[str, DataFrame], stg: dict[str, DataFrame]) -> DataFrame:
    """COUNT_VALIDATION for each staging table against its filtered raw table."""
    return _union([_unpivot(staging_measures(stg[f], f, raw=raw[f]), [_count_result(f)])
                   for f in SUITE_TABLE_ORDER if f in stg])


def check_row_counts_from_raw(raw: dict[str, DataFrame]) -> DataFrame:
    """COUNT_VALIDATION computed from the raw tables alone, one aggregate each."""
    return _union([_unpivot(_measures_with_copies(staged_with_copies(raw[f], f), f, None),
                            [_count_result(f)])
                   for f in SUITE_TABLE_ORDER if f in raw])


def check_ship_before_order(stg_orders: DataFrame) -> DataFrame:
    """INVALID_DATE_RANGE: orders shipped before they were placed."""
    return _unpivot(staging_measures(stg_orders, "orders"), [_ship_before_order_result()])


def check_future_dates(stg_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """INVALID_DATE_RANGE: order or shipped dates after ``as_of``."""
    return _unpivot(staging_measures(stg_orders, "orders", as_of=as_of), [_future_dates_result()])


def check_completeness(stg: dict[str, DataFrame]) -> DataFrame:
    """COMPLETENESS_CHECK: products without stock, orders without lines, stores without staff.

    Both sides are reduced to distinct keys before the join, so only one row
    per key is shuffled however many children a parent has.
    """
    parts = []
    for parent, key, child, child_col, label in COMPLETENESS_RULES:
        keys = stg[parent].where(f"{key} IS NOT NULL").selectExpr(f"{key} AS _k").distinct()
        present = (stg[child].where(f"{child_col} IS NOT NULL")
                   .selectExpr(f"{child_col} AS _k").distinct()
                   .withColumn("_has_child", F.lit(True)))
        m = keys.join(present, "_k", "left").selectExpr(
            "count(1) AS _record", "count_if(_has_child IS NULL) AS _failed")
        parts.append(_unpivot(m, [_result(
            staging_table_name(parent), "COMPLETENESS_CHECK",
            f"concat({sql_literal(label + ': ')}, _failed, ' out of ', _record)",
            _pass_fail("_failed", "WARNING"), "_record", "_failed",
            percent_or_zero_sql("_record - _failed", "_record"))]))
    return _union(parts)


def staging_checks_from_raw(raw: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """All 32 staging check results computed from the raw tables alone.

    Each raw table is aggregated once into its staged rows with their raw
    multiplicities, which yields every row-level measure and the raw count;
    the completeness checks use the staged tables.  Equal to
    :func:`staging_checks` over the staging tables the cleaners produce.
    """
    parts = []
    for feed in SUITE_TABLE_ORDER:
        results = [_null_result(feed), _duplicate_result(feed), _count_result(feed)]
        if feed == "orders":
            results += [_ship_before_order_result(), _future_dates_result()]
        parts.append(_unpivot(_measures_with_copies(staged_with_copies(raw[feed], feed), feed,
                                                    as_of if feed == "orders" else None), results))
    parts.append(check_completeness(build_staging(raw)))
    return _union(parts)


def staging_checks(raw: dict[str, DataFrame], stg: dict[str, DataFrame],
                   as_of: dt.date) -> DataFrame:
    """All 32 staging check results, one fused aggregate per staging table.

    Per table: NULL_CHECK, DUPLICATE_CHECK and COUNT_VALIDATION (plus the two
    date checks for orders) come from one scan of the staging table and one
    counting scan of the raw table; then the three completeness checks.
    """
    parts = []
    for feed in SUITE_TABLE_ORDER:
        results = [_null_result(feed), _duplicate_result(feed), _count_result(feed)]
        if feed == "orders":
            results += [_ship_before_order_result(), _future_dates_result()]
        measures = staging_measures(stg[feed], feed, as_of=as_of if feed == "orders" else None,
                                    raw=raw[feed])
        parts.append(_unpivot(measures, results))
    parts.append(check_completeness(stg))
    return _union(parts)
