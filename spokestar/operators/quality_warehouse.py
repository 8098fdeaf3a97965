"""The 26 warehouse quality checks.

Every check yields rows of one layout: check_category, check_name,
table_name, test_result, total_rows, issue_count, issue_percentage, message.
issue_percentage, where a check reports one, is
``round(100 * issues / total, 2)`` and NULL for an empty table.

Relationship checks never join whole facts to dimensions: the fact is first
reduced to one row per key with its row count (combined map-side, so a hot
key such as a walk-in customer costs one partial row per task), and only
those key counts meet the dimension's distinct keys.  Row-level rules on the
sales fact share a single aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.functions import exact_percent_sql, int_div_sql, line_amount_unrounded_sql
from spokestar.functions.text import sql_literal as lit

RESULT_COLUMNS = ("check_category", "check_name", "table_name", "test_result",
                  "total_rows", "issue_count", "issue_percentage", "message")

# (dimension, key) of the key-uniqueness checks, in report order.
DIMENSION_KEYS: tuple[tuple[str, str], ...] = (
    ("dim_customers", "customer_id"),
    ("dim_products", "product_id"),
    ("dim_stores", "store_id"),
    ("dim_staffs", "staff_id"),
    ("dim_dates", "date_id"),
)

# (fact, key, dimension, label) of the orphan checks, in report order.
ORPHAN_RULES: tuple[tuple[str, str, str, str], ...] = (
    ("fact_sales", "customer_id", "dim_customers", "Customer"),
    ("fact_sales", "product_id", "dim_products", "Product"),
    ("fact_sales", "store_id", "dim_stores", "Store"),
    ("fact_sales", "staff_id", "dim_staffs", "Staff"),
    ("fact_sales", "date_id", "dim_dates", "Date"),
    ("fact_inventory", "product_id", "dim_products", "Product"),
    ("fact_inventory", "store_id", "dim_stores", "Store"),
)

SALES_FOREIGN_KEYS: tuple[tuple[str, str], ...] = (
    ("customer_id", "Customer"), ("product_id", "Product"), ("store_id", "Store"),
    ("staff_id", "Staff"), ("date_id", "Date"))

NULL_PCT = "cast(NULL AS decimal(5,2))"


def _result(category: str, name: str, table: str, result: str, total: str, issues: str,
            pct: str, message: str) -> str:
    """One result row as a ``named_struct`` expression."""
    return (f"named_struct('check_category', {lit(category)}, 'check_name', {lit(name)}, "
            f"'table_name', {lit(table)}, 'test_result', {result}, "
            f"'total_rows', cast({total} AS bigint), 'issue_count', cast({issues} AS bigint), "
            f"'issue_percentage', cast({pct} AS decimal(5,2)), 'message', {message})")


def _rows(measures: DataFrame, results: list[str]) -> DataFrame:
    return measures.selectExpr(f"inline(array({', '.join(results)}))")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union check results of the same layout."""
    return _union(parts)


def _status(issues: str, bad: str) -> str:
    return f"CASE WHEN {issues} = 0 THEN 'PASS' ELSE '{bad}' END"


def _msg(issues: str, ok: str, prefix: str, suffix: str) -> str:
    return f"CASE WHEN {issues} = 0 THEN {lit(ok)} ELSE concat({lit(prefix)}, {issues}, {lit(suffix)}) END"


def check_key_uniqueness(dim: DataFrame, table: str, key: str) -> DataFrame:
    """Rows minus distinct non-NULL keys of one dimension; FAIL if any."""
    m = dim.selectExpr("count(1) AS t", f"count(DISTINCT {key}) AS d")
    return _rows(m, [_result("Surrogate Keys", "Primary Key Uniqueness", table,
                             _status("(t - d)", "FAIL"), "t", "t - d", NULL_PCT,
                             _msg("(t - d)", f"All {key} values are unique", "Found ",
                                  f" duplicate {key} values"))])


def check_null_customer_key(dim_customers: DataFrame) -> DataFrame:
    """NULL primary keys in the customer dimension; FAIL if any."""
    m = dim_customers.selectExpr("count(1) AS t", "count_if(customer_id IS NULL) AS n")
    return _rows(m, [_result("Surrogate Keys", "NULL Primary Key Check", "dim_customers",
                             _status("n", "FAIL"), "t", "n", NULL_PCT,
                             _msg("n", "No NULL customer_id values found", "Found ",
                                  " NULL customer_id values"))])


def _dim_keys(dim: DataFrame, key: str) -> DataFrame:
    return (dim.where(f"{key} IS NOT NULL").selectExpr(f"{key} AS _k").distinct()
            .withColumn("_known", F.lit(True)))


def check_orphan_keys(fact: DataFrame, fact_name: str, key: str, dim: DataFrame,
                      dim_name: str, label: str) -> DataFrame:
    """Fact rows whose non-NULL ``key`` has no row in ``dim``; FAIL if any."""
    key_counts = fact.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    m = key_counts.join(_dim_keys(dim, key), "_k", "left").selectExpr(
        "coalesce(sum(_n), 0) AS t",
        "coalesce(sum(CASE WHEN _k IS NOT NULL AND _known IS NULL THEN _n END), 0) AS i")
    return _rows(m, [_orphan_result(fact_name, key, dim_name, label, "t", "i")])


def _orphan_result(fact_name: str, key: str, dim_name: str, label: str, total: str, issues: str) -> str:
    noun = "inventory records" if fact_name == "fact_inventory" else "fact records"
    return _result("Referential Integrity", f"Orphaned {label} Records", fact_name,
                   _status(issues, "FAIL"), total, issues, exact_percent_sql(issues, total),
                   _msg(issues, f"All {key} values have matching dimension records",
                        "Found ", f" {noun} with {key} not in {dim_name}"))


def key_measures(fact: DataFrame, key: str, dim: DataFrame) -> DataFrame:
    """What every relationship check between a fact and a dimension needs, from one read of both."""
    counts = fact.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(_dim_keys(dim, key), "_k", "full").selectExpr(
        "coalesce(sum(_n), 0) AS fact_rows",
        "coalesce(sum(CASE WHEN _k IS NOT NULL AND _known IS NULL THEN _n END), 0) AS orphans",
        "coalesce(sum(CASE WHEN _k IS NOT NULL THEN _n END), 0) AS keyed_rows",
        "count_if(_k IS NOT NULL AND _n IS NOT NULL) AS used_keys",
        "count_if(_known) AS known_keys", "count_if(_known AND _n IS NULL) AS unused_keys")


def sales_row_measures(fact_sales: DataFrame) -> DataFrame:
    """One aggregate over the sales fact feeding every row-level sales rule."""
    any_null = " OR ".join(f"{k} IS NULL" for k, _ in SALES_FOREIGN_KEYS)
    variance = f"abs(total_amount - {line_amount_unrounded_sql()})"
    return fact_sales.selectExpr(
        "count(1) AS t",
        f"count_if({any_null}) AS null_fk",
        *[f"count_if({k} IS NULL) AS null_{k}" for k, _ in SALES_FOREIGN_KEYS],
        "count_if(quantity < 0) AS neg_qty",
        "count_if(list_price < 0) AS neg_price",
        "count_if(discount < 0 OR discount > 1) AS bad_discount",
        f"count_if({variance} > 0.01BD) AS bad_amount")


def _null_fk_result() -> str:
    parts = []
    for i, (k, label) in enumerate(SALES_FOREIGN_KEYS):
        parts += [lit(("NULL FKs - " if i == 0 else ", ") + f"{label}: "), f"null_{k}"]
    return _result("Referential Integrity", "NULL Foreign Keys", "fact_sales",
                   _status("null_fk", "WARNING"), "t", "null_fk", exact_percent_sql("null_fk", "t"),
                   f"concat({', '.join(parts)})")


def _non_negative_result(name: str, table: str, col: str, severity: str, what: str,
                         measure: str) -> str:
    return _result("Data Quality", name, table, _status(measure, severity), "t", measure,
                   exact_percent_sql(measure, "t"),
                   _msg(measure, f"No negative {what} found", "Found ", f" records with negative {col}"))


def _quantity_result() -> str:
    return _non_negative_result("Negative Quantities", "fact_sales", "quantities", "FAIL",
                                "quantities", "neg_qty")


def _price_result() -> str:
    return _non_negative_result("Negative Prices", "fact_sales", "list_price", "FAIL", "prices",
                                "neg_price")


def _discount_result() -> str:
    return _result("Data Quality", "Invalid Discount Values", "fact_sales",
                   _status("bad_discount", "FAIL"), "t", "bad_discount",
                   exact_percent_sql("bad_discount", "t"),
                   _msg("bad_discount", "All discounts are in valid range (0-1)", "Found ",
                        " records with discount outside 0-1 range"))


def _amount_result() -> str:
    return _result("Data Quality", "Total Amount Calculation", "fact_sales",
                   _status("bad_amount", "WARNING"), "t", "bad_amount",
                   exact_percent_sql("bad_amount", "t"),
                   _msg("bad_amount", "All total_amount calculations are accurate", "Found ",
                        " records with total_amount calculation variance > 0.01"))


def inventory_measures(fact_inventory: DataFrame) -> DataFrame:
    return fact_inventory.selectExpr("count(1) AS t", "count_if(stock_quantity < 0) AS neg_stock")


def _negative_stock_result() -> str:
    return _non_negative_result("Negative Stock Quantities", "fact_inventory", "stock_quantity",
                                "WARNING", "stock quantities", "neg_stock")


def check_null_foreign_keys(fact_sales: DataFrame) -> DataFrame:
    """Sales rows with any NULL foreign key, with a count per key; WARNING if any."""
    return _rows(sales_row_measures(fact_sales), [_null_fk_result()])


def check_customer_cardinality(fact_sales: DataFrame) -> DataFrame:
    """Sales to customers is many-to-one; reports average sales rows per customer."""
    m = fact_sales.where("customer_id IS NOT NULL").selectExpr(
        "count(1) AS t", "count(DISTINCT customer_id) AS d")
    return _rows(m, [_cardinality_result("t", "d")])


def _cardinality_result(rows: str, keys: str) -> str:
    # round(rows / keys, 2) half away from zero, in integer arithmetic
    average = f"cast(cast({int_div_sql(f'200 * {rows} + {keys}', f'2 * {keys}')} AS decimal(30,0)) * 0.01BD AS string)"
    msg = (f"CASE WHEN {keys} > 0 THEN concat('Many-to-One relationship confirmed. "
           f"Avg facts per customer: ', {average}) END")
    return _result("Relationships", "Cardinality Check", "fact_sales -> dim_customers",
                   f"CASE WHEN {rows} > {keys} THEN 'PASS' ELSE 'WARNING' END", rows,
                   "cast(NULL AS bigint)", NULL_PCT, msg)


def check_unused_dimension_rows(dim: DataFrame, dim_name: str, fact: DataFrame, key: str,
                                name: str, noun: str) -> DataFrame:
    """Distinct dimension keys that never occur in the fact; WARNING if any."""
    used = (fact.where(f"{key} IS NOT NULL").selectExpr(f"{key} AS _k").distinct()
            .withColumn("_used", F.lit(True)))
    keys = dim.where(f"{key} IS NOT NULL").selectExpr(f"{key} AS _k").distinct()
    m = keys.join(used, "_k", "left").selectExpr("count(1) AS t", "count_if(_used IS NULL) AS i")
    return _rows(m, [_unused_result(dim_name, name, noun, "t", "i")])


def _unused_result(dim_name: str, name: str, noun: str, total: str, issues: str) -> str:
    return _result("Relationships", name, dim_name, _status(issues, "WARNING"), total, issues,
                   exact_percent_sql(issues, total), f"concat({issues}, {lit(f' {noun} have no sales transactions')})")


def check_date_uniqueness(dim_dates: DataFrame) -> DataFrame:
    """Rows minus distinct calendar dates of the date dimension; FAIL if any."""
    m = dim_dates.selectExpr("count(1) AS t", "count(DISTINCT full_date) AS d")
    return _rows(m, [_result("Relationships", "Date Dimension Continuity", "dim_dates",
                             _status("(t - d)", "FAIL"), "t", "t - d", NULL_PCT,
                             _msg("(t - d)", "All dates are unique, no duplicates found", "Found ",
                                  " duplicate dates"))])


def check_staff_store(dim_staffs: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Staff whose non-NULL store id is missing from the store dimension; FAIL if any."""
    joined = dim_staffs.selectExpr("store_id AS _k").join(_dim_keys(dim_stores, "store_id"), "_k", "left")
    m = joined.selectExpr("count(1) AS t", "count_if(_k IS NOT NULL AND _known IS NULL) AS i")
    return _rows(m, [_result("Relationships", "Staff-Store Relationship", "dim_staffs",
                             _status("i", "FAIL"), "t", "i", NULL_PCT,
                             _msg("i", "All staff members have valid store assignments", "Found ",
                                  " staff members with invalid store_id"))])


def check_non_negative(fact_sales: DataFrame, fact_inventory: DataFrame) -> DataFrame:
    """Negative sales quantities and prices (FAIL), negative stock (WARNING)."""
    sales = _rows(sales_row_measures(fact_sales), [_quantity_result(), _price_result()])
    return sales.unionByName(_rows(inventory_measures(fact_inventory), [_negative_stock_result()]))


def check_discount_range(fact_sales: DataFrame) -> DataFrame:
    """Discounts below 0 or above 1; FAIL if any."""
    return _rows(sales_row_measures(fact_sales), [_discount_result()])


def check_total_amount(fact_sales: DataFrame) -> DataFrame:
    """Stored amounts off their formula by more than one cent; WARNING if any."""
    return _rows(sales_row_measures(fact_sales), [_amount_result()])


def check_fact_grain(fact: DataFrame, table: str, grain: tuple[str, str]) -> DataFrame:
    """Grain groups holding more than one row (NULLs group together); FAIL if any."""
    groups = fact.groupBy(*grain).agg(F.count(F.lit(1)).alias("_n"))
    m = groups.selectExpr("coalesce(sum(_n), 0) AS t", "count_if(_n > 1) AS i")
    ok = f"No duplicate grain combinations found ({grain[0]} + {grain[1]} is unique)"
    return _rows(m, [_result("Data Quality", "Fact Grain Validation", table, _status("i", "FAIL"),
                             "t", "i", NULL_PCT,
                             _msg("i", ok, "Found ", " duplicate combinations at fact grain level"))])


def warehouse_checks(wh: dict[str, DataFrame]) -> DataFrame:
    """All 26 warehouse checks numbered 1..26 by ``check_id`` in report order.

    Row-level sales rules (NULL keys, signs, discount, amount) share one
    aggregate over the sales fact, and all checks of a foreign key share the
    counts of its values.  The inputs should be materialised tables (for
    example the published warehouse), since several checks read them.
    """
    fs, fi = wh["fact_sales"], wh["fact_inventory"]
    placed = [check_key_uniqueness(wh[d], d, k).withColumn("check_id", F.lit(i))
              for i, (d, k) in enumerate(DIMENSION_KEYS, 1)]
    single = {
        6: check_null_customer_key(wh["dim_customers"]),
        18: check_date_uniqueness(wh["dim_dates"]),
        19: check_staff_store(wh["dim_staffs"], wh["dim_stores"]),
        24: _rows(inventory_measures(fi), [_negative_stock_result()]),
        25: check_fact_grain(fs, "fact_sales", ("order_id", "product_id")),
        26: check_fact_grain(fi, "fact_inventory", ("store_id", "product_id")),
    }
    placed += [rows.withColumn("check_id", F.lit(i)) for i, rows in single.items()]
    more = {
        "customer_id": {15: _cardinality_result("keyed_rows", "used_keys"),
                        16: _unused_result("dim_customers", "Unused Dimension Records", "customers", "known_keys", "unused_keys")},
        "product_id": {17: _unused_result("dim_products", "Unused Products in Sales", "products", "known_keys", "unused_keys")},
    }
    for i, (fact, key, dim, label) in enumerate(ORPHAN_RULES, 7):
        results = {i: _orphan_result(fact, key, dim, label, "fact_rows", "orphans")}
        if fact == "fact_sales":
            results |= more.get(key, {})
        placed.append(_placed(key_measures(wh[fact], key, wh[dim]), results))
    placed.append(_placed(sales_row_measures(fs), {
        14: _null_fk_result(), 20: _quantity_result(), 21: _price_result(), 22: _discount_result(), 23: _amount_result()}))
    return _union([rows.select(F.col("check_id").cast("bigint"), *RESULT_COLUMNS) for rows in placed]).orderBy("check_id")


def _placed(measures: DataFrame, results: dict[int, str]) -> DataFrame:
    """Results from one row of measures, each with its place in the report."""
    rows = ", ".join(f"named_struct('check_id', {i}, 'result', {result})" for i, result in results.items())
    return measures.selectExpr(f"inline(array({rows}))").select("check_id", "result.*")


def orphan_sales(fact_sales: DataFrame, dim_customers: DataFrame, limit: int = 100) -> DataFrame:
    """Up to ``limit`` sales rows whose non-NULL customer id is unknown.

    Unknown ids are found on distinct keys first (a map-side combined
    aggregate of the fact against the dimension's keys); only then are the
    sales rows of those ids picked with a semi join, which adaptive execution
    broadcasts when the set of unknown ids is small.  Which rows are returned
    is open; the cap is the point of the drill-down.
    """
    known = dim_customers.where("customer_id IS NOT NULL").select("customer_id").distinct()
    unknown = (fact_sales.where("customer_id IS NOT NULL").select("customer_id").distinct()
               .join(known, "customer_id", "left_anti"))
    return (fact_sales.join(unknown, "customer_id", "left_semi")
            .select("order_id", "customer_id", "product_id", "quantity", "total_amount")
            .limit(limit))
