"""Reference SQL for the warehouse queries, written for DuckDB.

Each constant computes one query's result from the nine raw tables,
registered as views named ``raw_brands`` ... ``raw_stocks``, independently of
the Spark operators; the tests compare the two.  The SQL pins the rules that
differ between engines: ``trim(x, ' ')`` strips spaces only, ``||``
propagates NULL, composite distinct counts exclude tuples with a NULL member,
and exact percentages use integer arithmetic.  Queries whose result depends on
the clock use ``current_date``; queries with an open order or a sampled
choice of rows (surrogate ids, the capped drill-down, estimates) have no
reference SQL here.
"""

from __future__ import annotations

# Shared CTEs: the staging layer.
STAGING_CTES = """
stg_brands AS (
  SELECT DISTINCT brand_id, trim(brand_name, ' ') AS brand_name FROM raw_brands),
stg_categories AS (
  SELECT DISTINCT category_id, trim(category_name, ' ') AS category_name FROM raw_categories),
stg_products AS (
  SELECT DISTINCT product_id, trim(product_name, ' ') AS product_name, brand_id, category_id, list_price
  FROM raw_products WHERE product_id IS NOT NULL),
stg_customers AS (
  SELECT DISTINCT customer_id, trim(first_name || ' ' || last_name, ' ') AS customer_name,
         trim(city, ' ') AS city,
         CASE upper(rtrim(state, ' ')) WHEN 'NY' THEN 'New York' WHEN 'CA' THEN 'Carlifornia'
              ELSE 'Texas' END AS state
  FROM raw_customers WHERE customer_id IS NOT NULL),
stg_orders AS (
  SELECT DISTINCT order_id, customer_id, order_date, coalesce(shipped_date, required_date) AS shipped_date,
         store_id, staff_id
  FROM raw_orders WHERE order_id IS NOT NULL),
stg_order_items AS (
  SELECT DISTINCT order_id, item_id, product_id, quantity, list_price, discount,
         CAST(round(list_price * quantity * (1 - discount), 2) AS DECIMAL(10,2)) AS sales
  FROM raw_order_items WHERE order_id IS NOT NULL),
stg_stores AS (
  SELECT DISTINCT store_id, trim(store_name, ' ') AS store_name, trim(city, ' ') AS city,
         CASE upper(rtrim(state, ' ')) WHEN 'NY' THEN 'New York' WHEN 'CA' THEN 'Carlifornia'
              ELSE 'Texas' END AS state
  FROM raw_stores WHERE store_id IS NOT NULL),
stg_staffs AS (
  SELECT DISTINCT staff_id, trim(first_name || ' ' || last_name, ' ') AS staff_name, store_id,
         coalesce(manager_id, 0) AS manager_id
  FROM raw_staffs WHERE staff_id IS NOT NULL),
stg_stocks AS (
  SELECT DISTINCT store_id, product_id, quantity FROM raw_stocks
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL)"""

# Shared CTEs: the warehouse (a dimension with a NULL or repeated key is empty).
WAREHOUSE_CTES = STAGING_CTES + """,
dim_products_rows AS (
  SELECT p.product_id, p.product_name, b.brand_name, c.category_name, p.list_price
  FROM stg_products p LEFT JOIN stg_brands b ON p.brand_id = b.brand_id
  LEFT JOIN stg_categories c ON p.category_id = c.category_id),
dim_products AS (
  SELECT * FROM dim_products_rows WHERE NOT EXISTS (
    SELECT 1 FROM dim_products_rows GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1)),
dim_customers AS (
  SELECT customer_id, customer_name, city, state FROM stg_customers WHERE NOT EXISTS (
    SELECT 1 FROM stg_customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1)),
dim_stores AS (
  SELECT store_id, store_name, city, state FROM stg_stores WHERE NOT EXISTS (
    SELECT 1 FROM stg_stores GROUP BY store_id HAVING store_id IS NULL OR count(*) > 1)),
dim_staffs AS (
  SELECT staff_id, staff_name, store_id, manager_id FROM stg_staffs WHERE NOT EXISTS (
    SELECT 1 FROM stg_staffs GROUP BY staff_id HAVING staff_id IS NULL OR count(*) > 1)),
dim_dates AS (
  SELECT row_number() OVER (ORDER BY full_date) AS date_id, full_date,
         CAST(day(full_date) AS INTEGER) AS day_, CAST(month(full_date) AS INTEGER) AS month_,
         monthname(full_date) AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter_,
         CAST(year(full_date) AS INTEGER) AS year_,
         CAST(strftime(full_date, '%U') AS INTEGER) AS week_of_year
  FROM (SELECT DISTINCT order_date AS full_date FROM stg_orders WHERE order_date IS NOT NULL)),
fact_sales AS (
  SELECT i.order_id, i.item_id, o.customer_id, i.product_id, o.store_id, o.staff_id, d.date_id,
         i.quantity, i.list_price, i.sales, i.discount,
         CAST(round(i.quantity * i.list_price - i.discount * i.quantity * i.list_price, 2)
              AS DECIMAL(10,2)) AS total_amount
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
  JOIN dim_dates d ON o.order_date = d.full_date),
fact_inventory AS (
  SELECT store_id, product_id, quantity AS stock_quantity, current_date AS last_updated
  FROM stg_stocks)"""


def _with(ctes: str, body: str) -> str:
    return "WITH" + ctes + "\n" + body.strip() + "\n"


def _percent(part: str, whole: str) -> str:
    """round(100 * part / whole, 2) half away from zero; NULL when whole is 0."""
    return (f"CASE WHEN ({whole}) > 0 THEN CAST(((20000 * ({part}) + ({whole})) // (2 * ({whole})))"
            f" * 0.01 AS DECIMAL(5,2)) END")


def _rate(part: str, whole: str) -> str:
    """Staging pass rate: the percentage, or 0 for an empty table."""
    return f"coalesce({_percent(part, whole)}, CAST(0 AS DECIMAL(5,2)))"


# --------------------------------------------------------------- staging
STG_BRANDS_SQL = _with(STAGING_CTES, "SELECT * FROM stg_brands")
STG_CATEGORIES_SQL = _with(STAGING_CTES, "SELECT * FROM stg_categories")
STG_PRODUCTS_SQL = _with(STAGING_CTES, "SELECT * FROM stg_products")
STG_CUSTOMERS_SQL = _with(STAGING_CTES, "SELECT * FROM stg_customers")
STG_ORDERS_SQL = _with(STAGING_CTES, "SELECT * FROM stg_orders")
STG_ORDER_ITEMS_SQL = _with(STAGING_CTES, "SELECT * FROM stg_order_items")
STG_STORES_SQL = _with(STAGING_CTES, "SELECT * FROM stg_stores")
STG_STAFFS_SQL = _with(STAGING_CTES, "SELECT * FROM stg_staffs")
STG_STOCKS_SQL = _with(STAGING_CTES, "SELECT * FROM stg_stocks")

STANDARDIZE_STATE_CODES_SQL = """
SELECT state_code,
       CASE upper(rtrim(state_code, ' ')) WHEN 'NY' THEN 'New York' WHEN 'CA' THEN 'Carlifornia'
            ELSE 'Texas' END AS state_name
FROM (SELECT state AS state_code FROM raw_customers UNION SELECT state FROM raw_stores)
"""

DUPLICATE_AUDIT_SQL = """
WITH counts AS (
  SELECT 'stg_brands' AS t, count(*) - count(DISTINCT brand_id) AS n FROM raw_brands
  UNION ALL SELECT 'stg_categories', count(*) - count(DISTINCT category_id) FROM raw_categories
  UNION ALL SELECT 'stg_products', count(*) - count(DISTINCT product_id) FROM raw_products
    WHERE product_id IS NOT NULL
  UNION ALL SELECT 'stg_customers', count(*) - count(DISTINCT customer_id) FROM raw_customers
    WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'stg_orders', count(*) - count(DISTINCT order_id) FROM raw_orders
    WHERE order_id IS NOT NULL
  UNION ALL SELECT 'stg_order_items',
    count(*) - count(DISTINCT CASE WHEN product_id IS NOT NULL THEN (order_id, item_id, product_id) END)
    FROM raw_order_items WHERE order_id IS NOT NULL AND item_id IS NOT NULL
  UNION ALL SELECT 'stg_stores', count(*) - count(DISTINCT store_id) FROM raw_stores
    WHERE store_id IS NOT NULL
  UNION ALL SELECT 'stg_staffs', count(*) - count(DISTINCT staff_id) FROM raw_staffs
    WHERE staff_id IS NOT NULL
  UNION ALL SELECT 'stg_stocks', count(*) - count(DISTINCT (store_id, product_id)) FROM raw_stocks
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL)
SELECT t AS table_name_, CASE WHEN n > 0 THEN 'DUPLICATE FOUND' ELSE 'NO DUPLICATE' END AS duplicate_status,
       CAST(n AS BIGINT) AS duplicate_count
FROM counts
"""

# ----------------------------------------------------------------- model
DIM_PRODUCTS_SQL = _with(WAREHOUSE_CTES, "SELECT * FROM dim_products")
DIM_CUSTOMERS_SQL = _with(WAREHOUSE_CTES, "SELECT * FROM dim_customers")
DIM_STORES_SQL = _with(WAREHOUSE_CTES, "SELECT * FROM dim_stores")
DIM_STAFFS_SQL = _with(WAREHOUSE_CTES, "SELECT * FROM dim_staffs")
DIM_DATES_SQL = _with(WAREHOUSE_CTES, "SELECT * FROM dim_dates")

PRIMARY_KEY_VIOLATIONS_SQL = _with(WAREHOUSE_CTES, """
SELECT 'dim_products' AS dimension, product_id AS key_value, count(*) AS row_count FROM dim_products_rows
  GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_customers', customer_id, count(*) FROM stg_customers
  GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_stores', store_id, count(*) FROM stg_stores
  GROUP BY store_id HAVING store_id IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_staffs', staff_id, count(*) FROM stg_staffs
  GROUP BY staff_id HAVING staff_id IS NULL OR count(*) > 1
UNION ALL SELECT 'dim_dates', date_id, count(*) FROM dim_dates
  GROUP BY date_id HAVING date_id IS NULL OR count(*) > 1
""")

# ------------------------------------------------------------- analytics
WAREHOUSE_VOLUMES_SQL = _with(WAREHOUSE_CTES, """
SELECT (SELECT count(*) FROM fact_sales) AS sales_volume,
       (SELECT count(*) FROM fact_inventory) AS inventory_volume,
       (SELECT count(customer_id) FROM dim_customers) AS no_of_customers
""")

SALES_BY_MONTH_SQL = _with(WAREHOUSE_CTES, """
SELECT CAST(year(d.full_date) AS INTEGER) AS year, CAST(month(d.full_date) AS INTEGER) AS month,
       s.store_name, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS monthly_sales
FROM fact_sales f JOIN dim_stores s ON f.store_id = s.store_id JOIN dim_dates d ON f.date_id = d.date_id
GROUP BY 1, 2, 3
""")

SALES_BY_STORE_SQL = _with(WAREHOUSE_CTES, """
SELECT s.store_name, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_sales
FROM fact_sales f JOIN dim_stores s ON f.store_id = s.store_id
GROUP BY 1
""")

SALES_SUMMARY_SQL = _with(WAREHOUSE_CTES, """
SELECT s.store_name, p.product_name, c.customer_name, d.full_date, f.quantity, f.list_price, f.total_amount
FROM fact_sales f JOIN dim_stores s ON f.store_id = s.store_id
JOIN dim_products p ON f.product_id = p.product_id
JOIN dim_customers c ON f.customer_id = c.customer_id
JOIN dim_dates d ON f.date_id = d.date_id
""")

INVENTORY_BY_STORE_SQL = _with(WAREHOUSE_CTES, """
SELECT s.store_name, CAST(sum(i.stock_quantity) AS BIGINT) AS current_stock
FROM fact_inventory i JOIN dim_stores s ON i.store_id = s.store_id
GROUP BY 1 ORDER BY current_stock DESC
""")

STORE_SCORECARD_SQL = _with(WAREHOUSE_CTES, """
, sales AS (SELECT s.store_name, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_sales
  FROM fact_sales f JOIN dim_stores s ON f.store_id = s.store_id GROUP BY 1),
stock AS (SELECT s.store_name, CAST(sum(i.stock_quantity) AS BIGINT) AS current_stock
  FROM fact_inventory i JOIN dim_stores s ON i.store_id = s.store_id GROUP BY 1)
SELECT coalesce(sales.store_name, stock.store_name) AS store_name, total_sales, current_stock
FROM sales FULL OUTER JOIN stock ON sales.store_name IS NOT DISTINCT FROM stock.store_name
""")

STOCK_VALUE_BY_STORE_SQL = _with(WAREHOUSE_CTES, """
SELECT s.store_name, CAST(sum(i.stock_quantity) AS BIGINT) AS stock_units,
       CAST(sum(i.stock_quantity * p.list_price) AS DECIMAL(20,2)) AS stock_value
FROM fact_inventory i JOIN dim_products p ON i.product_id = p.product_id
JOIN dim_stores s ON i.store_id = s.store_id
GROUP BY 1
""")

MONTHLY_SALES_BY_CATEGORY_SQL = _with(WAREHOUSE_CTES, """
SELECT CAST(year(d.full_date) AS INTEGER) AS year, CAST(month(d.full_date) AS INTEGER) AS month,
       p.category_name, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS monthly_sales
FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
JOIN dim_dates d ON f.date_id = d.date_id
GROUP BY 1, 2, 3
""")

# -------------------------------------------------------- staging checks
# staging table -> (required columns, duplicate key, raw table, raw key filter)
_STAGING_RULES = [
    ("stg_customers", ["customer_id", "customer_name"], ["customer_id"], "raw_customers",
     "customer_id IS NOT NULL"),
    ("stg_products", ["product_id", "product_name", "brand_id", "category_id"], ["product_id"],
     "raw_products", "product_id IS NOT NULL"),
    ("stg_orders", ["order_id", "customer_id", "order_date"], ["order_id"], "raw_orders",
     "order_id IS NOT NULL"),
    ("stg_order_items", ["order_id", "product_id", "quantity", "list_price"], ["order_id", "product_id"],
     "raw_order_items", "order_id IS NOT NULL"),
    ("stg_stores", ["store_id", "store_name"], ["store_id"], "raw_stores", "store_id IS NOT NULL"),
    ("stg_staffs", ["staff_id", "staff_name", "store_id"], ["staff_id"], "raw_staffs",
     "staff_id IS NOT NULL"),
    ("stg_stocks", ["store_id", "product_id", "quantity"], ["store_id", "product_id"], "raw_stocks",
     "store_id IS NOT NULL AND product_id IS NOT NULL"),
    ("stg_brands", ["brand_id", "brand_name"], ["brand_id"], "raw_brands", "TRUE"),
    ("stg_categories", ["category_id", "category_name"], ["category_id"], "raw_categories", "TRUE"),
]


def _status(failed: str, bad: str = "FAIL") -> str:
    return f"CASE WHEN {failed} = 0 THEN 'PASS' ELSE '{bad}' END"


def _null_check(table: str, required: list[str]) -> str:
    desc = "Check for NULL in required fields"
    if table == "stg_customers":
        desc += " (" + ", ".join(required) + ")"
    cond = " OR ".join(f"{c} IS NULL" for c in required)
    return (f"SELECT '{table}' AS table_name_, 'NULL_CHECK' AS check_type, '{desc}' AS check_description, "
            f"{_status('f')} AS check_status, n AS record_count, f AS failed_count, "
            f"{_rate('n - f', 'n')} AS pass_rate "
            f"FROM (SELECT count(*) AS n, count(*) FILTER (WHERE {cond}) AS f FROM {table})")


def _distinct_keys(key: list[str]) -> str:
    if len(key) == 1:
        return f"count(DISTINCT {key[0]})"
    present = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return f"count(DISTINCT CASE WHEN {present} THEN ({', '.join(key)}) END)"


def _duplicate_check(table: str, key: list[str]) -> str:
    label = key[0] if len(key) == 1 else "(" + ", ".join(key) + ")"
    return (f"SELECT '{table}' AS table_name_, 'DUPLICATE_CHECK' AS check_type, "
            f"'Check for duplicate {label}' AS check_description, {_status('n - d')} AS check_status, "
            f"n AS record_count, n - d AS failed_count, {_rate('d', 'n')} AS pass_rate "
            f"FROM (SELECT count(*) AS n, {_distinct_keys(key)} AS d FROM {table})")


def _count_check(table: str, raw: str, raw_filter: str) -> str:
    return (f"SELECT '{table}' AS table_name_, 'COUNT_VALIDATION' AS check_type, "
            f"'Raw count: ' || r || ', Staging count: ' || s AS check_description, "
            f"CASE WHEN abs(r - s) * 100 <= r * 5 THEN 'PASS' ELSE 'WARNING' END AS check_status, "
            f"r AS record_count, abs(r - s) AS failed_count, {_rate('s', 'r')} AS pass_rate "
            f"FROM (SELECT (SELECT count(*) FROM {raw} WHERE {raw_filter}) AS r, "
            f"(SELECT count(*) FROM {table}) AS s)")


SHIP_BEFORE_ORDER_BODY = (
    "SELECT 'stg_orders' AS table_name_, 'INVALID_DATE_RANGE' AS check_type, "
    "'Check shipped_date is not before order_date' AS check_description, "
    f"{_status('f')} AS check_status, n AS record_count, f AS failed_count, "
    f"{_rate('n - f', 'n')} AS pass_rate "
    "FROM (SELECT count(*) AS n, count(*) FILTER (WHERE shipped_date < order_date) AS f FROM stg_orders)")

FUTURE_DATES_BODY = (
    "SELECT 'stg_orders' AS table_name_, 'INVALID_DATE_RANGE' AS check_type, "
    "'Check for future order/shipped dates' AS check_description, "
    f"{_status('f')} AS check_status, n AS record_count, f AS failed_count, "
    f"{_rate('n - f', 'n')} AS pass_rate "
    "FROM (SELECT count(*) AS n, count(*) FILTER (WHERE order_date > current_date "
    "OR shipped_date > current_date) AS f FROM stg_orders)")


def _completeness(table: str, key: str, child: str, child_col: str, label: str) -> str:
    return (f"SELECT '{table}' AS table_name_, 'COMPLETENESS_CHECK' AS check_type, "
            f"'{label}: ' || f || ' out of ' || n AS check_description, "
            f"{_status('f', 'WARNING')} AS check_status, n AS record_count, f AS failed_count, "
            f"{_rate('n - f', 'n')} AS pass_rate "
            f"FROM (SELECT count(*) AS n, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {child} c "
            f"WHERE c.{child_col} = p.k)) AS f "
            f"FROM (SELECT DISTINCT {key} AS k FROM {table} WHERE {key} IS NOT NULL) p)")


COMPLETENESS_BODY = "\nUNION ALL ".join([
    _completeness("stg_products", "product_id", "stg_stocks", "product_id", "Products without stock info"),
    _completeness("stg_orders", "order_id", "stg_order_items", "order_id", "Orders without order items"),
    _completeness("stg_stores", "store_id", "stg_staffs", "store_id", "Stores without staff"),
])

CHECK_REQUIRED_FIELDS_SQL = _with(STAGING_CTES, "\nUNION ALL ".join(
    _null_check(t, req) for t, req, _, _, _ in _STAGING_RULES))
CHECK_DUPLICATE_KEYS_SQL = _with(STAGING_CTES, "\nUNION ALL ".join(
    _duplicate_check(t, key) for t, _, key, _, _ in _STAGING_RULES))
CHECK_ROW_COUNTS_SQL = _with(STAGING_CTES, "\nUNION ALL ".join(
    _count_check(t, raw, flt) for t, _, _, raw, flt in _STAGING_RULES))
CHECK_SHIP_BEFORE_ORDER_SQL = _with(STAGING_CTES, SHIP_BEFORE_ORDER_BODY)
CHECK_FUTURE_DATES_SQL = _with(STAGING_CTES, FUTURE_DATES_BODY)
CHECK_COMPLETENESS_SQL = _with(STAGING_CTES, COMPLETENESS_BODY)

STAGING_SUITE_CTE = ",\nsuite AS (\n" + "\nUNION ALL ".join(
    [_null_check(t, req) for t, req, _, _, _ in _STAGING_RULES]
    + [_duplicate_check(t, key) for t, _, key, _, _ in _STAGING_RULES]
    + [_count_check(t, raw, flt) for t, _, _, raw, flt in _STAGING_RULES]
    + [SHIP_BEFORE_ORDER_BODY, FUTURE_DATES_BODY, COMPLETENESS_BODY]) + ")"

STAGING_HEALTH_BY_TABLE_SQL = _with(STAGING_CTES + STAGING_SUITE_CTE, """
SELECT table_name_, count(*) AS total_checks,
       count(*) FILTER (WHERE check_status = 'PASS') AS passed_checks,
       count(*) FILTER (WHERE check_status = 'FAIL') AS failed_checks,
       count(*) FILTER (WHERE check_status = 'WARNING') AS warning_checks,
       CAST(((2 * sum(CAST(pass_rate * 100 AS BIGINT)) + count(*)) // (2 * count(*))) * 0.01
            AS DECIMAL(9,2)) AS avg_pass_rate,
       CASE WHEN count(*) FILTER (WHERE check_status = 'FAIL') = 0 THEN 'HEALTHY'
            WHEN count(*) FILTER (WHERE check_status = 'FAIL') <= 2 THEN 'NEEDS ATTENTION'
            ELSE 'CRITICAL' END AS data_quality_status
FROM suite GROUP BY table_name_ ORDER BY failed_checks DESC, table_name_
""")

STAGING_SUMMARY_BY_CHECK_TYPE_SQL = _with(STAGING_CTES + STAGING_SUITE_CTE, """
SELECT check_type, count(*) AS total_checks,
       count(*) FILTER (WHERE check_status = 'PASS') AS passed,
       count(*) FILTER (WHERE check_status = 'FAIL') AS failed,
       count(*) FILTER (WHERE check_status = 'WARNING') AS warnings,
       CAST(((2 * sum(CAST(pass_rate * 100 AS BIGINT)) + count(*)) // (2 * count(*))) * 0.01
            AS DECIMAL(9,2)) AS avg_pass_rate
FROM suite GROUP BY check_type ORDER BY check_type
""")

STAGING_FAILURES_SQL = _with(STAGING_CTES + STAGING_SUITE_CTE, """
SELECT * FROM suite WHERE check_status IN ('FAIL', 'WARNING')
ORDER BY check_status DESC, failed_count DESC
""")

# ------------------------------------------------------ warehouse checks
def _wh(check_id: int, category: str, name: str, table: str, result: str, total: str, issues: str,
        pct: str, message: str, source: str) -> str:
    return (f"SELECT {check_id} AS check_id, '{category}' AS check_category, '{name}' AS check_name, "
            f"'{table}' AS table_name, {result} AS test_result, CAST({total} AS BIGINT) AS total_rows, "
            f"CAST({issues} AS BIGINT) AS issue_count, {pct} AS issue_percentage, {message} AS message "
            f"FROM {source}")


def _msg(issues: str, ok: str, prefix: str, suffix: str) -> str:
    return f"CASE WHEN {issues} = 0 THEN '{ok}' ELSE '{prefix}' || {issues} || '{suffix}' END"


_NULL = "CAST(NULL AS DECIMAL(5,2))"
_DIM_KEYS = [("dim_customers", "customer_id"), ("dim_products", "product_id"),
             ("dim_stores", "store_id"), ("dim_staffs", "staff_id"), ("dim_dates", "date_id")]
_ORPHANS = [("fact_sales", "customer_id", "dim_customers", "Customer"),
            ("fact_sales", "product_id", "dim_products", "Product"),
            ("fact_sales", "store_id", "dim_stores", "Store"),
            ("fact_sales", "staff_id", "dim_staffs", "Staff"),
            ("fact_sales", "date_id", "dim_dates", "Date"),
            ("fact_inventory", "product_id", "dim_products", "Product"),
            ("fact_inventory", "store_id", "dim_stores", "Store")]

_WAREHOUSE_CHECKS = []
for _i, (_d, _k) in enumerate(_DIM_KEYS, start=1):
    _WAREHOUSE_CHECKS.append(_wh(
        _i, "Surrogate Keys", "Primary Key Uniqueness", _d, _status("t - d"), "t", "t - d", _NULL,
        _msg("(t - d)", f"All {_k} values are unique", "Found ", f" duplicate {_k} values"),
        f"(SELECT count(*) AS t, count(DISTINCT {_k}) AS d FROM {_d})"))
_WAREHOUSE_CHECKS.append(_wh(
    6, "Surrogate Keys", "NULL Primary Key Check", "dim_customers", _status("n"), "t", "n", _NULL,
    _msg("n", "No NULL customer_id values found", "Found ", " NULL customer_id values"),
    "(SELECT count(*) AS t, count(*) FILTER (WHERE customer_id IS NULL) AS n FROM dim_customers)"))
for _i, (_f, _k, _d, _label) in enumerate(_ORPHANS, start=7):
    _noun = "inventory records" if _f == "fact_inventory" else "fact records"
    _WAREHOUSE_CHECKS.append(_wh(
        _i, "Referential Integrity", f"Orphaned {_label} Records", _f, _status("i"), "t", "i",
        _percent("i", "t"),
        _msg("i", f"All {_k} values have matching dimension records", "Found ",
             f" {_noun} with {_k} not in {_d}"),
        f"(SELECT count(*) AS t, count(*) FILTER (WHERE f.{_k} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {_d} x WHERE x.{_k} = f.{_k})) AS i FROM {_f} f)"))
_WAREHOUSE_CHECKS.append(_wh(
    14, "Referential Integrity", "NULL Foreign Keys", "fact_sales", _status("i", "WARNING"), "t", "i",
    _percent("i", "t"),
    "'NULL FKs - Customer: ' || c || ', Product: ' || p || ', Store: ' || s || ', Staff: ' || st "
    "|| ', Date: ' || d",
    "(SELECT count(*) AS t, count(*) FILTER (WHERE customer_id IS NULL OR product_id IS NULL OR "
    "store_id IS NULL OR staff_id IS NULL OR date_id IS NULL) AS i, "
    "count(*) FILTER (WHERE customer_id IS NULL) AS c, count(*) FILTER (WHERE product_id IS NULL) AS p, "
    "count(*) FILTER (WHERE store_id IS NULL) AS s, count(*) FILTER (WHERE staff_id IS NULL) AS st, "
    "count(*) FILTER (WHERE date_id IS NULL) AS d FROM fact_sales)"))
_WAREHOUSE_CHECKS.append(_wh(
    15, "Relationships", "Cardinality Check", "fact_sales -> dim_customers",
    "CASE WHEN t > d THEN 'PASS' ELSE 'WARNING' END", "t", "NULL", _NULL,
    "CASE WHEN d > 0 THEN 'Many-to-One relationship confirmed. Avg facts per customer: ' || "
    "CAST(CAST(((200 * t + d) // (2 * d)) * 0.01 AS DECIMAL(20,2)) AS VARCHAR) END",
    "(SELECT count(*) AS t, count(DISTINCT customer_id) AS d FROM fact_sales "
    "WHERE customer_id IS NOT NULL)"))
for _i, (_d, _k, _name, _noun) in enumerate([
        ("dim_customers", "customer_id", "Unused Dimension Records", "customers"),
        ("dim_products", "product_id", "Unused Products in Sales", "products")], start=16):
    _WAREHOUSE_CHECKS.append(_wh(
        _i, "Relationships", _name, _d, _status("i", "WARNING"), "t", "i", _percent("i", "t"),
        f"i || ' {_noun} have no sales transactions'",
        f"(SELECT count(*) AS t, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fact_sales f "
        f"WHERE f.{_k} = k.k)) AS i FROM (SELECT DISTINCT {_k} AS k FROM {_d} "
        f"WHERE {_k} IS NOT NULL) k)"))
_WAREHOUSE_CHECKS.append(_wh(
    18, "Relationships", "Date Dimension Continuity", "dim_dates", _status("t - d"), "t", "t - d", _NULL,
    _msg("(t - d)", "All dates are unique, no duplicates found", "Found ", " duplicate dates"),
    "(SELECT count(*) AS t, count(DISTINCT full_date) AS d FROM dim_dates)"))
_WAREHOUSE_CHECKS.append(_wh(
    19, "Relationships", "Staff-Store Relationship", "dim_staffs", _status("i"), "t", "i", _NULL,
    _msg("i", "All staff members have valid store assignments", "Found ",
         " staff members with invalid store_id"),
    "(SELECT count(*) AS t, count(*) FILTER (WHERE s.store_id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM dim_stores x WHERE x.store_id = s.store_id)) AS i FROM dim_staffs s)"))
for _i, (_name, _table, _col, _sev, _what) in {
        20: ("Negative Quantities", "fact_sales", "quantity", "FAIL", "quantities"),
        21: ("Negative Prices", "fact_sales", "list_price", "FAIL", "prices"),
        24: ("Negative Stock Quantities", "fact_inventory", "stock_quantity", "WARNING",
             "stock quantities")}.items():
    _shown = "quantities" if _col == "quantity" else _col
    _WAREHOUSE_CHECKS.append(_wh(
        _i, "Data Quality", _name, _table, _status("i", _sev), "t", "i", _percent("i", "t"),
        _msg("i", f"No negative {_what} found", "Found ", f" records with negative {_shown}"),
        f"(SELECT count(*) AS t, count(*) FILTER (WHERE {_col} < 0) AS i FROM {_table})"))
_WAREHOUSE_CHECKS.append(_wh(
    22, "Data Quality", "Invalid Discount Values", "fact_sales", _status("i"), "t", "i", _percent("i", "t"),
    _msg("i", "All discounts are in valid range (0-1)", "Found ",
         " records with discount outside 0-1 range"),
    "(SELECT count(*) AS t, count(*) FILTER (WHERE discount < 0 OR discount > 1) AS i FROM fact_sales)"))
_WAREHOUSE_CHECKS.append(_wh(
    23, "Data Quality", "Total Amount Calculation", "fact_sales", _status("i", "WARNING"), "t", "i",
    _percent("i", "t"),
    _msg("i", "All total_amount calculations are accurate", "Found ",
         " records with total_amount calculation variance > 0.01"),
    "(SELECT count(*) AS t, count(*) FILTER (WHERE abs(total_amount - (quantity * list_price - "
    "discount * quantity * list_price)) > 0.01) AS i FROM fact_sales)"))
for _i, (_table, _a, _b) in {25: ("fact_sales", "order_id", "product_id"),
                             26: ("fact_inventory", "store_id", "product_id")}.items():
    _WAREHOUSE_CHECKS.append(_wh(
        _i, "Data Quality", "Fact Grain Validation", _table, _status("i"), "t", "i", _NULL,
        _msg("i", f"No duplicate grain combinations found ({_a} + {_b} is unique)", "Found ",
             " duplicate combinations at fact grain level"),
        f"(SELECT coalesce(sum(n), 0) AS t, count(*) FILTER (WHERE n > 1) AS i FROM "
        f"(SELECT count(*) AS n FROM {_table} GROUP BY {_a}, {_b}))"))

WAREHOUSE_SUITE_CTE = ",\nchecks AS (\n" + "\nUNION ALL ".join(_WAREHOUSE_CHECKS) + ")"
_WH_COLUMNS = ("check_category, check_name, table_name, test_result, total_rows, issue_count, "
               "issue_percentage, message")


def _checks_between(*ids: int) -> str:
    return _with(WAREHOUSE_CTES + WAREHOUSE_SUITE_CTE,
                 f"SELECT {_WH_COLUMNS} FROM checks WHERE check_id IN ({', '.join(map(str, ids))})")


CHECK_KEY_UNIQUENESS_SQL = _checks_between(1, 2, 3, 4, 5)
CHECK_NULL_CUSTOMER_KEY_SQL = _checks_between(6)
CHECK_ORPHAN_KEYS_SQL = _checks_between(7, 8, 9, 10, 11, 12, 13)
CHECK_NULL_FOREIGN_KEYS_SQL = _checks_between(14)
CHECK_CUSTOMER_CARDINALITY_SQL = _checks_between(15)
CHECK_UNUSED_DIMENSION_ROWS_SQL = _checks_between(16, 17)
CHECK_DATE_UNIQUENESS_SQL = _checks_between(18)
CHECK_STAFF_STORE_SQL = _checks_between(19)
CHECK_NON_NEGATIVE_SQL = _checks_between(20, 21, 24)
CHECK_DISCOUNT_RANGE_SQL = _checks_between(22)
CHECK_TOTAL_AMOUNT_SQL = _checks_between(23)
CHECK_FACT_GRAIN_SQL = _checks_between(25, 26)

WAREHOUSE_SUMMARY_BY_CATEGORY_SQL = _with(WAREHOUSE_CTES + WAREHOUSE_SUITE_CTE, """
SELECT check_category, count(*) AS total_checks,
       count(*) FILTER (WHERE test_result = 'PASS') AS passed,
       count(*) FILTER (WHERE test_result = 'FAIL') AS failed,
       count(*) FILTER (WHERE test_result = 'WARNING') AS warnings,
       CAST(CAST(((2000 * count(*) FILTER (WHERE test_result = 'PASS') + count(*)) // (2 * count(*)))
                 * 0.1 AS DECIMAL(20,1)) AS VARCHAR) || '%' AS pass_rate
FROM checks GROUP BY check_category
""")

# Query name -> reference SQL.
ORACLE_SQL: dict[str, str] = {
    "stg_brands": STG_BRANDS_SQL,
    "stg_categories": STG_CATEGORIES_SQL,
    "stg_products": STG_PRODUCTS_SQL,
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_orders": STG_ORDERS_SQL,
    "stg_order_items": STG_ORDER_ITEMS_SQL,
    "stg_stores": STG_STORES_SQL,
    "stg_staffs": STG_STAFFS_SQL,
    "stg_stocks": STG_STOCKS_SQL,
    "standardize_state_codes": STANDARDIZE_STATE_CODES_SQL,
    "duplicate_audit": DUPLICATE_AUDIT_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_stores": DIM_STORES_SQL,
    "dim_staffs": DIM_STAFFS_SQL,
    "dim_dates": DIM_DATES_SQL,
    "primary_key_violations": PRIMARY_KEY_VIOLATIONS_SQL,
    "warehouse_volumes": WAREHOUSE_VOLUMES_SQL,
    "sales_by_month": SALES_BY_MONTH_SQL,
    "sales_by_store": SALES_BY_STORE_SQL,
    "sales_summary": SALES_SUMMARY_SQL,
    "inventory_by_store": INVENTORY_BY_STORE_SQL,
    "store_scorecard": STORE_SCORECARD_SQL,
    "monthly_sales_by_category": MONTHLY_SALES_BY_CATEGORY_SQL,
    "stock_value_by_store": STOCK_VALUE_BY_STORE_SQL,
    "check_required_fields": CHECK_REQUIRED_FIELDS_SQL,
    "check_duplicate_keys": CHECK_DUPLICATE_KEYS_SQL,
    "check_row_counts": CHECK_ROW_COUNTS_SQL,
    "check_ship_before_order": CHECK_SHIP_BEFORE_ORDER_SQL,
    "check_future_dates": CHECK_FUTURE_DATES_SQL,
    "check_completeness": CHECK_COMPLETENESS_SQL,
    "check_key_uniqueness": CHECK_KEY_UNIQUENESS_SQL,
    "check_null_customer_key": CHECK_NULL_CUSTOMER_KEY_SQL,
    "check_orphan_keys": CHECK_ORPHAN_KEYS_SQL,
    "check_null_foreign_keys": CHECK_NULL_FOREIGN_KEYS_SQL,
    "check_customer_cardinality": CHECK_CUSTOMER_CARDINALITY_SQL,
    "check_unused_dimension_rows": CHECK_UNUSED_DIMENSION_ROWS_SQL,
    "check_date_uniqueness": CHECK_DATE_UNIQUENESS_SQL,
    "check_staff_store": CHECK_STAFF_STORE_SQL,
    "check_non_negative": CHECK_NON_NEGATIVE_SQL,
    "check_discount_range": CHECK_DISCOUNT_RANGE_SQL,
    "check_total_amount": CHECK_TOTAL_AMOUNT_SQL,
    "check_fact_grain": CHECK_FACT_GRAIN_SQL,
    "staging_health_by_table": STAGING_HEALTH_BY_TABLE_SQL,
    "staging_summary_by_check_type": STAGING_SUMMARY_BY_CHECK_TYPE_SQL,
    "staging_failures": STAGING_FAILURES_SQL,
    "warehouse_summary_by_category": WAREHOUSE_SUMMARY_BY_CATEGORY_SQL,
}
