"""The star schema: five dimensions and two facts built from staging.

Dimensions keep their source id as primary key and are guarded by
:func:`~spokestar.operators.keys.enforce_primary_key`: a NULL or repeated key
rejects the whole dimension, which is then empty.  The date dimension holds
one row per order date that occurs.  The sales fact is one row per staged
order line matched to its staged order and order date; the inventory fact is
a snapshot of staged stock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.functions import line_amount_sql, week_of_year_sunday_sql
from spokestar.operators.joins import lookup_join
from spokestar.operators.keys import enforce_primary_key, ordered_ids, partition_ids


def dim_products_rows(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Staged products with brand and category names, before the key guard.

    A lookup id with several staged names yields one row per name; an unknown
    or NULL id leaves the name NULL.  Lookups are broadcast when small.
    """
    b = brands.select("brand_id", "brand_name")
    c = categories.select("category_id", "category_name")
    joined = lookup_join(products, b, "brand_id", "left")
    joined = lookup_join(joined, c, "category_id", "left")
    return joined.select("product_id", "product_name", "brand_name", "category_name", "list_price")


def dim_products(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension keyed by ``product_id``."""
    return enforce_primary_key(dim_products_rows(products, brands, categories), "product_id")


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension keyed by ``customer_id``."""
    rows = customers.select("customer_id", "customer_name", "city", "state")
    return enforce_primary_key(rows, "customer_id")


def dim_stores(stores: DataFrame) -> DataFrame:
    """Store dimension keyed by ``store_id``; two stores may share a name."""
    rows = stores.select("store_id", "store_name", "city", "state")
    return enforce_primary_key(rows, "store_id")


def dim_staffs(staffs: DataFrame) -> DataFrame:
    """Staff dimension keyed by ``staff_id``; ``manager_id`` 0 means none."""
    rows = staffs.select("staff_id", "staff_name", "store_id", "manager_id")
    return enforce_primary_key(rows, "staff_id")


def dim_dates_rows(orders: DataFrame) -> DataFrame:
    """One row per distinct non-NULL order date, numbered 1..n in date order.

    The numbering buckets dates by year (bounded: one bucket per year), so it
    never needs one task for all dates; the bucket table has one row per year,
    a bound that makes its broadcast safe.
    """
    dates = orders.where(F.col("order_date").isNotNull()).select(
        F.col("order_date").alias("full_date")).distinct()
    numbered = ordered_ids(dates, "date_id", "full_date", F.year("full_date"))
    return numbered.selectExpr(
        "date_id", "full_date",
        "dayofmonth(full_date) AS day_",
        "month(full_date) AS month_",
        "date_format(full_date, 'MMMM') AS month_name",
        "quarter(full_date) AS quarter_",
        "year(full_date) AS year_",
        week_of_year_sunday_sql("full_date") + " AS week_of_year")


def dim_dates(orders: DataFrame) -> DataFrame:
    """Date dimension keyed by ``date_id``."""
    return enforce_primary_key(dim_dates_rows(orders), "date_id")


def fact_sales_rows(items: DataFrame, orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales fact rows without ``sales_id``.

    Each staged line pairs with every staged order row of equal ``order_id``
    (a sort-merge join, the one large-to-large join of the model, whose skewed
    keys adaptive execution splits), then with the date row of its order date.
    Unknown customer, product, store or staff ids stay.
    """
    o = orders.select("order_id", "customer_id", "store_id", "staff_id", "order_date")
    d = dates.select("date_id", F.col("full_date").alias("order_date"))
    lines = items.join(o, "order_id", "inner")
    lines = lookup_join(lines, d, "order_date", "inner")
    return lines.selectExpr(
        "order_id", "item_id", "customer_id", "product_id", "store_id", "staff_id", "date_id",
        "quantity", "list_price", "sales", "discount", line_amount_sql() + " AS total_amount")


FACT_SALES_COLUMNS = (
    "sales_id", "order_id", "item_id", "customer_id", "product_id", "store_id", "staff_id",
    "date_id", "quantity", "list_price", "sales", "discount", "total_amount")


def fact_sales(items: DataFrame, orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales fact with a dense ``sales_id`` 1..n (in an open order)."""
    return partition_ids(fact_sales_rows(items, orders, dates), "sales_id").select(*FACT_SALES_COLUMNS)


def fact_inventory_rows(stocks: DataFrame, as_of: dt.date) -> DataFrame:
    """Inventory snapshot rows without ``inventory_id``, stamped ``as_of``."""
    return stocks.select("store_id", "product_id", F.col("quantity").alias("stock_quantity"),
                         F.lit(as_of).cast("date").alias("last_updated"))


def fact_inventory(stocks: DataFrame, as_of: dt.date) -> DataFrame:
    """Inventory fact with a dense ``inventory_id`` 1..n (in an open order)."""
    return partition_ids(fact_inventory_rows(stocks, as_of), "inventory_id").select(
        "inventory_id", "store_id", "product_id", "stock_quantity", "last_updated")


WAREHOUSE_TABLES = ("dim_products", "dim_customers", "dim_stores", "dim_staffs", "dim_dates",
                    "fact_sales", "fact_inventory")


def build_warehouse(stg: dict[str, DataFrame], as_of: dt.date, with_ids: bool = True,
                    tables: tuple[str, ...] = WAREHOUSE_TABLES) -> dict[str, DataFrame]:
    """The named warehouse tables from the staging tables.

    Without ``with_ids`` the facts lack their surrogate ids, which reports do
    not need, and everything is lazy; numbering a fact stores a copy of it.
    """
    sales, inventory = (fact_sales, fact_inventory) if with_ids else (fact_sales_rows, fact_inventory_rows)
    build = {
        "dim_products": lambda: dim_products(stg["products"], stg["brands"], stg["categories"]),
        "dim_customers": lambda: dim_customers(stg["customers"]),
        "dim_stores": lambda: dim_stores(stg["stores"]),
        "dim_staffs": lambda: dim_staffs(stg["staffs"]),
        "dim_dates": lambda: dim_dates(stg["orders"]),
        "fact_sales": lambda: sales(stg["order_items"], stg["orders"], dim_dates(stg["orders"])),
        "fact_inventory": lambda: inventory(stg["stocks"], as_of),
    }
    return {name: build[name]() for name in tables}
