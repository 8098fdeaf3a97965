"""Declared schemas of the nine raw feeds, in source column order.

Columns bind by position: a feed file's header names are ignored and the
n-th field is typed as the n-th column below.  Ids are ``bigint``, money and
discount ``decimal(10,2)``, dates ``date``; every column is nullable because
the raw layer enforces nothing.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Feed name -> Spark DDL of the raw table, columns in file order.
FEED_SCHEMAS: dict[str, str] = {
    "brands": "brand_id bigint, brand_name string",
    "categories": "category_id bigint, category_name string",
    "products": (
        "product_id bigint, product_name string, brand_id bigint, "
        "category_id bigint, model_year int, list_price decimal(10,2)"
    ),
    "customers": (
        "customer_id bigint, first_name string, last_name string, phone string, "
        "email string, street string, city string, state string, zipcode int"
    ),
    "stores": (
        "store_id bigint, store_name string, phone string, email string, "
        "street string, city string, state string, zipcode int"
    ),
    "staffs": (
        "staff_id bigint, first_name string, last_name string, email string, "
        "phone string, active_ int, store_id bigint, manager_id bigint"
    ),
    "orders": (
        "order_id bigint, customer_id bigint, order_status int, order_date date, "
        "required_date date, shipped_date date, store_id bigint, staff_id bigint"
    ),
    "order_items": (
        "order_id bigint, item_id bigint, product_id bigint, quantity int, "
        "list_price decimal(10,2), discount decimal(10,2)"
    ),
    "stocks": "store_id bigint, product_id bigint, quantity int",
}

# Load order of the feeds: lookups first, then masters, then transactions.
FEED_ORDER: tuple[str, ...] = (
    "brands",
    "categories",
    "products",
    "customers",
    "stores",
    "staffs",
    "orders",
    "order_items",
    "stocks",
)


def raw_table_name(feed: str) -> str:
    """Name of the raw-layer table that mirrors ``feed``."""
    return f"raw_{feed}"


def staging_table_name(feed: str) -> str:
    """Name of the staging table cleaned from ``feed``."""
    return f"stg_{feed}"


def feed_schema(feed: str) -> StructType:
    """The declared ``StructType`` of ``feed``."""
    return StructType.fromDDL(FEED_SCHEMAS[feed])


# Warehouse table schemas (published layout).
WAREHOUSE_SCHEMAS: dict[str, str] = {
    "dim_products": (
        "product_id bigint, product_name string, brand_name string, "
        "category_name string, list_price decimal(10,2)"
    ),
    "dim_customers": "customer_id bigint, customer_name string, city string, state string",
    "dim_stores": "store_id bigint, store_name string, city string, state string",
    "dim_staffs": "staff_id bigint, staff_name string, store_id bigint, manager_id bigint",
    "dim_dates": (
        "date_id bigint, full_date date, day_ int, month_ int, month_name string, "
        "quarter_ int, year_ int, week_of_year int"
    ),
    "fact_sales": (
        "sales_id bigint, order_id bigint, item_id bigint, customer_id bigint, "
        "product_id bigint, store_id bigint, staff_id bigint, date_id bigint, "
        "quantity int, list_price decimal(10,2), sales decimal(10,2), "
        "discount decimal(10,2), total_amount decimal(10,2)"
    ),
    "fact_inventory": (
        "inventory_id bigint, store_id bigint, product_id bigint, "
        "stock_quantity int, last_updated date"
    ),
}

# Dimension -> primary key column.
DIMENSION_KEYS: dict[str, str] = {
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "dim_stores": "store_id",
    "dim_staffs": "staff_id",
    "dim_dates": "date_id",
}
