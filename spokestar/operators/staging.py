"""Cleaning of the nine raw feeds into the staging layer, and the raw audit.

Every cleaner projects, filters rows without their id, and ends with a
whole-row ``DISTINCT``: rows equal in every output column (NULLs equal) are
kept once, while rows that share a key but differ elsewhere all survive.  The
distinct is a hash aggregate with map-side partial aggregation, so repeated
rows are merged before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.functions import full_name_sql, line_sales_sql, state_label_sql
from spokestar.schemas import FEED_ORDER, staging_table_name


# Per feed: the row filter and the projection that stage a raw row, before
# the final whole-row DISTINCT.
STAGING_RULES: dict[str, tuple[str | None, tuple[str, ...]]] = {
    "brands": (None, ("brand_id", "trim(brand_name) AS brand_name")),
    "categories": (None, ("category_id", "trim(category_name) AS category_name")),
    "products": ("product_id IS NOT NULL",
                 ("product_id", "trim(product_name) AS product_name", "brand_id", "category_id",
                  "list_price")),
    "customers": ("customer_id IS NOT NULL",
                  ("customer_id", full_name_sql("first_name", "last_name") + " AS customer_name",
                   "trim(city) AS city", state_label_sql("state") + " AS state")),
    "orders": ("order_id IS NOT NULL",
               ("order_id", "customer_id", "order_date",
                "coalesce(shipped_date, required_date) AS shipped_date", "store_id", "staff_id")),
    "order_items": ("order_id IS NOT NULL",
                    ("order_id", "item_id", "product_id", "quantity", "list_price", "discount",
                     line_sales_sql() + " AS sales")),
    "stores": ("store_id IS NOT NULL",
               ("store_id", "trim(store_name) AS store_name", "trim(city) AS city",
                state_label_sql("state") + " AS state")),
    "staffs": ("staff_id IS NOT NULL",
               ("staff_id", full_name_sql("first_name", "last_name") + " AS staff_name", "store_id",
                "coalesce(manager_id, 0L) AS manager_id")),
    "stocks": ("store_id IS NOT NULL AND product_id IS NOT NULL",
               ("store_id", "product_id", "quantity")),
}


def staged_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Raw rows of ``feed`` filtered and projected for staging, repeats kept."""
    condition, columns = STAGING_RULES[feed]
    rows = raw.where(condition) if condition else raw
    return rows.selectExpr(*columns)


def staged_with_copies(raw: DataFrame, feed: str, copies: str = "_copies") -> DataFrame:
    """The staged table of ``feed`` with how many raw rows each staged row merges."""
    rows = staged_rows(raw, feed)
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(copies))


def stg_brands(raw: DataFrame) -> DataFrame:
    """Brands with trimmed names; NULL ids and names are kept."""
    return staged_rows(raw, "brands").distinct()


def stg_categories(raw: DataFrame) -> DataFrame:
    """Categories with trimmed names; NULL ids and names are kept."""
    return staged_rows(raw, "categories").distinct()


def stg_products(raw: DataFrame) -> DataFrame:
    """Products with an id: trimmed name, model year dropped."""
    return staged_rows(raw, "products").distinct()


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers with an id: full name, trimmed city, state label; contact details dropped."""
    return staged_rows(raw, "customers").distinct()


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders with an id; a missing shipped date takes the required date.

    Status and required date are dropped; orders of every status stay.
    """
    return staged_rows(raw, "orders").distinct()


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order lines with an order id, plus the exact line ``sales`` amount.

    The amount follows from the other columns, so repeats are dropped without it.
    """
    condition, columns = STAGING_RULES["order_items"]
    return raw.where(condition).select(*columns[:-1]).distinct().selectExpr(*columns)


def stg_stores(raw: DataFrame) -> DataFrame:
    """Stores with an id: trimmed name and city, state label; contacts dropped."""
    return staged_rows(raw, "stores").distinct()


def stg_staffs(raw: DataFrame) -> DataFrame:
    """Staff with an id: full name, store, manager (0 when none); inactive staff stay."""
    return staged_rows(raw, "staffs").distinct()


def stg_stocks(raw: DataFrame) -> DataFrame:
    """Stock rows with both a store and a product id."""
    return staged_rows(raw, "stocks").distinct()


CLEANERS = {
    "brands": stg_brands,
    "categories": stg_categories,
    "products": stg_products,
    "customers": stg_customers,
    "orders": stg_orders,
    "order_items": stg_order_items,
    "stores": stg_stores,
    "staffs": stg_staffs,
    "stocks": stg_stocks,
}


def build_staging(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean every raw feed present in ``raw``; keys are feed names."""
    return {feed: CLEANERS[feed](df) for feed, df in raw.items()}


def standardize_state_codes(*raw_tables: DataFrame, column: str = "state") -> DataFrame:
    """Every distinct raw state code over the given tables with its label.

    NULL is one of the codes; codes differing in case or spacing are separate.
    """
    codes = None
    for df in raw_tables:
        part = df.select(F.col(column).alias("state_code"))
        codes = part if codes is None else codes.unionByName(part)
    return codes.distinct().selectExpr("state_code", state_label_sql("state_code") + " AS state_name")


# Raw duplicate audit: feed -> (columns that must be non-NULL for a row to be
# counted, key columns whose distinct non-NULL tuples are counted).
AUDIT_RULES: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "brands": ((), ("brand_id",)),
    "categories": ((), ("category_id",)),
    "products": (("product_id",), ("product_id",)),
    "customers": (("customer_id",), ("customer_id",)),
    "orders": (("order_id",), ("order_id",)),
    "order_items": (("order_id", "item_id"), ("order_id", "item_id", "product_id")),
    "stores": (("store_id",), ("store_id",)),
    "staffs": (("staff_id",), ("staff_id",)),
    "stocks": (("store_id", "product_id"), ("store_id", "product_id")),
}


def _present_sql(cols: tuple[str, ...]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols) or "TRUE"


def duplicate_audit(raw: dict[str, DataFrame | tuple[DataFrame, DataFrame]], approximate: bool = False,
                    lg_config_k: int = 16, staged: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per feed: counted rows minus distinct keys, on the raw table.

    ``count(DISTINCT a, b, c)`` skips any tuple with a NULL member, so a NULL
    key always counts as a duplicate.  With ``approximate`` the distinct count
    is a HyperLogLog sketch estimate: one pass, a few tens of kilobytes per
    task and no shuffle of the keys.  ``lg_config_k`` 16 gives a relative
    standard error of about 0.4%; small key sets are counted exactly.

    Cleaning changes no key and drops only repeats and rows that aren't counted.
    So distinct keys are counted in the staged tables where these are given, in
    ``staged`` or each in a pair with its raw table.
    """
    parts = []
    for feed in FEED_ORDER:
        if feed not in raw:
            continue
        required, keys = AUDIT_RULES[feed]
        table, cleaned = raw[feed] if isinstance(raw[feed], tuple) else (raw[feed], (staged or {}).get(feed))
        if approximate:
            # A composite key is hashed only when every member is present,
            # so tuples with a NULL member are skipped like the exact count.
            key = keys[0] if len(keys) == 1 else (
                f"CASE WHEN {_present_sql(keys)} THEN xxhash64({', '.join(keys)}) END")
            distinct = f"coalesce(hll_sketch_estimate(hll_sketch_agg({key}, {lg_config_k})), 0)"
            count = f"greatest(count(1) - {distinct}, 0)"
        else:
            count = f"count(1) - count(DISTINCT {', '.join(keys)})"
        rows = table.where(_present_sql(required)) if required else table
        if cleaned is not None and not approximate:
            distinct = cleaned.selectExpr(f"count(DISTINCT {', '.join(keys)})").scalar()
            rows, count = rows.selectExpr("count(1) AS _rows").withColumn("_keys", distinct), "_rows - _keys"
        parts.append(rows.selectExpr(f"cast({count} AS bigint) AS n").selectExpr(
            f"'{staging_table_name(feed)}' AS table_name_",
            "CASE WHEN n > 0 THEN 'DUPLICATE FOUND' ELSE 'NO DUPLICATE' END AS duplicate_status",
            "n AS duplicate_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
