"""Ready-made queries over a folder of raw feed tables.

Each function takes a Spark session and the folder holding the nine raw feed
tables (``raw_brands.parquet`` ... ``raw_stocks.parquet``) and returns a
DataFrame.  Warehouse-level queries build staging, dimensions and facts in
one lazy logical plan, so Catalyst prunes every column a query does not use
and pushes its filters into the Parquet scans.

Queries whose jobs write (layer refreshes, suites, merges) run them in a
fresh folder under the session's shared folder (``spark.checkpoint.dir``)
and return what the jobs published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestar.operators import (analytics, baskets, model, reconciliation, rollups, staff_history,
                                 staging)
from spokestar.operators import quality_reports as reports
from spokestar.operators import quality_staging as qs
from spokestar.operators import quality_warehouse as qw
from spokestar.operators.gaps import sales_gaps_by_store as find_sales_gaps
from spokestar.operators.hierarchy import reporting_chain
from spokestar.operators.keys import dense_ids, key_violations
from spokestar.operators.retention import customer_retention as count_returning_customers
from spokestar.plans import (RunContext, ingest_raw_feeds, nightly_full_refresh, publish_analytics,
                             refresh_staging, refresh_warehouse, staging_quality_suite,
                             warehouse_quality_suite)
from spokestar.plans.layers import duplicate_audit_history
from spokestar.plans.order_lines import quarantine_order_lines
from spokestar.plans.quality import number_staging_results
from spokestar.plans.run import load_history as read_load_history
from spokestar.plans.run import run_concurrently
from spokestar.session import materialize, new_workspace
from spokestar.sources.feeds import read_raw_tables
from spokestar.sources.layers import LayerStore

#: Rows of orders or order lines that one task groups, about.
TASK_ROWS = 1 << 20


def today() -> dt.date:
    """The date a run treats as today (load date and future-date limit), as jobs do."""
    return RunContext().as_of


# ----------------------------------------------------------------- layers
def raw_layer(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The nine raw feeds of ``source_dir`` keyed by feed name."""
    return read_raw_tables(spark, source_dir)


def staging_layer(spark: SparkSession, source_dir: str,
                  raw: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The nine staged tables cleaned from the raw feeds of ``source_dir``."""
    return staging.build_staging(raw if raw is not None else raw_layer(spark, source_dir))


def sales_staging(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The staged tables for queries that join order lines to orders.

    Both are dealt out by order id before their repeats are dropped, so one
    shuffle serves the distinct, the totals per order and the join.  Large tables
    are dealt to more tasks than usual, so that the memory of one task stays the
    same however many rows there are.
    """
    raw = raw_layer(spark, source_dir)
    feeds = ("orders", "order_items")
    tasks = max(raw[feed].count() for feed in feeds) // TASK_ROWS + 1  # read from the footers of the files
    more = [tasks] if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    for feed in feeds:
        raw[feed] = raw[feed].where("order_id IS NOT NULL").repartition(*more, "order_id")
    return staging_layer(spark, source_dir, raw)


def warehouse_layer(spark: SparkSession, source_dir: str, *tables: str, with_ids: bool = False) -> dict[str, DataFrame]:
    """The named warehouse tables built from ``source_dir``, and no others.

    Without ``with_ids`` the facts lack their surrogate ids, which reports
    do not need.
    """
    stg = sales_staging(spark, source_dir) if "fact_sales" in tables else staging_layer(spark, source_dir)
    return model.build_warehouse(stg, today(), with_ids, tables)


def materialized_warehouse(spark: SparkSession, source_dir: str,
                           *tables: str) -> dict[str, DataFrame]:
    """The named warehouse tables, each computed once and stored.

    Queries that read tables several times (the check suites) run over these:
    every check scans a stored Parquet table in the session's shared folder
    instead of re-deriving dimensions and facts from the raw feeds.
    """
    wh = warehouse_layer(spark, source_dir, *tables)
    done = {}
    for name, table, err in run_concurrently([(name, lambda n=name: materialize(wh[n], n)) for name in tables]):
        if err is not None:
            raise err
        done[name] = table
    return done


def fresh_store(spark: SparkSession, purpose: str) -> LayerStore:
    """A layer store in a new folder under the session's shared folder."""
    return LayerStore(spark, new_workspace(spark, purpose))


# ---------------------------------------------------------------- staging
def stg_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged brands: trimmed names, repeated rows dropped."""
    return staging.stg_brands(raw_layer(spark, source_dir)["brands"])


def stg_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged categories: trimmed names, repeated rows dropped."""
    return staging.stg_categories(raw_layer(spark, source_dir)["categories"])


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products: rows with an id, trimmed names, no model year."""
    return staging.stg_products(raw_layer(spark, source_dir)["products"])


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers: full names, trimmed cities, state labels."""
    return staging.stg_customers(raw_layer(spark, source_dir)["customers"])


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders: rows with an id, shipped date defaulted to the required date."""
    return staging.stg_orders(raw_layer(spark, source_dir)["orders"])


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines with their sales amount."""
    return staging.stg_order_items(raw_layer(spark, source_dir)["order_items"])


def stg_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged stores: trimmed names and cities, state labels."""
    return staging.stg_stores(raw_layer(spark, source_dir)["stores"])


def stg_staffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged staff: full names, missing managers as 0."""
    return staging.stg_staffs(raw_layer(spark, source_dir)["staffs"])


def stg_stocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged stock rows with both ids."""
    return staging.stg_stocks(raw_layer(spark, source_dir)["stocks"])


def standardize_state_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw state code of customers and stores with its staging label."""
    raw = raw_layer(spark, source_dir)
    return staging.standardize_state_codes(raw["customers"], raw["stores"])


def duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact raw duplicate counts per staging table."""
    return staging.duplicate_audit(raw_layer(spark, source_dir))


def approx_duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw duplicate counts with HyperLogLog distinct-key estimates."""
    return staging.duplicate_audit(raw_layer(spark, source_dir), approximate=True)


# ------------------------------------------------------------------ model
def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension (empty when its key is broken)."""
    return warehouse_layer(spark, source_dir, "dim_products")["dim_products"]


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension (empty when its key is broken)."""
    return warehouse_layer(spark, source_dir, "dim_customers")["dim_customers"]


def dim_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension (empty when its key is broken)."""
    return warehouse_layer(spark, source_dir, "dim_stores")["dim_stores"]


def dim_staffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff dimension (empty when its key is broken)."""
    return warehouse_layer(spark, source_dir, "dim_staffs")["dim_staffs"]


def dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: one row per order date, numbered in date order."""
    return warehouse_layer(spark, source_dir, "dim_dates")["dim_dates"]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with dense sales ids."""
    return warehouse_layer(spark, source_dir, "fact_sales", with_ids=True)["fact_sales"]


def fact_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory snapshot fact with dense ids, stamped with today's date."""
    return warehouse_layer(spark, source_dir, "fact_inventory", with_ids=True)["fact_inventory"]


def dense_surrogate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines with a dense, repeatable ``line_id``."""
    lines = staging_layer(spark, source_dir)["order_items"]
    return dense_ids(lines, "line_id", distinct=True)


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated key values that would reject a dimension load."""
    stg = staging_layer(spark, source_dir)
    inputs = {
        "dim_products": (model.dim_products_rows(stg["products"], stg["brands"], stg["categories"]),
                         "product_id"),
        "dim_customers": (stg["customers"], "customer_id"),
        "dim_stores": (stg["stores"], "store_id"),
        "dim_staffs": (stg["staffs"], "staff_id"),
        "dim_dates": (model.dim_dates_rows(stg["orders"]), "date_id"),
    }
    parts = [key_violations(df, key).select(F.lit(name).alias("dimension"),
                                            F.col("key_value").cast("bigint").alias("key_value"),
                                            F.col("row_count").cast("bigint").alias("row_count"))
             for name, (df, key) in inputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------------- analytics
def warehouse_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows, inventory rows and customers, as one row."""
    stg = sales_staging(spark, source_dir)
    return spark.range(1).select(
        rollups.sales_row_count(stg["order_items"], stg["orders"]).scalar().alias("sales_volume"),
        stg["stocks"].selectExpr("count(1)").scalar().alias("inventory_volume"),
        model.dim_customers(stg["customers"]).selectExpr("count(customer_id)").scalar()
        .alias("no_of_customers"))


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales per calendar month and store name (the flagship report)."""
    stg = sales_staging(spark, source_dir)
    return rollups.sales_by_month(stg["order_items"], stg["orders"], model.dim_stores(stg["stores"]))


def sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales per store name."""
    stg = sales_staging(spark, source_dir)
    return rollups.sales_by_store(stg["order_items"], stg["orders"], model.dim_stores(stg["stores"]))


def sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with store, product, customer and date."""
    stg = sales_staging(spark, source_dir)
    return rollups.sales_summary(
        stg["order_items"], stg["orders"],
        model.dim_products(stg["products"], stg["brands"], stg["categories"]),
        model.dim_customers(stg["customers"]), model.dim_stores(stg["stores"]))


def inventory_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stock row with product and store names."""
    wh = warehouse_layer(spark, source_dir, "fact_inventory", "dim_products", "dim_stores", with_ids=True)
    return analytics.inventory_details(wh["fact_inventory"], wh["dim_products"], wh["dim_stores"])


def inventory_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock per store name, largest first."""
    wh = warehouse_layer(spark, source_dir, "fact_inventory", "dim_stores")
    return analytics.inventory_by_store(wh["fact_inventory"], wh["dim_stores"])


def stock_value_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock units and their value at catalogue price per store name."""
    stg = staging_layer(spark, source_dir)
    return analytics.stock_value_by_store(
        model.fact_inventory_rows(stg["stocks"], today()),
        model.dim_products(stg["products"], stg["brands"], stg["categories"]),
        model.dim_stores(stg["stores"]))


def store_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time sales and current stock per store name."""
    stg = sales_staging(spark, source_dir)
    stores = model.dim_stores(stg["stores"])
    sales = rollups.sales_by_store(stg["order_items"], stg["orders"], stores)
    stock = analytics.stock_by_store_name(model.fact_inventory_rows(stg["stocks"], today()), stores)
    return analytics.combine_scorecard(sales, stock)


def monthly_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales per calendar month and product category."""
    stg = sales_staging(spark, source_dir)
    return rollups.monthly_sales_by_category(
        stg["order_items"], stg["orders"],
        model.dim_products(stg["products"], stg["brands"], stg["categories"]))


def monthly_sales_by_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales per calendar month, store name and staff member."""
    stg = sales_staging(spark, source_dir)
    return rollups.monthly_sales_by_staff(stg["order_items"], stg["orders"], model.dim_stores(stg["stores"]), stg["staffs"])


def stock_coverage_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock against recent unit sales per product category and store name."""
    stg = sales_staging(spark, source_dir)
    return rollups.stock_coverage_by_category(
        stg["order_items"], stg["orders"], stg["stocks"],
        model.dim_products(stg["products"], stg["brands"], stg["categories"]), model.dim_stores(stg["stores"]))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    return baskets.products_bought_together(staging_layer(spark, source_dir)["order_items"])


def sales_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every raw order line on its way to the sales fact."""
    return reconciliation.sales_load_reconciliation(
        raw_layer(spark, source_dir)["order_items"], staging_layer(spark, source_dir)["orders"])


def staff_store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staff dimension with one row per stay at a store."""
    return staff_history.staff_store_history(
        staging_layer(spark, source_dir)["staffs"], spark.read.parquet(f"{source_dir}/raw_staff_assignments.parquet"))


def approx_distinct_customers_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per calendar month and store name."""
    stg = sales_staging(spark, source_dir)
    return rollups.distinct_customers_by_store_month(stg["order_items"], stg["orders"],
                                                     model.dim_stores(stg["stores"]))


def orphan_sales_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 100 sales whose non-NULL customer is missing from the customer dimension."""
    wh = warehouse_layer(spark, source_dir, "fact_sales", "dim_customers")
    return qw.orphan_sales(wh["fact_sales"], wh["dim_customers"])


def staff_reporting_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top of the reporting chain and chain length for every staff member."""
    return reporting_chain(staging_layer(spark, source_dir)["staffs"])


def quarantine_invalid_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish valid staged lines and a quarantine; returns the quarantined lines."""
    lines = staging_layer(spark, source_dir)["order_items"]
    return quarantine_order_lines(spark, fresh_store(spark, "quarantine"), lines)


# ---------------------------------------------------------- staging checks
def _staging_inputs(spark: SparkSession, source_dir: str):
    raw = raw_layer(spark, source_dir)
    return raw, staging_layer(spark, source_dir, raw)


def check_required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL_CHECK per staging table."""
    return qs.check_required_fields(_staging_inputs(spark, source_dir)[1])


def check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """DUPLICATE_CHECK per staging table."""
    return qs.check_duplicate_keys(_staging_inputs(spark, source_dir)[1])


def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """COUNT_VALIDATION per staging table (raw and staged counts from one aggregate)."""
    return qs.check_row_counts_from_raw(raw_layer(spark, source_dir))


def check_ship_before_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders shipped before they were placed."""
    return qs.check_ship_before_order(_staging_inputs(spark, source_dir)[1]["orders"])


def check_future_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders dated or shipped after today."""
    return qs.check_future_dates(_staging_inputs(spark, source_dir)[1]["orders"], today())


def check_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products without stock, orders without lines, stores without staff."""
    return qs.check_completeness(_staging_inputs(spark, source_dir)[1])


def staging_check_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 32 staging results of one run, numbered, timed and tagged."""
    run = RunContext()
    checks = qs.staging_checks_from_raw(raw_layer(spark, source_dir), run.as_of)
    return number_staging_results(checks, 1, run.started_at, run.batch_tag("QualityCheck_"))


def staging_health_by_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health per staging table for one suite run."""
    return reports.staging_health_by_table(staging_check_batch(spark, source_dir))


def staging_summary_by_check_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check counts and average pass rate per check type for one suite run."""
    return reports.staging_summary_by_check_type(staging_check_batch(spark, source_dir))


def staging_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed and warned staging checks of one suite run."""
    return reports.staging_failures(staging_check_batch(spark, source_dir))


def staging_detail_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staging check result of one suite run with its time."""
    return reports.staging_detail_report(staging_check_batch(spark, source_dir))


# -------------------------------------------------------- warehouse checks
def check_key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated primary keys in each dimension."""
    wh = warehouse_layer(spark, source_dir, *(d for d, _ in qw.DIMENSION_KEYS))
    return qw.union_all([qw.check_key_uniqueness(wh[d], d, k) for d, k in qw.DIMENSION_KEYS])


def check_null_customer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL keys in the customer dimension."""
    return qw.check_null_customer_key(warehouse_layer(spark, source_dir, "dim_customers")["dim_customers"])


def check_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose foreign key has no dimension row."""
    wh = materialized_warehouse(spark, source_dir, *model.WAREHOUSE_TABLES)
    return qw.union_all([qw.check_orphan_keys(wh[f], f, k, wh[d], d, label)
                         for f, k, d, label in qw.ORPHAN_RULES])


def check_null_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows with NULL foreign keys."""
    return qw.check_null_foreign_keys(warehouse_layer(spark, source_dir, "fact_sales")["fact_sales"])


def check_customer_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows per customer."""
    return qw.check_customer_cardinality(warehouse_layer(spark, source_dir, "fact_sales")["fact_sales"])


def check_unused_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and products without sales."""
    wh = materialized_warehouse(spark, source_dir, "fact_sales", "dim_customers", "dim_products")
    return qw.check_unused_dimension_rows(
        wh["dim_customers"], "dim_customers", wh["fact_sales"], "customer_id",
        "Unused Dimension Records", "customers").unionByName(qw.check_unused_dimension_rows(
            wh["dim_products"], "dim_products", wh["fact_sales"], "product_id",
            "Unused Products in Sales", "products"))


def check_date_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated calendar dates in the date dimension."""
    return qw.check_date_uniqueness(warehouse_layer(spark, source_dir, "dim_dates")["dim_dates"])


def check_staff_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff assigned to unknown stores."""
    wh = warehouse_layer(spark, source_dir, "dim_staffs", "dim_stores")
    return qw.check_staff_store(wh["dim_staffs"], wh["dim_stores"])


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative quantities, prices and stock."""
    wh = warehouse_layer(spark, source_dir, "fact_sales", "fact_inventory")
    return qw.check_non_negative(wh["fact_sales"], wh["fact_inventory"])


def check_discount_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discounts outside 0 to 1."""
    return qw.check_discount_range(warehouse_layer(spark, source_dir, "fact_sales")["fact_sales"])


def check_total_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts off their formula by more than a cent."""
    return qw.check_total_amount(warehouse_layer(spark, source_dir, "fact_sales")["fact_sales"])


def check_fact_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key combinations on more than one fact row."""
    wh = warehouse_layer(spark, source_dir, "fact_sales", "fact_inventory")
    return qw.check_fact_grain(wh["fact_sales"], "fact_sales", ("order_id", "product_id")).unionByName(
        qw.check_fact_grain(wh["fact_inventory"], "fact_inventory", ("store_id", "product_id")))


def warehouse_check_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 26 warehouse results of one run, numbered and timed."""
    wh = materialized_warehouse(spark, source_dir, *model.WAREHOUSE_TABLES)
    return qw.warehouse_checks(wh).withColumn("checked_at", F.lit(RunContext().started_at)
                                              .cast("timestamp"))


def warehouse_summary_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse check counts per category with the passed share."""
    return reports.warehouse_summary_by_category(warehouse_check_results(spark, source_dir))


def warehouse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed and warned warehouse checks."""
    return reports.warehouse_failures(warehouse_check_results(spark, source_dir))


def warehouse_detail_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All warehouse check results with every column."""
    return reports.warehouse_detail_report(warehouse_check_results(spark, source_dir))


# ------------------------------------------------------------ layer jobs
def ingest_raw_feeds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the nine feeds into a fresh raw layer; one status per feed."""
    store = fresh_store(spark, "ingest")
    return ingest_raw_feeds(spark, source_dir, store, RunContext())


def refresh_staging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw, then refresh staging; one status per staging table."""
    store, run = fresh_store(spark, "staging"), RunContext()
    ingest_raw_feeds(spark, source_dir, store, run)
    return refresh_staging(spark, store, run)


def refresh_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw and staging, then refresh the warehouse; one status per table."""
    store, run = fresh_store(spark, "warehouse"), RunContext()
    ingest_raw_feeds(spark, source_dir, store, run)
    refresh_staging(spark, store, run)
    return refresh_warehouse(spark, store, run)


def _through_warehouse(spark: SparkSession, source_dir: str, purpose: str):
    store, run = fresh_store(spark, purpose), RunContext()
    ingest_raw_feeds(spark, source_dir, store, run)
    refresh_staging(spark, store, run)
    refresh_warehouse(spark, store, run)
    return store, run


def publish_analytics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then store sales_by_month and register the views."""
    store, _ = _through_warehouse(spark, source_dir, "analytics")
    return publish_analytics(spark, store)


def staging_quality_suite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw and staging, then run and store the 32 staging checks."""
    store, run = fresh_store(spark, "staging-suite"), RunContext()
    ingest_raw_feeds(spark, source_dir, store, run)
    refresh_staging(spark, store, run)
    return staging_quality_suite(spark, store, run)


def warehouse_quality_suite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then run and store the 26 warehouse checks."""
    store, run = _through_warehouse(spark, source_dir, "warehouse-suite")
    return warehouse_quality_suite(spark, store, run)


def nightly_full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One complete nightly refresh into a fresh location; its 25 load-log rows."""
    return nightly_full_refresh(spark, source_dir, fresh_store(spark, "nightly"))


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load log after two complete nightly refreshes (50 rows)."""
    store = fresh_store(spark, "history")
    nightly_full_refresh(spark, source_dir, store)
    nightly_full_refresh(spark, source_dir, store)
    return read_load_history(store)


def duplicate_audit_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest audit row per staging table after two staging refreshes."""
    store = fresh_store(spark, "audit")
    ingest_raw_feeds(spark, source_dir, store, RunContext())
    refresh_staging(spark, store, RunContext())
    refresh_staging(spark, store, RunContext())
    return duplicate_audit_history(store, latest=True)


def sales_gaps_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of days on which a store sold nothing."""
    stg = sales_staging(spark, source_dir)
    return find_sales_gaps(stg["order_items"], stg["orders"])


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers by month of first purchase and months since then."""
    stg = sales_staging(spark, source_dir)
    return count_returning_customers(stg["order_items"], stg["orders"])
