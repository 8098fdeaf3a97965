"""Publication of the analytics layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokestar.operators import analytics
from spokestar.plans.layers import WAREHOUSE_TABLES, published_warehouse
from spokestar.sources.layers import LayerStore

# View name -> report it exposes to SQL.
VIEWS = ("vw_sales_by_store", "vw_sales_summary", "vw_inventory_details", "vw_inventory_by_store")


def analytics_views(wh: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four analytical reports over a warehouse, by view name."""
    return {
        "vw_sales_by_store": analytics.sales_by_store(wh["fact_sales"], wh["dim_stores"]),
        "vw_sales_summary": analytics.sales_summary(wh["fact_sales"], wh["dim_products"],
                                                    wh["dim_customers"], wh["dim_stores"],
                                                    wh["dim_dates"]),
        "vw_inventory_details": analytics.inventory_details(wh["fact_inventory"], wh["dim_products"],
                                                            wh["dim_stores"]),
        "vw_inventory_by_store": analytics.inventory_by_store(wh["fact_inventory"], wh["dim_stores"]),
    }


def publish_analytics(spark: SparkSession, store: LayerStore) -> DataFrame:
    """Store ``sales_by_month`` and register the four views; returns the stored table.

    The table replaces any earlier copy and the views are (re)defined, so
    calling it again succeeds and leaves the same state.  The views belong to
    this session and show the warehouse as it is now;
    :func:`publish_shared_views` makes lasting ones.
    """
    wh = published_warehouse(store)
    store.publish("sales_by_month",
                  analytics.sales_by_month(wh["fact_sales"], wh["dim_stores"], wh["dim_dates"]))
    for name, view in analytics_views(wh).items():
        view.createOrReplaceTempView(name)
    return store.table("sales_by_month")


# The reports as SQL over the tables of one database.
SHARED_VIEWS = {
    "vw_sales_by_store": """
        SELECT store_name, cast(sum(amount) AS decimal(20,2)) AS total_sales
        FROM (SELECT store_id, sum(total_amount) AS amount FROM fact_sales GROUP BY store_id)
        JOIN dim_stores USING (store_id) GROUP BY store_name""",
    "vw_sales_summary": """
        SELECT store_name, product_name, customer_name, full_date, quantity, f.list_price, total_amount
        FROM fact_sales f JOIN dim_stores USING (store_id) JOIN dim_products USING (product_id)
        JOIN dim_customers USING (customer_id) JOIN dim_dates USING (date_id)""",
    "vw_inventory_details": """
        SELECT inventory_id, product_name, store_name, stock_quantity
        FROM fact_inventory JOIN dim_products USING (product_id) JOIN dim_stores USING (store_id)""",
    "vw_inventory_by_store": """
        SELECT store_name, sum(stock) AS current_stock
        FROM (SELECT store_id, sum(stock_quantity) AS stock FROM fact_inventory GROUP BY store_id)
        JOIN dim_stores USING (store_id) GROUP BY store_name ORDER BY current_stock DESC NULLS LAST""",
}


def publish_shared_views(spark: SparkSession, store: LayerStore, database: str = "default") -> None:
    """Create the four analytical views in a catalog database, for all sessions.

    They always show the last refresh of the warehouse: each commit to the store
    moves the tables below them, so nothing is published again.  The warehouse
    must have been refreshed once.  With a lasting catalog the views outlive the
    application.
    """
    store.share(database, list(WAREHOUSE_TABLES))
    # A view looks up its tables in the database in which it was created.
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        for name, query in SHARED_VIEWS.items():
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query}")
    finally:
        spark.catalog.setCurrentDatabase(before)
