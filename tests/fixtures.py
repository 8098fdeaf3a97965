"""Small hand-built raw feeds with known answers.

The rows are invented for the tests: a few customers, orders and lines
with a repeated row, a missing name part, a NULL key, an unknown customer,
an order shipped before it was placed and a line of an unknown order.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from spokestar.schemas import FEED_ORDER, feed_schema

D = Decimal


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def raw_tables(spark: SparkSession, **rows) -> dict[str, DataFrame]:
    """Raw feeds from lists of tuples; feeds not given are empty."""
    return {feed: spark.createDataFrame(rows.get(feed, []), feed_schema(feed)) for feed in FEED_ORDER}


CUSTOMERS = [
    (1, " Ada", "Stone ", None, "a@example.com", "1 Main St", " Albany ", "NY", 12207),
    (1, " Ada", "Stone ", None, "a@example.com", "1 Main St", " Albany ", "NY", 12207),
    (2, "Bo", None, None, "b@example.com", "2 Oak St", "Fresno", "CA", 93650),
    (3, "Cy", "Reed", None, "c@example.com", "3 Elm St", "Tacoma", "WA", 98402),
    (None, "No", "Key", None, "d@example.com", "4 Ash St", "Austin", "TX", 73301),
]
ORDERS = [
    (1, 1, 4, day("2016-01-01"), day("2016-01-03"), day("2016-01-03"), 1, 1),
    (2, 2, 4, day("2016-01-01"), day("2016-01-04"), None, 2, 2),
    (3, 99, 4, day("2016-01-03"), day("2016-01-05"), day("2016-01-02"), 1, 1),
    (4, 1, 1, day("2016-02-01"), day("2016-02-03"), None, 1, 1),
]
ORDER_ITEMS = [
    (1, 1, 1, 2, D("100.00"), D("0.10")),
    (1, 1, 1, 2, D("100.00"), D("0.10")),
    (1, 2, 2, 1, D("1.05"), D("0.10")),
    (2, 1, 1, 1, D("100.00"), D("0.00")),
    (3, 1, 2, 3, D("1.05"), D("0.20")),
    (7, 1, 1, 1, D("100.00"), D("0.00")),
    (None, 1, 1, 1, D("100.00"), D("0.00")),
]
STORES = [
    (1, "North Shop", None, None, None, "Albany", "NY", 12207),
    (2, "South Shop", None, None, None, "Fresno", "CA", 93650),
]
STAFFS = [
    (1, "Head", "One", None, None, 1, 1, None),
    (2, "Lead", "Two", None, None, 1, 2, 1),
]
PRODUCTS = [
    (1, "Alpha Bike - 2016", 1, 1, 2016, D("100.00")),
    (2, "Beta Bell - 2016", 1, 1, 2016, D("1.05")),
]
BRANDS = [(1, "Alpha")]
CATEGORIES = [(1, "Road")]
STOCKS = [(1, 1, 5), (2, 1, 3)]


def small_store_feeds(spark: SparkSession) -> dict[str, DataFrame]:
    return raw_tables(spark, customers=CUSTOMERS, orders=ORDERS, order_items=ORDER_ITEMS,
                      stores=STORES, staffs=STAFFS, products=PRODUCTS, brands=BRANDS,
                      categories=CATEGORIES, stocks=STOCKS)
