"""The roll-up plans used by the raw-to-report queries equal the star-schema operators."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

import spokestar.queries as q
from spokestar.operators import analytics, model, rollups

AS_OF = dt.date(2020, 1, 1)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rollups_equal_reports_over_the_star(spark, request, folder):
    source = request.getfixturevalue(folder)
    stg = q.staging_layer(spark, source)
    wh = model.build_warehouse(stg, AS_OF, with_ids=False)
    items, orders = stg["order_items"], stg["orders"]
    pairs = [
        (rollups.sales_by_month(items, orders, wh["dim_stores"]),
         analytics.sales_by_month(wh["fact_sales"], wh["dim_stores"], wh["dim_dates"])),
        (rollups.sales_by_store(items, orders, wh["dim_stores"]),
         analytics.sales_by_store(wh["fact_sales"], wh["dim_stores"])),
        (rollups.monthly_sales_by_category(items, orders, wh["dim_products"]),
         analytics.monthly_sales_by_category(wh["fact_sales"], wh["dim_products"], wh["dim_dates"])),
        (rollups.sales_summary(items, orders, wh["dim_products"], wh["dim_customers"], wh["dim_stores"]),
         analytics.sales_summary(wh["fact_sales"], wh["dim_products"], wh["dim_customers"],
                                 wh["dim_stores"], wh["dim_dates"])),
        (rollups.distinct_customers_by_store_month(items, orders, wh["dim_stores"]),
         analytics.approx_distinct_customers_by_store_month(wh["fact_sales"], wh["dim_stores"],
                                                            wh["dim_dates"])),
    ]
    for fast, star in pairs:
        assert fast.columns == star.columns
        assert Counter(fast.collect()) == Counter(star.collect())
    volumes = analytics.warehouse_volumes(spark, wh["fact_sales"], wh["fact_inventory"],
                                          wh["dim_customers"]).collect()[0]
    assert volumes["sales_volume"] == rollups.sales_row_count(items, orders).collect()[0]["rows"]
    assert tuple(q.warehouse_volumes(spark, source).collect()[0]) == tuple(volumes)
