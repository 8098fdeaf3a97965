"""Numbered commits, views for other sessions, and facts stored by month."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal as D

from spokestar.operators import staging
from spokestar.operators.model import build_warehouse
from spokestar.plans.layers import published_warehouse
from spokestar.plans.publishing import analytics_views, publish_shared_views
from spokestar.sources import layers
from spokestar.sources.layers import LayerStore
from tests.fixtures import day, small_store_feeds


def test_commits_count_even_if_the_clock_goes_back(spark, scratch_dir, monkeypatch):
    LayerStore(spark, scratch_dir).publish("numbers", spark.range(3))
    monkeypatch.setattr(layers.time, "time_ns", lambda: 5)
    LayerStore(spark, scratch_dir).publish("numbers", spark.range(7))
    later = LayerStore(spark, scratch_dir)
    assert later.table("numbers").count() == 7
    assert later.published_row_counts().first()["row_count"] == 7


def test_shared_views_follow_refreshes(spark, scratch_dir):
    store = LayerStore(spark, f"{scratch_dir}/tables")
    warehouse = build_warehouse(staging.build_staging(small_store_feeds(spark)), day("2020-01-01"))
    for name, rows in warehouse.items():
        store.publish(name, rows.where("false") if name.startswith("fact") else rows)
    spark.sql(f"CREATE DATABASE shared_test LOCATION '{scratch_dir}/database'")
    publish_shared_views(spark, store, "shared_test")
    reader = spark.newSession()
    assert reader.sql("SELECT * FROM shared_test.vw_sales_by_store").count() == 0
    # Another job's refresh, which knows nothing of the views.
    later = LayerStore(spark, f"{scratch_dir}/tables")
    later.commit_many([(name, *later.write_version(name, rows)) for name, rows in warehouse.items()])
    shown = {name: [tuple(r) for r in reader.sql(f"SELECT * FROM shared_test.{name}").collect()]
             for name in ("vw_sales_by_store", "vw_sales_summary", "vw_inventory_details", "vw_inventory_by_store")}
    assert Counter(shown["vw_sales_by_store"]) == Counter([("North Shop", D("183.47")), ("South Shop", D("100.00"))])
    # The sale to an unknown customer is left out.
    assert Counter(shown["vw_sales_summary"]) == Counter([
        ("North Shop", "Alpha Bike - 2016", "Ada Stone", day("2016-01-01"), 2, D("100.00"), D("180.00")),
        ("North Shop", "Beta Bell - 2016", "Ada Stone", day("2016-01-01"), 1, D("1.05"), D("0.95")),
        ("South Shop", "Alpha Bike - 2016", None, day("2016-01-01"), 1, D("100.00"), D("100.00"))])
    assert Counter((r[1:]) for r in shown["vw_inventory_details"]) == Counter(
        [("Alpha Bike - 2016", "North Shop", 5), ("Alpha Bike - 2016", "South Shop", 3)])
    assert shown["vw_inventory_by_store"] == [("North Shop", 5), ("South Shop", 3)]
    for name, view in analytics_views(published_warehouse(later)).items():
        assert Counter(map(tuple, view.collect())) == Counter(shown[name]) and view.columns == reader.table(f"shared_test.{name}").columns


FIRST = [
    (1, 1, 4, day("2016-01-01"), None, None, 1, 1), (2, 2, 4, day("2016-02-01"), None, None, 2, 2),
    (3, 3, 4, day("2016-03-01"), None, None, 1, 1), (4, 3, 4, None, None, None, 1, 1), (7, 1, 4, day("2016-05-01"), None, None, 1, 1)]
# Order 2 moves to April, 3 loses its date, 4 gets one, and 5 is new.
LATER = [
    (2, 2, 4, day("2016-04-01"), None, None, 2, 2), (3, 3, 4, None, None, None, 1, 1),
    (4, 3, 4, day("2016-05-02"), None, None, 1, 1), (5, 1, 4, day("2016-06-01"), None, None, 1, 1)]
