"""Layer jobs, re-runs, streams and CSV feeds on the smallest sample."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import spokestar.queries as q
from spokestar.operators.staging import stg_orders, stg_stores
from spokestar.plans import RunContext, ingest_raw_feeds, nightly_full_refresh, refresh_staging
from spokestar.plans.layers import duplicate_audit_history
from spokestar.plans.run import load_history
from spokestar.schemas import FEED_ORDER, feed_schema, raw_table_name
from spokestar.sources.csv_feeds import compare_feed, read_csv_feed, write_csv_feed
from spokestar.sources.feeds import read_raw_tables
from spokestar.sources.layers import LayerStore
from spokestar.streaming import (order_context, run_monthly_store_sales_stream,
                                 run_order_line_staging_stream)
from spokestar.streaming.order_lines import STATE_STORE, read_staged_lines

PUBLISHED = 27


def _counts(store):
    return {r["table_name"]: r["row_count"] for r in store.published_row_counts().collect()}


def test_nightly_refresh_twice_publishes_the_same_tables(spark, small_dir, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    first = nightly_full_refresh(spark, small_dir, store).collect()
    counts = _counts(store)
    second = nightly_full_refresh(spark, small_dir, LayerStore(spark, scratch_dir)).collect()
    assert len(first) == len(second) == 25
    assert _counts(store) == counts and len(counts) == PUBLISHED
    statuses = {r["table_name_"]: r["load_status"] for r in second}
    assert statuses["dim_staffs"] == "FAILED"
    assert sum(s == "SUCCESS" for s in statuses.values()) == 24
    log = load_history(LayerStore(spark, scratch_dir)).orderBy("load_id").collect()
    assert len(log) == 50 and [r["load_id"] for r in log] == list(range(1, 51))
    assert all(r["batch_tag"].startswith(("RawBatch_", "StgBatch_", "DWBatch_")) for r in log)
    raw_tag = second[0]["batch_tag"]
    tagged = load_history(LayerStore(spark, scratch_dir), raw_tag).collect()
    assert {r["batch_tag"] for r in tagged} == {raw_tag}
    assert len(tagged) % 9 == 0 and {r["table_name_"] for r in tagged} == {
        r["table_name_"] for r in second if r["batch_tag"] == raw_tag}
    assert counts["dim_staffs"] == 0 and counts["fact_sales"] == q.fact_sales(spark, small_dir).count()
    spark.sql("SELECT count(*) FROM vw_inventory_by_store").collect()


def test_missing_feed_fails_alone(spark, small_dir, scratch_dir):
    feeds = os.path.join(scratch_dir, "feeds")
    os.makedirs(feeds)
    for feed in FEED_ORDER:
        if feed != "stocks":
            name = raw_table_name(feed) + ".parquet"
            os.symlink(os.path.join(small_dir, name), os.path.join(feeds, name))
    store = LayerStore(spark, os.path.join(scratch_dir, "wh"))
    statuses = {r["table_name_"]: (r["load_status"], r["message"])
                for r in ingest_raw_feeds(spark, feeds, store, RunContext()).collect()}
    assert statuses["raw_stocks"] == ("FAILED", "Load failed - check file path and format")
    assert all(s == "SUCCESS" for t, (s, _) in statuses.items() if t != "raw_stocks")
    staged = {r["table_name_"]: r for r in refresh_staging(spark, store, RunContext()).collect()}
    assert staged["stg_stocks"]["load_status"] == "FAILED"
    assert staged["stg_stocks"]["message"].startswith("Transformation failed: ")
    assert staged["stg_orders"]["load_status"] == "SUCCESS"


class _Stop(RuntimeError):
    pass


def test_rerun_after_interruption_converges(spark, small_dir, scratch_dir):
    def stop(name):
        if name == "dim_products":
            store.write_version("fact_sales", spark.range(3))
            raise _Stop()

    store = LayerStore(spark, scratch_dir, on_publish=stop)
    with pytest.raises(_Stop):
        nightly_full_refresh(spark, small_dir, store)
    resumed = LayerStore(spark, scratch_dir)
    nightly_full_refresh(spark, small_dir, resumed)
    clean = LayerStore(spark, os.path.join(scratch_dir, "clean"))
    nightly_full_refresh(spark, small_dir, clean)
    assert _counts(resumed) == _counts(clean)


def test_latest_audit_after_two_staging_runs(spark, small_dir, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    ingest_raw_feeds(spark, small_dir, store, RunContext())
    refresh_staging(spark, store, RunContext())
    refresh_staging(spark, store, RunContext())
    latest = duplicate_audit_history(store, latest=True).collect()
    assert duplicate_audit_history(store).count() == 18
    assert len(latest) == 9
    exact = {r["table_name_"]: r["duplicate_count"] for r in q.duplicate_audit(spark, small_dir).collect()}
    assert {r["table_name_"]: r["duplicate_count"] for r in latest} == exact


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_csv_feeds_round_trip(spark, request, folder, scratch_dir):
    source = request.getfixturevalue(folder)
    raw = read_raw_tables(spark, source)
    for feed in FEED_ORDER:
        path = os.path.join(scratch_dir, f"{feed}.csv")
        write_csv_feed(raw[feed], path)
        row = compare_feed(feed, raw[feed], read_csv_feed(spark, path, feed_schema(feed))).collect()[0]
        assert (row["rows_read"], row["mismatched_rows"]) == (raw[feed].count(), 0)


def test_csv_feeds_ingest_like_parquet_feeds(spark, small_dir, scratch_dir):
    feeds = os.path.join(scratch_dir, "feeds")
    raw = read_raw_tables(spark, small_dir)
    for feed in FEED_ORDER:
        write_csv_feed(raw[feed], os.path.join(feeds, f"{feed}.csv"))
    store = LayerStore(spark, os.path.join(scratch_dir, "wh"))
    log = ingest_raw_feeds(spark, feeds, store, RunContext(), source_format="csv").collect()
    assert all(r["load_status"] == "SUCCESS" for r in log)
    for feed in FEED_ORDER:
        assert Counter(store.table(raw_table_name(feed)).collect()) == Counter(raw[feed].collect())


def test_csv_feed_keeps_awkward_text(spark, scratch_dir):
    # invented values: quotes, commas, line breaks, padding, a carriage return
    df = spark.createDataFrame([(1, 'say "hi", ok'), (2, "two\nlines"), (3, " padded "), (4, "cr\r"),
                                (5, None), (6, ""), (7, "Ævarsk Vélo")], feed_schema("brands"))
    path = os.path.join(scratch_dir, "brands.csv")
    write_csv_feed(df, path, single_file=True)
    text = open([os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")][0],
                newline="").read()
    assert text.startswith("brand_id,brand_name\r\n") and "\n5,NULL\r\n" in text
    assert compare_feed("brands", df, read_csv_feed(spark, path, feed_schema("brands"))) \
        .collect()[0]["mismatched_rows"] == 0


def _land(spark, source_dir, landing):
    raw = read_raw_tables(spark, source_dir, ("order_items",))["order_items"]
    keyed = raw.withColumn("_first", F.rand(3) < 0.5)
    for first in (True, False):
        keyed.where(F.col("_first") == first).drop("_first").repartition(2) \
            .write.mode("append").parquet(landing)
        yield


def test_streams_match_batch_after_restart(spark, small_dir, scratch_dir):
    landing, staged = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "staged")
    results = LayerStore(spark, os.path.join(scratch_dir, "tables"))
    raw = read_raw_tables(spark, small_dir, ("orders", "stores"))
    results.publish("context", order_context(stg_orders(raw["orders"]), stg_stores(raw["stores"])))
    for _ in _land(spark, small_dir, landing):
        run_order_line_staging_stream(spark, landing, staged, os.path.join(scratch_dir, "ck1"),
                                      max_files_per_trigger=1).awaitTermination()
        run_monthly_store_sales_stream(spark, staged, results.table("context"), results,
                                       os.path.join(scratch_dir, "ck2")).awaitTermination()
    assert Counter(read_staged_lines(spark, staged).collect()) == \
        Counter(q.stg_order_items(spark, small_dir).collect())
    assert Counter(results.table("stream_monthly_store_sales").collect()) == \
        Counter(q.sales_by_month(spark, small_dir).collect())


def test_staging_stream_on_odd_rows(spark, odd_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    read_raw_tables(spark, odd_dir, ("order_items",))["order_items"].repartition(3) \
        .write.parquet(landing)
    before = spark.conf.get(STATE_STORE)
    run_order_line_staging_stream(spark, landing, os.path.join(scratch_dir, "staged"),
                                  os.path.join(scratch_dir, "ck"), max_files_per_trigger=1).awaitTermination()
    assert spark.conf.get(STATE_STORE) == before
    assert Counter(read_staged_lines(spark, os.path.join(scratch_dir, "staged")).collect()) == \
        Counter(q.stg_order_items(spark, odd_dir).collect())
