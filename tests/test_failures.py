"""Failures neither stop a refresh nor pass unnoticed."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from spokestar.operators import staging
from spokestar.operators.keys import partition_ids
from spokestar.plans import RunContext, ingest_raw_feeds, nightly_full_refresh, refresh_staging
from spokestar.plans.quality import WAREHOUSE_RESULTS, staging_results
from spokestar.plans.run import error_text, load_history
from spokestar.schemas import FEED_ORDER, raw_table_name
from spokestar.sources.layers import LayerStore


@pytest.mark.parametrize("missing", ["stocks", "orders"])
def test_refresh_runs_all_checks_without_a_feed(spark, small_dir, scratch_dir, missing):
    feeds = os.path.join(scratch_dir, "feeds")
    os.makedirs(feeds)
    for feed in FEED_ORDER:
        if feed != missing:
            name = raw_table_name(feed) + ".parquet"
            os.symlink(os.path.join(small_dir, name), os.path.join(feeds, name))
    store = LayerStore(spark, os.path.join(scratch_dir, "wh"))
    assert len(nightly_full_refresh(spark, feeds, store).collect()) == 25
    assert staging_results(store).count() == 32
    assert store.table(WAREHOUSE_RESULTS).count() == 26


def test_whole_error_text_is_logged():
    text = "first line\n" + "x" * 2000
    assert error_text(ValueError(text)) == text
    assert error_text(ValueError()) == "ValueError"


def test_failing_audit_is_reported(spark, small_dir, scratch_dir, monkeypatch):
    store = LayerStore(spark, scratch_dir)
    ingest_raw_feeds(spark, small_dir, store, RunContext())

    def fail(raw):
        raise RuntimeError("no space for the audit")

    monkeypatch.setattr(staging, "duplicate_audit", fail)
    log = refresh_staging(spark, store, RunContext()).collect()
    assert all(r["load_status"] == "SUCCESS" and "no space for the audit" in r["message"] for r in log)


def test_stored_times_do_not_depend_on_the_time_zone(spark, small_dir, scratch_dir, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        store = LayerStore(spark, scratch_dir)
        ingest_raw_feeds(spark, small_dir, store, RunContext())
        ages = load_history(store).select(F.unix_timestamp(F.current_timestamp()) - F.unix_timestamp("load_time")).collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert all(0 <= age < 60 for age, in ages)


def test_fact_ids_survive_another_split_of_the_stored_copy(spark):
    key = "spark.sql.files.minPartitionNum"
    numbered = partition_ids(spark.range(20_000).repartition(5).withColumnRenamed("id", "value"), "number")
    before = spark.conf.get(key, None)
    spark.conf.set(key, "61")
    try:
        found = numbered.collect()
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
    assert sorted(r["number"] for r in found) == list(range(1, 20_001))
    assert len({r["value"] for r in found}) == 20_000
