"""CSV feeds are split anywhere, and malformed lines are kept exactly as delivered."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from spokestar.plans import RunContext, ingest_raw_feeds
from spokestar.schemas import feed_schema
from spokestar.sources.csv_feeds import compare_feed, read_csv_feed, rejected_lines
from spokestar.sources.feed_lines import read_feed_lines
from spokestar.sources.layers import LayerStore


@pytest.fixture()
def small_pieces(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def write(path: str, text: str) -> str:
    with open(path, "w", newline="") as out:
        out.write(text)
    return path


def test_records_survive_splitting(spark, scratch_dir, small_pieces):
    # Values made up for the test: line breaks, quotes and commas, some longer than a piece.
    chosen = random.Random(5)
    parts = ["a", "é", "\r\n", "\n", "\r", '""', ",", " ", "word"]
    values = ["".join(chosen.choices(parts, k=chosen.choice([0, 3, 20]))) for _ in range(600)] + ["x\n" * 4000, '""\n' * 3000]
    chosen.shuffle(values)
    lines = [f'"{i}","{value}"' for i, value in enumerate(values)]
    path = write(f"{scratch_dir}/brands.csv", "\r\n".join(['"brand_id","brand_name"', *lines, ""]))
    found = read_feed_lines(spark, path)
    assert spark.read.text(path).rdd.getNumPartitions() > 5
    assert Counter(row["line"] for row in found.collect()) == Counter(lines)
    rows = {tuple(row) for row in read_csv_feed(spark, path, feed_schema("brands")).collect()}
    assert rows == {(i, value.replace('""', '"')) for i, value in enumerate(values)}


def test_malformed_lines_are_told_apart(spark, scratch_dir):
    good = ['1,2,3', '"4",NULL,"5"', 'NULL,NULL,NULL', '7,8,-1']
    bad = ['unknown,2,3', '1,2', '1,2,3,4', '1,"two\r\nlines",3', '1,2,3.5', '99999999999999999999,1,1', '1,2', '"x"']
    path = write(f"{scratch_dir}/stocks.csv", "\r\n".join(["store_id,product_id,quantity", *good, "", *bad]))
    assert Counter(row["line"] for row in rejected_lines(spark, path, feed_schema("stocks")).collect()) == Counter(bad)
    assert Counter(map(tuple, read_csv_feed(spark, path, feed_schema("stocks")).collect())) == Counter(
        [(1, 2, 3), (4, None, 5), (None, None, None), (7, 8, -1)])


def test_load_keeps_rejected_lines(spark, scratch_dir):
    feeds = os.path.join(scratch_dir, "feeds")
    os.makedirs(feeds)
    write(f"{feeds}/brands.csv", "id,name\r\n1,One\r\nunknown,Two\r\nunknown,Two\r\n")
    write(f"{feeds}/stocks.csv", "a,b,c\r\n1,1,1\r\n")
    store = LayerStore(spark, f"{scratch_dir}/tables")
    log = {r["table_name_"]: r["message"] for r in ingest_raw_feeds(spark, feeds, store, RunContext(), source_format="csv").collect()}
    assert [tuple(r) for r in store.table("rejected_feed_lines").collect()] == [("raw_brands", "unknown,Two")] * 2
    assert store.table("raw_brands").count() == store.table("raw_stocks").count() == 1
    assert log["raw_brands"] == "Loaded successfully; 2 malformed lines kept in rejected_feed_lines"
    assert log["raw_stocks"] == "Loaded successfully" and log["raw_orders"].startswith("Load failed")


def test_lines_stay_where_they_are_read(spark, scratch_dir):
    path = write(f"{scratch_dir}/stocks.csv", "a,b,c\r\n" + '"1","2","3"\r\n' * 1000)
    plan = read_feed_lines(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_comparison_reads_each_side_once(spark):
    source, found = spark.range(4).union(spark.range(2)), spark.range(1, 5)
    compared = compare_feed("numbers", source, found)
    assert compared._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 3
    assert tuple(compared.first()) == ("numbers", 4, 3)
