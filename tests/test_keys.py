"""Laws of the surrogate-id numberings and the primary-key guard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spokestar.operators.keys import (dense_ids, enforce_primary_key, key_violations, ordered_ids,
                                      partition_ids)


def _lines(spark):
    # invented rows: 200 distinct lines, one line repeated 50 times, NULLs
    rows = [(i // 3, i % 3, i % 7, None if i % 11 == 0 else i % 5) for i in range(200)]
    rows += [(999, 1, 1, 1)] * 50
    rows += [(None, None, None, None)] * 3
    return spark.createDataFrame(rows, "order_id bigint, item_id bigint, product_id bigint, quantity int")


def test_dense_ids_are_one_to_n_and_repeatable(spark):
    df = _lines(spark)
    a = dense_ids(df, "line_id", num_buckets=7)
    b = dense_ids(df.repartition(5), "line_id", num_buckets=7)
    rows_a = sorted(a.collect())
    assert [r["line_id"] for r in rows_a] == list(range(1, df.count() + 1))
    assert rows_a == sorted(b.collect())


def test_dense_ids_split_frequent_rows(spark):
    df = _lines(spark)
    # a chunk of 8 forces the 50 copies through the split-and-spread path
    a = dense_ids(df, "line_id", num_buckets=3, chunk=8)
    got = a.collect()
    assert sorted(r["line_id"] for r in got) == list(range(1, df.count() + 1))
    copies = [r["line_id"] for r in got if r["order_id"] == 999]
    assert len(copies) == 50 and len(set(copies)) == 50
    # the same chunking gives the same ids on another partitioning
    again = dense_ids(df.repartition(4), "line_id", num_buckets=3, chunk=8).collect()
    assert sorted(got) == sorted(again)


def test_ordered_ids_follow_the_order(spark):
    days = [dt.date(2016, 1, 1) + dt.timedelta(days=7 * i) for i in range(150)]
    df = spark.createDataFrame([(d,) for d in reversed(days)], "full_date date")
    got = ordered_ids(df, "date_id", "full_date", F.year("full_date")).orderBy("date_id").collect()
    assert [r["full_date"] for r in got] == days
    assert [r["date_id"] for r in got] == list(range(1, 151))


def test_partition_ids_are_dense(spark):
    df = _lines(spark).repartition(6)
    got = partition_ids(df, "sales_id").collect()
    assert sorted(r["sales_id"] for r in got) == list(range(1, df.count() + 1))


def test_key_guard_rejects_null_and_repeated_keys(spark):
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    repeated = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k bigint, v string")
    with_null = spark.createDataFrame([(1, "a"), (None, "b")], "k bigint, v string")
    assert enforce_primary_key(good, "k").count() == 2
    assert enforce_primary_key(repeated, "k").count() == 0
    assert enforce_primary_key(with_null, "k").count() == 0
    bad = {(r["key_value"], r["row_count"]) for r in key_violations(repeated, "k").collect()}
    assert bad == {(1, 2)}
