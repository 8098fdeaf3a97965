"""Run reference SQL in DuckDB over a folder of raw feed tables and compare."""

from __future__ import annotations

import decimal
from collections import Counter

import duckdb

from spokestar.schemas import FEED_ORDER, raw_table_name


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for feed in FEED_ORDER:
        name = raw_table_name(feed)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    return [d[0] for d in con.description], rows


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(spark_df, source_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(source_dir, sql)
    assert spark_df.columns == cols
    got = as_bag(spark_df.collect())
    want = as_bag(expected)
    assert got == want, (f"only in Spark: {list((got - want).items())[:5]}; "
                         f"only in reference: {list((want - got).items())[:5]}")
