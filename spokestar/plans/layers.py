"""Raw, staging and warehouse refreshes.

Every table is written as a new version and the step's versions are
committed together through :class:`~spokestar.sources.LayerStore`, so a
reader or a restarted run never sees a half-written table and a second run
with the same inputs publishes identical tables.  Independent tables of a
step load as concurrent Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokestar.operators import model, staging
from spokestar.operators.keys import key_violations, partition_ids
from spokestar.plans.run import RunContext, StatusLog, error_text, run_concurrently
from spokestar.schemas import (DIMENSION_KEYS, FEED_ORDER, WAREHOUSE_SCHEMAS, feed_schema,
                               raw_table_name, staging_table_name)
from spokestar.session import by_key
from spokestar.sources.csv_feeds import parse_csv_feed
from spokestar.sources.feeds import csv_feed_path, read_feed
from spokestar.sources.layers import LayerStore

REJECTED_LINES = "rejected_feed_lines"
#: Feeds whose staging tables are clustered by order.
CLUSTERED = ("orders", "order_items")
AUDIT_HISTORY = "duplicate_checker"
AUDIT_SCHEMA = ("id bigint, table_name_ string, duplicate_status string, duplicate_count bigint, "
                "last_checked timestamp")


def ingest_raw_feeds(spark: SparkSession, source_dir: str, store: LayerStore, run: RunContext,
                     source_format: str = "parquet") -> DataFrame:
    """Load the nine feeds into the raw layer unchanged, one status per feed.

    A missing or unreadable feed is logged as FAILED and the others still load.
    Malformed lines of CSV feeds stay out of the raw tables and are kept for
    repair in the table ``rejected_feed_lines``; the feed's message counts them.
    """
    log = StatusLog(run.batch_tag("RawBatch_"))
    rejected: dict[str, int] = {}
    if source_format == "csv":
        load = lambda feed: load_csv_feed(spark, source_dir, feed, store)
    else:
        load = lambda feed: (store.write_version(raw_table_name(feed), read_feed(spark, source_dir, feed, source_format)), None)
    done = run_concurrently([(raw_table_name(feed), lambda feed=feed: load(feed)) for feed in FEED_ORDER])
    versions = [(name, *loaded[0]) for name, loaded, err in done if err is None]
    if source_format == "csv":
        found = spark.createDataFrame([], "table_name string, line string")
        for name, loaded, err in done:
            if err is None and loaded[1] is not None:
                found = found.union(loaded[1].select(F.lit(name), "line"))
        version = store.write_version(REJECTED_LINES, found)
        rejected = {r["table_name"]: r["count"] for r in store.read_version(version[1]).groupBy("table_name").count().collect()}
        versions.append((REJECTED_LINES, *version))
    store.commit_many(versions)
    for name, _, err in done:
        kept = f"; {rejected[name]} malformed lines kept in {REJECTED_LINES}" if name in rejected else ""
        log.record(name, err is None, "Loaded successfully" + kept, "Load failed - check file path and format")
    return log.flush(spark, store)


def load_csv_feed(spark: SparkSession, source_dir: str, feed: str, store: LayerStore
                  ) -> tuple[tuple[str, str, int, str], DataFrame | None]:
    """Parse a CSV feed once; returns the new version of its raw table and its malformed lines, if any.

    Both are written together, each in a folder of its own.
    """
    name, schema = raw_table_name(feed), feed_schema(feed)
    version, path = store.new_version(name)
    counts = Observation(f"lines_{name}_{version}")
    (parse_csv_feed(spark, csv_feed_path(source_dir, feed), schema)
     .select(*(f"fields.`{c}`" for c in schema.names), F.expr("if(malformed, line, NULL)").alias("line"), "malformed")
     .observe(counts, F.count_if(~F.col("malformed")).alias("loaded"), F.count_if("malformed").alias("malformed"))
     .write.partitionBy("malformed").parquet(path))
    found = counts.get
    lines = spark.read.schema("line string").parquet(f"{path}/malformed=true") if found["malformed"] else None
    if not found["loaded"]:
        return store.write_version(name, spark.createDataFrame([], schema)), lines
    return (version, f"{path}/malformed=false", found["loaded"], schema.json()), lines


def _published(store: LayerStore, names: dict[str, str]) -> dict[str, DataFrame]:
    return {key: store.table(name) for key, name in names.items() if store.has(name)}


def refresh_staging(spark: SparkSession, store: LayerStore, run: RunContext) -> DataFrame:
    """Audit raw duplicates, then clean each raw table into staging.

    The audit rows are appended to the audit history with the check time.
    A failing table is logged with its error and the others carry on; the
    error of a failing audit is added to the messages of the loaded tables.
    """
    log = StatusLog(run.batch_tag("StgBatch_"))
    raw = _published(store, {f: raw_table_name(f) for f in FEED_ORDER})

    def audit() -> None:
        rows = staging.duplicate_audit({f: (table, staged[f]) if f in staged else table for f, table in raw.items()}).collect()
        first = store.next_id(AUDIT_HISTORY, AUDIT_SCHEMA, "id", len(rows))
        checked = RunContext.now()
        store.append(AUDIT_HISTORY, spark.createDataFrame(
            [(first + i, r["table_name_"], r["duplicate_status"], r["duplicate_count"], checked)
             for i, r in enumerate(rows)], AUDIT_SCHEMA))

    def clean(feed: str):
        if feed not in raw:
            raise RuntimeError(f"raw table {raw_table_name(feed)} is not loaded")
        if feed in CLUSTERED:
            # One move of the rows serves the cleaning and all later steps by order.
            return store.write_version(staging_table_name(feed), staging.CLEANERS[feed](by_key(raw[feed], "order_id")), "order_id")
        return store.write_version(staging_table_name(feed), staging.CLEANERS[feed](raw[feed]))

    cleaned = run_concurrently([(staging_table_name(f), lambda f=f: clean(f)) for f in FEED_ORDER])
    staged = {f: store.read_version(written[1]) for f, (_, written, err) in zip(FEED_ORDER, cleaned) if err is None}
    done = run_concurrently([("audit", audit if raw else (lambda: None))]) + cleaned
    store.commit_many([(name, *written) for name, written, err in done[1:] if err is None])
    audit_error = done[0][2]
    success = "Transformed successfully" + (
        "" if audit_error is None else "; duplicate audit failed: " + error_text(audit_error))
    for name, _, err in done[1:]:
        log.record(name, err is None, success,
                   "" if err is None else "Transformation failed: " + error_text(err))
    return log.flush(spark, store)


def _write_dimension(store: LayerStore, name: str, rows: DataFrame) -> tuple[str, str, int]:
    """Write a dimension and validate its key from the written files.

    A NULL or repeated key rejects the load: an empty table is written in
    its place (to be committed, so readers see the dimension as rejected) and
    the error is raised for the load log.
    """
    key = DIMENSION_KEYS[name]
    written = store.write_version(name, rows)
    bad = key_violations(store.read_version(written[1]), key).count()
    if bad == 0:
        return written
    empty = store.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
    raise DimensionRejected(
        f"primary key {key} of {name} is NULL or repeated ({bad} offending key values)",
        store.write_version(name, empty))


class DimensionRejected(ValueError):
    """A dimension load broke its primary key; carries the empty replacement."""

    def __init__(self, message: str, replacement: tuple[str, str, int]):
        super().__init__(message)
        self.replacement = replacement


def refresh_warehouse(spark: SparkSession, store: LayerStore, run: RunContext) -> DataFrame:
    """Publish five dimensions, then the sales and inventory facts.

    The sales fact is keyed against this run's date dimension.  A rejected
    dimension is published empty; failed tables are logged and the run
    continues.  All seven tables become visible together.
    """
    log = StatusLog(run.batch_tag("DWBatch_"))
    stg = _published(store, {f: staging_table_name(f) for f in FEED_ORDER})

    def need(*feeds: str) -> None:
        missing = [staging_table_name(f) for f in feeds if f not in stg]
        if missing:
            raise RuntimeError("staging table not available: " + ", ".join(missing))

    def dimension(name: str, feeds: tuple[str, ...], build):
        need(*feeds)
        return _write_dimension(store, name, build())

    dims = [
        ("dim_products", ("products", "brands", "categories"),
         lambda: model.dim_products_rows(stg["products"], stg["brands"], stg["categories"])),
        ("dim_customers", ("customers",), lambda: stg["customers"].select(
            "customer_id", "customer_name", "city", "state")),
        ("dim_stores", ("stores",), lambda: stg["stores"].select(
            "store_id", "store_name", "city", "state")),
        ("dim_staffs", ("staffs",), lambda: stg["staffs"].select(
            "staff_id", "staff_name", "store_id", "manager_id")),
        ("dim_dates", ("orders",), lambda: model.dim_dates_rows(stg["orders"])),
    ]
    done = run_concurrently([(name, lambda n=name, f=feeds, b=build: dimension(n, f, b))
                             for name, feeds, build in dims])
    written = {name: (w if err is None else getattr(err, "replacement", None))
               for name, w, err in done}

    def sales():
        need("order_items", "orders")
        if written.get("dim_dates") is None:
            raise RuntimeError("dim_dates was not built")
        dates = store.read_version(written["dim_dates"][1])
        rows = model.fact_sales_rows(stg["order_items"], stg["orders"], dates)
        return store.write_version("fact_sales",
                                   partition_ids(rows, "sales_id", "order_id").select(*model.FACT_SALES_COLUMNS), "order_id")

    def inventory():
        need("stocks")
        return store.write_version("fact_inventory", model.fact_inventory(stg["stocks"], run.as_of))

    done += run_concurrently([("fact_sales", sales), ("fact_inventory", inventory)])
    for name, w, err in done[len(dims):]:
        written[name] = w if err is None else None
    store.commit_many([(name, *w) for name, w in written.items() if w is not None])
    for name, _, err in done:
        log.record(name, err is None, "Loaded into DW",
                   "" if err is None else "Load failed: " + error_text(err))
    return log.flush(spark, store)


def duplicate_audit_history(store: LayerStore, latest: bool = False) -> DataFrame:
    """The raw duplicate audits kept across staging refreshes.

    History rows are appended, never updated; with ``latest`` only the row
    appended last for each staging table is returned.
    """
    history = store.history(AUDIT_HISTORY, AUDIT_SCHEMA)
    if not latest:
        return history
    return (history.groupBy("table_name_")
            .agg(F.max_by(F.struct("duplicate_status", "duplicate_count", "last_checked"), "id")
                 .alias("r"))
            .select("table_name_", "r.duplicate_status", "r.duplicate_count", "r.last_checked"))


WAREHOUSE_TABLES = ("dim_products", "dim_customers", "dim_stores", "dim_staffs", "dim_dates",
                    "fact_sales", "fact_inventory")


def published_warehouse(store: LayerStore) -> dict[str, DataFrame]:
    """The seven published warehouse tables; a missing one reads as empty."""
    return {name: (store.table(name) if store.has(name)
                   else store.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name]))
            for name in WAREHOUSE_TABLES}


def published_raw(store: LayerStore) -> dict[str, DataFrame]:
    """The nine published raw tables by feed name; a missing one reads as empty."""
    tables = _published(store, {f: raw_table_name(f) for f in FEED_ORDER})
    return {f: tables[f] if f in tables else store.spark.createDataFrame([], feed_schema(f)) for f in FEED_ORDER}


def published_staging(store: LayerStore) -> dict[str, DataFrame]:
    """The nine published staging tables by feed name; a missing one reads as empty."""
    tables = _published(store, {f: staging_table_name(f) for f in FEED_ORDER})
    return {f: tables[f] if f in tables else staging.CLEANERS[f](store.spark.createDataFrame([], feed_schema(f)))
            for f in FEED_ORDER}
