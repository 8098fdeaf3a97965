"""Versioned Parquet layers with atomic publication.

Plain Parquet has no transactions: overwriting a directory deletes the old
files before the new ones are complete, so a reader, or a job restarted after
a crash, can see a half-written table.  :class:`LayerStore` avoids that with
the usual write-beside-then-commit pattern:

* every publication writes a complete new version directory
  ``<root>/tables/<name>/<version>``;
* only after that write succeeded is one commit row appended to the commit
  log ``<root>/_commits`` (a single small file, so it appears atomically);
* commits are numbered, and readers resolve a table to its last committed
  version, whatever the clocks of the writers say.

A version left behind by an interrupted run has no commit row and is never
read.  History tables (load log, audits, check results) are append-only
Parquet datasets under ``<root>/history``.  One writer per root is assumed.
Old versions are kept; pruning them is a retention decision left to the
operator of the store.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokestar.session import write_clustered

COMMIT_SCHEMA = ("table_name string, version string, path string, row_count bigint, "
                 "schema_json string, committed_at timestamp, commit_number bigint")
#: Orders the commits of a table; logs written before commits were numbered have only versions.
COMMIT_ORDER = "struct(coalesce(commit_number, 0), version)"
#: Published table with the catalog databases that show the tables of a store.
SHARED = "shared_databases"
ENTRY_SCHEMA = "table_name string, version string, path string, row_count bigint, schema_json string"


class LayerStore:
    """Published tables and history tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str,
                 on_publish: Callable[[str], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest: dict[str, str] | None = None
        self._created: set[str] = set()
        self._schemas: dict[str, str] = {}
        self._clustered: dict[str, DataFrame] = {}
        self._next_ids: dict[tuple[str, str], int] = {}
        self._commits = 0
        # Called with the table name after each committed publication; lets a
        # caller observe progress (for example to report or to stop a run).
        self.on_publish = on_publish

    # ------------------------------------------------------------------ paths
    @property
    def commit_log_path(self) -> str:
        return f"{self.root}/_commits"

    def history_path(self, name: str) -> str:
        return f"{self.root}/history/{name}"

    # -------------------------------------------------------------- published
    def _ensure(self, path: str, schema: str | StructType, partition_by: str | None = None) -> None:
        """Create an empty dataset at ``path`` once, so reads never miss it."""
        if path in self._created:
            return
        writer = self.spark.createDataFrame([], schema).coalesce(1).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        self._created.add(path)

    def _load_latest(self) -> dict[str, str]:
        if self._latest is None:
            self._ensure(self.commit_log_path, COMMIT_SCHEMA)
            rows = (self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_log_path)
                    .groupBy("table_name")
                    .agg(F.max_by(F.struct("path", "schema_json"), F.expr(COMMIT_ORDER)).alias("v"), F.max("commit_number").alias("number"))
                    .collect())
            self._commits = max([0, *(r["number"] or 0 for r in rows)])
            self._latest = {r["table_name"]: r["v"]["path"] for r in rows}
            self._schemas.update({r["v"]["path"]: r["v"]["schema_json"] for r in rows})
        return self._latest

    def tables(self) -> list[str]:
        """Names of all tables with at least one committed version."""
        return sorted(self._load_latest())

    def has(self, name: str) -> bool:
        return name in self._load_latest()

    def new_version(self, name: str) -> tuple[str, str]:
        """The name and the folder of a version that is yet to be written."""
        version = f"{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"
        return version, f"{self.root}/tables/{name}/{version}"

    def write_version(self, name: str, df: DataFrame, key: str | None = None) -> tuple[str, str, int, str]:
        """Write ``df`` as a new, not yet visible version of ``name``.

        Returns ``(version, path, row_count, schema_json)``; the count is
        observed while writing, so the data is computed once.  Nothing reads
        the version until :meth:`commit` is called for it.  With ``key`` the rows
        are clustered by this column, which spares this store's readers from
        moving them to join or group by it.
        """
        version, path = self.new_version(name)
        if key is not None:
            clustered = write_clustered(df, path, key)
            rows = clustered.count()
            if not rows:  # no bucket, so no file that tells readers the columns
                return self.write_version(name, self.spark.createDataFrame([], df.schema))
            self._clustered[path], self._schemas[path] = clustered, df.schema.json()
            return version, path, rows, self._schemas[path]
        obs = Observation(f"rows_{name}_{version}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path, compression="zstd")
        schema_json = df.schema.json()
        self._schemas[path] = schema_json
        return version, path, int(obs.get["rows"]), schema_json

    def commit(self, name: str, version: str, path: str, rows: int, schema_json: str) -> None:
        """Make a written version the current contents of ``name``."""
        self.commit_many([(name, version, path, rows, schema_json)])

    def commit_many(self, versions: list[tuple[str, str, str, int, str]]) -> None:
        """Make several written versions current at once.

        One commit-log file carries all entries, so they become visible
        together: a step that publishes several tables is all or nothing.
        """
        if not versions:
            return
        self._load_latest()
        entries = self.spark.createDataFrame(versions, ENTRY_SCHEMA).withColumn(
            "committed_at", F.current_timestamp()).withColumn("commit_number", F.lit(self._commits + 1).cast("bigint"))
        entries.coalesce(1).write.mode("append").parquet(self.commit_log_path)
        self._commits += 1
        for name, _, path, _, schema_json in versions:
            self._latest[name] = path
            self._schemas[path] = schema_json
        if self.has(SHARED):
            for row in self.table(SHARED).collect():
                self._show(row["database"], [name for name, *_ in versions if name in row["tables"]])
        if self.on_publish is not None:
            for name, *_ in versions:
                self.on_publish(name)

    def publish(self, name: str, df: DataFrame) -> int:
        """Replace table ``name`` by the rows of ``df``; returns the row count."""
        version, path, rows, schema_json = self.write_version(name, df)
        self.commit(name, version, path, rows, schema_json)
        return rows

    def read_version(self, path: str) -> DataFrame:
        """Read a written version, committed or not (to validate it before commit)."""
        if path in self._clustered:
            return self._clustered[path]
        schema_json = self._schemas.get(path)
        if schema_json is None:
            return self.spark.read.parquet(path)
        return self.spark.read.schema(StructType.fromJson(json.loads(schema_json))).parquet(path)

    def path(self, name: str) -> str:
        """Where the current version of ``name`` lies."""
        return self._load_latest()[name]

    def table(self, name: str) -> DataFrame:
        """The newest committed version of ``name``."""
        latest = self._load_latest()
        if name not in latest:
            raise KeyError(f"table {name!r} has not been published under {self.root}")
        return self.read_version(latest[name])

    def commit_log(self) -> DataFrame:
        """Every commit: table_name, version, path, row_count, committed_at."""
        self._load_latest()
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_log_path)

    def published_row_counts(self) -> DataFrame:
        """One row per published table with the row count of its current version."""
        return (self.commit_log().groupBy("table_name")
                .agg(F.max_by("row_count", F.expr(COMMIT_ORDER)).alias("row_count")))

    # ----------------------------------------------------------------- shared
    def share(self, database: str, tables: list[str]) -> None:
        """Show ``tables`` to all sessions as views in a catalog database.

        Each later commit moves the views to the new versions, whichever job
        makes it.  A query that has started goes on reading the old version.
        """
        others = self.table(SHARED).where(F.col("database") != database) if self.has(SHARED) else None
        shown = self.spark.createDataFrame([(database, tables)], "database string, tables array<string>")
        self.publish(SHARED, shown if others is None else shown.union(others))
        self._show(database, [name for name in tables if self.has(name)])

    def _show(self, database: str, tables: list[str]) -> None:
        for name in tables:
            path = self._load_latest()[name]
            columns = ", ".join(f"`{c}`" for c in self.table(name).columns)
            self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM parquet.`{path}`")

    # ---------------------------------------------------------------- history
    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows to history table ``name`` (small batches: one file).

        With ``partition_by`` the history is laid out in one folder per value,
        so readers filtering on that column read only the matching folders.
        """
        writer = df.coalesce(1).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.history_path(name))

    def history(self, name: str, schema: str | StructType,
                partition_by: str | None = None) -> DataFrame:
        """All rows of history table ``name`` (empty with ``schema`` at first)."""
        self._ensure(self.history_path(name), schema, partition_by)
        return self.spark.read.schema(schema).parquet(self.history_path(name))

    def next_id(self, name: str, schema: str | StructType, id_col: str, count: int = 1,
                partition_by: str | None = None) -> int:
        """Reserve ``count`` ids after the largest ``id_col`` of history ``name``.

        The stored maximum is read once per store object; later reservations
        continue from memory (one writer per root).
        """
        key = (name, id_col)
        if key not in self._next_ids:
            top = self.history(name, schema, partition_by).agg(F.max(id_col)).first()[0]
            self._next_ids[key] = 1 if top is None else int(top) + 1
        first = self._next_ids[key]
        self._next_ids[key] = first + count
        return first
