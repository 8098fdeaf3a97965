"""Run context and the load log.

The load log is an append-only history table with one row per table load:
load_id (increasing in write order), table_name_, batch_tag, load_status,
message and load_time.  Batch tags are a step prefix plus the run start as
``yyyyMMdd_HHmm``, so all loads of one step of one run share a tag.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestar.sources.layers import LayerStore

T = TypeVar("T")

LOAD_LOG = "load_log"
LOAD_LOG_SCHEMA = ("load_id bigint, table_name_ string, batch_tag string, load_status string, "
                   "message string, load_time timestamp")
STATUS_SCHEMA = "table_name_ string, load_status string, message string, batch_tag string, load_time timestamp"


def _now() -> dt.datetime:
    """The current time, aware of its zone: stored times don't depend on the driver's."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


@dataclass
class RunContext:
    """The clock of one run: when it started and which date counts as today."""

    started_at: dt.datetime = field(default_factory=_now)
    as_of: dt.date | None = None

    def __post_init__(self) -> None:
        if self.as_of is None:
            self.as_of = self.started_at.date()

    def batch_tag(self, prefix: str) -> str:
        """``prefix`` plus the run start as ``yyyyMMdd_HHmm``."""
        return prefix + self.started_at.strftime("%Y%m%d_%H%M")

    @staticmethod
    def now() -> dt.datetime:
        return _now()


@dataclass
class StatusLog:
    """Statuses of one step, appended to the load log in one write."""

    batch_tag: str
    rows: list[tuple] = field(default_factory=list)

    def record(self, table: str, ok: bool, success_msg: str, failure_msg: str) -> None:
        self.rows.append((table, "SUCCESS" if ok else "FAILED",
                          success_msg if ok else failure_msg, self.batch_tag, _now()))

    def flush(self, spark: SparkSession, store: LayerStore) -> DataFrame:
        """Append the statuses to the load log; return them as a DataFrame."""
        statuses = spark.createDataFrame(self.rows, STATUS_SCHEMA)
        first = store.next_id(LOAD_LOG, LOAD_LOG_SCHEMA, "load_id", len(self.rows))
        numbered = spark.createDataFrame(
            [(first + i, t, b, s, m, ts) for i, (t, s, m, b, ts) in enumerate(self.rows)],
            LOAD_LOG_SCHEMA)
        store.append(LOAD_LOG, numbered)
        return statuses


def load_history(store: LayerStore, batch_tag: str | None = None) -> DataFrame:
    """Every load-log row, or those of one batch tag."""
    log = store.history(LOAD_LOG, LOAD_LOG_SCHEMA)
    if batch_tag is not None:
        log = log.where(F.col("batch_tag") == batch_tag)
    return log.select("load_id", "table_name_", "load_status", "message", "batch_tag", "load_time")


def error_text(exc: BaseException) -> str:
    """The whole text of an error, for a load-log message."""
    return str(exc).strip() or type(exc).__name__


def run_concurrently(tasks: list[tuple[str, Callable[[], T]]], max_workers: int = 8
                     ) -> list[tuple[str, T | None, BaseException | None]]:
    """Run independent table loads as concurrent Spark jobs.

    Each task is submitted from its own driver thread, so the scheduler
    overlaps their jobs; a failing task is reported with its error and does
    not affect the others.  Results come back in task order.
    """
    def guarded(fn: Callable[[], T]) -> tuple[T | None, BaseException | None]:
        try:
            return fn(), None
        except Exception as exc:
            return None, exc

    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = [(name, pool.submit(guarded, fn)) for name, fn in tasks]
        return [(name, *f.result()) for name, f in futures]
