"""Take Arrow batches apart so that a step holds few texts at a time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Send at most ``rows`` rows at a time to the Python code of jobs that run meanwhile.

    Both sides hold a whole batch; long texts make large ones.
    """
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def light_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose values in ``column`` have ``limit`` bytes together, or one larger row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        until, begin = np.cumsum(sizes), 0
        while begin < batch.num_rows:
            spent = until[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(until, spent + limit, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end
