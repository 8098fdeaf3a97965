"""Write intermediate results of operators that move much data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokestar.session import materialize

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`materialize`, and free the disk of the shuffles that led there.

    Spark otherwise keeps them until the driver happens to collect garbage.
    What is written never needs them again.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(CLEANUP, before)
