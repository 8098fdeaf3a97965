"""Where jobs keep intermediate and published data.

Jobs that write (layer refreshes, streams, lineage cuts) work under the
shared folder the cluster names in ``spark.checkpoint.dir``.  That folder is
read from the session; only a local session without one gets a fresh
directory of its own, so tests and laptops work unchanged while a cluster
never writes to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's written data."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        local = tempfile.mkdtemp(prefix="spokestar-")
        spark.conf.set("spark.checkpoint.dir", local)
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors "
        "(for example an HDFS or object-store path)")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused directory under :func:`shared_dir` for one job run."""
    return f"{shared_dir(spark)}/spokestar/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under :func:`shared_dir` and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the input
    a single time, stores it columnar (later scans read only the columns
    they need) and fixes the partitioning: the same files always split into
    the same partitions, with rows in the same order.  A lost executor's
    work is re-read from the shared folder.  The folder is new and unique to
    this call.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_clustered(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``df`` as Parquet with all rows of a ``key`` in one bucket, and read it back.

    Joins and groupings by ``key`` over the result move no rows.  Spark knows
    buckets only from its catalog, so the files are an external table there until
    the result is resolved; other readers see plain Parquet.  Rows should come
    from :func:`by_key`, or every task writes a file for every bucket.
    """
    spark, name = df.sparkSession, f"clustered_{uuid.uuid4().hex}"
    (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).sortBy(key)
     .option("path", path).option("compression", "zstd").format("parquet").saveAsTable(name))
    clustered = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # leaves the files of an external table
    return clustered


def by_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with one task for each bucket of :func:`write_clustered`."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
