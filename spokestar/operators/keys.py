"""Keys: dense surrogate ids and primary-key guards.

Dense ids without a single task
-------------------------------
A global ``row_number()`` moves the whole table into one task.  Instead
:func:`dense_ids` numbers rows by their values:

1. identical rows are merged with their multiplicity (``groupBy`` on all
   columns, combined map-side, so a value repeated on a third of all rows
   becomes one row before any shuffle), and a frequent row is cut into
   chunks of at most ``chunk`` copies;
2. each chunk falls in a bucket, a hash of its row and chunk number, so the
   chunks of a frequent row spread over many buckets; per-bucket totals (at
   most ``num_buckets`` rows) are prefix-summed and broadcast back;
3. within a bucket a running sum over the chunks, ordered by their values,
   gives each chunk its first id; buckets are spread over tasks;
4. each chunk expands to its block of consecutive ids.

The ids depend only on row values, so rerunning on the same input gives
every row the same id whatever the partitioning.  Copies of one row share
blocks of ids; being indistinguishable, which copy gets which id does not
matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1 << 16
# Copies of one row expanded by one task at most; more are split in chunks.
EXPAND_CHUNK = 1 << 20


def dense_ids(df: DataFrame, id_col: str, num_buckets: int = DEFAULT_BUCKETS,
              chunk: int = EXPAND_CHUNK, distinct: bool = False) -> DataFrame:
    """``df`` with ``id_col`` numbering its rows 1..n, repeatable across runs.

    Rows that are known to be ``distinct`` have no copies to merge, which saves
    the memory of grouping them.
    """
    cols = list(df.columns)
    grouped = df.withColumn("_copies", F.lit(1)) if distinct else df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = (grouped
              .withColumn("_chunk", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk).cast("long"))))
              .withColumn("_size", F.least(F.lit(chunk).cast("long"),
                                           F.col("_copies") - F.col("_chunk") * chunk))
              .drop("_copies")
              .withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")),
                                            F.lit(num_buckets))))

    totals = chunks.groupBy("_bucket").agg(F.sum("_size").alias("_bucket_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(  # at most num_buckets rows: one small partition, broadcast
        "_bucket", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_bucket_offset"))

    within = (Window.partitionBy("_bucket")
              .orderBy(*[F.col(c).asc_nulls_first() for c in cols], F.col("_chunk"))
              .rowsBetween(Window.unboundedPreceding, -1))
    started = (chunks
               .withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0)))
               .join(F.broadcast(offsets), "_bucket")
               .withColumn("_first", F.col("_bucket_offset") + F.col("_before") + 1))
    return started.select(
        F.explode(F.sequence(F.col("_first").cast("bigint"),
                             (F.col("_first") + F.col("_size") - 1).cast("bigint"))).alias(id_col),
        *cols)


def ordered_ids(df: DataFrame, id_col: str, order_by: str, bucket: Column) -> DataFrame:
    """Number distinct rows 1..n in ``order_by`` order, one task per bucket.

    For rows that are already distinct in ``order_by`` (such as the dates of a
    date dimension) no merging of copies is needed: ``bucket`` must be
    non-decreasing in ``order_by`` and have few values (for dates, the year).
    Per-bucket counts are prefix-summed over the small bucket table and
    broadcast back; rows are numbered within their bucket.
    """
    cols = list(df.columns)
    keyed = df.withColumn("_bucket", bucket)
    totals = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_bucket_offset"))
    within = Window.partitionBy("_bucket").orderBy(F.col(order_by).asc_nulls_first())
    return (keyed.withColumn("_rank", F.row_number().over(within))
            .join(F.broadcast(offsets), "_bucket")
            .select((F.col("_bucket_offset") + F.col("_rank")).cast("bigint").alias(id_col), *cols))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that break a primary key: NULL, or held by several rows.

    Returns ``key_value`` and ``row_count``.  The count is a map-side combined
    aggregate, so a hot key costs one partial row per task.
    """
    return (df.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("key_value").isNull() | (F.col("row_count") > 1)))


def enforce_primary_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` if ``key`` is non-NULL and unique on every row, else no rows.

    The test is an uncorrelated scalar subquery, evaluated once and broadcast
    as a constant, so the whole load is accepted or rejected lazily without
    collecting anything.
    """
    violations = key_violations(df, key).select(F.count(F.lit(1))).scalar()
    return df.where(violations == F.lit(0))


def partition_ids(df: DataFrame, id_col: str, key: str | None = None) -> DataFrame:
    """``df`` with ``id_col`` numbering its rows 1..n in an open order.

    For tables whose ids only need to be dense (fact rows), this is the
    cheapest distributed numbering.  The rows are written once to the shared
    folder, each with the number of the task that wrote it and its position
    there.  One aggregate counts the rows of each task, and a row's id is the
    count of all earlier tasks plus its position.  The counts, one row for each
    task, are broadcast, so the rows themselves are neither moved nor sorted.  Ids
    don't depend on how the stored copy is split when it is read.  With ``key`` the
    copy is clustered by this column, and so are the numbered rows.
    """
    from spokestar.session import by_key, materialize, new_workspace, write_clustered

    cols = list(df.columns)
    # monotonically_increasing_id is (task << 33) + position in the task
    if key is None:
        stored = materialize(df.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    else:
        stored = write_clustered(by_key(df, key).withColumn("_at", F.monotonically_increasing_id()),
                                 new_workspace(df.sparkSession, "numbered"), key)
    located = stored.select(
        *cols, F.shiftright("_at", 33).alias("_part"), F.col("_at").bitwiseAND((1 << 33) - 1).alias("_pos"))
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (located.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(id_col), *cols))
