"""Mix documents of several sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the words its source has sent so
far, in shuffled order, divided by the source's target.  Sorting all sources
together by that time and stopping at the budget serves each source in
proportion to its target.  A document only counts by half towards its own
time and towards the budget, so one at a limit is taken if that comes nearer
to it: a long document neither blocks its source nor overshoots by its length.  A source whose target exceeds its size is sent
again, up to ``max_repeats`` times.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestar.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one slice of a source's shuffled order holds on average.
SLICE_ROWS = 500


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = 3, weight_cycle: int = 3) -> DataFrame:
    """Words each source should contribute: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, NULL
    last, weigh 1 to ``weight_cycle``, repeating.  They share the total size
    by weight; a target stops at ``max_repeats`` times its source's size and
    the excess goes to the others by weight.

    With sources ordered by cap over weight, those that stop at their cap
    come first, so one running sum finds the share per unit of weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_per_weight", "place")
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    shares = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", (F.col("place") - 1) % weight_cycle + 1)
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("share", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0)))
                    / F.sum("weight").over(onward))
    )
    fits = F.when(F.col("cap_per_weight") > F.col("share"), F.struct("cap_per_weight", "place", "share"))
    share = F.min(fits).over(everything)["share"]
    return (shares.withColumn("target", F.least(F.col("cap").cast("double"), share * F.col("weight")))
            .select("source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target")))


def mix_sources(docs: DataFrame, max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  Returns one row per input row: ``doc_id, size, source_size,
    target, copies, taken``, where ``taken`` is ``copies`` times ``size``.

    NULL sources form a source of their own.  NULL, empty and blank texts
    have size 0 and are never taken.  Repeated rows are scheduled one by one;
    equal finish times are ordered by ``doc_id``, so reruns agree.  An empty
    table gives an empty result.
    """
    sizes = materialize(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)).alias("draw"),
        F.monotonically_increasing_id().alias("row")), "mix-sizes")

    # A source's shuffled order is cut into slices, so that running sums over
    # a source that holds most rows still spread over many tasks.
    bits = max(0, math.ceil(math.log2(max(1, sizes.count() / SLICE_ROWS))))
    sliced = sizes.withColumn("slice", F.shiftright(F.shiftrightunsigned("draw", 1), 63 - bits))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
              .withColumn("sent_before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).alias("b"))
    targets = source_targets(slices.select("source", F.col("slice_size").alias("size")), max_repeats).alias("t")
    slices = slices.join(targets, F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        F.col("b.source").alias("of_source"), F.col("slice").alias("of_slice"), "sent_before", "source_size", "target")
    in_slice = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size", "row")
    queued = materialize(
        sliced.withColumn("sent", F.sum("size").over(in_slice))
        .join(slices, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
        .select("row", "doc_id", "size", "source_size", "target", (F.col("sent") + F.col("sent_before")).alias("sent")),
        "mix-queue")

    # One global order by finish time: range partitions, each with the words
    # of all partitions before it.
    finish = (2 * (F.col("sent") + F.col("turn") * F.col("source_size")) - F.col("size")) / (2 * F.col("target"))
    ordered = materialize(
        queued.where("size > 0 AND target > 0")
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .select("row", "doc_id", "size", "turn", finish.alias("finish"))
        .repartitionByRange("finish", "doc_id", "turn", "row")
        .withColumn("part", F.spark_partition_id()), "mix-order")
    parts = ordered.groupBy("part").agg(F.sum("size").alias("part_size")).select(
        F.col("part").alias("of_part"), F.coalesce(F.sum("part_size").over(
            Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    in_part = Window.partitionBy("part").orderBy("finish", "doc_id", "turn", "row")
    copies = (ordered.withColumn("running", F.sum("size").over(in_part))
              .join(parts, F.col("part") == F.col("of_part"))
              .where(2 * (F.col("running") + F.col("before")) - F.col("size") <= 2 * budget)
              .groupBy(F.col("row").alias("taken_row")).agg(F.count("*").alias("copies")))
    copies_or_none = F.coalesce("copies", F.lit(0))
    return (queued.join(copies, F.col("row") == F.col("taken_row"), "left")
            .select("doc_id", "size", "source_size", "target", copies_or_none.alias("copies"),
                    (copies_or_none * F.col("size")).alias("taken")))
