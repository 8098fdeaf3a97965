"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has columns ``a`` and ``b``.  Nodes in turn hand their larger and
    their smaller neighbours over to the smallest one they know, until every
    component is a star around its smallest node.  The number of passes grows
    with the logarithm of the graph; each is written to the shared folder.
    Links of a node with itself and with NULL are ignored.
    """
    stars = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .distinct(), "links")
    state = _fingerprint(stars)
    while True:
        # Larger neighbours move to the smallest neighbour of their node.
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
            stars.select(F.col("low").alias("node"), F.col("high").alias("near")))
        least = both.groupBy(F.col("node").alias("of")).agg(F.least(F.min("near"), F.first("node")).alias("least"))
        stars = materialize(both.where("near > node").join(least, F.col("node") == F.col("of"))
                            .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct(), "links")
        # Smaller neighbours, and the node itself, move to the smallest one.
        least = stars.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("least"))
        moved = stars.join(least, F.col("high") == F.col("of"))
        stars = materialize(
            moved.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high <> low")
            .union(least.select("of", "least")).distinct(), "links")
        before, state = state, _fingerprint(stars)
        if state == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()
