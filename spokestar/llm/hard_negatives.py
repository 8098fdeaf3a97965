"""Mine hard negatives exactly, with a tree of distance ranges.

Scores are inner products.  All vectors get one more component that makes them
equally long, so that a higher score means a smaller distance, and a window of
scores is an annulus around the anchor.  The tree tells which leaves can reach
into it; there all vectors are multiplied out.

A search has two passes.  In the first, each anchor visits one leaf; the scores
found there narrow its window for the second, which visits the leaves that are
still possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestar.llm.distance_tree import DistanceTree
from spokestar.llm.groups import whole_groups
from spokestar.llm.storage import store
from spokestar.llm.vectors import is_finite_vector

#: Vectors that split points are chosen from.
SAMPLE_ROWS = 4096
#: Vectors of a leaf, and anchors, that meet in one group.
BLOCK_ROWS, ANCHOR_ROWS = 8192, 512
FOUND = "anchor_id long, goal long, vec_id long, score long"


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, which brings each to length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))])


class VectorIndex:
    """All vectors by leaf and block, and the tree that leads to them."""

    def __init__(self, vectors: DataFrame):
        """``vectors`` is a stored table: ``id, label, vector, is_anchor``."""
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
        count, largest, self.width = vectors.select(F.count("*"), F.max(F.sqrt(squares)), F.max(F.size("vector"))).first()
        self.empty = not count
        if self.empty:
            return
        self.longest = longest = largest * (1 + 1e-9)
        sample = vectors.orderBy(F.xxhash64("id", "vector")).limit(SAMPLE_ROWS).select("vector").toPandas()
        self.tree = tree = DistanceTree(lengthened(np.stack(sample["vector"]).astype(float), longest))
        paths = list(tree.points)

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    leaf, _ = tree.place(lengthened(np.stack(batch["vector"]).astype(float), longest))
                    yield batch.assign(leaf=leaf)

        def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    _, seen = tree.place(lengthened(np.stack(batch["vector"]).astype(float), longest))
                    yield pd.DataFrame([(paths.index(path), *rest) for path, *rest in seen], columns=["node", "point", "branch", "low", "high"])

        # One row for each pair of branches of a node, however many vectors there are.
        ranges = (vectors.select("vector").mapInPandas(measure, "node int, point int, branch int, low double, high double")
                  .groupBy("node", "point", "branch").agg(F.min("low"), F.max("high")).collect())
        for node, point, branch, low, high in ranges:
            tree.ranges[paths[node]][point, branch] = low, high
        placed = vectors.mapInPandas(place, "id long, label int, vector array<long>, is_anchor boolean, leaf int")
        self.blocks = max(1, -(-count // BLOCK_ROWS))
        # Equal vectors share a leaf; large leaves are split by id.
        sizes = placed.groupBy("leaf").count().collect()
        self.parts = {row["leaf"]: -(-row["count"] // BLOCK_ROWS) for row in sizes}
        parts = F.create_map(*[F.lit(x) for item in self.parts.items() for x in item])
        self.rows = store(placed.withColumn("block", F.pmod(F.xxhash64("id"), parts[F.col("leaf")]).cast("int")), "leaves")

    def search(self, windows: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The ``k`` best vectors in each window of scores: ``anchor_id, goal, vec_id, score, rank``.

        ``windows`` has ``anchor_id, goal, low, high``; an anchor may have
        several, told apart by ``goal``.
        """
        anchors = store(windows.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("goal", "low", "high"))).alias("windows"))
                        .join(self.rows.where("is_anchor").select(F.col("id").alias("anchor_id"), "label", "vector"), "anchor_id"), "windows")
        # With k results at hand, only scores as good as these matter.
        bounds = (self._visit(anchors, same_label, k, everywhere=False).groupBy("anchor_id", "goal").agg(F.count("*").alias("n"), F.min("score").alias("least"))
                  .where(F.col("n") >= k).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("goal", "least"))).alias("bounds")))
        narrowed = store(anchors.join(bounds, "anchor_id", "left").withColumn("windows", F.expr(
            "transform(windows, w -> struct(w.goal AS goal, greatest(w.low, bounds[w.goal]) AS low, w.high AS high))")).drop("bounds"), "windows")
        order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
        return (self._visit(narrowed, same_label, k, everywhere=True)
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

    def _visit(self, anchors: DataFrame, same_label: bool, k: int, everywhere: bool) -> DataFrame:
        """Search all leaves that an anchor's windows reach, or only the most promising one."""
        tree, longest, parts = self.tree, self.longest, self.parts
        sizes = np.array([parts.get(leaf, 0) for leaf in range(len(tree.leaves))])

        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch):
                    continue
                raw = np.stack(batch["vector"]).astype(float)
                squares, queries = (raw ** 2).sum(axis=1), np.column_stack([raw, np.zeros(len(raw))])
                away = lambda score: np.sqrt(np.maximum(squares + longest ** 2 - 2 * score, 0))
                low = np.array([min(w["low"] for w in x) for x in batch["windows"]], float)
                high = np.array([max(w["high"] for w in x) for x in batch["windows"]], float)
                # Rounding errors of distances grow with the square root near zero.
                slack = longest * 1e-6
                possible = tree.reachable(queries, away(high), away(low), slack) & (sizes > 0)
                # The anchor's own leaf, or the first possible one, is visited first.
                home, _ = tree.place(lengthened(raw, longest))
                begin = np.where(possible[np.arange(len(raw)), home], home, possible.argmax(axis=1))
                chosen = np.zeros_like(possible)
                chosen[np.arange(len(raw)), begin] = possible[np.arange(len(raw)), begin]
                row, leaf = np.nonzero(possible if everywhere else chosen)
                copies = sizes[leaf]
                block = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                yield batch.iloc[np.repeat(row, copies)].assign(leaf=np.repeat(leaf, copies), block=block)[
                    ["leaf", "block", "anchor_id", "label", "vector", "windows"]]

        kind = "array<struct<goal:long,low:long,high:long>>"
        asked = (anchors.select("anchor_id", "label", "vector", "windows")
                 .mapInPandas(choose, f"leaf int, block int, anchor_id long, label int, vector array<long>, windows {kind}"))
        offered = self.rows.select("leaf", "block", F.col("id").alias("anchor_id"), "label", "vector", F.lit(None).cast(kind).alias("windows"))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # Vectors of a block come before the anchors that visit it.
            block, rows = None, None
            for batch in batches:
                for key, group in batch.groupby(["leaf", "block"], sort=False):
                    offers = group[group["windows"].isna()]
                    if key != block:
                        block, rows = key, []
                    if len(offers):
                        rows.append(offers)
                    asks = group[group["windows"].notna()]
                    if len(asks) and rows:
                        rows = [pd.concat(rows)] if len(rows) > 1 else rows
                        for at in range(0, len(asks), ANCHOR_ROWS):
                            yield window_products(asks.iloc[at:at + ANCHOR_ROWS], rows[0], same_label, k)

        met = offered.union(asked).withColumn("asks", F.col("windows").isNotNull())
        return (met.repartition("leaf", "block").sortWithinPartitions("leaf", "block", "asks").drop("asks").mapInPandas(search, FOUND))


def window_products(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
    """The ``k`` best of ``rows`` in each window of each anchor."""
    ids, labels, vectors = rows["anchor_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"])
    sought = np.stack(anchors["vector"])
    # Products of doubles are exact while every partial sum stays below 2 ** 53.
    if float(np.abs(vectors).max()) * float(np.abs(sought).max()) * vectors.shape[1] < 2 ** 53:
        vectors, sought = vectors.astype(float), sought.astype(float)
    products = (sought @ vectors.T).astype(np.int64)
    found = []
    for anchor, label, windows, scores in zip(anchors["anchor_id"], anchors["label"], anchors["windows"], products):
        allowed = np.flatnonzero(((labels == label) == same_label) & (ids != anchor))
        order = allowed[np.lexsort((ids[allowed], -scores[allowed]))]
        falling = -scores[order]
        for window in windows:
            begin = np.searchsorted(falling, -window["high"], side="left")
            end = min(begin + k, np.searchsorted(falling, -window["low"], side="right"))
            if end > begin:
                found.append(pd.DataFrame({"anchor_id": anchor, "goal": window["goal"], "vec_id": ids[order[begin:end]], "score": scores[order[begin:end]]}))
    return pd.concat(found) if found else pd.DataFrame({name: np.empty(0, np.int64) for name in ("anchor_id", "goal", "vec_id", "score")})


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, label: Column | None = None, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """Vectors of other labels that are nearly as close to an anchor as its positives.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is
    a condition on them, and ``label`` may give another label.  Components are
    scaled and rounded down to whole numbers; scores are inner products with
    the anchor, exact as long as they fit a long.  The positives of an anchor are
    the ``positives`` best other vectors of its label.  For each, the
    ``negatives`` best vectors of other labels are returned whose score has from
    ``least`` to ``most`` percent of the positive's.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Ties go to smaller ids.  Rows with a NULL label, and
    vectors that are NULL or empty, hold NULL or non-finite components, or
    differ in length from the longest, take no part.  ``vec_id`` must be
    unique; repeated rows count once.  Without anchors the result is empty.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    label = F.col("label") if label is None else label
    vectors = store(
        embeddings.where(is_finite_vector(F.col("embedding")))
        .select(F.col("vec_id").cast("long").alias("id"), label.cast("int").alias("label"), whole.alias("vector"),
                F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
        .where("id IS NOT NULL AND label IS NOT NULL").distinct(), "labelled-vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    vectors = vectors.where(F.size("vector") == F.lit(width))
    index = VectorIndex(vectors)
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if index.empty:
        return embeddings.sparkSession.createDataFrame([], columns)
    limit = 1 << 62
    near = store(index.search(index.rows.where("is_anchor").selectExpr("id AS anchor_id", "0L AS goal", f"-{limit}L AS low", f"{limit}L AS high"),
                              same_label=True, k=positives), "positives")
    # A window holds the whole scores s with least * p <= 100 * s <= most * p.
    windows = near.selectExpr("anchor_id", "vec_id AS goal", f"-((-{least} * score) DIV 100 - CASE WHEN (-{least} * score) % 100 < 0 THEN 1 ELSE 0 END) AS low",
                              f"({most} * score) DIV 100 - CASE WHEN ({most} * score) % 100 < 0 THEN 1 ELSE 0 END AS high").where("low <= high")
    far = index.search(windows, same_label=False, k=negatives)
    return (far.join(near.select("anchor_id", F.col("vec_id").alias("goal"), F.col("score").alias("positive_score")), ["anchor_id", "goal"])
            .select("anchor_id", F.col("goal").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
