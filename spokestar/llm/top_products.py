"""Exact search for the largest inner products, by norm-bucketed retrieval.

Candidates are visited in buckets of similar length, longest first.  What a
query has found so far sets the cosine that a bucket's vectors must reach.
Where that cosine is high, a few coordinates of the query rule most vectors
out; where it is low, only those that are too short are skipped.  The rest
are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestar.llm.groups import whole_groups
from spokestar.llm.vectors import is_finite_vector
from spokestar.session import materialize

#: Queries and candidates that meet in one group, and vectors in a bucket.
QUERY_ROWS, CANDIDATE_ROWS, BUCKET_ROWS = 1024, 16384, 1024
#: From this cosine on, coordinates are compared first.
COORDINATE_COSINE = 0.3
FOCUS = 4
#: Allowance for rounding in bounds, relative to unit length.
SLACK = 1e-9


def bucket_survivors(query: np.ndarray, units: np.ndarray, lengths: np.ndarray, least: float) -> np.ndarray | slice:
    """Rows of a bucket that may have an inner product of ``least`` or more with ``query``.

    ``units`` are the bucket's vectors at unit length, ``lengths`` their
    lengths, in descending order.
    """
    norm = np.linalg.norm(query)
    if least <= 0 or norm == 0:
        return slice(None)
    cosine = least / norm / lengths[0] - SLACK if lengths[0] else 2.0
    if cosine > 1:
        return slice(0)
    if cosine < COORDINATE_COSINE:
        return slice(np.searchsorted(-lengths, -(least / norm) * (1 - SLACK), side="right"))
    # A unit vector within that angle of the query can't stray far from it in any coordinate.
    unit = query / norm
    near = np.ones(len(units), bool)
    for k in np.argsort(-np.abs(unit))[:FOCUS]:
        stray = np.sqrt(max(0.0, (1 - unit[k] ** 2) * (1 - cosine ** 2))) + SLACK
        near &= np.abs(units[:, k] - unit[k] * cosine) <= stray if abs(unit[k]) < cosine else units[:, k] * np.sign(unit[k]) >= abs(unit[k]) * cosine - stray
    return np.flatnonzero(near)


def best_products(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query, ties to smaller ids."""
    candidates = candidates.sort_values(["norm", "id"], ascending=[False, True])
    ids, whole = candidates["id"].to_numpy(), np.stack(candidates["vector"])
    lengths = candidates["norm"].to_numpy()
    units = whole / np.maximum(lengths, 1e-300)[:, None]
    sought = np.stack(queries["vector"])
    # Products of doubles are exact while every partial sum stays below 2 ** 53.
    exact = float(np.abs(whole).max()) * float(np.abs(sought).max()) * whole.shape[1] < 2 ** 53
    whole, sought = (x.astype(float) if exact else x for x in (whole, sought))
    found = []
    for query_id, query in zip(queries["id"], sought):
        best_ids, best = np.empty(0, np.int64), np.empty(0, whole.dtype)
        for begin in range(0, len(ids), BUCKET_ROWS):
            bucket = slice(begin, begin + BUCKET_ROWS)
            least = float(best[-1]) if len(best) == k else -np.inf
            rows = bucket_survivors(query.astype(float), units[bucket], lengths[bucket], least)
            near = ids[bucket][rows]
            scores = whole[bucket][rows] @ query
            keep = (scores >= least) & (near != query_id)
            best_ids, best = np.append(best_ids, near[keep]), np.append(best, scores[keep])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best.astype(np.int64)}))
    return pd.concat(found, ignore_index=True)


def top_products(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` largest inner products of each query: ``query_id, rank, vec_id, score``.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``is_query`` is a
    condition on them.  Components are scaled and rounded down to whole
    numbers, and scores are exact as long as they fit a long.  A query is
    compared with every row but its own; ties go to the smaller ``vec_id``.

    Vectors that are NULL or empty, or hold NULL or non-finite components,
    take no part.  Only vectors of equal length are compared.  Repeated rows
    count once.  Without candidates or queries the result is empty.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    vectors = materialize(
        embeddings.where(is_finite_vector(F.col("embedding")))
        .select(F.col("vec_id").alias("id"), whole.alias("vector"), is_query.alias("is_query"))
        .distinct().withColumn("norm", F.sqrt(F.aggregate(
            "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))), "whole-vectors")
    queries = vectors.where("is_query")
    parts = [max(1, -(-n // rows)) for n, rows in ((queries.count(), QUERY_ROWS), (vectors.count(), CANDIDATE_ROWS))]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in parts]
    own = [F.pmod(F.xxhash64("id"), F.lit(n)) for n in parts]
    # Each block of queries meets each block of candidates once.
    block = lambda query_part, part: F.xxhash64(F.size("vector"), query_part, part).alias("block")
    asked = queries.withColumn("part", every[1]).select(block(own[0].cast("int"), F.col("part")), F.lit(True).alias("asks"), "id", "vector", "norm")
    offered = vectors.withColumn("part", every[0]).select(block(F.col("part"), own[1].cast("int")), F.lit(False).alias("asks"), "id", "vector", "norm")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "block"):
            if group["asks"].any() and not group["asks"].all():
                yield best_products(group[group["asks"]], group[~group["asks"]], k)

    found = (asked.union(offered).repartition("block").sortWithinPartitions("block")
             .mapInPandas(search, "query_id long, vec_id long, score long"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
