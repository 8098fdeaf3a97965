"""Hard negatives equal those of a plain comparison of all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokestar.llm import hard_negatives
from spokestar.llm.distance_tree import DistanceTree, distances
from spokestar.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, leaf string, score int, windows int"


def plain_negatives(rows, is_anchor, positives=5, negatives=10, least=30, most=90):
    usable = {i: (np.floor(256 * np.array(v)).astype(int), label) for i, v, label, *_ in rows
              if label is not None and v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor in filter(is_anchor, usable):
        vector, own = usable[anchor]
        scores = sorted((-int(vector @ v), i, label) for i, (v, label) in usable.items() if i != anchor)
        for positive, positive_id, _ in [x for x in scores if x[2] == own][:positives]:
            near = [x for x in scores if x[2] != own and least * -positive <= 100 * -x[0] <= most * -positive][:negatives]
            found |= {(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(near, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up clusters, many copies, opposite and zero vectors, and vectors that can't be compared."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(9, 8))
    made = [(centres[i % 9] * (0.5 + i % 3) + random.normal(size=8) * 0.4).tolist() for i in range(900)]
    made += [made[3]] * 300 + [[-x for x in made[3]], [0.0] * 8, None, [], [1.0, 2.0], [None] * 8, [math.nan] * 8, [math.inf] * 8]
    return [(i, v, None if i % 50 == 7 else i % 4, "x", 1, 2) for i, v in enumerate(made)]


def test_equal_to_plain_comparison(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    vectors = spark.createDataFrame(rows + rows[:40], SCHEMA).repartition(5)
    found = [tuple(row) for row in mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()]
    assert set(found) == plain_negatives(rows, lambda i: i % 20 == 0) and len(found) == len(set(found)) > 500


def test_few_rows(spark, rows):
    vectors = spark.createDataFrame(rows[:3], SCHEMA)
    assert {tuple(row) for row in mine_hard_negatives(vectors, F.lit(True), positives=1).collect()} == plain_negatives(rows[:3], lambda i: True, 1)
    assert mine_hard_negatives(vectors.where("false"), F.lit(True)).count() == 0
    assert mine_hard_negatives(vectors, F.lit(False)).count() == 0


def test_tree_never_rules_out_what_is_sought():
    random = np.random.default_rng(2)
    vectors = random.normal(size=(3000, 6)) * random.choice([0.1, 1, 5], (3000, 1))
    tree = DistanceTree(vectors[:500])
    leaf, seen = tree.place(vectors)
    for path, point, branch, low, high in seen:
        tree.ranges[path][point, branch] = low, high
    away = distances(vectors[:50], vectors)
    least, greatest = np.quantile(away, 0.01, axis=1), np.quantile(away, 0.03, axis=1)
    possible = tree.reachable(vectors[:50], least, greatest, 1e-6)
    inside = (away >= least[:, None]) & (away <= greatest[:, None])
    assert all(possible[i, leaf[inside[i]]].all() for i in range(50))
    assert possible.mean() < 0.8
