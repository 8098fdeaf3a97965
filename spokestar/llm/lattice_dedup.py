"""Find near-duplicate vectors by hashing them to cells of the E8 lattice.

Each table projects vectors to eight random directions and takes the nearest
point of the E8 lattice as the cell.  A vector is compared with those in its
own cell and in the neighbouring cells that it lies closest to.  Every pair
is checked by its cosine, so none below the threshold is linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.llm.components import connected_components
from spokestar.llm.groups import whole_groups
from spokestar.llm.vectors import is_finite_vector
from spokestar.session import materialize

#: Vectors of one cell that are compared at once; fuller cells are split.
BLOCK_ROWS = 2000


def e8_roots() -> np.ndarray:
    """Steps from a lattice point to its 240 nearest neighbours."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            step = np.zeros(8)
            step[[i, j]] = a, b
            steps.append(step)
    halves = np.array(list(product((0.5, -0.5), repeat=8)))
    return np.vstack([steps, halves[(halves < 0).sum(axis=1) % 2 == 0]])


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row.

    E8 holds the whole points with an even sum and the same points shifted by
    one half in each direction.
    """
    def nearest_even(x: np.ndarray) -> np.ndarray:
        whole = np.rint(x)
        off = x - whole
        rows, worst = np.arange(len(x)), np.abs(off).argmax(axis=1)
        odd = whole.sum(axis=1) % 2 != 0
        whole[rows[odd], worst[odd]] += np.where(off[rows[odd], worst[odd]] >= 0, 1, -1)
        return whole

    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(units: np.ndarray, tables: int, probes: int, width: float, seed: int) -> np.ndarray:
    """Cell numbers of unit vectors: for each row and table its own cell, then those to probe."""
    roots, random = e8_roots(), np.random.default_rng([seed, units.shape[1]])
    # Cells are numbered by a random odd combination of doubled coordinates.
    mix = random.integers(1 << 62, size=(tables, 8)) | 1
    cells = np.empty((len(units), tables, probes + 1), np.int64)
    for t in range(tables):
        points = units @ random.standard_normal((units.shape[1], 8)) / width
        home = nearest_e8(points)
        order = np.argsort(-(points - home) @ roots.T, axis=1, kind="stable")[:, :probes]
        near = home[:, None] + np.concatenate([np.zeros((len(units), 1, 8)), roots[order]], axis=1)
        cells[:, t] = ((near * 2).astype(np.int64) * mix[t]).sum(axis=2)
    return cells


def near_pairs(vectors: DataFrame, threshold: float, tables: int, probes: int, width: float, seed: int) -> DataFrame:
    """Pairs ``a < b`` of ids whose vectors have a cosine of at least ``threshold``.

    ``vectors`` has ``id`` and ``vector``, finite and not zero, no vector twice.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].map(len)):
                values = np.stack(rows["vector"]).astype(float)
                values /= np.abs(values).max(axis=1, keepdims=True)
                values /= np.linalg.norm(values, axis=1, keepdims=True)
                cells = lattice_cells(values, tables, probes, width, seed)
                each = tables * (probes + 1)
                yield pd.DataFrame({
                    "cell": cells.ravel(), "home": np.tile(np.arange(probes + 1) == 0, tables * len(rows)),
                    "id": np.repeat(rows["id"].to_numpy(), each),
                    "unit": np.repeat(np.array([v.tobytes() for v in values], object), each)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "block"):
            home = group["home"].to_numpy()
            if len(group) < 2 or not home.any():
                continue
            ids = group["id"].to_numpy()
            lengths = group["unit"].map(len).to_numpy()
            for length in np.unique(lengths):
                inside, probing = home & (lengths == length), lengths == length
                x, y = (np.frombuffer(b"".join(group["unit"][side]), float).reshape(-1, length // 8) for side in (inside, probing))
                i, j = np.nonzero(x @ y.T >= threshold)
                a, b = ids[inside][i], ids[probing][j]
                pairs = pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})[a != b].drop_duplicates()
                if len(pairs):
                    yield pairs

    cells = materialize(vectors.mapInPandas(hashed, "cell long, home boolean, id long, unit binary"), "lattice-cells")
    # Only cells with a resident and another visitor matter; full ones are
    # split so that each block of residents meets each block of visitors.
    counts = (cells.groupBy(F.col("cell").alias("of_cell"))
              .agg(F.count("*").alias("visitors"), F.count_if("home").alias("residents"))
              .where("residents > 0 AND visitors > 1")
              .select("of_cell", F.ceil(F.col("visitors") / BLOCK_ROWS).cast("int").alias("parts")))
    every, own = F.sequence(F.lit(0), F.col("parts") - 1), F.array(F.pmod(F.hash("id"), F.col("parts")))
    placed = cells.join(counts, F.col("cell") == F.col("of_cell"))
    residents = (placed.where("home").withColumn("part", F.explode(every))
                 .select(F.xxhash64("cell", own[0], "part").alias("block"), "home", "id", "unit"))
    visitors = (placed.withColumn("part", F.explode(every))
                .select(F.xxhash64("cell", "part", own[0]).alias("block"), F.lit(False).alias("home"), "id", "unit"))
    return (residents.union(visitors).repartition("block").sortWithinPartitions("block")
            .mapInPandas(compare, "a long, b long").distinct())


def link_near_vectors(embeddings: DataFrame, threshold: float = 0.95, tables: int = 5, probes: int = 5,
                      width: float = 1.4, seed: int = 11) -> DataFrame:
    """Near duplicates of every vector: ``vec_id, n_links, component_id, kept``.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored.
    ``n_links`` counts other vectors with a cosine of at least ``threshold``,
    ``component_id`` is the smallest ``vec_id`` reachable by links, and
    ``kept`` marks one vector of each component.

    Equal vectors are compared as one and counted as many, so thousands of
    copies cost no pairs.  Vectors that are NULL, empty or zero, or hold NULL
    or non-finite components, link with nothing; so do vectors of different
    length.  A repeated row counts as one vector and is returned each time.
    More ``tables`` or ``probes`` find more pairs.
    """
    usable = is_finite_vector(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(usable, F.col("embedding")).alias("vector"))
    classes = materialize(rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")), "vector-classes")
    pairs = materialize(near_pairs(classes.select("id", "vector"), threshold, tables, probes, width, seed), "vector-pairs")

    sizes = classes.select(F.col("id").alias("near"), "copies")
    both = pairs.select("a", F.col("b").alias("near")).union(pairs.select(F.col("b").alias("a"), F.col("a").alias("near")))
    links = both.join(sizes, "near").groupBy(F.col("a").alias("linked")).agg(F.sum("copies").alias("links"))
    components = connected_components(pairs)
    found = (classes.join(links, F.col("id") == F.col("linked"), "left")
             .join(components, F.col("id") == F.col("node"), "left")
             .select(F.col("vector").alias("of_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (rows.join(found, F.col("vector") == F.col("of_vector"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))
