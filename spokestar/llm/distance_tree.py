"""A tree over vectors that knows how far its branches lie from each other.

Every node has a few split points, and a vector goes to the nearest one: the
boundaries between branches are hyperplanes.  For each split point a node stores
the least and greatest distance to the vectors of every sibling branch.  What a
query seeks lies in an annulus around it, so its distance to one split point
tells, by the triangle inequality, which siblings can't hold anything sought.
"""

from __future__ import annotations

import numpy as np

#: Branches of a node, and levels of nodes.
BRANCHES, LEVELS = 12, 2


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each point to each of the others."""
    squares = (points ** 2).sum(axis=1)[:, None] + (others ** 2).sum(axis=1) - 2 * points @ others.T
    return np.sqrt(np.maximum(squares, 0))


def spread_points(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different points, each as far as possible from those before."""
    chosen = [0]
    away = distances(points, points[:1])[:, 0]
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(points, points[chosen[-1:]])[:, 0])
        away[chosen] = 0
    return points[chosen]


class DistanceTree:
    """Split points learned from a sample, and ranges learned from all vectors."""

    def __init__(self, sample: np.ndarray):
        #: Split points by the path to their node.
        self.points: dict[tuple[int, ...], np.ndarray] = {}
        #: Least and greatest distance from split point ``i`` to branch ``j``, by node.
        self.ranges: dict[tuple[int, ...], np.ndarray] = {}
        self._grow((), sample)
        self.leaves = [(*path, i) for path, points in self.points.items() for i in range(len(points)) if (*path, i) not in self.points]

    def _grow(self, path: tuple[int, ...], sample: np.ndarray) -> None:
        self.points[path] = points = spread_points(sample, BRANCHES)
        self.ranges[path] = np.tile([np.inf, -np.inf], (len(points), len(points), 1))
        nearest = distances(sample, points).argmin(axis=1)
        for branch in range(len(points)):
            if len(path) + 1 < LEVELS and (nearest == branch).sum() > BRANCHES:
                self._grow((*path, branch), sample[nearest == branch])

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[tuple[int, ...], int, int, float, float]]]:
        """The leaf of each vector, and the ranges of distances on the way: node, split point, branch, least, greatest."""
        leaf, seen = np.empty(len(vectors), np.int64), []
        numbers = {path: i for i, path in enumerate(self.leaves)}

        def descend(path: tuple[int, ...], rows: np.ndarray) -> None:
            away = distances(vectors[rows], self.points[path])
            nearest = away.argmin(axis=1)
            for branch in np.unique(nearest).tolist():
                inside = away[nearest == branch]
                seen.extend((path, point, branch, low, high) for point, (low, high) in
                            enumerate(zip(inside.min(axis=0).tolist(), inside.max(axis=0).tolist())))
                below = (*path, branch)
                if below in self.points:
                    descend(below, rows[nearest == branch])
                else:
                    leaf[rows[nearest == branch]] = numbers[below]

        if len(vectors):
            descend((), np.arange(len(vectors)))
        return leaf, seen

    def reachable(self, queries: np.ndarray, least: np.ndarray, greatest: np.ndarray, slack: float) -> np.ndarray:
        """Whether each leaf may hold vectors at a distance between ``least`` and ``greatest`` from each query."""
        possible = {}
        for path, points in self.points.items():
            away = distances(queries, points)[:, :, None]
            low, high = self.ranges[path][:, :, 0], self.ranges[path][:, :, 1]
            nearest, farthest = np.maximum(away - high, low - away), away + high
            inside = ((nearest <= greatest[:, None, None] + slack) & (farthest >= least[:, None, None] - slack)).all(axis=1)
            above = possible[path] if path else True
            possible.update({(*path, i): inside[:, i] & above for i in range(len(points))})
        return np.stack([possible[leaf] for leaf in self.leaves], axis=1)
