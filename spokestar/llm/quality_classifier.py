"""Score documents for quality with a regularised quadratic discriminant.

Each class of labelled documents is a normal distribution over transformed
text statistics.  Its covariance is shrunk towards a diagonal, so classes
with few or nearly constant statistics stay well conditioned.  A score is the
difference of the two log densities, from Mahalanobis distances computed with
Cholesky factors that are made once per model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.session import materialize

#: Statistics of a text.  All but the last two are shares, as square roots,
#: which spreads the many values near zero.
STATISTICS = ("upper", "digits", "spaces", "exclaims", "stops", "pipes", "symbols", "controls",
              "repeats", "variety", "log_words", "word_length")
BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "spaces": b" \n", "exclaims": b"!?",
    "stops": b".,;:", "pipes": b"|", "symbols": b"#$%&*+/<=>@[]^_{}~\\", "controls": bytes([*range(9), *range(14, 32), 127]),
}
#: What every text counts besides its own: bytes of no group, and distinct words
#: of usual length.  Otherwise a single capital or word makes a short text look odd.
PRIOR_BYTES, PRIOR_WORDS, PRIOR_LENGTH = 40, 20, 7
GROUP_OF_BYTE = np.array([[byte in group for group in BYTE_GROUPS.values()] for byte in range(256)], dtype=float)


def text_statistics(text: str | None) -> list[float]:
    """The values of :data:`STATISTICS` for a whole text; NULL counts as empty."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    shares = np.bincount(data, minlength=256) @ GROUP_OF_BYTE / (len(data) + PRIOR_BYTES)
    words = (text or "").split()
    count = len(words) + PRIOR_WORDS
    repeats = sum(map(eq, words, words[1:])) / count
    # Distinct words grow roughly as a power of all words.
    variety = (len(set(words)) + PRIOR_WORDS) / count ** 0.8
    word_length = (len(data) + PRIOR_WORDS * PRIOR_LENGTH) / count
    return [*np.sqrt(shares), repeats ** 0.5, variety ** 0.5, np.log(count), np.log(word_length)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of its text, one row per input row."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [text_statistics(text) for text in batch["text"]]
            found = pd.DataFrame(values, columns=list(STATISTICS), dtype=float)
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        compute, f"doc_id {kind}, " + ", ".join(f"{name} double" for name in STATISTICS))


@dataclass(frozen=True)
class NormalClass:
    """A class of documents: its log prior, mean and whitening matrix."""

    log_weight: float
    mean: np.ndarray
    whiten: np.ndarray

    @classmethod
    def fit(cls, count: float, total: np.ndarray, products: np.ndarray, share: float,
            shrinkage: float, floor: np.ndarray) -> NormalClass:
        mean = total / count
        covariance = products / count - np.outer(mean, mean)
        diagonal = np.diag(np.maximum(np.diag(covariance), 0) + floor)
        lower = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + np.diag(floor))
        return cls(float(np.log(share) - np.log(np.diag(lower)).sum()), mean, np.linalg.inv(lower))

    def log_density(self, values: np.ndarray) -> np.ndarray:
        return self.log_weight - 0.5 * (((values - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Two classes of documents, or a constant score where labels show one class at most."""

    good: NormalClass | None
    bad: NormalClass | None
    constant: float = 0.5

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability that a document is good, between 0 and 1."""
        if self.good is None or self.bad is None:
            return np.full(len(values), self.constant)
        difference = self.good.log_density(values) - self.bad.log_density(values)
        return 1 / (1 + np.exp(-np.clip(difference, -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit a model to rows with the statistics and ``quality`` (1 good, 0 bad).

    Counts, sums and products of all labelled rows are added up by Spark; only
    these few numbers per class reach the driver.
    """
    pairs = list(combinations_with_replacement(STATISTICS, 2))
    sums = (labelled.where("quality IN (0, 1)").groupBy("quality")
            .agg(F.count("*").alias("count"), F.array(*(F.sum(s) for s in STATISTICS)).alias("total"),
                 F.array(*(F.sum(F.col(a) * F.col(b)) for a, b in pairs)).alias("products")).collect())
    by_class = {}
    for row in sums:
        products = np.zeros((len(STATISTICS),) * 2)
        for (a, b), value in zip(pairs, row["products"]):
            i, j = STATISTICS.index(a), STATISTICS.index(b)
            products[i, j] = products[j, i] = value
        by_class[row["quality"]] = (row["count"], np.array(row["total"]), products)
    if len(by_class) < 2:
        return QualityModel(None, None, float(next(iter(by_class), 0.5)))
    count = sum(c for c, _, _ in by_class.values())
    mean = sum(t for _, t, _ in by_class.values()) / count
    spread = np.diag(sum(p for _, _, p in by_class.values())) / count - mean ** 2
    floor = 0.05 * np.maximum(spread, 0) + 1e-6
    good, bad = (NormalClass.fit(*by_class[k], by_class[k][0] / count, shrinkage, floor) for k in (1, 0))
    return QualityModel(good, bad)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality of every document: ``doc_id, score, predicted``.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` for some of them.  Only statistics of the text enter a score.
    ``predicted`` is 1 from ``threshold`` on.

    NULL and empty texts are scored as texts without words.  Labels other than
    0 and 1 are ignored; if only one class is left, it is everybody's score,
    and 0.5 if none is.  Repeated rows get one result each; an empty table
    gives an empty result.
    """
    statistics = materialize(with_statistics(docs), "quality-statistics")
    labelled = labels.select(F.col("doc_id").alias("labelled_id"), "quality")
    model = fit(statistics.join(labelled, F.col("doc_id") == F.col("labelled_id")))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(batch[list(STATISTICS)].to_numpy(float))})

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return (statistics.mapInPandas(score, f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
