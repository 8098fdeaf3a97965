"""Identify languages by the probability of a text over all its segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; a forward pass adds up all of
them, so no single segmentation has to be right.  The probabilities are
learned by expectation maximisation: each way counts as much as it is likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.llm.pieces import SPACE, Vocabulary, by_length, code_points
from spokestar.llm.storage import store

#: Labelled documents of each language that a model learns from at most.
MAX_LEARNED = 400
#: Longer words are scored in parts of this many characters.
PART = 48
#: Probability of a character that no piece has, in any language.
UNKNOWN = 1e-5
#: Words whose scores a task remembers.
REMEMBERED = 200_000


def word_parts(word: str) -> list[str]:
    word = SPACE + word
    return [word[i:i + PART] for i in range(0, len(word), PART)]


def forward(found: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
    """Log probability of the first 0, 1, ... characters of each word, summed over all segmentations.

    ``chances`` has a row for each piece and a last one for none; its columns
    are languages, and so are those of the result.  Sums are kept as logarithms,
    as a few dozen rare characters are less likely than any number above 0.
    """
    rows, length = found[0].shape
    total = np.zeros((length + 1, rows, chances.shape[1]))
    for end in range(1, length + 1):
        for size in range(1, min(end, len(found)) + 1):
            piece = found[size - 1][:, end - size]
            if size == 1:
                total[end] = total[end - 1] + np.log(np.where((piece < len(chances) - 1)[:, None], chances[piece], UNKNOWN))
            else:
                hit = np.flatnonzero(piece < len(chances) - 1)
                total[end, hit] = np.logaddexp(total[end, hit], total[end - size, hit] + np.log(chances[piece[hit]]))
    return total


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities of each language: a row for each piece and a last one of zeros."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    chances: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        parts = [(i, part) for i, word in enumerate(words) for part in word_parts(word)]
        scores = np.zeros((len(words), len(self.languages)))
        texts = [part for _, part in parts]
        owner = np.array([i for i, _ in parts], np.int64)
        for group in by_length(texts):
            found = self.vocabulary.find(code_points([texts[i] for i in group]))
            np.add.at(scores, owner[group], forward(found, self.chances)[-1])
        return scores

    def expected_pieces(self, words: list[str], counts: np.ndarray, language: int) -> np.ndarray:
        """How often each piece occurs in words of a language, over all segmentations."""
        expected = np.zeros(len(self.chances))
        chances = self.chances[:, language:language + 1]
        parts = [(i, part) for i, word in enumerate(words) for part in word_parts(word)]
        texts = [part for _, part in parts]
        weight = counts[np.array([i for i, _ in parts], np.int64)]
        for group in by_length(texts):
            found = self.vocabulary.find(code_points([texts[i] for i in group]))
            before = forward(found, chances)[:, :, 0]
            # The same pass over reversed words gives the probability of what follows.
            after = forward([f[:, ::-1] for f in found], chances)[::-1, :, 0]
            for size, pieces in enumerate(found, 1):
                for start in range(pieces.shape[1]):
                    hit = np.flatnonzero(pieces[:, start] < len(chances) - 1)
                    piece = pieces[hit, start]
                    share = np.exp(before[start, hit] + np.log(chances[piece, 0]) + after[start + size, hit] - before[-1, hit])
                    expected += np.bincount(piece, share * weight[group[hit]], minlength=len(expected))
        return expected


def learn(labelled: DataFrame, vocabulary: Vocabulary, max_learned: int = MAX_LEARNED, passes: int = 2) -> LanguageModel:
    """Learn piece probabilities from ``doc_id, text, lang``.

    At most about ``max_learned`` documents of each language are used, drawn
    by a hash of their id.  Their words are counted and spread over tasks; a
    task returns one number for each piece that it meets.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy(F.col("lang").alias("of_lang")).agg(F.count("*").alias("size"))
    chance = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)) / float(1 << 20)
    # The drawn ids are few, so finding their texts moves no others.
    drawn = store(labelled.select("doc_id", "lang").join(sizes, F.col("lang") == F.col("of_lang"))
                  .where(chance * F.col("size") < max_learned).select("doc_id").distinct(), "learned-documents")
    words = store(
        labelled.join(drawn, "doc_id", "left_semi").select("lang", F.explode(F.split("text", r"\s+")).alias("word")).where("word <> ''")
        .groupBy("lang", "word").agg(F.count("*").alias("count")), "language-words")
    languages = tuple(row[0] for row in words.select("lang").distinct().orderBy("lang").collect())
    pieces = len(vocabulary.pieces)
    model = LanguageModel(vocabulary, languages, np.append(np.full((pieces, len(languages)), 1 / pieces), np.zeros((1, len(languages))), axis=0))

    def count_pieces(model: LanguageModel):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(languages), pieces + 1))
            for batch in batches:
                for lang, rows in batch.groupby("lang"):
                    language = languages.index(lang)
                    total[language] += model.expected_pieces(rows["word"].tolist(), rows["count"].to_numpy(float), language)
            language, piece = np.nonzero(total[:, :pieces])
            yield pd.DataFrame({"language": language, "piece": piece, "expected": total[language, piece]})
        return run

    for _ in range(passes if languages else 0):
        rows = (words.mapInPandas(count_pieces(model), "language int, piece int, expected double")
                .groupBy("language", "piece").agg(F.sum("expected").alias("expected")).toPandas())
        counts = np.full((pieces, len(languages)), 0.01)
        counts[rows["piece"], rows["language"]] += rows["expected"]
        model = LanguageModel(vocabulary, languages, np.append(counts / counts.sum(axis=0), np.zeros((1, len(languages))), axis=0))
    return model


def identify_languages(docs: DataFrame, labelled: DataFrame, vocabulary_path: str) -> DataFrame:
    """The likeliest language of each text: ``doc_id, lang_pred, score``.

    ``docs`` has ``doc_id`` and ``text``; ``labelled`` has ``doc_id``,
    ``text`` and ``lang``.  Only the text enters a prediction.  ``score`` is
    the probability of the language among those learned.

    NULL texts and texts without a letter are ``und`` with score 0, and so is
    every text if no language was learned.  Repeated rows get one result each.
    """
    model = learn(labelled, Vocabulary.load(vocabulary_path))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: dict[str, int] = {}
        scores = np.empty((0, len(model.languages)))
        for batch in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            texts = [(text or "").split() for text in batch["text"].to_pylist()]
            if len(number) > REMEMBERED:
                number, scores = {}, scores[:0]
            new = list(set().union(*texts).difference(number))
            if new:
                number.update(zip(new, range(len(number), len(number) + len(new))))
                scores = np.concatenate([scores, model.word_scores(new)])
            names, sure = [], []
            for words in texts:
                total = scores[[number[word] for word in words]].sum(axis=0) if words else None
                if total is None or not any(map(str.isalpha, "".join(words))):
                    names.append("und")
                    sure.append(0.0)
                else:
                    best = int(total.argmax())
                    names.append(model.languages[best])
                    sure.append(float(1 / np.exp(np.maximum(total - total[best], -700)).sum()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(sure, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    if not model.languages:
        return texts.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
