"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns that clash with names used inside the operators.
CLASHING = ", size long, score double, component string, part int, row int, key string, text_id int"
CLASHING_VALUES = (7, 0.5, "x", 1, 2, "k", 3)
DOCUMENTS = "doc_id long, text string, lang string, source string" + CLASHING


def words(seed: int, count: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choice("abcdefghij") for _ in range(chosen.randint(1, 8))) for _ in range(count)]


def sentence(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def odd_texts() -> list[str | None]:
    """NULL, empty and blank texts, copies, near copies, shared passages, and very long texts."""
    base, passage = words(1, 60), sentence(2, 30)
    near = [base[:i] + ["changed"] + base[i + 1:] for i in (0, 5, 59)]
    chain = [base[i:] + words(3, i) for i in (3, 6, 9, 12)]
    return [None, "", " \t\n", "one", "One", "two words", "a b c d", "A B C D", "a b c d e", "...", "é😀 \u2581 ü",
            *(" ".join(x) for x in (base, base, base, *near, *chain)),
            f"{sentence(4, 20)} {passage}", f"{sentence(5, 9)} {passage} {sentence(6, 4)}", passage, passage.upper(),
            "again " * 3000, sentence(7, 6000), "x" * 5000, "repeat me " * 12, "repeat me " * 15]


def documents(spark: SparkSession, texts: list[str | None], repeated: bool = False) -> DataFrame:
    rows = [(i, text, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", *CLASHING_VALUES)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[10:14] * repeated, DOCUMENTS).repartition(3)
