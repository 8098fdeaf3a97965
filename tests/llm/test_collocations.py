"""Phrases equal those that a plain count of all texts gives."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from spokestar.llm.collocations import mine_collocations
from tests.llm.odd_rows import documents, odd_texts

LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def plain_collocations(rows, longest, least, covered, top):
    """Count every phrase in one dictionary."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {p: f for p, f in counts.items() if f >= least and len(p) > 2}
    longer = Counter()
    for (lang, *words), f in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = (lang, *words[i:i + n])
                longer[part] = max(longer[part], f)
    found = {}
    for phrase, a in frequent.items():
        lang, *words = phrase
        if 100 * longer[phrase] >= covered * a:
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, text.decode(), -a, left, right, totals[lang], -score) for lang, rows in found.items()
            for rank, (score, a, text, left, right) in enumerate(sorted(rows)[:top], 1)}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts of few words with fixed phrases, odd spaces and punctuation."""
    chosen = random.Random(8)
    words = [*"abcdefghijklmnop", "é", "😀", "New York", "on  the\tother hand", "Über"]
    signs = [" ", " ", " ", " ", " ", "  ", ", ", ".", "\n", "\r\n", "\t", "?!", "\x0b", "\x1f"]
    made = ["".join(chosen.choice(words) + chosen.choice(signs) for _ in range(chosen.randint(1, 300))) for _ in range(150)]
    return [*odd_texts(), *made, *made[:5] * 30]


@pytest.mark.parametrize("longest, least, covered, top", [(3, 10, 50, 2000), (4, 3, 90, 50), (2, 300, 50, 5)])
def test_equal_to_plain_count(spark, texts, longest, least, covered, top):
    docs = documents(spark, texts, repeated=True)
    expected = plain_collocations([(row["text"], row["lang"]) for row in docs.select("text", "lang").collect()], longest, least, covered, top)
    found = [tuple(row) for row in mine_collocations(docs, longest, least, covered, top).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0


def test_tables_without_phrases(spark):
    assert mine_collocations(documents(spark, [])).count() == 0
    assert mine_collocations(documents(spark, [None, "", " . ", "word"] * 20)).count() == 0
