"""Operators on texts against brute force, on small tables with odd rows."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from spokestar.llm.jaccard_join import COUNTERS, join_keys, light_size, link_similar
from spokestar.llm.language_id import LanguageModel, identify_languages
from spokestar.llm.phrase_dedup import remove_repeats
from spokestar.llm.piece_encoding import Encoder, decode_pieces, encode_texts
from spokestar.llm.pieces import SPACE, Vocabulary
from spokestar.llm.quality_classifier import score_quality
from spokestar.llm.source_mixing import mix_sources, source_targets
from tests.llm.odd_rows import documents, odd_texts, sentence

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def shingles(text: str | None) -> frozenset:
    found = (text or "").encode().lower().split()
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def test_similar_documents_equal_all_pairs(spark):
    texts = odd_texts()
    sets = [shingles(text) for text in texts]
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = {tuple(row) for row in link_similar(documents(spark, texts)).collect()}
    assert found == {(i, len(s), component[i]) for i, s in enumerate(sets)}
    assert len(set(component)) < len(sets) - 5


def test_join_keys_meet_for_every_similar_pair():
    random = np.random.default_rng(3)
    levels = random.integers(0, 200, 1 << 22).astype(np.uint8)
    for trial in range(400):
        size = int(random.integers(3, 40))
        a = np.unique(random.integers(0, 1 << 63, size).astype(np.uint64))
        b = np.unique(np.append(a[int(random.integers(0, 1 + size // 4)):], random.integers(0, 1 << 63, int(random.integers(0, 1 + size // 6))).astype(np.uint64)))
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= 75 * (len(a) + len(b) - shared) and len(np.setxor1d(a, b)):
            light = int(random.integers(1, 40))
            left, right = (dict(zip(*(x.tolist() for x in join_keys(s, levels, light, 75)))) for s in (a, b))
            least = -(-75 * (len(a) + len(b)) // 175)
            assert any(left[key] <= len(a) - least and right[key] <= len(b) - least for key in left.keys() & right.keys())


@pytest.mark.parametrize("percent", [10, 34, 50, 51, 75])
def test_join_keys_meet_for_tiny_sets(percent):
    levels = np.zeros(1 << 22, np.uint8)
    universe = np.random.default_rng(4).integers(0, 1 << 63, 6).astype(np.uint64)
    sets = [np.sort(universe[[bool(bits >> i & 1) for i in range(6)]]) for bits in range(1, 64)]
    for light in (1, 2, 3, 9):
        keys = [dict(zip(*(x.tolist() for x in join_keys(s, levels, light, percent)))) for s in sets]
        for a, left in zip(sets, keys):
            for b, right in zip(sets, keys):
                shared = len(np.intersect1d(a, b))
                if a is not b and 100 * shared >= percent * (len(a) + len(b) - shared):
                    least = -(-percent * (len(a) + len(b)) // (100 + percent))
                    assert any(left[key] <= len(a) - least and right[key] <= len(b) - least for key in left.keys() & right.keys())


def test_tiny_documents_link_at_half(spark):
    texts = ["a b c d e", "a b c d e f", "v w x y z", "u v w x y z", "k l m n o p q"]
    found = {row["doc_id"]: row["component_id"] for row in link_similar(documents(spark, texts), percent=50).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


def without_repeats(texts: list[str | None], length: int = 50) -> list[tuple[int, bytes, int, int, int]]:
    first: dict[bytes, int] = {}
    rows = []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if first.setdefault(data[at:at + length], doc_id) < doc_id:
                gone[at:at + length] = b"\1" * length
        kept = bytes(byte for byte, out in zip(data, gone) if not out)
        rows.append((doc_id, kept, len(data), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1")))
    return rows


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr("spokestar.llm.phrase_dedup.CROWD", crowd)
    texts = odd_texts()
    found = [(r[0], bytes(r[1]), *r[2:]) for r in remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == without_repeats(texts)


def test_pieces_decode_to_the_text_and_chunks_change_nothing(spark):
    docs = documents(spark, odd_texts(), repeated=True)
    whole = encode_texts(docs, MODEL)
    decoded = decode_pieces(whole, MODEL).select("doc_id", "text").collect()
    assert Counter(map(tuple, decoded)) == Counter(map(tuple, docs.select("doc_id", "text").collect()))
    vocabulary = Vocabulary.load(MODEL)
    score = dict(zip(vocabulary.ids.tolist(), vocabulary.scores.tolist()))
    total = lambda ids: None if ids is None else round(sum(score.get(i, -20) for i in ids), 6)
    chunked = encode_texts(docs, MODEL, chunk=100)
    assert Counter((r[0], total(r[1])) for r in chunked.collect()) == Counter((r[0], total(r[1])) for r in whole.collect())


def test_pieces_equal_those_of_the_library():
    """The library finds the same pieces if it is told to maximise the same scores."""
    vocabulary = Vocabulary.load(MODEL)
    model = sentencepiece_model_pb2.ModelProto()
    with open(MODEL, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    score = dict(zip(vocabulary.ids.tolist(), vocabulary.scores.tolist()))
    for i, piece in enumerate(model.pieces):
        piece.score = score.get(i, -11.0)
        if SPACE in piece.piece[1:]:
            piece.type = sentencepiece_model_pb2.ModelProto.SentencePiece.UNUSED
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ["The quick brown fox", "eine überaus lange Geschichte", " two  spaces\nand lines", "snow ☃ and 😀"]
    assert [ids.tolist() for ids in Encoder(vocabulary).encode(texts)] == library.encode(texts)


def test_languages_are_told_apart_on_held_out_texts(spark):
    learned = [("the cat sat on the mat and looked at the other cats", "en"), ("der Hund ist nicht auf der Straße und schläft", "de")] * 4
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(learned)] + [(90, None, "en"), (91, "what", None)],
                                     "doc_id long, text string, lang string")
    texts = ["the other mat", "nicht der Hund", None, "", "123 !", "the " * 20_000]
    found = identify_languages(documents(spark, texts), labelled, MODEL).orderBy("doc_id").collect()
    assert [row["lang_pred"] for row in found] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= row["score"] <= 1 for row in found)
    nothing = identify_languages(documents(spark, texts), labelled.where("false"), MODEL)
    assert {row["lang_pred"] for row in nothing.collect()} == {"und"}


def test_long_runs_of_rare_characters_do_not_decide_the_language(spark):
    # Texts made up for the test: so long that an unseen piece is about as unlikely as in a real sample.
    labelled = spark.createDataFrame([(1, "the cat sat on the mat " * 40_000, "en"), (2, "der Hund ist nicht da " * 48_000 + "ก", "de")],
                                     "doc_id long, text string, lang string")
    texts = ["the cat sat on the mat " * 3 + run for run in ("ข" * 60, "ก" * 47, "━" * 500)]
    found = identify_languages(documents(spark, texts), labelled, MODEL).collect()
    assert [row["lang_pred"] for row in found] == ["en"] * 3
    assert all(0 <= row["score"] <= 1 for row in found)


def test_expected_pieces_of_unlikely_words_cover_them():
    vocabulary = Vocabulary.load(MODEL)
    chances = np.append(np.full((len(vocabulary.pieces), 1), 1e-12), [[0.0]], axis=0)
    expected = LanguageModel(vocabulary, ("th",), chances).expected_pieces(["ข" * 47], np.array([2.0]), 0)
    assert expected[vocabulary.pieces.index("ข")] == pytest.approx(94)


def test_quality_is_learned_from_labels(spark):
    good = [sentence(i, 80).capitalize() + "." for i in range(60)]
    bad = [" | ".join(sentence(100 + i, 80).split()) if i % 2 else sentence(100 + i, 80).upper() + "!!" for i in range(60)]
    docs = documents(spark, good + bad + [None, "", "word " * 50_000], repeated=True)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3] + [(1, None), (2, 7), (None, 1)], "doc_id long, quality int")
    found = {row["doc_id"]: row for row in score_quality(docs, labels).collect()}
    assert len(found) == 123 and all(0 <= row["score"] <= 1 for row in found.values())
    assert sum(found[i]["predicted"] == (i < 60) for i in range(0, 120, 3)) >= 38
    assert {row["score"] for row in score_quality(docs, labels.where("quality = 1")).collect()} == {1.0}
    assert {row["score"] for row in score_quality(docs, labels.where("false")).collect()} == {0.5}


def test_targets_share_everything_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 5), ("d", 0)], "source string, size long")
    target = {row["source"]: row["target"] for row in source_targets(sizes).collect()}
    # Weights are a 1, b 2, c 3, d 1, NULL 2; a, d and NULL stop at three times their size.
    assert target == {"a": 30.0, None: 15.0, "d": 0.0, "b": pytest.approx(1970 * 2 / 5), "c": pytest.approx(1970 * 3 / 5)}


def test_mix_follows_targets(spark):
    docs = documents(spark, [sentence(i, 1 + i % 9) for i in range(900)] + [None, "", " "], repeated=True)
    first, second = (mix_sources(docs.repartition(n)).collect() for n in (2, 5))
    assert Counter(first) == Counter(second) and len(first) == 907
    taken: Counter = Counter()
    for row in first:
        assert row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3
        taken[row["target"]] += row["taken"]
    by_target = Counter(t for _, t in {(row["source_size"], row["target"]) for row in first})
    assert all(abs(taken[t] - t * n) <= 9 * n for t, n in by_target.items())


def test_mix_equals_a_replayed_queue(spark):
    # One source in three has a few documents much longer than the rest.
    texts = [sentence(i, 400 if i % 60 == 0 else 1 + i % 9) for i in range(600)]
    docs = documents(spark, texts)
    found = {row["doc_id"]: row for row in mix_sources(docs, seed=7).collect()}
    shuffled = docs.select("doc_id", "source", F.xxhash64(F.col("doc_id").cast("string"), F.lit(7)).alias("draw")).collect()
    sent: Counter = Counter()
    queue = []
    for row in sorted(shuffled, key=lambda row: row["draw"] % 2 ** 64):
        doc = found[row["doc_id"]]
        sent[row["source"]] += doc["size"]
        queue += [((2 * (sent[row["source"]] + turn * doc["source_size"]) - doc["size"]) / (2 * doc["target"]), row["doc_id"]) for turn in range(3)]
    budget, running, copies = sum(sent.values()), 0, Counter()
    for _, doc_id in sorted(queue):
        running += found[doc_id]["size"]
        copies[doc_id] += 2 * running - found[doc_id]["size"] <= 2 * budget
    assert {doc_id: row["copies"] for doc_id, row in found.items()} == dict(copies)


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (link_similar(docs), remove_repeats(docs), encode_texts(docs, MODEL), mix_sources(docs),
                   score_quality(docs, labels), identify_languages(docs, docs, MODEL)):
        assert result.count() == 0
    assert mix_sources(docs.select("doc_id", "source", F.lit(None).cast("string").alias("text"))).count() == 0


def test_boundary_of_light_sets_takes_little_memory():
    levels = np.random.default_rng(1).integers(0, 60, COUNTERS).astype(np.uint8)
    tracemalloc.start()
    try:
        assert light_size(levels, 75) == 99
        assert tracemalloc.get_traced_memory()[1] < COUNTERS
    finally:
        tracemalloc.stop()
