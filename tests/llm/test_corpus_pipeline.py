"""The corpus pipeline on rows with missing and repeated ids."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.odd_rows import sentence


def test_rows_without_id_and_repeated_rows_pass_all_stages(spark, scratch_dir):
    # Texts made up for the test; rows 3 and 4 share a passage that is cut from the later one.
    passage, bad = sentence(50, 30), "| ! " * 60
    texts = [sentence(i, 60) for i in range(8)]
    texts[3], texts[4] = f"{texts[3]} {passage}", f"{passage} {texts[4]}"
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)]
    rows += [rows[4]] * 3 + [(None, sentence(i, 60), "en", "web", 1) for i in (20, 21)] + [(None, sentence(20, 60), "en", "web", 1)]
    rows += [(30, None, "en", "web", None)] * 2 + [(None, bad, "en", "web", 1), (40, bad, "en", "web", 1), (41, bad + "|", None, None, 1)]
    rows += [(50, sentence(60, 60), "en", "web", 1), (50, sentence(61, 60), "en", "web", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1) for i in range(8)] + [(40, 0), (41, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")

    docs, ids = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.store(stage(spark, docs, scratch_dir), "stage")
        ids.append(Counter(row["doc_id"] for row in docs.select("doc_id").collect()))
    once = Counter([*range(8), None, None, 50, 50])
    assert ids[0] == once + Counter({4: 3, None: 1, 30: 2})
    assert ids[1] == ids[2] == once + Counter([30])
    assert ids[3] == ids[4] == once


def test_extra_columns_and_replacement_characters_are_kept(spark, scratch_dir):
    # Made up for the test: the later text repeats a passage and has a genuine replacement character.
    passage = sentence(50, 30)
    texts = [f"{sentence(1, 20)} {passage}", f"{passage} caf\ufffd \x01a \x01b {sentence(2, 20)}"]
    rows = [(i, text, "en", "web", len(text), "own", 5, 6, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "row_id string, copies int, row int, left string")
    docs = corpus_pipeline.numbered(docs)
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.drop_repeated_passages, corpus_pipeline.mix_by_source):
        docs = corpus_pipeline.store(stage(spark, docs, scratch_dir), "stage")
    found = {row["doc_id"]: row for row in docs.collect()}
    assert all((row["row_id"], row["copies"], row["row"], row["left"], row["row_id_"]) == ("own", 5, 6, "x", i) for i, row in found.items())
    assert found[0]["text"] == texts[0]
    assert found[1]["text"].endswith(f"caf\ufffd \x01a \x01b {sentence(2, 20)}") and len(found[1]["text"]) < len(texts[1])


def test_empty_tables_pass_all_stages(spark, scratch_dir):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], columns).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_characters_cut_in_half_go(spark):
    kept = spark.createDataFrame([(b"a\xa9 \xef\xbf\xbd\xf0\x9f b\x01",)], "kept binary")
    assert kept.select(corpus_pipeline.whole_characters(kept["kept"])).first()[0] == "a \ufffd b\x01"
