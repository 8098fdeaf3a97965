"""Token files give back exactly the ids that were stored, and notice damage."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spokestar.llm import queries
from spokestar.llm.range_coding import Frequencies, decode, encode
from spokestar.llm.token_files import read_token_files, read_token_range, write_token_files
from spokestar.llm.word_tokenizer import WordTokenizer
from tests.llm.odd_rows import documents, odd_texts


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(tokenizer: str, texts: list[str | None]) -> list[list[int]]:
    whole = Tokenizer.from_file(tokenizer)
    whole.encode_special_tokens = True
    return [x.ids for x in whole.encode_batch([text or "" for text in texts], add_special_tokens=False)]


def test_words_encode_like_whole_texts(tokenizer):
    # Texts made up of characters around which tokenizers decide where words end.
    parts = [*"ab zZ  1,.;'_-\n\n\t\r\x1c\x85\xa0éÉ×÷ñßжК中文　 ​😀́»²½", "'s", "'re", " don't", "<|endoftext|>", " the"]
    chosen = random.Random(3)
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 40))) for _ in range(5000)] + [None, ""]
    ids, counts = WordTokenizer(tokenizer).encode(pa.array(texts, pa.string()))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == plain_ids(tokenizer, texts)


def test_words_without_space_are_encoded_together(tokenizer):
    words = WordTokenizer(tokenizer)
    whole, sent = words.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    words.tokenizer = Recorder()
    lines = [f"Line{i}" for i in range(1000)]
    ids, counts = words.encode(pa.array(["\n".join(lines), *lines]))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == plain_ids(tokenizer, ["\n".join(lines), *lines])
    assert len(sent) < 50


@pytest.mark.parametrize("count", [1, 2, 255, 257, 5000, 262145, 300000])
def test_numbers_survive_coding(count):
    random_numbers = np.random.default_rng(count)
    numbers = (random_numbers.zipf(1.3, count) % 50000).astype(np.uint32)
    table = Frequencies(np.bincount(numbers))
    block = encode(numbers, table)
    assert (decode(block, table)[1] == numbers).all()
    for first, last in np.sort(random_numbers.integers(0, count + 1, (5, 2))).tolist():
        at, part = decode(block, table, first, last)
        assert (part[first - at:last - at] == numbers[first:last]).all() and at <= first
    share = np.bincount(numbers)[np.unique(numbers)] / count
    assert 4 * len(block.words) <= -(share * np.log2(share)).sum() * count / 8 * 1.02 + 200
    if len(block.words):
        block.words = block.words ^ np.uint32(1)
        with pytest.raises(ValueError):
            decode(block, table)


def test_files_give_back_all_ids(spark, scratch_dir, tokenizer):
    texts = odd_texts() * 40
    docs = documents(spark, texts, repeated=True).union(documents(spark, ["no id", None]).selectExpr("NULL", "text", *documents(spark, []).columns[2:]))
    path = f"{scratch_dir}/files"
    write_token_files(docs, path, tokenizer, end_id=7)
    found = read_token_files(spark, path).orderBy("start").collect()
    rows = docs.select("doc_id", "text").collect()
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    expected = [np.array([*ids, 7], "<u4") for ids in plain_ids(tokenizer, [row[1] for row in rows])]
    assert [(row["doc_id"], bytes(row["ids"])) for row in found] == [(row[0], ids.tobytes()) for row, ids in zip(rows, expected)]
    assert [row["start"] for row in found] == np.cumsum([0, *map(len, expected)]).tolist()[:-1]
    every = np.concatenate(expected)
    for first, last in ((0, 10), (len(every) // 2, len(every) // 2 + 5000), (len(every) - 3, len(every) + 9), (5, 5)):
        part = read_token_range(spark, path, first, last).orderBy("place").collect()
        assert [tuple(row) for row in part] == list(enumerate(every.tolist()))[first:last]


def test_empty_table(spark, scratch_dir, tokenizer):
    write_token_files(documents(spark, []), f"{scratch_dir}/none", tokenizer)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_query_returns_checksums(spark, scratch_dir, tokenizer):
    texts = ["A first text.", None, "Another, longer text\nin two lines."]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    ids = [np.array([*x, 0], "<u4") for x in plain_ids(tokenizer, texts)]
    assert [tuple(row) for row in queries.stored_token_ids(spark, scratch_dir).orderBy("doc_id").collect()] == [
        (i, sum(map(len, ids[:i])), len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)]
