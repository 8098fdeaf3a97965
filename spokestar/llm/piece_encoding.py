"""Encode texts as SentencePiece ids and decode them, by a max-plus scan.

The best segmentation of a text has the highest sum of piece scores.  Short
texts are solved word by word, since no piece spans two words.  Giant texts
are split into chunks that tasks work on independently.  A piece may cross a
boundary, so each chunk first yields a transfer matrix: the best score for
every number of characters that a piece brings in and takes along.  Matrices
combine by max-plus products; they tell how each boundary is crossed, and then
every chunk finds its own pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestar.llm.pieces import SPACE, Vocabulary, by_length, code_points
from spokestar.llm.storage import store

#: Characters of a chunk; longer texts are giant.
CHUNK = 1 << 16
#: Longer words are solved on their own.
LONG_WORD = 64
#: Words whose pieces a task remembers.
REMEMBERED = 600_000
#: Stands for a character of the text that looks like the sign for a space.
#: Half a surrogate pair can't occur in a text.
LITERAL = "\ud800"
#: Another half, put between words.
CUT = "\ud801"


def marked(text: str) -> str:
    """A text with its spaces as the vocabulary writes them."""
    return text.replace(SPACE, LITERAL).replace(" ", SPACE)


def words_of(text: str) -> list[str]:
    """Parts of a marked text that no piece spans: words with the space in front, and line ends."""
    return [word for word in text.replace(SPACE, CUT + SPACE).replace("\n", f"{CUT}\n{CUT}").split(CUT) if word]


class Encoder:
    """Best segmentations under the scores of a vocabulary.

    Characters without a piece become byte pieces and cost more than any piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.unknown = float(vocabulary.scores.min()) - 10
        self.number: dict[str, int] = {}
        self.starts, self.counts, self.flat = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    @cached_property
    def by_piece(self) -> dict[str, tuple[int, float]]:
        return {p: (int(i), float(s)) for p, i, s in zip(self.vocabulary.pieces, self.vocabulary.ids, self.vocabulary.scores)}

    @property
    def overhang(self) -> int:
        """Most characters that a piece takes from the next chunk."""
        return self.vocabulary.longest - 1

    def byte_pieces(self, character: str) -> list[int]:
        return [self.vocabulary.byte_ids[b] for b in (SPACE if character == LITERAL else character).encode()]

    # Any stretch of text, with boundary states

    def scan(self, text: str, end: int, entries: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Best scores of ``text`` up to each position, for each entry position.

        Pieces start before ``end`` and may reach beyond.  Also returns the
        length of the last piece of each best way.
        """
        best = np.full((len(text) + 1, len(entries)), -np.inf)
        last = np.zeros(best.shape, np.int8)
        for column, entry in enumerate(entries):
            if entry <= len(text):
                best[entry, column] = 0
        for start in range(end):
            for size in range(1, min(self.vocabulary.longest, len(text) - start) + 1):
                piece = self.by_piece.get(text[start:start + size])
                if piece or size == 1:
                    score = best[start] + (piece[1] if piece else self.unknown)
                    better = score > best[start + size]
                    best[start + size][better] = score[better]
                    last[start + size][better] = size
        return best, last

    def stretch(self, text: str, end: int, entry: int, leave: int) -> list[int]:
        """Ids of the best way from position ``entry`` to ``leave``."""
        _, last = self.scan(text, end, [entry])
        found: list[int] = []
        while leave > entry:
            size = int(last[leave, 0])
            part = text[leave - size:leave]
            ids = [self.by_piece[part][0]] if part in self.by_piece else self.byte_pieces(part)
            found += reversed(ids)
            leave -= size
        return found[::-1]

    # Whole words, many at once

    def learn_words(self, words: list[str]) -> None:
        """Remember the pieces of new words."""
        starts, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        flat, size = [self.flat], len(self.flat)
        for group in by_length(words):
            texts = [words[i] for i in group]
            if len(texts[0]) > LONG_WORD:
                solved = [self.stretch(text, len(text), 0, len(text)) for text in texts]
                ids, count = np.concatenate(solved), np.array([len(i) for i in solved])
            else:
                ids, count = self.solve(texts)
            starts[group], counts[group] = size + np.cumsum(count) - count, count
            flat.append(ids.astype(np.int32))
            size += len(ids)
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.starts, self.counts, self.flat = np.append(self.starts, starts), np.append(self.counts, counts), np.concatenate(flat)

    def solve(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of equally long words, one after the other, and how many each has."""
        found = self.vocabulary.find(code_points(words))
        none = len(self.vocabulary.pieces)
        scores = np.append(self.vocabulary.scores, -np.inf)
        rows, length = found[0].shape
        best = np.full((length + 1, rows), -np.inf)
        last = np.zeros((length + 1, rows), np.int64)
        best[0] = 0
        for end in range(1, length + 1):
            for size in range(min(end, len(found)), 0, -1):
                piece = found[size - 1][:, end - size]
                score = best[end - size] + scores[piece]
                if size == 1:
                    score = np.where(piece == none, best[end - 1] + self.unknown, score)
                better = score > best[end]
                best[end][better] = score[better]
                last[end][better] = size
        # Walk back from the end of all words together.
        at, steps = np.full(rows, length), []
        every = np.arange(rows)
        while at.any():
            size = np.where(at > 0, last[at, every], 0)
            piece = np.full(rows, -1)
            for k in np.unique(size[size > 0]):
                mine = size == k
                piece[mine] = found[k - 1][every[mine], at[mine] - k]
            steps.append((piece, at - 1))
            at = at - size
        pieces, where = (np.array(x)[::-1].T for x in zip(*steps))
        chosen = pieces >= 0
        row, _ = np.nonzero(chosen)
        pieces, where = pieces[chosen], where[chosen]
        ids = np.append(self.vocabulary.ids, -1)[pieces]
        # Unknown characters are spelled in bytes.
        unknown = np.flatnonzero(pieces == none)
        if len(unknown):
            spelled = [self.byte_pieces(words[row[k]][where[k]]) for k in unknown]
            extra = np.ones(len(ids), np.int64)
            extra[unknown] = [len(s) for s in spelled]
            ids, row = np.repeat(ids, extra), np.repeat(row, extra)
            ids[ids < 0] = [i for s in spelled for i in s]
        return ids, np.bincount(row, minlength=rows)

    def numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Numbers of the words of each text, all remembered from now on."""
        if len(self.number) > REMEMBERED:
            self.__init__(self.vocabulary)
        new = list(set().union(*texts).difference(self.number))
        if new:
            self.learn_words(new)
        return [np.array([self.number[word] for word in words], np.int64) for words in texts]

    def ids_of(self, numbers: np.ndarray) -> np.ndarray:
        counts = self.counts[numbers]
        begin = np.cumsum(counts) - counts
        return self.flat[np.repeat(self.starts[numbers] - begin, counts) + np.arange(counts.sum())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts that fit one chunk."""
        return [self.ids_of(numbers) for numbers in self.numbers([words_of(marked(" " + text)) if text else [] for text in texts])]

    # Chunks of giant texts

    def parts(self, chunk: str) -> tuple[str, str, str] | None:
        """A chunk before its first word, its whole words, and its last word; None without words."""
        first, last = chunk.find(SPACE), chunk.rfind(SPACE)
        return None if first < 0 else (chunk[:first], chunk[first:last], chunk[last:])

    def transfer(self, chunk: str, ahead: str) -> np.ndarray:
        """Best score of a chunk for each number of characters brought in and taken along.

        Scores of whole words don't depend on either and are left out.
        """
        entries = list(range(self.overhang + 1))
        split = self.parts(chunk)
        if split is None:
            best, _ = self.scan(chunk + ahead, len(chunk), entries)
            out = best[len(chunk):].T
            # A piece that covers the whole chunk would have to be longer than any.
            return np.pad(out, ((0, 0), (0, self.overhang + 1 - out.shape[1])), constant_values=-np.inf)
        head, _, tail = split
        before = self.scan(head, len(head), entries)[0][len(head)]
        after = self.scan(tail + ahead, len(tail), [0])[0][len(tail):, 0]
        return before[:, None] + np.pad(after, (0, self.overhang + 1 - len(after)), constant_values=-np.inf)

    def chunk_words(self, chunks: list[str]) -> list[np.ndarray]:
        """Numbers of the whole words of each chunk."""
        split = [self.parts(chunk) for chunk in chunks]
        return self.numbers([words_of(parts[1]) if parts else [] for parts in split])

    def chunk_ids(self, chunk: str, ahead: str, entry: int, leave: int, words: np.ndarray) -> np.ndarray:
        """Ids of the pieces that start in a chunk, given how its boundaries are crossed and its whole words."""
        split = self.parts(chunk)
        if split is None:
            return np.array(self.stretch(chunk + ahead, len(chunk), entry, len(chunk) + leave), np.int32)
        head, _, tail = split
        return np.concatenate([
            np.array(self.stretch(head, len(head), entry, len(head)), np.int32), self.ids_of(words),
            np.array(self.stretch(tail + ahead, len(tail), 0, len(tail) + leave), np.int32)])


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two transfer matrices: sums instead of products, the best instead of sums."""
    return (a[:, :, None] + b[None]).max(axis=1)


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """How many characters a piece takes across each boundary on the best way through all chunks.

    Halves are solved by their combined matrices, so the way is found top down.
    """
    def combine(low: int, high: int) -> np.ndarray:
        if high - low > 1:
            middle = (low + high) // 2
            products[low, high] = max_plus(combine(low, middle), combine(middle, high))
        return products.get((low, high), matrices[low])

    def descend(low: int, high: int, entry: int, leave: int) -> None:
        if high - low > 1:
            middle = (low + high) // 2
            left, right = (products.get(k, matrices[k[0]]) for k in ((low, middle), (middle, high)))
            crossed[middle] = int((left[entry] + right[:, leave]).argmax())
            descend(low, middle, entry, crossed[middle])
            descend(middle, high, crossed[middle], leave)

    products: dict[tuple[int, int], np.ndarray] = {}
    crossed = [0] * (len(matrices) + 1)
    combine(0, len(matrices))
    descend(0, len(matrices), 0, 0)
    return crossed


def encode_texts(docs: DataFrame, vocabulary_path: str, chunk: int = CHUNK) -> DataFrame:
    """SentencePiece ids of every text: ``doc_id, pieces``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A text's
    pieces have the highest sum of the scores in the model file, under a sign
    for a space in front.  Characters without a piece become their bytes.

    NULL texts give NULL, empty texts no pieces.  Repeated rows get one result
    each; an empty table gives an empty result.
    """
    encoder = Encoder(Vocabulary.load(vocabulary_path))
    ahead = encoder.overhang
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = part["text"].to_pylist()
                ids = encoder.encode([text or "" for text in found])
                ends = np.append(0, np.cumsum([len(i) for i in ids]))
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()),
                                                  mask=pa.array([text is None for text in found]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pieces], ["doc_id", "pieces"])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrices = [encoder.transfer(marked(a), marked(b)).tobytes() for a, b in zip(batch["chunk"], batch["ahead"])]
            yield batch[["row", "part"]].assign(matrix=matrices)

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        crossed = crossings([np.frombuffer(m).reshape(ahead + 1, ahead + 1) for m in group["matrix"]])
        return pd.DataFrame({"of_row": group["row"], "of_part": group["part"], "entry": crossed[:-1], "leave": crossed[1:]})

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chunks = [marked(chunk) for chunk in batch["chunk"]]
            ids = [encoder.chunk_ids(chunk, marked(b), entry, leave, words) for chunk, b, entry, leave, words
                   in zip(chunks, batch["ahead"], batch["entry"], batch["leave"], encoder.chunk_words(chunks))]
            yield batch[["row", "doc_id", "part"]].assign(ids=ids)

    size = F.coalesce(F.length("text"), F.lit(0))
    # The space in front belongs to the first chunk.
    chunks = store(
        texts.where(size > chunk).withColumn("row", F.monotonically_increasing_id())
        .withColumn("text", F.concat(F.lit(" "), "text"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))))
        .select("row", "doc_id", "part", F.substring("text", F.col("part") * chunk + 1, F.lit(chunk)).alias("chunk"),
                F.substring("text", (F.col("part") + 1) * chunk + 1, F.lit(ahead)).alias("ahead"))
        .repartition("row", "part"), "text-chunks")
    states = (chunks.select("row", "part", "chunk", "ahead").mapInPandas(measure, "row long, part int, matrix binary")
              .groupBy("row").applyInPandas(combine, "of_row long, of_part int, entry int, leave int"))
    giants = (chunks.join(states, (F.col("row") == F.col("of_row")) & (F.col("part") == F.col("of_part")))
              .select("row", "doc_id", "part", "chunk", "ahead", "entry", "leave")
              .mapInPandas(trace, f"row long, doc_id {kind}, part int, ids array<int>")
              .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
              .select("doc_id", F.flatten("parts.ids").alias("pieces")))
    return texts.where(size <= chunk).mapInArrow(whole, f"doc_id {kind}, pieces array<int>").union(giants)


def decode_pieces(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``text``, the exact text that ``pieces`` stand for; NULL stays NULL."""
    vocabulary = Vocabulary.load(vocabulary_path)
    spelled = {int(i): piece.replace(SPACE, " ").encode() for i, piece in zip(vocabulary.ids, vocabulary.pieces)}
    spelled |= {piece: bytes([byte]) for byte, piece in enumerate(vocabulary.byte_ids)}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [None if ids is None else b"".join(map(spelled.__getitem__, ids))[1:].decode()
                         for ids in part["pieces"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{columns}, text string")
