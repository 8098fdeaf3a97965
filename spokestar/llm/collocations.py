"""Find phrases whose words occur together more often than alone, by prefix-free parsing.

Texts are cut into chunks at words that a hash picks, so repeated passages give
equal chunks wherever they stand.  The different chunks form a dictionary with
their numbers of occurrences, and phrases are counted inside the dictionary,
weighted by these.  A chunk reaches a few words into the next one, and a phrase
belongs to the chunk in which it starts, so each is counted once.

Most phrases are rare.  A first pass counts short hashes of all phrases and
marks the frequent ones in a bitmap of fixed size; a second one counts the texts
of the marked phrases exactly.  A full bitmap costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokestar.llm.batches import light_slices, small_batches
from spokestar.llm.rolling import BYTE_VALUES, MULTIPLIER, mixed
from spokestar.llm.shingles import STEP, UNSTEP, powers
from spokestar.llm.storage import store

#: One word in so many starts a chunk.
CHUNK_WORDS = 32
#: Bits of the bitmap of frequent phrases; it has 16 MB.
BITMAP_BITS = 1 << 27
#: Hashes are counted in groups of about so many words of the dictionary.
GROUP_WORDS, LEAST_GROUPS = 1 << 20, 1024
BATCH_BYTES = 4 << 20
BLANK, BREAK = 1, 2
SEPARATORS = np.zeros(256, np.uint8)
SEPARATORS[[0x20, 0x09]] = BLANK
SEPARATORS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
CHUNKS = "lang string, chunk binary, own int, words int"


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SEPARATORS[data] != 0, [True]])))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    total = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(STEP, len(data)), dtype=np.uint64))
    return mixed((total[stop] - total[start]) * powers(UNSTEP, len(data))[start] + (stop - start).astype(np.uint64))


def slices_of(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """Parts of ``data``, which may overlap, as an Arrow array."""
    sizes = stop - start
    ends = np.cumsum(sizes)
    source = np.repeat(start - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data[source])])


def cut_chunks(reach: int):
    """The chunks of each text, in lower case, with one blank or line break between words.

    ``own`` is the length of the part that belongs to the chunk; up to ``reach``
    words of the same piece follow it.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in light_slices(batches, "text", BATCH_BYTES):
            raw = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
            # A line break ends each text.
            data = LOWER[np.frombuffer(b"\n".join([*raw, b""]), np.uint8)]
            start, stop = word_edges(data)
            if not len(start):
                continue
            text = np.searchsorted(np.cumsum([len(x) + 1 for x in raw]), start, side="right")
            breaks = np.append(0, np.cumsum(SEPARATORS[data] == BREAK))
            ends_piece = breaks[np.append(start[1:], len(data))] > breaks[stop]
            hashes = word_hashes(data, start, stop)
            # One separator is left behind each word.
            keep = SEPARATORS[data] == 0
            keep[stop] = True
            data[stop] = np.where(ends_piece, ord("\n"), ord(" "))
            moved = np.cumsum(keep) - keep
            data, start, stop = data[keep], moved[start], moved[stop]
            first = np.flatnonzero((hashes % np.uint64(CHUNK_WORDS) == 0) | (np.diff(text, prepend=-1) != 0))
            last = np.append(first[1:], len(start))
            # Words of the same piece that follow the last own word.
            follow = last - 1
            for _ in range(reach):
                follow = np.where(ends_piece[follow], follow, follow + 1)
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(text[first])), slices_of(data, start[first], stop[follow]),
                 pa.array(stop[last - 1] - start[first], pa.int32()), pa.array(last - first, pa.int32())], ["lang", "chunk", "own", "words"])
    return cut


def phrases_in(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each number of words: hashes, rows, starts and ends of all phrases; first the bytes they lie in."""
    chunks = batch["chunk"].to_pylist()
    data = np.frombuffer(b"\n".join([*chunks, b""]), np.uint8)
    start, stop = word_edges(data)
    begin = np.cumsum([0, *(len(x) + 1 for x in chunks)])[:-1]
    row = np.searchsorted(begin, start, side="right") - 1
    own = start < begin[row] + batch["own"].to_numpy()[row]
    langs = batch["lang"].dictionary_encode()
    salts = np.array([hash_text(x) for x in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
    hashes, goes_on = word_hashes(data, start, stop), data[stop] == ord(" ")
    yield (data,)
    at, found = np.flatnonzero(own), mixed(hashes[own] ^ salts[row[own]])
    for words in range(1, longest + 1):
        yield found, row[at], start[at], stop[at + words - 1]
        more = goes_on[at + words - 1]
        at, found = at[more], found[more]
        found = mixed(found * MULTIPLIER + hashes[at + words])


def hash_text(text: str) -> int:
    value = 0
    for byte in text.encode():
        value = (value * 257 + byte + 1) % (1 << 64)
    return value


def hashed_phrases(longest: int, groups: int, enough: int):
    """Hashes of the phrases in a batch by group, each with its occurrences, ``enough`` at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in light_slices(batches, "chunk", BATCH_BYTES):
            times = np.minimum(batch["times"].to_numpy(), enough)
            _, *phrases = phrases_in(batch, longest)
            hashes = np.concatenate([x[0] for x in phrases])
            weights = np.concatenate([times[x[1]] for x in phrases])
            order = np.argsort(hashes)
            hashes, weights = hashes[order], weights[order]
            new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
            hashes, weights = hashes[new], np.minimum(np.add.reduceat(weights, new), enough) if len(new) else weights
            # Sorted hashes fall into ascending groups.
            group = ((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
            edges = np.flatnonzero(np.append(True, np.diff(group) != 0)[:len(group)])
            ends = np.append(edges[1:], len(group)).astype(np.int64)
            offsets = np.append(edges, len(group)).astype(np.int64)
            low, some = (hashes & np.uint64(0xFFFFFFFF)).astype("<u4"), weights.astype(np.uint8)
            packed = [pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer((offsets * width).astype(np.int32)), pa.py_buffer(x)])
                      for x, width in ((low, 4), (some, 1))]
            yield pa.RecordBatch.from_arrays([pa.array(group[edges]), *packed], ["group", "hashes", "counts"])
    return count


def frequent_hashes(enough: int):
    """Places in the bitmap of hashes that occur often enough, from rows sorted by group."""
    def places(group: int, hashes: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
        low, some = np.frombuffer(b"".join(hashes), "<u4"), np.frombuffer(b"".join(counts), np.uint8)
        order = np.argsort(low)
        low, some = low[order], some[order].astype(np.int64)
        new = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        often = low[new][np.add.reduceat(some, new) >= enough]
        return pa.RecordBatch.from_arrays([pa.array(bitmap_place(often.astype(np.uint64)))], ["place"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hashes, counts = None, [], []
        for batch in batches:
            for group, low, some in zip(*(batch[name].to_pylist() for name in ("group", "hashes", "counts"))):
                if group != current and hashes:
                    yield places(current, hashes, counts)
                    hashes, counts = [], []
                current = group
                hashes.append(low)
                counts.append(some)
        if hashes:
            yield places(current, hashes, counts)
    return find


def bitmap_place(low: np.ndarray) -> np.ndarray:
    return (low & np.uint64(BITMAP_BITS - 1)).astype(np.int64)


def marked_phrases(longest: int, bitmap: np.ndarray):
    """Texts of the phrases that the bitmap marks, with their occurrences in a batch."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in light_slices(batches, "chunk", BATCH_BYTES):
            times = batch["times"].to_numpy()
            (data,), *phrases = phrases_in(batch, longest)
            for words, (hashes, row, start, stop) in enumerate(phrases, 1):
                place = bitmap_place(hashes & np.uint64(0xFFFFFFFF))
                marked = np.flatnonzero(bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                row, start, stop = row[marked], start[marked], stop[marked]
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(row)), slices_of(data, start, stop), pa.array(np.full(len(row), words, np.int32)),
                     pa.array(times[row])], ["lang", "phrase", "words", "times"])
    return count


def count_phrases(chunks: DataFrame, longest: int, enough: int) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``enough`` times: ``lang, phrase, words, f``.

    ``chunks`` is the dictionary: ``lang, chunk, own, words, times``.
    """
    spark = chunks.sparkSession
    total = chunks.agg(F.sum("words")).first()[0] or 0
    groups = max(LEAST_GROUPS, total // GROUP_WORDS)
    cap = min(enough, 255)
    with small_batches(spark, 20_000):
        places = (chunks.select("lang", "chunk", "own", "times").mapInArrow(hashed_phrases(longest, groups, cap), "group long, hashes binary, counts binary")
                  .repartition("group").sortWithinPartitions("group").mapInArrow(frequent_hashes(cap), "place long"))
        # Spark numbers the parts of a bitmap from 1 and its places from 0.
        parts = (places.groupBy(F.bitmap_bucket_number(F.col("place") + 1).alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("place") + 1)).alias("bits")).collect())
        bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
        for row in parts:
            bitmap[(row["part"] - 1) * 4096:row["part"] * 4096] = np.frombuffer(row["bits"], np.uint8)
        return store(chunks.select("lang", "chunk", "own", "times").mapInArrow(marked_phrases(longest, bitmap), "lang string, phrase binary, words int, times long")
                     .groupBy("lang", "phrase", "words").agg(F.sum("times").alias("f")).where(F.col("f") >= enough)
                     .withColumn("phrase", F.col("phrase").cast("string")), "phrases")


def mine_collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best, for each language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A-Z are
    lower-cased.  Phrases don't cross punctuation (``.,;:!?``), line breaks or
    texts.  One that occurs ``a >= least`` times is scored at each place where
    it can be cut in two: a million times ``a * a / (l * r)``, rounded down,
    where ``l`` and ``r`` are the occurrences of both parts.  The cut with the
    lowest score counts, the first of equals.  A phrase is dropped if a longer
    one that holds it has at least ``covered`` percent of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts the
    words of the language.  Ties go to larger ``a``, then to the smaller phrase.
    NULL languages are ``und``.  NULL and empty texts have no words, repeated
    rows count each time, and without phrases the result is empty.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    with small_batches(docs.sparkSession, 2000):
        chunks = store(texts.mapInArrow(cut_chunks(longest - 1), CHUNKS).groupBy("lang", "chunk", "own", "words").agg(F.count("*").alias("times")), "chunks")
    counted = count_phrases(chunks, longest, least)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("times")).alias("n"))

    split = counted.where("words > 1").withColumn("part", F.split("phrase", " "))
    cuts = split.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"),
                        "part").selectExpr("lang", "phrase", "words", "a", "k", "array_join(slice(part, 1, k), ' ') AS head",
                                           "array_join(slice(part, k + 1, words - k), ' ') AS tail")
    parts = counted.select("lang", F.col("phrase").alias("part"), "f")
    scored = (cuts.join(parts.select("lang", F.col("part").alias("head"), F.col("f").alias("l")), ["lang", "head"])
              .join(parts.select("lang", F.col("part").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
              .withColumn("score", F.expr("(1000000 * cast(a AS decimal(16,0)) * cast(a AS decimal(15,0))) DIV (cast(l AS decimal(19,0)) * cast(r AS decimal(18,0)))"))
              .groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # The most frequent longer phrase around each shorter one.
    inner = (split.where("words > 2").select("lang", "f", "words", "part", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
             .select("lang", "f", "part", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
             .selectExpr("lang", "f", "array_join(slice(part, at, size), ' ') AS phrase")
             .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inner, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {covered} * a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(totals, "lang").selectExpr("lang", "cast(rank AS long) AS rank", "phrase", "a", "l", "r", "n", "score"))
