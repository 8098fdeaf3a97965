"""Remove passages that repeat across documents, by prefix-free parsing.

A rolling hash picks triggers in each text, at least one in every string of
the wanted length, and cuts the text into phrases there.  Equal strings are
cut alike, so repetitive text has few different phrases.  These form the
dictionary; each text is a parse, a sequence of its phrases.

A string that occurs twice lies either in two equal phrases, which the parse
shows at once, or in different phrases around the same trigger.  Only the
latter are sorted: the suffix array of these dictionary phrases puts equal
strings next to each other, and the parse says which document had each first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokestar.llm.rolling import mixed, sliding_minimum, window_hashes
from spokestar.llm.storage import store

#: Bytes that the rolling hash covers.
TRIGGER_BYTES = 16
#: Different phrases around one trigger that are sorted together.  The strings
#: of more crowded triggers are dealt out one by one.
CROWD = 20_000
#: A place packs the start of a phrase and its number of strings less one.
PLACE_BITS = 8
LOW = np.uint64((1 << 24) - 1)


def parse_text(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of a text: their places, trigger hashes and content hashes.

    A phrase holds the strings of ``length`` bytes that share a trigger, the
    position with the smallest hash in them.
    """
    strings = len(data) - length + 1
    if strings < 1:
        return (np.empty(0, np.int64),) * 3
    rolled = window_hashes(data, TRIGGER_BYTES)[: len(data) - TRIGGER_BYTES + 1]
    span = length - TRIGGER_BYTES + 1
    # The position is told by its low bits; a trigger is never a span away.
    ranked = (rolled & ~LOW) | (np.arange(len(rolled), dtype=np.uint64) & LOW)
    low = (sliding_minimum(ranked, span)[:strings] & LOW).astype(np.int64)
    start = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    count = np.diff(np.append(start, strings))
    trigger = start + ((low[start] - start) & int(LOW))
    whole = window_hashes(data, length)
    content = mixed(whole[start] * np.uint64(31) + whole[start + count - 1] + count.astype(np.uint64))
    return start << PLACE_BITS | (count - 1), rolled[trigger].view(np.int64), content.view(np.int64)


def text_bytes(column: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text; NULL is empty."""
    return [np.frombuffer(x or b"", np.uint8) for x in column.cast(pa.binary()).to_pylist()]


def merge_equal(place: np.ndarray, trigger: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keep one of a text's equal phrases; also returns how many others each had, and their places."""
    order = np.argsort(content, kind="stable")
    new = np.append(True, np.diff(content[order]) != 0)[: len(order)]
    first = order[new]
    others = np.diff(np.append(np.flatnonzero(new), len(order))) - 1
    return place[first], trigger[first], content[first], others, place[order[~new]]


def list_array(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Lists of given lengths; empty ones are NULL."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, pa.int64()),
                                    mask=pa.array(counts == 0))


def parsed(length: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                phrases = [merge_equal(*parse_text(data, length)) for data in text_bytes(part["text"])]
                ids = np.repeat(part["doc_id"].to_numpy(zero_copy_only=False), [len(x[0]) for x in phrases])
                place, trigger, content, others, places = (np.concatenate(x) for x in zip(*phrases))
                yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in (trigger, content, ids, place)), list_array(others, places)],
                                                 ["trigger", "content", "doc_id", "place", "others"])
    return parse


def cut_phrases(length: int):
    """Bytes of the phrases that must be sorted; strings of crowded triggers one by one."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, list[int], bytes]] = []
            for doc_id, data, phrases in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"]), batch["phrases"].to_pylist()):
                raw = data.tobytes()
                for phrase in phrases:
                    starts, count = phrase["starts"], phrase["strings"]
                    text = raw[starts[0]:starts[0] + count + length - 1]
                    if phrase["crowded"]:
                        strings = window_hashes(np.frombuffer(text, np.uint8), length).view(np.int64).tolist()
                        out += [(strings[i], doc_id, [start + i for start in starts], text[i:i + length]) for i in range(count)]
                    else:
                        out.append((phrase["trigger"], doc_id, starts, text))
                if len(out) > 50_000:
                    yield phrase_rows(out)
                    out = []
            if out:
                yield phrase_rows(out)
    return cut


def phrase_rows(rows: list[tuple[int, int, list[int], bytes]]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                      ["trigger", "doc_id", "starts", "phrase"])


def sorted_suffixes(length: int):
    """Find strings in phrases, sorted by trigger and document, that an earlier document has.

    Batches may split the phrases of a trigger; its strings and the first
    document of each are then carried over.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = f"S{length}"
        last, known, known_docs = None, np.empty(0, kind), np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            triggers, docs = (batch[c].to_numpy() for c in ("trigger", "doc_id"))
            starts, places = batch["starts"].flatten().to_numpy(), batch["starts"].value_lengths().to_numpy()
            phrases = batch["phrase"].to_pylist()
            count = np.array([len(x) for x in phrases]) - length + 1
            begin = np.cumsum(count + length - 1) - (count + length - 1)
            row = np.repeat(np.arange(len(count)), count)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            data = np.frombuffer(b"".join(phrases), np.uint8)
            strings = np.lib.stride_tricks.sliding_window_view(data, length)[begin[row] + offset].view(kind).ravel()
            if triggers[0] != last:
                known, known_docs = known[:0], known_docs[:0]
            everything, owners = np.concatenate([known, strings]), np.concatenate([known_docs, docs[row]])
            order = np.argsort(everything)
            ranked = everything[order]
            new = np.append(True, ranked[1:] != ranked[:-1])
            first = np.empty(len(order), np.int64)
            earliest = np.minimum.reduceat(owners[order], np.flatnonzero(new))
            first[order] = earliest[np.cumsum(new) - 1]
            mine = np.concatenate([np.full(len(known), triggers[0] == triggers[-1]), triggers[row] == triggers[-1]])
            keep = order[new & mine[order]]
            again = first[len(known):] < docs[row]
            last, known, known_docs = triggers[-1], everything[keep], first[keep]
            if again.any():
                # Neighbouring strings of a phrase make one span wherever the phrase stands.
                hit = np.flatnonzero(again)
                head = np.append(True, (np.diff(hit) != 1) | (np.diff(row[hit]) != 0))
                tail = np.append(head[1:], True)
                owner, times = row[hit[head]], places[row[hit[head]]]
                which = np.repeat((np.cumsum(places) - places)[owner] - np.cumsum(times) + times, times) + np.arange(times.sum())
                begin, stop = (starts[which] + np.repeat(x, times) for x in (offset[hit[head]], offset[hit[tail]] + length))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.repeat(docs[owner], times), begin, stop)],
                                                 ["doc_id", "start", "stop"])
    return find


def without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the bytes of all spans from each text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part, kept, figures = batch.slice(at, 1000), [], []
            for data, spans in zip(text_bytes(part["text"]), part["spans"]):
                removed = np.zeros(len(data) + 1, bool)
                if spans.is_valid and len(data):
                    depth = np.zeros(len(data) + 1, np.int64)
                    np.add.at(depth, spans.values.field("start").to_numpy(), 1)
                    np.add.at(depth, spans.values.field("stop").to_numpy(), -1)
                    removed = np.cumsum(depth) > 0
                kept.append(data[~removed[:-1]].tobytes())
                figures.append((len(data), removed.sum(), (removed[1:] < removed[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in zip(*figures))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every string of ``length`` bytes that an earlier document has too.

    ``docs`` has ``doc_id``, a whole number, and ``text``; other columns are
    ignored.  A byte goes if any string of ``length`` bytes that covers it
    also starts in a document with a smaller ``doc_id``.  Strings are judged
    on the texts as given and never cross documents.

    Returns ``doc_id, kept, n_bytes, n_removed, n_spans``: the remaining bytes
    joined together, bytes before and removed, and the number of removed runs.
    NULL texts count as empty, and texts shorter than ``length`` stay whole.  Repeated
    rows are one document and returned each time; ``doc_id`` must not stand
    for different texts.  Rows without ``doc_id`` stay whole.
    """
    assert TRIGGER_BYTES < length <= TRIGGER_BYTES + (1 << PLACE_BITS)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # A text names each of its phrases once, and has one every few bytes: even a
    # trigger that all documents share is a small part of all rows.
    around = Window.partitionBy("trigger")
    same = Window.partitionBy("trigger", "content").orderBy("doc_id")
    phrases = (
        texts.where("doc_id IS NOT NULL").mapInArrow(parsed(length), "trigger long, content long, doc_id long, place long, others array<long>")
        .repartition("trigger")
        .withColumn("first_doc", F.first("doc_id").over(same))
        .withColumn("is_new", (F.row_number().over(same) == 1).cast("int"))
        .withColumn("different", F.sum("is_new").over(around))
        .withColumn("in_many", F.min("doc_id").over(around) < F.max("doc_id").over(around))
        .withColumn("repeated", F.col("doc_id") > F.col("first_doc"))
        .where("in_many AND (repeated OR different > 1)"))
    places = F.concat(F.array("place"), F.coalesce("others", F.array().cast("array<long>")))
    phrases = store(phrases.select(
        "doc_id", F.transform(places, lambda place: F.shiftright(place, PLACE_BITS)).alias("starts"),
        (F.col("place").bitwiseAND((1 << PLACE_BITS) - 1) + 1).cast("int").alias("strings"),
        "trigger", "repeated", (F.col("different") > CROWD).alias("crowded")), "phrases")

    unclear = (phrases.where("NOT repeated").groupBy(F.col("doc_id").alias("of_doc"))
               .agg(F.collect_list(F.struct("starts", "strings", "trigger", "crowded")).alias("phrases")))
    found = store(
        texts.join(unclear, F.col("doc_id") == F.col("of_doc")).select("doc_id", "text", "phrases")
        .mapInArrow(cut_phrases(length), "trigger long, doc_id long, starts array<long>, phrase binary")
        .repartition("trigger").sortWithinPartitions("trigger", "doc_id")
        .mapInArrow(sorted_suffixes(length), "doc_id long, start long, stop long"), "repeats")

    spans = (phrases.where("repeated").select("doc_id", "strings", F.explode("starts").alias("start"))
             .select("doc_id", "start", (F.col("start") + F.col("strings") + (length - 1)).alias("stop"))
             .union(found).groupBy(F.col("doc_id").alias("of_doc"))
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return (texts.join(spans, F.col("doc_id") == F.col("of_doc"), "left").select("doc_id", "text", "spans")
            .mapInArrow(without_spans, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))
