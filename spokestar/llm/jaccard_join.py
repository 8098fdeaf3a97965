"""Link documents whose sets of word shingles are similar: a size-aware join.

Sets are compared only if they share a key.  Small (light) sets get a key for
each pair of their rarest shingles, which few other sets share.  For large
(heavy) sets there would be too many pairs, so each rare shingle is a key and
its inverted list is scanned.  The boundary lies where both cost the same.

With shingles in one order for all sets, rarest first, two sets that share
``c`` shingles share ``k`` of them within their first ``n - c + k``.  So no
pair is missed, whatever the order; counts only make the lists short.  As
``c`` depends on both sizes, a key only counts for a pair if it comes early
enough in both sets.  What sets apart is rare and comes first, so this leaves
few pairs to compare that are not similar.

Bitmaps with a few bits for each shingle tell how many shingles two sets can
share at most.  Only sets that may still be similar then have their whole
shingles moved between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokestar.llm.components import connected_components
from spokestar.llm.groups import whole_groups
from spokestar.llm.rolling import MULTIPLIER, mixed
from spokestar.llm.shingles import set_number, shingle_set
from spokestar.llm.storage import store

#: Counters of the sketch that tells rare shingles from frequent ones.
COUNTERS, BLOCK = 1 << 22, 1 << 16
#: Counters are kept as levels, eight for each doubling.
LEVELS = 8
#: Sets that are compared with each other in one block.
BLOCK_SETS = 500


def counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(42)).astype(np.int64)


def texts_of(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch["text"].cast(pa.binary()).to_pylist()


def describe(words: int):
    """A row for each document, and at the end of a task its shingle counts in blocks."""
    names = ["doc_id", "set_id", "size", "bitmap", "block", "counts"]
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            sets = [shingle_set(text, words) for text in texts_of(batch)]
            counts += np.bincount(counter(np.concatenate(sets)), minlength=COUNTERS).astype(np.uint32)
            none = [None] * len(sets)
            columns = (batch["doc_id"], [set_number(s) if len(s) else None for s in sets], [len(s) for s in sets],
                       [bitmap(s).tobytes() if len(s) else None for s in sets], none, none)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)
        if counts.any():
            blocks = counts.reshape(-1, BLOCK)
            none = [None] * len(blocks)
            columns = (none, none, none, none, range(len(blocks)), [b.tobytes() for b in blocks])
            yield pa.RecordBatch.from_arrays([pa.array(list(x), kind) for x, kind in zip(columns, kinds)], names)
    return run


def rarity(described: DataFrame) -> np.ndarray:
    """Level of each counter over all documents: a fixed number of small values."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        yield pd.DataFrame({"block": list(totals), "counts": [np.minimum(t, 2 ** 32 - 1).astype(np.uint32).tobytes() for t in totals.values()]})

    layout = "block int, counts binary"
    # Each task adds up what it reads, so no number of tasks fills the memory.
    sums = (described.where("block IS NOT NULL").select("block", "counts").mapInPandas(add, layout)
            .repartition("block").mapInPandas(add, layout))
    levels = np.zeros(COUNTERS, np.uint8)
    for row in sums.toLocalIterator():
        counts = np.frombuffer(row["counts"], np.uint32)
        levels[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.minimum(255, np.rint(LEVELS * np.log2(1.0 + counts)))
    return levels


def light_size(levels: np.ndarray, percent: int) -> int:
    """Largest set for which pairs of rare shingles cost no more than scanning their lists.

    A set with ``p`` rare shingles has ``p * (p + 1) / 2`` pairs, or ``p``
    lists with as many entries as a rare shingle typically has.
    """
    # Counters of one level are taken together, so that this needs little memory.
    counts = 2.0 ** (np.arange(256) / LEVELS) - 1
    total = (counts * sum(np.bincount(part, minlength=256) for part in np.array_split(levels, 64))).cumsum()
    rare = counts[np.searchsorted(total, total[-1] * (100 - percent) / 100)] if total[-1] else 0
    entries = max(1.0, rare - total[-1] / len(levels))
    size = 1
    while (size + 1) - needed(size + 1, percent) + 1 <= 2 * (1 + entries) - 1:
        size += 1
    return size


def needed(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any similar set."""
    return -(-size * percent // 100)


def room(size: str, other: str, percent: int) -> str:
    """How many first keys of a set can tell that it is similar to another of a given size."""
    return f"({size} - ({percent} * ({size} + {other}) + {99 + percent}) div {100 + percent} + 1)"


def join_keys(shingles: np.ndarray, levels: np.ndarray, light: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a set and their places in its order.

    Sets near the boundary get both kinds, and so do those that may share a
    single shingle with a similar set.
    """
    size = len(shingles)
    common = needed(size, percent)
    if common < 2 and percent > 50:  # similar to equal sets only
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    ranked = shingles[np.argsort(levels[counter(shingles)], kind="stable")]
    keys, places = [], []
    if size <= light:
        i, j = np.triu_indices(size - max(common, 2) + 2, 1)
        keys.append(mixed(ranked[i] * MULTIPLIER + ranked[j]))
        places.append(j - 1)
    if common < 2 or size >= needed(light + 1, percent):
        keys.append(ranked[:size - common + 1])
        places.append(np.arange(size - common + 1))
    return np.concatenate(keys), np.concatenate(places).astype(np.int32)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit for each value of the last binary digits of a shingle, at least two bits a shingle."""
    bits = np.zeros(1 << max(6, (2 * len(shingles) - 1).bit_length()), np.uint8)
    bits[shingles & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits).view(np.uint64)


def folded(bitmaps: np.ndarray, width: int) -> np.ndarray:
    """The same bitmaps as if made for smaller sets."""
    while bitmaps.shape[-1] > width:
        half = bitmaps.shape[-1] // 2
        bitmaps = bitmaps[..., :half] | bitmaps[..., half:]
    return bitmaps


def may_be_similar(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether a set can be similar to each of some others, whose bitmaps are the rows of ``others``.

    Each bit that only one of two sets has stands for a shingle that the other lacks.
    """
    width = min(len(own), others.shape[1])
    own, others = folded(own, width), folded(others, width)
    most = np.minimum(size - np.bitwise_count(own & ~others).sum(axis=1, dtype=np.int64),
                      sizes - np.bitwise_count(others & ~own).sum(axis=1, dtype=np.int64))
    return 100 * most >= percent * (size + sizes - most)


def possible_pairs(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a, b`` whose bitmaps leave it open whether their sets are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[name].to_pylist() for name in ("x", "x_size", "y", "y_size")))
            keep = [bool(may_be_similar(np.frombuffer(x, np.uint64), x_size, np.frombuffer(y, np.uint64)[None], np.array([y_size]), percent)[0])
                    for x, x_size, y, y_size in rows]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = lambda end, name: bitmaps.select(F.col("set_id").alias(end), F.col("bitmap").alias(name), F.col("size").alias(f"{name}_size"))
    return (pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", "b", "x", "x_size", "y", "y_size")
            .mapInArrow(compare, "a long, b long"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a, b`` whose sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = lambda end, name: sets.select(F.col("set_id").alias(end), F.col("shingles").alias(name))
    return (pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(compare, "a long, b long"))


def in_blocks(rows: DataFrame, compare, layout: str) -> DataFrame:
    """Apply ``compare(strays, others)`` to the strays of each cluster and all its sets.

    ``rows`` has ``cluster, set_id, component`` and what is to be compared; sets
    of another component than the cluster's are its strays.  A task takes one
    block of sets and one block of strays at a time.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "block"):
            asks = group["asks"].to_numpy()
            if asks.any() and not asks.all():
                yield from compare(group[asks], group[~asks])

    stray = F.col("component") != F.col("cluster")
    sizes = (rows.groupBy(F.col("cluster").alias("of_cluster"))
             .agg(F.ceil(F.count_if(stray) / BLOCK_SETS).cast("int").alias("stray_parts"),
                  F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("set_parts")))
    placed = rows.join(sizes, F.col("cluster") == F.col("of_cluster"))

    def dealt(placed: DataFrame, asks: bool) -> DataFrame:
        own, other = ("stray_parts", "set_parts") if asks else ("set_parts", "stray_parts")
        part, mine = F.explode(F.sequence(F.lit(0), F.col(other) - 1)), F.pmod(F.hash("set_id"), F.col(own))
        places = (mine, F.col("part")) if asks else (F.col("part"), mine)
        return placed.withColumn("part", part).select(F.xxhash64("cluster", *places).alias("block"), F.lit(asks).alias("asks"), *rows.columns)

    placed = placed.where("stray_parts > 0")
    return (dealt(placed.where(stray), True).union(dealt(placed, False)).repartition("block").sortWithinPartitions("block")
            .mapInPandas(run, layout))


def possible_in_clusters(rows: DataFrame, percent: int) -> DataFrame:
    """The rows ``cluster, set_id, component`` whose sets may be similar to a stray of their cluster, or are such strays.

    ``rows`` also has ``size`` and ``bitmap``.
    """
    def compare(strays: pd.DataFrame, others: pd.DataFrame) -> Iterator[pd.DataFrame]:
        asked, met = np.zeros(len(strays), bool), np.zeros(len(others), bool)
        components, sizes, widths = others["component"].to_numpy(), others["size"].to_numpy(np.int64), others["bitmap"].str.len().to_numpy()
        for width in np.unique(widths):
            same = np.flatnonzero(widths == width)
            bitmaps = np.frombuffer(b"".join(others["bitmap"].iloc[same]), np.uint64).reshape(len(same), -1)
            for i, (component, size, own) in enumerate(zip(strays["component"], strays["size"], strays["bitmap"])):
                fits = (percent * np.maximum(size, sizes[same]) <= 100 * np.minimum(size, sizes[same])) & (components[same] != component)
                near = np.flatnonzero(fits)
                if len(near):
                    near = near[may_be_similar(np.frombuffer(own, np.uint64), size, bitmaps[near], sizes[same[near]], percent)]
                    asked[i] |= len(near) > 0
                    met[same[near]] = True
        yield pd.concat([strays[asked], others[met]])[["cluster", "set_id", "component"]]

    return in_blocks(rows, compare, "cluster long, set_id long, component long").distinct()


def similar_in_clusters(rows: DataFrame, percent: int) -> DataFrame:
    """Similar pairs ``a, b`` between the strays of each cluster and its other sets, one for each component that a stray meets.

    ``rows`` has ``cluster, set_id, component`` and ``shingles``.  The inverted
    lists of a block of sets are scanned for each stray.
    """
    def compare(strays: pd.DataFrame, others: pd.DataFrame) -> Iterator[pd.DataFrame]:
        sets = [np.frombuffer(x, np.uint64) for x in others["shingles"]]
        sizes = np.array([len(x) for x in sets])
        flat = np.concatenate(sets)
        order = np.argsort(flat)
        flat, owner = flat[order], np.repeat(np.arange(len(sets)), sizes)[order]
        ids, components = others["set_id"].to_numpy(), others["component"].to_numpy()
        for set_id, component, shingles in zip(strays["set_id"], strays["component"], strays["shingles"]):
            own = np.frombuffer(shingles, np.uint64)
            begin, end = np.searchsorted(flat, own), np.searchsorted(flat, own, side="right")
            length = end - begin
            entries = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
            shared = np.bincount(owner[entries], minlength=len(sets))
            near = np.flatnonzero((100 * shared >= percent * (sizes + len(own) - shared)) & (components != component))
            if len(near):
                yield pd.DataFrame({"a": set_id, "b": ids[near[np.unique(components[near], return_index=True)[1]]]})

    return in_blocks(rows, compare, "a long, b long")


def link_similar(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """Groups of similar documents: ``doc_id, n_shingles, component_id``.

    ``docs`` has ``doc_id``, a whole number, and ``text``; other columns are
    ignored.  Two documents link if their shared shingles make up at least
    ``percent`` of all shingles of either.  ``component_id`` is the smallest
    ``doc_id`` reachable by links.

    Documents with equal sets are joined as one.  In a list of many similar
    sets, each is first compared with one leader; only sets that are still
    apart are then compared with each other, so copies cost no pairs.

    NULL texts and texts without words have no shingles and link with
    nothing.  Repeated rows are returned each time; an empty table gives an
    empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = store(texts.mapInArrow(describe(words), "doc_id long, set_id long, size int, bitmap binary, block int, counts binary"), "shingle-sets")
    members = described.where("block IS NULL").select("doc_id", "set_id", "size")
    levels = rarity(described)
    light = light_size(levels, percent)
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies in one task need no keys of their own
        for batch in batches:
            sets = {set_number(s): s for s in (shingle_set(text, words) for text in texts_of(batch)) if len(s)}
            sets = {number: s for number, s in sets.items() if number not in seen}
            seen.update(sets)
            keys = [join_keys(s, shared.value, light, percent) for s in sets.values()]
            counts = [len(k) for k, _ in keys]
            if sum(counts):
                columns = (np.concatenate([k for k, _ in keys]).view(np.int64), np.repeat(np.array(list(sets), np.int64), counts),
                           np.repeat(np.array([len(s) for s in sets.values()], np.int32), counts), np.concatenate([p for _, p in keys]))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "set_id", "size", "place"])

    def fits(a: str, b: str) -> str:
        """Whether two entries of a list, with these column prefixes, may belong to similar sets."""
        return (f"{percent} * greatest({a}size, {b}size) <= 100 * least({a}size, {b}size) AND "
                f"{a}place < {room(a + 'size', b + 'size', percent)} AND {b}place < {room(b + 'size', a + 'size', percent)}")

    in_list = Window.partitionBy("key")
    smallest = f"greatest(smallest, ({percent} * size + 99) div 100)"
    lists = store(
        texts.mapInArrow(keyed, "key long, set_id long, size int, place int").repartition("key")
        .withColumn("smallest", F.min("size").over(in_list))
        .where(f"place < {room('size', smallest, percent)}")
        .withColumn("lead", F.min(F.struct("set_id", "size", "place")).over(in_list))
        .withColumn("last", F.max("set_id").over(in_list))
        .where("lead.set_id < last").select("key", "set_id", "size", "place", "lead")
        .distinct(), "shingle-lists")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["set_id"], pa.array([shingle_set(text, words).tobytes() for text in texts_of(batch)], pa.binary())],
                ["set_id", "shingles"])

    firsts = members.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"))

    def sets_for(ids: DataFrame) -> DataFrame:
        """The shingles of some sets; only their texts are read again."""
        wanted = firsts.join(ids.distinct(), "set_id")
        return store(texts.join(wanted, F.col("doc_id") == F.col("first_doc")).select("set_id", "text")
                     .mapInArrow(sets_of, "set_id long, shingles binary"), "shingle-hashes")

    def bitmaps_for(ids: DataFrame) -> DataFrame:
        wanted = firsts.join(ids.distinct(), "set_id").select(F.col("set_id").alias("of_set"), "first_doc")
        return (described.where("set_id IS NOT NULL")
                .join(wanted, (F.col("set_id") == F.col("of_set")) & (F.col("doc_id") == F.col("first_doc")))
                .select("set_id", "size", "bitmap"))

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("set_id"))

    # First, each set meets the leader that it shares most lists with.
    led = (lists.where("set_id <> lead.set_id").where(fits("", "lead."))
           .groupBy("set_id", F.col("lead.set_id").alias("lead")).agg(F.count("*").alias("hits"))
           .groupBy(F.col("set_id").alias("b")).agg(F.max_by("lead", F.struct("hits", "lead")).alias("a")))
    led = store(led.select("a", "b"), "shingle-pairs")
    led = store(possible_pairs(led, bitmaps_for(ends(led)), percent), "shingle-pairs")
    links = store(similar_pairs(led, sets_for(ends(led)), percent), "shingle-links")

    # Then sets that are still apart from the main component of a list meet
    # all sets in lists of that component.
    components = connected_components(links)
    placed = (lists.join(components, F.col("set_id") == F.col("node"), "left")
              .select("key", "set_id", F.coalesce("component", "set_id").alias("component")))
    mains = (placed.groupBy("key", "component").agg(F.count("*").alias("sets"))
             .groupBy("key").agg(F.max_by("component", F.struct("sets", "component")).alias("main"), F.count("*").alias("components"))
             .where("components > 1").select("key", "main"))
    apart = store(placed.join(mains, "key").select(F.col("main").alias("cluster"), "set_id", "component").distinct(), "shingle-clusters")
    apart = store(possible_in_clusters(apart.join(bitmaps_for(apart.select("set_id")), "set_id"), percent), "shingle-clusters")
    links = links.union(store(similar_in_clusters(apart.join(sets_for(apart.select("set_id")), "set_id"), percent), "shingle-links"))

    # Components of sets become components of documents.
    placed = (firsts.join(connected_components(links), F.col("set_id") == F.col("node"), "left")
              .select(F.col("set_id").alias("of_set"), "first_doc", F.coalesce("component", "set_id").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = placed.join(smallest, "component").select("of_set", "component_id")
    return (members.join(named, F.col("set_id") == F.col("of_set"), "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
