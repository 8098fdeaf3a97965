"""Store the token ids of a corpus as compressed files that are read in parallel.

A folder of token files holds two tables:

* ``frequencies``: how often each id occurs in the corpus (``id, count``);
* ``blocks``: runs of whole documents, coded by the range asymmetric numeral
  system with these frequencies.  A block says where its first id stands in the
  corpus, which documents it holds and how long they are, and has checkpoints
  and checksums (see :mod:`spokestar.llm.range_coding`).

Each block is decoded on its own, and so is each stretch between checkpoints:
a reader can fetch any range of ids without decoding the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokestar.llm.batches import light_slices, small_batches
from spokestar.llm.range_coding import Block, Frequencies, decode, encode
from spokestar.llm.storage import store
from spokestar.llm.word_tokenizer import WordTokenizer

#: A block is closed once it has so many ids.
BLOCK_IDS = 1 << 19
RUNS = "part int, before long, doc_ids array<long>, sizes array<int>, ids binary, counted array<struct<id: int, count: long>>"
FREQUENCIES = "id int, count long"
BLOCKS = ("first long, n_ids int, doc_ids array<long>, sizes array<int>, states binary, offsets array<long>, "
          "checksums array<long>, words binary, part int")


def tokenized_runs(tokenizer: str, end_id: int):
    """Ids of consecutive documents, and how many ids their partition has before them.

    The last run of a partition also tells how often each id occurs in all of them.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before, held = WordTokenizer.of_process(tokenizer), 0, 0
        docs, sizes, ids = [], [], []
        total = np.zeros(len(words.token_bytes), np.int64)

        def run(part: int, seen: np.ndarray) -> pa.RecordBatch:
            counts = pa.StructArray.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["id", "count"])
            row = ([part], [before], [np.concatenate(docs)], [np.concatenate(sizes)], [np.concatenate(ids).astype("<u4").tobytes()])
            columns = [pa.array(x, kind) for x, kind in zip(row, (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()))]
            return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays([0, len(counts)], counts)],
                                              ["part", "before", "doc_ids", "sizes", "ids", "counted"])

        for batch in light_slices(batches, "text", limit=2 << 20):
            if held >= BLOCK_IDS:
                yield run(part, np.zeros(0, np.int64))
                before, held = before + held, 0
                docs, sizes, ids = [], [], []
            part = batch["part"][0].as_py()
            found, counts = words.encode(batch["text"])
            ids.append(np.insert(found, np.cumsum(counts), end_id))
            sizes.append(counts + 1)
            docs.append(np.array(batch["doc_id"].to_pylist(), object))
            held += len(ids[-1])
            more = np.bincount(ids[-1], minlength=len(total))
            more[:len(total)] += total
            total = more
        if ids:
            yield run(part, np.flatnonzero(total))
        pa.default_memory_pool().release_unused()
    return tokenize


def id_frequencies(counts: DataFrame) -> Frequencies:
    """The coding table; it has at most one row for each id of the vocabulary."""
    rows = counts.toPandas()
    dense = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    dense[rows["id"]] = rows["count"]
    return Frequencies(dense)


def encoded_blocks(table: Frequencies):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                block = encode(np.frombuffer(one["ids"][0].as_buffer(), "<u4"), table)
                values = {"first": one["first"], "n_ids": pa.array([block.count], pa.int32()), "doc_ids": one["doc_ids"], "sizes": one["sizes"],
                          "states": pa.array([block.states.astype("<u8").tobytes()], pa.binary()),
                          "offsets": pa.array([block.offsets], pa.list_(pa.int64())), "checksums": pa.array([block.checksums], pa.list_(pa.int64())),
                          "words": pa.array([block.words.astype("<u4").tobytes()], pa.binary()), "part": one["part"]}
                yield pa.RecordBatch.from_pydict(values)
    return code


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``docs`` and write their ids to the new folder ``path``.

    ``docs`` has ``doc_id``, a whole number, and ``text``; other columns are
    ignored.  ``tokenizer`` is the file of a byte-level BPE tokenizer.  Ids are
    stored in the order of ``doc_id``, and ``end_id`` follows each document.

    NULL and empty texts have the end id only.  Rows without ``doc_id`` come
    first.  Repeated rows are stored each time, next to each other.  Without
    rows the files are empty.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("part", F.spark_partition_id()))
    with small_batches(docs.sparkSession):
        runs = store(ordered.mapInArrow(tokenized_runs(tokenizer, end_id), RUNS), "token-runs")
    (runs.select(F.inline("counted")).groupBy("id").agg(F.sum("count").alias("count"))
     .coalesce(1).write.parquet(f"{path}/frequencies"))
    table = id_frequencies(docs.sparkSession.read.schema(FREQUENCIES).parquet(f"{path}/frequencies"))
    # One row for each task that encoded texts.
    parts = runs.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)).alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("offset"))
    (runs.join(F.broadcast(offsets), "part").withColumn("first", F.col("offset") + F.col("before"))
     .select("part", "first", "doc_ids", "sizes", "ids").mapInArrow(encoded_blocks(table), BLOCKS)
     .sortWithinPartitions("part", "first").write.partitionBy("part").parquet(f"{path}/blocks"))


def stored_block(row: dict) -> Block:
    """A block from the columns that it is stored in."""
    offsets = np.array(row["offsets"], np.int64)
    return Block(row["n_ids"], np.frombuffer(row["states"], "<u8").reshape(len(offsets), -1), offsets,
                 np.array(row["checksums"], np.int64), np.frombuffer(row["words"], "<u4"))


def _stored(spark: SparkSession, path: str) -> tuple[DataFrame, Frequencies]:
    return (spark.read.schema(BLOCKS).parquet(f"{path}/blocks"),
            id_frequencies(spark.read.schema(FREQUENCIES).parquet(f"{path}/frequencies")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode all documents of a folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before, ``n_tokens`` includes the
    end id, and ``ids`` holds little-endian unsigned 32-bit integers.  A damaged
    block stops the job with an error.
    """
    blocks, table = _stored(spark, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                _, ids = decode(stored_block(block), table)
                sizes = np.array(block["sizes"], np.int64)
                edges = np.append(0, np.cumsum(sizes))
                texts = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([pa.array(block["doc_ids"], pa.int64()), pa.array(block["first"] + edges[:-1]), pa.array(sizes), texts],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def read_token_range(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The ids at places ``first`` to ``last`` of the corpus, the latter excluded: ``place, id``.

    Only blocks that overlap the range are read, and only from the checkpoint
    before it to the one behind it.
    """
    blocks, table = _stored(spark, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                low, high = max(0, first - block["first"]), min(block["n_ids"], last - block["first"])
                at, ids = decode(stored_block(block), table, low, high)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(low, high) + block["first"]), pa.array(ids[low - at:high - at], pa.int32())],
                                                 ["place", "id"])

    return blocks.where((F.col("first") < last) & (F.col("first") + F.col("n_ids") > first)).mapInArrow(read, "place long, id int")
