"""Lines of CSV feeds, whole and exactly as delivered.

A quoted value may hold line breaks, so whether a line break ends a record
depends on all quotes before it.  Files are still read in pieces: a first look
counts the lines of each piece with an odd number of quotes, which tells how
the next piece starts.  Each piece then puts its own records together.  Only
records that go on in another piece are brought together from several.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Whole records have only a text; parts of others name their file, their number in it and their piece.
RECORDS = "text string, file long, record long, piece long"
ODD_QUOTES = "(octet_length(text) - octet_length(replace(text, '\"', ''))) % 2 = 1"


def _whole_records(texts: pa.Array) -> pa.RecordBatch:
    size = len(texts)
    return pa.RecordBatch.from_arrays([texts, pa.nulls(size, pa.int64()), pa.nulls(size, pa.int64()), pa.nulls(size, pa.int64())],
                                      ["text", "file", "record", "piece"])


def _record_part(lines: list[str], record: int, file: int, piece: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"text": ["\n".join(lines)], "file": [file], "record": [record], "piece": [piece]})


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the records of each piece together, without the first line of the file.

    Odd lines open and close records in turn; all lines between belong to them.
    """
    current, odd_lines, lines, began_earlier = None, 0, [], False
    for batch in batches:
        begin = 0
        while begin < batch.num_rows:
            key = (batch["file"][begin].as_py(), batch["piece"][begin].as_py())
            same = pc.and_(pc.equal(batch["file"], key[0]), pc.equal(batch["piece"], key[1])).slice(begin)
            end = pc.index(same, False).as_py()
            part = batch.slice(begin, batch.num_rows - begin if end < 0 else end)
            begin += part.num_rows
            header = key != current and key[1] == 0
            if key != current:
                if lines:
                    yield _record_part(lines, odd_lines // 2, *current)
                current, odd_lines, lines = key, part["odd_before"][0].as_py(), []
                began_earlier = odd_lines % 2 == 1
            text = part["text"]
            odd = pc.bit_wise_and(pc.count_substring(text, '"'), 1).to_numpy(zero_copy_only=False) == 1
            counts = odd_lines + np.cumsum(odd)
            in_record = odd | (counts % 2 == 1)
            alone = ~in_record
            alone[0] &= not header
            yield _whole_records(text.filter(pa.array(alone)))
            whole = []
            for i in np.flatnonzero(in_record):
                if i or not header:
                    lines.append(text[i].as_py())
                if odd[i] and counts[i] % 2 == 0:
                    if began_earlier:
                        yield _record_part(lines, int(counts[i]) // 2 - 1, *current)
                    else:
                        whole.append("\n".join(lines))
                    lines, began_earlier = [], False
            if whole:
                yield _whole_records(pa.array(whole, pa.string()))
            odd_lines = int(counts[-1])
    if lines:
        yield _record_part(lines, odd_lines // 2, *current)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The records of a feed as text, one column ``line``, without closing line ends.

    ``path`` is a file or a folder of files, each with one header line, which is
    left out, as are blank lines.  Line breaks inside quotes are kept.
    """
    texts = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"), F.col("value").alias("text")))
    upto = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, 0)
    # One row for each piece, however many lines it has.
    pieces = (texts.groupBy("file", "piece").agg(F.count_if(F.expr(ODD_QUOTES)).alias("odd_lines"))
              .withColumn("odd_after", F.sum("odd_lines").over(upto)).withColumn("odd_before", F.col("odd_after") - F.col("odd_lines"))
              .withColumn("file_number", F.dense_rank().over(Window.orderBy("file")).cast("long")))
    joined = lambda some: (texts.join(F.broadcast(some.select("file", "piece", "file_number", "odd_before")), ["file", "piece"])
                           .select(F.col("file_number").alias("file"), "piece", "odd_before", "text").mapInArrow(_join_lines, RECORDS))
    several = (joined(pieces.where("odd_before % 2 = 1 OR odd_after % 2 = 1")).where("file IS NOT NULL").groupBy("file", "record")
               .agg(F.sort_array(F.collect_list(F.struct("piece", "text"))).alias("parts"))
               .select(F.array_join("parts.text", "\n").alias("text")))
    return (joined(pieces).where("file IS NULL").select("text").union(several)
            .selectExpr("if(endswith(text, '\r'), left(text, length(text) - 1), text) AS line").where("line <> ''"))
