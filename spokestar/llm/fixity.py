"""Compare replicas of a web archive by hash trees and locate what differs.

Every WARC record is hashed.  Records in one range of offsets of a file form a
node; nodes form the next larger range, up to whole files, groups of files and
the root.  Equal roots prove equal replicas.  Otherwise only the branches that
differ are followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestar.llm.storage import store

#: Bytes of the smallest range, and how many ranges or groups form the next.
RANGE_BYTES, FAN_OUT = 1 << 16, 64
#: Groups of files are told by the first hexadecimal digits of a hash of the name.
DIGITS = (4, 2, 0)
RANGES = 4


def warc_records(pages: DataFrame, file_pages: int = 1000) -> DataFrame:
    """Web pages as WARC response records: ``file, offset, record``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  A file holds a range of
    ``file_pages`` ids in their order; a NULL url or html is left empty.
    """
    body = F.coalesce("html", F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    before = Window.partitionBy("file").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return (pages.select("page_id", record.alias("record"))
            .withColumn("file", F.format_string("pages-%08d.warc", F.floor(F.col("page_id") / file_pages)))
            .withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)))
            .select("file", "offset", "record"))


def branch(level: int) -> Column:
    """Name of the node of a level that a record belongs to, from the columns ``file`` and ``offset``."""
    if level < RANGES:
        return F.concat_ws(":", "file", F.floor(F.col("offset") / (RANGE_BYTES * FAN_OUT ** level)).cast("string"))
    if level == RANGES:
        return F.col("file")
    return F.substring(F.md5("file"), 1, DIGITS[level - RANGES - 1])


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Hashes of all levels, records first and the root last.

    ``records`` has ``file``, ``offset`` and ``record``.  Each level has
    ``file`` and ``offset`` of its first record, ``node`` and ``hash``.
    """
    levels = [store(records.select("file", "offset", F.concat_ws(":", "file", F.col("offset").cast("string")).alias("node"),
                                   F.sha2(F.coalesce("record", F.lit("")).cast("binary"), 256).alias("hash")), "record-hashes")]
    for level in range(RANGES + 1 + len(DIGITS)):
        parts = F.sort_array(F.collect_list(F.struct("file", "offset", "hash")))
        levels.append(store(
            levels[-1].groupBy(branch(level).alias("node")).agg(parts.alias("parts"))
            .select(F.col("parts")[0]["file"].alias("file"), F.col("parts")[0]["offset"].alias("offset"), "node",
                    F.sha2(F.to_json("parts").cast("binary"), 256).alias("hash")), "range-hashes"))
    return levels


def locate_damage(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs: ``file, offset, state``.

    Both tables have ``file``, ``offset`` and ``record``; other columns are
    ignored.  ``state`` is ``changed``, ``missing`` in the replica or
    ``unexpected`` there.  A NULL record counts as empty.  Records that share
    file and offset are compared together and reported once.  Equal replicas,
    and empty tables, give an empty result.
    """
    trees = [hash_tree(records.where("file IS NOT NULL AND offset IS NOT NULL")) for records in (original, replica)]
    suspect: DataFrame | None = None
    for level in reversed(range(len(trees[0]))):
        left, right = (tree[level] for tree in trees)
        if suspect is not None:
            parent = branch(level)
            left, right = (side.join(suspect, parent == F.col("suspect"), "left_semi") for side in (left, right))
        left, right = (side.groupBy("node").agg(F.min("file").alias("file"), F.min("offset").alias("offset"),
                                                F.sort_array(F.collect_list("hash")).alias("hash")) for side in (left, right))
        differ = store(left.alias("l").join(right.alias("r"), "node", "full").where("NOT l.hash <=> r.hash").select(
            F.col("node").alias("suspect"), F.coalesce("l.file", "r.file").alias("file"), F.coalesce("l.offset", "r.offset").alias("offset"),
            F.when(F.col("r.hash").isNull(), "missing").when(F.col("l.hash").isNull(), "unexpected").otherwise("changed").alias("state")),
            "differing-hashes")
        suspect = differ.select("suspect")
        if differ.isEmpty():
            break
    return differ.select("file", "offset", "state")
