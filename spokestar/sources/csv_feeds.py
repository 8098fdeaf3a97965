"""CSV feeds in the source delivery format.

The source system delivers each feed as one CSV file with one header line,
comma separated fields, ``"`` as the enclosure with inner quotes doubled, the
bare word ``NULL`` for a missing value and CRLF line ends.  Columns bind by
position, so header names are not checked against the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokestar.sources.feed_lines import read_feed_lines

MALFORMED = "_malformed"
LINE_END = "\r\n"

# Source delivery format of a feed file.  Values are taken verbatim:
# leading and trailing spaces, tabs and carriage returns are data.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "NULL",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_csv_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every line of a feed: ``line``, its fields as ``fields``, and whether it is ``malformed``.

    Fields bind to columns by position.  A line is malformed if a field doesn't
    fit its declared type, or if there are fewer or more fields than columns.
    """
    columns = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), f"{MALFORMED} string"])
    options = {**CSV_OPTIONS, "header": "false", "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED}
    return (read_feed_lines(spark, path).withColumn("fields", F.from_csv("line", F.lit(columns), options))
            .select("line", "fields", F.col(f"fields.{MALFORMED}").isNotNull().alias("malformed")))


def read_csv_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a feed's well-formed lines, with its declared schema.

    :func:`rejected_lines` returns the others.
    """
    return parse_csv_feed(spark, path, schema).where("NOT malformed").select(*(f"fields.`{f.name}`" for f in schema))


def rejected_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The malformed lines of a feed, exactly as in the file: ``line``."""
    return parse_csv_feed(spark, path, schema).where("malformed").select("line")


def write_csv_feed(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a feed in the source delivery format.

    Fields holding the separator, a quote or a line break are enclosed in
    quotes with inner quotes doubled; an empty string is written as ``""``
    and a missing value as the bare ``NULL``; lines end with CRLF.  Each
    part file carries the header line.  ``single_file`` funnels the feed
    through one task and is meant for small feeds only.
    """
    fields = []
    for name in df.columns:
        text = F.col(f"`{name}`").cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.when(text.isNull(), "NULL").when((text == "") | text.rlike('[,"\r\n]'), quoted).otherwise(text))
    write_feed_lines(df.select(F.concat_ws(",", *fields).alias("line")), ",".join(df.columns), path, single_file)


def write_feed_lines(lines: DataFrame, header: str, path: str, single_file: bool = False) -> None:
    """Write the only column of ``lines`` as a feed, each part file with the ``header`` line."""
    starts_file = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = lines.coalesce(1) if single_file else lines
    (lines.select(F.concat(F.when(starts_file, header + LINE_END).otherwise(""), F.col(lines.columns[0])).alias("line"))
     .write.mode("overwrite").option("lineSep", LINE_END).text(path))


def compare_feed(table_name: str, source: DataFrame, read_back: DataFrame) -> DataFrame:
    """One row: rows read back, and source rows with no identical row read back.

    Rows are compared as multisets, so a row present twice in the source must
    be read back twice.  Either side is read once.
    """
    both = source.withColumn("_read", F.lit(0)).union(read_back.withColumn("_read", F.lit(1)))
    rows = both.groupBy(*source.columns).agg(F.sum("_read").alias("_found"), F.count("*").alias("_rows"))
    return rows.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_found"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.greatest(F.col("_rows") - 2 * F.col("_found"), F.lit(0))), F.lit(0)).cast("bigint")
        .alias("mismatched_rows"))
