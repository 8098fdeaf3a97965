"""Turn raw documents into a mixed and encoded training corpus.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents`` and, as the last column, a unique row
number by which stages tell rows apart: ``doc_id`` may be missing or repeated.
It is called ``row_id``, with underscores added if the documents have such a
column themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestar.llm.jaccard_join import link_similar
from spokestar.llm.phrase_dedup import remove_repeats
from spokestar.llm.piece_encoding import encode_texts
from spokestar.llm.quality_classifier import score_quality
from spokestar.llm.queries import piece_model, table
from spokestar.llm.source_mixing import WORD, mix_sources
from spokestar.llm.storage import store


def numbered(docs: DataFrame) -> DataFrame:
    """Add the row number: the ``doc_id``, or a number after all ids where that is missing or taken.

    So rows keep the order of their ids.
    """
    name, used = "row_id", {column.lower() for column in docs.columns}
    while name in used:
        name += "_"
    docs = store(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("stored_row")), "numbered-documents")
    ids = docs.select("doc.doc_id", "stored_row")
    first = (ids.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("of_id"))
             .agg(F.min("stored_row").alias("first_row"), F.count("*").alias("rows")).where("rows > 1"))
    taken = store(ids.join(first, F.col("doc_id") == F.col("of_id")).where("stored_row > first_row")
                  .select(F.col("stored_row").alias("taken_row")), "taken-ids")
    last = ids.agg(F.max("doc_id")).first()[0] or 0
    own_id = F.col("doc.doc_id").isNotNull() & F.col("taken_row").isNull()
    number = F.when(own_id, F.col("doc.doc_id").cast("long")).otherwise(F.lit(last + 1) + F.col("stored_row"))
    return docs.join(taken, F.col("stored_row") == F.col("taken_row"), "left").select("doc.*", number.alias(name))


def row_number(docs: DataFrame) -> Column:
    return F.col(docs.columns[-1])


def by_row(docs: DataFrame) -> DataFrame:
    """Documents under their row number in place of their ``doc_id``."""
    return docs.withColumn("doc_id", row_number(docs))


def with_rows(docs: DataFrame) -> DataFrame:
    """Documents as ``doc`` and ``row``, so that no column clashes with those of a table to join."""
    return docs.select(F.struct("*").alias("doc"), row_number(docs).alias("row"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose row number is not a ``doc_id`` among those dropped."""
    return with_rows(docs).join(dropped.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Number all rows and drop those that the quality classifier, learned from all labels, rejects."""
    docs = numbered(docs)
    labels = table(spark, folder, "labels").select("doc_id", "quality").join(docs.select("doc_id", row_number(docs).alias("row")), "doc_id")
    scored = score_quality(by_row(docs), labels.select(F.col("row").alias("doc_id"), "quality"))
    return without(docs, scored.where("predicted = 0"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of each set of repeated rows."""
    similar = link_similar(by_row(docs)).where("component_id <> doc_id").select("doc_id")
    # Texts without words are similar to nothing, but their rows can repeat too.
    wordless = docs.where(F.col("text").isNull() | ~F.col("text").rlike(WORD))
    first = wordless.groupBy(*docs.columns[:-1]).agg(F.min(row_number(docs)).alias("first_row")).select("first_row")
    repeated = (wordless.select(row_number(docs).alias("doc_id"))
                .join(first, F.col("doc_id") == F.col("first_row"), "left_anti"))
    return without(docs, similar.union(repeated))


def whole_characters(kept: Column) -> Column:
    """The text of some bytes without characters that were cut in half.

    Those become replacement characters, so genuine ones are escaped meanwhile.
    """
    replaced = lambda text, old, new: F.replace(text, F.lit(old), F.lit(new))
    escaped = replaced(replaced(kept.cast("string"), "\x01", "\x01a"), "\ufffd", "\x01b")
    whole = replaced(F.make_valid_utf8(escaped), "\ufffd", "")
    return replaced(replaced(whole, "\x01b", "\ufffd"), "\x01a", "\x01")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out that an earlier document has; characters cut in half go too.

    Texts without such a passage stay as they are, NULL and empty ones included.
    """
    cut = (remove_repeats(by_row(docs)).where("n_removed > 0")
           .select(F.col("doc_id").alias("cut_row"), whole_characters(F.col("kept")).alias("left")))
    text = F.when(F.col("cut_row").isNull(), F.col("doc.text")).otherwise(F.col("left"))
    columns = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return (with_rows(docs).join(cut, F.col("row") == F.col("cut_row"), "left")
            .select(*(columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns)))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights; those without words are left out."""
    copies = mix_sources(by_row(docs)).where("copies > 0").select(F.col("doc_id").alias("mixed_row"), "copies")
    return (with_rows(docs).join(copies, F.col("row") == F.col("mixed_row"))
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of each document, once for each copy."""
    return encode_texts(docs, piece_model())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", drop_repeated_passages),
    ("mixing sources to target weights", mix_by_source),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
