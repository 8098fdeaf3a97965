"""The operators applied to the tables of a folder.

Each function takes a Spark session and the folder that holds the Parquet
tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestar.llm.collocations import mine_collocations
from spokestar.llm.hard_negatives import mine_hard_negatives
from spokestar.llm.jaccard_join import link_similar
from spokestar.llm.language_id import identify_languages
from spokestar.llm.lattice_dedup import link_near_vectors
from spokestar.llm.phrase_dedup import remove_repeats
from spokestar.llm.piece_encoding import decode_pieces, encode_texts
from spokestar.llm.quality_classifier import score_quality
from spokestar.llm.source_mixing import mix_sources
from spokestar.llm.token_files import read_token_files, write_token_files
from spokestar.llm.top_products import top_products
from spokestar.llm.url_filter import judge_urls
from spokestar.session import new_workspace


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(doc_id: Column, folds: int) -> Column:
    """Number of the fold that a document belongs to, from its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from the labels of four folds out of five."""
    learned = table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return (score_quality(table(spark, folder, "documents"), learned)
            .withColumn("held_out", fold(F.col("doc_id"), 5) == 0))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that a mix of all sources by weight takes."""
    return mix_sources(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page by its URL."""
    return judge_urls(table(spark, folder, "pages"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector among near duplicates."""
    return link_near_vectors(table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each one belongs to."""
    return link_similar(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three folds out of four."""
    docs = table(spark, folder, "documents")
    learned = docs.where(fold(F.col("doc_id"), 4) != 2)
    return identify_languages(docs, learned, piece_model()).withColumn("held_out", fold(F.col("doc_id"), 4) == 2)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and the text that they decode to."""
    encoded = encode_texts(table(spark, folder, "documents"), piece_model())
    return decode_pieces(encoded.withColumn("n_pieces", F.size("pieces")), piece_model())


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from token files."""
    path = new_workspace(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_collocations(table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector counts under the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, label)
