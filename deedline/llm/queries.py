"""The corpus operators applied to a folder of Parquet tables.

Each function takes a SparkSession and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.llm.filter_audit import audit_filters
from deedline.llm.language_id import identify_languages, learn_languages
from deedline.llm.license_scan import scan_licenses
from deedline.llm.line_dedup import dedup_lines
from deedline.llm.mixing import mix_sources
from deedline.llm.near_duplicates import near_duplicate_groups
from deedline.llm.packing import pack_documents
from deedline.llm.page_text import main_text
from deedline.llm.quality import score_quality
from deedline.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 5, 2, 1 takes."""
    mixed = mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that repeat across them, and how many each lost."""
    return dedup_lines(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    found = nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
    return found.select("query_id", "rank", "vec_id", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the three quarters that are not held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and whether it is good enough to keep."""
    scored = score_quality(_table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024."""
    return pack_documents(_table(spark, folder, "documents"), room=1024, end_id=2)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and where."""
    return scan_licenses(_table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; one of each group is kept."""
    return near_duplicate_groups(_table(spark, folder, "documents"), width=2, percent=80)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each source, for all orders in which they may run."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
