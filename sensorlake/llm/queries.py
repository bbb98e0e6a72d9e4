"""Ready-made queries over a folder of tables: each applies one operator to a whole table.

Every function takes a session and the folder that holds ``<table>.parquet``.  Vocabulary
files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (byte_bpe, filter_audit, importance_selection, jaccard_join, license_scan,
                            line_dedup, main_text, quality_rules, simhash, source_mixing, token_counts, vector_search)
from sensorlake.session import read_table

QUERY_EVERY = 50  # embeddings whose id is a multiple of this are searched for


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product with every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    queries = vectors.filter(F.col("vec_id") % F.lit(QUERY_EVERY) == F.lit(0))
    return vector_search.top_k(vectors, queries)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    trusted = quality_rules.trusted_documents(read_table(spark, data_dir, "labels"))
    return quality_rules.judge(read_table(spark, data_dir, "documents"), trusted)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every document without lines that repeat an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def trusted_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document, and whether the draw keeps it."""
    trusted = quality_rules.trusted_documents(read_table(spark, data_dir, "labels"))
    return importance_selection.select_by_importance(read_table(spark, data_dir, "documents"), trusted)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in all documents."""
    return license_scan.find_licenses(read_table(spark, data_dir, "documents"), license_scan.known_notices(spark))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five document filters removes in every order, for each language."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))
