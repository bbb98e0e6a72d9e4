"""Prepare a corpus for training: from raw documents to token ids in five stages.

Documents of poor quality go, lines that repeat across the corpus are removed, one document
of each group of near-duplicates stays, sources are mixed to their target weights, and what
is left is encoded.  Each stage is a function of (spark, docs, data_dir); its result is
written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import byte_bpe, line_dedup, quality_rules, queries, simhash, source_mixing
from sensorlake.session import read_table, shared_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, a hash of id and text, so that rows with NULL or equal ids keep their own fate."""
    return docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  NULL and empty texts don't; every row is judged by itself."""
    rows = with_row_keys(docs)
    trusted = quality_rules.trusted_documents(read_table(spark, data_dir, "labels"))  # bounded by its own limit
    good = quality_rules.judge(rows, rows.join(F.broadcast(trusted), "doc_id", "left_semi").select("row").distinct(),
                               id_col="row").filter("kept").select("row").distinct()
    return rows.join(good, "row", "left_semi").select(*COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier line of the corpus.

    A text may end up empty; a NULL text becomes an empty one.  Rows with equal id and text keep the same lines.
    """
    return line_dedup.remove_repeated_lines(docs, keep=["lang", "source"]).select(
        "doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one without an id only if none has one.

    All texts without a word are one group.
    """
    rows = with_row_keys(docs)
    first = (simhash.near_duplicates(rows, id_col="row").select("row", "component_id").distinct()
             .join(rows.select("row", "doc_id").distinct(), "row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row")).alias("first"))
             .select(F.col("first.row").alias("row")))
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them.

    Texts without a word weigh nothing; a NULL source is a source of its own.  Rows with equal id and text
    are taken equally often.
    """
    rows = with_row_keys(docs)
    taken = (source_mixing.mix_sources(rows, id_col="row").groupBy("row")
             .agg(F.max("copies").alias("copies")).filter("copies > 0"))
    return (rows.join(taken, "row")
            .select(*COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every row; none for NULL and empty texts."""
    return byte_bpe.encode_texts(docs, queries.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of a data folder through all stages."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
