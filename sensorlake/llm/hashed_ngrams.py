"""Words, hashed n-grams and log-likelihood ratios of texts, as built-in expressions.

A model is a table of fixed size, whatever the size of the corpus: for every bucket that an
n-gram can hash to, the logarithm of how much likelier the bucket is in trusted text than in
the raw corpus.  N-grams here are single words, pairs of neighbours and
the last two characters of words, which tell about words too rare to be counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
PRIOR = 5.0  # n-grams that every bucket is taken to hold besides those counted
ASCII_WHITE_SPACE = "\t\n\x0b\x0c\r"  # and the space itself


def split_at_spaces(text: Column) -> Column:
    """Cut a text at every ASCII white space character; neighbours leave empty strings."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), ASCII_WHITE_SPACE,
                    F.coalesce(text, F.lit("")))
    return F.split(spaced, " ")


def words(text: Column) -> Column:
    """The words of a text in order: runs of other characters than ASCII white space."""
    return F.array_remove(split_at_spaces(text), "")


def explode_ngrams(df: DataFrame, words_col: str, buckets: int = BUCKETS) -> DataFrame:
    """One row for every n-gram of ``words_col``: its other columns and ``bucket``."""
    keep = [c for c in df.columns if c != words_col]
    neighbours = F.arrays_zip(F.col(words_col).alias("word"),
                              F.slice(words_col, F.lit(2), F.greatest(F.size(words_col), F.lit(1))).alias("next"))
    return (df.select(*keep, F.explode(neighbours).alias("gram"))
            .select(*keep, F.explode(F.array(
                F.xxhash64("gram.word"), F.xxhash64(F.right("gram.word", F.lit(2)), F.lit(0)),
                F.when(F.col("gram.next").isNotNull(), F.xxhash64("gram.word", "gram.next")))).alias("hash"))
            .filter(F.col("hash").isNotNull())
            .select(*keep, F.col("hash").bitwiseAND(F.lit(buckets - 1)).cast("int").alias("bucket")))


def log_ratio_model(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", buckets: int = BUCKETS, prior: float = PRIOR) -> DataFrame:
    """``bucket`` and ``log_ratio`` of every bucket.

    Raw counts cover every n-gram of ``docs``; trusted counts those of documents whose id is
    in ``trusted_ids``, which the caller keeps small enough to send to every executor.  Each
    task adds up its own counts first, so at most one row a bucket and task is shuffled.
    Both counts, the raw one scaled to the size of the trusted text, start from ``prior``, so
    that a ratio stays near 0 until there is evidence: a word that few documents have says
    little.  Without trusted documents every ratio is 0.
    """
    ids = F.broadcast(trusted_ids.select(F.col(trusted_ids.columns[0]).alias("_trusted")).distinct())
    texts = (docs.select(F.col(id_col).alias("_id"), words(F.col(text_col)).alias("words"))
             .join(ids, F.col("_id") == F.col("_trusted"), "left")
             .select(F.col("_trusted").isNotNull().cast("long").alias("trusted"), "words"))
    counts = (explode_ngrams(texts, "words", buckets).groupBy("bucket")
              .agg(F.count("*").alias("raw"), F.sum("trusted").alias("trusted")))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(counts, "bucket", "left").na.fill(0, ["raw", "trusted"])
    sums = counts.agg(F.sum("raw").alias("n_raw"), F.sum("trusted").alias("n_trusted"))
    expected = F.col("raw") * F.col("n_trusted") / F.greatest("n_raw", F.lit(1))
    return counts.join(F.broadcast(sums)).select("bucket", F.log(
        (F.col("trusted") + F.lit(prior)) / (expected + F.lit(prior))).alias("log_ratio"))


def sum_log_ratios(texts: DataFrame, words_col: str, model: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add up the model over each row's n-grams: other columns, ``ngrams``, ``log_ratio``.

    The other columns must tell rows apart.  All n-grams of a row are made in one task, which
    adds them up before anything is shuffled.  Rows without words are left out.
    """
    keep = [c for c in texts.columns if c != words_col]
    return (explode_ngrams(texts, words_col, buckets).join(F.broadcast(model), "bucket")
            .groupBy(*keep).agg(F.count("*").alias("ngrams"), F.sum("log_ratio").alias("log_ratio")))
