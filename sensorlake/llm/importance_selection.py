"""Classify documents by importance resampling: keep those most like trusted text.

Two generative models of hashed n-grams, one of trusted text and one of the raw corpus, give
every document a log importance weight.  Adding Gumbel noise to the weights and taking the k
largest draws k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.hashed_ngrams import log_ratio_model, sum_log_ratios, words
from sensorlake.session import saved

LEAST_LOG_RATIO = -0.3  # mean log ratio of a document that counts as like trusted text
PRIOR_NGRAMS = 20  # neutral n-grams added to each document, so that short ones stay near 0
TYPICAL_NGRAMS = 200  # n-grams that every document's weight counts for, whatever its length
BINS = 1024
RANKED_AT_ONCE = 10_000  # rows at the cutoff that are ranked one by one


def smallest_kept(scores: DataFrame, k: int, score: str = "score") -> tuple[float, float]:
    """Bounds around the k-th largest score: at most ``RANKED_AT_ONCE`` rows lie in between.

    Counts the rows in equal bins, then again inside the bin that holds the k-th, until few
    enough are left or all that are left are equal.  Returns ``(low, high)``: rows above
    ``high`` are among the k largest, rows below ``low`` are not.
    """
    low, high = scores.agg(F.min(score), F.max(score)).first()
    while True:
        width = (high - low) / BINS
        inside = scores.filter((F.col(score) >= F.lit(low)) & (F.col(score) <= F.lit(high)))
        if width <= 0 or low + width == low or inside.count() <= RANKED_AT_ONCE:
            return low, high
        place = F.least(F.floor((F.col(score) - F.lit(low)) / F.lit(width)), F.lit(BINS - 1))
        edges = inside.groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(score).alias("low"), F.max(score).alias("high")).collect()
        above = scores.filter(F.col(score) > F.lit(high)).count()
        for edge in sorted(edges, key=lambda e: -e["bin"]):
            if above + edge["n"] >= k:
                if (edge["low"], edge["high"]) == (low, high):
                    return low, high
                low, high = edge["low"], edge["high"]
                break
            above += edge["n"]


def take_largest(scores: DataFrame, k: int, id_col: str, score: str = "score") -> DataFrame:
    """``scores`` with ``kept``: whether a row is among the k largest, ties to smaller ids."""
    if k <= 0:
        return scores.withColumn("kept", F.lit(False))
    if k >= scores.filter(F.col(score).isNotNull()).count():
        return scores.withColumn("kept", F.col(score).isNotNull())
    low, high = smallest_kept(scores, k, score)
    above = scores.filter(F.col(score) > F.lit(high)).count()
    between = scores.filter((F.col(score) >= F.lit(low)) & (F.col(score) <= F.lit(high)))
    last = (between.orderBy(F.desc(score), id_col, "row_id").select(score, F.col(id_col), "row_id")
            .limit(k - above).agg(F.max(F.struct((-F.col(score)).alias("s"), F.col(id_col).alias("i"),
                                                 F.col("row_id").alias("r"))).alias("last")).first()["last"])
    return scores.withColumn("kept", F.coalesce(
        F.struct((-F.col(score)).alias("s"), F.col(id_col).alias("i"), F.col("row_id").alias("r"))
        <= F.struct(F.lit(last["s"]).cast("double").alias("s"),
                    F.lit(last["i"]).cast(scores.schema[id_col].dataType).alias("i"),
                    F.lit(last["r"]).cast("long").alias("r")), F.lit(False)) & F.col(score).isNotNull())


def select_by_importance(docs: DataFrame, trusted_ids: DataFrame, k: int | None = None,
                         seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``k`` documents in proportion to their likeness to trusted text.

    One row for each row of ``docs``: ``id_col``, ``log_ratio`` (mean of an n-gram, shrunk
    toward 0 for short texts), ``log_weight``, ``score`` (with noise) and ``kept``.  Without
    ``k``, as many are drawn as have a mean of ``LEAST_LOG_RATIO`` or more.  NULL and empty
    texts have NULL scores and are never kept.  Noise depends on the id and ``seed`` alone,
    so reruns agree.  Equal scores go to smaller ids.
    """
    model = log_ratio_model(docs, trusted_ids, id_col, text_col)
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col),
                        words(F.col(text_col)).alias("words"))
    padded = texts.select("row_id", id_col, (F.size("words") > F.lit(0)).alias("has_words"),
                          F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit(""))).alias("words"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    scored = (sum_log_ratios(padded, "words", model)
              .withColumn("log_ratio", F.when(F.col("has_words"), F.col("log_ratio")
                                              / (F.col("ngrams") + F.lit(PRIOR_NGRAMS))))
              .withColumn("log_weight", F.col("log_ratio") * F.lit(TYPICAL_NGRAMS))
              .withColumn("score", F.col("log_weight") - F.log(-F.log(uniform)))
              .select("row_id", id_col, "log_ratio", "log_weight", "score"))
    scored = saved(scored)
    if k is None:
        k = scored.filter(F.col("log_ratio") >= F.lit(LEAST_LOG_RATIO)).count()
    return take_largest(scored, k, id_col).drop("row_id")
