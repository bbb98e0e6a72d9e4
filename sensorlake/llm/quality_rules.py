"""Quality rules for documents: repetition and length, then likeness to trusted text.

Everything is built-in expressions.  A document that passes the basic rules is kept when its
n-grams are, on average, not much less likely in trusted text than in the corpus as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.hashed_ngrams import log_ratio_model, split_at_spaces, sum_log_ratios

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words of a window; a power of two
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Mean log ratio of an n-gram below which a document is rejected.  Documents like the trusted
# ones lie around zero and vary by a quarter at most; symbol-ridden or shouted text is below -1.
LEAST_LOG_RATIO = -0.3
MOST_TRUSTED = 20_000  # trusted documents that the model is fitted on


def bind(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more, the first included.

    Windows are compared by 64-bit hashes, built by joining neighbours of half the width.
    """
    def widen(hashes: Column, width: int) -> Column:
        return bind(hashes, lambda h: F.transform(
            h, lambda x, i: F.xxhash64(x, F.get(h, i + F.lit(width)))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for width in (1 << k for k in range(WINDOW.bit_length() - 1)):
        hashes = widen(hashes, width)
    windows = F.slice(hashes, F.lit(1), F.greatest(F.size(words) - F.lit(WINDOW - 1), F.lit(0)))

    def covered(w: Column) -> Column:
        order = F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(order, lambda o: F.array_sort(F.transform(
            F.filter(o, lambda x, i: x["h"].eqNullSafe(F.get(o, i + F.lit(1))["h"])
                     | x["h"].eqNullSafe(F.get(o, i - F.lit(1))["h"])),
            lambda x: x["i"])))
        return bind(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(
                F.coalesce(F.get(s, i + F.lit(1)) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    return bind(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long")))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda t: t.rlike(r"[^ \t-\r]"))
    return bind(lines, lambda t: (F.size(t) - F.size(F.array_distinct(t))).cast("long"))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Basic measures of every text, its ``words`` and a ``row_id`` that tells rows apart.

    Adds ``n_words``, ``word_chars`` (their characters), ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed``.  A NULL text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SYMBOLS, text)
    parts = docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(id_col), split_at_spaces(text).alias("parts"),
        F.length(text).cast("long").alias("chars"),
        (F.length(text) - F.length(plain)).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"))
    measured = parts.select(
        "row_id", id_col, F.array_remove("parts", "").alias("words"),
        (F.col("chars") - F.size("parts") + F.lit(1)).alias("word_chars"), "n_symbols", "n_dup_lines")
    measured = measured.select(
        "row_id", id_col, "words", F.size("words").cast("long").alias("n_words"), "word_chars",
        "n_symbols", "n_dup_lines", repeated_words(F.col("words")).alias("n_repeat_words"))
    return measured.withColumn(
        "base_failed", (F.col("n_words") < F.lit(LEAST_WORDS))
        | (F.col("n_repeat_words") * F.lit(100) > F.col("n_words") * F.lit(MOST_REPEATED_PERCENT)))


def trusted_documents(labels: DataFrame, limit: int = MOST_TRUSTED) -> DataFrame:
    """Ids of labelled good documents, at most ``limit``, always the same ones."""
    return (labels.filter(F.col("quality") == F.lit(1)).select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def judge(docs: DataFrame, trusted_ids: DataFrame, least_log_ratio: float = LEAST_LOG_RATIO,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every document; one row for each row of ``docs``.

    Columns: ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (long), ``base_failed``, ``mean_log_ratio`` (NULL without words) and
    ``kept``.  Counts of the raw corpus come from all of ``docs``; ``trusted_ids`` is a small
    table of ids of good documents.  NULL and empty texts fail the basic rules.
    """
    model = log_ratio_model(docs, trusted_ids, id_col, text_col)
    measured = measure(docs, id_col, text_col)
    # A row without words has one empty word here, so that it is not lost.
    padded = measured.withColumn("words", F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit(""))))
    mean = F.when(F.col("n_words") > 0, F.col("log_ratio") / F.col("ngrams"))
    return (sum_log_ratios(padded, "words", model)
            .withColumn("mean_log_ratio", mean)
            .withColumn("kept", ~F.col("base_failed") & (F.col("mean_log_ratio") >= F.lit(least_log_ratio)))
            .drop("row_id", "ngrams", "log_ratio"))
