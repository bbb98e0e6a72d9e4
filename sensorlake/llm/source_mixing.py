"""Mix sources to target weights, in words, by weighted sampling without replacement.

Each source gets a budget of words.  Whole passes over a source come first; the rest of its
budget is filled with documents in the order of exponential keys divided by their quality, so
that better documents tend to come earlier.  Running sums are taken in two steps, over bins
and then inside each bin, so that no task has to hold a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.hashed_ngrams import words
from sensorlake.session import saved

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
MOST_PASSES = 3
BINS = 4096  # for every factor of e between keys
SYMBOLS = "#*$%&|<>"


def text_quality(text: Column) -> Column:
    """A weight from 0.05 to 1 that falls as symbols take up more of a text."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.greatest(F.lit(0.05), F.lit(1.0) - F.lit(5.0) * F.coalesce(
        symbols / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def key_bin(key: Column) -> Column:
    """Number of the bin of a key, in the order of keys.

    A weight scales exponential keys and so only shifts their logarithms.  At most 1 / (e * BINS)
    of the keys of a source are expected in one bin, whatever the weights of its documents.
    """
    return F.floor(F.log(F.greatest(key, F.lit(1e-30))) * F.lit(BINS)).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   most_passes: int = MOST_PASSES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row a source.

    The weights, taken in the order of the sources' names (NULL last), share out the total
    size.  No target exceeds ``most_passes`` times its source; what is cut off goes to the
    others by weight.  Filling the sources in the order in which they reach their limit gives
    the same targets as sharing out again until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % F.lit(len(weights)))
    limit = F.col("source_size") * F.lit(most_passes)
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            # The first source that does not fill up sets the level for all after it.
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"),
                                              F.struct("full_at", "source", "level"))).over(everything)["level"])
            .select("source", "source_size",
                    F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"),
                                                                      F.lit(0.0))).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most_passes: int = MOST_PASSES,
                quality: Column | None = None, seed: int = 11, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes every document; one row for each row of ``docs``.

    Columns: ``id_col``, ``size`` (words), ``source_size``, ``target`` (of its source, in
    words), ``copies`` and ``taken`` (words taken, copies counted).  ``quality`` is a positive
    weight for every document.  A NULL text has size 0; documents of a NULL source are a
    source of their own.  Keys depend on the id and ``seed`` alone, so reruns agree.
    """
    quality = text_quality(F.col(text_col)) if quality is None else quality
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    sized = saved(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.size(words(F.col(text_col))).cast("long").alias("size"),
        (-F.log(uniform) / F.coalesce(quality, F.lit(1.0))).alias("key"))
        .withColumn("bin", key_bin(F.col("key"))))
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")),
                             weights, most_passes)
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before_bin", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0))).drop("bin_size")
    bins = (bins.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
            .select("b.source", "b.bin", "before_bin", "source_size", "target"))
    inside = (Window.partitionBy("source", "bin").orderBy("key", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    passes = F.least(F.lit(most_passes), F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    rest = F.col("target") - passes * F.col("source_size")
    # A document at the edge of the budget is taken if that comes nearer than leaving it.
    in_rest = (F.col("before_bin") + F.col("before") + F.col("size") / F.lit(2.0) <= rest) & (passes < F.lit(most_passes))
    return (placed.alias("p").join(bins.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source"))
                                   & (F.col("p.bin") == F.col("b.bin")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (passes + in_rest.cast("int")).cast("int").alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))
