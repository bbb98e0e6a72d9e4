"""How document filters interact: what each removes first, again or alone, in every order.

A filter that looks useful by itself may only remove what others remove anyway.  Every document gets
a mask of the filters that it fails.  Documents are counted by mask, and the counts of any order
of filters are sums of these few numbers.

Whether a text repeats an earlier document is the one filter that looks at other rows.  A counting
Bloom filter over all texts clears those that are certainly unique; only the others are compared.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm import bitmaps
from sensorlake.session import saved

SHORT, REPETITIVE, SHOUTING, SYMBOLS, REPEATED = FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10

MOST_CELLS = bitmaps.MOST_BITS  # of the Bloom filter; beyond them, further texts only make more candidates


def mark_possible_repeats(texts: DataFrame) -> DataFrame:
    """``texts`` with ``key``, a hash of column ``text``, and ``possible``: whether another row may equal it.

    Texts that are not ``possible`` are unique for certain.  Each text counts in two cells, by partial
    aggregation; cells counted more than once become a bitmap of bounded size for every executor.
    """
    cells = bitmaps.bits_for(texts.count(), most=MOST_CELLS)
    keyed = texts.withColumn("key", F.xxhash64("text"))
    one, other = (bitmaps.bit_of("key", cells, shift) for shift in (0, 32))
    crowded = bitmaps.bitmap(keyed.select(F.explode(F.array(one, other)).alias("bit"))
                             .groupBy("bit").agg(F.count("*").alias("n")).filter("n > 1"))
    marked = bitmaps.with_bit(bitmaps.with_bit(keyed, one, crowded, "one"), other, crowded, "other")
    return marked.select(*texts.columns, "key", (F.col("one") & F.col("other")).alias("possible"))


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id``, ``part`` and ``mask`` of every row; bit n of the mask is set if it fails filter n of ``FILTERS``.

    A: fewer than 100 words.  B: fewer than 80 of 100 words are distinct.  C: more than 10 of 100
    characters are capitals A-Z.  D: holds any of ``#$%&*|``.  E: the text equals that of a smaller id.
    NULL texts count as empty, a NULL part as the empty string; a row without an id neither repeats
    another nor is repeated.  Rows that share an id and a text are the same document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marked = mark_possible_repeats(texts)
    own = (marked.withColumn("words", F.array_remove(F.split("text", r"[ \t-\r]+"), ""))
           .withColumn("n", F.size("words")).withColumn("distinct", F.size(F.array_distinct("words"))))
    fails = [F.col("n") < F.lit(LEAST_WORDS),
             F.lit(100) * F.col("distinct") < F.lit(LEAST_DISTINCT_PERCENT) * F.col("n"),
             F.lit(100) * F.regexp_count("text", F.lit("[A-Z]")) > F.lit(MOST_CAPITALS_PERCENT) * F.length("text"),
             F.col("text").rlike(r"[#$%&*|]")]
    mask = sum((F.when(failed, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, failed in enumerate(fails)), F.lit(0))
    flags = own.select("id", "part", "key", "possible", mask.alias("mask"))
    first = (marked.filter("possible").groupBy("text").agg(F.min("id").alias("id"))
             .select("id", F.xxhash64("text").alias("key"), F.lit(True).alias("first")))
    again = F.col("possible") & F.col("id").isNotNull() & F.col("first").isNull()
    return flags.join(first, ["id", "key"], "left").select(
        "id", "part", (F.col("mask") + F.when(again, F.lit(1 << FILTERS.index(REPEATED))).otherwise(F.lit(0))).alias("mask"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """What every filter does at each step of every order of the five filters, for each part of the corpus.

    ``labels`` says which ids are good (``quality`` 1) and which toxic (``toxic`` 1); a document
    counts as such if any row of its id does.  One row for each part, ``filter_order`` and ``step`` (from 1):
    documents ``kept`` after this step, ``removed`` here, ``redundant`` (they fail this filter but went
    earlier), ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost`` among those
    removed here, and ``shapley``: what the filter removes, added up over all orders.  Rows of
    zeros are included.  An empty table has no parts and gives no rows.
    """
    masks = saved(failed_filters(docs, id_col, text_col, part_col))
    labelled = (labels.groupBy(F.col(id_col).alias("id"))
                .agg(F.max((F.col("quality") == F.lit(1)).cast("long")).alias("good"),
                     F.max((F.col("toxic") == F.lit(1)).cast("long")).alias("toxic")).filter("good = 1 OR toxic = 1"))
    none = F.lit(0).cast("long")
    counts = (masks.groupBy("part", "mask").agg(F.count("*").alias("docs"), none.alias("good"), none.alias("toxic"))
              .unionByName(masks.join(labelled, "id").groupBy("part", "mask")
                           .agg(none.alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))
              .groupBy("part", "mask").agg(*[F.sum(F.coalesce(c, none)).alias(c) for c in ("docs", "good", "toxic")]))
    steps = [{"filter_order": "".join(order), "step": n, "bit": 1 << FILTERS.index(name),
              "before": sum(1 << FILTERS.index(x) for x in order[:n - 1])}
             for order in permutations(FILTERS) for n, name in enumerate(order, 1)]
    step = F.explode(F.from_json(F.lit(json.dumps(steps)),
                                 "array<struct<filter_order:string,step:int,bit:int,before:int>>"))
    fails = F.col("mask").bitwiseAND(F.col("s.bit")) != F.lit(0)
    gone = F.col("mask").bitwiseAND(F.col("s.before")) != F.lit(0)
    orders = F.lit(len(steps) // len(FILTERS))
    total = lambda condition, of: F.sum(F.when(condition, of).otherwise(none))
    return (counts.select("*", step.alias("s")).groupBy("part", "s.filter_order", "s.step")
            .agg(total(~fails & ~gone, F.col("docs")).alias("kept"),
                 total(fails & ~gone, F.col("docs")).alias("removed"),
                 total(fails & gone, F.col("docs")).alias("redundant"),
                 total(F.col("mask") == F.col("s.bit"), F.col("docs")).alias("unique_fails"),
                 total(fails & ~gone, F.col("good")).alias("good_lost"),
                 total(fails & ~gone, F.col("toxic")).alias("toxic_lost"),
                 total(fails, F.col("docs") * F.floor(orders / F.bit_count("mask"))).alias("shapley")))
