"""Read side of the daily indices: search, summaries and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import utc_date
from sensorlake.operators.quality import repeated_values
from sensorlake.operators.trends import top_per_group


def glob_to_like(pattern: str) -> str:
    """An index glob (``*`` any text, ``?`` one character) as a LIKE pattern."""
    out = []
    for ch in pattern:
        if ch in "\\%_":
            out.append("\\" + ch)
        elif ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        else:
            out.append(ch)
    return "".join(out)


def search(documents: DataFrame, index_pattern: str = "*", terms: dict | None = None,
           prefixes: dict | None = None, ranges: dict | None = None, limit: int = 100) -> DataFrame:
    """Exact-term, prefix and range search over typed documents, newest first.

    Matching is exact and case-sensitive; NULL never matches.  The index pattern filters
    ``index_name``, which prunes whole indices when the store is partitioned by it.
    Results are ranked by event_time descending, then doc_id, and cut at ``limit``.
    """
    cond = F.col("index_name").like(glob_to_like(index_pattern))
    for field, value in (terms or {}).items():
        cond = cond & (F.col(field) == F.lit(value))
    for field, prefix in (prefixes or {}).items():
        cond = cond & F.col(field).startswith(prefix)
    for field, (low, high) in (ranges or {}).items():
        cond = cond & (F.col(field) >= F.lit(low)) & (F.col(field) <= F.lit(high)) & ~F.isnan(F.col(field))
    order = [F.col("event_time").desc_nulls_last(), F.col("doc_id").asc()]
    hits = documents.where(cond).orderBy(*order).limit(limit)
    return hits.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def text_value_search(documents: DataFrame, values=("null",), prefixes=("fault",)) -> DataFrame:
    """Documents whose keyword string_val equals one of ``values`` or starts with a prefix."""
    cond = F.col("string_val").isin(*values)
    for p in prefixes:
        cond = cond | F.col("string_val").startswith(p)
    return documents.where(cond).select("doc_id", "index_name", "device_id", "event_time",
                                        "variable_id", "string_val")


def newest_documents(documents: DataFrame, k: int = 3) -> DataFrame:
    """Each device's ``k`` most recent documents (event_time descending, then doc_id)."""
    docs = documents.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
    top = top_per_group(docs, ["device_id"], [F.col("event_time").desc(), F.col("doc_id").asc()], k)
    return top.select("device_id", "rank", "doc_id", "event_time", "variable_id", "string_val")


def index_day_counts(documents: DataFrame) -> DataFrame:
    """Per index: documents, distinct devices, time span and explicit null values."""
    return (documents.groupBy("index_name")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_distinct("device_id").alias("devices"),
                 F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event"),
                 F.count(F.when(F.col("string_val") == F.lit("null"), 1)).alias("null_values")))


def index_duplicates(stored: DataFrame) -> DataFrame:
    """Groups of stored documents with the same index and byte-identical source.

    Candidate groups are found from source digests first, so only repeated documents
    are shuffled with their full text.
    """
    candidates = repeated_values(stored.select("doc_id", "index_name", "source"), "source",
                                 keys=("index_name",))
    return (candidates.groupBy("index_name", "source")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.array_sort(F.collect_list("doc_id")).alias("doc_ids"))
            .where(F.col("copies") >= 2))


def index_day_mismatch(documents: DataFrame) -> DataFrame:
    """Documents whose index date differs from the UTC date of their event time."""
    index_date = F.try_to_date(F.substring_index(F.col("index_name"), "-", -1), "yyyy_MM_dd")
    return (documents.where(F.col("event_time").isNotNull())
            .select("doc_id", "index_name", "event_time",
                    utc_date(F.col("event_time")).alias("utc_day"), index_date.alias("index_day"))
            .where(F.col("index_day") != F.col("utc_day"))
            .select("doc_id", "index_name", "event_time", "utc_day",
                    F.datediff(F.col("index_day"), F.col("utc_day")).cast("int").alias("days_apart")))


def index_table_drift(table_rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Per UTC day of event time: table readings an index would accept (device, variable
    and time present), documents held in the indices, and their difference.

    A positive difference means indexing fell behind; a negative one means documents
    were indexed twice.  Both sides are aggregated to one row per day before the join.
    """
    day = utc_date(F.col("event_time"))
    indexable = (table_rows.where(F.col("device_id").isNotNull() & F.col("variable_id").isNotNull()
                                  & F.col("event_time").isNotNull())
                 .groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("table_rows")))
    indexed = (documents.where(F.col("event_time").isNotNull())
               .groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("documents")))
    joined = indexable.join(indexed, "day", "full_outer")
    rows, docs = F.coalesce("table_rows", F.lit(0)), F.coalesce("documents", F.lit(0))
    return joined.select("day", rows.alias("table_rows"), docs.alias("documents"),
                         (rows - docs).alias("difference"))
