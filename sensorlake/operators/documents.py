"""Search-document preparation: validate, route to a daily index, type, and batch.

Each step is a DataFrame transform, so indexing runs as ordinary Spark tasks: a bad
document is set aside with a reason instead of stopping the job, and bulk requests are
cut inside each task without gathering documents anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import (evaluate_once, last_member, object_entries, parse_iso_instant,
                                  payload_text)

REQUIRED_FIELDS = ("device_id", "event_time", "variable_id")
DEFAULT_PREFIX = "iot-data"
MAX_BATCH = 100
# Epoch milliseconds of the end of year 9999; numbers further from 1970 are no times.
MOST_MILLIS = 253_402_300_799_999

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TIME = "bad_time"


def _has_member(entries: Column, name: str) -> Column:
    return F.exists(entries, lambda e: e["key"] == F.lit(name))


def reject_reason(payload: Column, entries: Column, time_text: Column,
                  required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Why a processed record cannot be indexed, checked in order; NULL when it can.

    malformed: not one JSON object; missing_field: a required member is absent (present
    with value null counts as present); bad_time: event_time is not ISO-8601 text
    starting with a yyyy-MM-dd date.
    """
    has_all = F.lit(True)
    for name in required:
        has_all = has_all & _has_member(entries, name)
    return (F.when(payload.isNull() | entries.isNull(), F.lit(MALFORMED))
            .when(~has_all, F.lit(MISSING_FIELD))
            .when(time_text.isNull() | parse_iso_instant(time_text).isNull(), F.lit(BAD_TIME)))


def validate_documents(records: DataFrame, keep: Sequence[str] = ("partition", "offset"),
                       fields: Sequence[str] = ()) -> DataFrame:
    """Per processed record: ``keep``, ``payload`` (value text), ``time_text`` and ``reason``.

    With ``fields`` also their texts, as one column ``fields``.
    """
    parsed = evaluate_once(records.select(*keep, payload_text(F.col("value")).alias("payload")),
                           entries=object_entries(F.col("payload")))
    entries = F.col("entries")
    parsed = evaluate_once(parsed, time_text=last_member(entries, "event_time"))
    texts = [F.struct(*[last_member(entries, f).alias(f) for f in fields]).alias("fields")] if fields else []
    return parsed.select(*keep, "payload", *texts,
                         "time_text",
                         reject_reason(F.col("payload"), entries, F.col("time_text")).alias("reason"))


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of ``validate_documents`` output."""
    return (validated.where(F.col("reason").isNull()),
            validated.where(F.col("reason").isNotNull()))


def index_name_for(time_text: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """``<prefix>-YYYY_MM_DD`` from the date as written at the start of the time text."""
    return F.concat(F.lit(prefix + "-"), F.translate(F.substring(time_text, 1, 10), "-", "_"))


def with_index_name(accepted: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Add ``index_name`` to accepted documents (no conversion to UTC)."""
    return accepted.withColumn("index_name", index_name_for(F.col("time_text"), prefix))


def document_id(cols: Sequence[str]) -> Column:
    """Stable id from the caller's id columns: SHA-256 of their JSON, 64 hex characters."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def newest_versions(routed: DataFrame, id_cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Of the documents of one id in one index, the last by the columns ``order``."""
    latest = F.max_by(F.struct(*routed.columns), F.struct(*order))
    return routed.groupBy("index_name", *id_cols).agg(latest.alias("latest")).select("latest.*")


def to_bulk_actions(routed: DataFrame, id_cols: Sequence[str] | None = None,
                    keep: Sequence[str] = ("partition", "offset"), version: str | None = None) -> DataFrame:
    """Bulk index action line and one-line source per routed document.

    Without ``id_cols`` no ``_id`` is set, so a replay indexes a document again; with
    them, replays overwrite.  With the timestamp column ``version``, a search service also
    keeps the document it has where that is newer.
    """
    target = [F.col("index_name").alias("_index")]
    if id_cols:
        target.append(document_id(id_cols).alias("_id"))
    if version:
        target += [F.coalesce(F.unix_millis(version), F.lit(0)).alias("version"), F.lit("external_gte").alias("version_type")]
    action = F.to_json(F.struct(F.struct(*target).alias("index")))
    payload = F.col("payload")
    broken = payload.contains("\r") | payload.contains("\n")
    return routed.select(*keep, "index_name", action.alias("action"),
                         F.when(broken, F.regexp_replace(payload, r"[\r\n]", "")).otherwise(payload).alias("source"))


def with_request_ids(actions: DataFrame, max_batch: int = MAX_BATCH) -> DataFrame:
    """Add ``request_id``: consecutive runs of at most ``max_batch`` actions within a task.

    Computed from each row's position inside its partition, so no shuffle and no
    gathering is needed, and no request exceeds the cap whatever the partitioning.
    """
    row_id = F.monotonically_increasing_id()
    part = F.shiftright(row_id, 33)
    position = F.col("_row") - F.shiftleft(F.col("_part"), 33)
    return (actions.withColumn("_row", row_id).withColumn("_part", part)
            .withColumn("request_id", F.concat_ws("-", F.col("_part").cast("string"),
                                                  F.floor(position / F.lit(max_batch)).cast("string")))
            .drop("_row", "_part"))


def request_sizes(actions: DataFrame, max_batch: int = MAX_BATCH) -> DataFrame:
    """One row per bulk request: request_id and the number of documents it carries."""
    return (with_request_ids(actions, max_batch).groupBy("request_id")
            .agg(F.count(F.lit(1)).cast("int").alias("documents")))


def type_documents(docs: DataFrame) -> DataFrame:
    """Apply the index mapping to stored documents (``doc_id``, ``index_name``, ``source``).

    Keywords keep their exact text; an explicit null string_val becomes the text
    ``null`` (an absent one stays NULL); event_time is ISO text with its offset applied,
    or a JSON number read as epoch milliseconds; double_val is the JSON number.
    """
    docs = evaluate_once(docs.select("doc_id", "index_name", "source"),
                         entries=object_entries(F.col("source")),
                         typed=F.from_json(F.col("source"), "event_time double, double_val double"))
    entries, typed = F.col("entries"), F.col("typed")
    time_text = last_member(entries, "event_time")
    double_text = last_member(entries, "double_val")
    epoch = typed["event_time"]
    millis = F.when(time_text.rlike(r"^-?\d") & (F.abs(epoch) <= F.lit(MOST_MILLIS)),
                    F.timestamp_millis(F.when(F.abs(epoch) <= F.lit(MOST_MILLIS), epoch).try_cast("bigint")))
    string_val = F.when(_has_member(entries, "string_val"),
                        F.coalesce(last_member(entries, "string_val"), F.lit("null")))
    double_val = F.when(~double_text.isin("NaN", "Infinity", "-Infinity"), typed["double_val"])
    return docs.select(
        "doc_id", "index_name",
        last_member(entries, "device_id").alias("device_id"),
        F.coalesce(parse_iso_instant(time_text), millis).alias("event_time"),
        last_member(entries, "variable_id").alias("variable_id"),
        string_val.alias("string_val"),
        double_val.alias("double_val"))
