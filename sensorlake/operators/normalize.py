"""Raw messages to readings: the schema-less unpivot at the heart of the pipeline.

A raw message is one JSON object: ``device_id``, ``timestamp`` and any number of
sensor variables whose names are not known in advance.  Each variable becomes one
reading row, so a new sensor adds rows, never columns.  All steps are built-in
expressions: one JSON parse per record and one generator, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import (evaluate_once, is_json, last_member, lenient_double,
                                  object_entries, parse_iso_instant, payload_text)

# Envelope members of a raw message; every other member is a variable.
RESERVED_KEYS = ("device_id", "timestamp")

POSITION = ("partition", "offset")

# Why a raw record yields no readings.
NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
ENVELOPE_ONLY = "envelope_only"


def decode_payload(records: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Topic records to ``keep`` columns plus ``payload``: the value as UTF-8 text."""
    return records.select(*keep, payload_text(F.col("value")).alias("payload"))


def with_entries(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``entries``: the message's top-level members (NULL unless a JSON object).

    The JSON is parsed once per record, however many later filters use its members.
    """
    return evaluate_once(df, entries=object_entries(F.col(payload)))


def envelope_texts(entries: Column) -> list[Column]:
    """``device_id`` and ``timestamp_text``: the last envelope members' text.

    The last occurrence of a member wins; a member spelled otherwise (``Device_ID``)
    is not part of the envelope.
    """
    return [last_member(entries, "device_id").alias("device_id"),
            last_member(entries, "timestamp").alias("timestamp_text")]


def variable_entries(entries: Column, reserved: Sequence[str] = RESERVED_KEYS) -> Column:
    """Members other than the envelope, by exact case-sensitive name, repeats kept."""
    return F.filter(entries, lambda e: ~e["key"].isin(*reserved))


def with_event_time(texts: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from ``timestamp_text``, once per record."""
    return evaluate_once(texts, event_time=parse_iso_instant(F.col("timestamp_text")))


def parse_envelope(records: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """One row per record: ``keep``, device_id, timestamp_text, event_time."""
    parsed = with_entries(decode_payload(records, keep))
    return with_event_time(parsed.select(*keep, *envelope_texts(F.col("entries"))))


def reading_count(entries: Column) -> Column:
    """Readings a record yields: its variable members, 0 when it is not an object.

    Written without relying on ``size(NULL)``, which is -1 when ANSI mode is off.
    """
    return F.when(entries.isNull(), F.lit(0)).otherwise(F.size(variable_entries(entries)))


def progress_metrics(payload: Column, entries: Column, device_id: Column,
                     event_time: Column) -> list[Column]:
    """Per-record counters a normalize run reports, as aggregate expressions."""
    n = reading_count(entries)
    return [F.count(F.lit(1)).alias("records"),
            F.count(F.when(n == 0, 1)).alias("quarantined"),
            F.sum(n).alias("readings"),
            F.sum(F.when(device_id.isNull(), n).otherwise(0)).alias("readings_null_device"),
            F.sum(F.when(event_time.isNull(), n).otherwise(0)).alias("readings_null_time")]


def normalize(records: DataFrame, keep: Sequence[str] = POSITION,
              observe: str | None = None) -> DataFrame:
    """Topic records to readings: ``keep`` + device_id, event_time, variable_id, string_val, double_val.

    Records whose value is NULL or not a JSON object, or that carry only the envelope,
    yield nothing.  Missing device or time give NULLs, never an error.  With
    ``observe``, per-batch counts of records, quarantined records and readings are
    published under that name in the same pass (``DataFrame.observe``).
    """
    parsed = with_entries(decode_payload(records, keep))
    texts = with_event_time(
        parsed.select(*keep, "payload", "entries", *envelope_texts(F.col("entries"))))
    if observe:
        texts = texts.observe(observe, *progress_metrics(
            F.col("payload"), F.col("entries"), F.col("device_id"), F.col("event_time")))
    unpivoted = unpivot_variables(texts.select(*keep, "device_id", "event_time", "entries"))
    return with_double_val(unpivoted)


def drop_reserved(entries: Column, keys: Sequence[str] = RESERVED_KEYS) -> Column:
    """The members of ``entries`` other than ``keys`` (exact, case-sensitive names)."""
    return variable_entries(entries, keys)


def unpivot_variables(df: DataFrame, entries: str = "entries") -> DataFrame:
    """One row per variable member: the other columns plus variable_id and string_val.

    A NULL or empty member list emits no rows (``explode``, not ``explode_outer``).
    """
    others = [c for c in df.columns if c != entries]
    exploded = df.select(*others, F.explode(drop_reserved(F.col(entries))).alias("member"))
    return exploded.select(*others, F.col("member.key").alias("variable_id"),
                           F.col("member.value").alias("string_val"))


def with_double_val(df: DataFrame) -> DataFrame:
    """Add ``double_val``: the number ``string_val`` spells, else NULL."""
    return df.withColumn("double_val", lenient_double(F.col("string_val")))


def no_reading_reason(payload: Column, entries: Column) -> Column:
    """Why a record yields no readings (NULL when it yields at least one)."""
    return (F.when(payload.isNull(), F.lit(NULL_VALUE))
            .when(entries.isNull(),
                  F.when(is_json(payload), F.lit(NOT_OBJECT)).otherwise(F.lit(NOT_JSON)))
            .when(F.size(variable_entries(entries)) == 0, F.lit(ENVELOPE_ONLY)))


def classify_records(records: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Per record: ``keep``, envelope columns, ``readings`` (count) and ``reason``.

    One pass that states, without exploding, what ``normalize`` makes of each record.
    """
    parsed = with_entries(decode_payload(records, keep))
    entries = F.col("entries")
    texts = parsed.select(
        *keep, *envelope_texts(entries),
        reading_count(entries).alias("readings"),
        no_reading_reason(F.col("payload"), entries).alias("reason"))
    return with_event_time(texts)


def quarantine(records: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Records that yield no readings, with the reason, so bad producers can be found."""
    return classify_records(records, keep).where(F.col("reason").isNotNull()).select(*keep, "reason")
