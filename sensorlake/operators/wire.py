"""Wire formats: processed messages (one reading as JSON) and raw producer messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import (evaluate_once, is_finite, last_member, object_entries, one_object,
                                  parse_iso_instant, payload_text, to_json_text, utc_parts)
from sensorlake.schemas import PROCESSED_JSON, READING_COLUMNS

# Event-time text of processed messages: UTC with milliseconds (the default) or
# microseconds, always with a Z.
TIME_FORMATS = {
    "ms": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "us": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}
# Producer timestamp text: UTC with microseconds and an explicit +00:00 offset.
RAW_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def encode_readings(readings: DataFrame, precision: str = "ms",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Readings to processed records: ``key`` (device id text) and ``value`` (JSON).

    The value holds device_id, event_time, variable_id, string_val, double_val in that
    order, NULL members omitted; further fraction digits beyond ``precision`` are dropped.
    """
    fmt = TIME_FORMATS[precision]
    return readings.select(
        *keep,
        F.col("device_id").alias("key"),
        to_json_text([F.col(c) for c in READING_COLUMNS], fmt).alias("value"))


def decode_readings(records: DataFrame, keep: Sequence[str] = ("partition", "offset"),
                    payload: str | None = None) -> DataFrame:
    """Processed records to readings; a corrupt record gives an all-NULL row, none dropped."""
    text = F.col(payload) if payload else payload_text(F.col("value"))
    # The parser takes the strings NaN and Infinity for numbers only if it also takes them
    # without quotes.  Values with such words are rare and are read a second time, strictly.
    lenient = {"allowSingleQuotes": "false"}
    special = F.col("_text").contains("NaN") | F.col("_text").contains("INF") | F.col("_text").contains("Infinity")
    parsed = evaluate_once(
        records.select(*keep, text.alias("_text")),
        data=one_object(F.col("_text"), PROCESSED_JSON.simpleString(), "device_id", lenient),
        members=F.when(special, object_entries(F.col("_text"))),
        special=F.coalesce(special, F.lit(False)))
    number, word = F.col("data.double_val"), last_member(F.col("members"), "double_val")
    complete = ~F.col("special") | F.col("members").isNotNull()
    double_val = (F.when(~F.col("special") | is_finite(number), number)
                  .when(word.isin("NaN", "Infinity", "-Infinity"), number))
    # Also once per record: the calendar columns and hashes made of the time would each parse it again.
    timed = evaluate_once(parsed, time=F.when(complete, parse_iso_instant(F.col("data.event_time"))))
    return timed.select(
        *keep,
        F.when(complete, F.col("data.device_id")).alias("device_id"),
        F.col("time").alias("event_time"),
        F.when(complete, F.col("data.variable_id")).alias("variable_id"),
        F.when(complete, F.col("data.string_val")).alias("string_val"),
        F.when(complete, double_val).alias("double_val"))


def with_date_parts(readings: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day``: the UTC date of event_time (NULL when it is NULL)."""
    year, month, day = utc_parts(F.col("event_time"))
    return readings.withColumns({"year": year, "month": month, "day": day})


def decode_to_table_rows(records: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Processed records to the eight telemetry-table columns (plus ``keep``)."""
    return with_date_parts(decode_readings(records, keep))


def encode_raw(wide: DataFrame, device_col: str, time_col: str, variables: Sequence[str],
               keep: Sequence[str] = ()) -> DataFrame:
    """Wide rows to raw producer messages: ``keep`` + ``value``.

    The message holds device_id, timestamp (UTC, microseconds, +00:00), then each of
    ``variables`` in order; NULL members are omitted and NaN is written as a string.
    """
    fields = [F.col(device_col).alias("device_id"), F.col(time_col).alias("timestamp")]
    fields += [F.col(v) for v in variables]
    return wide.select(*keep, to_json_text(fields, RAW_TIME_FORMAT).alias("value"))
