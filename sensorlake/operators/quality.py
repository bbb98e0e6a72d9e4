"""Data-quality analytics over topic records: what arrived, how late, and how dirty.

Every function here is a single pass with map-side partial aggregation, so a hot
device or a large group of identical retries costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import seconds_between, utc_date
from sensorlake.operators.normalize import classify_records, parse_envelope

LATE_AFTER_SECONDS = 3600
AHEAD_AFTER_SECONDS = 300
# Event times before this instant come from devices whose clock was reset.
CLOCK_RESET_BEFORE = "2000-01-01 00:00:00"


def _record_counts(classified: DataFrame) -> list:
    readings = F.col("readings")
    return [
        F.count(F.lit(1)).alias("records"),
        F.count(F.col("reason")).alias("no_readings"),
        F.sum(readings).alias("readings"),
        F.sum(F.when(F.col("device_id").isNull(), readings).otherwise(0)).alias("null_device"),
        F.sum(F.when(F.col("event_time").isNull(), readings).otherwise(0)).alias("null_time"),
    ]


def raw_quality_daily(records: DataFrame) -> DataFrame:
    """Per UTC day of arrival: records, records without readings, readings, readings
    with NULL device or time, and late records (a reading over an hour older than arrival)."""
    classified = classify_records(records, keep=("timestamp",))
    late = (F.col("readings") > 0) & (seconds_between(F.col("timestamp"), F.col("event_time"))
                                      > F.lit(LATE_AFTER_SECONDS))
    return (classified
            .groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(*_record_counts(classified), F.count(F.when(late, 1)).alias("late"))
            .select("day", "records", "no_readings",
                    F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
                    F.col("null_device").cast("bigint"), F.col("null_time").cast("bigint"), "late"))


def progress_counts(records: DataFrame) -> DataFrame:
    """Totals of a normalize run: input records, quarantined records, readings emitted
    and readings with NULL device or time."""
    classified = classify_records(records, keep=())
    counts = classified.agg(*_record_counts(classified))
    return counts.select(
        "records", F.col("no_readings").alias("quarantined"),
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("null_device", F.lit(0)).cast("bigint").alias("readings_null_device"),
        F.coalesce("null_time", F.lit(0)).cast("bigint").alias("readings_null_time"))


def _delays(records: DataFrame, keep: tuple = ()) -> DataFrame:
    env = parse_envelope(records, keep=("timestamp", *keep))
    return env.where(F.col("event_time").isNotNull()).withColumn(
        "delay", seconds_between(F.col("timestamp"), F.col("event_time")))


def ingest_lag_percentiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of arrival: messages and approximate median / 99th percentile delay."""
    q = F.percentile_approx("delay", [0.5, 0.99], accuracy)
    return (_delays(records)
            .groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
            .select("day", "messages", F.col("q")[0].alias("p50_delay"),
                    F.col("q")[1].alias("p99_delay")))


def late_arrivals(records: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of measurement: messages, messages over ``late_after`` seconds late,
    and the greatest delay."""
    return (_delays(records)
            .groupBy(utc_date(F.col("event_time")).alias("event_day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("delay") > F.lit(late_after), 1)).alias("late"),
                 F.max("delay").alias("max_delay_seconds")))


def clock_skew_devices(records: DataFrame, ahead_after: int = AHEAD_AFTER_SECONDS) -> DataFrame:
    """Devices with a message timed over ``ahead_after`` seconds ahead of the broker or
    before 2000 (a reset clock): messages, ahead, reset, greatest lead."""
    env = parse_envelope(records, keep=("timestamp",)).where(
        F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
    ahead = seconds_between(F.col("event_time"), F.col("timestamp"))
    reset_before = F.to_timestamp(F.lit(CLOCK_RESET_BEFORE + "Z"))
    return (env.withColumn("ahead_seconds", ahead)
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("ahead_seconds") > F.lit(ahead_after), 1)).alias("ahead"),
                 F.count(F.when(F.col("event_time") < reset_before, 1)).alias("reset"),
                 F.max("ahead_seconds").alias("max_ahead_seconds"))
            .where((F.col("ahead") > 0) | (F.col("reset") > 0)))


def top_devices(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` devices with the most messages (ties by id); a top-k report."""
    counts = (parse_envelope(records, keep=()).where(F.col("device_id").isNotNull())
              .groupBy("device_id").agg(F.count(F.lit(1)).alias("messages")))
    top = counts.orderBy(F.col("messages").desc(), F.col("device_id").asc()).limit(n)
    rank = Window.orderBy(F.col("messages").desc(), F.col("device_id").asc())
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "device_id", "messages")


def device_id_variants(records: DataFrame) -> DataFrame:
    """Device ids that differ only in case or surrounding blanks: key, spellings, messages."""
    env = parse_envelope(records, keep=()).where(F.col("device_id").isNotNull())
    per_id = env.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_id.groupBy(F.lower(F.trim(F.col("device_id"))).alias("device_key"))
            .agg(F.array_sort(F.collect_list("device_id")).alias("spellings"),
                 F.sum("n").alias("messages"))
            .where(F.size("spellings") >= 2))


def repeated_values(df: DataFrame, value: str, keys: tuple = ()) -> DataFrame:
    """Rows of ``df`` whose ``value`` (bytes or text, within ``keys``) occurs more than once.

    Copies are usually few, so the full values should not cross the network: first
    only a SHA-256 digest and the length of each value are shuffled (with map-side
    partial counts) to find candidate groups; the rows of those groups are then picked
    with a semi-join, which adaptive execution broadcasts when the candidates are small.
    Callers group the candidates by the exact value, so results stay byte-exact.
    """
    keyed = df.withColumn("_digest", F.sha2(F.col(value).cast("binary"), 256)) \
              .withColumn("_length", F.length(F.col(value)))
    group = [*keys, "_digest", "_length"]
    repeated = (keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select(*group))
    return keyed.join(repeated, group, "left_semi").drop("_digest", "_length")


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Raw messages sent more than once (byte-identical values): the first copy's
    position, the number of copies and the arrival span in seconds."""
    first = F.min(F.struct("timestamp", "partition", "offset"))
    valid = records.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        "value", "timestamp", "partition", "offset")
    return (repeated_values(valid, "value")
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("first"),
                 F.max("timestamp").alias("last_arrival"))
            .where(F.col("copies") >= 2)
            .select(F.col("first.partition").alias("partition"),
                    F.col("first.offset").alias("offset"), "copies",
                    seconds_between(F.col("last_arrival"), F.col("first.timestamp"))
                    .alias("span_seconds")))


def topic_partition_stats(*topics: DataFrame) -> DataFrame:
    """Per topic and partition: records, offset range, missing offsets, arrival span."""
    cols = ["topic", "partition", "offset", "timestamp"]
    union = topics[0].select(*cols)
    for other in topics[1:]:
        union = union.unionByName(other.select(*cols))
    return (union.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))
            .select("topic", "partition", "records", "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
                    .alias("missing_offsets"),
                    "first_arrival", "last_arrival"))


def variable_catalog(readings: DataFrame) -> DataFrame:
    """Per variable name: readings, distinct devices, numeric readings, first/last seen."""
    return (readings.groupBy("variable_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("device_id").alias("devices"),
                 F.count("double_val").alias("numeric"),
                 F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen")))


def variable_case_conflicts(readings: DataFrame) -> DataFrame:
    """Variable names that differ only in letter case: key, spellings, readings."""
    per_name = (readings.where(F.col("variable_id").isNotNull())
                .groupBy("variable_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_name.groupBy(F.lower(F.col("variable_id")).alias("variable_key"))
            .agg(F.array_sort(F.collect_list("variable_id")).alias("spellings"),
                 F.sum("n").alias("readings"))
            .where(F.size("spellings") >= 2))


def partition_lag_percentiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic partition: messages with a parsable time and their approximate median and
    99th percentile delay from measurement to arrival, to find a lagging producer or
    partition."""
    q = F.percentile_approx("delay", [0.5, 0.99], accuracy)
    return (_delays(records, keep=("topic", "partition"))
            .groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
            .select("topic", "partition", "messages", F.col("q")[0].alias("p50_delay"),
                    F.col("q")[1].alias("p99_delay")))
