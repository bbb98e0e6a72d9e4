"""Queries over the raw topic: normalization, envelope parsing and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import normalize as norm
from sensorlake.operators import quality, trends, wire
from sensorlake.session import pin_utc, read_messages, read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(pin_utc(spark), data_dir, "raw_topic")


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per reading of every raw message, with its source position."""
    return norm.normalize(_raw(spark, data_dir))


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device id and time of every raw record, the time parsed leniently."""
    return norm.parse_envelope(_raw(spark, data_dir))


def quarantine_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records that yield no readings, with the reason."""
    return norm.quarantine(_raw(spark, data_dir))


def encode_readings_micros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings encoded as processed topic records, keeping microsecond times."""
    readings = norm.normalize(_raw(spark, data_dir))
    return wire.encode_readings(readings, precision="us", keep=("partition", "offset"))


def raw_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts of the raw topic by arrival day."""
    return quality.raw_quality_daily(_raw(spark, data_dir))


def progress_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals a normalize run reports: records, quarantined, readings, NULL device/time."""
    return quality.progress_counts(_raw(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, min, max and mean per device and variable, straight from raw messages."""
    return trends.trend(norm.normalize(_raw(spark, data_dir), keep=()), "day")


def variable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every variable devices send: readings, devices, numeric share, first and last seen."""
    return quality.variable_catalog(norm.normalize(_raw(spark, data_dir), keep=()))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile delay from measurement to arrival, per day."""
    return quality.ingest_lag_percentiles(_raw(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages arriving over an hour after measurement, per event day."""
    return quality.late_arrivals(_raw(spark, data_dir))


def clock_skew_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose clocks run ahead of the broker or were reset."""
    return quality.clock_skew_devices(_raw(spark, data_dir))


def top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten devices that send the most raw messages."""
    return quality.top_devices(_raw(spark, data_dir), 10)


def device_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids that differ only in case or surrounding blanks."""
    return quality.device_id_variants(_raw(spark, data_dir))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages sent more than once and how far apart the copies arrived."""
    return quality.duplicate_payloads(_raw(spark, data_dir))


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, offset range and gaps, and arrival span per topic partition."""
    pin_utc(spark)
    return quality.topic_partition_stats(read_table(spark, data_dir, "raw_topic"),
                                         read_table(spark, data_dir, "processed_topic"))


def partition_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile delay per raw topic partition."""
    return quality.partition_lag_percentiles(_raw(spark, data_dir))


# Reference SQL (DuckDB) over the tables registered as views under their names.
TOPIC_PARTITION_STATS_SQL = """
SELECT topic, "partition", count(*) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM (SELECT topic, "partition", "offset", "timestamp" FROM raw_topic
      UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM processed_topic)
GROUP BY topic, "partition"
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       count(*) AS copies,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS span_seconds
FROM raw_topic WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
"""

# Raw messages' envelope as DuckDB states it; it takes the first occurrence of a
# repeated member, which agrees with the last-occurrence rule whenever neither envelope
# member is repeated within a message.
ENVELOPE_CTE = r"""
env AS (
  SELECT "partition", "offset", "timestamp", v,
         json_extract_string(v, '$.device_id') AS device_id,
         json_extract_string(v, '$.timestamp') AS timestamp_text
  FROM (SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END
                                     = 'OBJECT', false) THEN decode(value) END AS v FROM raw_topic)),
envelope AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp_text,
                  '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?')
                 THEN CAST(timezone('UTC', TRY_CAST(timestamp_text AS TIMESTAMPTZ)) AS TIMESTAMP) END AS event_time,
            CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS arrival
  FROM env)
"""

PARSE_ENVELOPE_SQL = "WITH " + ENVELOPE_CTE + """
SELECT "partition", "offset", device_id, timestamp_text, event_time FROM envelope
"""

TOP_DEVICES_SQL = "WITH " + ENVELOPE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, device_id) AS INTEGER) AS rank, device_id,
       count(*) AS messages
FROM envelope WHERE device_id IS NOT NULL GROUP BY device_id
ORDER BY count(*) DESC, device_id LIMIT 10
"""

DEVICE_ID_VARIANTS_SQL = "WITH " + ENVELOPE_CTE + """
SELECT lower(trim(device_id, ' ')) AS device_key, list_sort(list(DISTINCT device_id)) AS spellings,
       count(*) AS messages
FROM envelope WHERE device_id IS NOT NULL
GROUP BY lower(trim(device_id, ' ')) HAVING count(DISTINCT device_id) >= 2
"""

CLOCK_SKEW_DEVICES_SQL = "WITH " + ENVELOPE_CTE + """
SELECT device_id, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(event_time) - epoch_us(arrival) > 300 * 1e6) AS ahead,
       count(*) FILTER (WHERE event_time < TIMESTAMP '2000-01-01 00:00:00') AS reset,
       max((epoch_us(event_time) - epoch_us(arrival)) / 1e6) AS max_ahead_seconds
FROM envelope WHERE device_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY device_id
HAVING count(*) FILTER (WHERE epoch_us(event_time) - epoch_us(arrival) > 300 * 1e6) > 0
    OR count(*) FILTER (WHERE event_time < TIMESTAMP '2000-01-01 00:00:00') > 0
"""

LATE_ARRIVALS_SQL = "WITH " + ENVELOPE_CTE + """
SELECT CAST(event_time AS DATE) AS event_day, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(arrival) - epoch_us(event_time) > 3600 * 1e6) AS late,
       max((epoch_us(arrival) - epoch_us(event_time)) / 1e6) AS max_delay_seconds
FROM envelope WHERE event_time IS NOT NULL GROUP BY 1
"""

# Raw messages normalized as DuckDB states it: every top-level member in order (repeats
# kept), the envelope from the last device_id and timestamp members, numbers as text in
# shortest form, lenient doubles.
NORMALIZED_CTE = r"""
src AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END = 'OBJECT',
                            false) THEN decode(value) END AS v
  FROM raw_topic),
members AS (
  SELECT s."partition", s."offset", e.key, e.id,
         CASE e.type WHEN 'VARCHAR' THEN json_extract_string(e.value, '$') WHEN 'NULL' THEN NULL
                     ELSE CAST(e.value AS VARCHAR) END AS text
  FROM src s, json_each(s.v) e WHERE s.v IS NOT NULL),
envelope AS (
  SELECT s."partition", s."offset", s."timestamp",
         (SELECT arg_max(m.text, m.id) FROM members m WHERE m."partition" = s."partition"
            AND m."offset" = s."offset" AND m.key = 'device_id') AS device_id,
         (SELECT arg_max(m.text, m.id) FROM members m WHERE m."partition" = s."partition"
            AND m."offset" = s."offset" AND m.key = 'timestamp') AS timestamp_text,
         (SELECT count(*) FROM members m WHERE m."partition" = s."partition" AND m."offset" = s."offset"
            AND m.key NOT IN ('device_id', 'timestamp')) AS n_readings,
         s.v IS NOT NULL AS is_object, s.value
  FROM src s),
env AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp_text,
                  '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?')
                 THEN CAST(timezone('UTC', TRY_CAST(timestamp_text AS TIMESTAMPTZ)) AS TIMESTAMP) END AS event_time
  FROM envelope),
readings AS (
  SELECT m."partition", m."offset", env.device_id, env.event_time, m.key AS variable_id, m.text AS string_val,
         CASE WHEN regexp_full_match(m.text, '\s*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?)\s*')
              THEN TRY_CAST(regexp_replace(trim(m.text), '[dDfF]$', '') AS DOUBLE) END AS double_val
  FROM members m JOIN env ON m."partition" = env."partition" AND m."offset" = env."offset"
  WHERE m.key NOT IN ('device_id', 'timestamp'))
"""

NORMALIZE_READINGS_SQL = "WITH " + NORMALIZED_CTE + " SELECT * FROM readings"

QUARANTINE_RAW_SQL = "WITH " + NORMALIZED_CTE + """
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT coalesce(json_valid(decode(value)), false) THEN 'not_json'
            WHEN NOT is_object THEN 'not_object'
            ELSE 'envelope_only' END AS reason
FROM env WHERE n_readings = 0
"""

RAW_QUALITY_DAILY_SQL = "WITH " + NORMALIZED_CTE + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE n_readings = 0) AS no_readings, sum(n_readings) AS readings,
       sum(CASE WHEN device_id IS NULL THEN n_readings ELSE 0 END) AS null_device,
       sum(CASE WHEN event_time IS NULL THEN n_readings ELSE 0 END) AS null_time,
       count(*) FILTER (WHERE n_readings > 0 AND
              epoch_us(CAST(timezone('UTC', "timestamp") AS TIMESTAMP)) - epoch_us(event_time) > 3600 * 1e6) AS late
FROM env GROUP BY 1
"""

PROGRESS_COUNTS_SQL = "WITH " + NORMALIZED_CTE + """
SELECT count(*) AS records, count(*) FILTER (WHERE n_readings = 0) AS quarantined,
       sum(n_readings) AS readings,
       sum(CASE WHEN device_id IS NULL THEN n_readings ELSE 0 END) AS readings_null_device,
       sum(CASE WHEN event_time IS NULL THEN n_readings ELSE 0 END) AS readings_null_time
FROM env
"""

DAILY_TREND_SQL = "WITH " + NORMALIZED_CTE + """
SELECT device_id, variable_id, CAST(date_trunc('day', event_time) AS TIMESTAMP) AS bucket_start,
       count(*) AS n, count(double_val) AS n_numeric, min(double_val) AS min_val,
       max(double_val) AS max_val, avg(double_val) AS avg_val
FROM readings WHERE event_time IS NOT NULL GROUP BY ALL
"""

VARIABLE_CATALOG_SQL = "WITH " + NORMALIZED_CTE + """
SELECT variable_id, count(*) AS readings, count(DISTINCT device_id) AS devices, count(double_val) AS numeric,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM readings GROUP BY variable_id
"""
