"""Queries over the telemetry table: trends, coverage, series and quality views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import anomalies, lake, series, summaries, trends
from sensorlake.session import pin_utc, read_table, run_dir

UTC = dt.timezone.utc

# Parameters of the ready-made scan and fill queries.
SCAN_START = dt.datetime(2026, 3, 10, tzinfo=UTC)
SCAN_END = dt.datetime(2026, 3, 13, tzinfo=UTC)
SCAN_VARIABLES = ("temperature", "co2")
FILL_START = "2026-03-02T00:00:00Z"
FILL_END = "2026-03-30T00:00:00Z"


def _lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(pin_utc(spark), data_dir, "lake_readings")


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, variable and UTC hour: count, numeric count, min, max and mean."""
    return trends.trend(_lake(spark, data_dir), "hour")


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and CO2 rows of 10-12 March 2026, registered as the view ``scan_readings``."""
    result = lake.scan_readings(_lake(spark, data_dir), SCAN_START, SCAN_END,
                                variables=SCAN_VARIABLES, partition_pruning=False)
    result.createOrReplaceTempView("scan_readings")
    return result


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, devices, numeric readings and time span per table partition."""
    return trends.partition_stats(_lake(spark, data_dir))


def value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile per variable and day."""
    return trends.value_percentiles(_lake(spark, data_dir))


def distinct_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and estimated distinct devices per day."""
    return trends.distinct_devices_daily(_lake(spark, data_dir))


def rolling_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly percentiles and active devices of every variable, day by day, from stored hourly summaries."""
    location = run_dir(pin_utc(spark), "summaries")
    summaries.add_summaries(_lake(spark, data_dir), location, batch=0)
    return summaries.rolling_stats(summaries.read_summaries(spark, location), days=7)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of more than five equal readings in the regularly sampled series: stuck sensors."""
    return series.stuck_runs(read_table(pin_utc(spark), data_dir, "sensor_series"), more_than=5)


def energy_and_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and time-weighted mean of every sensor and day, from readings taken at irregular times."""
    return series.daily_integrals(read_table(pin_utc(spark), data_dir, "sensor_series"))


def power_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power readings and mean power of each device in each operating state."""
    return series.value_by_state(_lake(spark, data_dir), "power", "status")


def hourly_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric series on an hourly grid, the last value carried over silent hours."""
    return series.hourly_fill(_lake(spark, data_dir), FILL_START, FILL_END)


def ewma_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smoothed numeric series (weight 0.3 on the newest reading)."""
    return series.ewma(_lake(spark, data_dir), alpha=0.3)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour trailing count and mean at every numeric reading."""
    return series.rolling_mean(_lake(spark, data_dir))


def wide_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per device and instant with the five core variables."""
    return trends.wide_pivot(_lake(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width histograms of the core variables."""
    return trends.value_histogram(_lake(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours reported per device and day."""
    return trends.daily_coverage(_lake(spark, data_dir))


def device_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings scored against their own device and variable's learned normal range."""
    return anomalies.score_readings(_lake(spark, data_dir))


def device_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last time heard, readings and variables per device."""
    return trends.device_last_seen(_lake(spark, data_dir))


def latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state: latest reading of every device and variable."""
    return trends.latest_value(_lake(spark, data_dir))


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-numeric values each variable takes, with readings and devices."""
    return trends.status_value_counts(_lake(spark, data_dir))


def state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a device's door state."""
    return series.state_changes(_lake(spark, data_dir), "door")


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silent periods of more than an hour per device."""
    return series.reporting_gaps(_lake(spark, data_dir), 3600)


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core-variable readings outside their plausible range."""
    return trends.range_violations(_lake(spark, data_dir))


def flatline_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device hours in which a sensor repeated one value at least three times."""
    return trends.flatline_hours(_lake(spark, data_dir), 3)


# Reference SQL (DuckDB) over the tables registered as views under their names.
# Timestamps are compared as UTC instants; means are summed in a fixed order.
_TREND_AGGS = """count(*) AS n, count(double_val) AS n_numeric,
       min(double_val) AS min_val, max(double_val) AS max_val, avg(double_val) AS avg_val"""

HOURLY_TREND_SQL = f"""
SELECT device_id, variable_id, time_bucket(INTERVAL 1 HOUR, event_time) AS bucket_start,
       {_TREND_AGGS}
FROM lake_readings WHERE event_time IS NOT NULL GROUP BY ALL
"""

SCAN_READINGS_SQL = """
SELECT * FROM lake_readings
WHERE event_time >= TIMESTAMPTZ '2026-03-10 00:00:00+00'
  AND event_time < TIMESTAMPTZ '2026-03-13 00:00:00+00'
  AND variable_id IN ('temperature', 'co2')
"""

PARTITION_STATS_SQL = """
SELECT year, month, day, count(*) AS rows, count(DISTINCT device_id) AS devices,
       count(double_val) AS numeric, min(event_time) AS first_event, max(event_time) AS last_event
FROM lake_readings GROUP BY year, month, day
"""

WIDE_PIVOT_SQL = """
SELECT device_id, event_time,
       avg(double_val) FILTER (WHERE variable_id = 'temperature') AS temperature,
       avg(double_val) FILTER (WHERE variable_id = 'humidity') AS humidity,
       avg(double_val) FILTER (WHERE variable_id = 'pressure') AS pressure,
       avg(double_val) FILTER (WHERE variable_id = 'power') AS power,
       avg(double_val) FILTER (WHERE variable_id = 'co2') AS co2
FROM lake_readings
WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND double_val IS NOT NULL
  AND variable_id IN ('temperature', 'humidity', 'pressure', 'power', 'co2')
GROUP BY device_id, event_time
"""

VALUE_HISTOGRAM_SQL = """
WITH w(variable_id, width) AS (VALUES ('temperature', 1.0), ('humidity', 5.0),
     ('pressure', 10.0), ('power', 100.0), ('co2', 100.0))
SELECT l.variable_id, floor(l.double_val / w.width) * w.width AS bin_start, count(*) AS readings
FROM lake_readings l JOIN w USING (variable_id)
WHERE isfinite(l.double_val)
GROUP BY ALL
"""

DAILY_COVERAGE_SQL = """
SELECT device_id, CAST(timezone('UTC', event_time) AS DATE) AS day,
       CAST(count(DISTINCT date_trunc('hour', timezone('UTC', event_time))) AS INTEGER) AS hours_reporting,
       count(*) AS readings
FROM lake_readings WHERE device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""

DEVICE_LAST_SEEN_SQL = """
SELECT device_id, count(*) AS readings, count(DISTINCT variable_id) AS variables,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM lake_readings WHERE device_id IS NOT NULL GROUP BY device_id
"""

LATEST_VALUE_SQL = """
SELECT device_id, variable_id, event_time, string_val, double_val FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, variable_id
         ORDER BY event_time DESC, string_val DESC NULLS LAST, double_val DESC NULLS LAST) AS rn
  FROM lake_readings
  WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL)
WHERE rn = 1
"""

STATUS_VALUE_COUNTS_SQL = """
SELECT variable_id, string_val, count(*) AS readings, count(DISTINCT device_id) AS devices
FROM lake_readings WHERE string_val IS NOT NULL AND double_val IS NULL GROUP BY ALL
"""

RANGE_VIOLATIONS_SQL = """
WITH r(variable_id, lo, hi) AS (VALUES ('temperature', 20, 30), ('humidity', 30, 70),
     ('pressure', 950, 1050), ('power', 100, 1000), ('co2', 400, 2000))
SELECT l.device_id, l.variable_id, l.event_time, l.double_val
FROM lake_readings l JOIN r USING (variable_id)
WHERE l.double_val IS NOT NULL AND (isnan(l.double_val) OR l.double_val < r.lo OR l.double_val > r.hi)
"""

REPORTING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT device_id, event_time FROM lake_readings
           WHERE device_id IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT device_id, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap_start,
             event_time AS gap_end FROM t)
SELECT device_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600 * 1e6
"""

STATE_CHANGES_SQL = """
WITH d AS (SELECT device_id, event_time, string_val,
                  lag(string_val) OVER (PARTITION BY device_id ORDER BY event_time, string_val) AS prev
           FROM lake_readings
           WHERE variable_id = 'door' AND device_id IS NOT NULL AND event_time IS NOT NULL
             AND string_val IS NOT NULL)
SELECT device_id, event_time, prev AS from_state, string_val AS to_state
FROM d WHERE prev IS NOT NULL AND prev <> string_val
"""

ROLLING_MEAN_SQL = """
WITH s AS (SELECT device_id, variable_id, event_time, double_val FROM lake_readings
           WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL
             AND isfinite(double_val))
SELECT a.device_id, a.variable_id, a.event_time, a.double_val,
       (SELECT count(*) FROM s b WHERE b.device_id = a.device_id AND b.variable_id = a.variable_id
          AND b.event_time > a.event_time - INTERVAL 1 HOUR AND b.event_time <= a.event_time) AS n_1h,
       (SELECT avg(b.double_val) FROM s b WHERE b.device_id = a.device_id AND b.variable_id = a.variable_id
          AND b.event_time > a.event_time - INTERVAL 1 HOUR AND b.event_time <= a.event_time) AS mean_1h
FROM s a
"""

FLATLINE_HOURS_SQL = """
SELECT device_id, variable_id, time_bucket(INTERVAL 1 HOUR, event_time) AS bucket_start,
       count(*) AS readings, min(double_val) AS value
FROM lake_readings
WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL
  AND isfinite(double_val)
GROUP BY ALL HAVING count(*) >= 3 AND min(double_val) = max(double_val)
"""

HOURLY_FILL_SQL = """
WITH h AS (
  SELECT device_id, variable_id, time_bucket(INTERVAL 1 HOUR, event_time) AS h, avg(double_val) AS value
  FROM lake_readings
  WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND isfinite(double_val)
    AND event_time >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-30 00:00:00+00'
  GROUP BY ALL),
span AS (SELECT device_id, variable_id, min(h) AS lo, max(h) AS hi FROM h GROUP BY ALL),
grid AS (SELECT device_id, variable_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS bucket_start FROM span),
j AS (SELECT g.device_id, g.variable_id, g.bucket_start, h.value, h.h IS NULL AS filled
      FROM grid g LEFT JOIN h ON g.device_id = h.device_id AND g.variable_id = h.variable_id
                              AND g.bucket_start = h.h)
SELECT device_id, variable_id, bucket_start,
       last_value(value IGNORE NULLS) OVER (PARTITION BY device_id, variable_id ORDER BY bucket_start
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       filled
FROM j
"""

EWMA_SMOOTHING_SQL = """
WITH RECURSIVE s AS (
  SELECT device_id, variable_id, event_time, double_val,
         row_number() OVER (PARTITION BY device_id, variable_id ORDER BY event_time, double_val) AS i
  FROM lake_readings
  WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(double_val)),
e AS (
  SELECT device_id, variable_id, i, event_time, double_val, double_val AS ewma FROM s WHERE i = 1
  UNION ALL
  SELECT s.device_id, s.variable_id, s.i, s.event_time, s.double_val, 0.3 * s.double_val + 0.7 * e.ewma
  FROM e JOIN s ON s.device_id = e.device_id AND s.variable_id = e.variable_id AND s.i = e.i + 1)
SELECT device_id, variable_id, event_time, double_val, ewma FROM e
"""

STUCK_SENSORS_SQL = """
WITH r AS (SELECT DISTINCT device_id, variable_id, event_time, double_val FROM sensor_series
           WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(double_val)),
     s AS (SELECT *, double_val IS DISTINCT FROM lag(double_val) OVER w AS starts FROM r
           WINDOW w AS (PARTITION BY device_id, variable_id ORDER BY event_time, double_val)),
     g AS (SELECT *, sum(starts::INT) OVER (PARTITION BY device_id, variable_id
                                            ORDER BY event_time, double_val) AS run FROM s)
SELECT device_id, variable_id, min(event_time) AS run_start, max(event_time) AS run_end,
       any_value(double_val) AS double_val, count(*) AS readings
FROM g GROUP BY device_id, variable_id, run HAVING count(*) > 5
"""

ENERGY_AND_DAILY_MEANS_SQL = """
WITH r AS (SELECT device_id, variable_id, CAST(timezone('UTC', event_time) AS TIMESTAMP) AS t, avg(DISTINCT double_val) AS v
           FROM sensor_series WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL
           AND isfinite(double_val) GROUP BY ALL),
     l AS (SELECT *, lead(t) OVER w AS t1, lead(v) OVER w AS v1 FROM r
           WINDOW w AS (PARTITION BY device_id, variable_id ORDER BY t)),
     m AS (SELECT *, date_trunc('day', t1) AS midnight FROM l WHERE t1 <= t + INTERVAL 1 HOUR),
     c AS (SELECT *, v + (v1 - v) * (epoch_us(midnight) - epoch_us(t)) / (epoch_us(t1) - epoch_us(t)) AS vm FROM m
           WHERE t < midnight),
     p AS (SELECT device_id, variable_id, t, v, t1, v1 FROM m WHERE t >= midnight
           UNION ALL SELECT device_id, variable_id, t, v, midnight, vm FROM c
           UNION ALL SELECT device_id, variable_id, midnight, vm, t1, v1 FROM c WHERE midnight < t1),
     h AS (SELECT *, (epoch_us(t1) - epoch_us(t)) / 3600000000 AS hours FROM p)
SELECT device_id, variable_id, CAST(t AS DATE) AS day, sum(hours) AS covered_hours,
       sum(hours * (v + v1) / 2) AS integral, sum(hours * (v + v1) / 2) / sum(hours) AS mean_val
FROM h GROUP BY ALL
"""

POWER_BY_STATUS_SQL = """
WITH p AS (SELECT device_id, event_time, double_val FROM lake_readings WHERE variable_id = 'power'
           AND device_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(double_val)),
     s AS (SELECT device_id, event_time, max(string_val) AS status FROM lake_readings
           WHERE variable_id = 'status' AND device_id IS NOT NULL AND event_time IS NOT NULL
           AND string_val IS NOT NULL GROUP BY ALL)
SELECT p.device_id, s.status, count(*) AS readings, avg(double_val) AS mean_power
FROM p ASOF LEFT JOIN s ON p.device_id = s.device_id AND p.event_time >= s.event_time GROUP BY ALL
"""
