"""Aggregates over readings: trends, percentiles, coverage and per-device summaries.

All are hash aggregations with map-side partial aggregation, so the shuffle carries
one partial row per group and task no matter how hot a device is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import is_finite, utc_date, utc_day_start, utc_hour_start

BUCKETS = {"hour": utc_hour_start, "day": utc_day_start}

# Core variables and their plausible ranges (inclusive), used for fault detection.
PLAUSIBLE_RANGES = {
    "temperature": (20.0, 30.0),
    "humidity": (30.0, 70.0),
    "pressure": (950.0, 1050.0),
    "power": (100.0, 1000.0),
    "co2": (400.0, 2000.0),
}
# Histogram bin widths of the core variables.
HISTOGRAM_WIDTHS = {"temperature": 1.0, "humidity": 5.0, "pressure": 10.0, "power": 100.0, "co2": 100.0}
CORE_VARIABLES = ("temperature", "humidity", "pressure", "power", "co2")

TREND_COLUMNS = ["device_id", "variable_id", "bucket_start", "n", "n_numeric",
                 "min_val", "max_val", "avg_val"]


def trend_aggregates() -> list[Column]:
    """count, numeric count, min, max and IEEE mean of ``double_val`` (NaN sorts above numbers)."""
    return [F.count(F.lit(1)).alias("n"), F.count("double_val").alias("n_numeric"),
            F.min("double_val").alias("min_val"), F.max("double_val").alias("max_val"),
            F.avg("double_val").alias("avg_val")]


def trend(readings: DataFrame, bucket: str = "hour") -> DataFrame:
    """Per device, variable and UTC bucket (``hour`` or ``day``): n, n_numeric, min, max, mean.

    Rows without an event time are left out; NULL ids form their own groups.
    """
    start = BUCKETS[bucket](F.col("event_time"))
    return (readings.where(F.col("event_time").isNotNull())
            .groupBy("device_id", "variable_id", start.alias("bucket_start"))
            .agg(*trend_aggregates())
            .select(*TREND_COLUMNS))


def value_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per variable and UTC day over finite values: n and approximate p50, p95, p99.

    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    q = F.percentile_approx("double_val", [0.5, 0.95, 0.99], accuracy)
    return (readings.where(F.col("variable_id").isNotNull() & F.col("event_time").isNotNull()
                           & is_finite(F.col("double_val")))
            .groupBy("variable_id", utc_date(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("variable_id", "day", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))


def distinct_devices_daily(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact readings and an estimated number of distinct devices (HyperLogLog++)."""
    return (readings.where(F.col("event_time").isNotNull())
            .groupBy(utc_date(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("device_id", rsd).alias("devices")))


def value_histogram(readings: DataFrame, widths: dict[str, float] | None = None) -> DataFrame:
    """Readings per fixed-width bin of each core variable, faults included."""
    widths = widths or HISTOGRAM_WIDTHS
    width = F.lit(None).cast("double")
    for name, w in widths.items():
        width = F.when(F.col("variable_id") == F.lit(name), F.lit(float(w))).otherwise(width)
    # floor() gives a BIGINT; doubles beyond 2^53 have no fraction and need none.
    bins = F.col("double_val") / width
    whole = F.when(F.abs(bins) < F.lit(float(1 << 53)), F.floor(bins).cast("double")).otherwise(bins)
    return (readings.where(F.col("variable_id").isin(*widths) & is_finite(F.col("double_val")))
            .groupBy("variable_id", (whole * width).alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("readings")))


def daily_coverage(readings: DataFrame) -> DataFrame:
    """Per device and UTC day: distinct hours with a reading, and readings."""
    return (readings.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("device_id", utc_date(F.col("event_time")).alias("day"))
            .agg(F.count_distinct(F.floor(F.unix_micros("event_time") / F.lit(3_600_000_000)))
                 .alias("h"),
                 F.count(F.lit(1)).alias("readings"))
            .select("device_id", "day", F.col("h").cast("int").alias("hours_reporting"), "readings"))


def device_last_seen(readings: DataFrame) -> DataFrame:
    """Per device: readings, distinct variables, first and last event time."""
    return (readings.where(F.col("device_id").isNotNull())
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("variable_id").alias("variables"),
                 F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event")))


def latest_value(readings: DataFrame) -> DataFrame:
    """The most recent reading of each device and variable (ties: greater text, then number)."""
    order = F.struct(F.col("event_time"),
                     F.col("string_val").isNotNull(), F.col("string_val"),
                     F.col("double_val").isNotNull(), F.col("double_val"))
    latest = F.max_by(F.struct("event_time", "string_val", "double_val"), order)
    return (readings.where(F.col("device_id").isNotNull() & F.col("variable_id").isNotNull()
                           & F.col("event_time").isNotNull())
            .groupBy("device_id", "variable_id")
            .agg(latest.alias("r"))
            .select("device_id", "variable_id", "r.event_time", "r.string_val", "r.double_val"))


def status_value_counts(readings: DataFrame) -> DataFrame:
    """Per variable and exact non-numeric text value: readings and distinct devices."""
    return (readings.where(F.col("string_val").isNotNull() & F.col("double_val").isNull())
            .groupBy("variable_id", "string_val")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("device_id").alias("devices")))


def partition_stats(table_rows: DataFrame) -> DataFrame:
    """Per table partition (the NULL partition included): rows, devices, numeric, time span."""
    return (table_rows.groupBy("year", "month", "day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("device_id").alias("devices"),
                 F.count("double_val").alias("numeric"),
                 F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event")))


def wide_pivot(readings: DataFrame, variables=CORE_VARIABLES) -> DataFrame:
    """One wide row per device and instant: the mean of each core variable at that instant."""
    aggs = [F.avg(F.when(F.col("variable_id") == F.lit(v), F.col("double_val"))).alias(v)
            for v in variables]
    return (readings.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull()
                           & F.col("variable_id").isin(*variables) & F.col("double_val").isNotNull())
            .groupBy("device_id", "event_time").agg(*aggs))


def range_violations(readings: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Numeric readings of a core variable outside its plausible range (NaN included)."""
    ranges = ranges or PLAUSIBLE_RANGES
    outside = F.lit(False)
    for name, (low, high) in ranges.items():
        x = F.col("double_val")
        bad = F.isnan(x) | (x < F.lit(low)) | (x > F.lit(high))
        outside = outside | ((F.col("variable_id") == F.lit(name)) & bad)
    return (readings.where(F.col("variable_id").isin(*ranges) & F.col("double_val").isNotNull() & outside)
            .select("device_id", "variable_id", "event_time", "double_val"))


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    A rank filter over a window lets Spark apply a partial group limit before the
    shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def flatline_hours(readings: DataFrame, min_readings: int = 3) -> DataFrame:
    """Hours in which a sensor repeated one value: a symptom of a stuck or frozen sensor.

    Per device, variable and UTC hour with at least ``min_readings`` finite readings,
    all equal: bucket_start, readings and the repeated value.
    """
    return (readings.where(F.col("device_id").isNotNull() & F.col("variable_id").isNotNull()
                           & F.col("event_time").isNotNull() & is_finite(F.col("double_val")))
            .groupBy("device_id", "variable_id", utc_hour_start(F.col("event_time")).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("double_val").alias("value"),
                 F.max("double_val").alias("_max"))
            .where((F.col("readings") >= F.lit(min_readings)) & (F.col("value") == F.col("_max")))
            .drop("_max"))
