"""Percentiles and device counts of any range of days from stored hourly summaries.

A summary holds the count and two sketches of an hour's values and devices.  Sketches merge, so later
readings only add summaries of their own, and a window of days never goes back to the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import is_finite, utc_date, utc_hour_start

VALUES_K = 800  # size of the sketch of values: ranks are off by about 0.4% of the readings
DEVICES_LOG_K = 13  # size of the sketch of devices: counts are off by about 1%
STORED = "variable_id string, hour timestamp, n bigint, value_sketch binary, device_sketch binary, batch int"


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """Count, values and devices of each variable and UTC hour, over finite values."""
    # The sketch of devices passes over empty text, hence the prefix.
    device = F.concat(F.lit("="), F.col("device_id"))
    return (readings.where(F.col("variable_id").isNotNull() & F.col("event_time").isNotNull() & is_finite(F.col("double_val")))
            .groupBy("variable_id", utc_hour_start(F.col("event_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("double_val", VALUES_K).alias("value_sketch"),
                 F.hll_sketch_agg(device, DEVICES_LOG_K).alias("device_sketch")))


def add_summaries(readings: DataFrame, location: str, batch: int) -> None:
    """Store the summaries of readings that are not summarised yet; a repeated ``batch`` replaces itself."""
    (hourly_summaries(readings).withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(location))


def read_summaries(spark: SparkSession, location: str) -> DataFrame:
    """All stored summaries; an hour has one for each batch that brought readings of it."""
    return spark.read.schema(STORED).parquet(location)


def _merged(summaries: DataFrame, *keys: str, **more) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("value_sketch", VALUES_K).alias("value_sketch"),
        F.hll_union_agg("device_sketch").alias("device_sketch"), *[c.alias(name) for name, c in more.items()])


def rolling_stats(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Readings, devices and percentiles of each variable over the ``days`` up to each day that has readings."""
    daily = _merged(summaries.withColumn("day", utc_date(F.col("hour"))), "variable_id", "day")
    ago = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ago")
    in_windows = daily.select("*", ago).withColumn("day", F.date_add("day", F.col("ago")))
    windows = _merged(in_windows, "variable_id", "day", newest=F.min("ago")).where(F.col("newest") == 0)
    return windows.select(
        "variable_id", "day", "n", F.hll_sketch_estimate("device_sketch").alias("devices"),
        *[F.kll_sketch_get_quantile_double("value_sketch", F.lit(q)).alias(name)
          for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))])
