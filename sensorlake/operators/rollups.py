"""Daily trends kept as a table and brought up to date by merging.

The table stores what trends can be merged from: counts, sums, least and greatest values.  A refresh
aggregates the new readings alone and merges them into the stored days they touch; neither earlier
readings nor other days are read.

Each day is a folder with one sub-folder for each refresh that changed it, and its newest one counts.
A refresh never alters older ones, so readers are not disturbed, a failed refresh loses nothing, and one
that is run again starts from the same content and counts no reading twice.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import utc_date
from sensorlake.operators.trends import TREND_COLUMNS
from sensorlake.session import run_dir

KEYS = ["rollup_day", "device_id", "variable_id"]
STORED = ("device_id string, variable_id string, n bigint, n_numeric bigint, min_val double, max_val double, "
          "total double, refreshed_on date, rollup_day date, refresh int")
DAY = re.compile(r"/rollup_day=([^/]+)/(?:refresh=(\d+)/)?[^/]+$")


def daily_parts(readings: DataFrame) -> DataFrame:
    """What the daily trends of readings are made of; readings without an event time are left out."""
    return (readings.where(F.col("event_time").isNotNull())
            .groupBy(utc_date(F.col("event_time")).alias("rollup_day"), "device_id", "variable_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count("double_val").alias("n_numeric"), F.min("double_val").alias("min_val"),
                 F.max("double_val").alias("max_val"), F.sum("double_val").alias("total")))


def merged(parts: DataFrame) -> DataFrame:
    """One row per day, device and variable from any number of parts."""
    return parts.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("n_numeric").alias("n_numeric"), F.min("min_val").alias("min_val"),
                                    F.max("max_val").alias("max_val"), F.sum("total").alias("total"))


def stored_days(spark: SparkSession, location: str, before: int | None = None, days: set[str] | None = None) -> DataFrame:
    """Newest content of every day, or of some ``days`` only, as it was ``before`` a refresh if given.

    The choice is made from the names of the folders; no other file is opened.
    """
    location = location.rstrip("/")
    newest: dict[str, int] = {}
    for file in spark.read.schema(STORED).parquet(location).inputFiles():
        day, refresh = DAY.search(file).groups()
        if (before is None or int(refresh) < before) and (days is None or day in days):
            newest[day] = max(newest.get(day, 0), int(refresh))
    if not newest:
        return spark.createDataFrame([], STORED)
    folders = [f"{location}/rollup_day={day}/refresh={refresh}" for day, refresh in newest.items()]
    return spark.read.schema(STORED).option("basePath", location).parquet(*folders)


def _write(parts: DataFrame, location: str, refresh: int, refreshed_on: dt.date | None, mode: str) -> None:
    (parts.hint("rebalance", "rollup_day").withColumn("refreshed_on", F.lit(refreshed_on).cast("date")).withColumn("refresh", F.lit(refresh))
     .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("rollup_day", "refresh").parquet(location))


def write_rollup(readings: DataFrame, location: str) -> None:
    """Build the rollup of ``readings`` in a new folder; an existing folder is refused."""
    _write(daily_parts(readings), location, 0, None, "error")


def refresh_rollup(new_readings: DataFrame, location: str, refresh: int, refreshed_on: dt.date | None = None) -> None:
    """Merge readings that the rollup does not hold yet into the days they belong to.

    ``refresh`` numbers the refreshes upwards from 1; give a refresh that failed its old number again.
    """
    if refresh < 1:
        raise ValueError("refreshes are numbered from 1")
    spark = new_readings.sparkSession
    parts = daily_parts(new_readings)
    # Written once by day, so that the names of the folders tell which days are touched.
    folder = run_dir(spark, "rollup-parts")
    parts.hint("rebalance", "rollup_day").write.partitionBy("rollup_day").parquet(folder)
    added = spark.read.schema(parts.schema).parquet(folder)
    days = {DAY.search(file).group(1) for file in added.inputFiles() if "/rollup_day=" in file}
    held = stored_days(spark, location, refresh, days).select(*added.columns)
    _write(merged(held.unionByName(added)), location, refresh, refreshed_on, "overwrite")


def read_rollup(spark: SparkSession, location: str) -> DataFrame:
    """The current daily trends, with ``rollup_day`` and the date of each day's last refresh."""
    return (stored_days(spark, location)
            .withColumn("bucket_start", F.timestamp_seconds(F.unix_date("rollup_day").cast("bigint") * F.lit(86_400)))
            .withColumn("avg_val", F.try_divide("total", "n_numeric"))
            .select(*TREND_COLUMNS, "rollup_day", "refreshed_on"))
