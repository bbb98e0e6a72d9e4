"""Alerts: times in which a sensor was outside its plausible range.

An instant of a series is bad if any of its readings is outside.  An alert is a run of consecutive bad
instants; the next instant of the series clears it.  Runs are found within days, so no task holds
a whole series, and those at the edges of days are then joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.trends import PLAUSIBLE_RANGES

SERIES = ["device_id", "variable_id"]
ALERT_COLUMNS = [*SERIES, "raised_at", "cleared_at", "readings"]
DAY_MICROS = 86_400_000_000


def instants(readings: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Per series and instant, how many readings were ``outside`` their range (inclusive; NaN is outside).

    ``event_day`` counts UTC days since 1970.  Readings without device, time or number, and of
    variables without a range, don't count.
    """
    inside = F.lit(False)
    for name, (low, high) in (ranges or PLAUSIBLE_RANGES).items():
        inside = inside | ((F.col("variable_id") == F.lit(name)) & F.col("double_val").between(low, high))
    return (readings.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull()
                           & F.col("double_val").isNotNull() & F.col("variable_id").isin(*(ranges or PLAUSIBLE_RANGES)))
            .groupBy(*SERIES, "event_time").agg(F.sum(F.when(inside, 0).otherwise(1)).alias("outside"))
            .withColumn("event_day", F.floor(F.unix_micros("event_time") / F.lit(DAY_MICROS)).cast("int")))


def daily_runs(found: DataFrame) -> DataFrame:
    """Runs of bad or good instants within each day of each series.

    ``run`` counts them; ``next_at`` is the first instant of the day's next run, NULL for the last.
    An instant may come in several rows, whose readings add up.
    """
    by_day = Window.partitionBy(*SERIES, "event_day")
    bad = F.col("outside") > F.lit(0)
    turns = F.coalesce(bad != F.lag(bad).over(by_day.orderBy("event_time")), F.lit(True)).cast("int")
    runs = (found.groupBy(*SERIES, "event_day", "event_time").agg(F.sum("outside").alias("outside"))
            .withColumn("turns", turns).withColumn("run", F.sum("turns").over(by_day.orderBy("event_time")))
            .groupBy(*SERIES, "event_day", "run")
            .agg(F.min("event_time").alias("start"), F.sum("outside").alias("readings")))
    return runs.withColumn("next_at", F.lead("start").over(by_day.orderBy("run")))


def join_runs(runs: DataFrame) -> DataFrame:
    """Alerts from the runs of all days: an alert may last over several of them."""
    by_time = Window.partitionBy(*SERIES).orderBy("event_day", "run")
    bad = F.col("readings") > F.lit(0)
    at_edge = (F.col("run") == F.lit(1)) | F.col("next_at").isNull()
    starts = F.coalesce((bad != F.lag(bad).over(by_time)) | (F.col("event_day") == F.lag("event_day").over(by_time)),
                        F.lit(True)).cast("int")
    edges = (runs.where(at_edge).withColumn("starts", starts).withColumn("chain", F.sum("starts").over(by_time))
             .groupBy(*SERIES, "chain").agg(F.min("start").alias("raised_at"), F.sum("readings").alias("readings"),
                                            F.max_by("next_at", F.struct("event_day", "run")).alias("next_at"))
             .withColumn("cleared_at", F.coalesce("next_at", F.lead("raised_at").over(
                 Window.partitionBy(*SERIES).orderBy("chain")))))
    inner = runs.where(~at_edge).withColumnsRenamed({"start": "raised_at", "next_at": "cleared_at"})
    return edges.select(*ALERT_COLUMNS).unionByName(inner.select(*ALERT_COLUMNS)).where(bad)
