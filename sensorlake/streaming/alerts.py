"""Live alerts from the processed topic, right for readings that arrive in any order and however late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import alerts, wire
from sensorlake.operators.alerts import ALERT_COLUMNS, SERIES
from sensorlake.sources.topics import TopicSource, read_topic
from sensorlake.streaming.listener import report_progress

INSTANTS = "device_id string, variable_id string, event_time timestamp, outside bigint, batch bigint, event_day int"
RUNS = ("device_id string, variable_id string, event_day int, run bigint, start timestamp, readings bigint, "
        "next_at timestamp, batch bigint")
CHANGES = ("device_id string, variable_id string, raised_at timestamp, cleared_at timestamp, readings bigint, "
           "withdrawn boolean, batch bigint")


def _known(spark: SparkSession, sink: str, changes_before: int) -> DataFrame:
    """The alerts that stand after all micro-batches before one."""
    changes = spark.read.schema(CHANGES).parquet(f"{sink}/alerts").where(F.col("batch") < F.lit(changes_before))
    key = [*SERIES, "raised_at"]
    last = F.max_by(F.struct("cleared_at", "readings", "withdrawn"), "batch").alias("last")
    return changes.groupBy(*key).agg(last).where(~F.col("last.withdrawn")).select(*key, "last.cleared_at", "last.readings")


def alert_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Work one micro-batch of readings into the alerts and publish those that are new or changed.

    Kept below ``sink``: instants by day, the runs of every day of a series, and changes of alerts.  Only days
    of series that the batch touches are worked out again; their alerts are joined from stored
    runs.  Everything is written under the batch's number, so a repeated batch replaces its own output.
    """
    spark, number = batch.sparkSession, int(batch_id)
    alerts.instants(batch).write.mode("overwrite").partitionBy("event_day").parquet(f"{sink}/instants/batch={number}")
    stored = spark.read.schema(INSTANTS).parquet(f"{sink}/instants").where(F.col("batch") <= F.lit(number))
    touched = stored.where(F.col("batch") == F.lit(number)).select(*SERIES, "event_day").distinct()
    days = [r["event_day"] for r in touched.select("event_day").distinct().collect()]  # bounded by the calendar
    (alerts.daily_runs(stored.where(F.col("event_day").isin(days)).join(touched, [*SERIES, "event_day"], "left_semi"))
     .write.mode("overwrite").parquet(f"{sink}/runs/batch={number}"))
    series = touched.select(*SERIES).distinct()
    runs = (spark.read.schema(RUNS).parquet(f"{sink}/runs").where(F.col("batch") <= F.lit(number))
            .join(series, SERIES, "left_semi"))
    newest = runs.groupBy(*SERIES, "event_day").agg(F.max("batch").alias("batch"))
    now = alerts.join_runs(runs.join(newest, [*SERIES, "event_day", "batch"], "left_semi"))
    changed = now.withColumn("withdrawn", F.lit(False))
    if number:
        before = _known(spark, sink, number).join(series, SERIES, "left_semi")
        gone = before.join(now, [*SERIES, "raised_at"], "left_anti").withColumn("withdrawn", F.lit(True))
        changed = now.exceptAll(before).withColumn("withdrawn", F.lit(False)).unionByName(gone)
    changed.write.mode("overwrite").parquet(f"{sink}/alerts/batch={number}")


def alert_job(spark: SparkSession, source: TopicSource, sink: str, checkpoint: str, trigger: dict | None = None,
              spread: int | None = None) -> StreamingQuery:
    """Processed topic -> alerts, raised when a sensor leaves its plausible range and cleared when it returns.

    Event time decides, not arrival: a late reading may split, join, extend or clear alerts.  Every
    micro-batch publishes what it changed below ``sink/alerts``, alerts that no longer stand as
    ``withdrawn``; :func:`read_alerts` gives those that stand.
    """
    report_progress(spark)
    records = read_topic(spark, source)
    readings = wire.decode_readings(records.repartition(spread) if spread else records, keep=())
    sink = sink.rstrip("/")
    writer = (readings.writeStream.foreachBatch(lambda batch, number: alert_batch(batch, number, sink))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts that stand now."""
    return _known(spark, sink.rstrip("/"), (1 << 63) - 1).select(*ALERT_COLUMNS)
