"""Jobs run over the tables: streams, table maintenance, backfill and reindexing.

Each function runs the job on a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``), streams with an ``availableNow`` trigger so the run ends
when the input is consumed, and returns what the job wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import documents as docs
from sensorlake.plans import processed, raw as raw_plans
from sensorlake.operators import lake, normalize as norm, rollups, shared_table, wire
from sensorlake.operators.trends import TREND_COLUMNS
from sensorlake.schemas import TABLE, TABLE_COLUMNS
from sensorlake.session import message_partitions, pin_utc, read_messages, read_table, run_dir, table_path
from sensorlake.sources.index_sink import FileIndexSink, read_indexed, read_newest
from sensorlake.sources.topics import (TopicSink, TopicSource, file_topic_path, read_file_topic,
                                       read_topic, write_topic)
from sensorlake.streaming import alerts, jobs
from sensorlake.streaming.triggers import trigger_options

RAW_TOPIC = "telemetry.raw"
PROCESSED_TOPIC = "telemetry.readings"
STATION_VARIABLES = ("temperature", "humidity", "pressure", "power", "co2", "status")
REINDEX_FIRST_DAY = dt.date(2026, 3, 10)
REINDEX_LAST_DAY = dt.date(2026, 3, 11)
COMPACT_DAYS = (dt.date(2026, 3, 5), dt.date(2026, 3, 6), dt.date(2026, 3, 7))
COMPACT_TARGET_BYTES = 1024 * 1024 * 1024
REBUILT_DAYS = (dt.date(2026, 3, 12), dt.date(2026, 3, 13), dt.date(2026, 3, 14))
SECOND_ARRIVAL = "2026-03-16 00:00:00"


def _source(data_dir: str, name: str, topic: str) -> TopicSource:
    return TopicSource(topic=topic, path=file_topic_path(table_path(data_dir, name)))


def _table_name(label: str) -> str:
    return f"iot.{label}_{uuid.uuid4().hex[:10]}"


def _once() -> dict:
    return trigger_options(available_now=True)


def _row_hash() -> Column:
    """A hash of a table row in which a NULL counts by its place."""
    return F.xxhash64(*[part for c in TABLE_COLUMNS for part in (F.col(c), F.col(c).isNull())])


def normalize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into processed records; return the processed topic's content."""
    pin_utc(spark)
    run = run_dir(spark, "normalize-stream")
    sink = TopicSink(PROCESSED_TOPIC, path=f"{run}/processed")
    query = jobs.normalize_job(spark, _source(data_dir, "raw_topic", RAW_TOPIC), sink,
                               f"{run}/checkpoint", trigger=_once(), spread=message_partitions(spark))
    query.awaitTermination()
    return read_file_topic(spark, sink.path)


def lake_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the processed topic into a new telemetry table; return the table."""
    pin_utc(spark)
    run = run_dir(spark, "lake-ingest")
    table = _table_name("telemetry")
    query = jobs.lake_job(spark, _source(data_dir, "processed_topic", PROCESSED_TOPIC), table,
                          f"{run}/checkpoint", trigger=_once(), location=f"{run}/table",
                          spread=message_partitions(spark))
    query.awaitTermination()
    return lake.read_rows(spark, table)


def _index_run(spark: SparkSession, data_dir: str, run: str):
    sink = FileIndexSink(f"{run}/indices", max_batch=docs.MAX_BATCH, file_format="parquet")
    rejects = f"{run}/rejects"
    query = jobs.index_job(spark, _source(data_dir, "processed_topic", PROCESSED_TOPIC), sink,
                           f"{run}/index-checkpoint", trigger=_once(), rejects=rejects,
                           spread=message_partitions(spark))
    return query, sink, rejects


def _index_result(spark: SparkSession, sink: FileIndexSink, rejects: str) -> DataFrame:
    indexed = read_indexed(spark, sink).select(
        "partition", "offset", "index_name", "document", F.lit(None).cast("string").alias("reason"))
    rejected = jobs.read_rejects(spark, rejects).select(
        "partition", "offset", F.lit(None).cast("string").alias("index_name"),
        F.lit(None).cast("string").alias("document"), "reason")
    return indexed.unionByName(rejected)


def index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the processed topic into daily indices; return indexed and rejected records."""
    pin_utc(spark)
    run = run_dir(spark, "index-stream")
    query, sink, rejects = _index_run(spark, data_dir, run)
    query.awaitTermination()
    return _index_result(spark, sink, rejects)


def index_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the processed topic into indices that hold one document per device, variable and time; return them."""
    pin_utc(spark)
    run = run_dir(spark, "index-upserts")
    sink = FileIndexSink(f"{run}/indices", max_batch=docs.MAX_BATCH, file_format="parquet")
    jobs.index_job(spark, _source(data_dir, "processed_topic", PROCESSED_TOPIC), sink, f"{run}/checkpoint", trigger=_once(),
                   rejects=f"{run}/rejects", spread=message_partitions(spark), id_fields=docs.REQUIRED_FIELDS).awaitTermination()
    return read_newest(spark, sink).select("index_name", "partition", "offset", "document")


def index_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the processed topic into daily indices; return the log of rejected records."""
    pin_utc(spark)
    query, _, rejects = _index_run(spark, data_dir, run_dir(spark, "index-rejects"))
    query.awaitTermination()
    return jobs.read_rejects(spark, rejects).select("batch_id", "partition", "offset", "reason", "document")


def fanout_table_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run table loading and indexing as two streams over one topic; per record, where it went."""
    pin_utc(spark)
    run = run_dir(spark, "fanout")
    table = _table_name("telemetry")
    table_query = jobs.lake_job(spark, _source(data_dir, "processed_topic", PROCESSED_TOPIC), table,
                                f"{run}/table-checkpoint", trigger=_once(), location=f"{run}/table",
                                spread=message_partitions(spark))
    index_query, sink, rejects = _index_run(spark, data_dir, run)
    jobs.run_all([table_query, index_query])
    # A record is in the table if its row is there as often as the topic holds it.
    row = _row_hash().alias("row")
    sent = wire.decode_to_table_rows(read_messages(spark, data_dir, "processed_topic")).select(
        "partition", "offset", row)
    stored = lake.read_rows(spark, table).select(row).groupBy("row").agg(F.count(F.lit(1)).alias("stored"))
    complete = (sent.groupBy("row").agg(F.count(F.lit(1)).alias("sent")).join(stored, "row", "left")
                .select("row", F.col("sent").eqNullSafe(F.col("stored")).alias("in_table")))
    return (_index_result(spark, sink, rejects).join(sent.join(complete, "row"), ["partition", "offset"], "left")
            .select("partition", "offset", F.coalesce("in_table", F.lit(False)).alias("in_table"),
                    F.col("reason").isNull().alias("indexed"), "reason"))


def raw_to_lake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages straight into a new telemetry table; return the table."""
    pin_utc(spark)
    run = run_dir(spark, "raw-to-lake")
    table = _table_name("telemetry")
    query = jobs.raw_to_lake_job(spark, _source(data_dir, "raw_topic", RAW_TOPIC), table,
                                 f"{run}/checkpoint", trigger=_once(), location=f"{run}/table",
                                 spread=message_partitions(spark))
    query.awaitTermination()
    return lake.read_rows(spark, table)


def trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly trends from the processed topic as a stream; return the current trends."""
    pin_utc(spark)
    run = run_dir(spark, "trend-stream")
    query = jobs.trend_job(spark, _source(data_dir, "processed_topic", PROCESSED_TOPIC),
                           f"{run}/trends", f"{run}/checkpoint", trigger=_once(), spread=message_partitions(spark))
    query.awaitTermination()
    return jobs.read_trends(spark, f"{run}/trends")


def alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear alerts from the processed topic as a stream; return the alerts that stand."""
    pin_utc(spark)
    run = run_dir(spark, "alerts")
    alerts.alert_job(spark, _source(data_dir, "processed_topic", PROCESSED_TOPIC), f"{run}/out", f"{run}/checkpoint",
                     trigger=_once(), spread=message_partitions(spark)).awaitTermination()
    return alerts.read_alerts(spark, f"{run}/out")


def encode_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historian rows as raw producer messages, also appended to a raw topic folder."""
    pin_utc(spark)
    messages = wire.encode_raw(read_table(spark, data_dir, "station_log"), "device_id", "sample_time",
                               STATION_VARIABLES, keep=("sample_id",))
    write_topic(messages.select(F.lit(None).cast("string").alias("key"), "value"),
                TopicSink(RAW_TOPIC, path=f"{run_dir(spark, 'replay')}/raw"))
    return messages


def backfill(spark: SparkSession, wide: DataFrame, raw_topic_path: str, table: str,
             location: str | None = None) -> None:
    """Replay wide historian rows through the raw message format into the table.

    The messages are appended to the raw topic first (the replay input, no key), then
    read back, normalized and appended to the table, as if the devices had sent them.
    """
    messages = wire.encode_raw(wide, "device_id", "sample_time", STATION_VARIABLES)
    write_topic(messages.select(F.lit(None).cast("string").alias("key"), "value"),
                TopicSink(RAW_TOPIC, path=raw_topic_path))
    replayed = read_topic(spark, TopicSource(RAW_TOPIC, path=raw_topic_path), streaming=False)
    lake.ensure_table(spark, table, location=location)
    lake.append_rows(lake.to_table_rows(norm.normalize(replayed, keep=())), table)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the historian export into a new telemetry table; return the table."""
    pin_utc(spark)
    run = run_dir(spark, "backfill")
    table = _table_name("telemetry")
    backfill(spark, read_table(spark, data_dir, "station_log"), f"{run}/raw", table, f"{run}/table")
    return lake.read_rows(spark, table)


def backfill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill hours that the table lacks from the historian export; return the added rows."""
    pin_utc(spark)
    run = run_dir(spark, "missing-hours")
    table = _table_name("telemetry")
    lake.ensure_table(spark, table, location=f"{run}/table")
    lake.append_rows(read_table(spark, data_dir, "lake_readings"), table)
    replay = wire.encode_raw(read_table(spark, data_dir, "station_log"), "device_id", "sample_time", STATION_VARIABLES)
    candidates = lake.to_table_rows(norm.normalize(replay, keep=()))
    # Saved first: the rows to add are chosen by what the table held before.
    lake.missing_hours(candidates, lake.read_rows(spark, table)).write.parquet(f"{run}/added")
    added = spark.read.schema(TABLE).parquet(f"{run}/added")
    lake.append_rows(added, table)
    return added


def append_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append decoded processed readings to a table holding the telemetry rows; return it."""
    pin_utc(spark)
    run = run_dir(spark, "append")
    table = _table_name("telemetry")
    lake.ensure_table(spark, table, location=f"{run}/table")
    lake.append_rows(read_table(spark, data_dir, "lake_readings"), table)
    lake.append_rows(wire.decode_to_table_rows(read_messages(spark, data_dir, "processed_topic"),
                                               keep=()), table)
    return lake.read_rows(spark, table)


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact three days of a table written as many small files; return the table."""
    pin_utc(spark)
    run, table = run_dir(spark, "compact"), _table_name("telemetry")
    lake.ensure_table(spark, table, location=f"{run}/table")
    shared_table.append(read_table(spark, data_dir, "lake_readings"), table, f"{run}/first", records=500)
    lake.compact_table(spark, table, list(COMPACT_DAYS), COMPACT_TARGET_BYTES)
    return lake.read_rows(spark, table)


def shared_table_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream, backfill, compact and stream again on one table; return the table.

    The second half of the processed topic arrives after the compaction; the same stream resumes.
    """
    pin_utc(spark)
    run, table = run_dir(spark, "shared-table"), _table_name("telemetry")
    records = read_table(spark, data_dir, "processed_topic")
    early = F.col("timestamp") < F.lit(SECOND_ARRIVAL).cast("timestamp")

    def arrive(part: DataFrame) -> None:
        part.write.mode("append").parquet(f"{run}/topic")
        jobs.lake_job(spark, TopicSource(PROCESSED_TOPIC, path=f"{run}/topic"), table, f"{run}/checkpoint",
                      trigger=_once(), location=f"{run}/table", spread=message_partitions(spark)).awaitTermination()

    arrive(records.where(early))
    backfill(spark, read_table(spark, data_dir, "station_log"), f"{run}/raw", table)
    shared_table.compact(spark, table, target_bytes=COMPACT_TARGET_BYTES)
    arrive(records.where(~early))
    return lake.read_rows(spark, table)


def rebuild_table_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace three days of the telemetry table by what the raw topic has of them; return the table."""
    pin_utc(spark)
    run, table = run_dir(spark, "rebuild"), _table_name("telemetry")
    lake.ensure_table(spark, table, location=f"{run}/table")
    lake.append_rows(read_table(spark, data_dir, "lake_readings"), table)
    measured = lake.to_table_rows(norm.normalize(read_messages(spark, data_dir, "raw_topic"), keep=()))
    shared_table.replace_days(spark, table, measured, list(REBUILT_DAYS))
    return lake.read_rows(spark, table)


def raw_to_table_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole platform; return each published record with its table row and its index.

    The raw topic is normalized into the processed topic; the table and the indices then read that
    topic as streams of their own.  Any failure ends the run with its error.
    """
    pin_utc(spark)
    run, table, spread = run_dir(spark, "platform"), _table_name("telemetry"), message_partitions(spark)
    topic = f"{run}/processed"
    jobs.run_all([jobs.normalize_job(spark, _source(data_dir, "raw_topic", RAW_TOPIC), TopicSink(PROCESSED_TOPIC, path=topic),
                                     f"{run}/normalize-checkpoint", trigger=_once(), spread=spread)])
    published = TopicSource(PROCESSED_TOPIC, path=topic)
    sink, rejects = FileIndexSink(f"{run}/indices", max_batch=docs.MAX_BATCH, file_format="parquet"), f"{run}/rejects"
    jobs.run_all([
        jobs.lake_job(spark, published, table, f"{run}/table-checkpoint", trigger=_once(), location=f"{run}/table", spread=spread),
        jobs.index_job(spark, published, sink, f"{run}/index-checkpoint", trigger=_once(), rejects=rejects, spread=spread)])
    stored = lake.read_rows(spark, table).select(_row_hash().alias("row")).distinct()
    records = wire.decode_to_table_rows(read_topic(spark, published, streaming=False)).withColumn("row", _row_hash())
    # A record without its row in the table, or without a place in an index or among the rejects, would be missed here.
    # Merged, as compressed files look small enough to broadcast when their rows are not.
    placed = _index_result(spark, sink, rejects).drop("document")
    return (records.join(stored.hint("merge"), "row").join(placed.hint("merge"), ["partition", "offset"])
            .select("partition", "offset", *TABLE_COLUMNS, "index_name", "reason"))


def rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup of the table, merge the processed topic's rows into it; return it."""
    pin_utc(spark)
    rollup = f"{run_dir(spark, 'rollup')}/rollup"
    rollups.write_rollup(read_table(spark, data_dir, "lake_readings"), rollup)
    new_rows = wire.decode_to_table_rows(read_messages(spark, data_dir, "processed_topic"), keep=())
    rollups.refresh_rollup(new_rows, rollup, refresh=1)
    return rollups.read_rollup(spark, rollup).select(*TREND_COLUMNS)


def daily_rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily rollup up to date as readings arrive, one refresh per day of arrival.

    Returns the rollup after the last refresh; ``refreshed_on`` is the arrival date that last
    changed a day.  Dates of arrival are bounded by the calendar.
    """
    pin_utc(spark)
    run = run_dir(spark, "daily-rollup")
    rollups.write_rollup(read_table(spark, data_dir, "lake_readings"), f"{run}/rollup")
    (wire.decode_to_table_rows(read_messages(spark, data_dir, "processed_topic"), keep=("timestamp",))
     .withColumn("arrived", F.to_date("timestamp")).drop("timestamp").write.partitionBy("arrived").parquet(f"{run}/arrivals"))
    arrivals = spark.read.parquet(f"{run}/arrivals")
    for refresh, (date,) in enumerate(arrivals.select("arrived").distinct().orderBy("arrived").collect(), start=1):
        arrived = arrivals.where(F.col("arrived").eqNullSafe(F.lit(date)))
        rollups.refresh_rollup(arrived, f"{run}/rollup", refresh, refreshed_on=date)
    return rollups.read_rollup(spark, f"{run}/rollup").select(
        F.col("rollup_day").alias("day"), "device_id", "variable_id", "n", "n_numeric", "min_val", "max_val",
        "avg_val", "refreshed_on")


def reindex_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the indices of 10-11 March 2026 from the table; return them.

    Rows that cannot be indexed are written beside the indices.
    """
    pin_utc(spark)
    run = run_dir(spark, "reindex")
    documents, rejected = lake.reindex_documents(read_table(spark, data_dir, "lake_readings"), REINDEX_FIRST_DAY,
                                                 REINDEX_LAST_DAY, partition_pruning=False)
    lake.replace_indices(documents, f"{run}/indices", REINDEX_FIRST_DAY, REINDEX_LAST_DAY)
    rejected.write.parquet(f"{run}/rejected")
    return lake.read_indices(spark, f"{run}/indices")


# Reference SQL (DuckDB) over the tables registered as views under their names.
_TABLE_COLUMNS_SQL = "device_id, event_time, variable_id, string_val, double_val, year, month, day"
_HOURLY_TREND_SQL = """
SELECT device_id, variable_id, time_bucket(INTERVAL {width}, event_time) AS bucket_start,
       count(*) AS n, count(double_val) AS n_numeric, min(double_val) AS min_val,
       max(double_val) AS max_val, avg(double_val) AS avg_val
FROM ({rows}) WHERE event_time IS NOT NULL GROUP BY ALL
"""

LAKE_INGEST_STREAM_SQL = f"SELECT {_TABLE_COLUMNS_SQL} FROM ({processed.DECODE_PROCESSED_SQL})"

APPEND_READINGS_SQL = (f"SELECT {_TABLE_COLUMNS_SQL} FROM lake_readings UNION ALL "
                       f"SELECT {_TABLE_COLUMNS_SQL} FROM ({processed.DECODE_PROCESSED_SQL})")

TREND_STREAM_SQL = _HOURLY_TREND_SQL.format(width="1 HOUR", rows=processed.DECODE_PROCESSED_SQL)

ROLLUP_REFRESH_SQL = _HOURLY_TREND_SQL.format(width="1 DAY", rows=APPEND_READINGS_SQL)

DAILY_ROLLUP_TABLE_SQL = f"""
WITH t AS ({ROLLUP_REFRESH_SQL}),
a AS (
  SELECT CAST(d.event_time AS DATE) AS day,
         max(CAST(timezone('UTC', p."timestamp") AS DATE)) AS refreshed_on
  FROM ({processed.DECODE_PROCESSED_SQL}) d
  JOIN processed_topic p ON d."partition" = p."partition" AND d."offset" = p."offset"
  WHERE d.event_time IS NOT NULL GROUP BY 1)
SELECT CAST(t.bucket_start AS DATE) AS day, device_id, variable_id, n, n_numeric, min_val, max_val, avg_val,
       refreshed_on
FROM t LEFT JOIN a ON CAST(t.bucket_start AS DATE) = a.day
"""

ALERT_STREAM_SQL = f"""
WITH r AS (
  SELECT device_id, variable_id, event_time, CAST(count(*) FILTER (isnan(double_val) OR double_val NOT BETWEEN low AND high) AS BIGINT) AS outside
  FROM ({processed.DECODE_PROCESSED_SQL}) JOIN (VALUES ('temperature', 20, 30), ('humidity', 30, 70), ('pressure', 950, 1050),
       ('power', 100, 1000), ('co2', 400, 2000)) v(name, low, high) ON variable_id = name
  WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND double_val IS NOT NULL GROUP BY ALL),
g AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, variable_id ORDER BY event_time)
          - row_number() OVER (PARTITION BY device_id, variable_id, outside > 0 ORDER BY event_time) AS run,
         lead(event_time) OVER (PARTITION BY device_id, variable_id ORDER BY event_time) AS next_at FROM r)
SELECT device_id, variable_id, min(event_time) AS raised_at, arg_max(struct_pack(t := next_at), event_time).t AS cleared_at,
       CAST(sum(outside) AS BIGINT) AS readings
FROM g WHERE outside > 0 GROUP BY device_id, variable_id, run
"""

INDEX_STREAM_SQL = f"""
WITH v AS ({processed.VALIDATE_DOCUMENTS_SQL})
SELECT v."partition", v."offset",
       CASE WHEN reason IS NULL THEN 'iot-data-' ||
            replace(substr(json_extract_string(decode(p.value), '$.event_time'), 1, 10), '-', '_') END AS index_name,
       CASE WHEN reason IS NULL THEN decode(p.value) END AS document, reason
FROM v JOIN processed_topic p ON v."partition" = p."partition" AND v."offset" = p."offset"
"""

FANOUT_TABLE_AND_INDEX_SQL = f"""
SELECT "partition", "offset", true AS in_table, reason IS NULL AS indexed, reason
FROM ({processed.VALIDATE_DOCUMENTS_SQL})
"""

INDEX_UPSERTS_SQL = f"""
SELECT i.index_name, i."partition", i."offset", i.document
FROM ({INDEX_STREAM_SQL}) i JOIN processed_topic p ON i."partition" = p."partition" AND i."offset" = p."offset"
WHERE i.reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY i.index_name, json_extract_string(i.document, '$.device_id'), json_extract_string(i.document, '$.variable_id'),
                 json_extract_string(i.document, '$.event_time')
    ORDER BY p."timestamp" DESC NULLS LAST, i."partition" DESC, i."offset" DESC) = 1
"""

INDEX_REJECT_LOG_SQL = f"""
SELECT v."partition", v."offset", v.reason, decode(p.value) AS document
FROM ({processed.VALIDATE_DOCUMENTS_SQL}) v JOIN processed_topic p
  ON v."partition" = p."partition" AND v."offset" = p."offset" WHERE v.reason IS NOT NULL
"""

COMPACT_PARTITIONS_SQL = f"SELECT {_TABLE_COLUMNS_SQL} FROM lake_readings"

RAW_TO_LAKE_STREAM_SQL = "WITH " + raw_plans.NORMALIZED_CTE + """
SELECT device_id, event_time, variable_id, string_val, double_val,
       CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       CAST(day(event_time) AS INTEGER) AS day
FROM readings
"""

REBUILD_TABLE_DAYS_SQL = f"""
SELECT {_TABLE_COLUMNS_SQL} FROM lake_readings
WHERE event_time IS NULL OR CAST(timezone('UTC', event_time) AS DATE) NOT BETWEEN '2026-03-12' AND '2026-03-14'
UNION ALL
SELECT * FROM ({RAW_TO_LAKE_STREAM_SQL}) WHERE CAST(event_time AS DATE) BETWEEN '2026-03-12' AND '2026-03-14'
"""


def _number_text_sql(col: str) -> str:
    text = f"CAST({col} AS VARCHAR)"
    return (f"CASE {text} WHEN 'nan' THEN 'NaN' WHEN 'inf' THEN 'Infinity' "
            f"WHEN '-inf' THEN '-Infinity' ELSE {text} END")


BACKFILL_HISTORY_SQL = " UNION ALL ".join(
    f"""SELECT device_id, CAST(timezone('UTC', sample_time) AS TIMESTAMP) AS event_time, '{v}' AS variable_id,
       {_number_text_sql(v)} AS string_val, {v} AS double_val,
       CAST(year(timezone('UTC', sample_time)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', sample_time)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', sample_time)) AS INTEGER) AS day
FROM station_log WHERE {v} IS NOT NULL""" for v in STATION_VARIABLES if v != "status") + """
UNION ALL
SELECT device_id, CAST(timezone('UTC', sample_time) AS TIMESTAMP), 'status', status,
       CASE WHEN regexp_full_match(status, '\\s*[+-]?(NaN|Infinity|(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?[dDfF]?)\\s*')
            THEN TRY_CAST(regexp_replace(trim(status), '[dDfF]$', '') AS DOUBLE) END,
       CAST(year(timezone('UTC', sample_time)) AS INTEGER), CAST(month(timezone('UTC', sample_time)) AS INTEGER),
       CAST(day(timezone('UTC', sample_time)) AS INTEGER)
FROM station_log WHERE status IS NOT NULL
"""

SHARED_TABLE_WRITERS_SQL = f"{LAKE_INGEST_STREAM_SQL} UNION ALL SELECT * FROM ({BACKFILL_HISTORY_SQL})"

BACKFILL_MISSING_HOURS_SQL = f"""
SELECT DISTINCT * FROM ({BACKFILL_HISTORY_SQL}) c WHERE event_time IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM lake_readings r WHERE r.device_id = c.device_id AND r.variable_id = c.variable_id
    AND date_trunc('hour', CAST(timezone('UTC', r.event_time) AS TIMESTAMP)) = date_trunc('hour', c.event_time))
"""
