"""The long-running jobs: normalize, table ingest, indexing, and live trends.

Each job is one entry point taking a source, a sink, a checkpoint folder and a trigger.
Offsets are checkpointed, so a restart resumes where the last committed micro-batch
ended; file and table sinks commit exactly once, and the index sink replaces a replayed
batch's output.  ``StreamingQuery.awaitTermination`` raises when a query fails, so a
failure ends the caller instead of exiting quietly.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions import utc_hour_start
from sensorlake.operators import documents as docs
from sensorlake.operators import normalize as norm
from sensorlake.operators import shared_table, wire
from sensorlake.operators.lake import ensure_table, to_table_rows
from sensorlake.operators.trends import TREND_COLUMNS, trend_aggregates
from sensorlake.schemas import PARTITION_COLUMNS, TABLE_COLUMNS
from sensorlake.sources.index_sink import FileIndexSink, post_bulk, write_bulk_files
from sensorlake.sources.topics import TopicSink, TopicSource, read_topic, write_topic
from sensorlake.streaming.listener import report_progress
from sensorlake.streaming.triggers import trigger_options

LOG = logging.getLogger("sensorlake.jobs")
NORMALIZE_METRICS = "normalize_counts"
INDEX_METRICS = "index_counts"
DEFAULT_TABLE_TRIGGER = "30 seconds"
DEFAULT_INDEX_TRIGGER = "5 seconds"


def _records(spark: SparkSession, source: TopicSource, spread: int | None) -> DataFrame:
    """The source's records, spread over ``spread`` tasks per micro-batch if given.

    Parsing dominates the cost, so a source with fewer partitions than cores can be
    spread; for Kafka the ``minPartitions`` source option does the same without a shuffle.
    """
    records = read_topic(spark, source)
    return records.repartition(spread) if spread else records


def normalize_job(spark: SparkSession, source: TopicSource, sink: TopicSink, checkpoint: str,
                  trigger: dict | None = None, precision: str = "ms",
                  spread: int | None = None) -> StreamingQuery:
    """Raw topic -> one processed record per reading, keyed by device, on the processed topic.

    Stateless and shuffle-free: parallelism follows the source partitions (unless
    ``spread``).  Per-batch counts (records, quarantined, readings, NULL device/time)
    are observed in the same pass under ``normalize_counts``.
    """
    report_progress(spark)
    records = _records(spark, source, spread)
    readings = norm.normalize(records, keep=(), observe=NORMALIZE_METRICS)
    keyed = wire.encode_readings(readings, precision)
    return write_topic(keyed, sink, checkpoint, trigger)


def _append_stream(rows: DataFrame, table: str, checkpoint: str, trigger: dict | None, provider: str) -> StreamingQuery:
    """Append a stream of table rows, each exactly once, to a table that others may write as well.

    A Parquet table gets every micro-batch through a folder of its own, which a repeated batch finds
    again; other providers commit by themselves.
    """
    spark = rows.sparkSession
    if provider == "parquet":
        folder = (f"{shared_table.table_folder(spark, table)}/_appends/"
                  f"{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}")

        def handle(batch: DataFrame, batch_id: int) -> None:
            shared_table.append(batch, table, f"{folder}/{int(batch_id)}")
            spark.catalog.refreshTable(table)

        writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    else:
        writer = (rows.writeStream.format(provider).outputMode("append").partitionBy(*PARTITION_COLUMNS)
                  .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start() if provider == "parquet" else writer.toTable(table)


def lake_job(spark: SparkSession, source: TopicSource, table: str, checkpoint: str,
             trigger: dict | None = None, provider: str = "parquet",
             location: str | None = None, properties: dict | None = None,
             spread: int | None = None) -> StreamingQuery:
    """Processed topic -> appended rows of the date-partitioned telemetry table.

    Creates the namespace and table when missing, then appends every record as one row
    (a corrupt record as an all-NULL row in the NULL partition); nothing is merged.
    """
    report_progress(spark)
    ensure_table(spark, table, provider=provider, location=location, properties=properties,
                 checkpoint=checkpoint)
    rows = wire.decode_to_table_rows(_records(spark, source, spread), keep=()).select(*TABLE_COLUMNS)
    trigger = trigger if trigger is not None else trigger_options(DEFAULT_TABLE_TRIGGER)
    return _append_stream(rows, table, checkpoint, trigger, provider)


def raw_to_lake_job(spark: SparkSession, source: TopicSource, table: str, checkpoint: str,
                    trigger: dict | None = None, provider: str = "parquet",
                    location: str | None = None, spread: int | None = None) -> StreamingQuery:
    """Raw topic -> readings appended straight to the table (no processed topic between)."""
    report_progress(spark)
    ensure_table(spark, table, provider=provider, location=location, checkpoint=checkpoint)
    readings = norm.normalize(_records(spark, source, spread), keep=(), observe=NORMALIZE_METRICS)
    return _append_stream(to_table_rows(readings), table, checkpoint, trigger, provider)


def index_batch(batch: DataFrame, batch_id: int, sink: FileIndexSink | None, rejects: str | None,
                prefix: str = docs.DEFAULT_PREFIX, client_factory=None, id_fields: Sequence[str] = ()) -> dict:
    """Index one micro-batch: validate, route, write bulk requests, set rejects aside.

    With ``id_fields`` only the last version of each id is written, under that id.
    Returns the batch's counts of indexed and rejected documents.  Any write error
    raises, which fails the micro-batch so it is replayed after a restart.
    """
    position = ("timestamp", "partition", "offset") if id_fields else ("partition", "offset")
    validated = docs.validate_documents(batch, position, id_fields).persist()
    try:
        accepted, rejected = docs.split_valid(validated)
        routed = docs.with_index_name(accepted, prefix)
        if id_fields:
            routed = docs.newest_versions(routed, ["fields"], position).withColumn("id", docs.document_id(["fields"]))
            actions = docs.to_bulk_actions(routed, ["fields"], (*position, "payload", "id"), version="timestamp")
        else:
            actions = docs.to_bulk_actions(routed, keep=(*position, "payload"))
        if client_factory is not None:
            post_bulk(actions, client_factory, sink.max_batch if sink else docs.MAX_BATCH)
        if sink is not None:
            document = F.col("payload").alias("document")
            write_bulk_files(actions, sink, batch_id, extra_cols=(*position, document, *(["id"] if id_fields else [])))
        if rejects:
            (rejected.select("partition", "offset", "reason", F.col("payload").alias("document"))
             .write.mode("overwrite")
             .parquet(f"{rejects.rstrip('/')}/batch={int(batch_id)}"))
        counts = validated.agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("indexed"),
                               F.count("reason").alias("rejected")).first().asDict()
        LOG.info("index batch %s: %s", batch_id, counts)
        return counts
    finally:
        validated.unpersist()


def index_job(spark: SparkSession, source: TopicSource, sink: FileIndexSink | None, checkpoint: str,
              trigger: dict | None = None, rejects: str | None = None,
              prefix: str = docs.DEFAULT_PREFIX, client_factory=None,
              spread: int | None = None, id_fields: Sequence[str] = ()) -> StreamingQuery:
    """Processed topic -> daily indices in bulk requests of at most ``sink.max_batch``.

    Runs every 5 seconds by default, so pending documents are flushed at least that
    often; each micro-batch is written completely before its offsets commit, so a clean
    stop leaves nothing pending.  Rejected records go to ``rejects`` with their reason.

    With ``id_fields``, members whose texts together identify a document, a document sent again
    or corrected replaces the earlier one; read a file sink with ``read_newest`` then.
    """
    report_progress(spark)
    records = _records(spark, source, spread)
    trigger = trigger if trigger is not None else trigger_options(DEFAULT_INDEX_TRIGGER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        index_batch(batch, batch_id, sink, rejects, prefix, client_factory, id_fields)

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """The log of rejected records: ``partition, offset, reason, document, batch_id``."""
    return (spark.read.schema("partition int, offset bigint, reason string, document string, batch bigint")
            .parquet(rejects).withColumnRenamed("batch", "batch_id"))


def trend_job(spark: SparkSession, source: TopicSource, sink: str, checkpoint: str,
              trigger: dict | None = None, spread: int | None = None) -> StreamingQuery:
    """Processed topic -> hourly per-device trends, updated as readings arrive.

    A streaming aggregation with no watermark, so a late reading updates its own hour
    however late it is.  Each micro-batch emits only the buckets it changed (update
    mode) into ``sink/batch=<id>``, replaced on replay; :func:`read_trends` reads the
    latest version of every bucket.  Aggregate state lives in the checkpoint.
    """
    rows = wire.decode_readings(_records(spark, source, spread), keep=())
    trends = (rows.where(F.col("event_time").isNotNull())
              .groupBy("device_id", "variable_id",
                       utc_hour_start(F.col("event_time")).alias("bucket_start"))
              .agg(*trend_aggregates()))

    def emit(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite")
         .parquet(f"{sink.rstrip('/')}/batch={int(batch_id)}"))

    writer = (trends.writeStream.outputMode("update").foreachBatch(emit)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_trends(spark: SparkSession, sink: str) -> DataFrame:
    """Current hourly trends: the newest emitted version of every bucket."""
    changes = spark.read.parquet(sink)
    keys = ["device_id", "variable_id", "bucket_start"]
    latest = F.max_by(F.struct(*[c for c in TREND_COLUMNS if c not in keys]), F.col("batch"))
    return (changes.groupBy(*keys).agg(latest.alias("t"))
            .select(*keys, "t.*").select(*TREND_COLUMNS))


def run_all(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query has ended; if one fails, stop the others and raise its error.

    The queries are asked in turn, so a failure is noticed while another runs on.
    """
    running = list(queries)
    try:
        while running:
            running = [q for q in running if not q.awaitTermination(poll_seconds)]
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
