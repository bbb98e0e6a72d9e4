"""Topic sources and sinks.

A topic is Kafka when bootstrap servers are given, otherwise a folder (or glob) of
Parquet files holding topic records with the same columns a Kafka source yields.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schemas import TOPIC_RECORD


@dataclass
class TopicSource:
    """Where topic records come from.

    ``starting_offsets`` applies to Kafka (``latest`` by default, as deployed); a file
    topic is read from its first file.  ``options`` pass through to the reader, e.g.
    ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger`` for rate limiting.
    """
    topic: str
    bootstrap_servers: str | None = None
    path: str | None = None
    starting_offsets: str = "latest"
    group_id: str | None = None
    options: dict = field(default_factory=dict)


@dataclass
class TopicSink:
    """Where topic records go: Kafka (``bootstrap_servers``) or a Parquet folder (``path``)."""
    topic: str
    bootstrap_servers: str | None = None
    path: str | None = None
    options: dict = field(default_factory=dict)


def kafka_options(source: TopicSource, streaming: bool = True) -> dict:
    """Reader options for a Kafka topic source.

    No consumer group is set unless asked for, so every query tracks its own offsets
    in its checkpoint; a batch read starts from the earliest offsets.
    """
    options = {"kafka.bootstrap.servers": source.bootstrap_servers, "subscribe": source.topic,
               "startingOffsets": source.starting_offsets if streaming else "earliest"}
    if source.group_id:
        options["kafka.group.id"] = source.group_id
    options.update(source.options)
    return options


def read_topic(spark: SparkSession, source: TopicSource, streaming: bool = True) -> DataFrame:
    """Topic records ``key, value, topic, partition, offset, timestamp, timestampType``."""
    reader = spark.readStream if streaming else spark.read
    if source.bootstrap_servers:
        return reader.format("kafka").options(**kafka_options(source, streaming)).load()
    if not source.path:
        raise ValueError("a topic source needs bootstrap servers or a path")
    return with_positions(reader.schema(TOPIC_RECORD).options(**source.options).parquet(source.path))


def with_positions(records: DataFrame) -> DataFrame:
    """Records of a file topic, those without a position placed by their file and row.

    A file's name, unique by design, gives the partition and the high half of the offset; the
    row's number gives the low half.  Files are never changed, so every reading of the topic
    finds the same positions.  Without an append time the file's own counts.
    """
    file = F.xxhash64("_metadata.file_name")
    offset = F.shiftleft(F.shiftrightunsigned(file, 33), 32) + F.col("_metadata.row_index")
    made = {"partition": file.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"), "offset": offset,
            "timestamp": F.col("_metadata.file_modification_time"), "timestampType": F.lit(0)}
    return records.select(*[F.coalesce(F.col(f.name), made[f.name]).alias(f.name) if f.name in made
                            else F.col(f.name) for f in TOPIC_RECORD.fields])


def as_topic_records(keyed: DataFrame, topic: str) -> DataFrame:
    """``key``/``value`` text columns as topic record bytes for a file topic."""
    return keyed.select(F.col("key").cast("binary").alias("key"),
                        F.col("value").cast("binary").alias("value"),
                        F.lit(topic).alias("topic"))


def write_topic(keyed: DataFrame, sink: TopicSink, checkpoint: str | None = None,
                trigger: dict | None = None):
    """Append key/value records to a topic; streaming input starts a query and returns it."""
    if keyed.isStreaming:
        writer = keyed.writeStream if sink.bootstrap_servers else \
            as_topic_records(keyed, sink.topic).writeStream
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        if sink.bootstrap_servers:
            return (writer.format("kafka").option("kafka.bootstrap.servers", sink.bootstrap_servers)
                    .option("topic", sink.topic).options(**sink.options).start())
        return writer.format("parquet").options(**sink.options).start(sink.path)
    if sink.bootstrap_servers:
        (keyed.write.format("kafka").option("kafka.bootstrap.servers", sink.bootstrap_servers)
         .option("topic", sink.topic).options(**sink.options).save())
        return None
    as_topic_records(keyed, sink.topic).write.mode("append").options(**sink.options).parquet(sink.path)
    return None


def read_file_topic(spark: SparkSession, path: str) -> DataFrame:
    """Records of a file topic written by ``write_topic``, with key and value as text."""
    return spark.read.parquet(path).select(F.col("key").cast("string").alias("key"),
                                           F.col("value").cast("string").alias("value"))


def file_topic_path(path: str) -> str:
    """A path a streaming file source accepts for a file topic.

    A folder is used as is.  A single ``*.parquet`` file becomes a one-file glob: the
    streaming file source needs a folder or a glob, never a bare file.
    """
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path
