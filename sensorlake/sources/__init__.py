"""Sources and sinks: topics (Kafka or Parquet folders) and the bulk index sink."""

from sensorlake.sources.index_sink import (BulkClient, FileIndexSink, HttpBulkClient, post_bulk,
                                           read_bulk_counts, read_indexed, write_bulk_files)
from sensorlake.sources.topics import TopicSink, TopicSource, read_topic, write_topic

__all__ = ["BulkClient", "FileIndexSink", "HttpBulkClient", "post_bulk", "read_bulk_counts", "read_indexed", "write_bulk_files",
           "TopicSink", "TopicSource", "read_topic", "write_topic"]
