"""Bulk index sinks.

``FileIndexSink`` keeps one folder per daily index and writes each micro-batch into its
own sub-folder, replacing it on replay, so delivery is effectively exactly-once.  In
``ndjson`` format each file is one bulk request body of at most ``max_batch`` documents,
ready to post; that means many small files, so at volume prefer ``parquet`` (documents in
normal-sized files, each row tagged with its request id) or ``post_bulk``, which sends the
requests to a search service through a client built inside each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.documents import with_request_ids


class BulkClient(Protocol):
    """A search-service client: ``bulk(lines)`` sends one NDJSON request, returns errors."""

    def bulk(self, lines: list[str]) -> list[str]: ...


@dataclass
class FileIndexSink:
    """A folder with one sub-folder per index (``index_name=<name>``).

    ``file_format`` is ``ndjson`` (bulk request bodies) or ``parquet`` (queryable store).
    """
    path: str
    max_batch: int = 100
    file_format: str = "ndjson"


def write_bulk_files(actions: DataFrame, sink: FileIndexSink, batch_id: int = 0,
                     extra_cols: Iterable = ()) -> None:
    """Write bulk action/source pairs of one batch, replacing that batch's earlier output.

    Folders are ``index_name=<index>/batch=<id>``; a dynamic partition overwrite replaces
    only the folders this batch writes.  In ``ndjson`` format every file is one bulk
    request body of at most ``max_batch`` documents, ready to post as is; in ``parquet``
    format the documents are stored queryable, with the ``request_id`` of the bulk
    request each belongs to.  A write error raises, failing the batch.
    """
    with_batch = actions.withColumn("batch", F.lit(int(batch_id)))
    writer_df = (with_batch.select(F.concat_ws("\n", "action", "source").alias("value"),
                                   "index_name", "batch")
                 if sink.file_format == "ndjson"
                 else with_request_ids(with_batch, sink.max_batch).select(
                     *extra_cols, "request_id", "action", "source", "index_name", "batch"))
    writer = (writer_df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("index_name", "batch"))
    if sink.file_format == "ndjson":
        writer.option("maxRecordsPerFile", sink.max_batch).text(sink.path)
    else:
        writer.parquet(sink.path)


def read_indexed(spark: SparkSession, sink: FileIndexSink) -> DataFrame:
    """Documents of a ``parquet`` sink with their source positions, as the index job writes them."""
    return spark.read.schema("partition int, offset bigint, document string, request_id string, action string, "
                             "source string, index_name string, batch bigint").parquet(sink.path)


def read_newest(spark: SparkSession, sink: FileIndexSink) -> DataFrame:
    """Documents of a ``parquet`` sink written under ids: the last version of each id in each index.

    Versions are ordered by broker timestamp, partition and offset, in whatever batch they came.
    """
    versions = spark.read.schema("id string, timestamp timestamp, partition int, offset bigint, document string, "
                                 "index_name string, batch bigint").parquet(sink.path)
    latest = F.max_by(F.struct("partition", "offset", "document"), F.struct("timestamp", "partition", "offset"))
    return versions.groupBy("index_name", "id").agg(latest.alias("latest")).select("index_name", "latest.*")


def read_bulk_counts(spark: SparkSession, sink: FileIndexSink) -> DataFrame:
    """Documents stored per index, read back from the sink."""
    if sink.file_format == "ndjson":  # two lines a document, whatever they hold
        lines = spark.read.option("lineSep", "\n").text(sink.path)
        return lines.groupBy("index_name").agg((F.count(F.lit(1)) / F.lit(2)).cast("bigint").alias("documents"))
    docs = spark.read.schema("source string, index_name string").parquet(sink.path)
    return docs.groupBy("index_name").agg(F.count(F.lit(1)).alias("documents"))


def post_bulk(actions: DataFrame, client_factory: Callable[[], BulkClient], max_batch: int = 100) -> None:
    """Send actions to a search service in requests of at most ``max_batch`` documents.

    Runs as a Spark job: each task builds one client, cuts its rows into requests and
    raises on the first failed request, so the job (or micro-batch) fails and replays.
    """
    def send(rows):
        client = client_factory()
        lines: list[str] = []
        count = 0
        for row in rows:
            lines.append(row["action"])
            lines.append(row["source"])
            count += 1
            if count == max_batch:
                _send(client, lines)
                lines, count = [], 0
        if lines:
            _send(client, lines)

    actions.select("action", "source").foreachPartition(send)


def _send(client: BulkClient, lines: list[str]) -> None:
    errors = client.bulk(lines)
    if errors:
        raise RuntimeError(f"bulk request failed: {errors[:3]}")


@dataclass
class HttpBulkClient:
    """A bulk client for a search service's ``_bulk`` endpoint, using only the standard library.

    Certificates are always verified when TLS is on (``ca_file`` may name a private CA).
    ``bulk`` returns the per-item errors the service reports, or the HTTP error, so
    :func:`post_bulk` can fail the task.  ``opener`` can be replaced, e.g. in tests.
    """
    host: str
    port: int = 9200
    use_tls: bool = False
    username: str | None = None
    password: str | None = None
    ca_file: str | None = None
    timeout: float = 30.0
    opener: Callable | None = None

    def url(self) -> str:
        return f"{'https' if self.use_tls else 'http'}://{self.host}:{self.port}/_bulk"

    def request(self, lines: list[str]):
        import base64
        import urllib.request
        body = ("\n".join(lines) + "\n").encode("utf-8")
        req = urllib.request.Request(self.url(), data=body, method="POST",
                                     headers={"Content-Type": "application/x-ndjson"})
        if self.username is not None:
            token = base64.b64encode(f"{self.username}:{self.password or ''}".encode()).decode()
            req.add_header("Authorization", f"Basic {token}")
        return req

    def bulk(self, lines: list[str]) -> list[str]:
        import json
        import ssl
        import urllib.error
        import urllib.request
        req = self.request(lines)
        context = ssl.create_default_context(cafile=self.ca_file) if self.use_tls else None
        open_url = self.opener or (lambda r: urllib.request.urlopen(r, timeout=self.timeout, context=context))
        try:
            with open_url(req) as response:
                reply = json.loads(response.read().decode("utf-8"))
        except urllib.error.URLError as error:
            return [f"bulk request failed: {error}"]
        if not reply.get("errors"):
            return []
        # Status 409: the service has a newer version of the document, which stays.
        return [json.dumps(item) for item in reply.get("items", [])
                if any("error" in result and result.get("status") != 409 for result in item.values())]
