"""Documents replaced by id, within a batch, across batches and after a replay."""

from __future__ import annotations

import datetime as dt
import json

from sensorlake.operators.documents import REQUIRED_FIELDS
from sensorlake.session import run_dir
from sensorlake.sources.index_sink import FileIndexSink, HttpBulkClient, read_newest
from sensorlake.streaming.jobs import index_batch, read_rejects

SCHEMA = "timestamp timestamp, partition int, offset bigint, value binary"


def record(offset: int, minute: int, device, value: float, time: str = "2026-03-01T10:00:00Z"):
    """A made-up record of the processed topic."""
    text = json.dumps({"device_id": device, "variable_id": "co2", "event_time": time, "double_val": value})
    return dt.datetime(2026, 3, 1, 11, minute, tzinfo=dt.timezone.utc), 0, offset, bytearray(text.encode())


def test_last_version_of_each_id_counts(spark):
    run = run_dir(spark, "test-upserts")
    sink = FileIndexSink(f"{run}/indices", file_format="parquet")
    batches = [
        [record(5, 9, "a", 5.0), record(1, 1, "b", 1.0), record(2, 1, "b", 2.0), record(3, 1, None, 3.0)],
        [record(4, 2, "a", 4.0), record(6, 3, "b", 6.0), record(7, 3, "a", 7.0, "2026-03-01T10:00:00.0Z"),
         record(8, 3, "", 8.0), record(9, 3, "a", 9.0, "no time")],
    ]
    for number in (0, 1, 0, 1, 1):  # replayed batches change nothing
        index_batch(spark.createDataFrame(batches[number], SCHEMA), number, sink, f"{run}/rejects", id_fields=REQUIRED_FIELDS)
    got = read_newest(spark, sink).collect()
    assert sorted(r.offset for r in got) == [3, 5, 6, 7, 8]
    assert all(json.loads(r.document)["double_val"] == r.offset for r in got)
    assert [(r.offset, r.reason) for r in read_rejects(spark, f"{run}/rejects").collect()] == [(9, "bad_time")]


def test_service_keeps_newer_versions():
    class Reply:
        def __enter__(self):
            return self

        def __exit__(self, *_):
            return False

        def read(self):
            return json.dumps({"errors": True, "items": [{"index": {"status": 409, "error": {"type": "version"}}}]}).encode()

    assert HttpBulkClient("search.local", opener=lambda request: Reply()).bulk(["a", "b"]) == []
