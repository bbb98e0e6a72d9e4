"""Source options, ANSI independence, late and repeated input in the table stream."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from sensorlake.operators import documents as docs
from sensorlake.operators import lake
from sensorlake.plans import index, raw
from sensorlake.schemas import TOPIC_RECORD
from sensorlake.session import run_dir
from sensorlake.sources.topics import TopicSource, file_topic_path, kafka_options
from sensorlake.streaming import jobs
from sensorlake.streaming.triggers import trigger_options


def test_kafka_options():
    opts = kafka_options(TopicSource("iot-raw-telemetry", bootstrap_servers="b:9092",
                                     options={"maxOffsetsPerTrigger": "1000"}))
    assert opts == {"kafka.bootstrap.servers": "b:9092", "subscribe": "iot-raw-telemetry",
                    "startingOffsets": "latest", "maxOffsetsPerTrigger": "1000"}
    assert kafka_options(TopicSource("t", bootstrap_servers="b", group_id="g"),
                         streaming=False)["startingOffsets"] == "earliest"
    assert kafka_options(TopicSource("t", bootstrap_servers="b", group_id="g"))["kafka.group.id"] == "g"


def test_trigger_options():
    assert trigger_options() is None
    assert trigger_options("30 seconds") == {"processingTime": "30 seconds"}
    assert trigger_options("30 seconds", available_now=True) == {"availableNow": True}
    assert file_topic_path("/x/raw_topic.parquet") == "/x/raw_topic.parque[t]"
    assert file_topic_path("/x/topic") == "/x/topic"


def _plan_functions(*modules):
    import inspect
    return [f for m in modules for name, f in inspect.getmembers(m, inspect.isfunction)
            if f.__module__ == m.__name__ and not name.startswith("_")]


def _processed_record(device, time_text, variable, value, offset):
    # made-up processed message for the test
    body = {"device_id": device, "event_time": time_text, "variable_id": variable,
            "string_val": str(value), "double_val": value}
    return (device.encode(), json.dumps(body).encode(), "p", 0, offset,
            dt.datetime(2026, 3, 30), 0)


def test_late_and_repeated_rows_land_in_their_own_day(spark):
    run = run_dir(spark, "test-late")
    topic = f"{run}/topic"
    day30 = [_processed_record("d1", "2026-03-30T10:00:00.000Z", "t", 1.0, 0)]
    late = [_processed_record("d1", "2026-03-01T10:00:00.000Z", "t", 2.0, 1)] * 2
    table = "iot.late_" + os.path.basename(run).replace("-", "_")
    source = TopicSource("p", path=topic, options={"maxFilesPerTrigger": "1"})
    for i, batch in enumerate([day30, late]):
        spark.createDataFrame(batch, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(topic)
        q = jobs.lake_job(spark, source, table, f"{run}/ck", trigger=trigger_options(available_now=True),
                          location=f"{run}/table")
        q.awaitTermination()
    rows = lake.read_rows(spark, table).collect()
    assert sorted((r.day, r.double_val) for r in rows) == [(1, 2.0), (1, 2.0), (30, 1.0)]
    assert os.path.isdir(f"{run}/table/year=2026/month=3/day=1")
    routed = docs.with_index_name(docs.split_valid(docs.validate_documents(
        spark.createDataFrame(late, TOPIC_RECORD)))[0]).collect()
    assert [r.index_name for r in routed] == ["iot-data-2026_03_01"] * 2


def test_null_partition_reads_with_declared_types(spark):
    run = run_dir(spark, "test-null-partition")
    table = "iot.nullpart_" + os.path.basename(run).replace("-", "_")
    lake.ensure_table(spark, table, location=f"{run}/table")
    # made-up corrupt processed message for the test
    bad = spark.createDataFrame([(None, b"not json", "p", 0, 0, dt.datetime(2026, 3, 2), 0)], TOPIC_RECORD)
    from sensorlake.operators import wire
    lake.append_rows(wire.decode_to_table_rows(bad, keep=()), table)
    rows = lake.read_rows(spark, table)
    assert dict(rows.dtypes)["year"] == "int"
    assert [tuple(r) for r in rows.collect()] == [(None,) * 8]


def test_ensure_table_quotes_names_and_keeps_existing(spark):
    run = run_dir(spark, "test-ddl")
    table = "iot.odd_name_" + os.path.basename(run).replace("-", "_")
    lake.ensure_table(spark, table, location=f"{run}/table", properties={"a'b": "c"})
    lake.ensure_table(spark, table, location=f"{run}/other")
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {lake.quote_identifier(table)}").collect()}
    assert props.get("a'b") == "c"
    assert lake.ensure_namespace(spark, "plain") is None


class _Reply:
    """A made-up service reply for the test."""

    def __init__(self, body):
        self.body = body

    def read(self):
        return json.dumps(self.body).encode()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_bulk_client_builds_requests_and_reports_item_errors():
    from sensorlake.sources.index_sink import HttpBulkClient
    seen = []

    def opener(req):
        seen.append(req)
        return _Reply({"errors": True, "items": [{"index": {"status": 201}},
                                                 {"index": {"status": 400, "error": {"type": "mapper"}}}]})

    client = HttpBulkClient("search.local", 9200, use_tls=True, username="u", password="p", opener=opener)
    errors = client.bulk(['{"index":{"_index":"iot-data-2026_03_02"}}', '{"a":1}'])
    assert client.url() == "https://search.local:9200/_bulk"
    req = seen[0]
    assert req.get_method() == "POST" and req.data.endswith(b"\n")
    assert req.get_header("Content-type") == "application/x-ndjson"
    assert req.get_header("Authorization").startswith("Basic ")
    assert len(errors) == 1 and "mapper" in errors[0]
    ok = HttpBulkClient("h", opener=lambda req: _Reply({"errors": False, "items": []}))
    assert ok.bulk(["a", "b"]) == [] and ok.url() == "http://h:9200/_bulk"
