"""Wire formats (round trips) and search-document preparation."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import brute_force as bf
from row_compare import assert_same_rows
from sensorlake.functions import times
from sensorlake.operators import documents as docs
from sensorlake.operators import wire
from sensorlake.plans import index, jobs, raw
from sensorlake.schemas import READING


def _records(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(
        "topic", "partition", "offset", "value").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_type_documents_matches_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    stored = spark.read.parquet(f"{data_dir}/index_docs.parquet").collect()
    expected = [(r.doc_id, r.index_name, *bf.type_document(r.source)) for r in stored]
    assert_same_rows(index.type_documents(spark, data_dir).collect(), expected)


def test_encode_decode_round_trip(spark, sf001):
    readings = raw.normalize_readings(spark, sf001)
    for precision, unit in (("us", 1), ("ms", 1000)):
        encoded = wire.encode_readings(readings, precision, keep=("partition", "offset"))
        decoded = wire.decode_readings(encoded.withColumnRenamed("value", "payload"),
                                       payload="payload")
        truncate = (lambda t: t.replace(microsecond=t.microsecond // unit * unit) if t else t)
        expected = [(r.partition, r.offset, r.device_id, truncate(r.event_time), r.variable_id,
                     r.string_val, r.double_val) for r in readings.collect()]
        assert_same_rows(decoded.collect(), expected)


def test_encoded_value_shape(spark):
    rows = [("d", dt.datetime(2026, 3, 2, 1, 15, 53, 998271), "v", None, float("nan")),
            (None, None, "v", "x", None)]
    df = spark.createDataFrame(rows, READING)
    got = [json.loads(r.value) for r in wire.encode_readings(df, "ms").collect()]
    assert got[0] == {"device_id": "d", "event_time": "2026-03-02T01:15:53.998Z",
                      "variable_id": "v", "double_val": "NaN"}
    assert got[1] == {"variable_id": "v", "string_val": "x"}
    us = json.loads(wire.encode_readings(df, "us").first().value)
    assert us["event_time"] == "2026-03-02T01:15:53.998271Z"


def test_encode_raw_messages_law(spark, sf001):
    """normalize over the encoded messages gives one reading per present member."""
    messages = jobs.encode_raw_messages(spark, sf001)
    stations = {r.sample_id: r for r in spark.read.parquet(f"{sf001}/station_log.parquet").collect()}
    for m in messages.collect():
        body = json.loads(m.value)
        s = stations[m.sample_id]
        assert body["device_id"] == s.device_id
        present = [v for v in jobs.STATION_VARIABLES if getattr(s, v) is not None]
        assert [k for k in body if k not in ("device_id", "timestamp")] == present
        if s.sample_time is not None:
            assert body["timestamp"] == s.sample_time.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_batches_never_exceed_the_cap(spark, sf001, partitions):
    actions = docs.to_bulk_actions(docs.with_index_name(docs.split_valid(
        docs.validate_documents(spark.read.parquet(f"{sf001}/processed_topic.parquet")))[0]))
    accepted = actions.count()
    sizes = docs.request_sizes(actions.repartition(partitions), 100).collect()
    assert all(1 <= r.documents <= 100 for r in sizes)
    assert sum(r.documents for r in sizes) == accepted


def test_batch_of_250_in_one_partition(spark):
    df = spark.range(250).selectExpr("'a' AS action", "'s' AS source").coalesce(1)
    assert sorted(r.documents for r in docs.request_sizes(df, 100).collect()) == [50, 100, 100]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_day_mismatch_and_search(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    typed = index.type_documents(spark, sf001).collect()
    mismatch = {r.doc_id: r for r in index.index_day_mismatch(spark, sf001).collect()}
    for d in typed:
        if d.event_time is None:
            continue
        idx_day = dt.datetime.strptime(d.index_name.rsplit("-", 1)[1], "%Y_%m_%d").date()
        assert (d.doc_id in mismatch) == (idx_day != d.event_time.date())
    hits = index.search_documents(spark, sf001).collect()
    expected = sorted((d for d in typed if d.index_name.startswith("iot-data-2026_03_1")
                       and d.variable_id == "temperature" and (d.device_id or "").startswith("aq-")
                       and d.double_val is not None and 25 <= d.double_val <= 27.5),
                      key=lambda d: (-(d.event_time.timestamp() if d.event_time else -1e18), d.doc_id))[:100]
    assert [h.doc_id for h in hits] == [d.doc_id for d in expected]
    assert [h.rank for h in hits] == list(range(1, len(hits) + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_newest_documents_brute_force(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    typed = [d for d in index.type_documents(spark, sf001).collect()
             if d.device_id is not None and d.event_time is not None]
    by_device = {}
    for d in sorted(typed, key=lambda d: (-d.event_time.timestamp(), d.doc_id)):
        by_device.setdefault(d.device_id, []).append(d)
    expected = [(dev, i + 1, d.doc_id, d.event_time, d.variable_id, d.string_val)
                for dev, ds in by_device.items() for i, d in enumerate(ds[:3])]
    assert_same_rows(index.newest_documents(spark, sf001).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_value_search_and_day_counts(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    typed = index.type_documents(spark, sf001).collect()
    expected = [(d.doc_id, d.index_name, d.device_id, d.event_time, d.variable_id, d.string_val)
                for d in typed if d.string_val is not None
                and (d.string_val == "null" or d.string_val.startswith("fault"))]
    assert_same_rows(index.text_value_search(spark, sf001).collect(), expected)
    counts = {r.index_name: r for r in index.index_day_counts(spark, sf001).collect()}
    assert sum(r.documents for r in counts.values()) == len(typed)
    assert sum(r.null_values for r in counts.values()) == sum(d.string_val == "null" for d in typed)


def test_the_time_of_a_record_is_parsed_once(spark, sf001):
    rows = wire.decode_to_table_rows(spark.read.parquet(f"{sf001}/processed_topic.parquet"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(times.ISO_INSTANT) == 1
