"""Raw messages to readings: golden rows for each edge case and a whole-table check."""

from __future__ import annotations

import datetime as dt

import pytest

import brute_force as bf
from row_compare import assert_same_rows
from sensorlake.operators import normalize as norm
from sensorlake.plans import raw
from sensorlake.schemas import TOPIC_RECORD

ENV = '"device_id":"d","timestamp":"2025-06-01T12:00:00Z"'
T = dt.datetime(2025, 6, 1, 12)

# Made-up messages covering each documented case.
GOLDEN = [
    ('{' + ENV + ',"temperature":21}', [("temperature", "21", 21.0)]),
    ('{' + ENV + ',"a":21.50,"b":1e3}', [("a", "21.5", 21.5), ("b", "1000.0", 1000.0)]),
    ('{' + ENV + ',"a":"open","b":true}', [("a", "open", None), ("b", "true", None)]),
    ('{' + ENV + ',"a":null}', [("a", None, None)]),
    ('{' + ENV + ',"a":{"x": 1},"b":[1, 2]}', [("a", '{"x":1}', None), ("b", "[1,2]", None)]),
    ('{' + ENV + ',"a":"007","b":" 7 ","c":"1d"}', [("a", "007", 7.0), ("b", " 7 ", 7.0), ("c", "1d", 1.0)]),
    ('{' + ENV + ',"a":"Infinity","c":""}', [("a", "Infinity", float("inf")), ("c", "", None)]),
    ('{' + ENV + ',"a":1,"a":2}', [("a", "1", 1.0), ("a", "2", 2.0)]),
    ('{' + ENV + ',"Device_ID":"x"}', [("Device_ID", "x", None)]),
    ('{' + ENV + ',"v":"21.50d","w":"1_000"}', [("v", "21.50d", 21.5), ("w", "1_000", None)]),
]
NO_READINGS = [('{' + ENV + '}', "envelope_only"), ("{}", "envelope_only"), ("5", "not_object"),
               ('[{"a":1}]', "not_object"), ('{"a":1,', "not_json"), ("", "not_json"),
               (None, "null_value"), ('"text"', "not_object")]


def records(spark, values):
    rows = [(None, None if v is None else v.encode(), "t", 0, i, dt.datetime(2025, 6, 1), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


@pytest.mark.parametrize("message,expected", GOLDEN)
def test_golden_readings(spark, message, expected):
    out = norm.normalize(records(spark, [message]), keep=()).collect()
    assert_same_rows(out, [("d", T, *e) for e in expected])


def test_nan_reading(spark):
    (row,) = norm.normalize(records(spark, ['{' + ENV + ',"a":"NaN"}']), keep=()).collect()
    assert row.string_val == "NaN" and row.double_val != row.double_val


@pytest.mark.parametrize("message,reason", NO_READINGS)
def test_records_without_readings(spark, message, reason):
    recs = records(spark, [message])
    assert norm.normalize(recs).count() == 0
    assert [r.reason for r in norm.quarantine(recs).collect()] == [reason]


def test_missing_envelope_and_odd_times(spark):
    msgs = ['{"a":1}', '{"device_id":7,"timestamp":"abc","a":1}',
            '{"device_id":"d","timestamp":1748779200,"a":1}',
            '{"device_id":"d","timestamp":"2025-06-01T23:30:00-02:00","a":1}',
            '{"device_id":"d","timestamp":"2025-06-01","a":1}',
            '{"device_id":"d","timestamp":"2025-06-01T08:00:00.123456","a":1}',
            '{"device_id":"d","timestamp":"2025","a":1}']
    got = norm.normalize(records(spark, msgs)).orderBy("offset").collect()
    assert [(r.device_id, r.event_time) for r in got] == [
        (None, None), ("7", None), ("d", None), ("d", dt.datetime(2025, 6, 2, 1, 30)),
        ("d", dt.datetime(2025, 6, 1)), ("d", dt.datetime(2025, 6, 1, 8, 0, 0, 123456)), ("d", None)]


def test_results_do_not_depend_on_ansi_mode(spark):
    msgs = [m for m, _ in GOLDEN] + [m for m, _ in NO_READINGS]
    recs = records(spark, msgs)
    before = norm.normalize(recs).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = norm.normalize(recs).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert_same_rows(before, after)


def _raw_rows(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/raw_topic.parquet").select(
        "partition", "offset", "value", "timestamp").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_matches_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = [(r.partition, r.offset, *reading)
                for r in _raw_rows(spark, data_dir) for reading in bf.normalize_record(r.value)]
    assert_same_rows(raw.normalize_readings(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelope_and_quarantine_match_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = _raw_rows(spark, data_dir)
    assert_same_rows(raw.parse_envelope(spark, data_dir).collect(),
                     [(r.partition, r.offset, *bf.envelope_record(r.value)) for r in rows])
    expected = [(r.partition, r.offset, bf.quarantine_reason(r.value)) for r in rows]
    assert_same_rows(raw.quarantine_raw(spark, data_dir).collect(),
                     [e for e in expected if e[2] is not None])


def test_quarantine_law(spark, sf001):
    records_n = spark.read.parquet(f"{sf001}/raw_topic.parquet").count()
    with_readings = raw.normalize_readings(spark, sf001).select("partition", "offset").distinct().count()
    assert records_n == raw.quarantine_raw(spark, sf001).count() + with_readings


def test_normalize_plan_has_no_shuffle_or_python(spark, sf001):
    readings = norm.normalize(spark.read.parquet(f"{sf001}/raw_topic.parquet"))
    plan = readings._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "BatchEval" not in plan


def test_messages_are_dealt_out_only_as_the_setting_says(spark, sf001):
    from sensorlake.session import read_messages
    laid_out = spark.read.parquet(f"{sf001}/raw_topic.parquet").rdd.getNumPartitions()
    assert read_messages(spark, sf001, "raw_topic").rdd.getNumPartitions() == laid_out
    spark.conf.set("spark.sensorlake.messagePartitions", "7")
    try:
        assert read_messages(spark, sf001, "raw_topic").rdd.getNumPartitions() == 7
    finally:
        spark.conf.unset("spark.sensorlake.messagePartitions")


TIME_FORMS = [
    ("2026-03-02T10:00Z", dt.datetime(2026, 3, 2, 10)),
    ("2026-03-02T10:00", dt.datetime(2026, 3, 2, 10)),
    ("2026-03-02T10:00-02:00", dt.datetime(2026, 3, 2, 12)),
    ("2026-03-02T10:00:00+05", dt.datetime(2026, 3, 2, 5)),
    ("2026-03-02T10:00:00+0530", dt.datetime(2026, 3, 2, 4, 30)),
    ("2026-03-02T10:00:00.5Z", dt.datetime(2026, 3, 2, 10, 0, 0, 500000)),
    ("2026-03-02T23:59:59.999999-02:00", dt.datetime(2026, 3, 3, 1, 59, 59, 999999)),
    ("2026-03-02T10:00:00.1234567Z", dt.datetime(2026, 3, 2, 10, 0, 0, 123456)),
    ("2026-02-30T10:00:00Z", None), ("2026-03-02T24:00:00Z", None), ("2026-03-02 10:00:00", None),
    ("2026-03", None), (" 2026-03-02", None), ("2026-03-02T10:00:00 UTC", None),
]


@pytest.mark.parametrize("text,expected", TIME_FORMS)
def test_time_forms(spark, text, expected):
    from pyspark.sql import functions as F
    from sensorlake.functions import parse_iso_instant
    got = spark.createDataFrame([(text,)], "t string").select(parse_iso_instant(F.col("t")).alias("p")).first().p
    assert got == expected
    assert bf.parse_time(text) == expected
