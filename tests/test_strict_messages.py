"""Messages that are almost JSON objects, times at the edge, and values beyond usual ranges.

All messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import parse_iso_instant, utc_parts
from sensorlake.operators import anomalies, documents, normalize, trends, wire

OBJECT = '{"device_id":"d","event_time":"2026-03-02T10:00:00.000Z","variable_id":"v","double_val":1.5}'
NOT_ONE_OBJECT = [
    OBJECT + " trailing", OBJECT + OBJECT, OBJECT + "," + OBJECT, OBJECT + "]", OBJECT + ",{}]",
    OBJECT.replace('"', "'"), OBJECT.replace("1.5", "NaN"), OBJECT.replace("1.5", "Infinity"),
    OBJECT[:-1], "[" + OBJECT + "]", "5", '"text"', "null", "", " ", "{", "}", None,
]


def records(spark, texts):
    rows = [(0, i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "partition int, offset long, text string").select(
        "partition", "offset", F.col("text").cast("binary").alias("value"))


def test_only_one_complete_object_is_accepted(spark):
    bad = records(spark, NOT_ONE_OBJECT)
    assert normalize.normalize(bad).count() == 0
    assert {r.reason for r in documents.validate_documents(bad).collect()} == {"malformed"}
    decoded = wire.decode_readings(bad).drop("partition", "offset").collect()
    assert len(decoded) == len(NOT_ONE_OBJECT) and {tuple(r) for r in decoded} == {(None,) * 5}


def test_blanks_around_an_object_are_allowed(spark):
    good = records(spark, [OBJECT, f" \n{OBJECT}\n", f"\t{OBJECT} "])
    assert {r.reason for r in documents.validate_documents(good).collect()} == {None}
    assert [r.double_val for r in wire.decode_readings(good).collect()] == [1.5] * 3
    assert normalize.normalize(good).count() == 9


@pytest.mark.parametrize("member,expected", [
    ('"NaN"', "nan"), ('"Infinity"', "inf"), ('"-Infinity"', "-inf"), ('"+INF"', None), ("null", None), ("2", "2.0"),
])
def test_special_numbers_are_read_from_strings(spark, member, expected):
    row = wire.decode_readings(records(spark, [OBJECT.replace("1.5", member)])).first()
    assert row.device_id == "d"
    assert (None if row.double_val is None else str(row.double_val)) == expected


def test_time_text_with_a_line_break_is_no_time(spark):
    df = spark.createDataFrame([("2026-03-02T10:00:00Z",), ("2026-03-02T10:00:00Z\n",), ("2026-03-02\n",)], "t string")
    assert [r[0] is not None for r in df.select(parse_iso_instant(F.col("t"))).collect()] == [True, False, False]


def test_dates_far_from_today(spark):
    df = spark.createDataFrame([("9999-12-31T23:59:59.999999Z",), ("0001-01-01T00:00:00Z",), ("1969-12-31T23:59:59.999999Z",)], "t string")
    rows = df.select(*utc_parts(parse_iso_instant(F.col("t")))).collect()
    assert [tuple(r) for r in rows] == [(9999, 12, 31), (1, 1, 1), (1969, 12, 31)]


def test_any_epoch_number_types_to_a_time_or_null(spark):
    numbers = ["1e18", "-1e18", "1e300", "9223372036854775807", "1772445600000", "1772445600000.5", "-1"]
    docs = spark.createDataFrame([(str(i), "x", f'{{"device_id":"d","event_time":{n},"variable_id":"v"}}')
                                  for i, n in enumerate(numbers)], "doc_id string, index_name string, source string")
    typed = documents.type_documents(docs).orderBy("doc_id").select(F.unix_millis("event_time")).collect()
    assert [r[0] for r in typed] == [None] * 4 + [1772445600000] * 2 + [-1]


def test_histogram_of_values_beyond_whole_numbers(spark):
    df = spark.createDataFrame([("temperature", 1e20), ("temperature", -1.5), ("co2", 250.0)], "variable_id string, double_val double")
    assert {tuple(r) for r in trends.value_histogram(df).collect()} == {("temperature", 1e20, 1), ("temperature", -2.0, 1), ("co2", 200.0, 1)}


def test_fault_in_a_steady_or_short_series_is_an_anomaly(spark):
    at = dt.datetime(2026, 3, 2)
    rows = [("steady", "temperature", at, 20.0)] * 50 + [("steady", "temperature", at, 5000.0)]
    rows += [("short", "temperature", at, 20.0), ("short", "temperature", at, -900.0)]
    df = spark.createDataFrame(rows, "device_id string, variable_id string, event_time timestamp, double_val double")
    scored = anomalies.score_readings(df)
    assert scored.filter("score is null").count() == 0
    assert {r.double_val for r in scored.filter("is_anomaly").collect()} == {5000.0, -900.0}
