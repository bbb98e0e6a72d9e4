"""Property tests over generated messages: readings, round trips and partition laws."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_force as bf
from row_compare import assert_same_rows
from sensorlake.operators import documents as docs
from sensorlake.operators import normalize as norm
from sensorlake.operators import wire
from sensorlake.schemas import TOPIC_RECORD

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

names = st.sampled_from(["temperature", "humidity", "Temperature", "status", "door", "a", "a ",
                         "device_id", "timestamp", "Device_ID", "note"])
scalars = st.one_of(
    st.integers(-10**6, 10**6), st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 3)),
    st.sampled_from(["21.5", " 7 ", "1d", "NaN", "Infinity", "", "open", "OPEN", "true", "fault: x"]),
    st.booleans(), st.none())
values = st.one_of(scalars, st.lists(scalars, max_size=3),
                   st.dictionaries(st.sampled_from(["raw", "unit"]), scalars, max_size=2))
times = st.one_of(
    st.tuples(st.datetimes(dt.datetime(1970, 1, 1), dt.datetime(2030, 1, 1)),
              st.sampled_from(["+00:00", "Z", "-02:00", ""]),
              st.sampled_from(["microseconds", "milliseconds", "seconds"])).map(
        lambda p: p[0].isoformat(timespec=p[2]) + p[1]),
    st.sampled_from(["2026-03-02", "abc", "2026", "2026-03-02T10:00", "2026-03-02T10:00:00+05:30"]),
    st.integers(0, 2 * 10**9), st.none())


@st.composite
def messages(draw):
    """A made-up raw message: an envelope and members, repeats allowed, sometimes broken."""
    members = [("device_id", draw(st.one_of(st.sampled_from(["aq-1", "AQ-1 ", "th-2"]), st.integers(0, 9))))]
    members.append(("timestamp", draw(times)))
    members += draw(st.lists(st.tuples(names, values), max_size=6))
    body = "{" + ",".join(json.dumps(k) + ":" + json.dumps(v) for k, v in draw(st.permutations(members))) + "}"
    damage = draw(st.sampled_from(["none"] * 6 + ["truncate", "array", "blank", "null"]))
    if damage == "truncate":
        return body[:-1]
    if damage == "array":
        return "[" + body + "]"
    if damage == "blank":
        return "  " + body + "\n"
    return None if damage == "null" else body


def _records(spark, batch):
    rows = [(None, None if m is None else m.encode(), "t", 0, i, dt.datetime(2026, 3, 2), 0)
            for i, m in enumerate(batch)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


@SETTINGS
@given(batch=st.lists(messages(), min_size=1, max_size=20))
def test_readings_equal_the_non_envelope_members(spark, batch):
    recs = _records(spark, batch)
    expected = [(i, *r) for i, m in enumerate(batch)
                for r in bf.normalize_record(None if m is None else m.encode())]
    assert_same_rows(norm.normalize(recs, keep=("offset",)).collect(), expected)
    reasons = {r.offset: r.reason for r in norm.quarantine(recs, keep=("offset",)).collect()}
    assert reasons == {i: bf.quarantine_reason(None if m is None else m.encode())
                       for i, m in enumerate(batch)
                       if bf.quarantine_reason(None if m is None else m.encode())}


@SETTINGS
@given(batch=st.lists(messages(), min_size=1, max_size=20), precision=st.sampled_from(["ms", "us"]))
def test_decoding_an_encoded_reading_returns_it(spark, batch, precision):
    readings = norm.normalize(_records(spark, batch), keep=("offset",))
    encoded = wire.encode_readings(readings, precision, keep=("offset",))
    decoded = wire.decode_readings(encoded, keep=("offset",), payload="value").collect()
    unit = 1000 if precision == "ms" else 1

    def cut(t):
        return None if t is None else t.replace(microsecond=t.microsecond // unit * unit)
    expected = [(r.offset, r.device_id, cut(r.event_time), r.variable_id, r.string_val, r.double_val)
                for r in readings.collect()]
    assert_same_rows(decoded, expected)
    assert all(k is None or isinstance(k, str) for k in [r.key for r in encoded.collect()])


@SETTINGS
@given(batch=st.lists(messages(), min_size=1, max_size=20))
def test_accepted_plus_rejected_is_everything(spark, batch):
    readings = norm.normalize(_records(spark, batch), keep=("offset",))
    encoded = wire.encode_readings(readings, "ms", keep=("offset",)).withColumnRenamed("offset", "partition")
    as_records = encoded.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value",
                                    "'p' AS topic", "partition", "CAST(partition AS BIGINT) AS offset")
    validated = docs.validate_documents(as_records)
    accepted, rejected = docs.split_valid(validated)
    assert accepted.count() + rejected.count() == validated.count() == as_records.count()
    for r in rejected.collect():
        assert r.reason in (docs.MALFORMED, docs.MISSING_FIELD, docs.BAD_TIME)
