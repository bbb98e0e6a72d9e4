"""Areas under irregular series: hours, days and their laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from sensorlake.operators import series

UTC = dt.timezone.utc
SCHEMA = "device_id string, variable_id string, event_time timestamp, double_val double"


def plain(rows):
    """Walk through each series in order; cut every covered line at midnight."""
    instants: dict = {}
    for device, variable, t, v in rows:
        if None not in (device, variable, t, v) and math.isfinite(v):
            instants.setdefault((device, variable), {}).setdefault(t, set()).add(v)
    days: dict = {}
    for key, values in instants.items():
        points = sorted((t, sum(v) / len(v)) for t, v in values.items())
        for (t0, v0), (t1, v1) in zip(points, points[1:]):
            if t1 - t0 > dt.timedelta(hours=1):
                continue
            midnight = dt.datetime.combine(t1.date(), dt.time(), UTC)
            cuts = [(t0, v0), (t1, v1)]
            if t0 < midnight < t1:
                cuts.insert(1, (midnight, v0 + (v1 - v0) * ((midnight - t0) / (t1 - t0))))
            for (a, x), (b, y) in zip(cuts, cuts[1:]):
                hours = (b - a) / dt.timedelta(hours=1)
                covered, area = days.get((*key, a.date()), (0.0, 0.0))
                days[(*key, a.date())] = covered + hours, area + hours * (x + y) / 2
    return days


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-03-{text}").replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def rows():
    """Made-up readings: lines over midnight and whole hours, gaps, repeats, odd values and lone readings."""
    irregular = [("a", "power", at("01T22:00:00") + dt.timedelta(minutes=m), float(m % 37))
                 for m in (0, 7, 59, 60, 61, 119, 130, 189, 249, 309, 370, 371, 431)]
    return irregular + irregular[3:6] + [
        ("a", "power", at("01T22:07:00"), 99.0), ("a", "power", at("01T22:30:00"), math.nan),
        ("a", "power", at("01T22:31:00"), math.inf), ("a", "power", None, 1.0), (None, "power", at("01T22:32:00"), 1.0),
        ("a", None, at("01T22:32:00"), 1.0), ("a", "power", at("01T22:33:00"), None),
        ("b", "power", at("02T00:00:00"), 5.0), ("b", "power", at("01T23:00:00"), 3.0),  # ends at midnight
        ("c", "power", at("05T12:00:00"), 5.0), ("c", "power", at("05T13:00:00.000001"), 5.0),  # too far apart
        ("A", "power", at("05T12:00:00"), 5.0)]


def test_days_equal_a_plain_walk_through_each_series(spark, rows):
    got = {(r.device_id, r.variable_id, r.day): r for r in series.daily_integrals(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = plain(rows)
    assert set(got) == set(expected) and ("b", "power", dt.date(2026, 3, 2)) not in got
    for key, (covered, area) in expected.items():
        assert (got[key].covered_hours, got[key].integral) == pytest.approx((covered, area))
        assert got[key].mean_val == pytest.approx(area / covered)


def test_hours_hold_their_own_part_of_a_line(spark):
    rows = [("a", "power", at("01T10:30:00"), 0.0), ("a", "power", at("01T11:30:00"), 10.0)]
    got = series.hourly_integrals(spark.createDataFrame(rows, SCHEMA)).orderBy("seg").collect()
    assert [(r.covered, r.integral) for r in got] == [(1_800_000_000, 1.25), (1_800_000_000, 3.75)]


def test_no_readings_give_no_days(spark):
    assert series.daily_integrals(spark.createDataFrame([], SCHEMA)).collect() == []
