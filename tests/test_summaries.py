"""Windows of days from stored hourly summaries, measured against exact values."""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections import defaultdict

import pytest

from sensorlake.operators import summaries
from sensorlake.plans import lake
from sensorlake.session import run_dir


def exact(rows):
    """Sorted values and distinct devices of each variable and week."""
    by_day = defaultdict(list)
    for r in rows:
        if r.variable_id is not None and r.event_time is not None and r.double_val is not None and math.isfinite(r.double_val):
            by_day[r.variable_id, r.event_time.date()].append(r)
    found = {}
    for variable, day in by_day:
        week = [r for ago in range(7) for r in by_day.get((variable, day - dt.timedelta(days=ago)), ())]
        found[variable, day] = sorted(r.double_val for r in week), {r.device_id for r in week} - {None}
    return found


def check(got, rows):
    expected = exact(rows)
    assert len(got) == len(expected) == len({(r.variable_id, r.day) for r in got})
    for r in got:
        values, devices = expected[r.variable_id, r.day]
        assert r.n == len(values) and abs(r.devices - len(devices)) <= 0.05 * len(devices)
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert low <= high, "a value of the window"
            rank = math.ceil(q * len(values))
            assert max(low - rank, rank - high, 0) <= 0.01 * len(values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weeks_stay_within_the_allowed_error(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/lake_readings.parquet").collect()
    check(lake.rolling_week_stats(spark, f"{data_root}/{folder}").collect(), rows)


def test_later_readings_add_summaries_of_their_own(spark):
    # Made-up readings with an empty and a NULL device, and one hour in both batches.
    at = dt.datetime(2026, 3, 1, 5, tzinfo=dt.timezone.utc)
    first = [("", "x", at, 1.0), (None, "x", at, 2.0), ("a", "x", at + dt.timedelta(days=6), 3.0), ("a", None, at, 1.0)]
    later = [("b", "x", at, 4.0), ("a", "x", at + dt.timedelta(days=7), math.nan), ("a", "x", at + dt.timedelta(days=8), -5.0)]
    schema, location = "device_id string, variable_id string, event_time timestamp, double_val double", run_dir(spark, "test-summaries")
    for batch, rows in ((0, first), (1, later), (1, later)):
        summaries.add_summaries(spark.createDataFrame(rows, schema), location, batch)
    check(summaries.rolling_stats(summaries.read_summaries(spark, location)).collect(),
          spark.createDataFrame(first + later, schema).collect())
    assert summaries.rolling_stats(summaries.hourly_summaries(spark.createDataFrame([], schema))).collect() == []
