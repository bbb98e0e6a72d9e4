"""Daily rollups that new readings are merged into."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from row_compare import assert_same_rows
from sensorlake.operators import rollups, trends
from sensorlake.session import run_dir

UTC = dt.timezone.utc
SCHEMA = "device_id string, variable_id string, event_time timestamp, double_val double"


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, 23, 59, 59, tzinfo=UTC)


# Made-up readings: NULL keys and values, NaN, both infinities, days that only one part has.
BASE = [("a", "x", at(1), 1.0), ("a", "x", at(1), 1.0), ("a", "x", at(2), math.inf), (None, "x", at(2), None), ("b", None, at(3), 4.0)]
FIRST = [("a", "x", at(2), -math.inf), (None, "x", at(2), 2.0), ("c", "x", at(4), None), ("c", "x", None, 1.0)]
SECOND = [("a", "x", at(2), 7.0), ("b", None, at(3), math.nan), ("a", "x", at(5), -3.0)]


@pytest.fixture()
def stored(spark):
    location = f"{run_dir(spark, 'test-rollup')}/rollup"
    rollups.write_rollup(spark.createDataFrame(BASE, SCHEMA), location)
    return location


def check(spark, location, rows):
    got = rollups.read_rollup(spark, location).select(*trends.TREND_COLUMNS).collect()
    assert_same_rows(got, trends.trend(spark.createDataFrame(rows, SCHEMA), "day").collect())


def test_merging_equals_trends_of_all_readings(spark, stored):
    check(spark, stored, BASE)
    rollups.refresh_rollup(spark.createDataFrame(FIRST, SCHEMA), stored, 1, dt.date(2026, 4, 1))
    check(spark, stored, BASE + FIRST)
    rollups.refresh_rollup(spark.createDataFrame(SECOND, SCHEMA), stored, 2, dt.date(2026, 4, 2))
    check(spark, stored, BASE + FIRST + SECOND)
    dates = {r.rollup_day.day: r.refreshed_on and r.refreshed_on.day for r in rollups.read_rollup(spark, stored).collect()}
    assert dates == {1: None, 2: 2, 3: 2, 4: 1, 5: 2}


def test_repeated_refresh_counts_nothing_twice(spark, stored):
    for _ in range(2):
        rollups.refresh_rollup(spark.createDataFrame(FIRST, SCHEMA), stored, 1)
    check(spark, stored, BASE + FIRST)


def test_only_touched_days_are_read(spark, stored):
    read = rollups.stored_days(spark, stored, before=1, days={"2026-03-02", "2026-03-04"}).inputFiles()
    assert read and all("rollup_day=2026-03-02/refresh=0" in file for file in read)


def test_empty_rollup_and_empty_refresh(spark):
    location, none = f"{run_dir(spark, 'test-rollup')}/rollup", spark.createDataFrame([], SCHEMA)
    rollups.write_rollup(none, location)
    rollups.refresh_rollup(none, location, 1)
    check(spark, location, [])
    rollups.refresh_rollup(spark.createDataFrame(FIRST, SCHEMA), location, 2)
    check(spark, location, FIRST)
