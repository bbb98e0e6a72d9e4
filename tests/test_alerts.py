"""Live alerts compared with a plain search, whatever the order of arrival."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from sensorlake.operators import wire
from sensorlake.session import run_dir
from sensorlake.sources.topics import TopicSink, TopicSource, write_topic
from sensorlake.streaming import alerts
from sensorlake.streaming.triggers import trigger_options

SCHEMA = "device_id string, event_time timestamp, variable_id string, string_val string, double_val double"


def plain_alerts(readings):
    series = defaultdict(lambda: defaultdict(int))
    for device, time, variable, _, value in readings:
        if variable == "temperature" and None not in (device, time, value):
            series[device, variable][time] += not 20 <= value <= 30
    found = set()
    for key, times in series.items():
        start, count = None, 0
        for time in sorted(times):
            if times[time]:
                start, count = start or time, count + times[time]
            elif start:
                found.add((*key, start, time, count))
                start, count = None, 0
        if start:
            found.add((*key, start, None, count))
    return found


def made_up_readings(seed):
    """Made up for the test: slow series whose alerts last for hours or days, with gaps and repeats."""
    pick, rows = random.Random(seed), []
    for device in ("a", "b", "c", None):
        value = 25.0
        for hour in range(0, 24 * 9, pick.choice([1, 5, 11])):
            value = pick.choice([value, value, value, 25.0, 35.0, 20.0, float("nan"), None])
            time = dt.datetime(2026, 3, 1) + dt.timedelta(hours=hour)
            rows += [(device, pick.choice([time] * 9 + [None]), "temperature", None, value)] * pick.choice([1, 1, 2])
        rows.append((device, dt.datetime(2026, 3, 2), "voltage", None, 1e9))
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("batches", [1, 4])
def test_any_order_of_micro_batches(spark, batches):
    run, rows = run_dir(spark, "test-alerts"), made_up_readings(batches)
    for n in range(batches):
        write_topic(wire.encode_readings(spark.createDataFrame(rows[n::batches], SCHEMA)), TopicSink("t", path=f"{run}/topic"))
        # Every run resumes from the checkpoint of the one before.
        alerts.alert_job(spark, TopicSource("t", path=f"{run}/topic"), f"{run}/out", f"{run}/checkpoint",
                         trigger=trigger_options(available_now=True)).awaitTermination()
        seen = [r for k in range(n + 1) for r in rows[k::batches]]
        got = [tuple(r) for r in alerts.read_alerts(spark, f"{run}/out").collect()]
        assert len(got) == len(set(got)) and set(got) == plain_alerts(seen)


def test_a_repeated_batch_counts_once(spark):
    sink, rows = f"{run_dir(spark, 'test-alerts')}/out", made_up_readings(9)
    for number, part in ((0, rows[::2]), (1, rows[1::2]), (1, rows[1::2])):
        alerts.alert_batch(spark.createDataFrame(part, SCHEMA), number, sink)
    assert {tuple(r) for r in alerts.read_alerts(spark, sink).collect()} == plain_alerts(rows)
