"""Series operators and quality aggregates against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

import brute_force as bf
from row_compare import assert_same_rows
from sensorlake.operators import series
from sensorlake.plans import lake, raw
from sensorlake.schemas import TABLE

H = dt.timedelta(hours=1)


def finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)


def lake_rows(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/lake_readings.parquet").collect()


def numeric_series(rows):
    out = defaultdict(list)
    for r in rows:
        if r.device_id is not None and r.variable_id is not None and r.event_time is not None \
                and finite(r.double_val):
            out[(r.device_id, r.variable_id)].append((r.event_time, r.double_val))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ewma_matches_sequential(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = []
    for (dev, var), pts in numeric_series(lake_rows(spark, data_dir)).items():
        s = None
        for t, x in sorted(pts):
            s = x if s is None else 0.3 * x + 0.7 * s
            expected.append((dev, var, t, x, s))
    assert_same_rows(lake.ewma_smoothing(spark, data_dir).collect(), expected)


def test_ewma_hot_series_across_many_partitions(spark):
    """One series split over many partitions and batches still chains exactly."""
    base = dt.datetime(2026, 3, 2)
    rows = [("hot", base + dt.timedelta(seconds=i), "v", None, float((i * 7919) % 101), 2026, 3, 2)
            for i in range(3000)]
    rows += [("cold", base + dt.timedelta(seconds=i), "v", None, float(i), 2026, 3, 2) for i in range(5)]
    df = spark.createDataFrame(rows, TABLE)
    got = series.ewma(df, 0.3, partitions=13).collect()
    expected, s = [], {}
    for dev, t, var, _, x, *_ in sorted(rows, key=lambda r: (r[0], r[1])):
        s[dev] = x if dev not in s else 0.3 * x + 0.7 * s[dev]
        expected.append((dev, var, t, x, s[dev]))
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_fill_matches_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    lo, hi = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 30)
    expected = []
    for key, pts in numeric_series(lake_rows(spark, data_dir)).items():
        hours = defaultdict(list)
        for t, x in pts:
            if lo <= t < hi:
                hours[t.replace(minute=0, second=0, microsecond=0)].append(x)
        if not hours:
            continue
        h, last = min(hours), None
        while h <= max(hours):
            if h in hours:
                last = sum(hours[h]) / len(hours[h])
                expected.append((*key, h, last, False))
            else:
                expected.append((*key, h, last, True))
            h += H
    assert_same_rows(lake.hourly_fill(spark, data_dir).collect(), expected)


def _readings(spark, data_dir):
    return [(r.partition, r.offset, r.timestamp, reading)
            for r in spark.read.parquet(f"{data_dir}/raw_topic.parquet").collect()
            for reading in ([None] if not bf.normalize_record(r.value) else bf.normalize_record(r.value))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_quality_daily_and_progress(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    days = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    totals = [0, 0, 0, 0, 0]
    for r in spark.read.parquet(f"{data_dir}/raw_topic.parquet").collect():
        readings = bf.normalize_record(r.value)
        d = days[r.timestamp.date()]
        d[0] += 1
        d[1] += not readings
        d[2] += len(readings)
        d[3] += sum(x[0] is None for x in readings)
        d[4] += sum(x[1] is None for x in readings)
        t = readings[0][1] if readings else None
        d[5] += bool(readings and t is not None and (r.timestamp - t).total_seconds() > 3600)
        totals[0] += 1
        totals[1] += not readings
        totals[2] += len(readings)
        totals[3] += sum(x[0] is None for x in readings)
        totals[4] += sum(x[1] is None for x in readings)
    assert_same_rows(raw.raw_quality_daily(spark, data_dir).collect(),
                     [(day, *v) for day, v in days.items()])
    assert_same_rows(raw.progress_counts(spark, data_dir).collect(), [tuple(totals)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelope_aggregates(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    env = [(r.timestamp, *bf.envelope_record(r.value))
           for r in spark.read.parquet(f"{data_dir}/raw_topic.parquet").collect()]
    # late arrivals per event day
    late = defaultdict(lambda: [0, 0, None])
    skew = defaultdict(lambda: [0, 0, 0, None])
    counts = defaultdict(int)
    for ts, dev, _, t in env:
        if dev is not None:
            counts[dev] += 1
        if t is None:
            continue
        delay = (ts - t).total_seconds()
        v = late[t.date()]
        v[0] += 1
        v[1] += delay > 3600
        v[2] = delay if v[2] is None else max(v[2], delay)
        if dev is not None:
            s = skew[dev]
            ahead = (t - ts).total_seconds()
            s[0] += 1
            s[1] += ahead > 300
            s[2] += t < dt.datetime(2000, 1, 1)
            s[3] = ahead if s[3] is None else max(s[3], ahead)
    assert_same_rows(raw.late_arrivals(spark, data_dir).collect(), [(d, *v) for d, v in late.items()])
    assert_same_rows(raw.clock_skew_devices(spark, data_dir).collect(),
                     [(d, *v) for d, v in skew.items() if v[1] or v[2]])
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    assert_same_rows(raw.top_devices(spark, data_dir).collect(),
                     [(i + 1, d, n) for i, (d, n) in enumerate(top)])
    groups = defaultdict(lambda: [set(), 0])
    for dev, n in counts.items():
        g = groups[dev.strip(" ").lower()]
        g[0].add(dev)
        g[1] += n
    assert_same_rows(raw.device_id_variants(spark, data_dir).collect(),
                     [(k, sorted(v[0], key=lambda s: s.encode("utf-8")), v[1])
                      for k, v in groups.items() if len(v[0]) >= 2])


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_aggregates_within_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = lake_rows(spark, data_dir)
    groups = defaultdict(list)
    devices = defaultdict(set)
    readings = defaultdict(int)
    for r in rows:
        if r.event_time is not None:
            readings[r.event_time.date()] += 1
            if r.device_id is not None:
                devices[r.event_time.date()].add(r.device_id)
            if r.variable_id is not None and finite(r.double_val):
                groups[(r.variable_id, r.event_time.date())].append(r.double_val)
    got = lake.value_percentiles(spark, data_dir).collect()
    assert {(g.variable_id, g.day) for g in got} == set(groups)
    for g in got:
        vals = groups[(g.variable_id, g.day)]
        assert g.n == len(vals)
        for q, v in ((0.5, g.p50), (0.95, g.p95), (0.99, g.p99)):
            assert _rank_ok(vals, q, v)
    for r in lake.distinct_devices_daily(spark, data_dir).collect():
        assert r.readings == readings[r.day]
        assert abs(r.devices - len(devices[r.day])) <= 0.05 * len(devices[r.day])


def test_ingest_lag_percentiles_within_bounds(spark, sf001):
    delays = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/raw_topic.parquet").collect():
        _, _, t = bf.envelope_record(r.value)
        if t is not None:
            delays[r.timestamp.date()].append((r.timestamp - t).total_seconds())
    got = raw.ingest_lag_percentiles(spark, sf001).collect()
    assert {g.day for g in got} == set(delays)
    for g in got:
        assert g.messages == len(delays[g.day])
        assert _rank_ok(delays[g.day], 0.5, g.p50_delay) and _rank_ok(delays[g.day], 0.99, g.p99_delay)


def _trend_rows(items):
    groups = defaultdict(list)
    for dev, var, bucket, x in items:
        groups[(dev, var, bucket)].append(x)
    out = []
    for key, xs in groups.items():
        nums = [x for x in xs if x is not None]
        if nums:
            mn = min((x for x in nums if not math.isnan(x)), default=float("nan"))
            mx = float("nan") if any(math.isnan(x) for x in nums) else max(nums)
            avg = sum(nums) / len(nums) if not any(math.isnan(x) for x in nums) and not (
                float("inf") in nums and float("-inf") in nums) else float("nan")
        else:
            mn = mx = avg = None
        out.append((*key, len(xs), len(nums), mn, mx, avg))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_trend_and_catalog_match_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    readings = [x for r in spark.read.parquet(f"{data_dir}/raw_topic.parquet").collect()
                for x in bf.normalize_record(r.value)]
    items = [(d, v, t.replace(hour=0, minute=0, second=0, microsecond=0), x)
             for d, t, v, _, x in readings if t is not None]
    assert_same_rows(raw.daily_trend(spark, data_dir).collect(), _trend_rows(items))
    cat = defaultdict(lambda: [0, set(), 0, None, None])
    for d, t, v, _, x in readings:
        c = cat[v]
        c[0] += 1
        if d is not None:
            c[1].add(d)
        c[2] += x is not None
        if t is not None:
            c[3] = t if c[3] is None else min(c[3], t)
            c[4] = t if c[4] is None else max(c[4], t)
    assert_same_rows(raw.variable_catalog(spark, data_dir).collect(),
                     [(v, c[0], len(c[1]), c[2], c[3], c[4]) for v, c in cat.items()])


def test_partition_lag_percentiles_within_bounds(spark, sf001):
    delays = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/raw_topic.parquet").collect():
        _, _, t = bf.envelope_record(r.value)
        if t is not None:
            delays[(r.topic, r.partition)].append((r.timestamp - t).total_seconds())
    got = raw.partition_lag_percentiles(spark, sf001).collect()
    assert {(g.topic, g.partition) for g in got} == set(delays)
    for g in got:
        d = delays[(g.topic, g.partition)]
        assert g.messages == len(d)
        assert _rank_ok(d, 0.5, g.p50_delay) and _rank_ok(d, 0.99, g.p99_delay)


def test_rolling_mean_of_a_dense_hour_with_ties(spark):
    import datetime as dt
    from sensorlake.operators.series import rolling_mean
    start = dt.datetime(2026, 3, 2, 9, 30)
    points = [(start + dt.timedelta(seconds=30 * (i // 2)), float(i % 17)) for i in range(600)]
    rows = spark.createDataFrame([("a", t, "co2", x) for t, x in points],
                                 "device_id string, event_time timestamp, variable_id string, double_val double")
    for seconds in (3600, 90):
        got = sorted((r.event_time, r.double_val, r.n_1h, round(r.mean_1h, 9))
                     for r in rolling_mean(rows, window_seconds=seconds).collect())
        expected = []
        for t, x in points:
            inside = [y for u, y in points if t - dt.timedelta(seconds=seconds) < u <= t]
            expected.append((t, x, len(inside), round(sum(inside) / len(inside), 9)))
        assert got == sorted(expected)
