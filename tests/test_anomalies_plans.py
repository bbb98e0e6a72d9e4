"""Anomaly scoring on planted faults, and plan properties that matter at scale."""

from __future__ import annotations

import datetime as dt
import random

from row_compare import assert_same_rows
from sensorlake.operators import anomalies, lake
from sensorlake.plans import index, lake as lake_plans, raw
from sensorlake.schemas import TABLE


def test_planted_faults_are_found(spark):
    """Made-up series: normal noise around a per-device level, with planted spikes."""
    rng = random.Random(7)
    rows, planted = [], set()
    base = dt.datetime(2026, 3, 2)
    for d in range(6):
        level = 20 + 3 * d
        for i in range(400):
            t = base + dt.timedelta(minutes=i)
            x = level + rng.gauss(0, 0.5)
            if i % 97 == 13:
                x = level + rng.choice([-1, 1]) * rng.uniform(15, 40)
                planted.add((f"dev{d}", t))
            rows.append((f"dev{d}", t, "temperature", str(x), x, 2026, 3, 2))
    rows.append(("dev0", base, "temperature", "NaN", float("nan"), 2026, 3, 2))
    rows.append(("lonely", base, "temperature", "1", 1.0, 2026, 3, 2))
    scored = anomalies.score_readings(spark.createDataFrame(rows, TABLE)).collect()
    flagged = {(r.device_id, r.event_time) for r in scored if r.is_anomaly and r.double_val == r.double_val}
    assert planted <= flagged
    normal = len(rows) - len(planted) - 2
    assert len(flagged - planted) <= 0.01 * normal
    assert any(r.is_anomaly for r in scored if r.double_val != r.double_val)
    lonely = [r for r in scored if r.device_id == "lonely"]
    assert lonely and lonely[0].score > 0  # measured against all devices' temperatures


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_message_is_parsed_once(spark, sf001):
    for query in (raw.daily_trend, raw.late_arrivals, raw.clock_skew_devices, raw.normalize_readings):
        assert _plan(query(spark, sf001)).count("from_json") == 1, query.__name__


def test_top_k_per_device_limits_before_the_shuffle(spark, sf001):
    plan = _plan(index.newest_documents(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_prunes_partitions_of_a_partitioned_table(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/lake_readings.parquet")
    lake.to_table_rows(readings).write.partitionBy("year", "month", "day").parquet(str(tmp_path / "t"))
    table = spark.read.schema(TABLE).parquet(str(tmp_path / "t"))
    start = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 3, 13, tzinfo=dt.timezone.utc)
    scanned = lake.scan_readings(table, start, end, variables=("temperature",))
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "make_date" in plan
    expected = lake.scan_readings(table, start, end, variables=("temperature",), partition_pruning=False)
    assert_same_rows(scanned.collect(), expected.collect())


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(lake_plans.range_violations(spark, sf001))
    assert "PushedFilters: [IsNotNull(double_val)" in plan or "IsNotNull(double_val)" in plan
    assert "ReadSchema: struct<device_id:string,event_time:timestamp,variable_id:string,double_val:double>" in plan
