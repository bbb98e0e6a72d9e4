"""One table for several writers: nothing is lost, hidden or repeated."""

from __future__ import annotations

import datetime as dt
import os
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from row_compare import assert_same_rows
from sensorlake.operators import lake, shared_table
from sensorlake.operators import normalize as norm
from sensorlake.plans import jobs
from sensorlake.schemas import TABLE_COLUMNS
from sensorlake.session import run_dir


@pytest.fixture
def table(spark):
    run = run_dir(spark, "test-shared")
    name = "iot.shared_" + os.path.basename(run).replace("-", "_")
    lake.ensure_table(spark, name, location=f"{run}/table")
    return name


@pytest.fixture(scope="module")
def rows(spark, odd):
    return spark.read.parquet(f"{odd}/lake_readings.parquet").select(*TABLE_COLUMNS).limit(3000).cache()


def content(spark, table):
    return lake.read_rows(spark, table).collect()


def test_a_repeated_append_adds_nothing(spark, table, rows):
    folder = f"{shared_table.table_folder(spark, table)}/_appends/1"
    for _ in range(2):
        shared_table.append(rows, table, folder)
        assert_same_rows(content(spark, table), rows.collect())
    shared_table.compact(spark, table)
    shared_table.append(rows, table, folder)
    assert_same_rows(content(spark, table), rows.collect())


def test_new_partitions_get_their_files_in_one_step(spark, table, rows, monkeypatch):
    def one_by_one(*args):
        raise AssertionError("files are moved one by one")

    with monkeypatch.context() as patched:
        patched.setattr(shared_table, "_files", one_by_one)
        shared_table.append(rows, table, f"{shared_table.table_folder(spark, table)}/_appends/1", records=20)
    shared_table.append(rows, table, f"{shared_table.table_folder(spark, table)}/_appends/2", records=20)
    assert_same_rows(content(spark, table), rows.union(rows).collect())


def test_any_order_of_writers_gives_the_same_rows(spark, rows):
    for number, order in enumerate(permutations(["stream", "batch", "compact"])):
        run, name = run_dir(spark, "test-order"), f"iot.order_{os.getpid()}_{number}"
        lake.ensure_table(spark, name, location=f"{run}/table")
        for step in order:
            if step == "compact":
                shared_table.compact(spark, name)
            elif step == "batch":
                lake.append_rows(rows, name)
            else:
                shared_table.append(rows, name, f"{run}/table/_appends/0")
        assert_same_rows(content(spark, name), rows.union(rows).collect())


def test_compaction_fails_rather_than_lose_rows(spark, table, rows, monkeypatch):
    for _ in range(2):
        lake.append_rows(rows, table)
    write, few = shared_table._write, rows.limit(40)

    def write_while_others_append(*args):
        write(*args)
        monkeypatch.setattr(shared_table, "_write", write)
        lake.append_rows(few, table)

    monkeypatch.setattr(shared_table, "_write", write_while_others_append)
    with pytest.raises(RuntimeError, match="new files meanwhile"):
        shared_table.compact(spark, table)
    assert_same_rows(content(spark, table), rows.union(rows).union(few).collect())


def test_only_chosen_days_are_compacted_into_files_of_the_target_size(spark, table):
    made = lake.to_table_rows(spark.range(40_000).selectExpr(
        "'a' AS device_id", "TIMESTAMP'2026-03-05 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id * 4) AS event_time",
        "'co2' AS variable_id", "CAST(id AS STRING) AS string_val", "CAST(id AS DOUBLE) AS double_val"))
    for part in range(10):
        lake.append_rows(made.where(F.col("double_val") % 10 == part), table)
    before = shared_table.look_at(spark, table)
    done = lake.compact_table(spark, table, [dt.date(2026, 3, 5)], target_file_bytes=60_000)
    after = shared_table.look_at(spark, table)
    assert done["rows"] == 21_600 and 1 < done["files_after"] < done["files_before"]
    assert {p for p in after if after[p] != before[p]} == {(2026, 3, 5)}
    assert_same_rows(content(spark, table), made.collect())


def test_rebuilding_days_twice_changes_nothing(spark, table, rows, odd, monkeypatch):
    lake.append_rows(rows, table)
    day = [dt.date(2026, 3, 12), dt.date(2026, 3, 13)]
    fresh = lake.to_table_rows(norm.normalize(spark.read.parquet(f"{odd}/raw_topic.parquet"), keep=()))
    of_days = F.coalesce(F.to_date("event_time").isin(day), F.lit(False))
    expected = rows.where(~of_days).union(fresh.where(of_days)).collect()
    untouched = {p: v for p, v in shared_table.look_at(spark, table).items() if p == (2026, 3, 20)}
    for _ in range(2):
        shared_table.replace_days(spark, table, fresh, day)
        assert_same_rows(content(spark, table), expected)
    assert untouched.items() <= shared_table.look_at(spark, table).items()
    failing = fresh.withColumn("string_val", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        shared_table.replace_days(spark, table, failing, day)
    assert_same_rows(content(spark, table), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_whole_platform_keeps_every_reading(spark, data_root, folder):
    got = jobs.raw_to_table_and_index(spark, f"{data_root}/{folder}").collect()
    readings = norm.normalize(spark.read.parquet(f"{data_root}/{folder}/raw_topic.parquet"), keep=())
    expected = lake.to_table_rows(readings.withColumn("event_time", F.date_trunc("millisecond", "event_time")))
    assert len({(r.partition, r.offset) for r in got}) == len(got)
    assert_same_rows([r[2:10] for r in got], expected.collect())
    for r in got:
        missing = r.device_id is None or r.event_time is None
        assert r.reason == ("missing_field" if missing else None)
        assert r.index_name == (None if missing else f"iot-data-{r.event_time:%Y_%m_%d}")
