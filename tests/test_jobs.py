"""Streaming jobs and table maintenance: stream equals batch, restarts, laws."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from row_compare import assert_same_rows
from sensorlake.operators import lake as lake_ops
from sensorlake.operators import normalize as norm
from sensorlake.operators import trends, wire
from sensorlake.plans import jobs, raw
from sensorlake.schemas import TABLE, TABLE_COLUMNS
from sensorlake.session import run_dir
from sensorlake.sources.index_sink import FileIndexSink
from sensorlake.sources.topics import TopicSink, TopicSource, read_file_topic
from sensorlake.streaming import jobs as stream_jobs
from sensorlake.streaming.listener import observed_totals
from sensorlake.streaming.triggers import trigger_options

ONCE = trigger_options(available_now=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_stream_equals_batch(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    streamed = jobs.normalize_stream(spark, sf001).collect()
    batch = wire.encode_readings(norm.normalize(spark.read.parquet(f"{sf001}/raw_topic.parquet"),
                                                keep=()), "ms").collect()
    assert_same_rows([(r.key, json.dumps(json.loads(r.value), sort_keys=True)) for r in streamed],
                     [(r.key, json.dumps(json.loads(r.value), sort_keys=True)) for r in batch])


def _split_topic(spark, src, folder, parts):
    """Write a topic table as ``parts`` files, one per future micro-batch."""
    df = spark.read.parquet(src).withColumn("_k", F.col("offset") % parts)
    for i in range(parts):
        df.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_stream_restart_adds_only_new_rows(spark, sf001):
    run = run_dir(spark, "test-restart")
    pieces = _split_topic(spark, f"{sf001}/raw_topic.parquet", f"{run}/pieces", 3)
    topic = f"{run}/topic"
    os.makedirs(topic)
    sink = TopicSink("readings", path=f"{run}/out")
    source = TopicSource("raw", path=topic, options={"maxFilesPerTrigger": "1"})
    counts = []
    for piece in pieces:
        for f in glob.glob(f"{piece}/*.parquet"):
            os.link(f, f"{topic}/{os.path.basename(piece)}-{os.path.basename(f)}")
        q = stream_jobs.normalize_job(spark, source, sink, f"{run}/ck", trigger=ONCE)
        q.awaitTermination()
        counts.append(observed_totals(spark, q, stream_jobs.NORMALIZE_METRICS))
        # running again on the same checkpoint without new input adds nothing
    before = read_file_topic(spark, sink.path).collect()
    q = stream_jobs.normalize_job(spark, source, sink, f"{run}/ck", trigger=ONCE)
    q.awaitTermination()
    assert read_file_topic(spark, sink.path).count() == len(before)
    batch = wire.encode_readings(norm.normalize(spark.read.parquet(f"{sf001}/raw_topic.parquet"),
                                                keep=()), "ms").collect()
    assert_same_rows([(r.key, r.value) for r in before], [(r.key, r.value) for r in batch])
    (total,) = raw.progress_counts(spark, sf001).collect()
    assert sum(c.get("readings", 0) for c in counts) == total.readings
    assert sum(c.get("records", 0) for c in counts) == total.records
    assert sum(c.get("quarantined", 0) for c in counts) == total.quarantined


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_to_lake_stream_equals_batch(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    table = jobs.raw_to_lake_stream(spark, sf001).collect()
    readings = raw.normalize_readings(spark, sf001)
    assert_same_rows(table, wire.with_date_parts(readings.drop("partition", "offset")).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_stream_laws(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    out = jobs.index_stream(spark, sf001).collect()
    records = {(r.partition, r.offset): r.value.decode() if r.value is not None else None
               for r in spark.read.parquet(f"{sf001}/processed_topic.parquet").collect()}
    assert sorted((r.partition, r.offset) for r in out) == sorted(records)
    for r in out:
        assert (r.reason is None) == (r.index_name is not None)
        if r.reason is None:
            assert r.document == records[(r.partition, r.offset)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trend_stream_equals_batch_trend(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    streamed = jobs.trend_stream(spark, sf001).collect()
    decoded = wire.decode_readings(spark.read.parquet(f"{sf001}/processed_topic.parquet"), keep=())
    assert_same_rows(streamed, trends.trend(decoded, "hour").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_history_matches_brute_force(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    got = jobs.backfill_history(spark, sf001).collect()
    expected = []
    for s in spark.read.parquet(f"{sf001}/station_log.parquet").collect():
        for v in jobs.STATION_VARIABLES:
            x = getattr(s, v)
            if x is None:
                continue
            text = x if isinstance(x, str) else bf.java_double_text(x)
            num = bf.lenient_double(text)
            t = s.sample_time
            expected.append((s.device_id, t, v, text, num,
                             t.year if t else None, t.month if t else None, t.day if t else None))
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compact_partitions_query_keeps_rows(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    got = jobs.compact_partitions(spark, sf001).collect()
    assert_same_rows(got, spark.read.parquet(f"{sf001}/lake_readings.parquet").select(*TABLE_COLUMNS).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollup_refresh_equals_full_recompute(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    got = jobs.rollup_refresh(spark, sf001).collect()
    base = spark.read.parquet(f"{sf001}/lake_readings.parquet")
    new = wire.decode_to_table_rows(spark.read.parquet(f"{sf001}/processed_topic.parquet"), keep=())
    assert_same_rows(got, trends.trend(base.unionByName(new), "day").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reindex_replaces_content(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    got = jobs.reindex_from_table(spark, sf001).collect()
    rows = [r for r in spark.read.parquet(f"{sf001}/lake_readings.parquet").collect()
            if r.event_time is not None and dt.date(2026, 3, 10) <= r.event_time.date() <= dt.date(2026, 3, 11)
            and r.device_id is not None and r.variable_id is not None]
    assert len(got) == len(rows)
    for g in got[:200]:
        doc = json.loads(g.document)
        assert g.index_name == "iot-data-" + doc["event_time"][:10].replace("-", "_")
        assert doc["event_time"].endswith("Z") and len(doc["event_time"]) == 24


def test_index_store_requests_respect_the_cap(spark, sf001):
    run = run_dir(spark, "test-requests")
    sink = FileIndexSink(f"{run}/indices", max_batch=100, file_format="parquet")
    source = TopicSource("processed", path=f"{sf001}/processed_topic.parque[t]")
    q = stream_jobs.index_job(spark, source, sink, f"{run}/ck", trigger=ONCE, rejects=f"{run}/rejects")
    q.awaitTermination()
    sizes = spark.read.parquet(sink.path).groupBy("batch", "request_id").count().collect()
    assert sizes and all(1 <= r["count"] <= 100 for r in sizes)


def test_progress_listener_sees_batches(spark, sf001):
    import time
    from sensorlake.streaming.listener import ProgressListener
    listener = ProgressListener()
    spark.streams.addListener(listener)
    try:
        run = run_dir(spark, "test-listener")
        source = TopicSource("raw", path=f"{sf001}/raw_topic.parque[t]")
        q = stream_jobs.normalize_job(spark, source, TopicSink("out", path=f"{run}/out"),
                                      f"{run}/ck", trigger=ONCE)
        q.awaitTermination()
        deadline = time.time() + 30
        while time.time() < deadline and not any(e.is_set() for e in listener.ended.values()):
            time.sleep(0.5)
        assert any(e.is_set() for e in listener.ended.values())
        names = {name for _, name in listener.totals}
        assert stream_jobs.NORMALIZE_METRICS in names
    finally:
        spark.streams.removeListener(listener)


def test_fanout_run_raises_when_one_query_fails(spark, sf001):
    run = run_dir(spark, "test-fanout-fail")
    table = "iot.fanfail_" + os.path.basename(run).replace("-", "_")
    source = TopicSource("processed", path=f"{sf001}/processed_topic.parque[t]")

    class FailingClient:
        """A bulk client that rejects every request (made up for the test)."""

        def bulk(self, lines):
            return ["simulated outage"]

    table_q = stream_jobs.lake_job(spark, source, table, f"{run}/table-ck", trigger=ONCE,
                                   location=f"{run}/table")
    index_q = stream_jobs.index_job(spark, source, None, f"{run}/index-ck", trigger=ONCE,
                                    client_factory=FailingClient)
    with pytest.raises(Exception, match="simulated outage|bulk request failed"):
        stream_jobs.run_all([index_q, table_q])
    assert not index_q.isActive and not table_q.isActive


def test_compact_table_on_the_parquet_provider(spark, sf001):
    run = run_dir(spark, "test-compact-table")
    table = "iot.compact_" + os.path.basename(run).replace("-", "_")
    lake_ops.ensure_table(spark, table, location=f"{run}/table")
    rows = spark.read.parquet(f"{sf001}/lake_readings.parquet").select(*TABLE_COLUMNS)
    bucket = F.abs(F.hash("device_id", "event_time", "variable_id")) % 3
    for part in range(3):
        lake_ops.append_rows(rows.where(bucket == part), table)
    report = lake_ops.compact_table(spark, table, [dt.date(2026, 3, 5)])
    assert report["files_after"] <= report["files_before"]
    assert_same_rows(lake_ops.read_rows(spark, table).collect(), rows.collect())


@pytest.mark.parametrize("failing_first", [True, False])
def test_a_failure_ends_a_continuous_fanout(spark, failing_first):
    def fail(batch, batch_id):
        raise RuntimeError("made-up failure")

    rate = spark.readStream.format("rate").load()
    healthy = rate.writeStream.format("noop").start()
    failing = rate.writeStream.foreachBatch(fail).start()
    started = time.time()
    with pytest.raises(Exception, match="made-up failure"):
        stream_jobs.run_all([failing, healthy] if failing_first else [healthy, failing])
    assert time.time() - started < 20
    assert not healthy.isActive and not failing.isActive


def test_a_streamed_parquet_table_refuses_other_writers(spark, sf0001):
    run = run_dir(spark, "test-streamed-table")
    table = "iot.streamed_" + os.path.basename(run).replace("-", "_")
    lake_ops.ensure_table(spark, table, location=f"{run}/table")
    stream = spark.readStream.schema(TABLE).parquet(f"{sf0001}/lake_readings.parque[t]")
    (stream.writeStream.partitionBy("year", "month", "day").option("checkpointLocation", f"{run}/ck")
     .trigger(**ONCE).toTable(table).awaitTermination())
    rows = lake_ops.read_rows(spark, table)
    before = rows.count()
    with pytest.raises(ValueError, match="a stream writes"):
        lake_ops.append_rows(rows.limit(5), table)
    with pytest.raises(ValueError, match="a stream writes"):
        lake_ops.compact_table(spark, table, [dt.date(2026, 3, 5)])
    assert lake_ops.read_rows(spark, table).count() == before


def test_reindexing_clears_the_index_of_an_emptied_day(spark):
    from sensorlake.operators import lake
    sink, days = f"{run_dir(spark, 'test-reindex')}/indices", (dt.date(2026, 3, 10), dt.date(2026, 3, 12))
    schema = "device_id string, event_time timestamp, variable_id string, string_val string, double_val double"
    rows = [("a", dt.datetime(2026, 3, day, 12), "co2", "1", 1.0) for day in (10, 11, 12)]
    for kept in (rows, rows[:1] + rows[2:]):
        documents, _ = lake.reindex_documents(spark.createDataFrame(kept, schema), *days, partition_pruning=False)
        lake.replace_indices(documents, sink, *days)
        found = sorted(r.index_name[-2:] for r in lake.read_indices(spark, sink).collect())
        assert found == [str(r[1].day) for r in kept]


def test_file_topics_give_distinct_and_lasting_positions(spark):
    from sensorlake.sources.topics import TopicSink, read_topic, write_topic
    path = f"{run_dir(spark, 'test-positions')}/topic"
    for start in (0, 500):
        write_topic(spark.range(start, start + 500, 1, 3).selectExpr("'k' AS key", "CAST(id AS STRING) AS value"),
                    TopicSink("t", path=path))
    positions = [{bytes(r.value): (r.partition, r.offset) for r in
                  read_topic(spark, TopicSource("t", path=path), streaming=False).collect()} for _ in range(2)]
    assert positions[0] == positions[1] and len(set(positions[0].values())) == 1000
    assert all(p >= 0 and o >= 0 for p, o in positions[0].values())


@pytest.mark.parametrize("file_format", ["ndjson", "parquet"])
def test_a_document_with_an_index_member_counts_once(spark, file_format):
    from sensorlake.sources.index_sink import FileIndexSink, read_bulk_counts, write_bulk_files
    sink = FileIndexSink(f"{run_dir(spark, 'test-counts')}/indices", file_format=file_format)
    actions = spark.createDataFrame([("i", '{"index":{"_index":"i"}}', '{"index":1,"device_id":"a"}')] * 3,
                                    "index_name string, action string, source string")
    write_bulk_files(actions, sink)
    assert [tuple(r) for r in read_bulk_counts(spark, sink).collect()] == [("i", 3)]
