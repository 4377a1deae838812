"""Streams against their batch forms, restarts, and idempotent state."""

import json
import os
import tempfile
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from ridelog.operators.framed import registry_schemas
from ridelog.operators.trip_contract import valid_events, validate_trip_log
from ridelog.plans import framed as framed_plans
from ridelog.plans import trip_events
from ridelog.sources.log import read_log
from ridelog.sources.tables import read_table
from ridelog.streaming import processors, windows
from ridelog.streaming.state_store import TripStateTable


def fresh(name):
    return tempfile.mkdtemp(prefix=f"ridelog-test-{name}-")


def test_windows_stream_equals_batch(spark, tables):
    log = f"{tables}/trip_log.parquet"
    stream = windows.requests_per_window(spark, log, out=fresh("tw"))
    ev = valid_events(validate_trip_log(read_log(spark, log))).where("event_type = 'trip_requested'")
    batch = ev.groupBy(F.window("event_time", "15 minutes").start.alias("window_start"), "zone").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("rider_id").alias("riders"))
    cols = ["window_start", "zone", "requests", "riders"]
    assert sorted(map(tuple, stream.select(cols).collect())) == sorted(map(tuple, batch.select(cols).collect()))


def test_fail_fast_names_coordinate_and_commits_before_it(spark, tables):
    out = fresh("ff")
    with pytest.raises(Exception) as err:
        processors.fail_fast_trip_stream(spark, f"{tables}/trip_log.parquet", out)
    assert "invalid record at trip-events[" in str(err.value)
    stops = {r["partition"]: r["committed_next_offset"]
             for r in trip_events.stream_fail_fast(spark, tables).collect()}
    prog = processors.read_progress(spark, f"{out}/progress")
    committed = {r["partition"]: r["next_offset"] for r in
                 prog.where(F.col("topic") == "trip-events").collect()}
    assert committed and all(committed[p] <= stops[p] for p in committed)
    written = spark.read.parquet(f"{out}/events/batch_id=*")
    bad = written.join(spark.createDataFrame(list(stops.items()), "partition int, stop long"), "partition")
    assert bad.where(F.col("offset") >= F.col("stop")).count() == 0


def test_order_stream_writes_then_commits(spark, tables):
    out = fresh("orders")
    reg = read_table(spark, tables, "schema_registry")
    schemas = registry_schemas(reg, "orders-value")
    metric_def = registry_schemas(reg, "order-metrics-value")[301]
    processors.order_metrics_stream(spark, f"{tables}/framed_log.parquet", schemas, metric_def, out)
    got = processors.read_metrics(spark, out)
    want = framed_plans.order_metrics_job(spark, tables)
    assert got.count() == want.count()
    assert got.select("source_record_id").exceptAll(want.select("source_record_id")).count() == 0
    first = got.first()
    assert bytes(first["value"])[:5] == b"\x00" + (301).to_bytes(4, "big")
    ends = read_log(spark, f"{tables}/framed_log.parquet", "orders").groupBy("partition").agg(
        (F.max("offset") + 1).alias("end"))
    prog = processors.read_progress(spark, f"{out}/progress").groupBy("partition").agg(
        F.max("next_offset").alias("next"))
    assert ends.join(prog, "partition").where(F.col("end") != F.col("next")).count() == 0
    # a rerun with the same checkpoint finds nothing new and writes no batch
    before = len(os.listdir(f"{out}/metrics"))
    processors.order_metrics_stream(spark, f"{tables}/framed_log.parquet", schemas, metric_def, out)
    assert len(os.listdir(f"{out}/metrics")) == before


def test_bounded_passes_cover_each_record_once(spark, tables):
    log = read_log(spark, f"{tables}/framed_log.parquet", "orders")
    schemas = registry_schemas(read_table(spark, tables, "schema_registry"), "orders-value")
    rows = processors.bounded_passes(spark, log, schemas, fresh("passes"), "g", passes=3)
    assert rows.groupBy("source_record_id").count().where("count > 1").count() == 0
    assert rows.select("pass").distinct().count() == 3
    assert rows.count() == framed_plans.order_metrics_job(spark, tables).count()


def test_trip_state_merge_is_idempotent_and_order_free(spark, tables):
    ev = trip_events.trip_event_ingest(spark, tables)
    want = trip_events.trip_state_upsert(spark, tables)
    a = TripStateTable(spark, fresh("state-a"))
    halves = ev.randomSplit([0.5, 0.5], seed=3)
    a.merge(halves[1])
    a.merge(halves[0])
    assert a.merge(halves[1].sample(0.5, seed=1)) == 0
    cols = want.columns
    got = sorted(map(tuple, a.read().select(cols).collect()), key=repr)
    assert got == sorted(map(tuple, want.select(cols).collect()), key=repr)


def test_trip_state_merge_recovers_from_an_orphan_ledger_version(spark, tables):
    ev = trip_events.trip_event_ingest(spark, tables)
    want = trip_events.trip_state_upsert(spark, tables)
    path = fresh("state-crash")
    a = TripStateTable(spark, path)
    halves = ev.randomSplit([0.5, 0.5], seed=5)
    a.merge(halves[0])
    # A merge that stopped after its ledger part: version 2 has no state yet.
    halves[1].limit(20).select("topic", "partition", "offset").write.parquet(f"{path}/ledger/v=2")
    assert a.merge(halves[1]) > 20
    assert a.merge(ev) == 0
    cols = want.columns
    got = sorted(map(tuple, a.read().select(cols).collect()), key=repr)
    assert got == sorted(map(tuple, want.select(cols).collect()), key=repr)


def test_appending_twice_gives_copies_at_new_offsets(spark, tables):
    from ridelog.sources.publish import append_to_log
    recs = trip_events.json_publish(spark, tables).limit(50)
    folder = fresh("log")
    first = append_to_log(spark, recs, folder, "t", 4).collect()
    second = append_to_log(spark, recs, folder, "t", 4).collect()
    assert {bytes(r["key"]) for r in first} == {bytes(r["key"]) for r in second}
    total = spark.read.parquet(folder)
    assert total.count() == 100
    per = total.groupBy("partition").agg(F.count("*").alias("n"), F.max("offset").alias("m"))
    assert per.where(F.col("m") != F.col("n") - 1).count() == 0


def test_appended_records_are_made_once(spark):
    """Keys that differ each time they are made still get dense offsets, and no record is lost."""
    from ridelog.sources.publish import append_to_log
    key = F.udf(lambda: uuid4().bytes, "binary").asNondeterministic()
    records = spark.range(500).select(F.lit(0).alias("source_partition"), F.col("id").alias("source_offset"), key().alias("key"), F.lit(b"").alias("value"))
    per = append_to_log(spark, records, fresh("log"), "t", 4, block=50).groupBy("partition").agg(
        F.count("*").alias("n"), F.count_distinct("offset").alias("d"), F.max("offset").alias("m")).collect()
    assert sum(r["n"] for r in per) == 500 and all(r["n"] == r["d"] == r["m"] + 1 for r in per)


def test_json_publish_parses_back(spark, tables):
    recs = trip_events.json_publish(spark, tables)
    ev = trip_events.trip_event_ingest(spark, tables)
    sample = {(r["source_partition"], r["source_offset"]): json.loads(bytes(r["value"]))
              for r in recs.limit(200).collect()}
    rows = {(r["partition"], r["offset"]): r for r in ev.collect()}
    for k, doc in sample.items():
        r = rows[k]
        assert doc["trip_id"] == r["trip_id"] and doc.get("fare") == r["fare"]
        assert doc["event_time"].endswith("Z") and " " not in doc["event_time"]
        assert list(doc) == [f for f in ["trip_id", "event_type", "rider_id", "event_time", "zone",
                                         "driver_id", "fare"] if r[f] is not None]
