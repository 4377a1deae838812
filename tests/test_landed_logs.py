"""Jobs over record logs that landed as a folder of files, whose name ends like a file's."""

import json

import pytest
from pyspark.sql import functions as F

from ridelog.operators import framed
from ridelog.plans import progress, trip_events
from ridelog.sources.log import ENVELOPE

STAGES = [("trip_requested", "10:00", None, None), ("driver_matched", "10:05", "driver_0000001", None),
          ("trip_started", "10:10", "driver_0000001", None), ("trip_completed", "10:40", "driver_0000001", 12.5)]


def land(spark, folder, name, records):
    """Write (offset, key, value) records of one partition as a log in several files."""
    rows = spark.createDataFrame(records, "topic string, offset long, key binary, value binary")
    spare = {"partition": F.lit(0), "timestamp": F.lit("2026-07-01 11:00").cast("timestamp"), "timestampType": F.lit(0), "headers": F.array()}
    envelope = rows.withColumns(spare).select(*(F.col(f.name).cast(f.dataType) for f in ENVELOPE))
    envelope.repartition(3, "offset").write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """One trip's four events, made up for these tests."""
    folder, trip = str(tmp_path_factory.mktemp("landed")), "trip_0000000001"
    events = [{"trip_id": trip, "event_type": kind, "rider_id": "rider_00000001", "event_time": f"2026-07-01T{at}:00Z", "zone": "north",
               "driver_id": driver, "fare": fare} for kind, at, driver, fare in STAGES]
    land(spark, folder, "trip_log", [("trip-events", n, trip.encode(), json.dumps(e).encode()) for n, e in enumerate(events)])
    return folder


def test_completions_per_sliding_window(spark, landed):
    got = progress.sliding_window(spark, landed).select(F.date_format("window_start", "HH:mm"), "zone", "completions", "fare_total")
    assert sorted(map(tuple, got.collect())) == [(at, "north", 1, 12.5) for at in ("09:45", "10:00", "10:15", "10:30")]


def test_every_application_reads_the_whole_log(spark, landed):
    got = {r.application: (r.next_offset, r.rows_written) for r in progress.stream_fan_out(spark, landed).collect()}
    assert got == {"ingest": (4, 4), "compaction": (4, 1), "audit": (4, 1)}


def test_order_metrics_are_published(spark, tmp_path):
    """An order and its schemas, made up for this test."""
    def record(name, fields):
        return {"type": "record", "name": name, "fields": [{"name": n, "type": t} for n, t in fields]}

    address = record("address", [("city", "string"), ("state", "string"), ("zipcode", "long")])
    order = json.dumps(record("order", [("ordertime", "long"), ("orderid", "int"), ("itemid", "string"), ("orderunits", "double"), ("address", address)]))
    metric = json.dumps(record("order_metric", [
        ("source_topic", "string"), ("source_partition", "int"), ("source_offset", "long"), ("source_record_id", "string"), ("orderid", "int"),
        ("itemid", "string"), ("orderunits", "double"), ("size_band", {"type": "enum", "name": "size_band", "symbols": ["standard", "large"]})]))
    schemas = [(101, "orders-value", 1, "AVRO", order), (301, "order-metrics-value", 1, "AVRO", metric)]
    spark.createDataFrame(schemas, "schema_id long, subject string, version int, schema_type string, definition string").write.parquet(
        str(tmp_path / "schema_registry.parquet"))
    orders = spark.createDataFrame([(n, 1, n, f"Item_{n}", n / 4, ("Town", "State", 1)) for n in range(4)],
                                   "n long, ordertime long, orderid int, itemid string, orderunits double, address struct<city string, state string, zipcode long>")
    values = orders.select("n", framed.frame(101, framed.encode_bodies(orders, order, orders.columns[1:])).alias("value")).collect()
    land(spark, str(tmp_path), "framed_log", [("orders", r.n, None, r.value) for r in values])
    got = progress.stream_order_processor(spark, str(tmp_path)).select("source_offset", "itemid", "size_band")
    assert sorted(map(tuple, got.collect())) == [(0, "Item_0", "standard"), (1, "Item_1", "standard"), (2, "Item_2", "large"), (3, "Item_3", "large")]


def test_trip_state_holds_the_last_event(spark, landed):
    got = progress.stream_upsert(spark, landed).select("trip_id", "last_event_type", "driver_id", "fare", "events")
    assert list(map(tuple, got.collect())) == [("trip_0000000001", "trip_completed", "driver_0000001", 12.5, 4)]


def test_requests_per_window(spark, landed):
    got = progress.tumbling_window(spark, landed).select(F.date_format("window_start", "HH:mm"), "zone", "requests", "riders")
    assert list(map(tuple, got.collect())) == [("10:00", "north", 1, 1)]


def test_times_are_read_from_values_parsed_once(spark, tmp_path):
    """Only zoned times of whole objects count, and no filter repeats the parsing. The broken values are made up for this test."""
    values = ['{"event_time": "2026-07-16T17:05:00-07:00"}', '{"event_time": "2026-07-16T17:05:00.250Z"}', '{"event_time": "2026-07-16T17:05:00"}',
              '{"event_time": "2026-07-16T17:05:00Z"} {}', '["2026-07-16T17:05:00Z"]', '{"event_time": 5}', '{"event_time": null}', "{}", "{"]
    records = [("trip-events", n, None, v.encode()) for n, v in enumerate(values)]
    land(spark, str(tmp_path), "trip_log", [*records, records[0], ("trip-events", len(values), None, b"\xff"), ("trip-events", len(values) + 1, None, None)])
    got = trip_events.utc_normalize(spark, str(tmp_path))
    assert sorted(map(tuple, got.select("offset", "utc_text").collect())) == [(0, "2026-07-17T00:05:00Z"), (1, "2026-07-16T17:05:00.250Z")]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") <= 3
