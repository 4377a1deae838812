"""Results that must not change when a run stops half way, lands late or lies elsewhere."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelog.operators.logs import stream_fingerprint
from ridelog.operators.trips import supply_gap
from ridelog.session import scratch_path
from ridelog.sources.log import ENVELOPE
from ridelog.streaming import processors


def records(spark, values, shift=0):
    rows = [(b"k", v, "t", 0, shift + i, dt.datetime(2026, 7, 1), 0, []) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def digest(df):
    return stream_fingerprint(df, block=2).first()["digest"]


def test_fingerprint_goes_by_order_and_content(spark):
    base = digest(records(spark, [b"a", b"", None, b"b", b"c"]))
    assert digest(records(spark, [b"a", b"", None, b"b", b"c"], shift=7)) == base
    for other in ([b"a", None, b"", b"b", b"c"], [b"a", b"", None, b"c", b"b"], [b"a", b"", None, b"b"], [b"a", b"", b"", b"b", b"c"]):
        assert digest(records(spark, other)) != base


def test_match_counts_where_the_trip_was_requested(spark):
    rows = [("t1", "trip_requested", "north", "2026-07-01 10:14:00", None, 0), ("t1", "driver_matched", "south", "2026-07-01 10:16:00", "d", 1),
            ("t2", "trip_requested", "north", "2026-07-01 10:14:30", None, 2), ("t3", "driver_matched", "north", "2026-07-01 10:14:40", "d", 3)]
    ev = spark.createDataFrame(rows, "trip_id string, event_type string, zone string, t string, driver_id string, offset long").select(
        "*", F.to_timestamp("t").alias("event_time"), F.lit(0).alias("partition"))
    assert [tuple(r)[2:] for r in supply_gap(ev).collect()] == [(2, 1, 1, 0.5)] and supply_gap(ev).first()["zone"] == "north"


def test_passes_continue_after_a_stop_before_the_commit(spark, monkeypatch):
    derive = lambda recs, schemas: (recs.select(F.col("offset").alias("source_record_id")), None)
    monkeypatch.setattr(processors, "derive_order_metrics", derive)
    log, out, commit, calls = records(spark, [b"x"] * 10), scratch_path(spark, "passes"), processors.append_progress, []

    def stopping(*args, **named):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        commit(*args, **named)

    monkeypatch.setattr(processors, "append_progress", stopping)
    with pytest.raises(RuntimeError):
        processors.bounded_passes(spark, log, {}, out, "g", passes=5)
    done = processors.bounded_passes(spark, log, {}, out, "g", passes=5).orderBy("source_record_id").collect()
    assert [r["source_record_id"] for r in done] == list(range(10))
    assert [r["pass"] for r in done] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
