"""Repartitioned topics, member workload and fare revisions: reference SQL and made-up cases."""

import datetime as dt
import random

import pytest

from ridelog.operators.repartition import repartition_log
from ridelog.operators.revisions import fare_revisions
from ridelog.plans import progress
from ridelog.session import scratch_path

T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def test_fare_revisions_across_blocks(spark):
    """A very busy trip and others, against a replay moment by moment; late and repeated rows change nothing."""
    r = random.Random(3)
    rows = [("busy" if r.random() < 0.8 else f"t{r.randint(1, 4)}", r.choice(["duration", "distance"]), T0 + dt.timedelta(seconds=r.randint(0, 900)),
             r.choice(["v1", "v2"]), r.choice([1.0, 2.0, -1.0, float("nan"), float("inf")])) for _ in range(500)] + [("unknown", "duration", T0, "v1", 1.0)]
    schema = "trip_id string, result_type string, calculated_at timestamp, model_version string, estimate_value double"
    created = spark.createDataFrame([(t,) for t in ("busy", "busy", "t1", "t2", "t3", "t4")], "trip_id string")
    expected = set()
    for trip in ("busy", "t1", "t2", "t3", "t4"):
        usable = [x for x in rows if x[0] == trip and 0 <= x[4] < float("inf")]
        spans = []
        for now in sorted({x[2] for x in usable}):
            state = [max((x[2:] for x in usable if x[1] == kind and x[2] <= now), default=None) for kind in ("duration", "distance")]
            if all(state) and (not spans or spans[-1][1] != [s[1:] for s in state]):
                spans.append((now, [s[1:] for s in state]))
        ends = [*(s[0] for s in spans[1:]), None]
        expected |= {(trip, i + 1, at, end, d[1], m[1], d[0], m[0]) for i, ((at, (d, m)), end) in enumerate(zip(spans, ends))}
    r.shuffle(rows)
    got = fare_revisions(created, spark.createDataFrame(rows + rows[:99], schema), block_seconds=60).collect()

    def utc(t):
        return t and t.astimezone(dt.timezone.utc)
    assert {(x[0], x[1], utc(x[2]), utc(x[3]), *x[4:8]) for x in got} == expected and len(got) == len(expected) > 50


def test_moved_records_keep_their_content(spark, tables):
    out = scratch_path(spark, "moved")
    starts = progress.topic_repartition(spark, tables, partitions=5, out=out)
    old = spark.read.parquet(f"{tables}/trip_log.parquet").where("topic = 'trip-events'").dropDuplicates(["partition", "offset"])
    new = spark.read.parquet(f"{out}/log")
    kept = ["key", "value", "timestamp", "timestampType", "headers"]
    assert new.select("source_partition", "source_offset", *kept).exceptAll(old.select("partition", "offset", *kept)).isEmpty()
    assert new.count() == old.count()
    dense = new.groupBy("partition").agg({"offset": "max", "*": "count"}).collect()
    assert all(r["max(offset)"] + 1 == r["count(1)"] for r in dense) and len(dense) == 5
    assert new.select("partition", "offset").distinct().count() == old.count()
    assert spark.read.parquet(f"{out}/starts").count() == starts.count()


def test_hot_partition_is_numbered_in_blocks(spark):
    """Blocks of ten offsets give the same order as one sort."""
    log = spark.range(200).selectExpr("'t' AS topic", "cast(id % 2 AS int) AS partition", "id div 2 AS offset",
                                      "IF(id % 3 = 0, null, encode('k', 'UTF-8')) AS key", "encode(string(id), 'UTF-8') AS value")
    rows = repartition_log(log.unionAll(log), 3, block=10).collect()
    for p in {r["partition"] for r in rows}:
        own = sorted((r for r in rows if r["partition"] == p), key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == list(range(len(own)))
        places = [(r["source_offset"], r["source_partition"]) for r in own]
        assert places == sorted(places)
    assert len(rows) == 200
