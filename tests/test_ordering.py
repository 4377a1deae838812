"""Block-wise numbering, gaps, sessions and watermarks against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ridelog.operators.sequence import dense_positions, offset_gaps, running_sum
from ridelog.operators.sessions import account_sessions, watermark_drops
from ridelog.operators.metrics import rank_percentiles

T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def test_dense_positions_across_small_blocks(spark):
    rnd = random.Random(1)
    rows = [(p, o) for p in range(3) for o in rnd.sample(range(500), 120)]
    df = spark.createDataFrame(rows, "partition int, offset long").withColumn(
        "_blk", F.floor(F.col("offset") / 7))
    got = {(r["partition"], r["offset"]): r["position"] for r in
           dense_positions(df, ["partition"], ["offset"], ["_blk"]).collect()}
    for p in range(3):
        offs = sorted(o for q, o in rows if q == p)
        assert [got[(p, o)] for o in offs] == list(range(len(offs)))


def test_running_sum_matches_cumsum(spark):
    rows = [(g, s, (s * 7 + g) % 3) for g in range(2) for s in range(200)]
    df = spark.createDataFrame(rows, "g int, s long, v long").withColumn("_b", F.floor(F.col("s") / 13))
    got = {(r["g"], r["s"]): r["t"] for r in running_sum(df, ["g"], ["s"], ["_b"], "v", "t").collect()}
    for g in range(2):
        acc = 0
        for s in range(200):
            acc += (s * 7 + g) % 3
            assert got[(g, s)] == acc


def test_offset_gaps_find_seeded_gaps(spark):
    offs = [0, 1, 2, 5, 6, 20, 21, 22, 1000]
    df = spark.createDataFrame([("t", 0, o) for o in offs], "topic string, partition int, offset long")
    gaps = sorted(tuple(r) for r in offset_gaps(df, block=8).select(
        "gap_start", "gap_end", "missing").collect())
    assert gaps == [(3, 4, 2), (7, 19, 13), (23, 999, 977)]


def test_sessions_split_only_after_more_than_the_gap(spark):
    mins = [0, 30, 60, 91, 200, 230]
    rows = [(i, 1, T0 + dt.timedelta(minutes=m), "login") for i, m in enumerate(mins)]
    rows.append((99, 1, T0 + dt.timedelta(minutes=231), "failed_login"))
    df = spark.createDataFrame(rows, "event_id long, account_id long, event_time timestamp, event_type string")
    got = sorted((r["session_start"], r["events"], r["failed_logins"]) for r in account_sessions(df).collect())
    starts = [T0.replace(tzinfo=None) + dt.timedelta(minutes=m) for m in (0, 91, 200)]
    assert [g[0] for g in got] == starts
    assert [g[1] for g in got] == [3, 1, 3] and got[2][2] == 1


def test_sessions_brute_force_with_hot_account(spark):
    rnd = random.Random(7)
    rows, eid = [], 0
    for acct, n in ((1, 400), (2, 30), (3, 5)):
        t = 0.0
        for _ in range(n):
            t += rnd.choice([60, 600, 1799, 1800, 1801, 7200, 40000])
            rows.append((eid, acct, T0 + dt.timedelta(seconds=t), "login"))
            eid += 1
    df = spark.createDataFrame(rows, "event_id long, account_id long, event_time timestamp, event_type string")
    got = sorted((r["account_id"], r["session_start"].replace(tzinfo=None), r["events"])
                 for r in account_sessions(df).collect())
    want = []
    for acct in (1, 2, 3):
        ts = sorted(r[2] for r in rows if r[1] == acct)
        start, n, prev = ts[0], 0, None
        for t in ts:
            if prev is not None and (t - prev).total_seconds() > 1800:
                want.append((acct, start.replace(tzinfo=None), n))
                start, n = t, 0
            n += 1
            prev = t
        want.append((acct, start.replace(tzinfo=None), n))
    assert got == sorted(want)


def test_watermark_drops_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, T0 + dt.timedelta(seconds=i * 60 - rnd.choice([0, 0, 0, 3000, 4000, 9000])))
            for i in range(300)]
    df = spark.createDataFrame(rows, "arrival_seq long, event_time timestamp")
    got = {r["arrival_seq"]: r["dropped"] for r in watermark_drops(df, "arrival_seq", "event_time",
                                                                     3600, block=16).collect()}
    top = None
    for seq, t in rows:
        top = t if top is None or t > top else top
        assert got[seq] == (t < top - dt.timedelta(hours=1))


def test_rank_rule_percentiles(spark):
    df = spark.createDataFrame([("a", float(x)) for x in range(1, 7)] +
                               [("b", float(x)) for x in range(1, 21)], "strategy string, x double")
    got = {r["strategy"]: (r["p50"], r["p95"]) for r in
           rank_percentiles(df, ["strategy"], "x", {"p50": 0.5, "p95": 0.95}).collect()}
    assert got["a"][0] == 4.0 and got["b"][1] == 20.0
