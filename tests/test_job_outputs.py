"""Jobs that write, commit or refuse as part of their work."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ridelog.operators import logs, requests as R, risk
from ridelog.operators.sequence import overall_rank
from ridelog.plans import framed, requests
from ridelog.streaming.processors import read_progress


def test_request_ingest_writes_events_and_receipts(spark, tables, tmp_path):
    out = str(tmp_path / "ingest")
    receipts = requests.request_ingest(spark, tables, out)
    accepted = receipts.where("status = 'accepted'")
    assert spark.read.parquet(f"{out}/receipts/status=rejected").count() == receipts.where("status = 'rejected'").count() > 0
    events = spark.read.parquet(f"{out}/events")
    got = events.select(F.col("key").cast("string").alias("trip_id")).exceptAll(accepted.select("trip_id"))
    assert events.count() == accepted.count() > 0 and got.isEmpty()


def test_a_lost_publish_breaks_the_agreement(spark):
    accepted = spark.createDataFrame([("r", "a"), ("r", "b"), ("s", "c")], "run_id string, trip_id string")
    keys = accepted.select(F.encode("trip_id", "UTF-8").alias("key"))
    lost = keys.where("key != cast('b' as binary)")
    agree = lambda published: {r["run_id"]: r["agree"] for r in R.reconcile_stages(accepted, accepted, published, keys).collect()}
    assert agree(keys) == {"r": True, "s": True}
    assert agree(lost) == {"r": False, "s": True}


def test_passes_that_overlap_fail(spark):
    coordinates = "topic string, partition int, offset long"
    first = spark.createDataFrame([("t", 0, 1), ("t", 0, 2)], coordinates)
    assert logs.shared_coordinates(first, spark.createDataFrame([("t", 0, 3)], coordinates)).isEmpty()
    with pytest.raises(RuntimeError, match=r"t\[0\]@2"):
        logs.shared_coordinates(first, spark.createDataFrame([("t", 0, 2)], coordinates))


def test_replay_has_a_group_of_its_own(spark, tables, tmp_path):
    out = str(tmp_path / "replay")
    rows = framed.order_metrics_replay(spark, tables, out)
    assert rows.count() == framed.order_metrics_job(spark, tables).count() > 0
    groups = {r["group_id"] for r in read_progress(spark, f"{out}/progress").collect()}
    known = {r["group_id"] for r in spark.read.parquet(f"{tables}/group_progress.parquet").collect()}
    assert len(groups) == 1 and not groups & known


def test_framed_records_are_appended(spark, tables, tmp_path):
    out = str(tmp_path / "framed")
    first = framed.framed_publish(spark, tables, out).count()
    assert framed.framed_publish(spark, tables, out).count() == first > 0
    assert spark.read.parquet(out).count() == 2 * first


def test_equal_scores_are_ranked_over_several_ranges(spark, tmp_path):
    rows = [(0.5, i) for i in range(3000)] + [(0.1, 5000), (0.9, 5001)]
    df = spark.createDataFrame(rows, "score double, id long").repartition(4)
    got = overall_rank(df, ["score", "id"], str(tmp_path / "ranked"))
    assert [(r["score"], r["id"]) for r in got.orderBy("rank").collect()] == sorted(rows)
    assert [r["rank"] for r in got.orderBy("rank").collect()] == list(range(1, len(rows) + 1))
    sizes = [r["count"] for r in spark.read.parquet(str(tmp_path / "ranked")).groupBy("_range").count().collect()]
    assert max(sizes) < len(rows) / 2


def test_failed_logins_of_a_busy_account_match_brute_force(spark):
    draw, start = random.Random(3), dt.datetime(2026, 7, 20)
    rows = [(i, 1 if draw.random() < 0.8 else 2, start + dt.timedelta(seconds=draw.randrange(0, 20_000, 100)),
             draw.choice(["failed_login", "payout", "login"]), "d", "US") for i in range(600)]
    df = spark.createDataFrame(rows, "event_id long, account_id long, event_time timestamp, event_type string, "
                                     "device_id string, ip_country string")
    got = {r["event_id"]: "failed_logins" in r["reasons"] for r in risk.takeover_risk(df, failed_min=14).collect()}
    hour = dt.timedelta(hours=1)
    want = {e: sum(1 for x in rows if x[1] == account and x[3] == "failed_login" and at - hour <= x[2] <= at) >= 14
            for e, account, at, kind, _, _ in rows if kind == "payout"}
    assert got == want and len(set(want.values())) == 2
