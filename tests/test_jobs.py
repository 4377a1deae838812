"""Jobs without reference SQL: brute force, round trips, seeded defects, held-out accuracy."""

import datetime as dt
import json
import math
import tempfile

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ridelog.operators import logs, requests as R, risk
from ridelog.operators.assignments import overlapping_assignments
from ridelog.plans import accounts, benchmarks, framed, requests, trip_events
from ridelog.sources.log import ENVELOPE
from ridelog.sources.sinks import read_jsonl, write_jsonl
from tests.conftest import tables_dir

T0 = dt.datetime(2026, 7, 1, 12, tzinfo=dt.timezone.utc)


def test_route_rules(spark):
    rows = []
    # trip a: a 150 s stop at one place, then normal driving
    for i in range(0, 6):
        rows.append(("a", T0 + dt.timedelta(seconds=30 * i), 37.0, -122.0, 0.0))
    rows.append(("a", T0 + dt.timedelta(seconds=200), 37.0003, -122.0, 8.0))
    # trip b: one jump of ~11 km in 5 s, and a null position that is ignored
    rows += [("b", T0, 37.0, -122.0, 10.0), ("b", T0 + dt.timedelta(seconds=5), 37.0004, -122.0, 10.0),
             ("b", T0 + dt.timedelta(seconds=10), 37.1, -122.0, 10.0),
             ("b", T0 + dt.timedelta(seconds=12), None, None, 10.0)]
    # trip c: short stop only
    rows += [("c", T0 + dt.timedelta(seconds=s), 37.0, -122.0, 0.0) for s in (0, 60)]
    df = spark.createDataFrame(rows, "trip_id string, event_time timestamp, lat double, lon double, speed_mps double")
    got = {r["subject_id"]: r for r in risk.route_risk(df).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["reasons"] == ["long_stop"] and got["a"]["score"] == pytest.approx(0.6)
    assert got["b"]["reasons"] == ["jump"] and got["b"]["score"] == pytest.approx(0.4)
    assert got["b"]["evidence_time"].replace(tzinfo=None) == (T0 + dt.timedelta(seconds=10)).replace(tzinfo=None)


def test_takeover_reasons(spark):
    rows = [(1, 7, T0 - dt.timedelta(days=3), "login", "d1", "US"),
            (2, 7, T0 - dt.timedelta(minutes=50), "failed_login", "d1", "US"),
            (3, 7, T0 - dt.timedelta(minutes=40), "failed_login", "d1", "US"),
            (4, 7, T0 - dt.timedelta(minutes=59), "failed_login", "d2", "BR"),
            (5, 7, T0, "password_change", "d2", "BR"),
            (6, 7, T0 + dt.timedelta(days=1), "payout", "d1", "US")]
    df = spark.createDataFrame(rows, "event_id long, account_id long, event_time timestamp, "
                                     "event_type string, device_id string, ip_country string")
    got = {r["event_id"]: (r["score"], r["reasons"]) for r in risk.takeover_risk(df).collect()}
    assert got[5] == (pytest.approx(1.0), ["failed_logins", "new_device", "new_country"])
    assert got[6] == (0.0, [])


def test_account_model_ranks_and_generalises(spark):
    feats = risk.account_features(accounts.activity(spark, tables_dir("sf0.1"))).cache()
    labeled = feats.where(F.col("label").isNotNull())
    held = F.pmod(F.xxhash64("account_id"), F.lit(4)) == 0
    model = risk.train_account_model(labeled.where(~held))
    test = model.transform(labeled.where(held).withColumn("label", F.col("label").cast("double")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    assert auc >= 0.8
    scored = risk.score_accounts(model, feats, T0).orderBy("rank").collect()
    assert [r["rank"] for r in scored] == list(range(1, len(scored) + 1))
    assert all(a["score"] >= b["score"] for a, b in zip(scored, scored[1:]))


def test_request_receipts(spark):
    # made-up request bodies for the test
    good = {"run_id": "r1", "sequence_number": 3, "request_id": "request_0000000003",
            "rider_id": "rider_00000001", "requested_at": "2026-07-20T17:00:00-07:00", "zone": "north"}
    bodies = ["﻿  " + json.dumps(good) + "\n", json.dumps({**good, "zone": "unknown", "x": 1}),
              json.dumps({**good, "sequence_number": "3"}), json.dumps({**good, "sequence_number": 100}),
              json.dumps({k: v for k, v in good.items() if k != "rider_id"}), '{"run_id": "r1"',
              json.dumps({**good, "requested_at": "2026-07-20T17:00:00"})]
    df = spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)],
                               "line_id long, received_at timestamp, body string")
    got = {r["line_id"]: r for r in R.ingest_requests(df).collect()}
    assert got[0]["status"] == "accepted" and got[0]["http_status"] == 202
    assert got[0]["trip_id"] == "trip_0000000003"
    assert got[0]["event_time"].replace(tzinfo=None) == dt.datetime(2026, 7, 21, 0, 0)
    assert got[1]["error_locations"] == ["x", "zone"] and got[1]["http_status"] == 422
    assert [got[i]["error_locations"] for i in range(2, 7)] == [
        ["sequence_number"], ["sequence_number"], ["rider_id"], ["body"], ["requested_at"]]
    assert got[1]["trip_id"] is None


def test_jsonl_modes(spark, tables):
    acc = requests.accepted_events(spark, tables).where(F.col("run_id") == requests.DEFAULT_RUN)
    res = R.result_lines(acc)
    path = tempfile.mkdtemp(prefix="ridelog-jsonl-") + "/out"
    write_jsonl(res, path, "first")
    write_jsonl(res, path, "resume")
    assert read_jsonl(spark, path).count() == 2 * acc.count()
    write_jsonl(res, path, "replay")
    back = read_jsonl(spark, path)
    assert back.count() == acc.count()
    line = spark.read.text(path).first()[0]
    keys = list(json.loads(line))
    assert keys == sorted(keys) and list(json.loads(line)["source"]) == ["offset", "partition", "topic"]


def test_sequence_coverage_finds_seeded_gaps(spark):
    rows = [("r", i) for i in (0, 1, 1, 3)] + [("s", i) for i in range(3)]
    df = spark.createDataFrame(rows, "run_id string, sequence_number int")
    got = {r["run_id"]: r for r in R.sequence_coverage(df).collect()}
    assert (got["r"]["repeats"], got["r"]["missing"], got["r"]["complete"]) == (1, [2], False)
    assert got["s"]["complete"]


def test_fingerprint_tells_streams_apart(spark):
    def log(values):
        rows = [(b"k%d" % i, v, "t", 0, i, T0, 0, []) for i, v in enumerate(values)]
        return spark.createDataFrame(rows, ENVELOPE)
    a = [b"x", b"y", b"z"] * 50
    def digest(vals):
        return logs.stream_fingerprint(log(vals), block=4).first()["digest"]

    same = digest(a)
    assert digest(list(a)) == same
    assert digest(a[:-1] + [b"w"]) != same
    swapped = list(a)
    swapped[3], swapped[4] = swapped[4], swapped[3]
    assert digest(swapped) != same


def test_assignment_overlaps_brute_force(spark, tables):
    spans = spark.read.parquet(f"{tables}/member_assignments.parquet")
    got = {(r["first_assignment_id"], r["second_assignment_id"]): r["overlap_seconds"]
           for r in overlapping_assignments(spans).collect()}
    rows = spans.collect()
    horizon = None
    want = {}
    for a in rows:
        for b in rows:
            if (a["group_id"], a["topic"], a["partition"]) != (b["group_id"], b["topic"], b["partition"]):
                continue
            if a["assignment_id"] >= b["assignment_id"] or a["member_id"] == b["member_id"]:
                continue
            ae, be = a["revoked_at"], b["revoked_at"]
            if (ae is None or b["assigned_at"] < ae) and (be is None or a["assigned_at"] < be):
                start = max(a["assigned_at"], b["assigned_at"])
                ends = [e for e in (ae, be) if e is not None]
                want[(a["assignment_id"], b["assignment_id"])] = (
                    (min(ends) - start).total_seconds() if ends else horizon)
    assert got == pytest.approx(want)


def test_framed_round_trip_is_exact(spark, tables):
    r = framed.roundtrip_reconcile(spark, tables)
    assert r.count() == framed.framed_trip_ingest(spark, tables).where("valid").count()
    assert r.where((F.col("side") != "both") | (F.size("mismatched") > 0)).count() == 0


def test_key_agreement_and_run_filter(spark):
    good = json.dumps({"trip_id": "trip_1"}).encode()
    hdr = [("run-id", b"a"), ("trace-id", b"t"), ("run-id", b"b")]
    rows = [(b"trip_1", good, "trip-events", 0, 0, T0, 0, hdr),
            (b"trip_2", good, "trip-events", 0, 1, T0, 0, []),
            (None, good, "trip-events", 0, 2, T0, 0, None),
            (b"trip_1", b"\xff", "trip-events", 0, 3, T0, 0, [("run-id", b"b")])]
    df = spark.createDataFrame(rows, ENVELOPE)
    agree = {r["offset"]: r["agrees"] for r in trip_events.trips.key_agreement(df).collect()}
    assert agree == {0: True, 1: False, 2: False}
    runs = {r["run"]: (r["records"], r["kept"]) for r in logs.run_counts(df.union(df), "b").collect()}
    assert runs == {"b": (2, True), None: (2, False)}


def test_report_needs_enough_runs(spark, tables):
    rows = spark.read.parquet(f"{tables}/batch_measurements.parquet")
    assert benchmarks.variability_report(rows).count() == 0
    with pytest.raises(RuntimeError):
        benchmarks.variability_report(rows, fail=True)
    full = benchmarks.run_variability_report(spark, tables_dir("sf0.1"))
    pooled = full.where(F.col("run_id").isNull()).collect()
    assert {r["strategy"] for r in pooled} == {"async", "sync_style"}
    assert all(r["speedup"] is not None and r["run_rate_cv_pct"] is not None for r in pooled)


def test_ingest_writes_one_dataset_by_outcome(spark, tables):
    out = tempfile.mkdtemp(prefix="ridelog-ingest-") + "/t"
    counts = trip_events.write_trip_ingest(spark, tables, out)
    written = spark.read.parquet(out)
    assert written.where("outcome = 'valid'").count() == trip_events.trip_event_ingest(spark, tables).count()
    dead = written.where("outcome = 'quarantine'").select("offset", "partition", "category")
    assert dead.count() == trip_events.dead_letter_split(spark, tables).count()
    assert dead.where(F.col("category").isNull()).count() == 0
    assert counts.agg(F.sum("valid") + F.sum("invalid")).first()[0] == written.count()


def test_fare_trend_percentiles_within_the_rank_bound(spark):
    import duckdb
    folder = tables_dir("sf0.1")
    ev = trip_events.trip_event_ingest(spark, folder)
    got = trip_events.zone_fare_trend(spark, folder).collect()
    first = (ev.where((F.col("event_type") == "trip_completed") & F.col("fare").isNotNull())
             .groupBy("trip_id").agg(F.min_by(F.struct("zone", "event_time", "fare"),
                                              F.struct("event_time", "partition", "offset")).alias("c"))
             .select("c.zone", F.date_format("c.event_time", "yyyy-MM-dd").alias("d"), "c.fare")
             .toPandas())
    con = duckdb.connect()
    con.register("f", first)
    assert len(got) == con.execute("SELECT count(DISTINCT (zone, d)) FROM f").fetchone()[0]
    for r in got:
        fares = sorted(x for (x,) in con.execute(
            "SELECT fare FROM f WHERE zone = ? AND d = ?", [r["zone"], r["completed_date"]]).fetchall())
        n = len(fares)
        assert r["completed"] == n
        assert abs(r["fare_mean"] - sum(fares) / n) < 1e-9
        tol = math.ceil(n / 10000)
        for p, v in ((0.5, r["fare_median"]), (0.9, r["fare_p90"])):
            target = math.ceil(p * n)
            below = sum(x < v for x in fares)
            at_most = sum(x <= v for x in fares)
            assert below - tol < target <= at_most + tol
