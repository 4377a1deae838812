"""Offset ranges, latency and rider summaries, the change feed and request publishing: reference SQL, bounds and repeated runs."""

import duckdb
import pytest
from pyspark.sql import functions as F

from ridelog.plans import benchmarks, progress, requests, timeline
from tests.conftest import tables_dir
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def parts(spark, tables, tmp_path_factory):
    """The trip log up to some record time, and the whole log, as two table folders."""
    log = spark.read.parquet(f"{tables}/trip_log.parquet")
    cut = log.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", [0.6], 0)[0]
    early = str(tmp_path_factory.mktemp("early"))
    log.where(F.unix_micros("timestamp") <= cut).write.parquet(f"{early}/trip_log.parquet")
    return early, tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(progress.processed_ranges, progress.PROCESSED_RANGES_SQL), (timeline.trip_change_feed, timeline.TRIP_CHANGES_SQL)],
                         ids=["ranges", "changes"])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_ranges_and_changes_grow_with_the_log(spark, parts, tmp_path):
    out, con = str(tmp_path), duck(parts[1])
    for folder in (*parts, parts[1]):
        ranges = progress.processed_ranges(spark, folder, f"{out}/ranges")
        changes = timeline.trip_change_feed(spark, folder, f"{out}/feed")
    assert_same(ranges, con, progress.PROCESSED_RANGES_SQL)
    newest = {p: p.stat().st_mtime_ns for p in (tmp_path / "feed").rglob("*.parquet")}
    timeline.trip_change_feed(spark, parts[1], f"{out}/feed")
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "feed").rglob("*.parquet")} == newest
    # The cut falls within a day, on which a trip may then change twice; all other days are as in one run.
    day = spark.read.parquet(f"{parts[0]}/trip_log.parquet").agg(F.to_date(F.max("timestamp"))).first()[0]
    assert_same(changes.where(F.col("arrival_date") != day), con, f"SELECT * FROM ({timeline.TRIP_CHANGES_SQL}) WHERE arrival_date <> DATE '{day}'")


def test_latency_percentiles_hold_their_bound(spark, tables, tmp_path):
    for _ in range(2):
        got = benchmarks.latency_history(spark, tables, str(tmp_path / "out")).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"""SELECT strategy, sent_at, (epoch_us(resolved_at) - epoch_us(sent_at)) / 1000 AS ms FROM
                           (SELECT DISTINCT ON (delivery_id) * FROM '{tables}/delivery_log.parquet') WHERE status = 'delivered' AND resolved_at IS NOT NULL""").df()
    rows["sent_at"] = rows.sent_at.dt.tz_convert("UTC").dt.tz_localize(None)
    periods = {"hour": "h", "day": "D", "week": "W-SUN", "month": "M"}
    checked = 0
    for span, period in periods.items():
        for (strategy, start), own in rows.groupby(["strategy", rows.sent_at.dt.to_period(period).dt.start_time]):
            row = got[(got.strategy == strategy) & (got.span == span) & (got.span_start == start)].iloc[0]
            assert row.deliveries == len(own) and row.p50_ms <= row.p95_ms <= row.p99_ms
            for p in (50, 95, 99):
                value = row[f"p{p}_ms"]
                assert (own.ms == value).any() and (own.ms < value).mean() <= p / 100 + 0.01 and (own.ms <= value).mean() >= p / 100 - 0.01
            checked += 1
    assert checked == len(got)


def test_rider_counts_are_close(spark, parts, tmp_path):
    for folder in parts:
        got = timeline.active_riders(spark, folder, str(tmp_path / "out")).toPandas()
    exact = duck(parts[1]).execute(timeline.EXACT_RIDERS_SQL).df()
    got["activity_date"], exact["activity_date"] = got.activity_date.astype(str), exact.activity_date.astype(str).str[:10]
    both = got.merge(exact, on=["activity_date", "zone"], suffixes=("", "_exact"))
    assert len(both) == len(got) == len(exact)
    for c in ("riders_1d", "riders_7d", "riders_28d"):
        assert ((both[c] - both[f"{c}_exact"]).abs() <= 0.05 * both[f"{c}_exact"]).all()


def test_requests_are_published_once_per_call(spark, tables, tmp_path):
    receipts = [requests.request_ingest(spark, tables, str(tmp_path)) for _ in range(2)]
    accepted = receipts[0].where("status = 'accepted'").count()
    assert receipts[1].count() == receipts[0].count() == spark.read.parquet(f"{tables}/request_lines.parquet").count()
    events = spark.read.parquet(f"{tmp_path}/events")
    assert events.count() == 2 * accepted == events.select("partition", "offset").distinct().count()
