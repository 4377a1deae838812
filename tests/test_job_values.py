"""Values of jobs over progress, provenance, health and sketches, against reference SQL or a plain count."""

import duckdb
import pytest
from pyspark.sql import functions as F

from ridelog.operators.risk import takeover_risk
from ridelog.plans import benchmarks, framed, health, progress, trip_events
from tests.conftest import tables_dir
from tests.oracle import assert_same, duck

CASES = [(progress.log_resume_scan, progress.RESUMED_RECORDS_SQL), (progress.processed_anti_join, progress.UNPROCESSED_SQL),
         (trip_events.source_inspect, trip_events.FIRST_EVENTS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_replay_repeats_the_first_pass(spark, tables):
    got = {r.partition: r for r in progress.replay_equality(spark, tables).collect()}
    sizes = duckdb.sql(f"SELECT partition, count(DISTINCT \"offset\") FROM '{tables}/trip_log.parquet' WHERE topic = 'trip-events' GROUP BY ALL").fetchall()
    assert set(got) == {p for p, _ in sizes}
    assert all(got[p].first_records == got[p].replay_records == n * 2 // 3 and got[p].equal for p, n in sizes)


def test_provenance_names_the_source_record(spark, tables):
    metrics = {r.source_record_id: r for r in framed.order_metrics_job(spark, tables).collect()}
    got = framed.provenance_headers(spark, tables).collect()
    assert len(got) == len(metrics) > 0
    for row in got:
        m = metrics[row.source_record_id]
        assert [(h.key, bytes(h.value).decode()) for h in row.headers] == [
            ("source-topic", m.source_topic), ("source-partition", str(m.source_partition)), ("source-offset", str(m.source_offset))]


def test_delivery_health_counts_and_percentiles(spark, tables):
    con = duck(tables)
    con.execute("CREATE VIEW d AS SELECT DISTINCT ON (delivery_id) *, date_trunc('hour', sent_at) AS hour FROM delivery_log")
    counts = "count(*) AS attempts, count(*) FILTER (WHERE status = 'delivered') AS delivered, count(*) FILTER (WHERE status = 'failed') AS failed, " \
             "count(*) FILTER (WHERE status IS NULL) AS unresolved"
    sql = f"SELECT hour, NULL AS error, {counts} FROM d GROUP BY hour UNION ALL SELECT hour, error, {counts} FROM d WHERE error IS NOT NULL GROUP BY hour, error"
    got = benchmarks.delivery_health(spark, tables)
    assert_same(got, con, sql, ["hour", "error", "attempts", "delivered", "failed", "unresolved"])
    con.execute("CREATE VIEW r AS SELECT hour, (epoch_us(resolved_at) - epoch_us(sent_at)) / 1000 AS ms FROM d WHERE resolved_at IS NOT NULL")
    for row in got.where("error is null and p50_ms is not null").collect():
        for p, value in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            below, within = con.execute("SELECT avg((ms < ? - 1e-6)::INT), avg((ms <= ? + 1e-6)::INT) FROM r WHERE hour = ?", [value, value, row.hour]).fetchone()
            assert below <= p + 0.01 and within >= p - 0.01


def test_riders_per_day_are_close(spark, tables):
    exact = duck(tables).execute(f"SELECT strftime(event_time, '%Y-%m-%d'), zone, count(DISTINCT rider_id) FROM ({trip_events.VALID_TRIP_EVENTS_SQL}) "
                                 "WHERE event_type = 'trip_requested' GROUP BY ALL").fetchall()
    got = {(r.event_date, r.zone): r.riders for r in trip_events.approx_distinct_riders(spark, tables).collect()}
    assert set(got) == {(d, z) for d, z, _ in exact} and all(abs(got[d, z] - n) <= 0.05 * n for d, z, n in exact)


def test_order_units_quartiles_hold_their_rank(spark, tables):
    units = framed.valid_orders(spark, tables).select(F.col("address.state").alias("state"), "orderunits").toPandas()
    got = framed.order_units_quantiles(spark, tables).collect()
    assert {r.state for r in got} == set(units.state)
    for row in got:
        own = units[units.state == row.state].orderunits
        for p, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (own < value).mean() <= p + 0.01 and (own <= value).mean() >= p - 0.01


def test_fan_out_publishes_one_row_per_key(spark, tables):
    got = {r.application: r.rows_written for r in progress.stream_fan_out(spark, tables).collect()}
    assert got["compaction"] == trip_events.log_compaction(spark, tables).count()
    assert got["ingest"] == trip_events.trip_event_ingest(spark, tables).count()
