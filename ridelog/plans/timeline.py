"""Jobs over the trip table: its upkeep, double bookings, abandoned trips and the accuracy of ride estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.operators import changes as C
from ridelog.operators import summaries as S
from ridelog.operators import timeline as T
from ridelog.plans.trip_events import CANARY_TRIP, VALID_TRIP_EVENTS_SQL, trip_event_ingest
from ridelog.session import path_exists, scratch_path
from ridelog.sources.dated_table import read_dated, write_changed_dates
from ridelog.sources.sinks import write_table
from ridelog.sources.tables import read_table


def trip_timeline(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The trip table for analysts, kept in one folder per UTC date of the request.

    A new run over a longer log rewrites only the dates whose trips changed.
    """
    out = out or scratch_path(spark, "trip-timeline")
    rows = T.trip_timeline(trip_event_ingest(spark, tables))
    write_changed_dates(rows.withColumn("request_date", F.to_date("requested_at")), out, "trip_id", "request_date")
    return read_dated(spark, out, "trip_id").select(*rows.columns)


def driver_double_booking(spark: SparkSession, tables: str) -> DataFrame:
    """Drivers who were on two or more trips at once."""
    return T.double_bookings(T.trip_timeline(trip_event_ingest(spark, tables)))


def cancellation_funnel(spark: SparkSession, tables: str, exclude_trip: str = CANARY_TRIP) -> DataFrame:
    """Trips abandoned before a match or a start, per zone and hour of the request."""
    return T.abandoned_trips(trip_event_ingest(spark, tables).where(F.col("trip_id") != exclude_trip))


def estimate_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated against actual ride times per model version and day."""
    return T.estimate_errors(T.trip_timeline(trip_event_ingest(spark, tables)), read_table(spark, tables, "ride_estimates"))


def active_riders(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Active riders per zone over one, 7 and 28 days, from stored daily summaries; late events change only their own date's."""
    out = out or scratch_path(spark, "rider-summaries")
    requests = trip_event_ingest(spark, tables).where("event_type = 'trip_requested'")
    write_changed_dates(S.rider_summaries(requests), out, "zone", "activity_date", ("sketch",))
    return S.riders_by_span(read_dated(spark, out, "zone"))


def trip_change_feed(spark: SparkSession, tables: str, out: str | None = None, buckets: int = 64) -> DataFrame:
    """Merge the trip log into the table of current trips, and publish what each day changed.

    ``trips`` in the output folder is kept in buckets by a hash of the trip; a merge rewrites only buckets with
    changed trips. ``changes`` gets one folder per merge that changed something. Changes are written before
    the table, so a merge that stopped in between is made again; its rows are then read once.
    """
    out = out or scratch_path(spark, "trip-changes")
    known = path_exists(spark, f"{out}/trips")
    current = read_dated(spark, f"{out}/trips", "trip_id") if known else None
    states = write_table(C.daily_states(trip_event_ingest(spark, tables), current), scratch_path(spark, "daily-states"))
    changes = C.daily_changes(states)
    if not path_exists(spark, f"{out}/changes") or not changes.isEmpty():
        changes.withColumn("merged_at", F.current_timestamp()).write.mode("append").parquet(f"{out}/changes")
    latest = states.groupBy("trip_id").agg(F.max_by("state", F.struct(*(f"state.{c}" for c in C.PLACE))).alias("s")).select("trip_id", "s.*")
    write_changed_dates(latest.withColumn("bucket", F.pmod(F.xxhash64("trip_id"), F.lit(buckets)).cast("int")), f"{out}/trips", "trip_id", "bucket")
    columns = [c for c in changes.columns if c not in ("arrival_date", "trip_id")]
    published = spark.read.parquet(f"{out}/changes").groupBy("arrival_date", "trip_id").agg(F.max_by(F.struct(*columns), "merged_at").alias("c"))
    return published.select("arrival_date", "trip_id", "c.*")


# Reference SQL (DuckDB, tables registered as views) stating what the jobs above return.

TRIP_TIMELINE_SQL = f"""
WITH ev AS ({VALID_TRIP_EVENTS_SQL}),
f AS (SELECT trip_id, event_type, arg_min({{'t': event_time, 'rider': rider_id, 'zone': zone, 'driver': driver_id, 'fare': fare}},
                                          (event_time, partition, "offset")) AS e FROM ev GROUP BY ALL),
s AS (SELECT trip_id, max(e) FILTER (WHERE event_type = 'trip_requested') AS r, max(e) FILTER (WHERE event_type = 'driver_matched') AS m,
             max(e) FILTER (WHERE event_type = 'trip_started') AS s, max(e) FILTER (WHERE event_type = 'trip_completed') AS c FROM f GROUP BY trip_id)
SELECT trip_id, r.rider AS rider_id, m.driver AS driver_id, r.zone AS zone, r.t AS requested_at, m.t AS matched_at, s.s.t AS started_at,
       c.t AS completed_at, (epoch_us(s.s.t) - epoch_us(r.t)) / 1e6 AS wait_seconds, (epoch_us(c.t) - epoch_us(s.s.t)) / 1e6 AS ride_seconds,
       c.fare AS fare
FROM s
"""

DOUBLE_BOOKING_SQL = f"""
WITH t AS (SELECT driver_id, epoch_us(matched_at) AS a, epoch_us(completed_at) AS b FROM ({TRIP_TIMELINE_SQL})
           WHERE driver_id IS NOT NULL AND completed_at > matched_at),
p AS (SELECT driver_id, a AS ts FROM t UNION SELECT driver_id, b FROM t),
s AS (SELECT driver_id, ts, lead(ts) OVER (PARTITION BY driver_id ORDER BY ts) AS until FROM p),
o AS (SELECT s.driver_id, s.ts, s.until, count(*) AS n FROM s JOIN t ON t.driver_id = s.driver_id AND t.a <= s.ts AND t.b > s.ts GROUP BY ALL),
d AS (SELECT driver_id, max(n) AS most_at_once, sum(until - ts) FILTER (WHERE n >= 2) / 1e6 AS double_booked_seconds,
             make_timestamptz(min(ts) FILTER (WHERE n >= 2)) AS first_at FROM o GROUP BY driver_id)
SELECT driver_id, (SELECT count(*) FROM t WHERE t.driver_id = d.driver_id) AS trips, most_at_once, double_booked_seconds, first_at
FROM d WHERE most_at_once >= 2
"""

ABANDONED_TRIPS_SQL = f"""
WITH ev AS (SELECT * FROM ({VALID_TRIP_EVENTS_SQL}) WHERE trip_id <> 'trip_0000000000'),
r AS (SELECT trip_id, arg_min({{'t': event_time, 'zone': zone}}, (event_time, partition, "offset")) AS r FROM ev
      WHERE event_type = 'trip_requested' GROUP BY trip_id),
t AS (SELECT r.trip_id, r.r, count(*) FILTER (WHERE event_type = 'driver_matched') > 0 AS matched,
             count(*) FILTER (WHERE event_type IN ('trip_started', 'trip_completed')) > 0 AS moved,
             (epoch_us(max(event_time)) - epoch_us(max(r.r.t))) / 1e6 AS secs
      FROM r JOIN ev USING (trip_id) GROUP BY ALL)
SELECT date_trunc('hour', r.t) AS request_hour, r.zone AS zone, count(*) AS requested, count(*) FILTER (WHERE NOT matched AND NOT moved) AS unmatched,
       count(*) FILTER (WHERE matched AND NOT moved) AS unstarted, count(*) FILTER (WHERE NOT moved) / count(*) AS abandoned_rate,
       avg(secs) FILTER (WHERE NOT matched AND NOT moved) AS unmatched_mean_seconds,
       avg(secs) FILTER (WHERE matched AND NOT moved) AS unstarted_mean_seconds
FROM t GROUP BY ALL
"""

ESTIMATE_ACCURACY_SQL = f"""
WITH t AS (SELECT trip_id, started_at, ride_seconds FROM ({TRIP_TIMELINE_SQL}) WHERE ride_seconds > 0),
e AS (SELECT t.trip_id, started_at, ride_seconds, model_version, max({{'at': calculated_at, 'v': estimated_duration_seconds}}) AS e
      FROM t JOIN ride_estimates r ON r.trip_id = t.trip_id AND r.calculated_at <= t.started_at
      WHERE isfinite(estimated_duration_seconds) AND estimated_duration_seconds >= 0 GROUP BY ALL),
d AS (SELECT model_version, CAST(started_at AS DATE) AS ride_date, e.v - ride_seconds AS error, ride_seconds FROM e)
SELECT model_version, ride_date, count(*) AS trips, avg(error) AS mean_error_seconds, avg(abs(error)) AS mean_abs_error_seconds,
       avg(abs(error) / ride_seconds * 100) AS mean_abs_error_pct
FROM d GROUP BY ALL
"""

TRIP_CHANGES_SQL = f"""
WITH ev AS ({VALID_TRIP_EVENTS_SQL}),
d AS (SELECT DISTINCT trip_id, CAST(record_timestamp AS DATE) AS arrival_date FROM ev),
s AS (SELECT d.trip_id, d.arrival_date,
             arg_max({{'stage': event_type, 'zone': zone, 'driver': driver_id, 'fare': fare}}, (event_time, partition, "offset")) AS s
      FROM d JOIN ev ON ev.trip_id = d.trip_id AND CAST(record_timestamp AS DATE) <= d.arrival_date GROUP BY ALL),
p AS (SELECT *, lag(s) OVER (PARTITION BY trip_id ORDER BY arrival_date) AS old FROM s)
SELECT arrival_date, trip_id, CASE WHEN old IS NULL THEN 'insert' ELSE 'update' END AS change, old.stage AS old_stage, s.stage AS stage,
       s.zone AS zone, s.driver AS driver_id, s.fare AS fare
FROM p WHERE old IS NULL OR old IS DISTINCT FROM s
"""

EXACT_RIDERS_SQL = f"""
WITH r AS (SELECT CAST(event_time AS DATE) AS d, zone, rider_id FROM ({VALID_TRIP_EVENTS_SQL}) WHERE event_type = 'trip_requested'),
z AS (SELECT * FROM r UNION ALL SELECT d, 'all', rider_id FROM r),
g AS (SELECT DISTINCT r.d, v.zone FROM r, (VALUES ('north'), ('south'), ('west'), ('all')) v(zone))
SELECT g.d AS activity_date, g.zone, count(DISTINCT rider_id) FILTER (WHERE z.d = g.d) AS riders_1d,
       count(DISTINCT rider_id) FILTER (WHERE z.d > g.d - 7) AS riders_7d, count(DISTINCT rider_id) AS riders_28d
FROM g LEFT JOIN z ON z.zone = g.zone AND z.d <= g.d AND z.d > g.d - 28 GROUP BY ALL
"""
