"""Jobs over the JSON trip-event log: ingest, dead letters, profiles, audits."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.functions.identifiers import safe_identifier
from ridelog.functions.strict_json import ZONED_TIME, one_json
from ridelog.functions.rules import full_match
from ridelog.functions.timefmt import seconds_between, utc_date, utc_iso, weekday_name
from ridelog.operators import logs, trips
from ridelog.operators.repairs import rejected_records, repair_records
from ridelog.operators.trip_contract import (STAGE_RANK, TRIP_FIELDS, dead_letters, valid_events,
                                             validate_trip_log, violation_rows as _violations)
from ridelog.session import path_exists, scratch_path, use_utc
from ridelog.sources.log import COORDINATE, distinct_records, read_log
from ridelog.sources.sinks import write_table
from ridelog.sources.tables import read_table

TRIP_TOPIC = "trip-events"
CANARY_TRIP = "trip_0000000000"


def _log(spark: SparkSession, tables: str, topic: str | None = None) -> DataFrame:
    use_utc(spark)
    return read_log(spark, f"{tables.rstrip('/')}/trip_log.parquet", topic)


def validated(spark: SparkSession, tables: str, topic: str = TRIP_TOPIC) -> DataFrame:
    return validate_trip_log(_log(spark, tables), topic)


def trip_event_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Typed table of valid trip events, one row per valid coordinate."""
    return valid_events(validated(spark, tables))


def dead_letter_split(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid records with coordinate, key, trace id, first error category and count."""
    return dead_letters(validated(spark, tables))


def dead_letter_redrive(spark: SparkSession, tables: str, topic: str = TRIP_TOPIC, out: str | None = None) -> DataFrame:
    """Repair rejected trip records where one fix is safe, and say what became of each.

    Repaired events are added to the event table ``events`` in the output folder, each coordinate once however
    often the job runs. The others are kept in ``dead``, one folder per run, with the errors that remain.
    """
    out = out or scratch_path(spark, "redriven-letters")
    rejected = write_table(rejected_records(_log(spark, tables), topic), scratch_path(spark, "rejected-records"))
    checked = write_table(repair_records(rejected), scratch_path(spark, "repaired-records"))
    recovered = checked.where("valid").select(*COORDINATE, *TRIP_FIELDS)
    if path_exists(spark, f"{out}/events"):
        known = spark.read.schema(recovered.schema).parquet(f"{out}/events").select(*COORDINATE)
        recovered = recovered.join(known, COORDINATE, "left_anti")
    recovered.write.mode("append").parquet(f"{out}/events")
    checked.where("not valid").select(*COORDINATE, "value", "errors").write.parquet(f"{out}/dead/run={uuid4().hex}")
    return checked.select(*COORDINATE, F.when(F.col("valid"), "recovered").otherwise("dead").alias("status"),
                          F.when(F.col("valid"), F.col("fixes")).alias("fixes"), *TRIP_FIELDS)


def violation_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every failed contract rule, one row per (coordinate, location, type)."""
    return _violations(validated(spark, tables))


def stream_fail_fast(spark: SparkSession, tables: str) -> DataFrame:
    """Where an offset-ordered, stop-at-first-error pass halts in each partition."""
    return trips.fail_fast_positions(validated(spark, tables))


def trip_state_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Current state per trip from the valid events."""
    return trips.trip_state(valid_events(validated(spark, tables)))


def log_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Latest record per (topic, key), tombstoned keys removed."""
    return logs.compact(_log(spark, tables))


def json_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Valid trip events as UTF-8 trip-id keys and compact JSON values."""
    return trips.to_json_records(valid_events(validated(spark, tables)))


def key_value_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose key is or is not the UTF-8 of the payload trip id."""
    return trips.key_agreement(distinct_records(_log(spark, tables, TRIP_TOPIC)))


def header_run_filter(spark: SparkSession, tables: str, run: str = "run-000-0") -> DataFrame:
    """Records per run-id header value, marking the kept run."""
    return logs.run_counts(_log(spark, tables), run)


def key_partition_route(spark: SparkSession, tables: str, n_old: int = 12,
                        n_new: int = 16) -> DataFrame:
    """Buckets of every distinct key under two bucket counts."""
    keys = _log(spark, tables, TRIP_TOPIC).where(F.col("key").isNotNull())
    return logs.bucket_moves(keys, n_old, n_new)


def key_affinity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Keys that sit on more than one partition of their topic."""
    return logs.key_affinity(_log(spark, tables))


def commit_positions(spark: SparkSession, tables: str, group_id: str = "trip-ingest") -> DataFrame:
    """Progress a group commits after ingesting every record (valid or not)."""
    return logs.commit_positions(validated(spark, tables), group_id)


def unexpected_topics(spark: SparkSession, tables: str, expected: str = TRIP_TOPIC) -> DataFrame:
    return logs.unexpected_topics(_log(spark, tables), expected)


def redelivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Equal key and value at several coordinates, and rows landed twice."""
    return logs.redeliveries(_log(spark, tables))


def arrival_lag_audit(spark: SparkSession, tables: str, late_seconds: float = 600.0) -> DataFrame:
    """Hourly lag between event time and record timestamp, with the late count."""
    ev = valid_events(validated(spark, tables))
    lag = seconds_between(F.col("record_timestamp"), F.col("event_time"))
    return (ev.withColumn("_lag", lag)
            .groupBy(F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.max("_lag").alias("max_lag_seconds"),
                 F.avg("_lag").alias("mean_lag_seconds"),
                 F.count_if(F.col("_lag") > late_seconds).alias("late")))


def partition_sequence(spark: SparkSession, tables: str) -> DataFrame:
    """Dense position of each distinct record inside its partition."""
    return logs.partition_sequence(_log(spark, tables))


def first_per_key(spark: SparkSession, tables: str) -> DataFrame:
    return logs.first_per_key(_log(spark, tables, TRIP_TOPIC))


def source_inspect(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """First n valid records by (partition, offset); fails when fewer exist."""
    return trips.inspect_first(validated(spark, tables), n)


def lifecycle_order_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Trips whose stages were stored out of lifecycle order."""
    return trips.out_of_order_trips(valid_events(validated(spark, tables)), STAGE_RANK, scratch_path(spark, "lifecycle-order"))


def input_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: valid events, first and last trip id, first event time."""
    ev = valid_events(validated(spark, tables))
    pos = F.struct("partition", "offset")
    return ev.groupBy("topic").agg(
        F.count(F.lit(1)).alias("events"),
        F.min_by("trip_id", pos).alias("first_trip_id"),
        F.max_by("trip_id", pos).alias("last_trip_id"),
        F.min("event_time").alias("first_event_time"))


def utc_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Zoned event-time text rendered as UTC ISO text ending in Z.

    Each value is parsed in the task that reads it, in steps that use what the one before found, and only
    the times are shuffled to collapse copies. The filter comes last: further down it would parse values again.
    """
    text = F.col("value").cast("string")
    steps = _log(spark, tables, TRIP_TOPIC).select(*COORDINATE, F.when(F.is_valid_utf8(text), text).alias("_text"))
    steps = steps.select(*COORDINATE, one_json(F.col("_text")).alias("_v"))
    steps = steps.select(*COORDINATE, F.try_variant_get("_v", "$.event_time", "variant").alias("_time"))
    steps = steps.select(*COORDINATE, F.when(F.schema_of_variant("_time") == "STRING", F.try_variant_get("_time", "$", "string"))
                         .alias("event_time_text"))
    zoned = F.when(full_match(F.col("event_time_text"), ZONED_TIME), F.try_to_timestamp("event_time_text"))
    return (distinct_records(steps.select(*COORDINATE, "event_time_text", zoned.alias("_ts"))).where(F.col("_ts").isNotNull())
            .select("partition", "offset", "event_time_text", utc_iso(F.col("_ts")).alias("utc_text")))


def calendar_fields(spark: SparkSession, tables: str) -> DataFrame:
    """UTC date text, hour and English weekday of each valid event."""
    ev = valid_events(validated(spark, tables))
    return ev.select("partition", "offset", utc_date(F.col("event_time")).alias("event_date"),
                     F.hour("event_time").alias("event_hour"),
                     weekday_name(F.col("event_time")).alias("weekday"))


def normalize_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Run-id header labels and their safe identifiers."""
    hdr = _log(spark, tables).select(F.explode("headers").alias("h"))
    labels = (hdr.where(F.col("h.key") == "run-id")
              .select(F.try_validate_utf8(F.col("h.value").cast("string")).alias("label"))
              .where(F.col("label").isNotNull()).distinct())
    return labels.withColumn("identifier", safe_identifier(F.col("label")))


def approx_distinct_riders(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct riders per UTC day and zone from valid requests."""
    ev = valid_events(validated(spark, tables)).where(F.col("event_type") == "trip_requested")
    return ev.groupBy(utc_date(F.col("event_time")).alias("event_date"), "zone").agg(
        F.approx_count_distinct("rider_id", rsd).alias("riders"))


def trip_funnel(spark: SparkSession, tables: str, exclude_trip: str = CANARY_TRIP) -> DataFrame:
    """Requested, matched, started and completed trips per zone and request day."""
    ev = valid_events(validated(spark, tables)).where(F.col("trip_id") != exclude_trip)
    return trips.funnel(ev)


def trip_funnel_hourly(spark: SparkSession, tables: str, exclude_trip: str = CANARY_TRIP) -> DataFrame:
    """Funnel per zone and UTC hour of the trip's request, with the share of
    requests reaching each stage, to see where trips drop off through the day."""
    ev = valid_events(validated(spark, tables)).where(F.col("trip_id") != exclude_trip)
    f = trips.funnel(ev, F.date_trunc("hour", "event_time"), "request_hour")
    return f.select("request_hour", "zone", "requested", "matched", "started", "completed",
                    (F.col("matched") / F.col("requested")).alias("match_rate"),
                    (F.col("started") / F.col("requested")).alias("start_rate"),
                    "completion_rate")


def driver_utilization(spark: SparkSession, tables: str) -> DataFrame:
    """How drivers are used: per driver and match hour, trips matched,
    started and completed, busy time from match to completion, and fares."""
    return trips.driver_utilization(valid_events(validated(spark, tables)))


def zone_supply_gap(spark: SparkSession, tables: str, window: str = "15 minutes") -> DataFrame:
    """Under-served zones: per zone and 15-minute window, trips requested
    against trips matched to a driver."""
    return trips.supply_gap(valid_events(validated(spark, tables)), window)


def driver_idle_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """How long supply waits: per driver, time from a completion to the next match."""
    return trips.driver_idle_gaps(valid_events(validated(spark, tables)))


def zone_fare_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Pricing drift by area: per zone and day, completed trips with mean,
    approximate median and 90th-percentile fare."""
    return trips.fare_trend(valid_events(validated(spark, tables)))


def rider_repeat_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Retention by area: per zone and week, the share of requesting riders
    who request again within seven days."""
    return trips.repeat_riders(valid_events(validated(spark, tables)))


def hourly_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Valid trip requests per UTC hour and zone (batch view of the window jobs)."""
    ev = valid_events(validated(spark, tables)).where(F.col("event_type") == "trip_requested")
    return ev.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "zone").agg(
        F.count(F.lit(1)).alias("requests"))


def expected_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Trip-id keys expected from the landed request bodies."""
    lines = read_table(spark, tables, "request_lines")
    return trips.expected_trip_keys(lines)


def expected_key_semi_join(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Trip-log records whose key was expected; how many others were skipped is written per partition."""
    log = distinct_records(_log(spark, tables, TRIP_TOPIC).select(*COORDINATE, "key"))
    kept, skipped = trips.split_by_expected_keys(log, expected_keys(spark, tables))
    write_table(skipped.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("skipped")),
                out or scratch_path(spark, "skipped-records"))
    return kept


def stream_fingerprint(spark: SparkSession, tables: str) -> DataFrame:
    """Order-sensitive digest per partition of the trip log."""
    return logs.stream_fingerprint(_log(spark, tables))


def write_trip_ingest(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Ingest job: one pass writes valid events and quarantined records
    (coordinate, errors, trace id and dead-letter category) as one dataset
    partitioned by outcome, then
    returns valid and invalid counts per partition read from it."""
    from ridelog.operators.trip_contract import error_category
    from ridelog.sources.log import last_header
    v = validated(spark, tables).select(
        "*", F.when(F.col("valid"), "valid").otherwise("quarantine").alias("outcome"),
        last_header("trace-id").alias("trace_id"),
        F.when(~F.col("valid"), error_category(F.col("errors"))).alias("category"))
    v.drop("headers").write.mode("overwrite").partitionBy("outcome").parquet(out)
    written = spark.read.parquet(out)
    return written.groupBy("topic", "partition").agg(
        F.count_if(F.col("outcome") == "valid").alias("valid"),
        F.count_if(F.col("outcome") == "quarantine").alias("invalid"))


# Reference SQL (DuckDB, tables registered as views) stating what the jobs above return.

DISTINCT_TRIP_RECORDS = """SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"
  FROM trip_log"""

LATEST_PER_KEY_SQL = f"""
WITH k AS (SELECT * FROM ({DISTINCT_TRIP_RECORDS}) WHERE key IS NOT NULL),
p AS (SELECT * FROM k QUALIFY row_number() OVER (
        PARTITION BY topic, key, "partition" ORDER BY "offset" DESC) = 1),
l AS (SELECT * FROM p QUALIFY row_number() OVER (
        PARTITION BY topic, key ORDER BY "timestamp" DESC, "partition" DESC) = 1)
SELECT topic, key, "partition", "offset", value, "timestamp" FROM l WHERE value IS NOT NULL
"""

FIRST_PER_KEY_SQL = f"""
WITH r AS (SELECT * FROM ({DISTINCT_TRIP_RECORDS}) WHERE topic = 'trip-events' AND key IS NOT NULL)
SELECT key, "partition", "offset", value, count(*) OVER (PARTITION BY key) - 1 AS skipped
FROM r QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition", "offset") = 1
"""

PARTITION_POSITION_SQL = """
WITH c AS (SELECT DISTINCT topic, "partition", "offset" FROM trip_log)
SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS position
FROM c
"""

UNEXPECTED_TOPICS_SQL = "SELECT DISTINCT topic FROM trip_log WHERE topic <> 'trip-events'"

KEY_AFFINITY_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM trip_log WHERE key IS NOT NULL)
SELECT topic, key, list_sort(list(DISTINCT "partition")) AS partitions, count(*) AS records
FROM r GROUP BY topic, key HAVING count(DISTINCT "partition") >= 2
"""

REDELIVERY_SQL = """
WITH r AS (SELECT topic, key, sha256(value) AS value_sha256, "partition", "offset"
           FROM trip_log WHERE value IS NOT NULL)
SELECT topic, key, value_sha256,
       count(DISTINCT ("partition", "offset")) AS copies,
       count(*) - count(DISTINCT ("partition", "offset")) AS landed_twice,
       arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset
FROM r GROUP BY topic, key, value_sha256 HAVING count(*) >= 2
"""

COMMIT_POSITIONS_SQL = """
SELECT 'trip-ingest' AS group_id, topic, "partition", max("offset") + 1 AS next_offset
FROM trip_log WHERE topic = 'trip-events' GROUP BY topic, "partition"
"""

# The strict trip contract, restated in DuckDB's JSON functions.
VALID_TRIP_EVENTS_SQL = f"""
WITH r AS (SELECT * FROM ({DISTINCT_TRIP_RECORDS}) WHERE topic = 'trip-events'),
t AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM r),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                     THEN txt END AS doc FROM t),
f AS (
  SELECT *, json_keys(doc) AS ks,
         json_type(doc, '$.trip_id') AS t_trip, json_extract_string(doc, '$.trip_id') AS trip_id,
         json_type(doc, '$.event_type') AS t_type, json_extract_string(doc, '$.event_type') AS event_type,
         json_type(doc, '$.rider_id') AS t_rider, json_extract_string(doc, '$.rider_id') AS rider_id,
         json_type(doc, '$.event_time') AS t_time, json_extract_string(doc, '$.event_time') AS time_text,
         json_type(doc, '$.zone') AS t_zone, json_extract_string(doc, '$.zone') AS zone,
         json_type(doc, '$.driver_id') AS t_driver, json_extract_string(doc, '$.driver_id') AS driver_id,
         json_type(doc, '$.fare') AS t_fare, TRY_CAST(json_extract(doc, '$.fare') AS DOUBLE) AS fare
  FROM j WHERE doc IS NOT NULL),
v AS (
  SELECT *, coalesce(t_driver, 'NULL') = 'NULL' AS no_driver, coalesce(t_fare, 'NULL') = 'NULL' AS no_fare
  FROM f
  WHERE len(ks) = len(list_distinct(ks))
    AND list_sort(list_distinct(ks)) = list_sort(list_intersect(ks, ['trip_id', 'event_type', 'rider_id',
        'event_time', 'zone', 'driver_id', 'fare']))
    AND t_trip = 'VARCHAR' AND regexp_full_match(trip_id, 'trip_[0-9]{{10}}')
    AND t_type = 'VARCHAR' AND event_type IN ('trip_requested', 'driver_matched', 'trip_started', 'trip_completed')
    AND t_rider = 'VARCHAR' AND regexp_full_match(rider_id, 'rider_[0-9]{{8}}')
    AND t_time = 'VARCHAR'
    AND regexp_full_match(time_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})')
    AND TRY_CAST(time_text AS TIMESTAMPTZ) IS NOT NULL
    AND t_zone = 'VARCHAR' AND zone IN ('north', 'south', 'west')
    AND (coalesce(t_driver, 'NULL') = 'NULL' OR (t_driver = 'VARCHAR' AND regexp_full_match(driver_id, 'driver_[0-9]{{7}}')))
    AND (coalesce(t_fare, 'NULL') = 'NULL' OR (t_fare IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND fare >= 0 AND NOT isnan(fare))))
SELECT topic, "partition", "offset", "timestamp" AS record_timestamp, trip_id, event_type, rider_id,
       CAST(time_text AS TIMESTAMPTZ) AS event_time, zone,
       CASE WHEN no_driver THEN NULL ELSE driver_id END AS driver_id,
       CASE WHEN no_fare THEN NULL ELSE fare END AS fare
FROM v
WHERE CASE WHEN event_type = 'trip_requested' THEN no_driver AND no_fare
           WHEN event_type = 'trip_completed' THEN NOT no_driver AND NOT no_fare
           ELSE NOT no_driver AND no_fare END
"""

FAIL_FAST_SQL = f"""
WITH a AS (SELECT DISTINCT "partition", "offset" FROM trip_log WHERE topic = 'trip-events'),
v AS ({VALID_TRIP_EVENTS_SQL}),
b AS (SELECT "partition", "offset" FROM a ANTI JOIN v USING ("partition", "offset"))
SELECT a."partition", min(b."offset") AS first_invalid_offset,
       coalesce(min(b."offset"), max(a."offset") + 1) AS committed_next_offset
FROM a LEFT JOIN b ON a."partition" = b."partition" AND a."offset" = b."offset"
GROUP BY a."partition"
"""

INPUT_PROFILE_SQL = f"""
WITH v AS ({VALID_TRIP_EVENTS_SQL})
SELECT topic, count(*) AS events, arg_min(trip_id, ("partition", "offset")) AS first_trip_id,
       arg_max(trip_id, ("partition", "offset")) AS last_trip_id, min(event_time) AS first_event_time
FROM v GROUP BY topic
"""

CALENDAR_SQL = f"""
WITH v AS ({VALID_TRIP_EVENTS_SQL})
SELECT "partition", "offset", strftime(event_time, '%Y-%m-%d') AS event_date,
       CAST(hour(event_time) AS INTEGER) AS event_hour, strftime(event_time, '%A') AS weekday
FROM v
"""

TRIP_FUNNEL_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_TRIP_EVENTS_SQL}) WHERE trip_id <> 'trip_0000000000'),
req AS (SELECT trip_id, arg_min((strftime(event_time, '%Y-%m-%d'), zone), (event_time, "partition", "offset")) AS o
        FROM v WHERE event_type = 'trip_requested' GROUP BY trip_id),
st AS (SELECT trip_id, bool_or(event_type = 'driver_matched') AS m, bool_or(event_type = 'trip_started') AS s,
              bool_or(event_type = 'trip_completed') AS c FROM v GROUP BY trip_id)
SELECT o[1] AS event_date, o[2] AS zone, count(*) AS requested, count(*) FILTER (WHERE m) AS matched,
       count(*) FILTER (WHERE s) AS started, count(*) FILTER (WHERE c) AS completed,
       count(*) FILTER (WHERE c) / count(*) AS completion_rate
FROM req JOIN st USING (trip_id) GROUP BY ALL
"""

HOURLY_FUNNEL_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_TRIP_EVENTS_SQL}) WHERE trip_id <> 'trip_0000000000'),
req AS (SELECT trip_id, arg_min((date_trunc('hour', event_time), zone), (event_time, "partition", "offset")) AS o
        FROM v WHERE event_type = 'trip_requested' GROUP BY trip_id),
st AS (SELECT trip_id, bool_or(event_type = 'driver_matched') AS m, bool_or(event_type = 'trip_started') AS s,
              bool_or(event_type = 'trip_completed') AS c FROM v GROUP BY trip_id),
f AS (SELECT o[1] AS request_hour, o[2] AS zone, count(*) AS requested, count(*) FILTER (WHERE m) AS matched,
             count(*) FILTER (WHERE s) AS started, count(*) FILTER (WHERE c) AS completed
      FROM req JOIN st USING (trip_id) GROUP BY ALL)
SELECT request_hour, zone, requested, matched, started, completed, matched / requested AS match_rate,
       started / requested AS start_rate, completed / requested AS completion_rate
FROM f
"""

DRIVER_UTILIZATION_SQL = f"""
WITH v AS ({VALID_TRIP_EVENTS_SQL}),
t AS (SELECT trip_id,
             arg_min({{'d': driver_id, 't': event_time}}, (event_time, "partition", "offset"))
               FILTER (WHERE event_type = 'driver_matched' AND driver_id IS NOT NULL) AS m,
             bool_or(event_type = 'trip_started') AS s,
             arg_min({{'t': event_time, 'f': fare}}, (event_time, "partition", "offset"))
               FILTER (WHERE event_type = 'trip_completed') AS c
      FROM v GROUP BY trip_id),
b AS (SELECT *, CASE WHEN epoch_us(c.t) >= epoch_us(m.t) THEN (epoch_us(c.t) - epoch_us(m.t)) / 1e6 END AS busy
      FROM t WHERE m IS NOT NULL)
SELECT m.d AS driver_id, date_trunc('hour', m.t) AS match_hour, count(*) AS matched,
       count(*) FILTER (WHERE s) AS started, count(c) AS completed, sum(busy) AS busy_seconds,
       avg(busy) AS avg_busy_seconds, sum(c.f) AS fare_total
FROM b GROUP BY ALL
"""

SUPPLY_GAP_SQL = f"""
WITH v AS ({VALID_TRIP_EVENTS_SQL}),
f AS (SELECT trip_id,
             arg_min({{'z': zone, 't': event_time}}, (event_time, "partition", "offset"))
               FILTER (WHERE event_type = 'trip_requested') AS f,
             bool_or(event_type = 'driver_matched' AND driver_id IS NOT NULL) AS m
      FROM v GROUP BY trip_id),
p AS (SELECT f.z AS zone, time_bucket(INTERVAL 15 MINUTES, f.t) AS window_start,
             count(*) AS requested, count(*) FILTER (WHERE m) AS matched
      FROM f WHERE f IS NOT NULL GROUP BY ALL)
SELECT zone, window_start, requested, matched, requested - matched AS unmatched,
       CASE WHEN requested > 0 THEN matched / requested END AS match_ratio
FROM p
"""

IDLE_GAPS_SQL = f"""
WITH v AS ({VALID_TRIP_EVENTS_SQL}),
t AS (SELECT trip_id,
             arg_min({{'d': driver_id, 't': event_time}}, (event_time, "partition", "offset"))
               FILTER (WHERE event_type = 'driver_matched' AND driver_id IS NOT NULL) AS m,
             arg_min(event_time, (event_time, "partition", "offset"))
               FILTER (WHERE event_type = 'trip_completed') AS c
      FROM v GROUP BY trip_id),
g AS (SELECT m.d AS driver_id, m.t AS matched_at,
             lag(c) OVER (PARTITION BY m.d ORDER BY m.t, trip_id) AS prev_done
      FROM t WHERE m IS NOT NULL),
i AS (SELECT driver_id, CASE WHEN prev_done <= matched_at
                             THEN (epoch_us(matched_at) - epoch_us(prev_done)) / 1e6 END AS idle FROM g)
SELECT driver_id, count(*) AS trips, count(idle) AS gaps, sum(idle) AS idle_seconds,
       avg(idle) AS avg_idle_seconds, max(idle) AS max_idle_seconds
FROM i GROUP BY driver_id
"""

REPEAT_RIDERS_SQL = f"""
WITH v AS ({VALID_TRIP_EVENTS_SQL}),
r AS (SELECT trip_id, arg_min({{'r': rider_id, 'z': zone, 't': event_time}}, (event_time, "partition", "offset")) AS x
      FROM v WHERE event_type = 'trip_requested' AND rider_id IS NOT NULL GROUP BY trip_id),
n AS (SELECT x.r AS rider_id, x.z AS zone, x.t AS t,
             lead(x.t) OVER (PARTITION BY x.r ORDER BY x.t, trip_id) AS nt FROM r),
p AS (SELECT zone, date_trunc('week', t) AS week_start, rider_id, count(*) AS n,
             bool_or(nt IS NOT NULL AND epoch_us(nt) - epoch_us(t) <= 604800000000) AS again
      FROM n GROUP BY ALL)
SELECT zone, week_start, sum(n) AS requests, count(*) AS riders,
       count(*) FILTER (WHERE again) AS repeat_riders, count(*) FILTER (WHERE again) / count(*) AS repeat_rate
FROM p GROUP BY ALL
"""

TRIP_STATE_SQL = f"""
WITH v AS ({VALID_TRIP_EVENTS_SQL})
SELECT trip_id, w.t AS last_event_type, w.z AS zone, w.d AS driver_id, w.f AS fare,
       last_event_time, first_event_time, events
FROM (SELECT trip_id, arg_max({{'t': event_type, 'z': zone, 'd': driver_id, 'f': fare}},
                              (event_time, "partition", "offset")) AS w,
             max(event_time) AS last_event_time, min(event_time) AS first_event_time, count(*) AS events
      FROM v GROUP BY trip_id)
"""

ARRIVAL_LAG_SQL = f"""
WITH v AS (SELECT *, (epoch_us(record_timestamp) - epoch_us(event_time)) / 1e6 AS lag
           FROM ({VALID_TRIP_EVENTS_SQL}))
SELECT date_trunc('hour', event_time) AS hour, count(*) AS events, max(lag) AS max_lag_seconds,
       avg(lag) AS mean_lag_seconds, count(*) FILTER (WHERE lag > 600) AS late
FROM v GROUP BY ALL
"""


def trip_ingest_counts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Run the ingest job into a fresh folder and return its per-partition counts."""
    from ridelog.session import scratch_path
    return write_trip_ingest(spark, tables, out or scratch_path(spark, "trip-ingest"))


def sha256_mod_sql(hex_digest: str, n: str) -> str:
    """DuckDB expression: a 64-hex-digit SHA-256 digest mod n, folded in eight
    32-bit pieces (r = (r * 2^32 + piece) mod n)."""
    r = "0"
    for i in range(8):
        piece = f"CAST(('0x' || substr({hex_digest}, {8 * i + 1}, 8)) AS UBIGINT)"
        r = f"(({r}) * 4294967296 + {piece}) % ({n})"
    return f"CAST({r} AS INTEGER)"


JSON_OBJECT_TEXT = """CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
  AND len(json_keys(txt)) = len(list_distinct(json_keys(txt))) THEN txt END"""

KEY_AGREEMENT_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM trip_log WHERE topic = 'trip-events'),
t AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM r),
j AS (SELECT *, {JSON_OBJECT_TEXT} AS doc FROM t)
SELECT topic, "partition", "offset", key, json_extract_string(doc, '$.trip_id') AS trip_id,
       coalesce(key = encode(json_extract_string(doc, '$.trip_id')), false) AS agrees
FROM j WHERE json_type(doc, '$.trip_id') = 'VARCHAR'
"""

UTC_TEXT_SQL = f"""
WITH r AS (SELECT DISTINCT "partition", "offset", value FROM trip_log WHERE topic = 'trip-events'),
t AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM r),
j AS (SELECT "partition", "offset", {JSON_OBJECT_TEXT} AS doc FROM t),
e AS (SELECT "partition", "offset", json_extract_string(doc, '$.event_time') AS event_time_text FROM j
      WHERE json_type(doc, '$.event_time') = 'VARCHAR'),
p AS (SELECT *, TRY_CAST(event_time_text AS TIMESTAMPTZ) AS ts FROM e
      WHERE regexp_full_match(event_time_text,
        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})'))
SELECT "partition", "offset", event_time_text,
       CASE WHEN epoch_ms(ts) % 1000 = 0 THEN strftime(ts, '%Y-%m-%dT%H:%M:%SZ')
            ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ') END AS utc_text
FROM p WHERE ts IS NOT NULL
"""

EXPECTED_KEY_RECORDS_SQL = """
WITH l AS (SELECT regexp_replace(body, '^[\\s\\x{FEFF}]+|\\s+$', '', 'g') AS b FROM request_lines),
k AS (SELECT DISTINCT encode('trip_' || substr(json_extract_string(b, '$.request_id'), 9)) AS key FROM l
      WHERE json_valid(b) AND json_type(b) = 'OBJECT' AND len(json_keys(b)) = len(list_distinct(json_keys(b)))
        AND json_type(b, '$.request_id') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(b, '$.request_id'), 'request_[0-9]{10}'))
SELECT DISTINCT t.topic, t."partition", t."offset", t.key
FROM trip_log t SEMI JOIN k ON t.key = k.key WHERE t.topic = 'trip-events'
"""

RUN_LABELS_SQL = """
WITH h AS (SELECT unnest(headers) AS h FROM trip_log),
l AS (SELECT DISTINCT try(decode(h.value)) AS label FROM h WHERE h.key = 'run-id')
SELECT label, coalesce(nullif(regexp_replace(regexp_replace(label, '[^A-Za-z0-9._-]+', '-', 'g'),
                                             '^-+|-+$', '', 'g'), ''), 'unnamed') AS identifier
FROM l WHERE label IS NOT NULL
"""

RUN_HEADER_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", headers FROM trip_log),
x AS (SELECT list_filter(headers, lambda h: h.key = 'run-id') AS hs FROM r),
y AS (SELECT CASE WHEN len(hs) > 0 AND hs[-1].value IS NOT NULL THEN try(decode(hs[-1].value)) END AS run
      FROM x)
SELECT run, count(*) AS records, coalesce(run = 'run-000-0', false) AS kept FROM y GROUP BY run
"""

KEY_BUCKETS_SQL = f"""
WITH k AS (SELECT DISTINCT key FROM trip_log WHERE topic = 'trip-events' AND key IS NOT NULL),
h AS (SELECT key, sha256(key) AS d FROM k)
SELECT key, {sha256_mod_sql('d', '12')} AS bucket_old, {sha256_mod_sql('d', '16')} AS bucket_new,
       {sha256_mod_sql('d', '12')} <> {sha256_mod_sql('d', '16')} AS moved
FROM h
"""

OUT_OF_ORDER_TRIPS_SQL = f"""
WITH v AS (SELECT trip_id, "partition", "offset",
                  CASE event_type WHEN 'trip_requested' THEN 1 WHEN 'driver_matched' THEN 2
                                  WHEN 'trip_started' THEN 3 WHEN 'trip_completed' THEN 4 END AS r
           FROM ({VALID_TRIP_EVENTS_SQL})),
m AS (SELECT *, max(r) OVER (PARTITION BY trip_id ORDER BY "partition", "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM v),
f AS (SELECT DISTINCT trip_id FROM m WHERE before > r)
SELECT trip_id, list(r ORDER BY "partition", "offset") AS stored_ranks FROM v SEMI JOIN f USING (trip_id)
GROUP BY trip_id
"""

FIRST_EVENTS_SQL = f"""
SELECT e.partition, e."offset", e.trip_id, e.event_type, l.key IS NOT NULL AS key_present, coalesce(octet_length(l.key), 0) AS key_bytes
FROM ({VALID_TRIP_EVENTS_SQL}) e
JOIN (SELECT DISTINCT ON (topic, partition, "offset") * FROM trip_log) l ON l.topic = e.topic AND l.partition = e.partition AND l."offset" = e."offset"
ORDER BY e.partition, e."offset" LIMIT 10
"""
