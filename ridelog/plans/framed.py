"""Jobs over framed (schema-id + Avro) record logs: orders and trip events."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.functions.rules import full_match
from ridelog.operators import framed as FR
from ridelog.operators import logs
from ridelog.operators.orders import order_errors, order_metric, provenance_headers as _prov
from ridelog.operators.sequence import offset_gaps
from ridelog.operators.trip_contract import EVENT_TYPES, VEHICLE_TYPES, ZONES, lifecycle_error
from ridelog.session import scratch_path, use_utc
from ridelog.sources.log import COORDINATE, distinct_records, read_log
from ridelog.sources.sinks import write_table
from ridelog.sources.tables import read_table
from ridelog.streaming.processors import append_progress

ORDERS_TOPIC = "orders"
ORDERS_SUBJECT = "orders-value"
TRIPS_TOPIC = "trip-events-avro"
TRIPS_SUBJECT = "trip-events-avro-value"
TRIP_V2_SCHEMA_ID = 202
METRIC_SCHEMA_ID = 301
TRIP_FIELDS = ["trip_id", "event_type", "rider_id", "event_time", "zone", "driver_id", "fare",
               "vehicle_type"]


def _framed(spark: SparkSession, tables: str, topic: str | None = None) -> DataFrame:
    use_utc(spark)
    return read_log(spark, f"{tables.rstrip('/')}/framed_log.parquet", topic)


def _trip_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_log(spark, f"{tables.rstrip('/')}/trip_log.parquet")


def _schemas(spark: SparkSession, tables: str, subject: str) -> dict[int, str]:
    return FR.registry_schemas(read_table(spark, tables, "schema_registry"), subject)


def decoded_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct order records decoded with their writer schema, plus errors."""
    recs = distinct_records(_framed(spark, tables, ORDERS_TOPIC).select(*COORDINATE, "key", "value"))
    dec = FR.decode_bodies(recs, _schemas(spark, tables, ORDERS_SUBJECT), FR.ORDER_TARGET)
    return order_errors(dec)


def valid_orders(spark: SparkSession, tables: str) -> DataFrame:
    d = decoded_orders(spark, tables)
    return d.where(F.col("decode_error").isNull() & (F.size("errors") == 0))


def order_metrics_job(spark: SparkSession, tables: str) -> DataFrame:
    """One size-banded metric per valid order, keyed by source coordinate."""
    return order_metric(valid_orders(spark, tables))


def order_metrics_replay(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Backfill of every order metric from the earliest offset, in log order.

    Each replay runs as a group of its own: it reads no other group's progress, and writes its metrics
    and its own progress to the output folder.
    """
    out = out or scratch_path(spark, "order-replay")
    m = write_table(order_metrics_job(spark, tables), f"{out}/metrics")
    append_progress(_framed(spark, tables, ORDERS_TOPIC), f"order-metrics-replay-{uuid.uuid4().hex}", f"{out}/progress")
    return (m.select("source_record_id", "source_partition", "source_offset", "size_band")
            .orderBy("source_partition", "source_offset"))


def provenance_headers(spark: SparkSession, tables: str) -> DataFrame:
    return _prov(order_metrics_job(spark, tables))


def order_units_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of order units per state for valid orders."""
    o = valid_orders(spark, tables)
    q = F.percentile_approx("orderunits", [0.25, 0.5, 0.75], accuracy)
    return (o.groupBy(F.col("address.state").alias("state")).agg(q.alias("q"))
            .select("state", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def decoded_trips(spark: SparkSession, tables: str) -> DataFrame:
    recs = distinct_records(_framed(spark, tables, TRIPS_TOPIC).select(*COORDINATE, "key", "value"))
    return FR.decode_bodies(recs, _schemas(spark, tables, TRIPS_SUBJECT), FR.TRIP_V2_TARGET)


def trip_rules_ok(trip_digits: int = 10, rider_digits: int = 8, driver_digits: int = 7):
    """Trip field and lifecycle rules over typed columns, as one boolean."""
    def m(c, p):
        return F.coalesce(full_match(F.col(c), p), F.lit(False))
    fields = (m("trip_id", f"trip_[0-9]{{{trip_digits}}}")
              & F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))
              & m("rider_id", f"rider_[0-9]{{{rider_digits}}}")
              & F.col("event_time").isNotNull()
              & F.coalesce(F.col("zone").isin(*ZONES), F.lit(False))
              & (F.col("driver_id").isNull() | m("driver_id", f"driver_[0-9]{{{driver_digits}}}"))
              & (F.col("fare").isNull() | ((F.col("fare") >= 0) & ~F.isnan("fare")))
              & (F.col("vehicle_type").isNull() | F.col("vehicle_type").isin(*VEHICLE_TYPES)))
    life = lifecycle_error(F.col("event_type"), F.col("driver_id"), F.col("fare")).isNull()
    return fields & life


def framed_trip_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Framed v1/v2 trip events read as one v2 table, with a validity flag."""
    d = decoded_trips(spark, tables).where(F.col("decode_error").isNull())
    return d.select("topic", "partition", "offset", "schema_id", *TRIP_FIELDS,
                    trip_rules_ok().alias("valid"))


def framed_trip_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Undecodable framed trip records with coordinate and reason."""
    d = decoded_trips(spark, tables).where(F.col("decode_error").isNotNull())
    return d.select(*COORDINATE, "schema_id", F.col("decode_error").alias("reason"))


def framed_publish(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Valid framed trip events re-encoded as v2 framed records keyed by trip id.

    The records are appended to the output folder by topic and partition; returns what this call wrote.
    """
    schemas = _schemas(spark, tables, TRIPS_SUBJECT)
    definition = FR.registry_definition(schemas, TRIP_V2_SCHEMA_ID)
    valid = framed_trip_ingest(spark, tables).where("valid")
    body = FR.encode_bodies(valid, definition, TRIP_FIELDS)
    export = uuid.uuid4().hex
    records = valid.select("topic", "partition", F.lit(export).alias("export"),
                           F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                           F.encode("trip_id", "UTF-8").alias("key"),
                           FR.frame(TRIP_V2_SCHEMA_ID, body).alias("value"))
    written = write_table(records, out or scratch_path(spark, "framed-trips"), ("topic", "partition", "export"), "append")
    return written.where(F.col("export") == export).select("source_partition", "source_offset", "key", "value")


def roundtrip_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Field-by-field comparison of valid framed trips with their re-encoded,
    re-decoded copies; one row per coordinate with its side and mismatches."""
    schemas = _schemas(spark, tables, TRIPS_SUBJECT)
    left = framed_trip_ingest(spark, tables).where("valid").select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        *TRIP_FIELDS)
    published = framed_publish(spark, tables)
    right = FR.decode_bodies(published, schemas, FR.TRIP_V2_TARGET).select(
        "source_partition", "source_offset", *[F.col(c).alias(f"r_{c}") for c in TRIP_FIELDS])
    j = left.withColumn("_l", F.lit(True)).join(
        right.withColumn("_r", F.lit(True)), ["source_partition", "source_offset"], "full")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in sorted(TRIP_FIELDS)]))
    side = (F.when(F.col("_l") & F.col("_r"), "both").when(F.col("_l"), "left_only")
            .otherwise("right_only"))
    return j.select("source_partition", "source_offset", side.alias("side"),
                    F.when(F.col("_l") & F.col("_r"), diffs).otherwise(F.array().cast("array<string>"))
                    .alias("mismatched"))


def frame_audit(spark: SparkSession, tables: str) -> DataFrame:
    return FR.frame_audit(distinct_records(_framed(spark, tables).select(*COORDINATE, "value")))


def _both_logs(spark: SparkSession, tables: str, cols: list[str]) -> DataFrame:
    return _trip_log(spark, tables).select(*cols).unionByName(_framed(spark, tables).select(*cols))


def format_mismatch_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Values per topic that are JSON, framed binary, null or unreadable."""
    recs = distinct_records(_both_logs(spark, tables, [*COORDINATE, "value"]))
    return recs.groupBy("topic", FR.value_kind(F.col("value")).alias("kind")).agg(
        F.count(F.lit(1)).alias("records"))


def hot_partitions(spark: SparkSession, tables: str) -> DataFrame:
    coords = _both_logs(spark, tables, COORDINATE).dropDuplicates(COORDINATE)
    return logs.partition_load(coords)


def partition_skew_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic and hour, each partition's share of records and its hottest
    key, over distinct coordinates of both logs, to catch a hot key as it
    appears."""
    recs = _both_logs(spark, tables, [*COORDINATE, "key", "timestamp"]).dropDuplicates(COORDINATE)
    return logs.partition_skew_by_hour(recs)


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    log = _both_logs(spark, tables, COORDINATE)
    return logs.consumer_lag(log, read_table(spark, tables, "group_progress"))


def offset_gap_audit(spark: SparkSession, tables: str) -> DataFrame:
    coords = _both_logs(spark, tables, COORDINATE).dropDuplicates(COORDINATE)
    return offset_gaps(coords)


def union_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Both record logs as one envelope table, tagged by source."""
    cols = ["topic", "partition", "offset", "key", "value"]
    return (_trip_log(spark, tables).select(F.lit("trip_log").alias("source"), *cols)
            .unionByName(_framed(spark, tables).select(F.lit("framed_log").alias("source"), *cols)))


# Reference SQL (DuckDB, tables registered as views) stating what the jobs above return.

BOTH_LOG_COORDINATES = """SELECT DISTINCT topic, "partition", "offset" FROM (
  SELECT topic, "partition", "offset" FROM trip_log
  UNION ALL SELECT topic, "partition", "offset" FROM framed_log)"""

FRAME_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM framed_log WHERE value IS NOT NULL),
h AS (SELECT topic, octet_length(value) < 5 AS short, octet_length(value) AS n,
             CAST(('0x' || substring(hex(value), 1, 2)) AS INTEGER) AS b0,
             CAST(('0x' || substring(hex(value), 3, 8)) AS BIGINT) AS sid FROM r)
SELECT topic, short, CASE WHEN short THEN NULL WHEN b0 > 127 THEN b0 - 256 ELSE b0 END AS magic_byte,
       CASE WHEN short THEN NULL ELSE sid END AS schema_id, count(*) AS records,
       sum(CASE WHEN short THEN 0 ELSE n - 5 END) AS body_bytes
FROM h GROUP BY ALL
"""

PARTITION_LOAD_SQL = f"""
WITH p AS (SELECT topic, "partition", count(*) AS records FROM ({BOTH_LOG_COORDINATES}) GROUP BY ALL)
SELECT topic, "partition", records, records / avg(records) OVER (PARTITION BY topic) AS load_ratio FROM p
"""

PARTITION_SKEW_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" FROM (
             SELECT topic, "partition", "offset", key, "timestamp" FROM trip_log
             UNION ALL SELECT topic, "partition", "offset", key, "timestamp" FROM framed_log)),
k AS (SELECT topic, date_trunc('hour', "timestamp") AS hour, "partition", key, count(*) AS n FROM r GROUP BY ALL),
p AS (SELECT topic, hour, "partition", sum(n) AS records, count(*) AS keys,
             arg_min({'key': key, 'n': n}, (-n, key IS NOT NULL, key)) AS top
      FROM k GROUP BY ALL)
SELECT topic, hour, "partition", records, records / sum(records) OVER (PARTITION BY topic, hour) AS share,
       records / avg(records) OVER (PARTITION BY topic, hour) AS load_ratio, keys,
       top.key AS top_key, top.n AS top_key_records, top.n / records AS top_key_share
FROM p
"""

CONSUMER_LAG_SQL = """
WITH ends AS (
  SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM (
    SELECT topic, "partition", "offset" FROM trip_log
    UNION ALL SELECT topic, "partition", "offset" FROM framed_log) GROUP BY ALL),
pos AS (
  SELECT group_id, topic, "partition", next_offset AS position FROM group_progress
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY committed_at DESC, next_offset DESC) = 1),
gt AS (SELECT DISTINCT group_id, topic FROM group_progress)
SELECT gt.group_id, gt.topic, ends."partition", ends.log_end_offset, pos.position AS committed_offset,
       ends.log_end_offset - coalesce(pos.position, 0) AS lag
FROM gt JOIN ends USING (topic)
LEFT JOIN pos ON pos.group_id = gt.group_id AND pos.topic = gt.topic AND pos."partition" = ends."partition"
"""

OFFSET_GAPS_SQL = f"""
WITH c AS ({BOTH_LOG_COORDINATES}),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM c)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

UNION_RUNS_SQL = """
SELECT 'trip_log' AS source, topic, "partition", "offset", key, value FROM trip_log
UNION ALL SELECT 'framed_log', topic, "partition", "offset", key, value FROM framed_log
"""


def order_metric_records(spark: SparkSession, tables: str) -> DataFrame:
    """Order metrics as keyed records framed with the registered metric schema."""
    from ridelog.streaming.processors import publish_metrics
    metric_def = FR.registry_definition(
        _schemas(spark, tables, "order-metrics-value"), METRIC_SCHEMA_ID)
    return publish_metrics(order_metrics_job(spark, tables), metric_def, METRIC_SCHEMA_ID)

VALUE_KINDS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM (
  SELECT topic, "partition", "offset", value FROM trip_log
  UNION ALL SELECT topic, "partition", "offset", value FROM framed_log)),
t AS (SELECT topic, value, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM r),
k AS (SELECT topic, CASE WHEN value IS NULL THEN 'null'
                         WHEN txt IS NOT NULL AND json_valid(txt) THEN 'json'
                         WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00' THEN 'framed'
                         ELSE 'unreadable' END AS kind FROM t)
SELECT topic, kind, count(*) AS records FROM k GROUP BY ALL
"""
