"""Jobs about consumer progress: resume, replay, publishing and fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.operators import framed as FR
from ridelog.operators import logs
from ridelog.operators.ranges import join_ranges, outside_ranges
from ridelog.operators.repartition import group_starts, repartition_log
from ridelog.operators.sequence import dense_positions
from ridelog.operators.trip_contract import validate_trip_log
from ridelog.operators.workload import member_workload as _member_workload
from ridelog.plans import framed as framed_plans
from ridelog.plans import trip_events
from ridelog.session import path_exists, scratch_path, use_utc
from ridelog.sources.log import COORDINATE, ENVELOPE, distinct_records, read_log
from ridelog.sources.publish import append_to_log
from ridelog.sources.sinks import write_table
from ridelog.sources.tables import read_table
from ridelog.streaming import processors, windows
from ridelog.streaming.state_store import TripStateTable


def _trip_log(spark: SparkSession, tables: str, topic: str | None = None) -> DataFrame:
    use_utc(spark)
    return read_log(spark, f"{tables.rstrip('/')}/trip_log.parquet", topic)


def log_resume_scan(spark: SparkSession, tables: str, group_id: str = "fare-service",
                    fallback: str = "earliest") -> DataFrame:
    """Records the group has not consumed yet, from its committed offsets."""
    progress = read_table(spark, tables, "group_progress")
    topics = [r["topic"] for r in progress.where(F.col("group_id") == group_id)
              .select("topic").distinct().collect()]
    topic = topics[0] if topics else "trip-events"
    return logs.resume_scan(_trip_log(spark, tables), progress, group_id, topic, fallback)


def processed_anti_join(spark: SparkSession, tables: str, group_id: str = "fare-service",
                        topic: str = "trip-events") -> DataFrame:
    """Distinct coordinates not yet covered by the group's committed offsets."""
    return logs.unprocessed(_trip_log(spark, tables), read_table(spark, tables, "group_progress"),
                            group_id, topic)


def log_publish(spark: SparkSession, tables: str, partitions: int = 12,
                topic: str = "trip-events", folder: str | None = None) -> DataFrame:
    """Append the JSON trip records to a log folder; return the appended rows."""
    records = trip_events.json_publish(spark, tables)
    folder = folder or scratch_path(spark, "published-log")
    return append_to_log(spark, records, folder, topic, partitions)


def topic_repartition(spark: SparkSession, tables: str, partitions: int = 24, topic: str = "trip-events",
                      out: str | None = None) -> DataFrame:
    """Move a topic to more partitions, and tell each consumer group where to start there.

    Writes the new log (``log``) to a new output folder, then, once it is complete, the groups' progress in it
    (``starts``). The old log and its commits stay as they are; a move that stopped is made again in another folder.
    """
    out = out or scratch_path(spark, "repartitioned-topic")
    moved = write_table(repartition_log(_trip_log(spark, tables, topic).select(*ENVELOPE.names), partitions), f"{out}/log")
    positions = logs.group_positions(read_table(spark, tables, "group_progress").where(F.col("topic") == topic))
    return write_table(group_starts(moved, positions, partitions), f"{out}/starts")


def member_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Records per group, day and member that arrived while the member held their partition, and those nobody held."""
    columns = [*COORDINATE, "timestamp", "value"]
    records = _trip_log(spark, tables).select(*columns).unionByName(
        read_log(spark, f"{tables.rstrip('/')}/framed_log.parquet").select(*columns))
    return _member_workload(records, read_table(spark, tables, "member_assignments"))


def _first_pass(spark: SparkSession, tables: str, topic: str | None = None,
                first_share: float = 2 / 3) -> DataFrame:
    """Coordinates of a group's first pass: the first two thirds of each
    partition's distinct offsets, with their position."""
    seq = logs.partition_sequence(_trip_log(spark, tables, topic))
    n = seq.groupBy("topic", "partition").agg(
        F.floor(F.count(F.lit(1)) * first_share).alias("_cut"))
    return seq.join(F.broadcast(n), ["topic", "partition"]).where(
        F.col("position") < F.col("_cut")).drop("_cut")


def resume_disjoint(spark: SparkSession, tables: str, fail: bool = True) -> DataFrame:
    """Coordinates read by both the first and the resumed pass; the job fails if there are any.

    The first pass commits its largest offset + 1 per partition; the resumed
    pass is a fresh read of the log from those committed offsets.
    """
    first = _first_pass(spark, tables).select(*COORDINATE)
    committed = first.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("position"))
    resumed = (_trip_log(spark, tables).select(*COORDINATE)
               .join(F.broadcast(committed), ["topic", "partition"], "left")
               .where(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
               .select(*COORDINATE))
    return logs.shared_coordinates(first, resumed, fail)


def replay_equality(spark: SparkSession, tables: str, topic: str = "trip-events") -> DataFrame:
    """Per partition: does a replay from the start, under another group, for
    as many records as the first pass, repeat the first pass in order?

    The replay is an independent read and numbering of the log; the two
    sequences are compared position by position.
    """
    first = _first_pass(spark, tables, topic).select(
        "partition", "position", F.col("offset").alias("_a"))
    counts = first.groupBy("partition").agg(F.count(F.lit(1)).alias("_n"))
    replay = (logs.partition_sequence(_trip_log(spark, tables, topic))
              .join(F.broadcast(counts), "partition")
              .where(F.col("position") < F.col("_n"))
              .select("partition", "position", F.col("offset").alias("_b")))
    cmp = first.join(replay, ["partition", "position"], "full")
    parts = _trip_log(spark, tables, topic).select("partition").distinct()
    per = cmp.groupBy("partition").agg(
        F.count("_a").alias("first_records"), F.count("_b").alias("replay_records"),
        F.count_if(F.col("_a").isNull() | F.col("_b").isNull() | (F.col("_a") != F.col("_b")))
        .alias("_diff"))
    return (parts.join(per, "partition", "left").fillna(0, ["first_records", "replay_records", "_diff"])
            .select("partition", "first_records", "replay_records",
                    (F.col("_diff") == 0).alias("equal")))


def order_metrics_resume(spark: SparkSession, tables: str, passes: int = 3,
                         group_id: str = "order-metrics-passes", out: str | None = None) -> DataFrame:
    """Order metrics written by bounded passes of one group, with the pass number."""
    use_utc(spark)
    log = read_log(spark, f"{tables.rstrip('/')}/framed_log.parquet", framed_plans.ORDERS_TOPIC)
    schemas = framed_plans._schemas(spark, tables, framed_plans.ORDERS_SUBJECT)
    out = out or scratch_path(spark, "order-passes")
    rows = processors.bounded_passes(spark, log, schemas, out, group_id, passes)
    return rows.select("source_record_id", "orderid", "itemid", "orderunits", "size_band", "pass")


def tumbling_window(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return windows.requests_per_window(spark, f"{tables.rstrip('/')}/trip_log.parquet")


def sliding_window(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return windows.completions_per_sliding_window(spark, f"{tables.rstrip('/')}/trip_log.parquet")


def trip_state_store(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Merge the valid trip events into a persistent trip-state table and read it."""
    table = TripStateTable(spark, path or scratch_path(spark, "trip-state"))
    table.merge(trip_events.trip_event_ingest(spark, tables))
    return table.read()


def stream_fan_out(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Three independent applications read the whole trip log, each with its
    own checkpoint and progress: an ingest job, a per-key compaction job and a
    partition-load audit. Returns each application's committed progress and
    the rows it published; of the compaction, one per key over all batches."""
    use_utc(spark)
    out = out or scratch_path(spark, "fan-out")
    log_path = f"{tables.rstrip('/')}/trip_log.parquet"
    from ridelog.sources.log import read_log_stream
    from ridelog.operators.trip_contract import validate_trip_log, valid_events
    from ridelog.streaming.runner import run_available

    apps = {
        "ingest": lambda df: valid_events(validate_trip_log(df, "trip-events")),
        "compaction": logs.latest_per_partition,
        "audit": lambda df: distinct_records(df.select(*COORDINATE)).groupBy(
            "topic", "partition").agg(F.count(F.lit(1)).alias("records")),
    }
    for name, job in apps.items():
        def batch(df, batch_id, name=name, job=job):
            job(df).write.mode("overwrite").parquet(f"{out}/{name}/output/batch_id={batch_id}")
            processors.append_progress(df, name, f"{out}/{name}/progress")
        run_available(read_log_stream(spark, log_path), f"{out}/{name}/_checkpoint", batch,
                      name=f"fan-out-{name}-{abs(hash(out)) % 10**8}")
    frames = []
    for name in apps:
        prog = logs.group_positions(processors.read_progress(spark, f"{out}/{name}/progress"))
        written = spark.read.parquet(f"{out}/{name}/output/batch_id=*")
        rows = logs.compact(written) if name == "compaction" else written
        frames.append(prog.withColumn("rows_written", F.lit(rows.count())))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result.withColumnRenamed("group_id", "application").withColumnRenamed(
        "position", "next_offset")


def assignment_overlap_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Partitions held by two members of one group at the same time."""
    from ridelog.operators.assignments import overlapping_assignments
    use_utc(spark)
    return overlapping_assignments(read_table(spark, tables, "member_assignments"))


def stream_order_processor(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Stream the order topic through decode, validation and derivation,
    writing framed metric records and then the group's progress; returns
    the published metrics (replayed batches collapsed by source_record_id)."""
    use_utc(spark)
    out = out or scratch_path(spark, "order-stream")
    reg = read_table(spark, tables, "schema_registry")
    schemas = FR.registry_schemas(reg, framed_plans.ORDERS_SUBJECT)
    metric_def = FR.registry_definition(FR.registry_schemas(reg, "order-metrics-value"),
                                        framed_plans.METRIC_SCHEMA_ID)
    processors.order_metrics_stream(spark, f"{tables.rstrip('/')}/framed_log.parquet", schemas,
                                    metric_def, out)
    return processors.read_metrics(spark, out)


def stream_upsert(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge each micro-batch of valid trip events into the trip-state table;
    a replayed batch changes nothing. Returns the current table."""
    use_utc(spark)
    out = out or scratch_path(spark, "trip-state-stream")
    table = TripStateTable(spark, f"{out}/state")
    events = windows.valid_event_stream(spark, f"{tables.rstrip('/')}/trip_log.parquet")
    from ridelog.streaming.runner import run_available
    run_available(events, f"{out}/_checkpoint", lambda df, _batch_id: table.merge(df))
    return table.read()


def processed_ranges(spark: SparkSession, tables: str, out: str | None = None, topic: str = "trip-events") -> DataFrame:
    """Finished records of the trip log as merged offset ranges, so that a later run skips them.

    A record is finished once ingest accepts it. Each call reads only records outside the ranges in the output
    folder, then writes the joined ranges and the records that are still open as its next version.
    """
    out = out or scratch_path(spark, "processed-ranges")
    log, version = _trip_log(spark, tables, topic), 0
    while path_exists(spark, f"{out}/ranges/v={version + 1}/_SUCCESS"):
        version += 1
    ranges, held = None, None
    if version:
        ranges, held = (spark.read.parquet(f"{out}/{name}/v={version}") for name in ("ranges", "open"))
        log = outside_ranges(log, ranges)
    checked = write_table(validate_trip_log(log, topic).select(*COORDINATE, "valid"), scratch_path(spark, "checked-records"))
    done = checked.where("valid")
    found = done.select("topic", "partition", F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"), F.lit(1).cast("long").alias("records"))
    still_open = checked.where("not valid").select(*COORDINATE)
    if version:
        found = found.unionByName(ranges)
        still_open = still_open.unionByName(held).distinct().join(done, COORDINATE, "left_anti")
    # The ranges are written last: their success file completes the version.
    still_open = write_table(still_open, f"{out}/open/v={version + 1}", mode="overwrite")
    return write_table(join_ranges(found, still_open), f"{out}/ranges/v={version + 1}", mode="overwrite")


# Reference SQL (DuckDB, tables registered as views) stating what the jobs above return.

COMMITTED = """
c AS (SELECT topic, partition, arg_max(next_offset, (committed_at, next_offset)) AS position FROM group_progress
      WHERE group_id = 'fare-service' GROUP BY ALL),
l AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM trip_log WHERE topic = 'trip-events')"""

RESUMED_RECORDS_SQL = f"""
WITH {COMMITTED}
SELECT l.topic, l.partition, l."offset", key, value, timestamp FROM l LEFT JOIN c ON c.topic = l.topic AND c.partition = l.partition
WHERE position IS NULL OR l."offset" >= position
"""

UNPROCESSED_SQL = f"SELECT topic, partition, \"offset\" FROM ({RESUMED_RECORDS_SQL})"

PROCESSED_RANGES_SQL = f"""
WITH ok AS (SELECT topic, partition, "offset" FROM ({trip_events.VALID_TRIP_EVENTS_SQL})),
r AS (SELECT DISTINCT l.topic, l.partition, l."offset", ok."offset" IS NOT NULL AS finished
      FROM trip_log l LEFT JOIN ok ON ok.topic = l.topic AND ok.partition = l.partition AND ok."offset" = l."offset" WHERE l.topic = 'trip-events'),
n AS (SELECT *, count(*) FILTER (WHERE NOT finished) OVER (PARTITION BY topic, partition ORDER BY "offset") AS gap FROM r)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records FROM n WHERE finished GROUP BY topic, partition, gap
"""

GROUP_STARTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", key FROM trip_log WHERE topic = 'trip-events'),
n AS (SELECT partition, "offset", CASE WHEN key IS NULL THEN partition % 24 ELSE {trip_events.sha256_mod_sql('sha256(key)', '24')} END AS np FROM r),
o AS (SELECT *, row_number() OVER (PARTITION BY np ORDER BY "offset", partition) - 1 AS no FROM n),
p AS (SELECT group_id, partition, max({{'at': committed_at, 'next': next_offset}}).next AS pos FROM group_progress WHERE topic = 'trip-events' GROUP BY ALL),
g AS (SELECT DISTINCT group_id, i AS np FROM p, range(24) t(i)),
c AS (SELECT g.group_id, g.np, no, coalesce("offset" < pos, false) AS done
      FROM g LEFT JOIN o ON o.np = g.np LEFT JOIN p ON p.group_id = g.group_id AND p.partition = o.partition),
s AS (SELECT group_id, np, count(no) AS records, coalesce(min(no) FILTER (WHERE NOT done), count(no)) AS start_offset FROM c GROUP BY ALL)
SELECT group_id, np AS new_partition, records, start_offset,
       (SELECT count(*) FROM c WHERE c.group_id = s.group_id AND c.np = s.np AND done AND no >= start_offset) AS reread
FROM s
"""

MEMBER_WORKLOAD_SQL = """
WITH l AS (SELECT topic, partition, "offset", "timestamp" AS ts, value FROM trip_log
           UNION ALL SELECT topic, partition, "offset", "timestamp", value FROM framed_log),
r AS (SELECT DISTINCT ON (topic, partition, "offset") *, coalesce(octet_length(value), 0) AS size FROM l),
g AS (SELECT group_id, r.* FROM (SELECT DISTINCT group_id, topic FROM member_assignments) JOIN r USING (topic)),
h AS (SELECT DISTINCT g.group_id, g.topic, g.partition, g."offset", ts, size, member_id
      FROM g LEFT JOIN member_assignments a ON a.group_id = g.group_id AND a.topic = g.topic AND a.partition = g.partition
                                            AND assigned_at <= ts AND (revoked_at IS NULL OR revoked_at > ts)),
c AS (SELECT *, count(*) OVER (PARTITION BY group_id, topic, partition, "offset") AS holders FROM h),
d AS (SELECT group_id, CAST(ts AS DATE) AS work_date, count(*) AS total FROM g GROUP BY ALL)
SELECT group_id, work_date, member_id, count(*) AS records, CAST(sum(size) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE holders > 1) AS shared, count(*) / any_value(total) AS share
FROM (SELECT *, CAST(ts AS DATE) AS work_date FROM c) JOIN d USING (group_id, work_date) GROUP BY ALL
"""
