"""Consume-validate-derive-publish processors with explicit group progress.

Progress rows ``(group_id, topic, partition, next_offset, committed_at,
member_id)`` are appended only after a batch's output is written, so a crash
between the two replays the batch (at-least-once); outputs are keyed by
source coordinate, so readers de-duplicate replays by that key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ridelog.operators import framed as FR
from ridelog.operators.logs import commit_positions, group_positions
from ridelog.operators.orders import order_errors, order_metric
from ridelog.operators.sequence import dense_positions
from ridelog.operators.trip_contract import validate_trip_log
from ridelog.sources.log import COORDINATE, distinct_records, read_log_stream
from ridelog.session import path_exists
from ridelog.streaming.runner import run_available

PROGRESS_SCHEMA = StructType([
    StructField("group_id", StringType()), StructField("topic", StringType()),
    StructField("partition", IntegerType()), StructField("next_offset", LongType()),
    StructField("committed_at", TimestampType()), StructField("member_id", StringType()),
])
METRIC_FIELDS = ["source_topic", "source_partition", "source_offset", "source_record_id",
                 "orderid", "itemid", "orderunits", "size_band"]


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """Committed progress rows; empty before the first commit."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path)


def append_progress(processed: DataFrame, group_id: str, path: str, member: str = "ridelog") -> None:
    """Commit: next offset = largest processed offset + 1 per partition."""
    now = dt.datetime.now(dt.timezone.utc)
    commit_positions(processed, group_id).select(
        "group_id", "topic", "partition", "next_offset",
        F.lit(now).cast("timestamp").alias("committed_at"), F.lit(member).alias("member_id")
    ).write.mode("append").parquet(path)


def checked_orders(records: DataFrame, schemas: dict[int, str]) -> DataFrame:
    """Framed order records, decoded and checked against the order contract."""
    return order_errors(FR.decode_bodies(records, schemas, FR.ORDER_TARGET))


def derive_order_metrics(records: DataFrame, schemas: dict[int, str]) -> tuple[DataFrame, DataFrame]:
    """(metrics, quarantine) for a batch of framed order records."""
    return split_orders(checked_orders(records, schemas))


def split_orders(dec: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(metrics, quarantine) of checked orders."""
    ok = F.col("decode_error").isNull() & (F.size("errors") == 0)
    metrics = order_metric(dec.where(ok))
    quarantine = dec.where(~ok).select(
        *COORDINATE, "schema_id",
        F.coalesce(F.col("decode_error"), F.lit("invalid")).alias("reason"),
        F.transform("errors", lambda e: e["location"]).alias("failed_fields"))
    return metrics, quarantine


def publish_metrics(metrics: DataFrame, metric_definition: str, schema_id: int = 301) -> DataFrame:
    """Metric records keyed by source_record_id, framed with the metric schema."""
    body = FR.encode_bodies(metrics, metric_definition, METRIC_FIELDS)
    return metrics.select(F.encode("source_record_id", "UTF-8").alias("key"),
                          FR.frame(schema_id, body).alias("value"), *METRIC_FIELDS)


def order_metrics_stream(spark: SparkSession, log_path: str, schemas: dict[int, str],
                         metric_definition: str, out: str, group_id: str = "order-metrics",
                         topic: str = "orders") -> None:
    """Stream the order topic through decode, validation and derivation.

    Each micro-batch is decoded once, writes its metric records and quarantine
    (overwriting only its own batch folder), then appends the group's progress.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        recs = checked_orders(distinct_records(df), schemas).persist()
        metrics, quarantine = split_orders(recs)
        publish_metrics(metrics, metric_definition).write.mode("overwrite").parquet(
            f"{out}/metrics/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        append_progress(recs, group_id, f"{out}/progress")
        recs.unpersist()

    stream = read_log_stream(spark, log_path, topic).select(*COORDINATE, "key", "value")
    run_available(stream, f"{out}/_checkpoint", batch)


def read_metrics(spark: SparkSession, out: str) -> DataFrame:
    """Published metrics with replayed batches collapsed by source_record_id."""
    df = spark.read.option("basePath", f"{out}/metrics").parquet(f"{out}/metrics/batch_id=*")
    return df.dropDuplicates(["source_record_id"]).drop("batch_id")


def bounded_passes(spark: SparkSession, log: DataFrame, schemas: dict[int, str], out: str,
                   group_id: str, passes: int = 3) -> DataFrame:
    """Run the order metric job as bounded passes of one group.

    Each pass resumes at the group's committed offsets (earliest where none),
    takes at most ceil(partition records / passes) records per partition in
    offset order, writes its output to the pass's own folder, then commits
    the offsets under the pass's number. A run that stopped between the two
    leaves a folder that the next run overwrites, so each record appears once.
    Passes go on until nothing is left. Returns every pass's output.
    """
    recs = distinct_records(log.select(*COORDINATE, "key", "value"))
    per_part = recs.groupBy("topic", "partition").agg(
        F.ceil(F.count(F.lit(1)) / passes).alias("_cap"))
    progress_path = f"{out}/progress"
    while True:
        progress = read_progress(spark, progress_path).where(F.col("group_id") == group_id)
        done = progress.agg(F.max(F.regexp_extract("member_id", r"^pass-(\d+)$", 1).try_cast("int"))).first()[0]
        n = (done or 0) + 1
        pos = group_positions(progress, group_id).drop("group_id")
        todo = (recs.join(pos, ["topic", "partition"], "left")
                .where(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
                .drop("position"))
        todo = todo.withColumn("_blk", F.floor(F.col("offset") / (1 << 20)))
        numbered = dense_positions(todo, ["topic", "partition"], ["offset"], ["_blk"], "_pos")
        chunk = (numbered.join(per_part, ["topic", "partition"])
                 .where(F.col("_pos") < F.col("_cap")).drop("_pos", "_cap")).cache()
        if chunk.isEmpty():
            chunk.unpersist()
            break
        metrics, _ = derive_order_metrics(chunk, schemas)
        metrics.write.mode("overwrite").parquet(f"{out}/passes/pass={n}")
        append_progress(chunk, group_id, progress_path, member=f"pass-{n}")
        chunk.unpersist()
    return spark.read.parquet(f"{out}/passes")


class InvalidRecordError(RuntimeError):
    """Raised by the fail-fast processor at the first invalid record."""


def fail_fast_trip_stream(spark: SparkSession, log_path: str, out: str,
                          group_id: str = "trip-fail-fast", topic: str = "trip-events") -> None:
    """Process the trip log in offset order; stop at the first invalid record.

    Valid records before the first invalid offset of each partition are
    written, progress is committed up to (not including) that offset, and the
    job fails naming the record's coordinate.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        v = validate_trip_log(df, topic).cache()
        stops = v.groupBy("topic", "partition").agg(
            F.min(F.when(~F.col("valid"), F.col("offset"))).alias("_stop"))
        before = v.join(stops, ["topic", "partition"]).where(
            F.col("_stop").isNull() | (F.col("offset") < F.col("_stop")))
        before.where("valid").drop("_stop", "errors", "headers").write.mode("overwrite").parquet(
            f"{out}/events/batch_id={batch_id}")
        if before.take(1):
            append_progress(before, group_id, f"{out}/progress")
        bad = stops.where(F.col("_stop").isNotNull()).orderBy("topic", "partition").take(1)
        if bad:
            b = bad[0]
            # Partitions that never reached a bad record commit to their end too.
            raise InvalidRecordError(
                f"invalid record at {b['topic']}[{b['partition']}]@{b['_stop']}")
        v.unpersist()

    stream = read_log_stream(spark, log_path)
    run_available(stream, f"{out}/_checkpoint", batch)
