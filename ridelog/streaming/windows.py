"""Event-time windows over the validated trip-event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.operators.trip_contract import check_trip_payload
from ridelog.session import scratch_path, use_utc
from ridelog.sources.log import read_log_stream
from ridelog.streaming.runner import read_upserted, run_available, upsert_batches


def valid_event_stream(spark: SparkSession, log_path: str, topic: str = "trip-events",
                       copy_delay: str | None = None, lateness: str | None = None) -> DataFrame:
    """Valid trip events from a landed log read as a stream.

    Landed copies share coordinate, record timestamp and event time, so
    de-duplication keys on them. Every record counts, however late it lands,
    and the keys are kept in the state store. To bound that state, give
    ``copy_delay`` (a watermark on the record timestamp) or ``lateness`` (one on
    event time, which also bounds window state): rows later than that are dropped.
    """
    raw = read_log_stream(spark, log_path, topic).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "headers")
    text = F.col("value").cast("string")
    checked = check_trip_payload(raw, text, F.col("value").isNull(), F.is_valid_utf8(text)).drop("value")
    if lateness:
        deduped = (checked.where("valid").withWatermark("event_time", lateness)
                   .dropDuplicates(["topic", "partition", "offset", "timestamp", "event_time"]))
    else:
        seen = checked.withWatermark("timestamp", copy_delay) if copy_delay else checked
        deduped = seen.dropDuplicates(["topic", "partition", "offset", "timestamp"])
    return deduped.where("valid").withColumnRenamed("timestamp", "record_timestamp")


def requests_per_window(spark: SparkSession, log_path: str, size: str = "15 minutes",
                        out: str | None = None, lateness: str | None = None) -> DataFrame:
    """Trip requests and distinct riders per zone in tumbling windows.

    The stream keeps one count per (window, zone, rider) in update mode;
    distinct riders are counted when the upserted table is read. With
    ``lateness`` an event-time watermark bounds the window state of a
    long-running stream (rows later than that are dropped); without it every
    row counts and window state is kept.
    """
    use_utc(spark)
    ev = valid_event_stream(spark, log_path, lateness=lateness).where(
        F.col("event_type") == "trip_requested")
    agg = ev.groupBy(F.window("event_time", size).alias("w"), "zone", "rider_id").agg(
        F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), "zone", "rider_id", "n")
    out = out or scratch_path(spark, "tumbling")
    run_available(agg, f"{out}/_checkpoint", upsert_batches(f"{out}/table"), output_mode="update")
    table = read_upserted(spark, f"{out}/table", ["window_start", "zone", "rider_id"])
    return table.groupBy("window_start", "zone").agg(
        F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("riders"))


def completions_per_sliding_window(spark: SparkSession, log_path: str, size: str = "1 hour",
                                   step: str = "15 minutes", out: str | None = None,
                                   lateness: str | None = None) -> DataFrame:
    """Completed trips and fare totals per zone over sliding windows
    (``lateness`` as in :func:`requests_per_window`)."""
    use_utc(spark)
    ev = valid_event_stream(spark, log_path, lateness=lateness).where(
        F.col("event_type") == "trip_completed")
    agg = ev.groupBy(F.window("event_time", size, step).alias("w"), "zone").agg(
        F.count(F.lit(1)).alias("completions"), F.sum("fare").alias("fare_total")).select(
        F.col("w.start").alias("window_start"), "zone", "completions", "fare_total")
    out = out or scratch_path(spark, "sliding")
    run_available(agg, f"{out}/_checkpoint", upsert_batches(f"{out}/table"), output_mode="update")
    return read_upserted(spark, f"{out}/table", ["window_start", "zone"])
