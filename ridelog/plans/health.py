"""Hourly health of the whole pipeline in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.functions.timefmt import seconds_between
from ridelog.operators import estimates as E
from ridelog.operators import metrics as M
from ridelog.operators.trip_contract import error_category
from ridelog.plans import trip_events
from ridelog.session import use_utc
from ridelog.sources.tables import read_table


def pipeline_health(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour: trip-log records, invalid records by dead-letter category,
    delivery attempts, failures and p95 latency, partition rebalances
    (assignment starts) and estimate pairs that timed out.

    Each source is aggregated by hour on its own (partial aggregation before
    any shuffle) and the small hourly tables are joined.
    """
    use_utc(spark)
    v = trip_events.validated(spark, tables)
    ingest = v.groupBy(F.date_trunc("hour", "record_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("valid")).alias("invalid"))
    cats = (v.where(~F.col("valid"))
            .groupBy(F.date_trunc("hour", "record_timestamp").alias("hour"),
                     error_category(F.col("errors")).alias("c"))
            .count().groupBy("hour").agg(F.map_from_entries(F.collect_list(F.struct("c", "count")))
                                         .alias("invalid_by_category")))
    d = M.distinct_deliveries(read_table(spark, tables, "delivery_log"))
    deliveries = d.groupBy(F.date_trunc("hour", "sent_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("delivery_attempts"),
        F.count_if(F.col("status") == "failed").alias("delivery_failures"),
        F.percentile_approx(seconds_between(F.col("resolved_at"), F.col("sent_at")) * 1000.0, 0.95,
                            10000).alias("delivery_p95_ms"))
    rebalances = read_table(spark, tables, "member_assignments").groupBy(
        F.date_trunc("hour", "assigned_at").alias("hour")).agg(F.count(F.lit(1)).alias("rebalances"))
    timeouts = (E.timeout_pairs(read_table(spark, tables, "trip_estimates"))
                .where(~F.col("complete"))
                .groupBy(F.date_trunc("hour", F.coalesce("duration_at", "distance_at")).alias("hour"))
                .agg(F.count(F.lit(1)).alias("estimate_timeouts")))
    out = ingest
    for t in (cats, deliveries, rebalances, timeouts):
        out = out.join(t, "hour", "full")
    return out.fillna(0, ["records", "invalid", "delivery_attempts", "delivery_failures",
                          "rebalances", "estimate_timeouts"])
