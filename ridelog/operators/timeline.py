"""One row per trip with its stage times, and what drivers, riders and estimates make of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.functions.timefmt import seconds_between
from ridelog.operators.sequence import running_sum
from ridelog.session import scratch_path
from ridelog.sources.sinks import write_table


def trip_timeline(events: DataFrame) -> DataFrame:
    """The trip table: one row per trip of the valid trip events.

    Each stage counts at its first event by (event_time, partition, offset). Rider and zone come from the first
    request, the driver from the first match, the fare from the first completion. All stages are found in one
    aggregation, so a trip with very many events is reduced before the shuffle.
    """
    def first(stage: str, *values: str):
        return F.min(F.when(F.col("event_type") == stage, F.struct("event_time", "partition", "offset", *values)))

    stages = events.groupBy("trip_id").agg(
        first("trip_requested", "rider_id", "zone").alias("r"), first("driver_matched", "driver_id").alias("m"),
        first("trip_started").alias("s"), first("trip_completed", "fare").alias("c"))
    return stages.select(
        "trip_id", "r.rider_id", "m.driver_id", "r.zone", F.col("r.event_time").alias("requested_at"), F.col("m.event_time").alias("matched_at"),
        F.col("s.event_time").alias("started_at"), F.col("c.event_time").alias("completed_at"),
        seconds_between(F.col("s.event_time"), F.col("r.event_time")).alias("wait_seconds"),
        seconds_between(F.col("c.event_time"), F.col("s.event_time")).alias("ride_seconds"), "c.fare")


def double_bookings(timeline: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """Drivers who were on two or more trips at once: how many, how long in all, and since when.

    A trip holds its driver from its match up to, not including, its completion. Trips are not paired: the ends
    of all trips are swept in order of time with a running count of open trips, in blocks of
    ``block_seconds``, so a very busy driver is spread over tasks. The doubly booked time is the sum of the
    moments at which the count falls below two, less those at which it reaches two.
    """
    held = timeline.where("driver_id is not null and completed_at > matched_at")
    ends = held.select("driver_id", F.explode(F.array(
        F.struct(F.unix_micros("matched_at").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("trip")),
        F.struct(F.unix_micros("completed_at").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("trip")))).alias("e")).select("driver_id", "e.*")
    moments = (ends.groupBy("driver_id", "at").agg(F.sum("change").alias("change"), F.sum("trip").alias("begun"))
               .withColumn("_block", F.floor(F.col("at") / (block_seconds * 1_000_000))))
    # The running count reads the moments twice, so they are written first and the trips are found only once.
    moments = write_table(moments, scratch_path(timeline.sparkSession, "driver-moments"))
    swept = running_sum(moments, ["driver_id"], ["at"], ["_block"], "change", "open")
    before, now = F.col("open") - F.col("change") >= 2, F.col("open") >= 2
    # Decimal, as the sum of many times since 1970 outgrows a long.
    at = F.col("at").cast("decimal(20,0)")
    return (swept.groupBy("driver_id").agg(
        F.sum("begun").alias("trips"), F.max("open").alias("most_at_once"),
        (F.sum(F.when(before & ~now, at).when(now & ~before, -at).otherwise(0)).cast("double") / 1_000_000).alias("double_booked_seconds"),
        F.timestamp_micros(F.min(F.when(now, F.col("at")))).alias("first_at")).where("most_at_once >= 2"))


def abandoned_trips(events: DataFrame) -> DataFrame:
    """Requested trips per zone and request hour that never got a driver, or never started with one.

    A trip counts at its first request by (event_time, partition, offset); trips without a request are left out.
    """
    def has(stage: str):
        return F.max(F.col("event_type") == stage)

    trips = events.groupBy("trip_id").agg(
        F.min(F.when(F.col("event_type") == "trip_requested", F.struct("event_time", "partition", "offset", "zone"))).alias("r"),
        has("driver_matched").alias("matched"), (has("trip_started") | has("trip_completed")).alias("moved"), F.max("event_time").alias("last_at")
    ).where("r is not null").withColumn("open_seconds", seconds_between(F.col("last_at"), F.col("r.event_time")))
    unmatched, unstarted = ~F.col("matched") & ~F.col("moved"), F.col("matched") & ~F.col("moved")
    return (trips.groupBy(F.date_trunc("hour", "r.event_time").alias("request_hour"), F.col("r.zone").alias("zone"))
            .agg(F.count("*").alias("requested"), F.count_if(unmatched).alias("unmatched"), F.count_if(unstarted).alias("unstarted"),
                 (F.count_if(~F.col("moved")) / F.count("*")).alias("abandoned_rate"),
                 F.avg(F.when(unmatched, F.col("open_seconds"))).alias("unmatched_mean_seconds"),
                 F.avg(F.when(unstarted, F.col("open_seconds"))).alias("unstarted_mean_seconds")))


def estimate_errors(timeline: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimated against actual ride times per model version and UTC date of the ride.

    Of each model's estimates for a trip, the latest made by the start of the ride counts (ties: the larger).
    """
    rides = timeline.where("ride_seconds > 0").select("trip_id", "started_at", "ride_seconds")
    made = estimates.where("estimated_duration_seconds >= 0 and estimated_duration_seconds < double('infinity')")
    latest = (made.join(rides, "trip_id").where("calculated_at <= started_at")
              .groupBy("trip_id", "model_version", "started_at", "ride_seconds")
              .agg(F.max(F.struct("calculated_at", "estimated_duration_seconds")).alias("e")))
    error = F.col("e.estimated_duration_seconds") - F.col("ride_seconds")
    return latest.groupBy("model_version", F.to_date("started_at").alias("ride_date")).agg(
        F.count("*").alias("trips"), F.avg(error).alias("mean_error_seconds"), F.avg(F.abs(error)).alias("mean_abs_error_seconds"),
        F.avg(F.abs(error) / F.col("ride_seconds") * 100).alias("mean_abs_error_pct"))
