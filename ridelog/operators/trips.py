"""Operators over validated trip events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.strict_json import one_json
from ridelog.functions.timefmt import seconds_between, utc_date, utc_iso
from ridelog.sources.sinks import write_table

JSON_FIELD_ORDER = ["trip_id", "event_type", "rider_id", "event_time", "zone", "driver_id", "fare"]


def fail_fast_positions(validated: DataFrame) -> DataFrame:
    """Per partition: the first invalid offset, and the next offset a
    stop-at-first-error consumer commits (that offset, or the log end)."""
    return validated.groupBy("partition").agg(
        F.min(F.when(~F.col("valid"), F.col("offset"))).alias("first_invalid_offset"),
        (F.max("offset") + 1).alias("_end"),
    ).select("partition", "first_invalid_offset",
             F.coalesce("first_invalid_offset", "_end").alias("committed_next_offset"))


def trip_state(events: DataFrame) -> DataFrame:
    """One current row per trip: the event with the highest
    (event_time, partition, offset) wins; first time and event count kept."""
    latest = F.max_by(F.struct("event_type", "zone", "driver_id", "fare", "event_time"),
                      F.struct("event_time", "partition", "offset"))
    return events.groupBy("trip_id").agg(
        latest.alias("s"), F.min("event_time").alias("first_event_time"),
        F.count(F.lit(1)).alias("events"),
    ).select("trip_id", F.col("s.event_type").alias("last_event_type"), "s.zone", "s.driver_id",
             "s.fare", F.col("s.event_time").alias("last_event_time"), "first_event_time", "events")


def event_json(events: DataFrame) -> Column:
    """Compact JSON of a trip event in field order, nulls left out, time as UTC text."""
    fields = []
    for name in JSON_FIELD_ORDER:
        c = F.col(name)
        if name == "event_time":
            c = utc_iso(c)
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def to_json_records(events: DataFrame) -> DataFrame:
    """Key/value records: key = trip id as UTF-8, value = compact JSON."""
    return events.select(F.col("partition").alias("source_partition"),
                         F.col("offset").alias("source_offset"),
                         F.encode("trip_id", "UTF-8").alias("key"),
                         F.encode(event_json(events), "UTF-8").alias("value"))


def key_agreement(records: DataFrame) -> DataFrame:
    """Records whose value is a JSON object with a string trip_id, and whether
    the key bytes equal that trip id's UTF-8 (a null key disagrees)."""
    text = F.col("value").cast("string")
    v = one_json(F.when(F.is_valid_utf8(text), text))
    tid_type = F.schema_of_variant(F.try_variant_get(v, "$.trip_id", "variant"))
    tid = F.try_variant_get(v, "$.trip_id", "string")
    return (records.select("topic", "partition", "offset", "key",
                           F.when(F.schema_of_variant(v).startswith("OBJECT") & (tid_type == "STRING"),
                                  tid).alias("trip_id"))
            .where(F.col("trip_id").isNotNull())
            .withColumn("agrees", F.coalesce(F.col("key") == F.encode("trip_id", "UTF-8"),
                                             F.lit(False))))


def inspect_first(validated: DataFrame, n: int) -> DataFrame:
    """First n valid records by (partition, offset) with key presence and size.

    Reads only; commits nothing. Raises when fewer than n valid records exist.
    """
    first = (validated.where("valid").orderBy("partition", "offset").limit(n)
             .select("partition", "offset", "trip_id", "event_type",
                     F.col("key").isNotNull().alias("key_present"),
                     F.coalesce(F.length("key"), F.lit(0)).alias("key_bytes")))
    got = first.count()
    if got < n:
        raise RuntimeError(f"only {got} valid records, {n} requested")
    return first


def out_of_order_trips(events: DataFrame, stage_rank: dict[str, int], path: str) -> DataFrame:
    """Trips where, in (partition, offset) order, a stage follows a later one.

    Detection is an aggregation (skew-safe): for ranks a > b, the trip is out
    of order when the first a-event is stored before the last b-event. Only
    flagged trips are then gathered to list their ranks in stored order.

    Ranked events and flagged trips are written under ``path``: the events are
    made once for both steps, and Spark knows the size of the flagged trips
    before it joins them, so all events are shuffled again only if those are many.
    """
    rank = F.create_map(*[x for k, v in stage_rank.items() for x in (F.lit(k), F.lit(v))])
    ranked = write_table(events.select("trip_id", "partition", "offset", rank[F.col("event_type")].alias("rank")), f"{path}/ranked")
    pos = F.struct("partition", "offset")
    ranks = sorted(stage_rank.values())
    aggs = []
    for r in ranks:
        aggs.append(F.min(F.when(F.col("rank") == r, pos)).alias(f"first_{r}"))
        aggs.append(F.max(F.when(F.col("rank") == r, pos)).alias(f"last_{r}"))
    spans = ranked.groupBy("trip_id").agg(*aggs)
    cond = F.lit(False)
    for a in ranks:
        for b in ranks:
            if a > b:
                cond = cond | F.coalesce(F.col(f"first_{a}") < F.col(f"last_{b}"), F.lit(False))
    flagged = write_table(spans.where(cond).select("trip_id"), f"{path}/flagged")
    return (ranked.join(flagged, "trip_id", "left_semi")
            .groupBy("trip_id")
            .agg(F.sort_array(F.collect_list(F.struct("partition", "offset", "rank"))).alias("_r"))
            .select("trip_id", F.transform("_r", lambda x: x["rank"]).alias("stored_ranks")))


def funnel(events: DataFrame, bucket: Column | None = None, bucket_name: str = "event_date") -> DataFrame:
    """Lifecycle funnel per request bucket and zone; trips without a request drop out.

    ``bucket`` is computed from ``event_time`` of the trip's first request
    (default: its UTC date); a trip counts once per stage it reached. One
    aggregate per trip (partially combined before the shuffle, so a hot trip
    is pre-reduced on every executor), then one small aggregate per bucket.
    """
    bucket = utc_date(F.col("event_time")) if bucket is None else bucket
    is_req = F.col("event_type") == "trip_requested"
    first_req = F.min_by(F.struct(bucket.alias("d"), F.col("zone").alias("z")),
                         F.when(is_req, F.struct("event_time", "partition", "offset")))
    per_trip = events.groupBy("trip_id").agg(
        F.max(is_req.cast("int")).alias("req"),
        first_req.alias("origin"),
        F.max((F.col("event_type") == "driver_matched").cast("int")).alias("mat"),
        F.max((F.col("event_type") == "trip_started").cast("int")).alias("sta"),
        F.max((F.col("event_type") == "trip_completed").cast("int")).alias("com"),
    ).where(F.col("req") == 1)
    return (per_trip.groupBy(F.col("origin.d").alias(bucket_name), F.col("origin.z").alias("zone"))
            .agg(F.count(F.lit(1)).alias("requested"), F.sum("mat").cast("bigint").alias("matched"),
                 F.sum("sta").cast("bigint").alias("started"),
                 F.sum("com").cast("bigint").alias("completed"))
            .withColumn("completion_rate", F.col("completed") / F.col("requested")))


def driver_trips(events: DataFrame) -> DataFrame:
    """One row per matched trip: ``m`` (driver_id, event_time) of its earliest
    driver_matched event with a driver, ``started`` (0/1) and ``c``
    (event_time, fare) of its earliest completion, ties by partition and offset."""
    pos = F.struct("event_time", "partition", "offset")
    is_match = (F.col("event_type") == "driver_matched") & F.col("driver_id").isNotNull()
    is_done = F.col("event_type") == "trip_completed"
    return events.groupBy("trip_id").agg(
        F.min_by(F.struct("driver_id", "event_time"), F.when(is_match, pos)).alias("m"),
        F.max((F.col("event_type") == "trip_started").cast("int")).alias("started"),
        F.min_by(F.struct("event_time", "fare"), F.when(is_done, pos)).alias("c"),
    ).where(F.col("m").isNotNull())


def driver_utilization(events: DataFrame) -> DataFrame:
    """Per driver and UTC hour of the match: trips matched, started and
    completed, busy seconds from match to completion, and completed fares.

    A trip's match is its earliest driver_matched event with a driver (ties
    by partition and offset), its start and completion the earliest such
    events; busy time counts only completions stored at or after the match.
    One aggregate per trip, then one per (driver, hour): both combine
    map-side, so a busy driver or trip is pre-reduced before any shuffle.
    """
    per_trip = driver_trips(events)
    busy = seconds_between(F.col("c.event_time"), F.col("m.event_time"))
    busy = F.when(busy >= 0, busy)
    return (per_trip.groupBy(F.col("m.driver_id").alias("driver_id"),
                             F.date_trunc("hour", F.col("m.event_time")).alias("match_hour"))
            .agg(F.count(F.lit(1)).alias("matched"), F.sum("started").cast("bigint").alias("started"),
                 F.count("c").alias("completed"), F.sum(busy).alias("busy_seconds"),
                 F.avg(busy).alias("avg_busy_seconds"), F.sum("c.fare").alias("fare_total")))


def driver_idle_gaps(events: DataFrame, block_seconds: int = 86400) -> DataFrame:
    """Per driver: matched trips, and the idle time between a completion and
    the driver's next match (trips in match order, ties by trip id). A gap
    counts only when the previous trip completed at or before the next match.

    Trips are ordered per (driver, day block); the last trip of the previous
    non-empty block is carried in from a small per-block summary, so a very
    busy driver is never ordered in one task.
    """
    t = driver_trips(events).select(
        F.col("m.driver_id").alias("driver_id"), "trip_id",
        F.col("m.event_time").alias("matched_at"), F.col("c.event_time").alias("completed_at"))
    t = t.withColumn("_blk", F.floor(F.unix_seconds("matched_at") / block_seconds))
    order = F.struct("matched_at", "trip_id")
    w = Window.partitionBy("driver_id", "_blk").orderBy("matched_at", "trip_id")
    wb = Window.partitionBy("driver_id").orderBy("_blk")
    last = t.groupBy("driver_id", "_blk").agg(F.max_by(F.struct("completed_at"), order).alias("_l"))
    last = last.withColumn("_carry", F.lag("_l").over(wb)).drop("_l")
    t = t.withColumn("_prev_in", F.lag(F.struct("completed_at")).over(w)).join(
        last, ["driver_id", "_blk"])
    prev_done = F.coalesce(F.col("_prev_in"), F.col("_carry"))["completed_at"]
    idle = seconds_between(F.col("matched_at"), prev_done)
    t = t.withColumn("_idle", F.when(idle >= 0, idle))
    return t.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count("_idle").alias("gaps"),
        F.sum("_idle").alias("idle_seconds"), F.avg("_idle").alias("avg_idle_seconds"),
        F.max("_idle").alias("max_idle_seconds"))


def fare_trend(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per zone and UTC day of completion: completed trips, mean fare and
    approximate median and 90th-percentile fare.

    Each trip counts once, at its earliest completion with a fare (ties by
    partition and offset). Percentiles use Spark's mergeable quantile sketch
    (rank error at most n / ``accuracy``), so a busy zone is summarised by
    partial aggregates instead of holding all its fares in one task.
    """
    pos = F.struct("event_time", "partition", "offset")
    done = (F.col("event_type") == "trip_completed") & F.col("fare").isNotNull()
    first = (events.where(done).groupBy("trip_id")
             .agg(F.min_by(F.struct("zone", "event_time", "fare"), pos).alias("c")))
    return first.groupBy(F.col("c.zone").alias("zone"),
                         utc_date(F.col("c.event_time")).alias("completed_date")).agg(
        F.count(F.lit(1)).alias("completed"), F.avg("c.fare").alias("fare_mean"),
        F.percentile_approx("c.fare", 0.5, accuracy).alias("fare_median"),
        F.percentile_approx("c.fare", 0.9, accuracy).alias("fare_p90"))


def repeat_riders(events: DataFrame, within_days: int = 7, block_seconds: int = 86400) -> DataFrame:
    """Per zone and week (Monday start, UTC) of a request: requests, distinct
    riders, riders with a later request within ``within_days`` days (any
    zone), and their share.

    Each trip counts once, at its earliest request event (ties by partition
    and offset). A rider's requests are ordered per (rider, day block); the
    first request of the next non-empty block is carried back from a small
    per-block summary, so a very active rider is never ordered in one task.
    """
    pos = F.struct("event_time", "partition", "offset")
    req = (events.where((F.col("event_type") == "trip_requested") & F.col("rider_id").isNotNull())
           .groupBy("trip_id").agg(F.min_by(F.struct("rider_id", "zone", "event_time"), pos).alias("r"))
           .select("trip_id", "r.rider_id", "r.zone", "r.event_time"))
    req = req.withColumn("_blk", F.floor(F.unix_seconds("event_time") / block_seconds))
    w = Window.partitionBy("rider_id", "_blk").orderBy("event_time", "trip_id")
    wb = Window.partitionBy("rider_id").orderBy("_blk")
    firsts = req.groupBy("rider_id", "_blk").agg(F.min("event_time").alias("_f"))
    firsts = firsts.withColumn("_carry", F.lead("_f").over(wb)).drop("_f")
    req = req.withColumn("_next_in", F.lead("event_time").over(w)).join(firsts, ["rider_id", "_blk"])
    nxt = F.coalesce(F.col("_next_in"), F.col("_carry"))
    again = F.coalesce(seconds_between(nxt, F.col("event_time")) <= within_days * 86400, F.lit(False))
    per_rider = req.groupBy("zone", F.date_trunc("week", "event_time").alias("week_start"), "rider_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(again.cast("int")).alias("again"))
    return (per_rider.groupBy("zone", "week_start")
            .agg(F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("riders"),
                 F.sum("again").cast("bigint").alias("repeat_riders"))
            .withColumn("repeat_rate", F.col("repeat_riders") / F.col("riders")))


def supply_gap(events: DataFrame, window: str = "15 minutes") -> DataFrame:
    """Per zone and tumbling event-time window: trips requested and trips
    matched to a driver, the unmatched difference and the match ratio.

    Each trip counts once, in the zone and window of its earliest request
    (ties by partition and offset); it is matched if a driver was ever matched
    to it. A per-trip aggregate first, then a (zone, window) aggregate; both
    combine map-side.
    """
    pos = F.struct("event_time", "partition", "offset")
    requested = F.col("event_type") == "trip_requested"
    matched = (F.col("event_type") == "driver_matched") & F.col("driver_id").isNotNull()
    trips = events.groupBy("trip_id").agg(
        F.min_by(F.when(requested, F.struct("zone", "event_time")), F.when(requested, pos)).alias("f"),
        F.max(matched).alias("matched"))
    per = trips.where(F.col("f").isNotNull()).groupBy(
        F.col("f.zone").alias("zone"), F.window(F.col("f.event_time"), window).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requested"), F.count_if("matched").alias("matched"))
    return per.select("zone", "window_start", "requested", "matched",
                      (F.col("requested") - F.col("matched")).alias("unmatched"),
                      F.when(F.col("requested") > 0, F.col("matched") / F.col("requested"))
                      .alias("match_ratio"))


def trimmed_body(body: Column) -> Column:
    """Body text without surrounding white space and a leading byte-order mark."""
    return F.regexp_replace(body, r"^[\s\x{FEFF}]+|\s+$", "")


def expected_trip_keys(lines: DataFrame) -> DataFrame:
    """Distinct keys ``trip_`` + the digits of each request_id in JSON bodies."""
    v = one_json(trimmed_body(F.col("body")))
    rid = F.when(F.schema_of_variant(F.try_variant_get(v, "$.request_id", "variant")) == "STRING",
                 F.try_variant_get(v, "$.request_id", "string"))
    digits = F.regexp_extract(rid, r"\Arequest_([0-9]{10})\z", 1)
    return (lines.where(F.schema_of_variant(v).startswith("OBJECT"))
            .select(F.when(digits != "", F.encode(F.concat(F.lit("trip_"), digits), "UTF-8")).alias("key"))
            .where(F.col("key").isNotNull()).distinct())


def split_by_expected_keys(records: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, skipped): records whose key is in ``keys``, and the others.

    A semi join; adaptive execution broadcasts the key set when it is small.
    Null keys are never expected.
    """
    kept = records.join(keys, "key", "left_semi").select("topic", "partition", "offset", "key")
    skipped = records.join(keys, "key", "left_anti")
    return kept, skipped
