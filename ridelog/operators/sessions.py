"""Event-time sessions and watermark policies computed in bounded blocks.

One account (or one whole stream, for a watermark) may hold a third of all
rows, so nothing here orders a whole key in one task. Rows are cut into time
or arrival blocks; each block is ordered by its own window and a small
per-block summary carries state (last event time, running maximum) across
block boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.timefmt import seconds_between


def sessionize(events: DataFrame, key: str, time: str, gap_seconds: int = 1800,
               block_seconds: int = 3600, tiebreak: str | None = None) -> DataFrame:
    """Add ``session_start``: a new session starts when the gap to the
    previous event of the key is greater than ``gap_seconds`` (exactly the gap
    stays in the session)."""
    order = [time] + ([tiebreak] if tiebreak else [])
    e = events.withColumn("_blk", F.floor(F.unix_seconds(time) / block_seconds))
    w = Window.partitionBy(key, "_blk").orderBy(*order)
    e = e.withColumn("_prev", F.lag(time).over(w))
    edges = e.groupBy(key, "_blk").agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    wb = Window.partitionBy(key).orderBy("_blk")
    edges = edges.withColumn("_prev_hi", F.lag("_hi").over(wb))
    e = e.join(edges.select(key, "_blk", "_prev_hi"), [key, "_blk"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_hi"))
    starts = prev.isNull() | (seconds_between(F.col(time), prev) > gap_seconds)
    e = e.withColumn("_start_t", F.when(starts, F.col(time)))
    e = e.withColumn("_in_blk", F.max("_start_t").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    last_start = e.groupBy(key, "_blk").agg(F.max("_start_t").alias("_bs"))
    carried = last_start.withColumn("_carry", F.max("_bs").over(
        wb.rowsBetween(Window.unboundedPreceding, -1))).select(key, "_blk", "_carry")
    e = e.join(carried, [key, "_blk"])
    return (e.withColumn("session_start", F.coalesce("_in_blk", "_carry"))
            .drop("_blk", "_prev", "_prev_hi", "_start_t", "_in_blk", "_carry"))


def account_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions per account: start, end (last event + gap), events, failed logins."""
    s = sessionize(events, "account_id", "event_time", gap_seconds, tiebreak="event_id")
    gap = F.expr(f"make_interval(0,0,0,0,0,0,{gap_seconds})")
    return s.groupBy("account_id", "session_start").agg(
        (F.max("event_time") + gap).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "failed_login").alias("failed_logins"))


def watermark_drops(events: DataFrame, arrival: str, time: str, delay_seconds: int = 3600,
                    block: int = 1 << 20) -> DataFrame:
    """Flag ``dropped``: rows whose time is below the watermark at arrival,
    where the watermark is the largest time seen so far (in arrival order)
    minus ``delay_seconds``."""
    e = events.withColumn("_blk", F.floor(F.col(arrival) / block))
    w = Window.partitionBy("_blk").orderBy(arrival).rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    e = e.withColumn("_in", F.max(time).over(w))
    tops = e.groupBy("_blk").agg(F.max(time).alias("_top"))
    wb = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("_before", F.max("_top").over(wb)).select("_blk", "_before")
    e = e.join(tops, "_blk")
    seen = F.greatest(F.col("_in"), F.coalesce(F.col("_before"), F.col("_in")))
    mark = seen - F.expr(f"make_interval(0,0,0,0,0,0,{delay_seconds})")
    return e.withColumn("dropped", F.col(time) < mark).drop("_blk", "_in", "_before")
