"""What each day's events changed in the table of current trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES = ["event_type", "zone", "driver_id", "fare"]
PLACE = ["event_time", "partition", "offset"]


def daily_states(events: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Each trip's latest event by the end of every day on which one of its events arrived.

    A day is the UTC date of the record timestamp. ``current`` holds the trips' events before the first day.
    Days are reduced first, so a busy trip is one row per day when its days are put in order. Adds
    ``before``, the latest event at the day's start.
    """
    place, values = F.struct(*PLACE), [*PLACE, *VALUES]
    days = events.groupBy("trip_id", F.to_date("record_timestamp").alias("arrival_date")).agg(F.max_by(F.struct(*values), place).alias("state"))
    if current is not None:
        days = days.unionByName(current.select("trip_id", F.lit(None).cast("date").alias("arrival_date"), F.struct(*values).alias("state")))
    order = Window.partitionBy("trip_id").orderBy(F.col("arrival_date").asc_nulls_first())
    place = F.struct(*(f"state.{c}" for c in PLACE))
    return (days.withColumns({"before": F.max_by("state", place).over(order.rowsBetween(Window.unboundedPreceding, -1)),
                              "state": F.max_by("state", place).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))}))


def daily_changes(states: DataFrame) -> DataFrame:
    """Days on which a trip is new, or ends with another stage, zone, driver or fare than it began with."""
    old, new = (F.struct(*(f"{side}.{c}" for c in VALUES)) for side in ("before", "state"))
    return states.where("arrival_date is not null").where(F.col("before").isNull() | ~old.eqNullSafe(new)).select(
        "arrival_date", "trip_id", F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"),
        F.col("before.event_type").alias("old_stage"), F.col("state.event_type").alias("stage"), "state.zone", "state.driver_id", "state.fare")
