"""The fares that a trip was quoted over time, as its estimates were revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.operators.estimates import PricingModel, fare_amount


def fare_revisions(created: DataFrame, est: DataFrame, model: PricingModel = PricingModel(), block_seconds: int = 3600) -> DataFrame:
    """One row per trip and unbroken span in which its latest estimates stay the same.

    Estimates of created trips count if they are finite and not negative. The latest of each kind holds (ties:
    higher model version, then higher value); once both kinds exist the trip has a fare. Only ``calculated_at``
    decides the order, so late and repeated rows give the same spans.

    A trip's estimates are put in order per block of time. What held before a block, how many spans came before it
    and when the next one begins are carried in from one row per block, so no trip is one task's work.
    """
    usable = est.where(F.col("estimate_value").between(0, float("inf")) & (F.col("estimate_value") < float("inf")))
    held = F.struct(F.col("model_version").alias("version"), F.col("estimate_value").alias("value"))
    moments = (usable.join(created.select("trip_id").distinct(), "trip_id", "left_semi").groupBy("trip_id", "calculated_at")
               .agg(F.max(F.when(F.col("result_type") == "duration", held)).alias("d"), F.max(F.when(F.col("result_type") == "distance", held)).alias("m"))
               .withColumn("_block", F.floor(F.unix_seconds("calculated_at") / block_seconds)))
    blocks = Window.partitionBy("trip_id").orderBy("_block")
    before, inside = blocks.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("trip_id", "_block").orderBy("calculated_at")
    carried = moments.groupBy("trip_id", "_block").agg(*(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("calculated_at"))).alias(c) for c in "dm")).select(
        "trip_id", "_block", *(F.last(c, ignorenulls=True).over(before).alias(f"_{c}") for c in "dm"))
    known = moments.join(carried, ["trip_id", "_block"]).select(
        "trip_id", "_block", "calculated_at", "_d", "_m", *(F.coalesce(F.last(c, ignorenulls=True).over(inside), f"_{c}").alias(c) for c in "dm"))
    earlier = {c: F.coalesce(F.lag(c).over(inside), f"_{c}") for c in "dm"}
    spans = (known.withColumn("_new", ~(F.col("d").eqNullSafe(earlier["d"]) & F.col("m").eqNullSafe(earlier["m"])))
             .where("_new and d is not null and m is not null").drop("_new", "_d", "_m"))
    placed = spans.groupBy("trip_id", "_block").agg(F.count("*").alias("_n"), F.min("calculated_at").alias("_first")).select(
        "trip_id", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.lead("_first").over(blocks).alias("_next"))
    return spans.join(placed, ["trip_id", "_block"]).select(
        "trip_id", (F.col("_before") + F.row_number().over(inside)).alias("revision"), F.col("calculated_at").alias("valid_from"),
        F.coalesce(F.lead("calculated_at").over(inside), "_next").alias("valid_to"),
        F.col("d.value").alias("estimated_duration_seconds"), F.col("m.value").alias("estimated_distance_miles"),
        F.col("d.version").alias("duration_model_version"), F.col("m.version").alias("distance_model_version"),
        fare_amount(F.col("d.value"), F.col("m.value"), model).alias("estimated_fare_amount"))
