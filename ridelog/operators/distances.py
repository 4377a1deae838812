"""A trained estimate of a trip's distance, for trips that no estimate came for."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.functions.geo import haversine_m
from ridelog.operators.estimates import STATES
from ridelog.operators.trip_contract import VEHICLE_TYPES
from ridelog.session import path_exists

METRES_A_MILE = 1609.344
#: Shorter straight lines are taken as this long, so that a trip back to its start has a distance.
LEAST_MILES = 0.05
FEATURES = ["log_miles", "northward", *(f"state_{s}" for s in STATES), *(f"type_{v}" for v in VEHICLE_TYPES)]


def distance_targets(estimates: DataFrame) -> DataFrame:
    """Each trip's latest distance estimate (ties: higher model version, then value), if finite and above 0."""
    latest = F.max(F.struct("calculated_at", "model_version", "estimate_value"))["estimate_value"]
    return (estimates.where("result_type = 'distance'").groupBy("trip_id").agg(latest.alias("target"))
            .where("target > 0 and target < double('infinity')"))


def with_features(trips: DataFrame) -> DataFrame:
    """What a created trip tells of its distance: the straight line, how far it runs north, state and vehicle."""
    straight = haversine_m(F.col("pickup_lat"), F.col("pickup_lon"), F.col("dropoff_lat"), F.col("dropoff_lon")) / METRES_A_MILE
    north = haversine_m(F.col("pickup_lat"), F.col("pickup_lon"), F.col("dropoff_lat"), F.col("pickup_lon")) / METRES_A_MILE

    def is_value(column: str, value: str) -> Column:
        return F.coalesce((F.col(column) == value).cast("double"), F.lit(0.0))

    miles = F.greatest(straight, F.lit(LEAST_MILES))
    return trips.withColumns({
        "straight_miles": miles, "log_miles": F.log(miles), "northward": F.least(north / miles, F.lit(1.0)),
        **{f"state_{s}": is_value("state", s) for s in STATES}, **{f"type_{v}": is_value("vehicle_type", v) for v in VEHICLE_TYPES}})


def split_by_trip(targets: DataFrame, held_share: float = 0.2) -> DataFrame:
    """Add ``held_out``: the share of trips with the lowest hashes of their ids, one trip at least."""
    place = F.xxhash64("trip_id")
    lowest = targets.agg(F.percentile_approx(place, held_share, 100_000)).first()[0]
    return targets.withColumn("held_out", F.coalesce(place <= F.lit(lowest).cast("long"), F.lit(False)))


def train_distances(examples: DataFrame) -> PipelineModel:
    """Fit the logarithm of the detour, target over straight line, by robust linear regression."""
    rows = examples.withColumn("detour", F.log(F.col("target") / F.col("straight_miles")))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LinearRegression(featuresCol="features", labelCol="detour", predictionCol="predicted_detour", loss="huber", regParam=1e-4)]).fit(rows)


def predict_distances(trips: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_miles``; without a model it is the straight line."""
    if model is None:
        return trips.withColumn("predicted_miles", F.col("straight_miles"))
    # A detour beyond these bounds comes from coordinates unlike any that were learnt from.
    detour = F.exp(F.least(F.greatest(F.col("predicted_detour"), F.lit(-3.0)), F.lit(3.0)))
    return model.transform(trips).withColumn("predicted_miles", F.col("straight_miles") * detour)


def save_model(spark: SparkSession, model: PipelineModel, folder: str, version: str) -> None:
    """Keep a model under its version; a version is never written twice."""
    if not path_exists(spark, f"{folder}/{version}"):
        model.save(f"{folder}/{version}")


def load_model(spark: SparkSession, folder: str, version: str) -> PipelineModel | None:
    """The model saved under a version, or none."""
    return PipelineModel.load(f"{folder}/{version}") if path_exists(spark, f"{folder}/{version}") else None
