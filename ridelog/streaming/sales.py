"""Hourly sales published when the hour closes, and corrected while late purchases still count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelog.session import path_exists
from ridelog.sources.tables import stream_parquet
from ridelog.streaming.runner import run_available


def seen_before(events: DataFrame, earlier: Column, block_seconds: int = 3600) -> DataFrame:
    """Add ``mark``: the largest event time among rows received before a row, or ``earlier`` if that is later.

    Rows are ordered within blocks of received time; each block starts from the largest time of those before it.
    """
    blocked = events.withColumn("_block", F.floor(F.unix_seconds("received_at") / block_seconds))
    tops = blocked.groupBy("_block").agg(F.max("event_time").alias("_top"))
    before = tops.select("_block", F.max("_top").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    own = Window.partitionBy("_block").orderBy(F.unix_micros("received_at")).rangeBetween(Window.unboundedPreceding, -1)
    return (blocked.withColumn("_own", F.max("event_time").over(own)).join(before, "_block")
            .withColumn("mark", F.greatest("_own", "_before", earlier)).drop("_block", "_own", "_before"))


def judged_purchases(events: DataFrame, earlier: Column, late_seconds: int) -> DataFrame:
    """Purchases with their hour, and whether they came in time for its first result, late, or too late to count."""
    purchases = seen_before(events, earlier).where("event_type = 'purchase'").withColumn("hour", F.date_trunc("hour", "event_time"))
    after = F.unix_micros("mark") - F.unix_micros("hour") - 3_600_000_000
    return purchases.withColumn("outcome", F.when(F.col("mark").isNull() | (after < 0), "on_time")
                                .when(after < late_seconds * 1_000_000, "late").otherwise("discarded"))


def hourly_totals(purchases: DataFrame) -> DataFrame:
    """First and final result of each hour; missing and NaN amounts add nothing but count."""
    def amount(*outcomes: str) -> Column:
        counted = F.when(F.col("outcome").isin(*outcomes), F.nanvl(F.coalesce("amount", F.lit(0.0)), F.lit(0.0)))
        return F.coalesce(F.sum(counted), F.lit(0.0))

    def count(*outcomes: str) -> Column:
        return F.count_if(F.col("outcome").isin(*outcomes))

    return purchases.groupBy("hour").agg(
        count("on_time").alias("first_count"), amount("on_time").alias("first_amount"), count("late").alias("late"),
        count("discarded").alias("discarded"), count("on_time", "late").alias("final_count"), amount("on_time", "late").alias("final_amount"))


def _earlier_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """What batches before this one wrote; a batch that is run again doesn't see its own output."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.parquet(path)
    return rows if before is None else rows.where(F.col("batch_id") < before)


def publish_sales(spark: SparkSession, activity: str, out: str, late_seconds: int = 3 * 3600, max_files: int | None = None) -> None:
    """Add the account activity that landed in ``activity`` since the last call to the published hourly sales.

    ``activity`` is a Parquet folder or file; files must land in order of ``received_at``. Each micro-batch
    writes to its own folder: ``purchases`` by outcome (``discarded`` came too late), ``first_results`` of the
    hours that closed, and ``corrections``, the new totals of hours that late purchases changed. An hour
    closes once any row has a later event time. Copies of an event count once; they are remembered for an
    hour of received time.
    """
    stream = stream_parquet(spark, activity, spark.read.parquet(activity).schema, max_files)
    events = stream.withWatermark("received_at", "1 hour").dropDuplicates(["event_id", "received_at"]).select(
        "event_id", "account_id", "event_time", "received_at", "event_type", "amount")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        marks = _earlier_batches(spark, f"{out}/marks", batch_id)
        old = marks.agg(F.max("mark")).first()[0] if marks is not None else None
        new = batch.agg(F.max("event_time")).first()[0]
        if new is None:
            return
        old_mark, new_mark = (F.lit(t).cast("timestamp") for t in (old, max(new, old or new)))
        judged_purchases(batch, old_mark, late_seconds).write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/purchases/batch_id={batch_id}")
        so_far = spark.read.parquet(f"{out}/purchases").where(F.col("batch_id") <= batch_id)
        ends = F.col("hour") + F.expr("INTERVAL 1 HOUR")
        closing = (ends <= new_mark) & (old_mark.isNull() | (ends > old_mark))
        (hourly_totals(so_far.where(closing & (F.col("outcome") == "on_time"))).select("hour", "first_count", "first_amount")
         .write.mode("overwrite").parquet(f"{out}/first_results/batch_id={batch_id}"))
        changed = so_far.where((F.col("batch_id") == batch_id) & (F.col("outcome") == "late")).select("hour").distinct()
        (hourly_totals(so_far.join(changed, "hour", "left_semi")).select("hour", "final_count", "final_amount")
         .write.mode("overwrite").parquet(f"{out}/corrections/batch_id={batch_id}"))
        # Last, as the next batch starts from it.
        batch.select(new_mark.alias("mark")).limit(1).write.mode("overwrite").parquet(f"{out}/marks/batch_id={batch_id}")
        batch.unpersist()

    run_available(events, f"{out}/_checkpoint", write)


def read_sales(spark: SparkSession, out: str) -> DataFrame:
    """First and final result of every hour with a purchase, open hours as far as they have come."""
    return hourly_totals(spark.read.parquet(f"{out}/purchases"))
