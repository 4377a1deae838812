"""Chains of sends: a message that failed and was sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.timefmt import seconds_between


def retry_chains(attempts: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """One row per chain of two or more sends of a key within a run, with how it ended.

    Sends are taken in order of (sent_at, attempt_id). One that follows a failed send continues its chain, any
    other begins a new one. Sends are ordered within blocks of time; whether a block's first send continues
    a chain, and which, is carried over from earlier blocks, so a key that is sent all the time is spread
    over tasks.
    """
    key, place = ["run_id", "key"], F.struct("sent_at", "attempt_id")
    sends = attempts.dropDuplicates(["attempt_id"]).withColumn("_block", F.floor(F.unix_seconds("sent_at") / block_seconds)).withColumn(
        "_failed", F.coalesce(F.col("status") == "failed", F.lit(False)))
    in_block, blocks = Window.partitionBy(*key, "_block").orderBy("sent_at", "attempt_id"), Window.partitionBy(*key).orderBy("_block")
    before = sends.groupBy(*key, "_block").agg(F.max_by("_failed", place).alias("_last")).select(
        *key, "_block", F.coalesce(F.lag("_last").over(blocks), F.lit(False)).alias("_continued"))
    starts = (sends.withColumn("_after_failure", F.lag("_failed").over(in_block)).join(before, [*key, "_block"])
              .withColumn("_start", F.when(~F.coalesce("_after_failure", "_continued"), place)))
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = starts.groupBy(*key, "_block").agg(F.max("_start").alias("_latest")).select(
        *key, "_block", F.max("_latest").over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    chained = (starts.withColumn("_own", F.max("_start").over(so_far)).join(carried, [*key, "_block"])
               .withColumn("_chain", F.coalesce("_own", "_carried")))
    chains = chained.groupBy(*key, "_chain").agg(
        F.count("*").alias("attempts"), F.max_by(F.struct("status", "resolved_at"), place).alias("_end"),
        F.array_sort(F.collect_set(F.when(F.col("_failed"), F.col("error")))).alias("errors")).where("attempts > 1")
    outcome = F.when(F.col("_end.status").isin("delivered", "failed"), F.col("_end.status")).otherwise("unresolved")
    delivered = outcome == "delivered"
    return chains.select(
        *key, F.col("_chain.attempt_id").alias("first_attempt_id"), F.col("_chain.sent_at").alias("first_sent_at"), "attempts",
        outcome.alias("outcome"), F.when(delivered, F.col("attempts")).alias("attempts_to_success"),
        F.when(delivered, seconds_between(F.col("_end.resolved_at"), F.col("_chain.sent_at"))).alias("seconds_to_success"), "errors")
