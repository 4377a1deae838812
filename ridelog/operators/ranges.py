"""Finished records of a log, kept as merged offset ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.operators.sequence import running_sum

RANGE = ["topic", "partition", "first_offset", "last_offset", "records"]


def join_ranges(ranges: DataFrame, still_open: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Join neighbouring ranges of a partition unless an open record lies between them.

    A range's number is the count of open records before it, taken block by block of offsets.
    """
    parts = ranges.select(*RANGE, F.lit(0).alias("_gap")).unionByName(still_open.select(
        "topic", "partition", F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"), F.lit(0).cast("long").alias("records"),
        F.lit(1).alias("_gap"))).withColumn("_block", F.floor(F.col("first_offset") / block))
    numbered = running_sum(parts, ["topic", "partition"], ["first_offset"], ["_block"], "_gap", "_before")
    return (numbered.where("_gap = 0").groupBy("topic", "partition", "_before")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("records").alias("records"))
            .select(*RANGE))


def outside_ranges(records: DataFrame, ranges: DataFrame, block: int = 1024) -> DataFrame:
    """Records that lie in no range.

    Ranges are listed under each block of offsets that they touch, so a record is only held against the few of its block.
    """
    blocks = F.sequence(F.floor(F.col("first_offset") / block), F.floor(F.col("last_offset") / block))
    listed = ranges.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "first_offset", "last_offset", F.explode(blocks).alias("_listed"))
    return records.withColumn("_block", F.floor(F.col("offset") / block)).join(
        listed, (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")) & (F.col("_block") == F.col("_listed"))
        & F.col("offset").between(F.col("first_offset"), F.col("last_offset")), "left_anti").drop("_block")
