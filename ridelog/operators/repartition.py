"""Moving a record log to another number of partitions, and its consumer groups with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.functions.hashing import sha256_mod
from ridelog.operators.sequence import dense_positions
from ridelog.sources.log import COORDINATE, distinct_records


def repartition_log(log: DataFrame, partitions: int, block: int = 1 << 18) -> DataFrame:
    """The records of one topic, each once, under new partitions and dense new offsets.

    A record goes by the SHA-256 of its key, without a key by its old partition, so records of one key
    stay together and in order: offsets follow the old offset, then the old partition. They are numbered in
    blocks of old offsets, so a partition with a hot key is spread over many tasks, and without their values,
    which are shuffled once. ``source_partition`` and ``source_offset`` tell where a record came from; all other
    columns stay as they are.
    """
    target = F.when(F.col("key").isNull(), F.pmod("partition", F.lit(partitions))).otherwise(sha256_mod(F.col("key"), partitions))
    places = distinct_records(log.select(*COORDINATE, target.alias("_to"))).withColumn("_block", F.floor(F.col("offset") / block))
    numbered = dense_positions(places, ["_to"], ["offset", "partition"], ["_block"], "_at")
    old = {"partition": "source_partition", "offset": "source_offset"}
    moved = distinct_records(log).join(numbered, COORDINATE).withColumnsRenamed(old).withColumnsRenamed({"_to": "partition", "_at": "offset"})
    return moved.select(*log.columns, *old.values())


def group_starts(moved: DataFrame, positions: DataFrame, partitions: int) -> DataFrame:
    """Where each consumer group starts in the new partitions, so that it misses no record.

    ``positions`` holds ``group_id, partition, position``: a group has finished the old offsets below its
    position, and nothing in a partition without one. It starts at its first unfinished record, or at the end.
    ``reread`` counts finished records from there on, which it gets a second time.

    Groups never meet records. The groups' positions cut each old partition into a few stretches that every
    group has finished or not finished as a whole; records are counted per stretch and new partition first.
    """
    cuts = positions.groupBy(F.col("partition").alias("source_partition")).agg(F.collect_set("position").alias("_cuts"))
    passed = F.array_max(F.filter("_cuts", lambda p: p <= F.col("source_offset")))
    stretches = (moved.select("partition", "offset", "source_partition", "source_offset").join(cuts, "source_partition", "left")
                 .groupBy(F.col("partition").alias("new_partition"), "source_partition", passed.alias("_from"))
                 .agg(F.min("offset").alias("_first"), F.count("*").alias("_n")))
    every = positions.select("group_id").distinct().withColumn("new_partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
    own = positions.select("group_id", F.col("partition").alias("source_partition"), "position")
    left = F.col("position").isNull() | F.coalesce(F.col("_from") >= F.col("position"), F.lit(False))
    counted = (every.join(stretches, "new_partition", "left").join(own, ["group_id", "source_partition"], "left")
               .groupBy("group_id", "new_partition")
               .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("records"), F.min(F.when(left, F.col("_first"))).alias("_start"),
                    F.coalesce(F.sum(F.when(left, F.col("_n"))), F.lit(0)).alias("_left")))
    start = F.coalesce("_start", "records")
    return counted.select("group_id", "new_partition", "records", start.alias("start_offset"),
                          (F.col("records") - start - F.col("_left")).alias("reread"))
