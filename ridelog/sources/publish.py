"""Appending keyed records to a landed log folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.functions.hashing import sha256_mod
from ridelog.operators.sequence import dense_positions
from ridelog.session import path_exists, scratch_path
from ridelog.sources.log import ENVELOPE
from ridelog.sources.sinks import write_table


def _existing_ends(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "partition int, _end bigint")
    log = spark.read.schema(ENVELOPE).parquet(folder).where(F.col("topic") == topic)
    return log.groupBy("partition").agg((F.max("offset") + 1).alias("_end"))


def append_to_log(spark: SparkSession, records: DataFrame, folder: str, topic: str,
                  partitions: int = 12, block: int = 1 << 20) -> DataFrame:
    """Append ``(source_partition, source_offset, key, value)`` records.

    Partition = SHA-256 of the key mod ``partitions``; offsets continue densely
    after each partition's current end, in (source_partition, source_offset)
    order. The folder is only ever appended to. Returns the appended rows.
    """
    # Numbering reads the records twice, so they are written first and made only once.
    routed = write_table(records.withColumn("partition", sha256_mod(F.col("key"), partitions)).withColumn(
        "_blk", F.floor(F.col("source_offset") / block)), scratch_path(spark, "routed-records"))
    numbered = dense_positions(routed, ["partition"], ["source_partition", "source_offset"],
                               ["source_partition", "_blk"], out="_pos")
    # One row per partition, read before writing so the result stays fixed.
    ends = {r["partition"]: r["_end"] for r in _existing_ends(spark, folder, topic).collect()}
    end_of = F.create_map(*[x for k, v in ends.items() for x in (F.lit(k), F.lit(v))]) \
        if ends else F.create_map().cast("map<int,bigint>")
    now = F.current_timestamp()
    appended = (numbered.withColumn("_end", end_of[F.col("partition")])
                .select("key", "value", F.lit(topic).alias("topic"), "partition",
                        (F.coalesce(F.col("_end"), F.lit(0)) + F.col("_pos")).alias("offset"),
                        now.alias("timestamp"), F.lit(0).alias("timestampType"),
                        F.array().cast("array<struct<key:string,value:binary>>").alias("headers")))
    appended.write.mode("append").parquet(folder)
    written = spark.read.schema(ENVELOPE).parquet(folder).where(F.col("topic") == topic)
    return (written.where(F.col("offset") >= F.coalesce(end_of[F.col("partition")], F.lit(0)))
            .select("key", "value", "topic", "partition", "offset", "timestamp"))
