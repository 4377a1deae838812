"""Record logs: the Kafka envelope as a batch or streaming DataFrame.

A landed log is Parquet with Spark's own Kafka source schema, so the same jobs
run on a landed copy or on a live topic read with ``format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

from ridelog.sources.tables import stream_parquet

COORDINATE = ["topic", "partition", "offset"]

HEADER = StructType([StructField("key", StringType()), StructField("value", BinaryType())])

ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
    StructField("headers", ArrayType(HEADER)),
])


def read_log(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Read a landed record log; an optional topic filter reaches the scan."""
    df = spark.read.parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def read_log_stream(spark: SparkSession, path: str, topic: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed log folder (or one file) as a stream with the envelope schema."""
    df = stream_parquet(spark, path, ENVELOPE, max_files_per_trigger)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def read_kafka(spark: SparkSession, servers: str, topics: str,
               starting_offsets: str = "earliest", stream: bool = False,
               **options: str) -> DataFrame:
    """Read a live topic through Spark's Kafka source (needs the connector)."""
    src = spark.readStream if stream else spark.read
    reader = (src.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets)
              .option("includeHeaders", "true"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per coordinate; rows sharing a coordinate are landed copies."""
    return log.dropDuplicates(COORDINATE)


def last_header(name: str, headers: str | Column = "headers") -> Column:
    """UTF-8 value of the last header called ``name`` (exact case), or null.

    Header names may repeat and the last one counts, so this filters the
    array instead of building a map (which rejects repeated keys).
    """
    h = F.col(headers) if isinstance(headers, str) else headers
    hit = F.try_element_at(F.filter(h, lambda x: x["key"] == F.lit(name)), F.lit(-1))
    return F.try_validate_utf8(hit["value"].cast("string"))
