"""Writers for result files and record logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType)

RESULT_SCHEMA = StructType([
    StructField("event_time", StringType()), StructField("processing_status", StringType()),
    StructField("run_id", StringType()), StructField("sequence_number", IntegerType()),
    StructField("source", StructType([StructField("offset", LongType()),
                                      StructField("partition", IntegerType()),
                                      StructField("topic", StringType())])),
    StructField("trip_id", StringType()), StructField("zone", StringType()),
])


def write_table(rows: DataFrame, path: str, parts: tuple[str, ...] = (), mode: str = "errorifexists") -> DataFrame:
    """Write rows as Parquet, in folders by the columns ``parts``, and read them back.

    What follows works on the files, so it sees what was written and repeats no earlier work.
    """
    rows.write.mode(mode).partitionBy(*parts).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


MODES = {"first": "overwrite", "replay": "overwrite", "resume": "append"}


def write_jsonl(results: DataFrame, path: str, mode: str) -> None:
    """One JSON line per result. ``first`` and ``replay`` overwrite the
    output; ``resume`` appends to it."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}")
    results.write.mode(MODES[mode]).option("ignoreNullFields", "false").json(path)


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESULT_SCHEMA).json(path)
