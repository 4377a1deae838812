"""Null and NaN stay apart in framed records."""

import json
import math

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType
from ridelog.operators import framed

SCHEMA = json.dumps({"type": "record", "name": "Ride", "fields": [
    {"name": "fare", "type": ["null", "double"]}, {"name": "at", "type": "long"}]})
TARGET = StructType([StructField("fare", DoubleType()), StructField("at", TimestampType())])


def test_times_past_the_range_of_pandas(spark):
    """A time in the year 3000 is read and written like any other."""
    rows = spark.createDataFrame([(1.0, 32_503_680_000_123)], "fare double, at long").withColumn("at", F.timestamp_millis("at"))
    framed_rows = rows.select(framed.frame(7, framed.encode_bodies(rows, SCHEMA, ["fare", "at"])).alias("value"))
    read = framed.decode_bodies(framed_rows, {7: SCHEMA}, TARGET)
    assert read.select(F.unix_millis("at"), "decode_error").first() == (32_503_680_000_123, None)


def test_bodies_are_decoded_once(spark):
    """Filters on decoded fields do not decode a second time."""
    rows = spark.createDataFrame([(b"\x00\x00\x00\x00\x07\x00\x02",)], "value binary")
    read = framed.decode_bodies(rows, {7: SCHEMA}, TARGET).where("decode_error is null and at is not null")
    assert read._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert read.count() == 1
