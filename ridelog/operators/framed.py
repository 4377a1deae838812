"""Schema-id framed records: one magic byte, a 4-byte big-endian schema id,
then an Avro body written with that schema.

Frame headers are parsed with Spark expressions. Each row's writer schema is
looked up in the schema registry (metadata, read once per job), and bodies are decoded in Arrow batches.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (BinaryType, DataType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

from ridelog.functions.strict_json import one_json
from ridelog.functions import avro
from ridelog.session import ship_by_value


def magic_byte(value: Column) -> Column:
    """First byte as a signed integer."""
    b = F.conv(F.hex(F.substring(value, 1, 1)), 16, 10).cast("int")
    return F.when(b > 127, b - 256).otherwise(b)


def schema_id(value: Column) -> Column:
    """Bytes 2-5 as an unsigned big-endian integer."""
    return F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")


def frame(schema_id_value: int | Column, body: Column) -> Column:
    """Magic byte 0, the 4-byte big-endian schema id, then the body."""
    sid = F.lit(schema_id_value) if isinstance(schema_id_value, int) else schema_id_value
    header = F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(sid.cast("bigint")), 8, "0")))
    return F.concat(header, body)


def frame_audit(records: DataFrame) -> DataFrame:
    """Records and body bytes per (topic, short, magic byte, schema id)."""
    v = records.where(F.col("value").isNotNull())
    short = F.length("value") < 5
    return (v.select("topic", short.alias("short"),
                     F.when(~short, magic_byte(F.col("value"))).alias("magic_byte"),
                     F.when(~short, schema_id(F.col("value"))).alias("schema_id"),
                     F.when(~short, F.length("value") - 5).otherwise(0).alias("_body"))
            .groupBy("topic", "short", "magic_byte", "schema_id")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("_body").cast("bigint").alias("body_bytes")))


def value_kind(value: Column) -> Column:
    """null, json (UTF-8 text that parses as one JSON value), framed (five or
    more bytes starting with byte 0) or unreadable, checked in that order."""
    text = value.cast("string")
    is_json = F.is_valid_utf8(text) & one_json(text).isNotNull()
    is_framed = (F.length(value) >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    return (F.when(value.isNull(), "null").when(is_json, "json")
            .when(is_framed, "framed").otherwise("unreadable"))


def registry_schemas(registry: DataFrame, subject: str) -> dict[int, str]:
    """Schema definitions registered under ``subject``, by id."""
    rows = registry.where(F.col("subject") == subject).select("schema_id", "definition")
    return {int(r["schema_id"]): r["definition"] for r in rows.toLocalIterator()}


#: The furthest millisecond from the epoch that a timestamp can hold.
LAST_MILLISECOND = ((1 << 63) - 1) // 1000


def _sent_as(t: DataType) -> DataType:
    """The type in which decoded values leave Python: times travel as epoch milliseconds."""
    if isinstance(t, StructType):
        return StructType([StructField(f.name, _sent_as(f.dataType)) for f in t.fields])
    return LongType() if isinstance(t, TimestampType) else t


def _received(value: Column, t: DataType) -> Column:
    if isinstance(t, StructType):
        return F.struct(*(_received(value[f.name], f.dataType).alias(f.name) for f in t.fields))
    return F.timestamp_millis(value) if isinstance(t, TimestampType) else value


def _times(t: StructType, path: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of the timestamp fields."""
    return [p for f in t.fields for p in (
        _times(f.dataType, (*path, f.name)) if isinstance(f.dataType, StructType)
        else [(*path, f.name)] if isinstance(f.dataType, TimestampType) else [])]


def _at(record, path: tuple[str, ...]):
    """A nested field of a decoded record, or None."""
    for part in path:
        record = record.get(part) if isinstance(record, dict) else None
    return record


def decode_bodies(records: DataFrame, schemas: dict[int, str], target: StructType,
                  value: str = "value") -> DataFrame:
    """Decode framed values into ``target`` columns, resolving writer schemas by id.

    Adds ``schema_id``, the decoded top-level target columns (fields missing
    from the writer schema are null) and ``decode_error``: null_value,
    short_frame, bad_magic, unknown_schema or bad_body, null when decoded.
    Times are any that Spark can hold; others make a bad body.
    """
    ship_by_value(avro, sys.modules[__name__])
    parsed = {k: avro.parse_schema(v) for k, v in schemas.items()}
    times = _times(target)
    sent = _sent_as(target)
    arrow_type = to_arrow_type(sent)

    def decode_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        decoders = {k: avro.decoder(s) for k, s in parsed.items()}
        for ids, bodies in batches:
            out = []
            for sid, body in zip(ids.to_pylist(), bodies.to_pylist()):
                rec = None
                if body is not None:
                    try:
                        rec = decoders[sid](body)
                    except ValueError:
                        pass
                if rec is not None and any(abs(_at(rec, p) or 0) > LAST_MILLISECOND for p in times):
                    rec = None
                out.append(rec)
            yield pa.array(out, arrow_type)

    # Marked as not deterministic, so that filters on decoded fields stay above it and each body is decoded once.
    decode_udf = F.arrow_udf(decode_batches, sent).asNondeterministic()
    v = F.col(value)
    sid = schema_id(v)
    known = sid.isin(*schemas.keys()) if schemas else F.lit(False)
    reason = (F.when(v.isNull(), "null_value").when(F.length(v) < 5, "short_frame")
              .when(magic_byte(v) != 0, "bad_magic").when(~known, "unknown_schema"))
    staged = records.withColumn("schema_id", F.when(F.length(v) >= 5, sid)).withColumn("_reason", reason)
    # Rows that cannot decode reach the UDF as nulls and are skipped cheaply.
    body = F.when(F.col("_reason").isNull(), F.expr(f"substring({value}, 6)"))
    staged = staged.withColumn("_d", decode_udf(F.col("schema_id"), body))
    return staged.select(*records.columns, "schema_id",
                         *(_received(F.col("_d")[f.name], f.dataType).alias(f.name) for f in target.fields),
                         F.coalesce("_reason", F.when(F.col("_d").isNull(), F.lit("bad_body"))).alias("decode_error"))


def encode_bodies(df: DataFrame, definition: str, fields: list[str]) -> Column:
    """Avro body of each row's ``fields`` under the schema ``definition``.

    Timestamps are written as epoch milliseconds.
    """
    ship_by_value(avro, sys.modules[__name__])
    schema = avro.parse_schema(definition)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = avro.encoder(schema)
        for rows in batches:
            yield pa.array([encode(row) for row in rows.to_pylist()], pa.binary())

    types = dict(df.dtypes)
    return F.arrow_udf(encode_batches, BinaryType())(F.struct(
        *((F.unix_millis(f) if types[f] == "timestamp" else F.col(f)).alias(f) for f in fields)))


ORDER_TARGET = StructType([
    StructField("ordertime", LongType()), StructField("orderid", IntegerType()),
    StructField("itemid", StringType()), StructField("orderunits", DoubleType()),
    StructField("address", StructType([StructField("city", StringType()),
                                       StructField("state", StringType()),
                                       StructField("zipcode", LongType())])),
])

TRIP_V2_TARGET = StructType([
    StructField("trip_id", StringType()), StructField("event_type", StringType()),
    StructField("rider_id", StringType()),
    StructField("event_time", TimestampType()),
    StructField("zone", StringType()), StructField("driver_id", StringType()),
    StructField("fare", DoubleType()), StructField("vehicle_type", StringType()),
])


def registry_definition(schemas: dict[int, str], sid: int) -> str:
    if sid not in schemas:
        raise KeyError(f"schema id {sid} is not registered")
    return schemas[sid]


def field_names(definition: str) -> list[str]:
    return [f["name"] for f in json.loads(definition)["fields"]]
