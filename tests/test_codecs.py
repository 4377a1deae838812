"""Avro bodies, frames, hashing and identifiers."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F
from ridelog.functions.hashing import sha256_mod
from ridelog.functions.identifiers import safe_identifier
from ridelog.operators import framed as FR

V1 = {"type": "record", "name": "trip_event", "namespace": "rides", "fields": [
    {"name": "trip_id", "type": "string"},
    {"name": "event_type", "type": {"type": "enum", "name": "event_type",
                                    "symbols": ["trip_requested", "driver_matched", "trip_started",
                                                "trip_completed"]}},
    {"name": "rider_id", "type": "string"},
    {"name": "event_time", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    {"name": "zone", "type": "string"},
    {"name": "driver_id", "type": ["null", "string"], "default": None},
    {"name": "fare", "type": ["null", "double"], "default": None}]}
V2 = {**V1, "fields": V1["fields"] + [{"name": "vehicle_type", "type": ["null", "string"], "default": None}]}


def test_frame_header_columns(spark):
    df = spark.createDataFrame([(b"\xff\xff\xff\xff\xff\x00",)], "value binary")
    r = df.select(FR.magic_byte(F.col("value")).alias("m"), FR.schema_id(F.col("value")).alias("s")).first()
    assert (r["m"], r["s"]) == (-1, 4294967295)


def test_sha256_mod_matches_python(spark):
    keys = [b"trip_0000000001", b"", b"\x00\xff", "ünï".encode()]
    df = spark.createDataFrame([(k,) for k in keys], "k binary")
    for n in (12, 16, 7, 1000003):
        got = [r[0] for r in df.select(sha256_mod(F.col("k"), n)).collect()]
        want = [int.from_bytes(hashlib.sha256(k).digest(), "big") % n for k in keys]
        assert got == want


def test_safe_identifier(spark):
    labels = ["Night Shift  load test  run 1", "--a__b--", "***", "ok.Name-1", "é x"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r[0] for r in df.select(safe_identifier(F.col("label"))).collect()]
    assert got == ["Night-Shift-load-test-run-1", "a__b", "unnamed", "ok.Name-1", "x"]
