"""The strict trip contract on hand-built records."""

import json

import pytest
from pyspark.sql import functions as F

from ridelog.functions.rules import collect_errors, fail_if
from ridelog.functions.strict_json import one_json
from ridelog.operators import trip_contract as contract
from ridelog.operators.trip_contract import (dead_letters, trip_contract, valid_events,
                                             validate_trip_log, violation_rows)
from ridelog.sources.log import ENVELOPE

REQUEST = {"trip_id": "trip_0093", "event_type": "trip_requested", "rider_id": "rider_007",
           "event_time": "2026-03-31T23:59:59.250+05:30", "zone": "south", "driver_id": None}
MATCH = {"trip_id": "trip_0093", "event_type": "driver_matched", "rider_id": "rider_007",
         "event_time": "2026-04-01T00:03:10Z", "zone": "south", "driver_id": "driver_555"}
COMPLETION = {**MATCH, "event_type": "trip_completed", "event_time": "2026-03-31T21:40:00-03:00", "fare": 0}


def without(record, name):
    return {k: v for k, v in record.items() if k != name}


# Each broken record names the field and the kind of failure that must come first.
CASES = [
    ("null driver on a request", REQUEST, True, None),
    ("match", MATCH, True, None),
    ("free ride", COMPLETION, True, None),
    ("offset without colon", {**MATCH, "event_time": "2026-04-01T05:33:10+0530"}, True, None),
    ("no such day", {**MATCH, "event_time": "2026-02-30T10:00:00Z"}, False, ("event_time", "pattern")),
    ("time as number", {**MATCH, "event_time": 1775001790}, False, ("event_time", "type_error")),
    ("no zone", without(MATCH, "zone"), False, ("zone", "missing")),
    ("zone in capitals", {**MATCH, "zone": "SOUTH"}, False, ("zone", "enum")),
    ("short rider id", {**REQUEST, "rider_id": "rider_07"}, False, ("rider_id", "pattern")),
    ("fare as boolean", {**COMPLETION, "fare": True}, False, ("fare", "type_error")),
    ("match without driver", without(MATCH, "driver_id"), False, ("driver_id", "lifecycle")),
    ("fare before the end", {**MATCH, "event_type": "trip_started", "fare": 3.5}, False, ("fare", "lifecycle")),
]

SHORT_IDS = trip_contract(trip_digits=4, rider_digits=3, driver_digits=3)


def log_of(spark, values, topic="trip-events"):
    rows = [(None if v is None else (v if isinstance(v, bytes) else v.encode()), v if v is None else
             (v if isinstance(v, bytes) else v.encode()), topic, 0, i, None, 0, [])
            for i, v in enumerate(values)]
    rows = [(b"k", v, t, p, o, None, 0, h) for (_, v, t, p, o, _, _, h) in rows]
    return spark.createDataFrame(rows, ENVELOPE).withColumn("timestamp", F.current_timestamp())


@pytest.mark.parametrize("name,payload,ok,error", CASES, ids=[c[0] for c in CASES])
def test_contract_cases(spark, name, payload, ok, error):
    v = validate_trip_log(log_of(spark, [json.dumps(payload)]), contract=SHORT_IDS).first()
    assert v["valid"] is ok
    if error:
        assert (v["errors"][0]["location"], v["errors"][0]["type"]) == error


def test_default_ids_are_wider(spark):
    v = validate_trip_log(log_of(spark, [json.dumps(REQUEST)])).first()
    assert not v["valid"]
    assert {e["location"] for e in v["errors"]} == {"trip_id", "rider_id"}


def test_completion_time_becomes_utc_next_day(spark):
    ev = valid_events(validate_trip_log(log_of(spark, [json.dumps(COMPLETION)]), contract=SHORT_IDS))
    r = ev.select(F.date_format("event_time", "yyyy-MM-dd").alias("d"), F.hour("event_time").alias("h")).first()
    assert (r["d"], r["h"]) == ("2026-04-01", 0)


def test_whole_record_failures_and_categories(spark):
    values = [None, b"\xff\xfe{", '{"trip_id": "trip_0093"', '{"a": 1, "a": 2}', "[1, 2]",
              json.dumps({**REQUEST, "trip_id": "trip_0093\n"}), '{"fare": NaN}',
              json.dumps({**COMPLETION, "zone": None}), json.dumps({**REQUEST, "extra": 1, "zone": "east"})]
    v = validate_trip_log(log_of(spark, values), contract=SHORT_IDS)
    cats = {r["offset"]: r["category"] for r in dead_letters(v).collect()}
    assert cats == {0: "missing_value", 1: "bad_utf8", 2: "bad_json", 3: "bad_json", 4: "bad_json",
                    5: "bad_field", 6: "bad_json", 7: "bad_type", 8: "unknown_field"}
    rows = {(r["offset"], r["location"], r["type"]) for r in violation_rows(v).collect()}
    assert (0, "value", "missing") in rows and (1, "value", "bad_utf8") in rows
    assert {(8, "extra", "extra_forbidden"), (8, "zone", "enum")} <= rows
    # lifecycle rules run only when the field rules pass
    assert not any(t == "lifecycle" for o, _, t in rows if o == 8)


def test_copies_collapse_but_retries_stay(spark):
    one = json.dumps(REQUEST)
    df = log_of(spark, [one, one])
    doubled = df.unionByName(df.where("offset = 0"))
    v = validate_trip_log(doubled, contract=SHORT_IDS)
    assert v.count() == 2 and v.where("valid").count() == 2


@pytest.mark.parametrize("tail", [" x", "{}", "]", "}", ",", ",1", "],[1", '"'])
def test_text_after_the_object_is_refused(spark, tail):
    v = validate_trip_log(log_of(spark, [json.dumps(MATCH) + tail, json.dumps(MATCH) + " \n"]), contract=SHORT_IDS)
    assert {r["offset"]: r["valid"] for r in v.collect()} == {0: False, 1: True}


def test_errors_are_listed_by_compiled_code(spark):
    """Failed rules come in rule order, a rule that is null has not failed, and no lambda runs row by row."""
    rows = spark.createDataFrame([(0, 0), (1, 0), (1, 1), (None, 1)], "a int, b int")
    listed = rows.select(collect_errors(fail_if(F.col("a") == 1, "a", "range", "one"), fail_if(F.col("b") == 1, "b", "range", "one")).alias("errors"))
    assert [[e["location"] for e in r["errors"]] for r in listed.collect()] == [[], ["a"], ["a", "b"], ["b"]]
    assert "lambda" not in listed._jdf.queryExecution().executedPlan().toString()


def test_a_value_is_parsed_once_as_a_list(spark):
    plan = validate_trip_log(log_of(spark, [json.dumps(MATCH)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(concat([,") == 1


@pytest.mark.parametrize("text,value", [
    ('{"a":[1]}', '{"a":[1]}'), (" [1] ", "[1]"), ('"]"', '"]"'), ("1", "1"), ("null", "null"), ('{"a":1}]', None), ('{"a":1}]}', None), ('{"a":1},', None),
    ("1,2", None), ("[1]]", None), ("1],[2", None), ("", None), (" ", None), ('{"a":1,"a":2}', None), ('"a', None), (None, None)])
def test_one_json_value_and_nothing_else(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(F.to_json(one_json(F.col("t")))).first()[0] == value


def test_absent_field_is_a_bad_field(spark):
    v = validate_trip_log(log_of(spark, [json.dumps(without(MATCH, "zone")), None]), contract=SHORT_IDS)
    assert {r["offset"]: r["category"] for r in dead_letters(v).collect()} == {0: "bad_field", 1: "missing_value"}


def test_a_large_log_is_checked_before_any_shuffle(spark, tables, monkeypatch):
    log = spark.read.parquet(f"{tables}/trip_log.parquet")
    small = contract.validate_trip_log(log)
    monkeypatch.setattr(contract, "fits_few_tasks", lambda records: False)
    large = contract.validate_trip_log(log)
    plan = large._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "REPARTITION" not in exchanges[0]
    columns = ["topic", "partition", "offset", "trip_id", "event_time", "valid"]
    rows = lambda checked: sorted(map(str, checked.select(columns).collect()))
    assert rows(small) == rows(large)
