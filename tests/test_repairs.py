"""Repairs of rejected trip records. All payloads are made up for the test."""

import datetime as dt
import json

from ridelog.plans import trip_events
from ridelog.session import scratch_path
from ridelog.sources.log import ENVELOPE

BASE = {"trip_id": "trip_0000000001", "event_type": "trip_completed", "rider_id": "rider_00000001",
        "event_time": "2026-07-01T10:00:00Z", "zone": "north", "driver_id": "driver_0000001", "fare": 12.5}
REQUEST = {**BASE, "event_type": "trip_requested", "driver_id": None, "fare": None}
#: Value, expected repairs (None: stays dead), expected zone and fare.
CASES = [
    (json.dumps(BASE), "valid", None, None),
    (json.dumps({**BASE, "note": {"zone": "x"}}), ["fields"], "north", 12.5),
    (json.dumps({**BASE, "zone": " \t North\r\n"}), ["zone"], "north", 12.5),
    (json.dumps({**REQUEST, "zone": "WEST"}), ["zone"], "west", None),
    (json.dumps({**BASE, "fare": "007.250"}), ["fare"], "north", 7.25),
    (json.dumps({**BASE, "fare": "10", "zone": "SOUTH", "x": 1}), ["fare", "fields", "zone"], "south", 10.0),
    (json.dumps({**BASE, "fare": "1" * 400}), None, None, None),
    (json.dumps({**BASE, "fare": "-3"}), None, None, None),
    (json.dumps({**BASE, "fare": "1."}), None, None, None),
    (json.dumps({**REQUEST, "fare": "5"}), None, None, None),
    (json.dumps({**BASE, "zone": "no\"rth]"}), None, None, None),
    (json.dumps({**BASE, "zone": " north"}), None, None, None),
    (json.dumps({**BASE, "event_time": "2026-07-01T10:00:00", "x": 1}), None, None, None),
    (json.dumps(BASE)[:-1] + ', "zone": "north"}', None, None, None),
    (json.dumps([{**BASE, "x": 1}]), None, None, None),
    ("", None, None, None), (None, None, None, None), (b"\xff{}", None, None, None),
]


def test_repairs_and_second_run(spark, tmp_path):
    at = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    rows = [(b"k", v.encode() if isinstance(v, str) else v, "trip-events", 0, i, at, 0, []) for i, (v, *_) in enumerate(CASES)]
    spark.createDataFrame(rows + rows[:5], ENVELOPE).write.parquet(str(tmp_path / "trip_log.parquet"))
    out = scratch_path(spark, "redriven")
    for _ in range(2):
        got = {r["offset"]: r for r in trip_events.dead_letter_redrive(spark, str(tmp_path), out=out).collect()}
        assert sorted(got) == [i for i, c in enumerate(CASES) if c[1] != "valid"]
        for i, r in got.items():
            _, fixes, zone, fare = CASES[i]
            assert (r["status"], r["fixes"], r["zone"], r["fare"]) == ("recovered" if fixes else "dead", fixes, zone, fare), CASES[i]
    assert spark.read.parquet(f"{out}/events").count() == sum(isinstance(c[1], list) for c in CASES)
    dead = spark.read.parquet(f"{out}/dead").where("size(errors) > 0")
    assert dead.count() == 2 * sum(c[1] is None for c in CASES)
