"""Route rules computed in time blocks against a brute-force pass per trip."""

import datetime as dt
import math
import random

import pytest

from ridelog.operators import risk

T0 = dt.datetime(2026, 7, 1, 12, 0, 0)


def _pings():
    r = random.Random(5)
    rows = []
    # One busy trip and several small ones; speeds are often zero so stop runs
    # cross block edges, and positions sometimes leap so jumps do too.
    for trip, n in [("busy", 800), ("t1", 40), ("t2", 25), ("t3", 3)]:
        t, lat, lon = 0, 37.0, -122.0
        for _ in range(n):
            t += r.choice([1, 5, 10, 30, 45])
            moving = r.random() < 0.4
            if moving:
                lat += r.choice([0.0001, 0.0003, 0.02])
            rows.append((trip, T0 + dt.timedelta(seconds=t), lat, lon, 8.0 if moving else 0.0))
    rows.append(("t2", T0 + dt.timedelta(seconds=3), None, None, 0.0))
    rows.append(rows[5])  # an exact copy
    return rows


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371008.8 * math.asin(math.sqrt(a))


def _brute(rows):
    out = {}
    by_trip = {}
    for x in set(rows):
        if x[2] is not None:
            by_trip.setdefault(x[0], []).append(x)
    for trip, ps in by_trip.items():
        ps.sort(key=lambda x: (x[1], x[2], x[3], x[4]))
        jumps, jump_t, stops, stop_t = 0, None, 0, None
        run = None
        for i, x in enumerate(ps):
            if i:
                y = ps[i - 1]
                secs = (x[1] - y[1]).total_seconds()
                d = _hav(y[2], y[3], x[2], x[3])
                if (d / secs > 70.0) if secs > 0 else d > 0:
                    jumps, jump_t = jumps + 1, x[1]
            if x[4] == 0:
                run = run or [x[1], x[1]]
                run[1] = x[1]
            if x[4] != 0 or i == len(ps) - 1:
                if run and (run[1] - run[0]).total_seconds() >= 120:
                    stops, stop_t = stops + 1, max(stop_t or run[1], run[1])
                if x[4] != 0:
                    run = None
        if jumps or stops:
            reasons = sorted((["jump"] if jumps else []) + (["long_stop"] if stops else []))
            ev = max(t for t in (jump_t, stop_t) if t is not None)
            out[trip] = (min(1.0, 0.6 * stops + 0.4 * jumps), reasons, ev)
    return out


@pytest.mark.parametrize("block", [30, 3600])
def test_blocked_route_rules_match_brute_force(spark, block):
    rows = _pings()
    df = spark.createDataFrame(rows, "trip_id string, event_time timestamp, lat double, lon double, "
                                     "speed_mps double")
    got = {r["subject_id"]: (r["score"], r["reasons"], r["evidence_time"])
           for r in risk.route_risk(df, block_seconds=block).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    for k, (score, reasons, ev) in want.items():
        assert got[k][0] == pytest.approx(score)
        assert got[k][1] == reasons
        assert got[k][2] == ev
