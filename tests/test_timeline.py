"""Trip table, double bookings, abandoned trips, estimate accuracy and retry chains: reference SQL and made-up cases."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from ridelog.operators import timeline as T
from ridelog.operators.deliveries import retry_chains
from ridelog.operators.trips import out_of_order_trips
from ridelog.plans import benchmarks, timeline
from tests.conftest import tables_dir
from tests.oracle import assert_same, duck

T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
CASES = [
    (timeline.trip_timeline, timeline.TRIP_TIMELINE_SQL), (timeline.driver_double_booking, timeline.DOUBLE_BOOKING_SQL),
    (timeline.cancellation_funnel, timeline.ABANDONED_TRIPS_SQL), (timeline.estimate_accuracy, timeline.ESTIMATE_ACCURACY_SQL),
    (benchmarks.delivery_retry_chains, benchmarks.RETRY_CHAINS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_double_bookings_match_a_count_per_second(spark):
    r = random.Random(7)
    trips = [("busy" if r.random() < 0.7 else f"d{r.randint(1, 6)}", a, a + r.randint(0, 90)) for a in (r.randint(0, 4000) for _ in range(250))]
    trips += [("touch", 0, 10), ("touch", 10, 20), (None, 0, 10), (None, 0, 10), ("back", 20, 10), ("back", 0, 30)]
    frame = spark.createDataFrame([(d, at(a), at(b)) for d, a, b in trips], "driver_id string, matched_at timestamp, completed_at timestamp")
    open_trips, count = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for d, a, b in trips:
        if d and b > a:
            count[d] += 1
            for second in range(a, b):
                open_trips[d][second] += 1
    expected = {(d, count[d], max(o.values()), float(sum(n > 1 for n in o.values())), at(min(s for s, n in o.items() if n > 1)))
                for d, o in open_trips.items() if max(o.values()) > 1}
    got = T.double_bookings(frame, block_seconds=100).collect()
    assert {(*r[:4], r[4].astimezone(dt.timezone.utc)) for r in got} == expected and len(got) == len(expected)


def test_double_bookings_read_the_log_once(spark, tables):
    """The sweep works on moments that were written, so it does not check the log again."""
    found = timeline.driver_double_booking(spark, tables)
    assert found.inputFiles() and not [f for f in found.inputFiles() if "trip_log" in f]


def test_stored_order_is_found_from_one_pass(spark, tmp_path):
    """Copies of a rank, ranks on several partitions and trips with one stage; the input is made once."""
    stored = {"a": [(0, 1, "x"), (0, 2, "y")], "b": [(0, 3, "y"), (1, 0, "x"), (1, 1, "y")], "c": [(0, 4, "x"), (0, 5, "x")], "d": [(1, 9, "x"), (0, 9, "y")]}
    events = spark.createDataFrame([(t, *e) for t, rows in stored.items() for e in rows], "trip_id string, partition int, offset long, event_type string")
    events.write.parquet(f"{tmp_path}/events")
    found = out_of_order_trips(spark.read.parquet(f"{tmp_path}/events"), {"x": 1, "y": 2}, f"{tmp_path}/out")
    assert sorted((r["trip_id"], r["stored_ranks"]) for r in found.collect()) == [("b", [2, 1, 2]), ("d", [2, 1])]
    assert not [f for f in found.inputFiles() if "/events/" in f]


def test_retry_chains_cross_blocks(spark):
    r = random.Random(9)
    rows = [(i, "run", r.choice(["hot", "hot", "b", "B"]), at(r.randint(0, 3000)), r.choice(["failed", "failed", "delivered", None, "lost"]),
             r.choice(["x", "y", None])) for i in range(400)]
    frame = spark.createDataFrame([(i, run, key, t, t + dt.timedelta(seconds=1), s, e) for i, run, key, t, s, e in rows + rows[:50]],
                                  "attempt_id long, run_id string, key string, sent_at timestamp, resolved_at timestamp, status string, error string")
    expected = set()
    for key in ("hot", "b", "B"):
        chain = []
        for row in [*sorted((x for x in rows if x[2] == key), key=lambda x: (x[3], x[0])), None]:
            if chain and (row is None or chain[-1][4] != "failed"):
                if len(chain) > 1:
                    end = chain[-1][4] if chain[-1][4] in ("delivered", "failed") else "unresolved"
                    expected.add((key, chain[0][0], len(chain), end, tuple(sorted({x[5] for x in chain if x[4] == "failed" and x[5]}))))
                chain = []
            chain.append(row)
    got = retry_chains(frame, block_seconds=40).collect()
    assert {(g.key, g.first_attempt_id, g.attempts, g.outcome, tuple(g.errors)) for g in got} == expected and len(got) == len(expected)
