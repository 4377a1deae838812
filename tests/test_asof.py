"""The blocked as-of score join against a brute-force lookup on hand-built rows."""

import datetime as dt
import random

from ridelog.operators.risk import latest_score_asof

BASE = dt.datetime(2026, 7, 1, 0, 0, 0)


def _data():
    r = random.Random(11)
    events, scores = [], []
    eid = 0
    # Account 1 is busy: most events and many scores over three days.
    for acct, n_ev, n_sc in [(1, 600, 40), (2, 30, 3), (3, 20, 0), (4, 15, 1)]:
        times = set()
        for _ in range(n_sc):
            t = BASE + dt.timedelta(seconds=r.randrange(0, 3 * 86400))
            if t not in times:
                times.add(t)
                scores.append((acct, round(r.random(), 6), t, f"v{r.randrange(3)}"))
        for _ in range(n_ev):
            eid += 1
            events.append((eid, acct, BASE + dt.timedelta(seconds=r.randrange(0, 3 * 86400))))
    # An event at exactly a score's time gets that score; one before any score gets nulls.
    scores.append((5, 0.5, BASE + dt.timedelta(hours=5), "v9"))
    events.append((eid + 1, 5, BASE + dt.timedelta(hours=5)))
    events.append((eid + 2, 5, BASE + dt.timedelta(hours=4, minutes=59)))
    # A score carried over empty hours into a later block.
    scores.append((6, 0.25, BASE + dt.timedelta(minutes=1), "v1"))
    events.append((eid + 3, 6, BASE + dt.timedelta(days=2, hours=7)))
    return events, scores


def _brute(events, scores):
    out = []
    for e_id, acct, t in events:
        cands = [s for s in scores if s[0] == acct and s[2] <= t]
        best = max(cands, key=lambda s: s[2]) if cands else None
        out.append((e_id, acct, t, best[1] if best else None, best[2] if best else None,
                    best[3] if best else None))
    return sorted(out)


def test_asof_matches_brute_force(spark):
    events, scores = _data()
    ev = spark.createDataFrame(events, "event_id bigint, account_id bigint, event_time timestamp")
    sc = spark.createDataFrame(scores, "account_id bigint, score double, scored_at timestamp, "
                                       "model_version string")
    got = sorted(tuple(r) for r in latest_score_asof(ev, sc).select(
        "event_id", "account_id", "event_time", "score", "scored_at", "model_version").collect())
    assert got == _brute(events, scores)
