"""Compare a Spark result with DuckDB running reference SQL on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["trip_log", "framed_log", "schema_registry", "group_progress", "member_assignments",
          "delivery_log", "batch_measurements", "request_lines", "trip_created", "trip_estimates",
          "trip_pings", "account_activity", "delivery_attempts", "ride_estimates"]


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, places)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df, cols, places=6):
    return sorted((tuple(_norm(r[c], places) for c in cols) for r in df.select(*cols).collect()),
                  key=repr)


def sql_rows(con, sql, cols, places=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i], places) for i in idx) for r in res.fetchall()), key=repr)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql, cols=None, places=3):
    """Equal bags of rows; floats match to a relative 1e-9 or an absolute 1e-6."""
    cols = cols or df.columns
    got = rows_of(df, cols, 12)
    want = sql_rows(con, sql, cols, 12)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    def key(r):
        return repr(tuple(_norm(x, places) for x in r))

    got, want = sorted(got, key=key), sorted(want, key=key)
    for a, b in zip(got, want):
        assert _close(a, b), f"Spark {a} != SQL {b}"
