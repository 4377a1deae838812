"""Time rendering in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_iso(ts: Column) -> Column:
    """ISO-8601 UTC text ending in Z, with .SSS only when milliseconds are non-zero.

    Assumes the session time zone is UTC (see ``ridelog.session.use_utc``).
    """
    millis = F.unix_millis(ts) % 1000
    return F.when(ts.isNull(), F.lit(None)).when(
        millis == 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")).otherwise(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))


def utc_date(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, e.g. Friday."""
    return F.date_format(ts, "EEEE")


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
