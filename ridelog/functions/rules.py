"""Contract rules as Spark columns.

A rule set yields ``errors array<struct<location,type,message>>``; an empty
array means the row passed. Rules that evaluate to null never pass silently:
every check is wrapped so that null means "failed".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

VIOLATION = StructType([
    StructField("location", StringType()),
    StructField("type", StringType()),
    StructField("message", StringType()),
])

def empty_errors() -> Column:
    """An empty violation array."""
    return F.array().cast(ArrayType(VIOLATION))


def violation(location: str | Column, vtype: str, message: str | Column) -> Column:
    loc = F.lit(location) if isinstance(location, str) else location
    msg = F.lit(message) if isinstance(message, str) else message
    return F.struct(loc.alias("location"), F.lit(vtype).alias("type"), msg.alias("message"))


def fail_if(cond: Column, location: str | Column, vtype: str, message: str | Column) -> Column:
    """A violation when ``cond`` is true; null (dropped later) otherwise."""
    return F.when(F.coalesce(cond, F.lit(False)), violation(location, vtype, message))


def collect_errors(*checks: Column) -> Column:
    """Array of the violations that fired, in rule order.

    Lists of none or one are joined, as Spark interprets whatever stands inside a filter over an array
    row by row instead of compiling it.
    """
    return F.concat(empty_errors(), *[F.when(c.isNotNull(), F.array(c)).otherwise(empty_errors()) for c in checks]).cast(ArrayType(VIOLATION))


def full_match(col: Column, pattern: str) -> Column:
    """Whole-string regex match (anchored with \\A and \\z, so no trailing newline)."""
    return col.rlike(r"\A(?:" + pattern + r")\z")


def not_nan(col: Column) -> Column:
    return ~F.isnan(col)
