"""Consumer-group partition assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.functions.timefmt import seconds_between


def overlapping_assignments(spans: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Pairs of assignments of one (group, topic, partition) to different
    members whose spans [assigned_at, revoked_at) overlap.

    A range join by time buckets: each span is listed under every bucket it
    covers, pairs are formed only inside a shared bucket, and each pair is
    kept once, in the bucket where the overlap begins. Open spans run to the
    last time seen in the table.
    """
    keys = ["group_id", "topic", "partition"]
    horizon = spans.agg(F.max(F.greatest("assigned_at", F.coalesce("revoked_at", "assigned_at")))
                        .alias("_h"))
    s = spans.join(F.broadcast(horizon), how="left").select(
        *keys, "assignment_id", "member_id", "assigned_at", "revoked_at",
        F.coalesce("revoked_at", "_h").alias("_end"))
    b = F.floor(F.unix_seconds("assigned_at") / bucket_seconds)
    e = F.floor(F.unix_seconds("_end") / bucket_seconds)
    s = s.withColumn("_b", F.explode(F.sequence(b, F.greatest(b, e))))
    a = s.select(*keys, "_b", *[F.col(c).alias(f"a_{c}") for c in
                                ("assignment_id", "member_id", "assigned_at", "revoked_at")])
    o = s.select(*keys, "_b", *[F.col(c).alias(f"b_{c}") for c in
                                ("assignment_id", "member_id", "assigned_at", "revoked_at")])
    start = F.greatest("a_assigned_at", "b_assigned_at")
    a_end, b_end = F.col("a_revoked_at"), F.col("b_revoked_at")
    end = F.least(a_end, b_end)  # least ignores nulls: an open span ends with the other
    overlaps = ((F.col("a_assignment_id") < F.col("b_assignment_id"))
                & (F.col("a_member_id") != F.col("b_member_id"))
                & (a_end.isNull() | (F.col("b_assigned_at") < a_end))
                & (b_end.isNull() | (F.col("a_assigned_at") < b_end)))
    pairs = (a.join(o, [*keys, "_b"]).where(overlaps)
             .where(F.col("_b") == F.floor(F.unix_seconds(start) / bucket_seconds)))
    return pairs.select(
        *keys, F.col("a_assignment_id").alias("first_assignment_id"),
        F.col("b_assignment_id").alias("second_assignment_id"),
        F.when(a_end.isNull() & b_end.isNull(), F.lit(None).cast("double"))
        .otherwise(seconds_between(end, start)).alias("overlap_seconds"))
