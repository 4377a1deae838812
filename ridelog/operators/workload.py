"""How much of a log each member of a consumer group had to handle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.sources.log import COORDINATE, distinct_records

PLACE = ["topic", "partition", "work_date"]


def member_workload(records: DataFrame, assignments: DataFrame) -> DataFrame:
    """Records that arrived per group, day and member while the member held their partition.

    ``records`` are log records; copies count once. A member holds a partition from ``assigned_at`` until before
    ``revoked_at``, or for good. A row without a member covers what nobody in the group held. ``shared`` counts
    records that another member held too, so shares of a day can add up to more than 1.

    Members never meet records. Within a day, the times at which assignments to a partition begin or end cut it
    into stretches that a member holds as a whole; records are counted per stretch first, however busy the
    partition is.
    """
    records = distinct_records(records.select(*COORDINATE, "timestamp", F.coalesce(F.length("value"), F.lit(0)).alias("_size")))
    ends = assignments.select("topic", "partition", F.explode(F.array("assigned_at", "revoked_at")).alias("_at")).where("_at is not null")
    cuts = ends.groupBy("topic", "partition", F.to_date("_at").alias("work_date")).agg(F.collect_set("_at").alias("_cuts"))
    begun = F.array_max(F.filter("_cuts", lambda t: t <= F.col("timestamp")))
    stretches = (records.join(assignments.select("topic").distinct(), "topic", "left_semi")
                 .select("topic", "partition", "timestamp", F.to_date("timestamp").alias("work_date"), "_size")
                 .join(cuts, PLACE, "left")
                 .groupBy(*PLACE, F.coalesce(begun, F.col("work_date").cast("timestamp")).alias("_from"))
                 .agg(F.count("*").alias("_n"), F.sum("_size").alias("_bytes")))
    last = records.agg(F.to_date(F.max("timestamp")).alias("_last"))
    # An assignment meets only the days that it covers, up to the last record's.
    first_day, last_day = F.to_date("assigned_at"), F.least(F.to_date("revoked_at"), F.col("_last"))
    spans = assignments.join(F.broadcast(last), how="left").where(first_day <= last_day).withColumn("work_date", F.explode(F.sequence(first_day, last_day)))
    holds = (F.col("assigned_at") <= F.col("_from")) & (F.col("revoked_at").isNull() | (F.col("revoked_at") > F.col("_from")))
    held = (stretches.join(spans.select("group_id", "member_id", "assigned_at", "revoked_at", *PLACE), PLACE).where(holds)
            .groupBy("group_id", *PLACE, "_from", "_n", "_bytes").agg(F.collect_set("member_id").alias("_members")))
    work = ["group_id", "work_date"]
    members = (held.withColumn("member_id", F.explode("_members")).groupBy(*work, "member_id")
               .agg(F.sum("_n").alias("records"), F.sum("_bytes").alias("value_bytes"),
                    F.sum(F.when(F.size("_members") > 1, F.col("_n")).otherwise(0)).alias("shared")))
    per_topic = stretches.groupBy("topic", "work_date").agg(F.sum("_n").alias("_n"), F.sum("_bytes").alias("_bytes"))
    totals = (assignments.select("group_id", "topic").distinct().join(per_topic, "topic")
              .groupBy(*work).agg(F.sum("_n").alias("_all"), F.sum("_bytes").alias("_all_bytes")))
    taken = held.groupBy(*work).agg(F.sum("_n").alias("_n"), F.sum("_bytes").alias("_bytes"))
    alone = (totals.join(taken, work, "left").select(
        *work, F.lit(None).cast("string").alias("member_id"), (F.col("_all") - F.coalesce("_n", F.lit(0))).alias("records"),
        (F.col("_all_bytes") - F.coalesce("_bytes", F.lit(0))).alias("value_bytes"), F.lit(0).cast("bigint").alias("shared")).where("records > 0"))
    return (members.unionByName(alone).join(totals, work)
            .select("group_id", "work_date", "member_id", "records", "value_bytes", "shared", (F.col("records") / F.col("_all")).alias("share")))
