"""Operators over record logs: table views, progress, routing and audits.

All of them aggregate with partial (map-side) combining, so a hot key or a
hot partition is pre-aggregated on every executor before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelog.functions.hashing import sha256_mod
from ridelog.operators.sequence import DEFAULT_BLOCK, dense_positions
from ridelog.sources.log import COORDINATE, distinct_records, last_header


def latest_per_partition(log: DataFrame) -> DataFrame:
    """Latest record per (topic, key) in each partition, tombstones included: what a later compaction needs."""
    latest = F.max_by(F.struct("offset", "value", "timestamp"), F.col("offset"))
    return (log.where(F.col("key").isNotNull()).groupBy("topic", "key", "partition").agg(latest.alias("r"))
            .select("topic", "key", "partition", "r.offset", "r.value", "r.timestamp"))


def compact(log: DataFrame) -> DataFrame:
    """Latest record per (topic, key); keys whose latest record is a tombstone go.

    Offsets order records only inside a partition, so each partition's latest
    record per key is found first, and partitions are then compared by record
    timestamp, then partition number.
    """
    latest = F.max_by(F.struct("partition", "offset", "value", "timestamp"), F.struct("timestamp", "partition"))
    return (latest_per_partition(log).groupBy("topic", "key").agg(latest.alias("r"))
            .select("topic", "key", "r.partition", "r.offset", "r.value", "r.timestamp")
            .where(F.col("value").isNotNull()))


def first_per_key(log: DataFrame) -> DataFrame:
    """Winner per key = smallest (partition, offset); ``skipped`` counts the rest."""
    recs = distinct_records(log.where(F.col("key").isNotNull())
                            .select("topic", "key", "partition", "offset", "value"))
    first = F.min_by(F.struct("partition", "offset", "value"), F.struct("partition", "offset"))
    return (recs.groupBy("key").agg(first.alias("w"), F.count(F.lit(1)).alias("n"))
            .select("key", "w.partition", "w.offset", "w.value",
                    (F.col("n") - 1).alias("skipped")))


def partition_sequence(log: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Dense zero-based position of each distinct record inside its partition."""
    coords = log.select(*COORDINATE).dropDuplicates(COORDINATE)
    coords = coords.withColumn("_blk", F.floor(F.col("offset") / block))
    return dense_positions(coords, ["topic", "partition"], ["offset"], ["_blk"]).select(
        *COORDINATE, "position")


def group_positions(progress: DataFrame, group_id: str | None = None) -> DataFrame:
    """Each group's position per (topic, partition): the next_offset of its
    latest commit by committed_at, ties going to the larger next_offset."""
    if group_id is not None:
        progress = progress.where(F.col("group_id") == group_id)
    return progress.groupBy("group_id", "topic", "partition").agg(
        F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("position"))


def log_ends(log: DataFrame) -> DataFrame:
    """Log end offset (largest offset + 1) per (topic, partition)."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))


def consumer_lag(log: DataFrame, progress: DataFrame) -> DataFrame:
    """Lag per group and partition on every topic the group committed on.

    Partitions the group never committed get a null position and a lag equal
    to the log end; commits past the end give a negative lag.
    """
    ends = log_ends(log)
    pos = group_positions(progress)
    group_topics = pos.select("group_id", "topic").distinct()
    return (group_topics.join(ends, "topic")
            .join(pos, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "log_end_offset",
                    F.col("position").alias("committed_offset"),
                    (F.col("log_end_offset") - F.coalesce(F.col("position"), F.lit(0)))
                    .alias("lag")))


def resume_scan(log: DataFrame, progress: DataFrame, group_id: str, topic: str,
                fallback: str = "earliest") -> DataFrame:
    """Records of ``topic`` that ``group_id`` has not consumed yet.

    Partitions with a commit resume at its position. For partitions without
    one, ``earliest`` reads everything, ``latest`` nothing, and ``error``
    fails the job.
    """
    if fallback not in ("earliest", "latest", "error"):
        raise ValueError(f"fallback must be earliest, latest or error, not {fallback!r}")
    recs = distinct_records(log.where(F.col("topic") == topic).select(
        "topic", "partition", "offset", "key", "value", "timestamp"))
    pos = group_positions(progress.where(F.col("topic") == topic), group_id).drop("group_id")
    if fallback == "error":
        uncommitted = (recs.select("topic", "partition").distinct()
                       .join(pos, ["topic", "partition"], "left_anti").limit(1).collect())
        if uncommitted:
            p = uncommitted[0]
            raise RuntimeError(
                f"group {group_id} has no committed offset for {p['topic']}[{p['partition']}]")
    joined = recs.join(pos, ["topic", "partition"], "left")
    if fallback == "earliest":
        keep = F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    else:
        keep = F.col("position").isNotNull() & (F.col("offset") >= F.col("position"))
    return joined.where(keep).select("topic", "partition", "offset", "key", "value", "timestamp")


def unprocessed(log: DataFrame, progress: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Distinct coordinates of ``topic`` not yet below the group's committed offset."""
    coords = log.where(F.col("topic") == topic).select(*COORDINATE).dropDuplicates(COORDINATE)
    pos = group_positions(progress.where(F.col("topic") == topic), group_id).drop("group_id")
    return (coords.join(pos, ["topic", "partition"], "left")
            .where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).select(*COORDINATE))


def commit_positions(processed: DataFrame, group_id: str) -> DataFrame:
    """Progress after processing: largest processed offset + 1 per partition."""
    return processed.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "next_offset")


def unexpected_topics(log: DataFrame, expected: str) -> DataFrame:
    """Sorted distinct topics other than ``expected`` (exact case)."""
    return (log.select("topic").where(F.col("topic") != expected).distinct().orderBy("topic"))


def partition_load(coords: DataFrame) -> DataFrame:
    """Records per (topic, partition) against the topic's mean partition load."""
    per = coords.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    means = per.groupBy("topic").agg(F.avg("records").alias("_mean"))
    return (per.join(F.broadcast(means), "topic")
            .withColumn("load_ratio", F.col("records") / F.col("_mean")).drop("_mean"))


def partition_skew_by_hour(records: DataFrame) -> DataFrame:
    """Per (topic, hour of record timestamp, partition): records, the
    partition's share of the topic's records in that hour, its load against
    the mean load of the partitions present that hour, distinct keys, and
    the hottest key with its count and share of the partition-hour.

    ``records`` holds one row per coordinate with ``key`` and ``timestamp``.
    Both levels are aggregates with map-side combining, so a key holding a
    third of all rows is pre-reduced on every executor; the windows run over
    the small (topic, hour, partition) table only. The hottest key is the
    most frequent one, ties to the smallest key bytes, a null key first.
    """
    per_key = records.groupBy(
        "topic", F.date_trunc("hour", "timestamp").alias("hour"), "partition", "key").agg(
        F.count(F.lit(1)).alias("_n"))
    per_part = per_key.groupBy("topic", "hour", "partition").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("keys"),
        F.min_by(F.struct(F.col("key"), F.col("_n")),
                 F.struct(-F.col("_n"), F.col("key").isNotNull(), F.col("key"))).alias("_top"))
    hour = Window.partitionBy("topic", "hour")
    return per_part.select(
        "topic", "hour", "partition", "records",
        (F.col("records") / F.sum("records").over(hour)).alias("share"),
        (F.col("records") / F.avg("records").over(hour)).alias("load_ratio"),
        "keys", F.col("_top.key").alias("top_key"), F.col("_top._n").alias("top_key_records"),
        (F.col("_top._n") / F.col("records")).alias("top_key_share"))


def key_affinity(log: DataFrame) -> DataFrame:
    """Keys whose records lie on two or more partitions of a topic."""
    recs = log.where(F.col("key").isNotNull()).select(*COORDINATE, "key").dropDuplicates(COORDINATE)
    per_part = recs.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    return (per_part.groupBy("topic", "key")
            .agg(F.sort_array(F.collect_list("partition")).alias("partitions"),
                 F.sum("n").alias("records"))
            .where(F.size("partitions") >= 2))


def redeliveries(log: DataFrame) -> DataFrame:
    """Groups of records with equal (key, value) bytes seen more than once.

    ``copies`` counts distinct coordinates and ``landed_twice`` the extra
    landed rows; the first copy is the smallest (partition, offset).
    """
    recs = log.where(F.col("value").isNotNull()).select(
        "topic", "key", F.sha2(F.col("value"), 256).alias("value_sha256"), "partition", "offset")
    per_coord = recs.groupBy("topic", "key", "value_sha256", "partition", "offset").agg(
        F.count(F.lit(1)).alias("rows"))
    grouped = per_coord.groupBy("topic", "key", "value_sha256").agg(
        F.count(F.lit(1)).alias("copies"), F.sum("rows").alias("rows"),
        F.min(F.struct("partition", "offset")).alias("first"))
    return (grouped.where(F.col("rows") >= 2)
            .select("topic", "key", "value_sha256", "copies",
                    (F.col("rows") - F.col("copies")).alias("landed_twice"),
                    F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset")))


def bucket_moves(keys: DataFrame, n_old: int, n_new: int) -> DataFrame:
    """Bucket of each distinct key under two bucket counts, and whether it moves."""
    return (keys.select("key").distinct()
            .withColumn("bucket_old", sha256_mod(F.col("key"), n_old))
            .withColumn("bucket_new", sha256_mod(F.col("key"), n_new))
            .withColumn("moved", F.col("bucket_old") != F.col("bucket_new")))


def run_of(headers_col: str = "headers"):
    """The record's run: the last ``run-id`` header, as UTF-8 text."""
    return last_header("run-id", headers_col)


def run_counts(log: DataFrame, run: str) -> DataFrame:
    """Records per run value (null included) over distinct coordinates, with
    ``kept`` marking the one run a consumer keeps before decoding."""
    recs = distinct_records(log.select(*COORDINATE, "headers"))
    return (recs.groupBy(run_of().alias("run")).agg(F.count(F.lit(1)).alias("records"))
            .withColumn("kept", F.coalesce(F.col("run") == F.lit(run), F.lit(False))))


def stream_fingerprint(log: DataFrame, block: int = 4096) -> DataFrame:
    """Order-sensitive SHA-256 digest per (topic, partition).

    Each record contributes SHA-256 of its key and value, each after its length
    (``-`` for null), so null, empty and shifted bytes differ. Digests are
    chained in order inside blocks of ``block`` records, block digests inside
    super-blocks, and super-block digests per partition, so no level gathers
    more than a bounded list except the last (partition records / block^2
    entries). Blocks go by position, not offset: equal streams give equal
    digests wherever they lie; a changed, missing, extra or reordered record
    changes the digest.
    """
    recs = distinct_records(log.select(*COORDINATE, "key", "value"))
    part = lambda c: F.concat(F.encode(F.coalesce(F.octet_length(c).cast("string"), F.lit("-")), "UTF-8"),
                              F.lit(b":"), F.coalesce(F.col(c), F.lit(b"")))
    hashed = recs.select("topic", "partition", "offset", F.sha2(F.concat(part("key"), part("value")), 256).alias("h"),
                         F.floor(F.col("offset") / DEFAULT_BLOCK).alias("_blk"))
    h = dense_positions(hashed, ["topic", "partition"], ["offset"], ["_blk"], "position").withColumn(
        "b1", F.floor(F.col("position") / block))

    def chain(df, group, order):
        return df.groupBy(*group).agg(
            F.sort_array(F.collect_list(F.struct(order, "h"))).alias("_l"),
            F.count(F.lit(1)).alias("_n")).select(
            *group, F.sha2(F.concat_ws("", F.transform("_l", lambda x: x["h"])), 256).alias("h"),
            "_n")

    l1 = chain(h, ["topic", "partition", "b1"], "position").withColumn(
        "b2", F.floor(F.col("b1") / block))
    counts = h.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    l2 = chain(l1, ["topic", "partition", "b2"], "b1")
    top = chain(l2, ["topic", "partition"], "b2").drop("_n")
    return top.join(counts, ["topic", "partition"]).select(
        "topic", "partition", "records", F.col("h").alias("digest"))


def shared_coordinates(first: DataFrame, resumed: DataFrame, fail: bool = True) -> DataFrame:
    """Coordinates that two passes of a group both read; with ``fail``, any such row raises an error."""
    both = first.join(resumed, COORDINATE, "left_semi")
    if fail and (row := both.first()):
        raise RuntimeError(f"both passes read {row['topic']}[{row['partition']}]@{row['offset']}")
    return both
