"""Fixity audit of web archives: find where two replicas differ without comparing all records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.llm.common import stored

#: Bytes of an archive under one lowest branch, and branches under the next higher one.
RANGE_BYTES, FAN_OUT = 1 << 16, 16


def record_hashes(records: DataFrame) -> DataFrame:
    """SHA-256 of each record, with its place: ``archive, offset, size, digest``."""
    return records.select("archive", F.col("offset").cast("long").alias("offset"), F.octet_length("record").cast("long").alias("size"),
                          F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"))


def branches(children: DataFrame, place: str, width: int) -> DataFrame:
    """Hash the children of each branch in the order of their place.

    A branch covers a fixed range of offsets, so a lost record changes one branch per level, not all
    that follow it.
    """
    inner = F.array_sort(F.collect_list(F.struct(F.col(place).alias("place"), F.col("digest").alias("digest"))))
    return (children.groupBy("archive", F.floor(F.col(place) / width).cast("long").alias("branch"))
            .agg(F.sha2(F.array_join(F.transform(inner, lambda c: F.concat_ws(":", c["place"].cast("string"), c["digest"])), "\n"), 256).alias("digest")))


def differing(left: DataFrame, right: DataFrame, keys: list[str], value: str = "digest") -> DataFrame:
    """Keys that only one side has, or whose values differ."""
    pair = left.select(*keys, F.col(value).alias("_left")).join(right.select(*keys, F.col(value).alias("_right")), keys, "full")
    return pair.where(~F.col("_left").eqNullSafe(F.col("_right")))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate the records in which a replica of web archives differs from the original.

    Both need ``archive``, ``offset`` (of the record in its archive file) and ``record`` (its bytes); other
    columns are ignored. Each archive's records are hashed into a Merkle tree over ranges of offsets.
    Roots are compared first, and only the branches below a differing one are read further. Null records
    count as empty; a row that repeats must repeat in both; rows without archive or offset are left
    out; equal or empty replicas give no rows.

    Returns ``archive, offset, state`` (``changed``, ``missing`` or ``extra`` in the replica),
    ``original_size`` and ``replica_size``.
    """
    spark = original.sparkSession
    placed = "archive is not null and offset is not null"
    leaves = [stored(spark, record_hashes(side).where(placed), "record-hashes") for side in (original, replica)]
    levels = [[stored(spark, branches(side, "offset", RANGE_BYTES), "branches") for side in leaves]]
    last = max(side.agg(F.max("branch")).first()[0] or 0 for side in levels[0])
    while last:
        levels.append([branches(side, "branch", FAN_OUT) for side in levels[-1]])
        last //= FAN_OUT
    suspects = differing(*levels[-1], ["archive", "branch"]).select("archive", "branch")
    for level in reversed(levels[:-1]):
        parent = suspects.select("archive", F.col("branch").alias("parent"))
        below = [side.withColumn("parent", F.floor(F.col("branch") / FAN_OUT).cast("long")).join(parent, ["archive", "parent"], "left_semi") for side in level]
        suspects = differing(*below, ["archive", "branch"]).select("archive", "branch")
    suspects = stored(spark, suspects, "differing-branches")
    below = []
    for side in leaves:
        ranged = side.withColumn("branch", F.floor(F.col("offset") / RANGE_BYTES).cast("long")).join(suspects, ["archive", "branch"], "left_semi")
        # Records that share a place are compared together.
        below.append(ranged.groupBy("archive", "offset").agg(F.concat_ws(",", F.array_sort(F.collect_list("digest"))).alias("digest"), F.sum("size").alias("size")))
    left, right = (side.select("archive", "offset", F.struct("digest", "size").alias("held")) for side in below)
    found = differing(left, right, ["archive", "offset"], "held")
    state = F.when(F.col("_right").isNull(), "missing").when(F.col("_left").isNull(), "extra").otherwise("changed")
    return found.select("archive", "offset", state.alias("state"), F.col("_left.size").alias("original_size"), F.col("_right.size").alias("replica_size"))
