"""Deal documents out to shards of nearly equal size, keeping equal texts together."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm.bins import pack_into
from ridelog.llm.common import numbered, stored

#: Bundles that small groups are gathered in, and parts that an oversized group is cut into.
BUNDLES = 16_384


def pack_groups(sizes: dict[tuple[int, int, int], int], shards: int) -> dict[tuple[int, int, int], int]:
    """The shard of each ``(kind, group, part)`` from its size.

    Kind 2 marks parts of a group that is larger than a fair share: they fill whole shards first, and
    what is left of the group stays together as one item.
    """
    share = -(-sum(sizes.values()) // shards)
    oversized = defaultdict(list)
    for key in sizes:
        if key[0] == 2:
            oversized[key[1]].append(key)
    items, held = [], []
    for key in sorted(k for k in sizes if k[0] < 2):
        items.append(sizes[key])
        held.append([key])
    for group in sorted(oversized):
        filled, keys = 0, []
        for key in sorted(oversized[group]):
            if keys and filled + sizes[key] > share:
                items.append(filled)
                held.append(keys)
                filled, keys = 0, []
            filled += sizes[key]
            keys.append(key)
        items.append(filled)
        held.append(keys)
    return {key: shard for shard, keys in zip(pack_into(items, shards), held) for key in keys}


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document counts its UTF-8 bytes
    plus one (null text: one). Documents with equal texts form an indivisible group; only a group larger
    than a fair share is cut, into as few shards as its size needs. Groups are packed by best-fit
    decreasing under the least capacity that needs no more shards than given. Groups under a 16,384th of
    all bytes are first gathered in as many bundles, so that the number of items has a bound and no group
    passes through one task whole. Repeated rows each get a place; no rows give an empty result.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: ``slot`` counts from 0 without
    gaps in each shard, ``law`` is ``bytes``, and ``grown_shard`` is null, as shards are dealt anew
    when their number changes.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    sized = stored(spark, docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text")), "text-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    groups = sized.groupBy("_text").agg(F.sum("size").alias("_bytes"))
    large = groups.where(F.col("_bytes") * BUNDLES > total)
    # At most one group in 16,384 parts of the total each, so the list of large groups has a bound.
    joined = sized.join(F.broadcast(large), "_text", "left")
    kind = F.when(F.col("_bytes").isNull(), 0).when(F.col("_bytes") * shards <= total, 1).otherwise(2)
    keyed = joined.select(
        "doc_id", "size", "text_crc32", kind.alias("_kind"),
        F.when(kind == 0, F.pmod("_text", F.lit(BUNDLES))).otherwise(F.col("_text")).alias("_group"),
        F.when(kind == 2, F.pmod(F.xxhash64("doc_id"), F.lit(BUNDLES // shards))).otherwise(0).alias("_part"))
    key = ["_kind", "_group", "_part"]
    sizes = {tuple(r[:3]): r[3] for r in keyed.groupBy(*key).agg(F.sum("size")).collect()}
    placed = spark.createDataFrame([(*k, s) for k, s in pack_groups(sizes, shards).items()],
                                   "_kind int, _group long, _part long, shard int")
    dealt = stored(spark, keyed.join(F.broadcast(placed), key).drop(*key), "sharded")
    return (numbered(dealt, "shard", ["doc_id", "text_crc32"], "slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deal the whole ``documents`` table out to 16 shards."""
    return shard_documents(spark.read.parquet(f"{tables}/documents.parquet"))
