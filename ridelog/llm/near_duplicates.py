"""Near-duplicate documents by SimHash fingerprints, found through the anchors of a covering code."""

from __future__ import annotations

import sys
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm import common
from ridelog.llm.common import stored
from ridelog.session import ship_by_value

HASH_SEED = 42
#: Shingles hashed at a time, so that a very long text needs little memory.
SHINGLES_AT_ONCE = 1 << 16
#: Buckets up to this size are compared by shifting the whole column; larger ones one by one.
SMALL_BUCKET = 8

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, each as often as it occurs."""
    from xxhash import xxh64_digest

    words = text.lower().split()
    if not words:
        return 0
    width, total = min(shingle, len(words)), len(words) - min(shingle, len(words)) + 1
    ones = np.zeros((8, 8), dtype=np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        part = words[at:at + SHINGLES_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), dtype=np.uint8).reshape(-1, 8)
        for i in range(8):
            ones[i] += np.bincount(hashes[:, i], minlength=256) @ _BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > total).tobytes(), "big", signed=True)


def _fingerprints(batches, shingle: int):
    for batch in batches:
        marks = [fingerprint(text, shingle) for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": np.array(marks, dtype=np.int64)})


def anchored(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Copy each fingerprint to the anchors near it: rows ``(anchor, fingerprint)``.

    The 64 bits are cut into ``distance + 1`` blocks and looked at through windows of two neighbouring
    blocks. Each differing bit lies in two windows, so with at most ``distance`` of them some window has
    at most one. In each window the anchors are the words of a Hamming code, whose covering radius is
    one: of two fingerprints that differ there in one bit, the first is within one bit of an anchor and
    the second within two bits of the same. So copies go to all anchors within two bits.
    """
    blocks = distance + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    spread = []
    for i in range(blocks if blocks > 2 else 1):
        bits = sorted({b for k in (i, (i + 1) % blocks) for b in range(edges[k], edges[k + 1])})
        checks = len(bits).bit_length()
        masks = [sum(1 << b for n, b in enumerate(bits, 1) if n >> k & 1) for k in range(checks)]
        window = sum(1 << b for b in bits)
        spread.append(F.struct(F.lit(i).alias("window"), F.lit(_signed(window)).alias("mask"),
                               F.array(*(F.lit(0 if n == 0 else _signed(1 << bits[n - 1])).cast("long") for n in range(len(bits) + 1))).alias("flips"),
                               _syndrome(masks).alias("syndrome")))
    each = fingerprints.select("fingerprint", F.explode(F.array(*spread)).alias("w")).select("fingerprint", "w.*")
    # Flipping bits i and j leads to an anchor when their numbers combine to the syndrome (0: no flip).
    # The code is longer than the window: bits after it are zero in every fingerprint, and an anchor
    # that has two of them is nobody's nearest.
    pairs = each.select("fingerprint", "window", "mask", "flips", "syndrome", F.posexplode("flips").alias("i", "flip"))
    i, j = F.col("i"), F.col("i").bitwiseXOR(F.col("syndrome"))
    beyond = j >= F.size("flips")
    near = pairs.where((j > i) | ((i == 0) & (j == 0)))
    other = F.when(beyond, F.lit(0).cast("long")).otherwise(F.col("flips")[F.when(beyond, 0).otherwise(j)])
    anchor = F.col("fingerprint").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).bitwiseXOR(other)
    return near.select(F.xxhash64("window", anchor, F.when(beyond, j).otherwise(0)).alias("anchor"), "fingerprint")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _syndrome(masks: list[int]) -> Column:
    """Parity checks of a fingerprint's window: the number of the bit that leads to the nearest anchor."""
    checks = [F.shiftleft(F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(_signed(m)))).bitwiseAND(F.lit(1)), k)
              for k, m in enumerate(masks)]
    total = checks[0]
    for c in checks[1:]:
        total = total + c
    return total.cast("int")


def bit_distance(a: np.ndarray, b) -> np.ndarray:
    """Number of differing bits; counted unsigned, as numpy drops the sign of signed integers."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def bucket_links(marks: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of one bucket which chains of near ones connect.

    A found fingerprint leaves the bucket at once, so a dense bucket yields one link each, not all pairs.
    """
    rest, left, right = np.unique(marks), [], []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            mark = reached.pop()
            near = bit_distance(rest, mark) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), mark))
                right.append(found)
                reached.extend(found)
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links(batches, distance: int):
    """Links within each run of equal anchors of a sorted partition."""
    def found(anchors, marks):
        starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        sizes = np.diff(np.r_[starts, len(anchors)])
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        left, right = [], []
        for step in range(1, SMALL_BUCKET):
            a, b = marks[:-step], marks[step:]
            near = (anchors[:-step] == anchors[step:]) & small[step:]
            at = np.flatnonzero(near)
            at = at[bit_distance(a[at], b[at]) <= distance]
            left.append(a[at])
            right.append(b[at])
        for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
            a, b = bucket_links(marks[start:start + size], distance)
            left.append(a)
            right.append(b)
        return pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)}).drop_duplicates()

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        anchors, marks = batch["anchor"].to_numpy(), batch["fingerprint"].to_numpy()
        if not len(anchors):
            continue
        if held and held[-1][0][-1] == anchors[-1]:  # still in one bucket
            held.append((anchors, marks))
            continue
        last = np.searchsorted(anchors, anchors[-1])
        held.append((anchors[:last], marks[:last]))
        yield found(*(np.concatenate(x) for x in zip(*held)))
        held = [(anchors[last:], marks[last:])]
    if held:
        yield found(*(np.concatenate(x) for x in zip(*held)))


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)``: rows ``(node, root)``, without the roots themselves.

    Rounds of large-star and small-star: each node's neighbours are tied to the least of them, until
    every component is a star. Each round is stored, and only its digest reaches the driver.
    """
    def least(pairs: DataFrame) -> DataFrame:
        near = pairs.groupBy("u").agg(F.min("v").alias("m"))
        return pairs.join(near.select("u", F.least("u", "m").alias("m")), "u")

    edges = stored(spark, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    digest = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    before = digest(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        tied = least(large)
        small = tied.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        edges = stored(spark, small, "links")
        after = digest(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by chains of small bit distances.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text is lower-cased (A-Z), cut
    into words at ASCII white space and hashed in shingles of ``shingle`` words (fewer words: one
    shingle of them all). A text without words, or null, has fingerprint zero and is linked like any
    other. Fingerprints that differ in at most ``distance`` bits are linked; links run between distinct
    fingerprints, so copies add none. Repeated rows stay; no rows give an empty result.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``: the least ``doc_id`` of the
    group, null if no member has one.
    """
    spark = docs.sparkSession
    ship_by_value(common, sys.modules[__name__])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    marked = stored(spark, texts.mapInPandas(partial(_fingerprints, shingle=shingle), "doc_id long, fingerprint long"), "fingerprints")
    distinct = stored(spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = (anchored(distinct, distance).repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(partial(_links, distance=distance), "a long, b long"))
    roots = smallest_reachable(spark, links)
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def distinct_documents(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each near-duplicate group, the one with the least ``doc_id``, with all its columns.

    Groups hold rows, not ids: different texts that share a ``doc_id`` each stay, and copies without one
    are copies like any other. A row without a ``doc_id`` stays only if no member of its group has one.
    """
    # Stored, as a row's number may differ when it is computed again.
    rows = stored(docs.sparkSession, docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle, distance)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    least = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("_row")))
    first = members.groupBy("component_id").agg(least.alias("_least")).select("_least._row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
