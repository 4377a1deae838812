"""Steps that several corpus operators share."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelog.session import scratch_path

#: Rows that one task numbers at most, before the session's own partition count is used instead.
BLOCK_ROWS = 1_000_000

#: ASCII white space that separates words.
SPACES = b"\t\n\v\f\r "


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared scratch folder and read them back.

    What follows is computed from the files, so a lost executor costs no earlier work.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_residue(column: str, modulus: int) -> Column:
    """CRC-32 of the id's decimal text, modulo a number: a stable split of the rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def in_hash_order(column: str, limit: int):
    """Take at most ``limit`` rows in order of a hash of the id: a repeatable sample spread over all rows.

    Rows that can't be among them are left out first, as sorting with a limit gathers up to ``limit`` rows
    of every partition in one place. Hashes are spread evenly, so twice the wanted share holds enough.
    """
    def sample(df: DataFrame) -> DataFrame:
        place, share = F.xxhash64(column), min(1.0, (2 * limit + 1_000) / max(df.count(), 1))
        return df.where(place <= min(int(share * (1 << 64)) - (1 << 63), (1 << 63) - 1)).orderBy(place, column).limit(limit)

    return sample


def highest(rows: DataFrame, by: str, limit: int, then: str) -> DataFrame:
    """The ``limit`` rows with the highest values of ``by``, zero or more (ties: the least ``then``). Rows are read twice.

    Values are first counted in levels an eighth of a doubling apart, and only levels that are needed are sorted.
    """
    level, missing, least = F.floor(8 * F.log2(F.greatest(F.col(by), F.lit(1e-9)))), limit, None
    for row in sorted(rows.groupBy(level.alias("level")).count().collect(), reverse=True):
        least, missing = row["level"], missing - row["count"]
        if missing <= 0:
            break
    return rows.where(F.lit(True) if least is None else level >= least).orderBy(F.desc(by), then).limit(limit)


def numbered(rows: DataFrame, group: str, order: list[str], position: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Each group is dealt over many blocks, each block is numbered on its own, and the sizes of
    a group's earlier blocks are added, so no task needs to hold a large group. ``rows`` are read
    twice and should be stored.
    """
    spark = rows.sparkSession
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // BLOCK_ROWS + 1)
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "_block").count()
    before = sizes.select(group, "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy(group, "_block").orderBy(*order)
    return (dealt.withColumn("_own", F.row_number().over(own) - 1)
            .join(before, [group, "_block"])
            .withColumn(position, (F.col("_own") + F.col("_before")).cast("long"))
            .drop("_own", "_before", "_block"))


def slices(texts: list, size: int = 1 << 22):
    """Cut a batch into runs of texts of bounded total length: start and end of each; a longer text stands alone."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > size:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def cut_at_blanks(text: bytes, size: int = 1 << 20):
    """Parts of a text of about ``size`` bytes, cut where a blank stands; a longer run without one stays whole."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def crc32(data: bytes) -> int:
    """Unsigned CRC-32."""
    return zlib.crc32(data)


def sigmoid(x):
    """Logistic function that does not overflow."""
    return 0.5 * (1 + np.tanh(np.asarray(x, dtype=float) / 2))
