"""Dense numbering and consecutive-pair checks that scale past one task.

A window partitioned only by (topic, partition) puts a whole log partition in
one task, and one partition may hold a third of all rows. Instead rows are cut
into blocks of bounded size; each block is numbered by its own window, and a
small table of per-block counts gives every block its starting number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.sources.sinks import write_table

DEFAULT_BLOCK = 1 << 20


def dense_positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
                    block_cols: list[str], out: str = "position") -> DataFrame:
    """Add ``out`` = zero-based rank of each row inside its group, by order_cols.

    ``block_cols`` must be a coarsening of the order (rows of an earlier block
    sort before rows of a later block) and bound the rows per block.
    """
    counts = df.groupBy(*group_cols, *block_cols).agg(F.count(F.lit(1)).alias("_n"))
    w_blocks = (Window.partitionBy(*group_cols).orderBy(*block_cols)
                .rowsBetween(Window.unboundedPreceding, -1))
    bases = counts.withColumn("_base", F.coalesce(F.sum("_n").over(w_blocks), F.lit(0))).drop("_n")
    w_rows = Window.partitionBy(*group_cols, *block_cols).orderBy(*order_cols)
    numbered = df.withColumn("_r", F.row_number().over(w_rows) - 1)
    return (numbered.join(bases, [*group_cols, *block_cols])
            .withColumn(out, (F.col("_base") + F.col("_r")).cast("bigint"))
            .drop("_base", "_r", *[c for c in block_cols if c.startswith("_")]))


def overall_rank(df: DataFrame, order_cols: list[str], path: str, out: str = "rank") -> DataFrame:
    """Add ``out`` = one-based rank of each row among all rows, by ``order_cols``.

    Rows are written to ``path`` in ranges of the whole order, then numbered range by range. Many rows
    with an equal first column are spread over several ranges by the columns after it.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = write_table(df.repartitionByRange(ranges, *order_cols).withColumn("_range", F.spark_partition_id()), path)
    return dense_positions(cut, [], order_cols, ["_range"], out).withColumn(out, F.col(out) + 1)


def offset_gaps(coords: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Gaps between consecutive offsets of each (topic, partition).

    Inside a block a lag window finds gaps; across blocks the last offset of
    the previous non-empty block is compared with the first of the next.
    """
    keyed = coords.select("topic", "partition", "offset").withColumn(
        "_blk", F.floor(F.col("offset") / block))
    w = Window.partitionBy("topic", "partition", "_blk").orderBy("offset")
    inner = (keyed.withColumn("_prev", F.lag("offset").over(w))
             .where(F.col("offset") - F.col("_prev") > 1)
             .select("topic", "partition", F.col("_prev").alias("a"), F.col("offset").alias("b")))
    edges = keyed.groupBy("topic", "partition", "_blk").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wb = Window.partitionBy("topic", "partition").orderBy("_blk")
    across = (edges.withColumn("_prev_hi", F.lag("hi").over(wb))
              .where(F.col("lo") - F.col("_prev_hi") > 1)
              .select("topic", "partition", F.col("_prev_hi").alias("a"), F.col("lo").alias("b")))
    return (inner.unionByName(across)
            .select("topic", "partition",
                    (F.col("a") + 1).alias("gap_start"), (F.col("b") - 1).alias("gap_end"))
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1))


def running_sum(df: DataFrame, group_cols: list[str], order_cols: list[str],
                block_cols: list[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows up to and including this one,
    per group in order; computed per bounded block plus earlier blocks' totals."""
    totals = df.groupBy(*group_cols, *block_cols).agg(F.sum(value).alias("_t"))
    w_blocks = (Window.partitionBy(*group_cols).orderBy(*block_cols)
                .rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.withColumn("_base", F.coalesce(F.sum("_t").over(w_blocks), F.lit(0))).drop("_t")
    w_rows = (Window.partitionBy(*group_cols, *block_cols).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = df.withColumn("_in", F.sum(value).over(w_rows))
    return (inner.join(bases, [*group_cols, *block_cols])
            .withColumn(out, (F.col("_base") + F.col("_in")).cast("bigint"))
            .drop("_base", "_in", *[c for c in block_cols if c.startswith("_")]))
