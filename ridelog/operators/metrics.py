"""Producer delivery and benchmark analytics.

Inputs are a delivery log (one report per send) and benchmark measurement
rows (one per batch). Statistics follow the benchmark report's conventions:
latency rounds to 6 places and rate to 2, a one-row deviation is 0, and the
percentile rank rule is clamp(round_half_even(p*n + 0.5), 1, n).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.timefmt import seconds_between
from ridelog.operators.sequence import dense_positions, running_sum

STRATEGIES = ("async", "sync_style")
MEASUREMENT_COLUMNS = ["run_id", "strategy", "batch_index", "batch_message_count",
                       "total_messages_so_far", "elapsed_seconds", "messages_per_second",
                       "batch_delivered", "batch_failed", "remaining_after_flush"]


def distinct_deliveries(log: DataFrame) -> DataFrame:
    """Delivery reports with landed copies collapsed (copies share delivery_id)."""
    return log.dropDuplicates(["delivery_id"])


def delivery_counts(deliveries: DataFrame) -> DataFrame:
    """Attempted, delivered, failed and unresolved per run and strategy."""
    return deliveries.groupBy("run_id", "strategy").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.col("status") == "delivered").alias("delivered"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status").isNull()).alias("unresolved"))


def batch_throughput(deliveries: DataFrame, size: int = 500) -> DataFrame:
    """Fixed-count batches of sends (in seq order) with counts, time and rate.

    Batch index is floor(seq / size) + 1; a trailing partial batch is dropped.
    Elapsed runs from the first send to the last resolution (or last send
    when nothing resolved).
    """
    b = deliveries.withColumn("batch_index", (F.floor(F.col("seq") / size) + 1).cast("int"))
    agg = b.groupBy("run_id", "strategy", "batch_index").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("sent_at").alias("first_sent"),
        F.coalesce(F.max("resolved_at"), F.max("sent_at")).alias("last_done"),
        F.count_if(F.col("status") == "delivered").alias("delivered"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status").isNull()).alias("unresolved"))
    elapsed = seconds_between(F.col("last_done"), F.col("first_sent"))
    return (agg.where(F.col("n") == size)
            .select("run_id", "strategy", "batch_index",
                    F.lit(size).cast("int").alias("batch_message_count"),
                    (F.col("batch_index") * size).cast("int").alias("total_messages_so_far"),
                    elapsed.alias("elapsed_seconds"),
                    F.round(F.lit(float(size)) / F.greatest(elapsed, F.lit(1e-6)), 2)
                    .alias("messages_per_second"),
                    F.col("delivered").cast("int").alias("batch_delivered"),
                    F.col("failed").cast("int").alias("batch_failed"),
                    F.col("unresolved").cast("int").alias("remaining_after_flush")))


def sample_stddev(c: str) -> Column:
    """Sample deviation; 0 for a single value."""
    return F.when(F.count(c) == 1, F.lit(0.0)).otherwise(F.stddev_samp(c))


def latency_rate_stats(prefix_lat: str = "latency", prefix_rate: str = "rate",
                       with_range: bool = True) -> list[Column]:
    cols = []
    if with_range:
        cols += [F.round(F.min("elapsed_seconds"), 6).alias(f"{prefix_lat}_min"),
                 F.round(F.max("elapsed_seconds"), 6).alias(f"{prefix_lat}_max")]
    cols += [F.round(F.avg("elapsed_seconds"), 6).alias(f"{prefix_lat}_mean"),
             F.round(sample_stddev("elapsed_seconds"), 6).alias(f"{prefix_lat}_stddev")]
    if with_range:
        cols += [F.round(F.min("messages_per_second"), 2).alias(f"{prefix_rate}_min"),
                 F.round(F.max("messages_per_second"), 2).alias(f"{prefix_rate}_max")]
    cols += [F.round(F.avg("messages_per_second"), 2).alias(f"{prefix_rate}_mean"),
             F.round(sample_stddev("messages_per_second"), 2).alias(f"{prefix_rate}_stddev")]
    return cols


def run_summary(rows: DataFrame) -> DataFrame:
    """Per run and strategy: counts, sums, completeness and latency/rate stats."""
    return rows.groupBy("run_id", "strategy").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("batch_message_count").cast("bigint").alias("messages"),
        F.sum("batch_delivered").cast("bigint").alias("delivered"),
        F.sum("batch_failed").cast("bigint").alias("failed"),
        F.sum("remaining_after_flush").cast("bigint").alias("remaining_sum"),
        F.max_by("remaining_after_flush", F.struct("batch_index", "remaining_after_flush"))
        .alias("last_remaining"),
        F.coalesce((F.coalesce(F.sum("batch_failed"), F.lit(0)) == 0)
                   & (F.coalesce(F.sum("remaining_after_flush"), F.lit(0)) == 0),
                   F.lit(False)).alias("complete"),
        *latency_rate_stats())


def run_eligibility(rows: DataFrame, min_batches: int = 4, min_delivered: int = 2000,
                    min_runs: int = 3) -> DataFrame:
    """Which runs count: enough batches and deliveries; enough such runs per strategy."""
    per_run = rows.groupBy("run_id", "strategy").agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum("batch_delivered"), F.lit(0)).cast("bigint").alias("delivered"))
    per_run = per_run.withColumn("eligible", (F.col("batches") >= min_batches)
                                 & (F.col("delivered") >= min_delivered))
    w = Window.partitionBy("strategy")
    return per_run.withColumn("enough_runs", F.count_if("eligible").over(w) >= min_runs)


def eligible_rows(rows: DataFrame, **kw) -> DataFrame:
    elig = run_eligibility(rows, **kw).where("eligible").select("run_id", "strategy")
    return rows.join(elig, ["run_id", "strategy"], "left_semi")


def clean_run_rows(rows: DataFrame, min_batches: int = 4, min_delivered: int = 2000) -> DataFrame:
    """Rows of runs that count for the variability report: at least
    ``min_batches`` batches, all with nothing failed or remaining, and at least
    ``min_delivered`` delivered."""
    ok = F.coalesce((F.col("batch_failed") == 0) & (F.col("remaining_after_flush") == 0), F.lit(False))
    per = rows.groupBy("run_id", "strategy").agg(
        F.count(F.lit(1)).alias("n"), F.bool_and(ok).alias("clean"),
        F.coalesce(F.sum("batch_delivered"), F.lit(0)).alias("d"))
    keep = per.where((F.col("n") >= min_batches) & F.col("clean") & (F.col("d") >= min_delivered))
    return rows.join(keep.select("run_id", "strategy"), ["run_id", "strategy"], "left_semi")


def rank_percentiles(rows: DataFrame, group_cols: list[str], value: str,
                     fractions: dict[str, float], block_scale: float = 1000.0) -> DataFrame:
    """Percentiles by the rank rule clamp(round_half_even(p*n + 0.5), 1, n).

    Values are numbered with bounded blocks (floor(value * block_scale)), so a
    large group is never sorted in one task.
    """
    vals = rows.where(F.col(value).isNotNull()).select(*group_cols, value)
    vals = vals.withColumn("_blk", F.floor(F.col(value) * block_scale))
    numbered = dense_positions(vals, group_cols, [value], ["_blk"], out="_pos")
    n = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    targets = n
    for name, p in fractions.items():
        rank = F.least(F.greatest(F.bround(F.lit(p) * F.col("n") + F.lit(0.5), 0), F.lit(1)), F.col("n"))
        targets = targets.withColumn(f"_k_{name}", rank.cast("bigint"))
    joined = numbered.join(targets, group_cols)
    aggs = [F.max(F.when(F.col("_pos") + 1 == F.col(f"_k_{name}"), F.col(value))).alias(name)
            for name in fractions]
    picked = joined.groupBy(*group_cols).agg(*aggs)
    return n.join(picked, group_cols, "left")


def pooled_rollup(rows: DataFrame) -> DataFrame:
    """Latency and rate statistics per (strategy, run) and pooled per strategy."""
    g = rows.rollup("strategy", "run_id").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("batches"),
        *latency_rate_stats(with_range=False))
    return g.where(F.col("_g") < 3).drop("_g")


def run_variability(rows: DataFrame) -> DataFrame:
    """Spread of per-run mean rates (rounded to 2 first) per strategy."""
    per_run = rows.groupBy("strategy", "run_id").agg(
        F.round(F.avg("messages_per_second"), 2).alias("m"))
    agg = per_run.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("m").alias("_mean"),
        sample_stddev("m").alias("_sd"), (F.max("m") - F.min("m")).alias("_spread"))
    return agg.select(
        "strategy", "runs", F.round("_mean", 2).alias("mean"), F.round("_sd", 2).alias("stddev"),
        F.round("_spread", 2).alias("spread"),
        F.when(F.col("_mean") == 0, F.lit(0.0))
        .otherwise(F.round(F.col("_sd") / F.col("_mean") * 100, 2)).alias("cv_pct"))


def strategy_speedup(rows: DataFrame, fast: str = "async", slow: str = "sync_style") -> DataFrame:
    """Pooled mean rate of two strategies (2 places) and their ratio (1 place)."""
    pooled = rows.where(F.col("strategy").isin(fast, slow)).groupBy().pivot(
        "strategy", [fast, slow]).agg(F.round(F.avg("messages_per_second"), 2))
    return pooled.select(
        F.col(fast).alias(f"{fast}_rate"), F.col(slow).alias(f"{slow}_rate"),
        F.when(F.col(slow) != 0, F.round(F.col(fast) / F.col(slow), 1)).alias("speedup"))


def quality_gate(rows: DataFrame, required: tuple[str, ...] = STRATEGIES,
                 min_batches: int = 4) -> DataFrame:
    """Pass or fail each (file, required strategy); a missing strategy fails."""
    clean = F.coalesce((F.col("batch_failed") == 0) & (F.col("remaining_after_flush") == 0)
                       & (F.col("batch_delivered") == F.col("batch_message_count")), F.lit(False))
    per = rows.groupBy("source_csv", "strategy").agg(
        F.count(F.lit(1)).alias("batches"), F.bool_and(clean).alias("clean"))
    wanted = rows.select("source_csv").distinct().select(
        "source_csv", F.explode(F.array(*[F.lit(s) for s in required])).alias("strategy"))
    return (wanted.join(per, ["source_csv", "strategy"], "left")
            .select("source_csv", "strategy",
                    F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
                    F.coalesce((F.col("batches") >= min_batches) & F.col("clean"), F.lit(False))
                    .alias("passed")))


def stage_cost_share(rows: DataFrame) -> DataFrame:
    """Batch time per (strategy, batch size): median, mean, max, cost per
    message and share of the fastest group's mean."""
    g = rows.where(F.col("elapsed_seconds").isNotNull()).groupBy(
        "strategy", "batch_message_count").agg(
        F.median("elapsed_seconds").alias("median_seconds"),
        F.avg("elapsed_seconds").alias("mean_seconds"),
        F.max("elapsed_seconds").alias("max_seconds"))
    fastest = g.agg(F.min("mean_seconds").alias("_fastest"))
    return (g.join(F.broadcast(fastest), how="left")
            .withColumn("cost_per_message", F.col("mean_seconds") / F.col("batch_message_count"))
            .withColumn("share_of_fastest", F.col("mean_seconds") / F.col("_fastest"))
            .drop("_fastest"))


def warmup_split(rows: DataFrame) -> DataFrame:
    """First-batch rate against the steady-state (later batches) mean rate."""
    g = rows.groupBy("run_id", "strategy").agg(
        F.max(F.when(F.col("batch_index") == 1, F.col("messages_per_second"))).alias("first_rate"),
        F.avg(F.when(F.col("batch_index") > 1, F.col("messages_per_second"))).alias("steady_rate"))
    return g.withColumn("warmup_ratio", F.when(F.col("first_rate") != 0,
                                               F.col("steady_rate") / F.col("first_rate")))


def counter_deltas(rows: DataFrame) -> DataFrame:
    """Per-batch counts from cumulative counters, checked against the batch size.

    Groups with a repeated batch index are left out.
    """
    keys = ["source_csv", "run_id", "strategy"]
    repeated = (rows.groupBy(*keys, "batch_index").count().where(F.col("count") > 1)
                .select(*keys).distinct())
    ok = rows.join(repeated, keys, "left_anti")
    w = Window.partitionBy(*keys).orderBy("batch_index")
    prev = F.lag("total_messages_so_far").over(w)
    delta = (F.col("total_messages_so_far") - F.coalesce(prev, F.lit(0))).cast("bigint")
    return ok.select(*keys, "batch_index", delta.alias("delta"),
                     F.col("batch_message_count")).select(
        *keys, "batch_index", "delta",
        (F.col("delta") == F.col("batch_message_count")).alias("matches"))


def running_delivered(deliveries: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Delivered messages so far per run and strategy, in send order."""
    d = deliveries.select("delivery_id", "run_id", "strategy", "seq",
                          (F.col("status") == "delivered").cast("bigint").alias("_d"),
                          F.floor(F.col("seq") / block).alias("_blk"))
    d = d.fillna(0, ["_d"])
    return running_sum(d, ["run_id", "strategy"], ["seq", "delivery_id"], ["_blk"], "_d",
                       "delivered_so_far").select(
        "delivery_id", "run_id", "strategy", "seq", "delivered_so_far")


def batch_sequence_check(rows: DataFrame) -> DataFrame:
    """Per file and strategy: are the batch indexes exactly 1..n, and which are missing."""
    g = rows.groupBy("source_csv", "strategy").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("batch_index").alias("_d"),
        F.min("batch_index").alias("_lo"), F.max("batch_index").alias("_hi"),
        F.collect_set("batch_index").alias("_seen"))
    ok = (F.col("_d") == F.col("rows")) & (F.col("_lo") == 1) & (F.col("_hi") == F.col("rows"))
    missing = F.array_sort(F.array_except(F.sequence(F.lit(1), F.greatest(F.col("_hi"), F.lit(1))),
                                          F.col("_seen")))
    missing = F.when(F.col("_hi") >= 1, missing).otherwise(F.array().cast("array<int>"))
    return g.select("source_csv", "strategy", "rows", F.coalesce(ok, F.lit(False)).alias("ok"),
                    missing.alias("missing"))


def delivery_samples(deliveries: DataFrame, n: int = 10) -> DataFrame:
    """First n successful deliveries per run and strategy (routing fields)."""
    w = Window.partitionBy("run_id", "strategy").orderBy("seq", "delivery_id")
    return (deliveries.where(F.col("status") == "delivered")
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
            .select("run_id", "strategy", "seq", "key", "topic", "partition", "offset"))


def delivery_health(deliveries: DataFrame) -> DataFrame:
    """Hourly attempts, deliveries, failures by error and resolution latency."""
    d = deliveries.withColumn("hour", F.date_trunc("hour", "sent_at")).withColumn(
        "_ms", F.when(F.col("resolved_at").isNotNull(),
                      seconds_between(F.col("resolved_at"), F.col("sent_at")) * 1000.0))
    counts = [F.count(F.lit(1)).alias("attempts"),
              F.count_if(F.col("status") == "delivered").alias("delivered"),
              F.count_if(F.col("status") == "failed").alias("failed"),
              F.count_if(F.col("status").isNull()).alias("unresolved")]
    totals = d.groupBy("hour").agg(
        *counts, F.percentile_approx("_ms", 0.5, 10000).cast("double").alias("p50_ms"),
        F.percentile_approx("_ms", 0.95, 10000).cast("double").alias("p95_ms"))
    by_error = d.where(F.col("error").isNotNull()).groupBy("hour", "error").agg(*counts).select(
        "hour", "error", "attempts", "delivered", "failed", "unresolved",
        F.lit(None).cast("double").alias("p50_ms"), F.lit(None).cast("double").alias("p95_ms"))
    return totals.select("hour", F.lit(None).cast("string").alias("error"), "attempts",
                         "delivered", "failed", "unresolved", "p50_ms", "p95_ms").unionByName(by_error)
