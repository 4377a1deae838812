"""Jobs over producer delivery logs and benchmark measurement rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.operators import metrics as M
from ridelog.operators.deliveries import retry_chains
from ridelog.operators.summaries import latency_spans, latency_summaries
from ridelog.session import scratch_path, use_utc
from ridelog.sources.dated_table import read_dated, write_changed_dates
from ridelog.sources.tables import read_table


def _deliveries(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return M.distinct_deliveries(read_table(spark, tables, "delivery_log"))


def _measurements(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "batch_measurements")


def delivery_summary(spark: SparkSession, tables: str) -> DataFrame:
    return M.delivery_counts(_deliveries(spark, tables))


def batch_throughput(spark: SparkSession, tables: str, size: int = 500) -> DataFrame:
    return M.batch_throughput(_deliveries(spark, tables), size)


def batch_quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    return M.quality_gate(_measurements(spark, tables))


def run_eligibility(spark: SparkSession, tables: str) -> DataFrame:
    return M.run_eligibility(_measurements(spark, tables))


def run_summary(spark: SparkSession, tables: str) -> DataFrame:
    return M.run_summary(_measurements(spark, tables))


def latency_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return M.rank_percentiles(_measurements(spark, tables), ["strategy"], "elapsed_seconds",
                              {"p50": 0.50, "p95": 0.95})


def pooled_rollup(spark: SparkSession, tables: str) -> DataFrame:
    return M.pooled_rollup(M.eligible_rows(_measurements(spark, tables)))


def run_variability(spark: SparkSession, tables: str) -> DataFrame:
    return M.run_variability(M.eligible_rows(_measurements(spark, tables)))


def strategy_speedup(spark: SparkSession, tables: str) -> DataFrame:
    return M.strategy_speedup(M.eligible_rows(_measurements(spark, tables)))


def stage_cost_share(spark: SparkSession, tables: str) -> DataFrame:
    return M.stage_cost_share(_measurements(spark, tables))


def warmup_split(spark: SparkSession, tables: str) -> DataFrame:
    return M.warmup_split(_measurements(spark, tables))


def counter_deltas(spark: SparkSession, tables: str) -> DataFrame:
    return M.counter_deltas(_measurements(spark, tables))


def running_total(spark: SparkSession, tables: str) -> DataFrame:
    return M.running_delivered(_deliveries(spark, tables))


def batch_sequence_check(spark: SparkSession, tables: str) -> DataFrame:
    return M.batch_sequence_check(_measurements(spark, tables))


def delivery_samples(spark: SparkSession, tables: str) -> DataFrame:
    return M.delivery_samples(_deliveries(spark, tables))


def throughput_series(spark: SparkSession, tables: str) -> DataFrame:
    """Rate and latency in batch order per run and strategy, for charting."""
    return (_measurements(spark, tables).where(F.col("elapsed_seconds").isNotNull())
            .select("run_id", "strategy", "batch_index", "elapsed_seconds", "messages_per_second")
            .orderBy("run_id", "strategy", "batch_index"))


def delivery_health(spark: SparkSession, tables: str) -> DataFrame:
    return M.delivery_health(_deliveries(spark, tables))


def variability_report(rows: DataFrame, required: tuple[str, ...] = M.STRATEGIES,
                       min_runs: int = 3, fail: bool = False) -> DataFrame:
    """Per (strategy, run) and pooled summaries over clean runs, with
    across-run variability and the async/sync speedup on pooled rows.

    With fewer than ``min_runs`` clean runs for a required strategy the report
    is empty, or the job fails when ``fail`` is set.
    """
    clean = M.clean_run_rows(rows)
    runs = {r["strategy"]: r["n"] for r in
            clean.groupBy("strategy").agg(F.countDistinct("run_id").alias("n")).collect()}
    short = [s for s in required if runs.get(s, 0) < min_runs]
    if short and fail:
        raise RuntimeError(f"too few eligible runs for {', '.join(short)}")
    if short:
        clean = clean.limit(0)
    pct = {"latency_p50": 0.50, "latency_p95": 0.95}
    per_run = (M.pooled_rollup(clean).where(F.col("run_id").isNotNull())
               .join(M.rank_percentiles(clean, ["strategy", "run_id"], "elapsed_seconds", pct)
                     .drop("n"), ["strategy", "run_id"], "left"))
    pooled = (M.pooled_rollup(clean).where(F.col("run_id").isNull()).drop("run_id")
              .join(M.rank_percentiles(clean, ["strategy"], "elapsed_seconds", pct).drop("n"),
                    "strategy", "left"))
    var = M.run_variability(clean).select(
        "strategy", F.col("stddev").alias("run_rate_stddev"), F.col("spread").alias("run_rate_spread"),
        F.col("cv_pct").alias("run_rate_cv_pct"))
    speed = M.strategy_speedup(clean).select("speedup")
    pooled = (pooled.join(var, "strategy", "left").join(F.broadcast(speed), how="left")
              .withColumn("run_id", F.lit(None).cast("string")))
    cols = ["strategy", "run_id", "batches", "latency_mean", "latency_p50", "latency_p95",
            "latency_stddev", "rate_mean", "rate_stddev", "run_rate_stddev", "run_rate_spread",
            "run_rate_cv_pct", "speedup"]
    for c in ("run_rate_stddev", "run_rate_spread", "run_rate_cv_pct", "speedup"):
        per_run = per_run.withColumn(c, F.lit(None).cast("double"))
    out = per_run.select(*cols).unionByName(pooled.select(*cols))
    return out.withColumn("latency_p50", F.round("latency_p50", 6)).withColumn(
        "latency_p95", F.round("latency_p95", 6))


def run_variability_report(spark: SparkSession, tables: str, fail: bool = False, out: str | None = None) -> DataFrame:
    """Write the variability report and return what was written."""
    from ridelog.session import scratch_path
    from ridelog.sources.sinks import write_table
    return write_table(variability_report(_measurements(spark, tables), fail=fail), out or scratch_path(spark, "run-variability"))


def metrics_csv_sink(spark: SparkSession, tables: str, size: int = 500,
                     path: str | None = None) -> DataFrame:
    """Write the delivery-log batches as a ten-column CSV and read it back."""
    from ridelog.session import scratch_path
    from ridelog.sources.metrics_csv import read_written_csv, write_metrics_csv
    path = path or scratch_path(spark, "measurements-csv")
    write_metrics_csv(batch_throughput(spark, tables, size), path)
    return read_written_csv(spark, path)


# Reference SQL (DuckDB, tables registered as views) stating what the jobs above return.

DISTINCT_DELIVERIES = "SELECT DISTINCT * FROM delivery_log"

DELIVERY_COUNTS_SQL = f"""
WITH d AS ({DISTINCT_DELIVERIES})
SELECT run_id, strategy, count(*) AS attempted,
       count(*) FILTER (WHERE status = 'delivered') AS delivered,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status IS NULL) AS unresolved
FROM d GROUP BY run_id, strategy
"""

BATCH_THROUGHPUT_SQL = f"""
WITH d AS ({DISTINCT_DELIVERIES}),
b AS (
  SELECT run_id, strategy, CAST(floor(seq / 500) + 1 AS INTEGER) AS batch_index, count(*) AS n,
         min(sent_at) AS f, coalesce(max(resolved_at), max(sent_at)) AS l,
         count(*) FILTER (WHERE status = 'delivered') AS dl,
         count(*) FILTER (WHERE status = 'failed') AS fl,
         count(*) FILTER (WHERE status IS NULL) AS ur
  FROM d GROUP BY ALL)
SELECT run_id, strategy, batch_index, 500 AS batch_message_count,
       batch_index * 500 AS total_messages_so_far,
       (epoch_us(l) - epoch_us(f)) / 1e6 AS elapsed_seconds,
       round(500 / greatest((epoch_us(l) - epoch_us(f)) / 1e6, 1e-6), 2) AS messages_per_second,
       dl AS batch_delivered, fl AS batch_failed, ur AS remaining_after_flush
FROM b WHERE n = 500
"""

QUALITY_GATE_SQL = """
WITH per AS (
  SELECT source_csv, strategy, count(*) AS batches,
         bool_and(coalesce(batch_failed = 0 AND remaining_after_flush = 0
                           AND batch_delivered = batch_message_count, false)) AS clean
  FROM batch_measurements GROUP BY ALL),
wanted AS (
  SELECT DISTINCT b.source_csv, s.strategy
  FROM batch_measurements b, (VALUES ('async'), ('sync_style')) s(strategy))
SELECT w.source_csv, w.strategy, coalesce(per.batches, 0) AS batches,
       coalesce(per.batches >= 4 AND per.clean, false) AS passed
FROM wanted w LEFT JOIN per USING (source_csv, strategy)
"""

RUN_ELIGIBILITY_SQL = """
WITH r AS (
  SELECT run_id, strategy, count(*) AS batches, coalesce(sum(batch_delivered), 0) AS delivered
  FROM batch_measurements GROUP BY ALL)
SELECT run_id, strategy, batches, delivered, batches >= 4 AND delivered >= 2000 AS eligible,
       count(*) FILTER (WHERE batches >= 4 AND delivered >= 2000) OVER (PARTITION BY strategy) >= 3
         AS enough_runs
FROM r
"""

RUN_SUMMARY_SQL = """
SELECT run_id, strategy, count(*) AS batches, sum(batch_message_count) AS messages,
       sum(batch_delivered) AS delivered, sum(batch_failed) AS failed,
       sum(remaining_after_flush) AS remaining_sum,
       max(remaining_after_flush) FILTER (WHERE batch_index = top) AS last_remaining,
       coalesce(coalesce(sum(batch_failed), 0) = 0 AND coalesce(sum(remaining_after_flush), 0) = 0,
                false) AS complete,
       round(min(elapsed_seconds), 6) AS latency_min, round(max(elapsed_seconds), 6) AS latency_max,
       round(avg(elapsed_seconds), 6) AS latency_mean,
       round(CASE WHEN count(elapsed_seconds) = 1 THEN 0 ELSE stddev_samp(elapsed_seconds) END, 6)
         AS latency_stddev,
       round(min(messages_per_second), 2) AS rate_min, round(max(messages_per_second), 2) AS rate_max,
       round(avg(messages_per_second), 2) AS rate_mean,
       round(CASE WHEN count(messages_per_second) = 1 THEN 0 ELSE stddev_samp(messages_per_second) END,
             2) AS rate_stddev
FROM (SELECT *, max(batch_index) OVER (PARTITION BY run_id, strategy) AS top FROM batch_measurements)
GROUP BY run_id, strategy
"""

LATENCY_PERCENTILES_SQL = """
WITH v AS (
  SELECT strategy, elapsed_seconds AS x,
         row_number() OVER (PARTITION BY strategy ORDER BY elapsed_seconds) AS rn,
         count(*) OVER (PARTITION BY strategy) AS n
  FROM batch_measurements WHERE elapsed_seconds IS NOT NULL)
SELECT strategy, any_value(n) AS n,
       max(x) FILTER (WHERE rn = least(greatest(round_even(0.5 * n + 0.5, 0), 1), n)) AS p50,
       max(x) FILTER (WHERE rn = least(greatest(round_even(0.95 * n + 0.5, 0), 1), n)) AS p95
FROM v GROUP BY strategy
"""

ELIGIBLE_ROWS = """
  SELECT b.* FROM batch_measurements b JOIN (
    SELECT run_id, strategy FROM batch_measurements GROUP BY ALL
    HAVING count(*) >= 4 AND coalesce(sum(batch_delivered), 0) >= 2000) r USING (run_id, strategy)
"""

POOLED_ROLLUP_SQL = f"""
WITH e AS ({ELIGIBLE_ROWS})
SELECT strategy, run_id, count(*) AS batches, round(avg(elapsed_seconds), 6) AS latency_mean,
       round(CASE WHEN count(elapsed_seconds) = 1 THEN 0 ELSE stddev_samp(elapsed_seconds) END, 6)
         AS latency_stddev,
       round(avg(messages_per_second), 2) AS rate_mean,
       round(CASE WHEN count(messages_per_second) = 1 THEN 0 ELSE stddev_samp(messages_per_second) END,
             2) AS rate_stddev
FROM e GROUP BY GROUPING SETS ((strategy, run_id), (strategy))
"""

RUN_VARIABILITY_SQL = f"""
WITH e AS ({ELIGIBLE_ROWS}),
m AS (SELECT strategy, run_id, round(avg(messages_per_second), 2) AS m FROM e GROUP BY ALL),
s AS (SELECT strategy, count(*) AS runs, avg(m) AS mu,
             CASE WHEN count(m) = 1 THEN 0 ELSE stddev_samp(m) END AS sd, max(m) - min(m) AS spread
      FROM m GROUP BY strategy)
SELECT strategy, runs, round(mu, 2) AS mean, round(sd, 2) AS stddev, round(spread, 2) AS spread,
       CASE WHEN mu = 0 THEN 0 ELSE round(sd / mu * 100, 2) END AS cv_pct
FROM s
"""

STRATEGY_SPEEDUP_SQL = f"""
WITH e AS ({ELIGIBLE_ROWS}),
p AS (SELECT round(avg(messages_per_second) FILTER (WHERE strategy = 'async'), 2) AS a,
             round(avg(messages_per_second) FILTER (WHERE strategy = 'sync_style'), 2) AS s FROM e)
SELECT a AS async_rate, s AS sync_style_rate, CASE WHEN s <> 0 THEN round(a / s, 1) END AS speedup
FROM p
"""

STAGE_COST_SQL = """
WITH g AS (
  SELECT strategy, batch_message_count, median(elapsed_seconds) AS median_seconds,
         avg(elapsed_seconds) AS mean_seconds, max(elapsed_seconds) AS max_seconds
  FROM batch_measurements WHERE elapsed_seconds IS NOT NULL GROUP BY ALL)
SELECT *, mean_seconds / batch_message_count AS cost_per_message,
       mean_seconds / min(mean_seconds) OVER () AS share_of_fastest
FROM g
"""

WARMUP_SQL = """
WITH g AS (
  SELECT run_id, strategy,
         max(messages_per_second) FILTER (WHERE batch_index = 1) AS first_rate,
         avg(messages_per_second) FILTER (WHERE batch_index > 1) AS steady_rate
  FROM batch_measurements GROUP BY ALL)
SELECT *, CASE WHEN first_rate <> 0 THEN steady_rate / first_rate END AS warmup_ratio FROM g
"""

COUNTER_DELTAS_SQL = """
WITH rep AS (
  SELECT DISTINCT source_csv, run_id, strategy FROM batch_measurements
  GROUP BY source_csv, run_id, strategy, batch_index HAVING count(*) > 1),
ok AS (SELECT b.* FROM batch_measurements b ANTI JOIN rep USING (source_csv, run_id, strategy))
SELECT source_csv, run_id, strategy, batch_index, d AS delta, d = batch_message_count AS matches
FROM (SELECT *, total_messages_so_far - coalesce(lag(total_messages_so_far) OVER (
        PARTITION BY source_csv, run_id, strategy ORDER BY batch_index), 0) AS d FROM ok)
"""

RUNNING_TOTAL_SQL = f"""
WITH d AS ({DISTINCT_DELIVERIES})
SELECT delivery_id, run_id, strategy, seq,
       sum(CASE WHEN status = 'delivered' THEN 1 ELSE 0 END) OVER (
         PARTITION BY run_id, strategy ORDER BY seq, delivery_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS delivered_so_far
FROM d
"""

BATCH_SEQUENCE_SQL = """
WITH g AS (
  SELECT source_csv, strategy, count(*) AS n, count(DISTINCT batch_index) AS d,
         min(batch_index) AS lo, max(batch_index) AS hi
  FROM batch_measurements GROUP BY ALL),
s AS (SELECT g.source_csv, g.strategy, t.i FROM g, generate_series(1, greatest(g.hi, 1)) t(i)),
m AS (
  SELECT s.source_csv, s.strategy, list(s.i ORDER BY s.i) AS missing FROM s
  ANTI JOIN batch_measurements b
    ON b.source_csv = s.source_csv AND b.strategy = s.strategy AND b.batch_index = s.i
  GROUP BY ALL)
SELECT g.source_csv, g.strategy, g.n AS "rows", (d = n AND lo = 1 AND hi = n) AS ok,
       coalesce(m.missing, []) AS missing
FROM g LEFT JOIN m USING (source_csv, strategy)
"""

DELIVERY_SAMPLES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM delivery_log WHERE status = 'delivered')
SELECT run_id, strategy, seq, key, topic, "partition", "offset"
FROM d QUALIFY row_number() OVER (PARTITION BY run_id, strategy ORDER BY seq, delivery_id) <= 10
"""

THROUGHPUT_SERIES_SQL = """
SELECT run_id, strategy, batch_index, elapsed_seconds, messages_per_second
FROM batch_measurements WHERE elapsed_seconds IS NOT NULL
"""


def delivery_retry_chains(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that failed and were sent again: attempts and time to success."""
    use_utc(spark)
    return retry_chains(read_table(spark, tables, "delivery_attempts"))


RETRY_CHAINS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM delivery_attempts),
p AS (SELECT *, lag(status) OVER w IS NOT DISTINCT FROM 'failed' AS goes_on FROM a WINDOW w AS (PARTITION BY run_id, key ORDER BY sent_at, attempt_id)),
c AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY run_id, key ORDER BY sent_at, attempt_id) AS chain FROM p),
g AS (SELECT run_id, key, chain, min({'t': sent_at, 'i': attempt_id}) AS f, count(*) AS attempts,
             arg_max({'s': coalesce(status, ''), 'r': resolved_at}, (sent_at, attempt_id)) AS l,
             coalesce(list_sort(list(DISTINCT error) FILTER (WHERE status = 'failed' AND error IS NOT NULL)), []) AS errors
      FROM c GROUP BY ALL HAVING count(*) > 1)
SELECT run_id, key, f.i AS first_attempt_id, f.t AS first_sent_at, attempts, CASE WHEN l.s IN ('delivered', 'failed') THEN l.s ELSE 'unresolved' END AS outcome,
       CASE WHEN l.s = 'delivered' THEN attempts END AS attempts_to_success,
       CASE WHEN l.s = 'delivered' THEN (epoch_us(l.r) - epoch_us(f.t)) / 1e6 END AS seconds_to_success, errors
FROM g
"""


def latency_history(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Delivery latency percentiles per hour, day, week and month, from stored hourly summaries."""
    out = out or scratch_path(spark, "latency-summaries")
    hourly = latency_summaries(_deliveries(spark, tables)).withColumn("sent_date", F.to_date("hour"))
    write_changed_dates(hourly, out, "strategy", "sent_date", ("sketch",))
    return latency_spans(read_dated(spark, out, "strategy"))
