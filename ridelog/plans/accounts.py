"""Jobs over account activity: sessions, lateness, and risk scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.operators import risk
from ridelog.operators.sessions import account_sessions, watermark_drops
from ridelog.session import scratch_path, use_utc
from ridelog.sources.sinks import write_table
from ridelog.sources.tables import read_table
from ridelog.streaming import sales


def activity(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct account events (landed copies share event_id)."""
    use_utc(spark)
    return read_table(spark, tables, "account_activity").dropDuplicates(["event_id"])


def session_window(spark: SparkSession, tables: str, gap_seconds: int = 1800) -> DataFrame:
    return account_sessions(activity(spark, tables), gap_seconds)


def late_data_policy(spark: SparkSession, tables: str, delay_seconds: int = 3600) -> DataFrame:
    """Hourly counted and dropped rows under an arrival-order watermark."""
    marked = watermark_drops(activity(spark, tables), "arrival_seq", "event_time", delay_seconds)
    return marked.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count_if(~F.col("dropped")).alias("counted"), F.count_if("dropped").alias("dropped"))


def account_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Train on reviewed labels, then score and rank every account with reasons."""
    feats = write_table(risk.account_features(activity(spark, tables)), scratch_path(spark, "account-features"))
    model = risk.train_account_model(feats)
    as_of = feats.agg(F.max("last_event_time")).first()[0]
    return risk.score_accounts(model, feats, as_of)


def latest_score_enrich(spark: SparkSession, tables: str) -> DataFrame:
    scores = account_risk(spark, tables)
    return risk.latest_score_asof(activity(spark, tables), scores)


def takeover_risk(spark: SparkSession, tables: str) -> DataFrame:
    return risk.takeover_risk(activity(spark, tables))


def model_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Versioned scores at two stages: a fare formula over each trip's latest
    estimates, and the takeover rules over security events."""
    from ridelog.operators import estimates as E
    est = read_table(spark, tables, "trip_estimates").dropDuplicates()
    latest = est.groupBy("trip_id", "result_type").agg(
        F.max_by("estimate_value", F.struct("calculated_at", "model_version")).alias("v"))
    pairs = latest.groupBy("trip_id").agg(
        F.max(F.when(F.col("result_type") == "duration", F.col("v"))).alias("seconds"),
        F.max(F.when(F.col("result_type") == "distance", F.col("v"))).alias("miles")).where(
        F.col("seconds").isNotNull() & F.col("miles").isNotNull())
    pm = E.PricingModel()

    def fare(df):
        return F.lit(pm.base) + df["miles"] * pm.distance_rate + df["seconds"] * pm.time_rate

    priced = risk.apply_model(pairs, fare, pm.version).select(
        F.lit("trip_metrics").alias("stage"), F.col("trip_id").alias("subject_id"),
        "score", "model_version")
    takeover = risk.takeover_risk(activity(spark, tables)).select(
        F.lit("security_event").alias("stage"), F.col("event_id").cast("string").alias("subject_id"),
        "score", F.lit("takeover-rules-v1").alias("model_version"))
    return priced.unionByName(takeover)


# Reference SQL (DuckDB, tables registered as views) stating what the jobs above return.

DISTINCT_ACTIVITY = "SELECT DISTINCT * FROM account_activity"

SESSIONS_SQL = f"""
WITH a AS ({DISTINCT_ACTIVITY}),
l AS (SELECT *, lag(event_time) OVER (PARTITION BY account_id ORDER BY event_time, event_id) AS prev FROM a),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY account_id ORDER BY event_time, event_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM l)
SELECT account_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'failed_login') AS failed_logins
FROM s GROUP BY account_id, sid
"""

LATE_DROPS_SQL = f"""
WITH a AS ({DISTINCT_ACTIVITY}),
w AS (SELECT *, max(event_time) OVER (ORDER BY arrival_seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 1 HOUR AS mark FROM a)
SELECT date_trunc('hour', event_time) AS hour, count(*) FILTER (WHERE event_time >= mark) AS counted,
       count(*) FILTER (WHERE event_time < mark) AS dropped
FROM w GROUP BY ALL
"""

TAKEOVER_SQL = f"""
WITH a AS ({DISTINCT_ACTIVITY}),
s AS (SELECT * FROM a WHERE event_type IN ('password_change', 'email_change', 'payout', 'mfa_reset')),
f AS (SELECT s.event_id, count(x.event_id) AS fails FROM s LEFT JOIN a x
        ON x.account_id = s.account_id AND x.event_type = 'failed_login'
       AND x.event_time >= s.event_time - INTERVAL 1 HOUR AND x.event_time <= s.event_time
      GROUP BY s.event_id),
dv AS (SELECT account_id, device_id, min(event_time) AS first_at FROM a WHERE device_id IS NOT NULL GROUP BY ALL),
ct AS (SELECT account_id, ip_country, min(event_time) AS first_at FROM a GROUP BY ALL),
r AS (SELECT s.event_id, s.account_id, s.event_time, f.fails >= 3 AS r1,
             coalesce(dv.first_at >= s.event_time - INTERVAL 1 HOUR, false) AS r2,
             coalesce(ct.first_at >= s.event_time - INTERVAL 1 HOUR, false) AS r3
      FROM s JOIN f USING (event_id)
      LEFT JOIN dv ON dv.account_id = s.account_id AND dv.device_id = s.device_id
      LEFT JOIN ct ON ct.account_id = s.account_id AND ct.ip_country = s.ip_country)
SELECT event_id, account_id, CAST(round(0.4 * r1::INT + 0.3 * r2::INT + 0.3 * r3::INT, 10) AS DOUBLE) AS score,
       list_filter([CASE WHEN r1 THEN 'failed_logins' END, CASE WHEN r2 THEN 'new_device' END,
                    CASE WHEN r3 THEN 'new_country' END], lambda x: x IS NOT NULL) AS reasons,
       event_time AS evidence_time
FROM r
"""


def revised_hourly_sales(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Purchases per hour as first published, and as corrected by those that came up to three hours late."""
    use_utc(spark)
    out = out or scratch_path(spark, "hourly-sales")
    sales.publish_sales(spark, f"{tables.rstrip('/')}/account_activity.parquet", out)
    return sales.read_sales(spark, out)


REVISED_SALES_SQL = """
WITH a AS (SELECT DISTINCT ON (event_id) * FROM account_activity),
w AS (SELECT *, max(event_time) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM a),
p AS (SELECT date_trunc('hour', event_time) AS hour, CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS amount,
             epoch_us(mark) - epoch_us(date_trunc('hour', event_time)) - 3600000000 AS after FROM w WHERE event_type = 'purchase'),
o AS (SELECT hour, amount, coalesce(after < 0, true) AS in_time, coalesce(after BETWEEN 0 AND 10799999999, false) AS late FROM p)
SELECT hour, count(*) FILTER (WHERE in_time) AS first_count, coalesce(sum(amount) FILTER (WHERE in_time), 0) AS first_amount,
       count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE NOT in_time AND NOT late) AS discarded,
       count(*) FILTER (WHERE in_time OR late) AS final_count, coalesce(sum(amount) FILTER (WHERE in_time OR late), 0) AS final_amount
FROM o GROUP BY hour
"""
