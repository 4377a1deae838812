"""Route, account and takeover risk scoring.

Rule scores are column arithmetic. The account model is MLlib logistic
regression over per-account features; reason codes are the features with the
largest positive contribution to an account's score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.functions.geo import haversine_m
from ridelog.functions.timefmt import seconds_between
from ridelog.operators.sequence import overall_rank
from ridelog.session import scratch_path

ACCOUNT_EVENT_TYPES = ("login", "failed_login", "purchase", "payout", "password_change",
                       "email_change", "device_added", "mfa_reset")
SECURITY_EVENT_TYPES = ("password_change", "email_change", "payout", "mfa_reset")


def route_risk(pings: DataFrame, stop_seconds: float = 120.0, jump_mps: float = 70.0,
               stop_weight: float = 0.6, jump_weight: float = 0.4,
               version: str = "route-rules-v1", block_seconds: int = 3600) -> DataFrame:
    """Trips with long stops or position jumps in their GPS pings.

    A long stop is a run of consecutive zero-speed pings lasting at least
    ``stop_seconds``; a jump is a consecutive pair implying more than
    ``jump_mps``. Score = stop_weight per stop + jump_weight per jump, capped at 1.
    """
    p = (pings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).dropDuplicates()
         .select("trip_id", "event_time", "lat", "lon", "speed_mps"))
    # Pings are ordered per (trip, hour block), never a whole trip in one task;
    # the last ping of the previous non-empty block is carried in from a small
    # per-block summary. Null times (if any) form the earliest block.
    order = ["event_time", "lat", "lon", "speed_mps"]
    ping = F.struct(*order)
    p = p.withColumn("_blk", F.coalesce(F.floor(F.unix_seconds("event_time") / block_seconds),
                                        F.lit(-(1 << 62))))
    w = Window.partitionBy("trip_id", "_blk").orderBy(*order)
    wb = Window.partitionBy("trip_id").orderBy("_blk")
    blocks = p.groupBy("trip_id", "_blk").agg(F.max(ping).alias("_last"))
    blocks = blocks.withColumn("_prev_last", F.lag("_last").over(wb)).drop("_last")
    p = p.withColumn("_prev_in", F.lag(ping).over(w)).join(blocks, ["trip_id", "_blk"])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_last"))
    dt = seconds_between(F.col("event_time"), prev["event_time"])
    dist = haversine_m(prev["lat"], prev["lon"], F.col("lat"), F.col("lon"))
    jump = prev.isNotNull() & F.when(dt > 0, dist / dt > jump_mps).otherwise(dist > 0)
    stopped = F.col("speed_mps") == 0
    run_start = stopped & (prev["speed_mps"].isNull() | (prev["speed_mps"] != 0))
    p = p.withColumn("_jump", F.coalesce(jump, F.lit(False))).withColumn(
        "_stopped", F.coalesce(stopped, F.lit(False))).withColumn(
        "_start", F.when(F.coalesce(run_start, F.lit(False)), ping))
    # A stop run is named by its first ping: the latest run start at or before
    # a stopped ping, found in its block or carried from earlier blocks.
    p = p.withColumn("_run_in", F.max("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = p.groupBy("trip_id", "_blk").agg(F.max("_start").alias("_bs"))
    starts = starts.withColumn("_carry", F.max("_bs").over(
        wb.rowsBetween(Window.unboundedPreceding, -1))).drop("_bs")
    p = p.join(starts, ["trip_id", "_blk"]).withColumn("_run", F.coalesce("_run_in", "_carry"))
    runs = (p.where("_stopped").groupBy("trip_id", "_run")
            .agg(F.min("event_time").alias("s"), F.max("event_time").alias("e"))
            .where(seconds_between(F.col("e"), F.col("s")) >= stop_seconds))
    stops = runs.groupBy("trip_id").agg(F.count(F.lit(1)).alias("stops"), F.max("e").alias("stop_t"))
    jumps = p.where("_jump").groupBy("trip_id").agg(F.count(F.lit(1)).alias("jumps"),
                                                   F.max("event_time").alias("jump_t"))
    j = stops.join(jumps, "trip_id", "full").fillna(0, ["stops", "jumps"])
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(F.col("jumps") > 0, F.lit("jump")), F.when(F.col("stops") > 0, F.lit("long_stop")))))
    return j.select(
        F.col("trip_id").alias("subject_id"), F.lit("route").alias("assessment_type"),
        F.least(F.lit(1.0), F.col("stops") * stop_weight + F.col("jumps") * jump_weight).alias("score"),
        reasons.alias("reasons"), F.greatest("stop_t", "jump_t").alias("evidence_time"),
        F.lit(version).alias("model_version"))


def account_features(events: DataFrame) -> DataFrame:
    """Per-account history features: counts by type, distinct devices and
    countries, payout and purchase totals, and the review label."""
    aggs = [F.count_if(F.col("event_type") == t).cast("double").alias(f"n_{t}")
            for t in ACCOUNT_EVENT_TYPES]
    aggs += [
        F.countDistinct("device_id").cast("double").alias("devices"),
        F.countDistinct("ip_country").cast("double").alias("countries"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "payout", F.col("amount"))), F.lit(0.0))
        .alias("payout_total"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "purchase", F.col("amount"))), F.lit(0.0))
        .alias("purchase_total"),
        F.max(F.col("confirmed_takeover").cast("int")).alias("label"),
        F.max("event_time").alias("last_event_time"),
    ]
    f = events.groupBy("account_id").agg(*aggs)
    total = sum((F.col(f"n_{t}") for t in ACCOUNT_EVENT_TYPES), F.lit(0.0))
    return f.withColumn("failed_share", F.col("n_failed_login") / F.greatest(total, F.lit(1.0)))


FEATURES = [f"n_{t}" for t in ACCOUNT_EVENT_TYPES] + [
    "devices", "countries", "payout_total", "purchase_total", "failed_share"]


def train_account_model(features: DataFrame, reg: float = 0.01):
    """Logistic regression on standardized features of labeled accounts."""
    labeled = features.where(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
    ])
    return pipe.fit(labeled)


def score_accounts(model, features: DataFrame, scored_at, version: str = "account-risk-lr-v1",
                   top_reasons: int = 3) -> DataFrame:
    """Score every account, rank by score (1 = highest) and add reason codes."""
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    scored = model.transform(features)
    prob = vector_to_array("probability")[1]
    z = vector_to_array("features")
    contrib = F.array(*[F.struct((z[i] * F.lit(c)).alias("w"), F.lit(name).alias("name"))
                        for i, (name, c) in enumerate(zip(FEATURES, coefs))])
    top = F.slice(F.reverse(F.array_sort(F.filter(contrib, lambda s: s["w"] > 0))), 1, top_reasons)
    out = scored.select("account_id", prob.alias("score"),
                        F.transform(top, lambda s: s["name"]).alias("reasons"))
    ranked = overall_rank(out.withColumn("_neg", -F.col("score")), ["_neg", "account_id"],
                          scratch_path(features.sparkSession, "ranked-accounts"))
    return ranked.select("account_id", "score", "rank", "reasons", F.lit(version).alias("model_version"),
                         F.lit(scored_at).cast("timestamp").alias("scored_at"))


def takeover_risk(events: DataFrame, lookback_seconds: int = 3600, failed_min: int = 3,
                  weights: tuple[float, float, float] = (0.4, 0.3, 0.3)) -> DataFrame:
    """Score security events from the account's last hour and its history.

    failed_logins: at least ``failed_min`` failed logins in the look-back;
    new_device / new_country: the event's device or country was not seen on
    the account before the look-back window. Failed logins are counted by a
    running window per (account, look-back block); each failed login also
    enters the next block, which is as far as a look-back can reach. A busy
    account is thus split across tasks, and no events are paired.
    """
    block = F.floor(F.unix_seconds("event_time") / lookback_seconds)
    watched = events.where(F.col("event_type").isin("failed_login", *SECURITY_EVENT_TYPES)).select(
        "event_id", "account_id", "event_time", "device_id", "ip_country",
        (F.col("event_type") == "failed_login").alias("_failed"), block.alias("_own"))
    spread = watched.withColumn("_block", F.explode(
        F.when(F.col("_failed"), F.array("_own", F.col("_own") + 1)).otherwise(F.array("_own"))))
    recent = (Window.partitionBy("account_id", "_block").orderBy(F.unix_micros("event_time"))
              .rangeBetween(-lookback_seconds * 1_000_000, Window.currentRow))
    start = F.col("event_time") - F.expr(f"make_interval(0,0,0,0,0,0,{lookback_seconds})")
    sec = (spread.withColumn("_fails", F.count_if("_failed").over(recent)).where(~F.col("_failed"))
           .withColumn("_start", start))
    first_dev = events.where(F.col("device_id").isNotNull()).groupBy("account_id", "device_id").agg(
        F.min("event_time").alias("_dev_first"))
    first_cty = events.groupBy("account_id", "ip_country").agg(F.min("event_time").alias("_cty_first"))
    j = (sec.join(first_dev, ["account_id", "device_id"], "left")
         .join(first_cty, ["account_id", "ip_country"], "left"))
    r_fail = F.col("_fails") >= failed_min
    r_dev = F.coalesce(F.col("_dev_first") >= F.col("_start"), F.lit(False))
    r_cty = F.coalesce(F.col("_cty_first") >= F.col("_start"), F.lit(False))
    score = (r_fail.cast("double") * weights[0] + r_dev.cast("double") * weights[1]
             + r_cty.cast("double") * weights[2])
    reasons = F.array_compact(F.array(F.when(r_fail, F.lit("failed_logins")),
                                      F.when(r_dev, F.lit("new_device")),
                                      F.when(r_cty, F.lit("new_country"))))
    return j.select("event_id", "account_id", F.round(score, 10).alias("score"),
                    reasons.alias("reasons"), F.col("event_time").alias("evidence_time"))


def latest_score_asof(events: DataFrame, scores: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Each event with the latest score computed at or before its time (nulls
    when the account has none yet).

    An as-of join without pairing rows: events and scores are unioned and cut
    into (account, time block) groups. Inside a block a running last score
    (scores sort before events at equal times) answers most events; a small
    per-block summary carries the latest score of earlier blocks across block
    boundaries. A busy account is thus ordered block by block, never in one
    task, and no event is compared with every score of its account.
    """
    s_struct = F.struct("scored_at", "score", "model_version")
    sc = scores.select("account_id", F.col("scored_at").alias("_t"), F.lit(0).alias("_kind"),
                       F.lit(None).cast("bigint").alias("event_id"),
                       F.lit(None).cast("timestamp").alias("event_time"), s_struct.alias("_s"))
    ev = events.select("account_id", F.col("event_time").alias("_t"), F.lit(1).alias("_kind"),
                       "event_id", "event_time",
                       F.lit(None).cast(sc.schema["_s"].dataType).alias("_s"))
    both = sc.unionByName(ev).withColumn("_blk", F.floor(F.unix_seconds("_t") / block_seconds))
    w = (Window.partitionBy("account_id", "_blk").orderBy("_t", "_kind", "_s")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = both.withColumn("_in", F.last("_s", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    per_blk = both.groupBy("account_id", "_blk").agg(F.max("_s").alias("_top"))
    wb = Window.partitionBy("account_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_blk.select("account_id", "_blk",
                             F.last("_top", ignorenulls=True).over(wb).alias("_carry"))
    hit = F.coalesce(F.col("_in"), F.col("_carry"))
    return (running.join(carried, ["account_id", "_blk"])
            .select("event_id", "account_id", "event_time", hit["score"].alias("score"),
                    hit["scored_at"].alias("scored_at"), hit["model_version"].alias("model_version")))


def apply_model(df: DataFrame, model, version: str, output: str = "score") -> DataFrame:
    """Apply a formula (a function DataFrame -> Column) or a fitted MLlib
    model at any stage, and stamp the model version on every row."""
    if callable(model) and not hasattr(model, "transform"):
        scored = df.withColumn(output, model(df))
    else:
        scored = model.transform(df).withColumn(output, vector_to_array("probability")[1])
    return scored.withColumn("model_version", F.lit(version))
