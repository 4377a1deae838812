"""Landed trip-request bodies: contract, receipts and run bookkeeping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.functions.strict_json import FieldRule, JsonContract, apply_strict, one_json
from ridelog.operators.trip_contract import ZONES
from ridelog.operators.trips import to_json_records, trimmed_body


def request_contract(request_digits: int = 10, rider_digits: int = 8,
                     max_sequence: int = 99) -> JsonContract:
    """Exactly the six request fields; sequence number a JSON integer 0..max."""
    return JsonContract((
        FieldRule("run_id"),
        FieldRule("sequence_number", kind="integer", minimum=0, maximum=max_sequence),
        FieldRule("request_id", pattern=f"request_[0-9]{{{request_digits}}}"),
        FieldRule("rider_id", pattern=f"rider_[0-9]{{{rider_digits}}}"),
        FieldRule("requested_at", kind="time"),
        FieldRule("zone", choices=ZONES),
    ))


def ingest_requests(lines: DataFrame, contract: JsonContract | None = None) -> DataFrame:
    """One receipt per line: accepted (202) with the derived trip-requested
    event, or rejected (422) with the sorted failing field names."""
    contract = contract or request_contract()
    body = trimmed_body(F.col("body"))
    checked = apply_strict(lines.select("line_id", "received_at", "body"), body, contract,
                           null_input=F.col("body").isNull(), whole_location="body")
    errs = F.when(F.col("_whole_error").isNotNull(), F.array(F.col("_whole_error"))).otherwise(
        F.col("_field_errors"))
    staged = checked.select("line_id", "received_at", *contract.names, errs.alias("_errs"))
    ok = F.size("_errs") == 0

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return staged.select(
        "line_id",
        F.when(ok, "accepted").otherwise("rejected").alias("status"),
        F.when(ok, 202).otherwise(422).alias("http_status"),
        keep(F.col("run_id")).alias("run_id"),
        keep(F.col("sequence_number").cast("int")).alias("sequence_number"),
        keep(F.regexp_replace("request_id", "^request_", "trip_")).alias("trip_id"),
        keep(F.lit("trip_requested")).alias("event_type"),
        keep(F.col("rider_id")).alias("rider_id"),
        keep(F.col("requested_at")).alias("event_time"),
        keep(F.col("zone")).alias("zone"),
        F.array_sort(F.array_distinct(F.transform("_errs", lambda e: e["location"])))
        .alias("error_locations"),
    )


def event_records(accepted: DataFrame) -> DataFrame:
    """Accepted requests as keyed log records; the line id stands for the source offset."""
    return to_json_records(accepted.select(
        F.lit(0).alias("partition"), F.col("line_id").alias("offset"), "trip_id", "event_type", "rider_id",
        "event_time", "zone", F.lit(None).cast("string").alias("driver_id"), F.lit(None).cast("double").alias("fare")))


def reconcile_stages(requested: DataFrame, accepted: DataFrame, published: DataFrame, consumed: DataFrame) -> DataFrame:
    """Counts per run of each stage that a request passes, and whether all agree.

    ``requested`` has ``run_id``, ``accepted`` also ``trip_id``; ``published`` and ``consumed`` hold the
    record keys found in the written event log and by its consumer.
    """
    def per_run(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))

    keyed = accepted.select("run_id", F.encode("trip_id", "UTF-8").alias("key"))
    counts = (per_run(requested, "requested").join(per_run(accepted, "accepted"), "run_id", "full")
              .join(per_run(keyed.join(published, "key", "left_semi"), "acknowledged"), "run_id", "full")
              .join(per_run(keyed.join(consumed, "key", "left_semi"), "consumed"), "run_id", "full")
              .fillna(0, ["requested", "accepted", "acknowledged", "consumed"]))
    return counts.withColumn("agree", (F.col("requested") == F.col("accepted"))
                             & (F.col("accepted") == F.col("acknowledged"))
                             & (F.col("acknowledged") == F.col("consumed")))


def run_lines(lines: DataFrame, run_id: str) -> DataFrame:
    """Lines whose trimmed body is a JSON object with this exact string run_id,
    with the sequence number when it is a JSON integer."""
    v = one_json(trimmed_body(F.col("body")))

    def typ(name):
        return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))
    rid = F.when(typ("run_id") == "STRING", F.try_variant_get(v, "$.run_id", "string"))
    seq = F.when(typ("sequence_number") == "BIGINT",
                 F.try_variant_get(v, "$.sequence_number", "int"))
    return (lines.select("line_id", F.schema_of_variant(v).startswith("OBJECT").alias("_obj"),
                         rid.alias("_rid"), seq.alias("sequence_number"))
            .where(F.col("_obj") & (F.col("_rid") == run_id))
            .select("line_id", "sequence_number"))


def sequence_coverage(accepted: DataFrame) -> DataFrame:
    """Per run: distinct sequence numbers, repeats and the numbers missing in 0..max."""
    g = accepted.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.countDistinct("sequence_number").alias("numbers"),
        F.max("sequence_number").alias("_max"), F.collect_set("sequence_number").alias("_seen"))
    missing = F.array_sort(F.array_except(F.sequence(F.lit(0), F.col("_max")), F.col("_seen")))
    return g.select("run_id", "numbers", (F.col("_rows") - F.col("numbers")).alias("repeats"),
                    missing.alias("missing")).withColumn(
        "complete", (F.col("repeats") == 0) & (F.size("missing") == 0))


def result_lines(accepted: DataFrame, topic: str = "request_lines") -> DataFrame:
    """Result records in sorted-key order, each naming the landed record
    (topic, partition 0, offset = line id) that carried its event."""
    from ridelog.functions.timefmt import utc_iso
    return accepted.select(
        utc_iso(F.col("event_time")).alias("event_time"),
        F.lit("processed").alias("processing_status"), "run_id", "sequence_number",
        F.struct(F.col("line_id").cast("bigint").alias("offset"), F.lit(0).alias("partition"),
                 F.lit(topic).alias("topic")).alias("source"),
        "trip_id", "zone")
