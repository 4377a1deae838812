"""Strict trip-event contract over a JSON record log.

A record is valid when its value is UTF-8, one JSON object with no repeated
or unknown names, every field has the right JSON type and shape, and the
lifecycle rules hold. Field rules run first; lifecycle rules run only when all
field rules pass and stop at the first failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.functions.rules import collect_errors, violation
from ridelog.functions.strict_json import FieldRule, JsonContract, apply_strict
from ridelog.sources.log import COORDINATE, distinct_records, last_header

# Allowed values of the trip contract.
EVENT_TYPES = ("trip_requested", "driver_matched", "trip_started", "trip_completed")
ZONES = ("north", "south", "west")
VEHICLE_TYPES = ("standard", "xl", "accessible")
# Stage rank of each lifecycle event, in lifecycle order.
STAGE_RANK = {"trip_requested": 1, "driver_matched": 2, "trip_started": 3, "trip_completed": 4}

TRIP_FIELDS = ["trip_id", "event_type", "rider_id", "event_time", "zone", "driver_id", "fare"]

# Violation types grouped into dead-letter categories, first failing class first.
CATEGORY_OF_TYPE = [
    ("missing", "missing_value"),
    ("bad_utf8", "bad_utf8"),
    ("bad_json", "bad_json"),
    ("extra_forbidden", "unknown_field"),
    ("type_error", "bad_type"),
    ("pattern", "bad_field"),
    ("enum", "bad_field"),
    ("range", "bad_field"),
    ("lifecycle", "lifecycle"),
]


def trip_contract(trip_digits: int = 10, rider_digits: int = 8, driver_digits: int = 7,
                  with_vehicle_type: bool = False) -> JsonContract:
    """The strict trip contract; ID digit widths are parameters."""
    fields = [
        FieldRule("trip_id", pattern=f"trip_[0-9]{{{trip_digits}}}"),
        FieldRule("event_type", choices=EVENT_TYPES),
        FieldRule("rider_id", pattern=f"rider_[0-9]{{{rider_digits}}}"),
        FieldRule("event_time", kind="time"),
        FieldRule("zone", choices=ZONES),
        FieldRule("driver_id", required=False, pattern=f"driver_[0-9]{{{driver_digits}}}"),
        FieldRule("fare", kind="number", required=False, minimum=0.0),
    ]
    if with_vehicle_type:
        fields.append(FieldRule("vehicle_type", required=False, choices=VEHICLE_TYPES))
    return JsonContract(tuple(fields))


def lifecycle_error(event_type: Column, driver_id: Column, fare: Column) -> Column:
    """First failing lifecycle rule as a violation, or null.

    A request has no driver and no fare; every later stage needs a driver;
    only a completion carries a fare, and it must.
    """
    requested = event_type == "trip_requested"
    completed = event_type == "trip_completed"
    return (
        F.when(requested & driver_id.isNotNull(),
               violation("driver_id", "lifecycle", "trip_requested must not include driver_id"))
        .when(requested & fare.isNotNull(),
              violation("fare", "lifecycle", "trip_requested must not include fare"))
        .when(~requested & driver_id.isNull(),
              violation("driver_id", "lifecycle", F.concat(event_type, F.lit(" requires driver_id"))))
        .when(completed & fare.isNull(),
              violation("fare", "lifecycle", "trip_completed requires fare"))
        .when(~requested & ~completed & fare.isNotNull(),
              violation("fare", "lifecycle", F.concat(event_type, F.lit(" must not include fare"))))
    )


_TRIP_CACHE: dict = {}


def _trip_stage(contract: JsonContract):
    from pyspark import SparkContext
    key = (id(SparkContext._active_spark_context), contract)
    if key not in _TRIP_CACHE:
        life = lifecycle_error(F.col("event_type"), F.col("driver_id"), F.col("fare"))
        errors = (
            F.when(F.col("_whole_error").isNotNull(), F.array(F.col("_whole_error")))
            .when(F.size("_field_errors") > 0, F.col("_field_errors"))
            .otherwise(collect_errors(life))
        ).alias("errors")
        valid = F.size("errors") == 0
        names = [f.name for f in contract.fields]
        final = [F.when(valid, F.col(n)).alias(n) for n in names] + ["errors", valid.alias("valid")]
        _TRIP_CACHE[key] = (errors, final)
    return _TRIP_CACHE[key]


def check_trip_payload(df: DataFrame, text: Column, null_input: Column, utf8_ok: Column,
                       contract: JsonContract | None = None) -> DataFrame:
    """Add typed trip fields, ``errors`` and ``valid`` to rows carrying JSON text."""
    contract = contract or trip_contract()
    checked = apply_strict(df, text, contract, null_input=null_input, utf8_ok=utf8_ok)
    errors, final = _trip_stage(contract)
    names = [f.name for f in contract.fields]
    keep = [c for c in checked.columns if c not in ("_whole_error", "_field_errors", *names)]
    staged = checked.select(*keep, *names, errors)
    return staged.select(*keep, *final)


def fits_few_tasks(records: DataFrame) -> bool:
    """Whether a scan of these records is too small to give every core a task.

    The size of a stream's batches is not known beforehand; they are taken as small.
    """
    if records.isStreaming:
        return True
    spark = records.sparkSession
    size = records._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size < spark.sparkContext.defaultParallelism * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def validate_trip_log(log: DataFrame, topic: str | None = "trip-events",
                      contract: JsonContract | None = None) -> DataFrame:
    """Check every distinct record of a JSON trip log against the strict contract.

    Output: coordinate, key, headers, ``record_timestamp``, typed trip fields
    (null when invalid), ``errors`` and ``valid``. Landed
    copies collapse to one row per coordinate; producer retries at new offsets
    stay.

    Records are checked in the tasks that read them, and only typed fields are
    shuffled to collapse copies. A log too small to keep the cores busy is
    spread over more tasks first, as the checks cost more than moving it.
    """
    if topic is not None:
        log = log.where(F.col("topic") == topic)
    records = log.select("topic", "partition", "offset", "key", "value", "timestamp", "headers")
    if fits_few_tasks(records):
        records = records.repartition(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")), *COORDINATE)
    text = F.col("value").cast("string")
    checked = check_trip_payload(records, text, F.col("value").isNull(),
                                 F.is_valid_utf8(text), contract)
    # Checking before the copy-collapsing aggregate keeps later filters on
    # ``valid`` above it, so the contract is evaluated once per row.
    return (distinct_records(checked.drop("value"))
            .withColumnRenamed("timestamp", "record_timestamp")
            .select("topic", "partition", "offset", "key", "headers", "record_timestamp",
                    *TRIP_FIELDS, "errors", "valid"))


def valid_events(validated: DataFrame) -> DataFrame:
    """The typed event table of valid records."""
    return validated.where("valid").select(
        "topic", "partition", "offset", "record_timestamp",
        "trip_id", "event_type", "rider_id", "event_time", "zone", "driver_id", "fare")


def error_category(errors: Column) -> Column:
    """Dead-letter category: the first failing class in contract order.

    Only a record without a value is a missing value; a field that is absent is a bad field.
    """
    ranks = {t: i for i, (t, _) in enumerate(CATEGORY_OF_TYPE)}
    mapping = F.create_map(*[x for t, i in ranks.items() for x in (F.lit(t), F.lit(i))])
    best = F.array_min(F.transform(errors, lambda e: F.when(
        (e["type"] == "missing") & (e["location"] != "value"), ranks["pattern"]).otherwise(mapping[e["type"]])))
    names = F.array(*[F.lit(c) for _, c in CATEGORY_OF_TYPE])
    return F.element_at(names, best + 1)


def dead_letters(validated: DataFrame) -> DataFrame:
    """Invalid records with coordinate, key, trace id, category and error count."""
    return validated.where(~F.col("valid")).select(
        "topic", "partition", "offset", "key",
        last_header("trace-id").alias("trace_id"),
        error_category(F.col("errors")).alias("category"),
        F.size("errors").alias("error_count"))


def violation_rows(validated: DataFrame) -> DataFrame:
    """One row per failed rule: coordinate, location, type, message."""
    return (validated.where(~F.col("valid"))
            .select("topic", "partition", "offset", F.inline("errors"))
            .dropDuplicates(["topic", "partition", "offset", "location", "type"]))
