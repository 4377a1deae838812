"""Repairs of rejected trip records whose fault has one safe fix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.functions.rules import full_match
from ridelog.functions.strict_json import one_json
from ridelog.operators.trip_contract import TRIP_FIELDS, check_trip_payload
from ridelog.sources.log import COORDINATE, distinct_records

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rejected_records(log: DataFrame, topic: str) -> DataFrame:
    """Coordinate and value of the topic's records that break the trip contract, each once."""
    text = F.col("value").cast("string")
    checked = check_trip_payload(log.where(F.col("topic") == topic).select(*COORDINATE, "value"), text, F.col("value").isNull(), F.is_valid_utf8(text))
    # Valid records lose their values before copies are collapsed, so only rejected values are shuffled.
    return distinct_records(checked.select(*COORDINATE, F.when(~F.col("valid"), F.col("value")).alias("value"), "valid")).where("not valid").drop("valid")


def repair_records(rejected: DataFrame) -> DataFrame:
    """Repair rejected records and check them again.

    A value that is one JSON object without repeated names loses unknown fields; a zone loses white space at both
    ends and capital letters; a fare written as text becomes its number. Nothing is guessed or filled in.

    Adds the typed trip fields (null where still invalid), ``errors``, ``valid`` and ``fixes``, the names of the
    repairs that changed something.
    """
    text = F.col("value").cast("string")
    read = rejected.select("*", F.is_valid_utf8(text).alias("_readable"), text.alias("_old")).withColumn("_v", F.when(F.col("_readable"), one_json(F.col("_old"))))

    def field(name: str, kind: str = "variant"):
        return F.try_variant_get("_v", f"$['{name}']", kind)

    def worded(name: str):
        return F.when(F.schema_of_variant(field(name)) == "STRING", field(name, "string"))

    zone = F.translate(F.regexp_replace("_zone", r"^[ \t\r\n]+|[ \t\r\n]+$", ""), CAPITALS, SMALL)
    number = F.when(full_match(F.col("_fare"), r"[0-9]+(\.[0-9]+)?"), F.col("_fare").try_cast("double"))
    known = F.array(*map(F.lit, TRIP_FIELDS))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    found = (read.select("*", is_object.alias("_object"), worded("zone").alias("_zone"), worded("fare").alias("_fare"))
             .withColumns({"_new_zone": zone, "_new_fare": F.when(number < float("inf"), number)}))
    fixes = F.when(F.col("_object"), F.array_compact(F.array(
        F.when(F.col("_new_fare").isNotNull(), F.lit("fare")),
        F.when(F.size(F.array_except(F.json_object_keys("_old"), known)) > 0, F.lit("fields")),
        F.when(F.col("_zone") != F.col("_new_zone"), F.lit("zone")))))
    # A text becomes JSON as the only element of an array, without the array's brackets.
    new = {"zone": F.when(F.col("_new_zone").isNotNull(), F.regexp_extract(F.to_json(F.array("_new_zone")), r"(?s)^\[(.*)\]$", 1)),
           "fare": F.col("_new_fare").cast("string")}
    members = [F.concat(F.lit(f'"{name}":'), F.coalesce(new.get(name, F.lit(None)), F.to_json(field(name)))) for name in TRIP_FIELDS]
    repaired = F.when(F.col("_object"), F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))).otherwise(F.col("_old"))
    mended = found.select(*rejected.columns, "_readable", fixes.alias("fixes"), repaired.alias("_text_now"))
    return check_trip_payload(mended, F.col("_text_now"), F.col("value").isNull(), F.col("_readable")).drop("_readable", "_text_now")
