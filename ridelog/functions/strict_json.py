"""Strict JSON contracts checked with Spark's variant type.

``from_json`` is forgiving: it ignores unknown keys, turns numbers into
strings and strings into null doubles. A strict contract must see the JSON
token type of every field, so the text is parsed once into a variant and each
field's type is read with ``schema_of_variant``. Duplicate keys make
``try_parse_json`` return null, so they count as a bad document.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.functions.rules import empty_errors, collect_errors, fail_if, full_match, violation

# Zoned ISO-8601 instant: date, T, time with optional fraction, then Z or an offset.
ZONED_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})"


@dataclass(frozen=True)
class FieldRule:
    """One field of a strict JSON contract.

    kind: ``string``, ``number`` (any JSON number), ``integer`` (a JSON
    integer) or ``time`` (a zoned ISO-8601 string).
    """

    name: str
    kind: str = "string"
    required: bool = True
    pattern: str | None = None
    choices: tuple[str, ...] | None = None
    minimum: float | None = None
    maximum: float | None = None


@dataclass(frozen=True)
class JsonContract:
    fields: tuple[FieldRule, ...]
    forbid_extra: bool = True
    extra_location: str = "value"

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


@dataclass
class Parsed:
    """Columns produced by :func:`parse_strict`."""

    record_error: Column
    field_errors: Column
    values: dict[str, Column] = field(default_factory=dict)


def _path(name: str) -> str:
    return f"$['{name}']"


def listed_json(text: Column) -> Column:
    """The variant of an array built around the text, or null."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def one_json(text: Column, listed: Column | None = None) -> Column:
    """The variant value of text that is exactly one JSON value, else null.

    Spark's parser ignores what follows a value. Text after it breaks at least one of an array and an
    object built around the text, or gives the array a second element. Only text with a closing bracket
    can end the array early, so other text is not parsed a second time. ``listed`` is a column that already
    holds :func:`listed_json` of the text.
    """
    listed = listed_json(text) if listed is None else listed
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = (~text.contains("]") | named.isNotNull()) & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def token_type(v: Column, name: str) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    OBJECT<..>, ARRAY<..>, VOID (an explicit null), or SQL null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, _path(name), "variant"))


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _field_checks(rule: FieldRule, t: Column, raw: Column) -> tuple[list[Column], Column]:
    """Checks for one field given its token type and raw value columns."""
    missing = t.isNull()
    is_null = t == "VOID"
    if rule.kind in ("string", "time"):
        well_typed = t == "STRING"
    elif rule.kind == "number":
        well_typed = _is_number(t)
    elif rule.kind == "integer":
        well_typed = t == "BIGINT"
    else:
        raise ValueError(f"unknown field kind {rule.kind}")
    typed = F.when(well_typed, raw)
    checks: list[Column] = []
    if rule.required:
        checks.append(fail_if(missing, rule.name, "missing", "field required"))
        checks.append(fail_if(~missing & ~well_typed, rule.name, "type_error",
                              f"expected a JSON {rule.kind}"))
    else:
        checks.append(fail_if(~missing & ~is_null & ~well_typed, rule.name, "type_error",
                              f"expected a JSON {rule.kind} or null"))
    value = typed
    if rule.kind == "time":
        value = F.when(full_match(typed, ZONED_TIME), F.try_to_timestamp(typed))
        checks.append(fail_if(typed.isNotNull() & value.isNull(), rule.name, "pattern",
                              "expected an ISO-8601 time with Z or an offset"))
    if rule.pattern is not None:
        checks.append(fail_if(typed.isNotNull() & ~full_match(typed, rule.pattern),
                              rule.name, "pattern", f"must match {rule.pattern}"))
    if rule.choices is not None:
        checks.append(fail_if(typed.isNotNull() & ~typed.isin(*rule.choices),
                              rule.name, "enum", "must be one of " + ", ".join(rule.choices)))
    if rule.minimum is not None or rule.maximum is not None or rule.kind == "number":
        bad = F.lit(False)
        if rule.kind == "number":
            bad = bad | F.isnan(typed)
        if rule.minimum is not None:
            bad = bad | (typed < F.lit(rule.minimum))
        if rule.maximum is not None:
            bad = bad | (typed > F.lit(rule.maximum))
        checks.append(fail_if(typed.isNotNull() & bad, rule.name, "range", "out of range"))
    return checks, value


_RAW_TYPE = {"string": "string", "time": "string", "number": "double", "integer": "bigint"}


_STAGE_CACHE: dict = {}


def _stages(contract: JsonContract, whole_location: str, prefix: str):
    """Column expressions of the contract, built once per Spark context.

    Building them costs thousands of JVM calls; they hold only column names,
    so one set serves every DataFrame checked against the same contract.
    """
    from pyspark import SparkContext
    sc = SparkContext._active_spark_context
    key = (id(sc), contract, whole_location, prefix)
    if key in _STAGE_CACHE:
        return _STAGE_CACHE[key]
    parse = [F.when(F.col("_utf8"), one_json(F.col("_text"), F.col("_listed"))).alias("_v"),
             F.when(F.col("_utf8"), F.json_object_keys("_text")).alias("_keys")]
    typed_cols = []
    for rule in contract.fields:
        got = F.try_variant_get(F.col("_v"), _path(rule.name), "variant")
        typed_cols.append(F.schema_of_variant(got).alias(f"_t_{rule.name}"))
        typed_cols.append(F.try_variant_get(F.col("_v"), _path(rule.name), _RAW_TYPE[rule.kind])
                          .alias(f"_r_{rule.name}"))
    is_object = (F.col("_v").isNotNull() & F.col("_keys").isNotNull()
                 & F.schema_of_variant(F.col("_v")).startswith("OBJECT"))
    obj = F.coalesce(is_object, F.lit(False)).alias("_obj")
    whole = (F.when(F.col("_null"), violation(whole_location, "missing", "record value is null"))
             .when(~F.col("_utf8"), violation(whole_location, "bad_utf8", "value is not valid UTF-8"))
             .when(~F.col("_obj"), violation(whole_location, "bad_json", "value is not one JSON object"))
             ).alias("_whole_error")
    checks: list[Column] = []
    values = []
    for rule in contract.fields:
        c, value = _field_checks(rule, F.col(f"_t_{rule.name}"), F.col(f"_r_{rule.name}"))
        checks.extend(c)
        values.append(value.alias(prefix + rule.name))
    field_errors = collect_errors(*checks)
    if contract.forbid_extra:
        extras = F.array_except(F.col("_keys"), F.array(*[F.lit(n) for n in contract.names]))
        field_errors = F.concat(field_errors, F.transform(
            F.coalesce(extras, F.array().cast("array<string>")),
            lambda k: violation(k, "extra_forbidden", "extra field not permitted")))
    ok = F.col("_whole_error").isNull()
    final = [F.when(ok, F.col("_fe")).otherwise(empty_errors()).alias("_field_errors"),
             *[F.when(ok, F.col(prefix + r.name)).alias(prefix + r.name) for r in contract.fields]]
    built = (parse, typed_cols, obj, whole, field_errors.alias("_fe"), values, final)
    _STAGE_CACHE[key] = built
    return built


def apply_strict(df: DataFrame, text: Column, contract: JsonContract,
                 null_input: Column | None = None, utf8_ok: Column | None = None,
                 whole_location: str = "value", prefix: str = "") -> DataFrame:
    """Add one typed column per field plus ``_whole_error`` and ``_field_errors``.

    Whole-record failures, in order: null input (missing), bad UTF-8, not one
    JSON object. When one fires, field errors are empty and fields are null.
    The work is staged in projections so that the document is parsed once and
    each field's type is read once.
    """
    keep = df.columns
    null_c = null_input if null_input is not None else F.lit(False)
    utf8_c = utf8_ok if utf8_ok is not None else F.lit(True)
    parse, typed_cols, obj, whole, field_errors, values, final = _stages(
        contract, whole_location, prefix)
    stage1 = df.select(*keep, text.alias("_text"), null_c.alias("_null"), utf8_c.alias("_utf8"))
    stage1 = stage1.withColumn("_listed", F.when(F.col("_utf8"), listed_json(F.col("_text"))))
    stage1 = stage1.select(*keep, "_null", "_utf8", *parse)
    stage2 = stage1.select(*keep, "_null", "_utf8", "_keys", obj, *typed_cols)
    stage3 = stage2.select(*keep, whole, field_errors, *values)
    return stage3.select(*keep, "_whole_error", *final)
