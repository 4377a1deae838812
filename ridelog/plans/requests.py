"""Jobs over landed trip-request bodies."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.functions.strict_json import one_json
from ridelog.operators import requests as R
from ridelog.operators.trips import trimmed_body
from ridelog.session import scratch_path, use_utc
from ridelog.sources.log import read_log
from ridelog.sources.publish import append_to_log
from ridelog.sources.sinks import read_jsonl, write_jsonl, write_table
from ridelog.sources.tables import read_table

DEFAULT_RUN = "run-000-00001"
EVENT_TOPIC = "trip-events"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "request_lines")


def request_ingest(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Accepted (202) and rejected (422) receipts, one per landed line.

    Receipts are written to ``receipts`` in the output folder, rejections apart from accepted ones and each
    call in a folder of its own; the accepted events of this call are appended to the event log in ``events``.
    """
    out, call = out or scratch_path(spark, "request-ingest"), uuid4().hex
    written = write_table(R.ingest_requests(_lines(spark, tables)).withColumn("call", F.lit(call)), f"{out}/receipts", ("status", "call"), "append")
    receipts = written.where(F.col("call") == call).drop("call")
    append_to_log(spark, R.event_records(receipts.where(F.col("status") == "accepted")), f"{out}/events", EVENT_TOPIC)
    return receipts


def accepted_events(spark: SparkSession, tables: str) -> DataFrame:
    return R.ingest_requests(_lines(spark, tables)).where(F.col("status") == "accepted")


def payload_run_filter(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return R.run_lines(_lines(spark, tables), run_id)


def sequence_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return R.sequence_coverage(accepted_events(spark, tables))


def jsonl_result_sink(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN,
                      mode: str = "first", path: str | None = None) -> DataFrame:
    """Write one run's accepted events as sorted-key JSON lines; return the parsed lines."""
    ingest = R.ingest_requests(_lines(spark, tables))
    accepted = ingest.where((F.col("status") == "accepted") & (F.col("run_id") == run_id))
    results = R.result_lines(accepted.select("line_id", "run_id", "sequence_number", "trip_id",
                                             "event_time", "zone"))
    out = path or scratch_path(spark, "jsonl-results")
    write_jsonl(results, out, mode)
    return read_jsonl(spark, out)


def stage_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Requested, accepted, acknowledged and consumed counts per run.

    requested: lines naming the run; accepted: valid requests; acknowledged:
    accepted events found in the event log that the ingest job wrote; consumed:
    accepted trips whose key a consumer of the trip log finds. ``agree`` is
    true when all four match.
    """
    v = one_json(trimmed_body(F.col("body")))
    rid = F.when(F.schema_of_variant(F.try_variant_get(v, "$.run_id", "variant")) == "STRING",
                 F.try_variant_get(v, "$.run_id", "string"))
    requested = _lines(spark, tables).select(rid.alias("run_id")).where(F.col("run_id").isNotNull())
    out = scratch_path(spark, "request-ingest")
    accepted = request_ingest(spark, tables, out).where(F.col("status") == "accepted")
    published = read_log(spark, f"{out}/events", EVENT_TOPIC).select("key")
    consumed = read_log(spark, f"{tables.rstrip('/')}/trip_log.parquet", EVENT_TOPIC).select("key")
    return R.reconcile_stages(requested, accepted, published, consumed)


# Reference SQL (DuckDB, tables registered as views): the request contract restated.
REQUEST_RECEIPTS_SQL = """
WITH l AS (SELECT line_id, regexp_replace(body, '^[\\s\\x{FEFF}]+|\\s+$', '', 'g') AS b FROM request_lines),
j AS (SELECT line_id, CASE WHEN json_valid(b) AND json_type(b) = 'OBJECT'
                            AND len(json_keys(b)) = len(list_distinct(json_keys(b))) THEN b END AS doc
      FROM l),
f AS (
  SELECT line_id, doc, json_keys(doc) AS ks,
         json_type(doc, '$.run_id') AS t_run, json_extract_string(doc, '$.run_id') AS run_id,
         json_type(doc, '$.sequence_number') AS t_seq,
         TRY_CAST(json_extract(doc, '$.sequence_number') AS BIGINT) AS seq,
         json_type(doc, '$.request_id') AS t_req, json_extract_string(doc, '$.request_id') AS request_id,
         json_type(doc, '$.rider_id') AS t_rider, json_extract_string(doc, '$.rider_id') AS rider_id,
         json_type(doc, '$.requested_at') AS t_at, json_extract_string(doc, '$.requested_at') AS at_text,
         json_type(doc, '$.zone') AS t_zone, json_extract_string(doc, '$.zone') AS zone
  FROM j),
e AS (
  SELECT *, CASE WHEN doc IS NULL THEN ['body'] ELSE list_sort(list_distinct(list_concat(list_filter([
      CASE WHEN coalesce(t_run, '') <> 'VARCHAR' THEN 'run_id' END,
      CASE WHEN NOT coalesce(t_seq IN ('BIGINT', 'UBIGINT') AND seq BETWEEN 0 AND 99, false)
           THEN 'sequence_number' END,
      CASE WHEN NOT coalesce(t_req = 'VARCHAR' AND regexp_full_match(request_id, 'request_[0-9]{10}'), false)
           THEN 'request_id' END,
      CASE WHEN NOT coalesce(t_rider = 'VARCHAR' AND regexp_full_match(rider_id, 'rider_[0-9]{8}'), false)
           THEN 'rider_id' END,
      CASE WHEN NOT coalesce(t_at = 'VARCHAR' AND regexp_full_match(at_text,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})')
           AND TRY_CAST(at_text AS TIMESTAMPTZ) IS NOT NULL, false) THEN 'requested_at' END,
      CASE WHEN NOT coalesce(t_zone = 'VARCHAR' AND zone IN ('north', 'south', 'west'), false) THEN 'zone' END
    ], lambda x: x IS NOT NULL), list_filter(ks, lambda k: k NOT IN ('run_id', 'sequence_number',
      'request_id', 'rider_id', 'requested_at', 'zone'))))) END AS errs
  FROM (SELECT l.line_id, f.* EXCLUDE (line_id) FROM l LEFT JOIN f USING (line_id)))
SELECT line_id, CASE WHEN len(errs) = 0 THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN len(errs) = 0 THEN 202 ELSE 422 END AS http_status,
       CASE WHEN len(errs) = 0 THEN run_id END AS run_id,
       CASE WHEN len(errs) = 0 THEN CAST(seq AS INTEGER) END AS sequence_number,
       CASE WHEN len(errs) = 0 THEN regexp_replace(request_id, '^request_', 'trip_') END AS trip_id,
       CASE WHEN len(errs) = 0 THEN 'trip_requested' END AS event_type,
       CASE WHEN len(errs) = 0 THEN rider_id END AS rider_id,
       CASE WHEN len(errs) = 0 THEN CAST(at_text AS TIMESTAMPTZ) END AS event_time,
       CASE WHEN len(errs) = 0 THEN zone END AS zone, errs AS error_locations
FROM e
"""

RUN_COVERAGE_SQL = f"""
WITH a AS (SELECT * FROM ({REQUEST_RECEIPTS_SQL}) WHERE status = 'accepted'),
g AS (SELECT run_id, count(*) AS n_rows, count(DISTINCT sequence_number) AS numbers,
             max(sequence_number) AS hi FROM a GROUP BY run_id),
s AS (SELECT g.run_id, t.i FROM g, generate_series(0, g.hi) t(i)),
m AS (SELECT s.run_id, list(s.i ORDER BY s.i) AS missing FROM s
      ANTI JOIN a ON a.run_id = s.run_id AND a.sequence_number = s.i GROUP BY s.run_id)
SELECT g.run_id, numbers, n_rows - numbers AS repeats, coalesce(m.missing, []) AS missing,
       n_rows = numbers AND len(coalesce(m.missing, [])) = 0 AS complete
FROM g LEFT JOIN m USING (run_id)
"""

RUN_LINES_SQL = """
WITH l AS (SELECT line_id, regexp_replace(body, '^[\\s\\x{FEFF}]+|\\s+$', '', 'g') AS b FROM request_lines),
j AS (SELECT line_id, b FROM l WHERE json_valid(b) AND json_type(b) = 'OBJECT'
        AND len(json_keys(b)) = len(list_distinct(json_keys(b))))
SELECT line_id, CASE WHEN json_type(b, '$.sequence_number') IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract(b, '$.sequence_number') AS INTEGER) END AS sequence_number
FROM j WHERE json_type(b, '$.run_id') = 'VARCHAR' AND json_extract_string(b, '$.run_id') = 'run-000-00001'
"""
