"""Revised hourly sales against reference SQL and over several runs; the distance model's split, error and storage."""

import duckdb
import pytest
from pyspark.sql import functions as F
from ridelog.plans import accounts
from ridelog.streaming import sales
from tests.conftest import tables_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_match_reference_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same(accounts.revised_hourly_sales(spark, folder), duck(folder), accounts.REVISED_SALES_SQL)


def test_sales_published_in_parts(spark, tables, tmp_path):
    """Activity landing in four parts gives the same totals; first results and corrections are published once they hold."""
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    activity = spark.read.parquet(f"{tables}/account_activity.parquet")
    cuts = [None, *activity.select(F.unix_micros("received_at").alias("t")).approxQuantile("t", [0.3, 0.6, 0.8], 0), None]
    at = F.unix_micros("received_at")
    for low, high in zip(cuts, cuts[1:]):
        part = activity.where((at > low) if low else F.lit(True)).where((at <= high) if high else F.lit(True))
        part.coalesce(1).write.mode("append").parquet(landed)
        sales.publish_sales(spark, landed, out)
    con = duck(tables)
    assert_same(sales.read_sales(spark, out), con, accounts.REVISED_SALES_SQL)
    first = spark.read.parquet(f"{out}/first_results")
    expected = f"SELECT hour, first_count, first_amount FROM ({accounts.REVISED_SALES_SQL}) WHERE first_count > 0 " \
               "AND hour + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM account_activity)"
    assert_same(first.drop("batch_id"), con, expected)
    latest = spark.read.parquet(f"{out}/corrections").groupBy("hour").agg(F.max_by("final_count", "batch_id").alias("final_count"))
    assert_same(latest, con, f"SELECT hour, final_count FROM ({accounts.REVISED_SALES_SQL}) WHERE late > 0")
    discarded = spark.read.parquet(f"{out}/purchases").where("outcome = 'discarded'").count()
    assert discarded == con.execute(f"SELECT sum(discarded) FROM ({accounts.REVISED_SALES_SQL})").fetchone()[0]


def test_sales_of_a_table_in_several_files(spark, tmp_path):
    """A table may be a folder of files, whose name ends like a file's."""
    rows = [("a", "2026-07-01 10:10", "2026-07-01 10:11", 5.0), ("b", "2026-07-01 11:30", "2026-07-01 11:31", 7.0),
            ("c", "2026-07-01 10:50", "2026-07-01 11:40", 2.0)]
    activity = spark.createDataFrame(rows, "event_id string, event_time string, received_at string, amount double").select(
        "event_id", F.lit("account").alias("account_id"), F.col("event_time").cast("timestamp"), F.col("received_at").cast("timestamp"),
        F.lit("purchase").alias("event_type"), "amount")
    activity.repartition(3, "event_id").write.parquet(str(tmp_path / "account_activity.parquet"))
    got = {r.hour.hour: r[1:] for r in accounts.revised_hourly_sales(spark, str(tmp_path)).orderBy("hour").collect()}
    assert got == {10: (1, 5.0, 1, 0, 2, 7.0), 11: (1, 7.0, 0, 0, 1, 7.0)}
