"""Order contract and the derived order metric."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.functions.rules import collect_errors, fail_if, full_match

LARGE_ORDER_UNITS = 0.5


def order_errors(df: DataFrame) -> DataFrame:
    """Add ``errors``: non-negative numbers, ``Item_`` + digits, non-empty
    city and state, non-negative zipcode (nested fields checked by path)."""
    def neg(c):
        return F.col(c).isNull() | (F.col(c) < 0)
    checks = collect_errors(
        fail_if(neg("ordertime"), "ordertime", "range", "must be >= 0"),
        fail_if(neg("orderid"), "orderid", "range", "must be >= 0"),
        fail_if(~F.coalesce(full_match(F.col("itemid"), "Item_[0-9]+"), F.lit(False)),
                "itemid", "pattern", "must match Item_<digits>"),
        fail_if(neg("orderunits") | F.isnan("orderunits"), "orderunits", "range",
                "must be >= 0 and a number"),
        fail_if(F.coalesce(F.length("address.city"), F.lit(0)) == 0, "address.city", "missing",
                "must not be empty"),
        fail_if(F.coalesce(F.length("address.state"), F.lit(0)) == 0, "address.state", "missing",
                "must not be empty"),
        fail_if(neg("address.zipcode"), "address.zipcode", "range", "must be >= 0"),
    )
    return df.withColumn("errors", checks)


def order_metric(orders: DataFrame) -> DataFrame:
    """One metric per valid order, keyed and identified by its source coordinate."""
    rid = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"),
                      F.col("offset").cast("string"))
    return orders.select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), rid.alias("source_record_id"),
        "orderid", "itemid", "orderunits",
        F.when(F.col("orderunits") >= LARGE_ORDER_UNITS, "large").otherwise("standard")
        .alias("size_band"))


def provenance_headers(metrics: DataFrame) -> DataFrame:
    """Source topic, partition and offset attached as UTF-8 headers."""
    def h(name, c):
        return F.struct(F.lit(name).alias("key"), F.encode(c.cast("string"), "UTF-8").alias("value"))
    return metrics.select("source_record_id", F.array(
        h("source-topic", F.col("source_topic")), h("source-partition", F.col("source_partition")),
        h("source-offset", F.col("source_offset"))).alias("headers"))
