"""Prepare a training corpus: filter documents in stages, then pack what is left into sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridelog.llm import decontamination, near_duplicates, packing, quality, toxicity
from ridelog.llm.common import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def keep_civil(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.civil_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.distinct_documents(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


#: Each stage gets all documents that the one before kept; all but the last return documents.
STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read by the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
