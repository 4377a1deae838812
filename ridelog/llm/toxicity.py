"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm import common
from ridelog.llm.common import highest, id_residue, in_hash_order, sigmoid, slices, stored
from ridelog.session import ship_by_value

#: N-gram lengths in characters, and the bits of their hashes.
GRAMS, HASH_BITS = (4, 5, 6), 22
#: Labelled documents to learn from at most, and n-grams to keep (up to 65,536).
SAMPLE_DOCUMENTS, SAMPLE_GRAMS = 20_000, 8_192
#: Characters of text that are hashed at a time.
PART_SIZE = 1 << 20
_GAP = "\0" * max(GRAMS)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ONE_SPACE = np.array([32 if b in common.SPACES or b in b".,;:!?\"'()" else b for b in range(128)], dtype=np.uint32)


def gram_hashes(parts: list[str]):
    """For each n-gram length: the hashes in a run of text parts, and the part and place of each.

    Zeros between parts are longer than any n-gram; those that hold one are left out.
    """
    ends = np.cumsum([len(p) + len(_GAP) for p in parts])
    data = np.frombuffer(_GAP.join([*parts, ""]).encode("utf-32-le"), dtype=np.uint32)
    data = np.where(data < 128, _ONE_SPACE[np.minimum(data, 127)], data)
    mixed = data.astype(np.uint64) + np.uint64(1)
    state = mixed
    for n in range(2, max(GRAMS) + 1):
        state = state[:-1] * _FACTOR + mixed[n - 1:]
        if n in GRAMS:
            at = np.flatnonzero((data[:1 - n] != 0) & (data[n - 1:] != 0))
            hashes = (state ^ (state >> np.uint64(29))) * _FACTOR >> np.uint64(64 - HASH_BITS)
            yield hashes.astype(np.int32)[at], at, ends


def text_grams(texts: list[bytes], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text: rows and hashes, or with ``known`` (hash to feature, -1: none) features.

    Long texts are cut into parts that overlap by less than the longest n-gram, and few parts are hashed
    at a time.
    """
    parts, owners = [], []
    for row, text in enumerate(texts):
        text = " " + text.decode("utf-8", "replace").lower() + " "
        for at in range(0, len(text), PART_SIZE):
            parts.append(text[at:at + PART_SIZE + max(GRAMS) - 1])
            owners.append(row)
    found = [np.empty(0, dtype=np.int64)]
    for start, end in slices(parts, PART_SIZE):
        own = np.array(owners[start:end])
        for hashes, at, ends in gram_hashes(parts[start:end]):
            if known is not None:
                hashes = known[hashes]
                at, hashes = at[hashes >= 0], hashes[hashes >= 0]
            found.append(np.unique(own[np.searchsorted(ends, at, "right")] << 32 | hashes.astype(np.int64)))
    pairs = np.unique(np.concatenate(found))
    return pairs >> 32, pairs & 0xFFFFFFFF


def _gram_counts(batches):
    """Documents of each class that hold an n-gram, summed over a task's rows."""
    counts = np.zeros((2, 1 << HASH_BITS), dtype=np.int32)
    for batch in batches:
        texts, toxic = batch["text"].tolist(), batch["toxic"].to_numpy() == 1
        for start, end in slices(texts, PART_SIZE):
            rows, grams = text_grams(texts[start:end])
            np.add.at(counts, (toxic[start:end][rows].astype(np.int64), grams), 1)
    for found in np.array_split(np.flatnonzero(counts.any(axis=0)), 16):
        yield pd.DataFrame({"gram": found, "toxic": counts[1, found].astype(np.int64), "clean": counts[0, found].astype(np.int64)})


def _known(grams: np.ndarray) -> np.ndarray:
    known = np.full(1 << HASH_BITS, -1, dtype=np.int32)
    known[grams] = np.arange(len(grams))
    return known


def _feature_rows(batches, grams: np.ndarray):
    known = _known(grams)
    for batch in batches:
        for start, end in slices(batch["text"].tolist(), PART_SIZE):
            part = batch.iloc[start:end]
            rows, features = text_grams(part["text"].tolist(), known)
            bounds = np.searchsorted(rows, np.arange(len(part) + 1))
            yield pd.DataFrame({"toxic": part["toxic"].to_numpy(), "features": [features[a:b].astype(np.uint16).tobytes() for a, b in zip(bounds, bounds[1:])]})


def fit_weights(rows: list[tuple[int, np.ndarray]], ratios: np.ndarray, steps: int = 400, rate: float = 0.2, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on n-gram presence scaled by log-count ratios: weights and intercept."""
    labels = np.array([y for y, _ in rows], dtype=float)
    at = np.repeat(np.arange(len(rows)), [len(f) for _, f in rows])
    feature = np.concatenate([f for _, f in rows]).astype(np.int64)
    scaled = ratios[feature]
    prior = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weights, offset = np.zeros(len(ratios)), float(np.log(prior / (1 - prior)))
    past, past_offset = np.full(len(ratios), 1e-8), 1e-8
    for _ in range(steps):
        left = labels - sigmoid(np.bincount(at, weights[feature] * scaled, len(rows)) + offset)
        step = np.bincount(feature, left[at] * scaled, len(ratios)) / len(rows) - penalty * weights
        past, past_offset = past + step ** 2, past_offset + left.mean() ** 2
        weights, offset = weights + rate * step / np.sqrt(past), offset + rate * left.mean() / np.sqrt(past_offset)
    return weights * ratios, offset


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> dict:
    """Train on at most 20,000 labelled documents, chosen by a hash of their ids.

    N-grams are ranked by how far the share of toxic documents among those that hold them is from chance;
    the 8,192 furthest are kept. Without labels of both kinds every score is the share of label 1.
    """
    ship_by_value(common, sys.modules[__name__])
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    chosen = in_hash_order("doc_id", SAMPLE_DOCUMENTS)(known)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sample = stored(docs.sparkSession, texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "toxicity-sample")
    of = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = of.get(1, 0), of.get(0, 0)
    if not toxic or not clean:
        return {"grams": np.empty(0, dtype=np.int64), "weights": np.empty(0), "offset": 20.0 if toxic else -20.0}
    chance = toxic / (toxic + clean)
    held = F.col("toxic") + F.col("clean")
    counted = stored(docs.sparkSession, sample.mapInPandas(_gram_counts, "gram long, toxic long, clean long").groupBy("gram")
                     .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(held >= 3)
                     .withColumn("apart", F.abs(F.col("toxic") - held * chance) / F.sqrt(held * chance * (1 - chance))), "gram-counts")
    counts = highest(counted, "apart", SAMPLE_GRAMS, "gram").collect()
    grams, p, q = np.array([[r["gram"], r["toxic"], r["clean"]] for r in counts], dtype=np.int64).reshape(-1, 3).T
    ratios = np.log((p + 1) / (toxic + 2)) - np.log((q + 1) / (clean + 2))
    rows = sample.mapInPandas(partial(_feature_rows, grams=grams), "toxic int, features binary").collect()
    weights, offset = fit_weights([(r["toxic"], np.frombuffer(r["features"], dtype=np.uint16)) for r in rows], ratios)
    return {"grams": grams, "weights": weights, "offset": offset}


def toxicity(docs: DataFrame, labels: DataFrame) -> Column:
    """The toxicity score of ``text`` as a column, learnt from ``docs`` and ``labels``."""
    model = learn_toxicity(docs, labels)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, weights = _known(model["grams"]), model["weights"]
        for batch in batches:
            scores = [np.empty(0)]
            every = batch.tolist()
            for start, end in slices(every, PART_SIZE):
                texts = every[start:end]
                rows, features = text_grams(texts, known)
                scores.append(sigmoid(np.bincount(rows, weights[features], len(texts)) + model["offset"]))
            yield pd.Series(np.concatenate(scores))

    return score(F.coalesce("text", F.lit("")).cast("binary"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document for toxicity.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic`` (0 or 1); other columns are
    ignored, and only the text enters a score. Each n-gram of 4 to 6 characters that the model knows
    counts once per text, wherever it stands. Null and empty texts get the score of a text without known
    n-grams; repeated rows are scored each.

    Returns ``doc_id, score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).
    """
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), toxicity(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def civil_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, with all their columns."""
    return docs.where(toxicity(docs, labels) < threshold)


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learnt without the quarter of labels held out for tests."""
    held_out = id_residue("doc_id", 4) == 2
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    scores = toxicity_scores(spark.read.parquet(f"{tables}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
