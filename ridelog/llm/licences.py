"""Licence notices in documents, by a trained classifier of word windows."""

from __future__ import annotations

import re
import sys
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm import common
from ridelog.llm.common import in_hash_order
from ridelog.session import ship_by_value

#: Usual notices of each licence family, which the classifier learns from and predictions are held against.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.", "You may not use this file except in compliance with the Apache License, Version 2.0.",
               "Distributed under the terms of the Apache License, Version 2.0."],
    "bsd": ["Released under the BSD License.", "Licensed under the 3-Clause BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "creative-commons": ["Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Released under the GNU General Public License, version 2 or later.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License, version 2.0."],
    "proprietary": ["All rights reserved.", "Copyright by the author, all rights reserved.", "No part of this work may be reproduced without written permission of the publisher."],
}
#: Sentences that share words with notices and are none.
LOOKALIKES = ["All rights of way were closed for the winter.", "She was released under the condition that she returned.", "The driver's license was issued in the city.",
              "Permission is needed to enter the park with a dog.", "You may not use this door.", "This work is licensed by nobody.", "The general public was invited to the opening.",
              "The terms of the lease were met in the end.", "The tables are free of charge for members.", "A copy of this letter went to the publisher."]
UNKNOWN = "unknown"
#: Documents whose lines serve as examples of other text.
SAMPLE_DOCUMENTS, SAMPLE_LINES = 500, 5


def words_of(paragraph: str) -> list[str]:
    return re.findall(r"\w+", paragraph.lower())


def grams(words: list[str]) -> set[tuple[str, ...]]:
    """Pairs and triples of neighbouring words."""
    return {*zip(words, words[1:]), *zip(words, words[1:], words[2:])}


#: Words by which one window starts after the other. A window is twice as long, so it holds any notice whole.
WINDOW_STEP = max(len(words_of(n)) for known in NOTICES.values() for n in known)


def likeness(window: set, notices: list[set]) -> float:
    """The largest share of a notice's word pairs and triples that a window holds."""
    return max((len(window & notice) / len(notice) for notice in notices if notice), default=0.0)


def train_paragraphs(others: list[str], steps: int = 300, rate: float = 0.5, penalty: float = 1e-3) -> dict:
    """Fit a softmax regression over word pairs and triples, then the temperature that calibrates it.

    Each notice also enters with its first or last third cut off; every second example is held out for
    the temperature and joins the training afterwards.
    """
    families = [UNKNOWN, *NOTICES]
    rows = [(grams(words_of(t)), 0) for t in [*LOOKALIKES, *others]]
    for y, notices in enumerate(NOTICES.values(), 1):
        for notice in notices:
            words = words_of(notice)
            third = len(words) // 3 if len(words) > 6 else 0
            rows += [(grams(part), y) for part in (words, words[third:], words[:len(words) - third])]
    number: dict[tuple[str, ...], int] = {}
    for found, y in rows:
        for gram in sorted(found):
            if y:
                number.setdefault(gram, len(number))
    at = [np.array([number[g] for g in sorted(found) if g in number], dtype=np.int64) for found, _ in rows]
    labels = np.array([y for _, y in rows])
    sizes = np.bincount(labels, minlength=len(families))
    x = np.zeros((len(rows), len(number) + 1))
    x[:, -1] = 1
    for row, own in enumerate(at):
        x[row, own] = 1
    target, share = np.eye(len(families))[labels], (1 / sizes[labels])[:, None] / len(families)

    def probabilities(scores):
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def fit(use):
        weights, past = np.zeros((x.shape[1], len(families))), 1e-8
        for _ in range(steps):
            step = x[use].T @ ((target[use] - probabilities(x[use] @ weights)) * share[use]) - penalty * weights / len(families)
            past = past + step ** 2
            weights = weights + rate * step / np.sqrt(past)
        return weights

    every, held = np.arange(len(rows)), np.arange(len(rows)) % 2 == 1
    scores = x[held] @ fit(every[~held])
    loss = lambda t: -(share[held][:, 0] * np.log((probabilities(scores / t) * target[held]).sum(axis=1) + 1e-12)).sum()
    temperature = min((0.25, 0.5, 0.75, 1, 1.5, 2, 3, 4), key=loss)
    return {"families": families, "number": number, "weights": fit(every) / temperature}


def classify(words: list[str], model: dict, notices: dict) -> dict[str, tuple[float, bool]]:
    """Families named in a window: the probability, and whether it holds half of one of the family's notices.

    The word pairs and triples of a named family are taken out and the rest is classified again, so
    words that two families share do not name the second one.
    """
    number, weights = model["number"], model["weights"]
    found = grams(words)
    rest, named = found & number.keys(), {}
    while rest:
        scores = weights[[number[g] for g in rest]].sum(axis=0) + weights[-1]
        e = np.exp(scores - scores.max())
        best = int(e.argmax())
        family = model["families"][best]
        if family == UNKNOWN or family in named:
            break
        named[family] = float(e[best] / e.sum()), likeness(found, notices[family]) >= 0.5
        rest = rest.difference(*notices[family])
    return named


def scan_text(text: str, model: dict, notices: dict) -> tuple[list[str], float, int]:
    """Confirmed families of a text, the probability of the surest, and the number of candidates."""
    best: dict[str, float] = {}
    candidates = 0
    for paragraph in re.split(r"\n\W*\n", text):
        words = words_of(paragraph)
        if model["number"].keys().isdisjoint(zip(words, words[1:])):
            continue
        before: dict = {}
        for start in range(0, max(1, len(words) - WINDOW_STEP), WINDOW_STEP):
            named = classify(words[start:start + 2 * WINDOW_STEP], model, notices)
            candidates += len(named.keys() - before.keys())
            before = named
            for family, (probability, confirmed) in named.items():
                if confirmed:
                    best[family] = max(best.get(family, 0.0), probability)
    return sorted(best), max(best.values(), default=0.0), candidates


def _scanned(batches, model: dict):
    notices = {family: [grams(words_of(n)) for n in known] for family, known in NOTICES.items()}
    for batch in batches:
        out = pd.DataFrame([scan_text(text, model, notices) for text in batch["text"]], columns=["families", "probability", "candidates"])
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield out


def scan_licences(docs: DataFrame) -> DataFrame:
    """Find licence notices in every paragraph of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Paragraphs end at lines without
    words and are read through overlapping windows of words, so a notice may be wrapped over lines. A
    logistic regression over word pairs and triples names a window's licence families or ``unknown``,
    which also learns from lines of at most 500 documents that resemble no notice. Every family counts
    that has a notice at least half present in the window: "All rights reserved." adds ``proprietary``
    also beside another licence. Null and empty texts have none; repeated rows are scanned each.

    Returns ``doc_id, families`` (sorted), ``probability`` (of the surest one, 0 if none) and
    ``candidates`` (notices that the classifier sees, confirmed or not; a family that neighbouring
    windows name counts once).
    """
    ship_by_value(common, sys.modules[__name__])
    known = [grams(words_of(n)) for family in NOTICES.values() for n in family]
    chosen = in_hash_order("doc_id", SAMPLE_DOCUMENTS)(docs.select("doc_id"))
    lines = (docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
             .select(F.explode(F.slice(F.split("text", "\n"), 1, SAMPLE_LINES)).alias("line"))
             .select(F.substring("line", 1, 500).alias("line")).collect())
    others = sorted({r["line"] for r in lines if r["line"] and likeness(grams(words_of(r["line"])), known) < 0.3})
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInPandas(partial(_scanned, model=train_paragraphs(others)),
                              "doc_id string, families array<string>, probability double, candidates long")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence families named in the whole ``documents`` table."""
    return scan_licences(spark.read.parquet(f"{tables}/documents.parquet"))
