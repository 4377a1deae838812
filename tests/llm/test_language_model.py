"""Language model scoring against plain word counts, sums over all words, and held-out texts made here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelog.llm import language_model as lm

DOCS = "doc_id long, text string, _row int, word string"


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scores(spark, texts, learn):
    rows = [(i, t, 1, None) for i, t in enumerate(texts)]
    return lm.text_probabilities(spark.createDataFrame(rows, DOCS), learn).toPandas().sort_values("doc_id").reset_index(drop=True)


@pytest.mark.parametrize("held", [1 << 18, 3])
def test_counts_and_base_scores(spark, monkeypatch, held):
    monkeypatch.setattr(lm, "HELD_WORDS", held)
    r = random.Random(2)
    texts = [None, "", " \n\t", "The the THE cat", "Ünder 字 x\x1cy", "never seen these", "one " * 9000]
    texts += [" ".join(r.choices(["the", "Cat", "sat", "on", "a", "mat."], k=r.randint(0, 30))) for _ in range(60)]
    got = scores(spark, texts, F.col("doc_id") != 5)
    counts = Counter(w for i, t in enumerate(texts) if i != 5 for w in [*plain_words(t), None])
    total = sum(counts.values())
    assert len(got) == len(texts) and (got.train_tokens == total).all()
    for text, row in zip(texts, got.itertuples()):
        own = [*plain_words(text), None]
        assert (row.n_tokens, row.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))
        assert row.score < 0


def test_probabilities_sum_to_one():
    r = np.random.default_rng(3)
    words, counts = [f"w{i}x{i % 7}".encode() for i in range(3000)], r.integers(1, 500, 3000).astype(float)
    mass = np.bincount([lm.word_group(w) for w in words], counts + lm.UNSEEN, lm.GROUPS)
    vocabulary = lm.Vocabulary(words, counts, 40, mass)
    parameters = lm.fresh_parameters(vocabulary.mass) + r.normal(0, 0.2, (3 * lm.WIDTH + 1, lm.SYMBOLS)).astype(np.float32)
    by_last, by_before, total = lm.log_probabilities(parameters)
    symbols = np.exp(by_last[5] + by_before[9] - total[9, 5])
    assert symbols.sum() == pytest.approx(1, abs=1e-4)
    grouped = vocabulary.symbols[:-1] > lm.MODEL_WORDS
    inside = np.bincount(vocabulary.symbols[:-1][grouped], 10 ** vocabulary.log_counts[grouped], lm.SYMBOLS)[1 + lm.MODEL_WORDS:]
    assert inside + lm.UNSEEN == pytest.approx(vocabulary.mass[1 + lm.MODEL_WORDS:])


def test_learns_word_order(spark):
    r = random.Random(5)
    nouns, verbs = [f"noun{i}" for i in range(40)], [f"verb{i}" for i in range(40)]
    texts = [" ".join(w for _ in range(r.randint(20, 60)) for w in (r.choice(nouns), r.choice(verbs))) for _ in range(1500)]
    got = scores(spark, texts, F.col("doc_id") % 10 != 0)
    unseen = got[got.doc_id % 10 == 0]
    assert (unseen.score > unseen.base_score).mean() > 0.95
    assert unseen.score.sum() > 0.92 * unseen.base_score.sum()


def test_nothing_to_learn_from_and_no_rows(spark):
    got = scores(spark, ["a b", None], F.lit(False))
    assert got.n_known.tolist() == [0, 0] and got.base_score.tolist() == pytest.approx([0, 0]) and (got.score < 0).all()
    assert len(scores(spark, [], F.lit(True))) == 0
