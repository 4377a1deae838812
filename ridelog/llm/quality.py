"""Quality rules for documents, with a line labeller that tells content from boilerplate."""

from __future__ import annotations

import sys
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm import common
from ridelog.llm.common import SPACES, crc32, in_hash_order
from ridelog.session import ship_by_value

SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = b".,;:!?\"'()[]-"
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))

#: White space, and the bytes that continue a UTF-8 character.
_NO_WORD_CHARACTER = SPACES + bytes(range(128, 192))

#: Labelled documents that the line labeller learns from at most, and lines of each.
SAMPLE_DOCUMENTS, SAMPLE_LINES = 4_000, 64

FEATURES = 9


def lines_with_words(text: bytes) -> tuple[list[bytes], list[list[bytes]]]:
    """Lines that hold a word, and their words."""
    lines, words = [], []
    for line in text.split(b"\n"):
        if own := line.split():
            lines.append(line)
            words.append(own)
    return lines, words


def line_features(lines: list[bytes], words: list[list[bytes]]) -> np.ndarray:
    """What a line looks like: one row per line, each value from 0 to 1."""
    out, seen = np.empty((len(lines), FEATURES)), set()
    for i, (line, own) in enumerate(zip(lines, words)):
        n, capitals, small = len(own), len(line) - len(line.translate(None, _CAPITALS)), len(line) - len(line.translate(None, _SMALL))
        repeated = 1 - len(set(own)) / n
        symbols = len(line) - len(line.translate(None, SYMBOLS))
        marks = len(line) - len(line.translate(None, _PUNCTUATION))
        out[i] = (1, repeated, repeated > 0.6 and n > 5, min(1, symbols / n), min(1, marks / n), capitals / (capitals + small + 1),
                  line in seen, n < 4, line.rstrip(SPACES)[-1:] in b".!?")
        seen.add(line)
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train_lines(documents: list[tuple[np.ndarray, int]], steps: int = 150, rate: float = 0.3, penalty: float = 0.01) -> dict:
    """Fit a linear-chain conditional random field with the labels boilerplate (0) and content (1).

    Every line of a document carries the document's label. Gradients come from forward and backward
    messages over all chains at once; equal weight goes to both labels. Without examples of both,
    every line is content.
    """
    labels = np.array([y for _, y in documents], dtype=int)
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    if len(set(labels)) < 2:
        weights[0] = 1
        return {"weights": weights, "moves": moves}
    length = np.array([len(x) for x, _ in documents])
    order = np.argsort(-length)
    length, labels, steps_most = length[order], labels[order], int(length.max())
    x = np.zeros((len(order), steps_most, FEATURES))
    for row, i in enumerate(order):
        x[row, :length[row]] = documents[i][0]
    share = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum()) / length
    inside = np.arange(steps_most) < length[:, None]
    total_w, total_m = np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(steps):
        score = np.stack([np.zeros(inside.shape), x @ weights], axis=2)
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, steps_most):
            n = int((length > t).sum())
            ahead[:n, t] = score[:n, t] + _log_sum(ahead[:n, t - 1, :, None] + moves, 1)
        for t in range(steps_most - 2, -1, -1):
            n = int((length > t + 1).sum())
            back[:n, t] = _log_sum(moves + (score[:n, t + 1] + back[:n, t + 1])[:, None, :], 2)
        whole = _log_sum(ahead[:, 0] + back[:, 0], 1)
        content = np.exp(ahead[:, :, 1] + back[:, :, 1] - whole[:, None]) * inside
        step_w = np.einsum("dt,dtf->f", (labels[:, None] * inside - content) * share[:, None], x) - penalty * weights
        step_m = -penalty * moves
        for t in range(1, steps_most):
            n = int((length > t).sum())
            pair = np.exp(ahead[:n, t - 1, :, None] + moves + (score[:n, t] + back[:n, t])[:, None, :] - whole[:n, None, None])
            step_m -= (pair * share[:n, None, None]).sum(axis=0)
            for y in (0, 1):
                step_m[y, y] += share[:n][labels[:n] == y].sum()
        total_w += step_w ** 2
        total_m += step_m ** 2
        weights += rate * step_w / np.sqrt(total_w)
        moves += rate * step_m / np.sqrt(total_m)
    return {"weights": weights, "moves": moves}


def content_lines(features: np.ndarray, model: dict) -> np.ndarray:
    """Viterbi decoding: True for each line on the best label path that is content."""
    (stay0, to1), (to0, stay1) = model["moves"].tolist()
    zero, one, came = 0.0, 0.0, []
    for i, own in enumerate((features @ model["weights"]).tolist()):
        if i:
            from0, from1 = one + to0 > zero + stay0, one + stay1 >= zero + to1
            came.append((from0, from1))
            zero, one = max(zero + stay0, one + to0), max(zero + to1, one + stay1) + own
        else:
            one = own
    label, path = one >= zero, []
    for from0, from1 in [*reversed(came), (False, False)][:len(features)]:
        path.append(label)
        label = from1 if label else from0
    return np.array(path[::-1], dtype=bool)


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows of ``window`` words that occur at least twice."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    hit = np.fromiter((counts[w] > 1 for w in windows), dtype=bool, count=len(windows))
    covered = np.zeros(len(words), dtype=bool)
    for i in range(window):
        covered[i:len(windows) + i] |= hit
    return int(covered.sum())


def judge(text: bytes, model: dict, content_share: float = 0.5) -> tuple:
    """The counts of one text, whether they fail, the share of words in content lines, and the verdict."""
    lines, by_line = lines_with_words(text)
    words = [w for own in by_line for w in own]
    n, repeats = len(words), repeated_words(words)
    failed = n < 50 or 100 * repeats > 50 * n
    share = 0.0
    if lines:
        content = content_lines(line_features(lines, by_line), model)
        share = float(np.array([len(own) for own in by_line]) @ content) / n
    return (n, len(text.translate(None, _NO_WORD_CHARACTER)), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeats,
            failed, not failed and share >= content_share, share)


JUDGED = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, content_share double")


def judgement(docs: DataFrame, labels: DataFrame) -> Column:
    """The counts and the verdict on ``text`` as one struct column, with a labeller learnt from ``docs``."""
    model = learn_lines(docs, labels)
    names = [c.split()[0] for c in JUDGED.split(", ")]

    @F.pandas_udf(JUDGED)
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(text, model) for text in texts], columns=names)

    return judged(F.coalesce("text", F.lit("")).cast("binary"))


def sampled_lines(text: bytes, n: int) -> slice:
    """One stretch of a text's ``n`` lines, chosen by a hash: short texts whole, each line of long ones equally likely."""
    parts = -(-n // SAMPLE_LINES)
    part = crc32(text) % parts
    return slice(part * n // parts, (part + 1) * n // parts)


def _line_rows(batches):
    for batch in batches:
        for text, label in zip(batch["text"], batch["quality"]):
            lines, words = lines_with_words(text)
            if lines:
                features = line_features(lines, words)[sampled_lines(text, len(lines))]
                yield pd.DataFrame({"quality": [label], "features": [features.astype(np.float32).tobytes()]})


def learn_lines(docs: DataFrame, labels: DataFrame) -> dict:
    """Train the line labeller on at most 4,000 labelled documents, chosen by a hash of their ids.

    Each gives at most 64 lines in a row, from anywhere in the text.
    """
    ship_by_value(common, sys.modules[__name__])
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    low = in_hash_order("doc_id", SAMPLE_DOCUMENTS // 2)(known.where("quality = 0"))
    high = in_hash_order("doc_id", SAMPLE_DOCUMENTS // 2)(known.where("quality = 1"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(low.unionByName(high)), "doc_id").mapInPandas(_line_rows, "quality int, features binary").collect()
    return train_lines([(np.frombuffer(r["features"], dtype=np.float32).reshape(-1, FEATURES), r["quality"]) for r in rows])


def quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what tells poor texts apart, and decide which documents to keep.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality`` (0 or 1); other columns
    are ignored. A document fails outright with under 50 words, or with over half its words inside
    three-word windows that repeat. Otherwise its lines are labelled by Viterbi decoding of a linear-chain
    conditional random field, and it stays if at least half its words are in content lines. Null and
    empty texts have no words and fail; repeated rows are judged each; without labels all lines are content.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept`` and
    ``content_share``.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), judgement(docs, labels).alias("_judged")).select("doc_id", "_judged.*")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    return docs.where(judgement(docs, labels)["kept"])


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdicts for the whole ``documents`` table."""
    return quality_rules(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
