"""Log-probabilities of texts under a log-bilinear neural language model trained on the corpus."""

from __future__ import annotations

import sys
from collections import Counter
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm import common
from ridelog.llm.common import crc32, cut_at_blanks, id_residue, stored
from ridelog.session import ship_by_value

#: The model tells this many frequent words apart, and sorts all others into groups by their last two bytes.
MODEL_WORDS, GROUPS = 991, 32
SYMBOLS = 1 + MODEL_WORDS + GROUPS
#: Length of a symbol's vectors, and noise symbols that each batch of training tokens is told from.
WIDTH, NOISE = 16, 128
BATCH_TOKENS = 1024
#: Words whose counts every task holds at most; counts of all others are joined.
HELD_WORDS = 1 << 18
#: Distinct words that a counting task holds before it passes them on.
COUNTED_WORDS = 1 << 19
#: What a word that was never seen counts.
UNSEEN = 0.1

#: Small letters for capitals, and a blank for all white space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def text_words(text: bytes):
    """Lists of the words of a text, each from a part of bounded length."""
    for part in cut_at_blanks(text.translate(_PLAIN)):
        yield part.split()


def _word_counts(batches):
    """Occurrences of each word, summed over a task's texts."""
    def rows():
        words, counts = pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())
        for at in range(0, len(words), 1 << 16):
            yield pa.RecordBatch.from_arrays([words[at:at + (1 << 16)], counts[at:at + (1 << 16)]], ["word", "n"])

    held: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            for words in text_words(text.as_py()):
                held.update(words)
            if len(held) > COUNTED_WORDS:
                yield from rows()
                held = Counter()
    yield from rows()


def word_group(word: bytes) -> int:
    """Group of a word that the model does not know by itself."""
    return crc32(word[-2:]) % GROUPS


class Vocabulary:
    """Symbols and counts of the words that every task holds.

    Symbol 0 ends a text and stands before its start; then come the frequent words, then the groups.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray, texts: int, group_mass: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        self.words, self.texts = [words[i] for i in order], texts
        self.log_counts = np.log10(counts[order] + UNSEEN)
        groups = np.array([word_group(w) for w in self.words], dtype=np.int32)
        self.symbols = np.r_[np.arange(1, 1 + min(MODEL_WORDS, len(words))), 1 + MODEL_WORDS + groups[MODEL_WORDS:], 0].astype(np.int32)
        # Counts of the grouped words include those that are only joined later.
        known = np.zeros(SYMBOLS)
        known[0], known[1:1 + min(MODEL_WORDS, len(words))] = texts + UNSEEN, counts[order][:MODEL_WORDS] + UNSEEN
        known[1 + MODEL_WORDS:] = group_mass - np.bincount(groups[:MODEL_WORDS], counts[order][:MODEL_WORDS] + UNSEEN, GROUPS) + UNSEEN
        self.mass = np.maximum(known, UNSEEN)

    def lookup(self):
        """Function from a list of words to their places here (-1: none), their symbols, and the words without a place."""
        places = {w: i for i, w in enumerate(self.words)}.get
        groups: dict[bytes, int] = {}

        def symbols(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
            at = np.fromiter(map(places, words, repeat(-1)), dtype=np.int32, count=len(words))
            found, missing = self.symbols[at], np.flatnonzero(at < 0)
            others = [words[i] for i in missing.tolist()]
            for word in others:
                if word[-2:] not in groups:
                    groups[word[-2:]] = 1 + MODEL_WORDS + word_group(word)
            found[missing] = [groups[w[-2:]] for w in others]
            return at, found, others

        return symbols


def fresh_parameters(mass: np.ndarray) -> np.ndarray:
    """A column for each symbol: its vectors as target, as last and as last but one word, and its bias.

    At first the model gives each symbol its share of all tokens, whatever the context.
    """
    start = np.zeros((3 * WIDTH + 1, SYMBOLS), dtype=np.float32)
    start[:WIDTH] = np.random.default_rng(1).normal(0, 0.3, (WIDTH, SYMBOLS))
    start[-1] = np.log(mass / mass.sum())
    return start


def _logistic(x: np.ndarray) -> np.ndarray:
    """Logistic function, in place, as new arrays of this size cost more than the arithmetic."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def train_contexts(parameters: np.ndarray, past: np.ndarray, tokens: np.ndarray, noise: np.ndarray, mass: np.ndarray, rate: float) -> None:
    """One step of noise-contrastive estimation on columns ``(last but one, last, target)``, in place.

    A target's score is the product of its vector with the sum of its context's vectors, plus its bias. Training
    tells the targets from ``noise`` drawn by the tokens' shares; one draw serves all columns of a step.
    """
    before, last, found = tokens
    target = parameters[:WIDTH]
    over_noise = (parameters[-1] - np.log(len(noise) * mass / mass.sum())).astype(np.float32)
    context = parameters[WIDTH:2 * WIDTH].take(last, 1) + parameters[2 * WIDTH:-1].take(before, 1)
    own, other = target.take(found, 1), target.take(noise, 1)
    missed = _logistic(-(context * own).sum(axis=0) - over_noise[found])
    taken = other.T @ context
    taken += over_noise[noise][:, None]
    taken = _logistic(taken)
    to_context, to_target = missed * own - other @ taken, missed * context
    step = np.empty_like(parameters)
    for i in range(WIDTH):
        step[i] = np.bincount(found, to_target[i], SYMBOLS)
        step[WIDTH + i] = np.bincount(last, to_context[i], SYMBOLS)
        step[2 * WIDTH + i] = np.bincount(before, to_context[i], SYMBOLS)
    step[-1] = np.bincount(found, missed, SYMBOLS)
    np.subtract.at(step[:WIDTH].T, noise, taken @ context.T)
    np.subtract.at(step[-1], noise, taken.sum(axis=1))
    past += step ** 2
    parameters += rate * step / np.sqrt(past)


def _trained(batches, vocabulary: Vocabulary, parameters: np.ndarray, rate: float):
    """Parameters after all texts of a task, in pieces, with the number of tokens."""
    lookup, random = vocabulary.lookup(), np.random.default_rng(2)
    parameters, past = parameters.copy(), np.ones_like(parameters)
    held, n, seen = [], 0, 0
    edges = np.cumsum(vocabulary.mass) / vocabulary.mass.sum()

    def train():
        rows = random.permutation(np.concatenate(held)).T.copy()
        for at in range(0, rows.shape[1], BATCH_TOKENS):
            noise = np.minimum(np.searchsorted(edges, random.random(NOISE)), SYMBOLS - 1)
            train_contexts(parameters, past, rows[:, at:at + BATCH_TOKENS], noise, vocabulary.mass, rate)

    for batch in batches:
        for text in batch.column(0):
            context = np.zeros(2, dtype=np.int32)
            for words in [*text_words(text.as_py()), None]:
                symbols = np.r_[context, 0 if words is None else lookup(words)[1]].astype(np.int32)
                held.append(np.stack([symbols[:-2], symbols[1:-1], symbols[2:]], axis=1))
                context, n = symbols[-2:], n + len(symbols) - 2
                if n >= 1 << 18:
                    train()
                    held, n, seen = [], 0, seen + n
    if n:
        train()
    if seen + n:
        pieces = np.array_split(parameters.astype(np.float32), 16)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(range(16), pa.int32()), "tokens": pa.array([seen + n] * 16, pa.int64()),
                                          "part": pa.array([p.tobytes() for p in pieces], pa.binary())})


def _mean_pieces(batches):
    """Mean of each piece of the parameters, weighted by the tokens behind it."""
    sums: dict[int, list] = {}
    for batch in batches:
        for piece, tokens, part in zip(*(c.to_pylist() for c in batch.columns)):
            own = sums.setdefault(piece, [0, 0])
            own[0], own[1] = own[0] + tokens, own[1] + tokens * np.frombuffer(part, dtype=np.float32).astype(float)
    if sums:
        yield pa.RecordBatch.from_pydict({"piece": pa.array(list(sums), pa.int32()), "tokens": pa.array([s[0] for s in sums.values()], pa.int64()),
                                          "part": pa.array([(s[1] / s[0]).astype(np.float32).tobytes() for s in sums.values()], pa.binary())})


def train_parameters(texts: DataFrame, vocabulary: Vocabulary, rates: tuple[float, ...] = (0.1,)) -> np.ndarray:
    """Train on all texts, once per rate: each task goes through its texts from the same start, and the results are averaged."""
    parameters, shape = fresh_parameters(vocabulary.mass), "piece int, tokens long, part binary"
    for rate in rates:
        pieces = (texts.mapInArrow(partial(_trained, vocabulary=vocabulary, parameters=parameters, rate=rate), shape)
                  .repartition("piece").mapInArrow(_mean_pieces, shape).collect())
        if pieces:
            parts = [np.frombuffer(r["part"], dtype=np.float32) for r in sorted(pieces, key=lambda r: r["piece"])]
            parameters = np.concatenate(parts).reshape(parameters.shape)
    return parameters


def log_probabilities(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables that give any token's normalised natural log-probability by three lookups.

    A score is a sum over the two context words, so its exponential is a product, and one matrix product
    sums it over all targets for all contexts at once. The log-probability of ``w`` after ``u, v`` is
    ``by_last[v, w] + by_before[u, w] - total[u, v]``.
    """
    target, last, before = (parameters[i * WIDTH:(i + 1) * WIDTH].T.astype(float) for i in range(3))
    by_last, by_before = last @ target.T + parameters[-1], before @ target.T
    top_last, top_before = by_last.max(axis=1, keepdims=True), by_before.max(axis=1, keepdims=True)
    total = np.log(np.exp(by_before - top_before) @ np.exp(by_last - top_last).T) + top_before + top_last.T
    return by_last.astype(np.float32), by_before.astype(np.float32), total.astype(np.float32)


SCORED = "doc_id long, n_tokens long, n_held long, held_log double, model_log double, others array<binary>"


def _scored(batches, vocabulary: Vocabulary, parameters: np.ndarray):
    """Counts and log-probabilities of each text, and the words whose counts the task does not hold."""
    lookup = vocabulary.lookup()
    by_last, by_before, total = (t.ravel() for t in log_probabilities(parameters))
    # A grouped word's probability is its group's times its share of the group.
    share = np.r_[np.where(vocabulary.symbols[:-1] > MODEL_WORDS, vocabulary.log_counts, 0), 0]
    group_log = np.where(np.arange(SYMBOLS) > MODEL_WORDS, np.log10(vocabulary.mass), 0)
    counts = np.r_[vocabulary.log_counts, 0]
    end_log = np.log10(vocabulary.texts + UNSEEN)
    for batch in batches:
        rows = []
        for text in batch.column(1):
            context, n, held, held_log, model_log, others = np.zeros(2, dtype=np.int32), 0, 0, end_log, 0.0, []
            for words in [*text_words(text.as_py()), None]:
                if words is None:
                    found = np.zeros(1, dtype=np.int32)
                else:
                    at, found, unknown = lookup(words)
                    held, held_log = held + len(words) - len(unknown), held_log + counts[at].sum()
                    model_log += share[at].sum() - group_log[found].sum()
                    others += unknown
                symbols = np.r_[context, found].astype(np.int64)
                before, last, own = symbols[:-2], symbols[1:-1], symbols[2:]
                model_log += float((by_last[last * SYMBOLS + own] + by_before[before * SYMBOLS + own]
                                    - total[before * SYMBOLS + last]).sum(dtype=float)) / np.log(10)
                context, n = symbols[-2:], n + len(found)
            rows.append((n, held, held_log, model_log, others))
        columns = [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]))]
        if rows:
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_held", "held_log", "model_log", "others"])


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words above the lowest count level that leaves at most ``most`` of them; levels lie an eighth of a doubling apart."""
    level = F.floor(8 * F.log2("n"))
    least = 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        most -= row["count"]
        if most < 0:
            least = row["level"] + 1
            break
    return counts.where(level >= least)


def text_probabilities(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text under a language model learnt from the rows where ``learn`` holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are split at ASCII white space,
    with A-Z in lower case; each text ends with one more token. A null text is empty and has only that token;
    repeated rows are scored and learnt from each; without rows to learn from, nothing is known.

    The log-bilinear model predicts each token from the two before it. It knows the 991 most frequent words;
    others share groups, in which each has its share of the group's count, and one never seen counts 0.1. So
    probabilities sum to one over all words seen and one unseen word of each group. Counts and training
    cover all rows. Counts of frequent words are held in every task, those of others are joined.

    Returns ``doc_id, n_tokens, n_known`` (tokens seen in training), ``train_tokens, base_score`` (log10
    probability by smoothed word counts) and ``score`` (log10 probability by the model).
    """
    spark = docs.sparkSession
    ship_by_value(common, sys.modules[__name__])
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    learnt = docs.where(learn).select(text)
    counts = stored(spark, learnt.mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    group = (F.crc32(F.expr("substring(word, -2)")) % GROUPS).cast("int")
    mass, words, distinct = np.zeros(GROUPS), 0, 0
    for row in counts.groupBy(group.alias("group")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        mass[row["group"]] = row["n"] + UNSEEN * row["words"]
        words, distinct = words + row["n"], distinct + row["words"]
    texts = learnt.count()
    held = _most_frequent(counts, HELD_WORDS).toPandas()
    vocabulary = Vocabulary(held["word"].map(bytes).tolist(), held["n"].to_numpy(dtype=float), texts, mass)
    parameters = train_parameters(learnt, vocabulary)

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(
        partial(_scored, vocabulary=vocabulary, parameters=parameters), SCORED)
    # Stored, as a row's number may differ when it is computed again.
    scored = stored(spark, scored.withColumn("_row", F.monotonically_increasing_id()), "scored-texts")
    others = (scored.select("_row", F.explode("others").alias("word")).join(counts, "word", "left").groupBy("_row")
              .agg(F.count("n").alias("n_joined"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("joined_log")))
    total = words + texts
    whole = float(np.log10(total + UNSEEN * (distinct + (texts > 0) + 1)))
    joined = F.coalesce("joined_log", F.lit(0.0))
    return scored.join(others, "_row", "left").select(
        "doc_id", "n_tokens", (F.col("n_held") + F.coalesce("n_joined", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("held_log") + joined - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("model_log") + joined).alias("score"))


def document_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probabilities of the whole ``documents`` table, learnt without a tenth of it held out for tests."""
    held_out = id_residue("doc_id", 10) == 0
    scores = text_probabilities(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
