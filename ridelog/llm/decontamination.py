"""Find benchmark passages in training documents with suffix arrays over the documents."""

from __future__ import annotations

import sys
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm import common
from ridelog.llm.common import slices
from ridelog.session import ship_by_value

#: Test words that one pass over the documents looks for; a larger benchmark takes more passes.
BLOCK_WORDS = 1_000_000

#: Digits, small letters and all bytes outside ASCII make words; everything else parts them.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

FOUND = "n_words long, starts array<long>, ends array<long>, longest long, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return text.lower().translate(_WORD_BYTES).split()


def test_block(items: list[tuple[str | None, list[bytes]]], window: int) -> dict:
    """The suffixes to search for: each item's windows, as rows of word numbers (0: none)."""
    vocabulary: dict[bytes, int] = {}
    rows, depths, owners, offsets = [], [], [], []
    for owner, (_, words) in enumerate(items):
        ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]
        depth = min(window, len(ids))
        for at in range(len(ids) - depth + 1 if ids else 0):
            rows.append(ids[at:at + depth] + [0] * (window - depth))
            depths.append(depth)
            owners.append(owner)
            offsets.append(at)
    return {"vocabulary": vocabulary, "suffixes": np.array(rows, dtype=np.int64).reshape(-1, window), "depths": np.array(depths, dtype=np.int64),
            "owners": np.array(owners, dtype=np.int64), "offsets": np.array(offsets, dtype=np.int64), "names": [name for name, _ in items]}


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a text in the order of the suffixes there, by at least their first ``depth`` words."""
    rank, step = text.astype(np.int64), 1
    while step < depth:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        _, rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + after, return_inverse=True)
        step *= 2
    return np.argsort(rank, kind="stable")


def search(text: np.ndarray, order: np.ndarray, suffixes: np.ndarray, depths: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of all test suffixes at once: where they begin in the suffix array, or end (``after``)."""
    low, high = np.zeros(len(suffixes), dtype=np.int64), np.full(len(suffixes), len(order))
    padded = np.r_[text, np.zeros(suffixes.shape[1], dtype=text.dtype)]
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)]
        compared = np.zeros(len(suffixes), dtype=np.int64)
        for k in range(suffixes.shape[1]):
            compared = np.where((compared == 0) & (k < depths), np.sign(padded[at + k] - suffixes[:, k]), compared)
        right = compared <= 0 if after else compared < 0
        low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def matches(ids: np.ndarray, block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Every place of a shard where a test suffix begins: word positions and suffix numbers.

    Only runs of test words at least as long as the shortest window enter the suffix array.
    """
    none = np.empty(0, dtype=np.int64)
    if not len(block["depths"]):
        return none, none
    parts = np.flatnonzero(np.r_[0, ids, 0] == 0)
    lengths = np.diff(parts) - 1
    long = lengths >= block["depths"].min()
    starts, lengths = parts[:-1][long], lengths[long] + 1
    if not len(starts):
        return none, none
    ends = np.cumsum(lengths)
    where = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
    text = np.r_[ids, 0][where].astype(np.int64)
    order = suffix_array(text, block["suffixes"].shape[1])
    first, last = (search(text, order, block["suffixes"], block["depths"], after) for after in (False, True))
    found = last - first
    ends = np.cumsum(found)
    at = np.repeat(first - ends + found, found) + np.arange(found.sum())
    return where[order[at]], np.repeat(np.arange(len(found)), found)


def longest(positions: np.ndarray, suffixes: np.ndarray, block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring windows of one item into verbatim matches: start, end and item of each."""
    owner, offset = block["owners"][suffixes], block["offsets"][suffixes]
    order = np.lexsort((offset, positions - offset, owner))
    p, o, w = positions[order], owner[order], offset[order]
    new = np.r_[True, (o[1:] != o[:-1]) | ((p - w)[1:] != (p - w)[:-1]) | (w[1:] != w[:-1] + 1)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(p)] - 1
    return p[first], p[last] + block["depths"][suffixes[order]][last], o[first]


def _merged(starts, ends) -> tuple[list[int], list[int]]:
    """Overlapping and touching spans as one."""
    out: list[list[int]] = []
    for start, end in sorted(zip(starts, ends)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [int(s) for s, _ in out], [int(e) for _, e in out]


def scan_texts(texts: list[bytes], past: pd.DataFrame, block: dict) -> pd.DataFrame:
    """Add what this block of the benchmark has in common with each text to what earlier blocks had."""
    number = block["vocabulary"].get
    ids, begins, at = [np.empty(0, dtype=np.int32)], [], 0
    for text in texts:
        words = words_of(text)
        ids += [np.fromiter(map(number, words, repeat(0)), dtype=np.int32, count=len(words)), np.zeros(1, dtype=np.int32)]
        begins.append(at)
        at += len(words) + 1
    begins = np.array(begins, dtype=np.int64)
    columns = {c: past[c].tolist() for c in ("starts", "ends", "longest", "items")}
    positions, suffixes = matches(np.concatenate(ids), block)
    if len(positions):
        starts, ends, owners = longest(positions, suffixes, block)
        found = pd.DataFrame({"row": np.searchsorted(begins, starts, "right") - 1, "start": starts, "end": ends, "owner": owners})
        for row, own in found.groupby("row"):
            begin = int(begins[row])
            columns["starts"][row], columns["ends"][row] = _merged([*columns["starts"][row], *(own["start"] - begin)],
                                                                   [*columns["ends"][row], *(own["end"] - begin)])
            columns["longest"][row] = max(columns["longest"][row], int((own["end"] - own["start"]).max()))
            names = {block["names"][o] for o in own["owner"].unique()} - {None}
            columns["items"][row] = sorted(names.union(columns["items"][row]))
    return pd.DataFrame({"n_words": np.diff(np.r_[begins, at]) - 1, **columns})


def scanner(block):
    """One pass over the documents, as a function of the text and of what earlier passes found."""
    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series, past: pd.DataFrame) -> pd.DataFrame:
        every = texts.tolist()
        parts = [scan_texts(every[a:b], past.iloc[a:b], block.value) for a, b in slices(every)]
        return pd.concat(parts, ignore_index=True) if parts else scan_texts([], past, block.value)

    return scan


def _blocks(benchmark: DataFrame, window: int):
    """The benchmark's items in blocks of a bounded number of words, one at a time."""
    held, size = [], 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null").toLocalIterator():
        words = words_of(bytes(text))
        held.append((name, words))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield test_block(held, window)
            held, size = [], 0
    yield test_block(held, window)


def with_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` with a struct column ``_found``: what ``text`` shares with the benchmark."""
    ship_by_value(common, sys.modules[__name__])
    none = F.array().cast("array<long>")
    found = docs.withColumn("_found", F.struct(
        F.lit(0).cast("long").alias("n_words"), none.alias("starts"), none.alias("ends"),
        F.lit(0).cast("long").alias("longest"), F.array().cast("array<string>").alias("items")))
    for block in _blocks(benchmark, window):
        scan = scanner(docs.sparkSession.sparkContext.broadcast(block))
        found = found.withColumn("_found", scan(F.coalesce("text", F.lit("")).cast("binary"), "_found"))
    return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Locate benchmark text in every document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are
    ignored. Each task builds suffix arrays over its documents and binary-searches every test suffix of
    ``window`` words in them (an item of fewer words is one suffix); neighbouring finds join into the
    longest verbatim matches. Null and empty texts have no words and match nothing. A document row that
    repeats is reported as often; items that repeat count once by id, and an item without an id marks
    words but is not listed.

    Returns ``doc_id, n_words, starts, ends`` (word positions of matched spans), ``longest`` (words of the
    longest verbatim match) and ``items`` (ids as text, sorted).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_matches(texts, benchmark, window).select("doc_id", "_found.*")


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark text, with all their columns."""
    return with_matches(docs, benchmark, window).where(F.size("_found.starts") == 0).drop("_found")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words and items that each document of the whole table shares with the benchmark."""
    found = benchmark_matches(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    covered = F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda a, x: a + x)
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("starts") > 0).alias("contaminated"), "longest")
