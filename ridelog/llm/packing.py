"""Pack tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import os
import re
import sys
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm import bins, common
from ridelog.llm.common import crc32, numbered, stored
from ridelog.session import ship_by_value

#: How a byte-level vocabulary cuts text before merging bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space in a row that the faster tokenizer surely takes.
LONG_SPACE = 10_000
LONG_RUN = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoder(vocabulary: str):
    """Text to token ids, for the JSON text of a byte-level BPE tokenizer.

    Gives the ids of the tokenizers library without special tokens added, in a third of its time. Texts with
    a run of white space longer than ``LONG_SPACE`` go to that library itself, as such runs overflow the faster one.
    """
    import tiktoken
    from tokenizers import Tokenizer

    file, symbols = json.loads(vocabulary), byte_symbols()
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    ranks = {bytes(symbols[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)

    # Built for the first text that needs it, as that takes longer than most tasks' other work.
    slow: list[Tokenizer] = []

    def encode(text: str) -> list[int]:
        if len(text) > LONG_SPACE and LONG_RUN.search(text):
            if not slow:
                slow.append(Tokenizer.from_str(vocabulary))
            return slow[0].encode(text, add_special_tokens=False).ids
        if any(s in text for s in special):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode


def _cut(batches, vocabulary, length: int, end_id: int):
    """One row per piece: full windows of a document first, then what is left of it."""
    encode = load_encoder(vocabulary.value)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = np.array([*encode(text), end_id], dtype="<u4")
            for start in range(0, len(ids), length):
                piece = ids[start:start + length]
                rows.append((doc_id, start, len(piece), crc32(piece.tobytes()), len(ids)))
        yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc_id": "Int64"})


def _place(lengths: pd.Series, ranks: pd.Series, plan) -> pd.DataFrame:
    """Sequence and offset of each piece, from its rank among the pieces of its length."""
    rows, starts = plan.value
    length, rank = lengths.to_numpy(), ranks.to_numpy()
    run = np.empty(len(length), dtype=np.int64)
    for n in np.unique(length):
        low, high = np.searchsorted(starts, n), np.searchsorted(starts, n, "right")
        own = length == n
        run[own] = low + np.searchsorted(rows[low:high, 1], rank[own], "right") - 1
    _, first, _, window, each, offset = rows[run].T if len(run) else np.empty((6, 0), dtype=np.int64)
    within = rank - first
    return pd.DataFrame({"sequence_id": window + within // each, "offset": offset + within % each * length})


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each text is tokenized and
    closed by ``end_id``; a null or empty text is that id alone. A document longer than a sequence is
    first cut into full ones; what is left is placed by best-fit decreasing, over all documents at
    once: only the number of pieces of each length is gathered, and each piece finds its place from its
    rank. Rows that repeat are packed as often as they occur; no rows give an empty result.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    """
    spark = docs.sparkSession
    ship_by_value(common, bins, sys.modules[__name__])
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = stored(spark, texts.mapInPandas(
        partial(_cut, vocabulary=vocabulary, length=length, end_id=end_id),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    rows = bins.plan_windows(counts, length)
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    plan = spark.sparkContext.broadcast((rows, rows[:, 0].copy()))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        return _place(lengths, ranks, plan)

    ranked = numbered(pieces, "length", ["doc_id", "start", "ids_crc32"], "_rank")
    return (ranked.withColumn("_at", place("length", "_rank"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "_at.sequence_id", "_at.offset"))


def packed_sequences(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table into 1024-token sequences."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"))
