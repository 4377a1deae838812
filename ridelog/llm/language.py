"""Language of a text by cross-parsing with suffix automata of labelled text."""

from __future__ import annotations

import sys
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelog.llm import common
from ridelog.llm.common import id_residue, slices
from ridelog.session import ship_by_value

#: Labelled documents per language to learn from at most, characters of each, and in all.
SAMPLE_DOCUMENTS, SAMPLE_OF_EACH, SAMPLE_CHARS = 64, 1_000, 20_000
#: Symbols that texts are written in, besides 0: a frequent letter is one symbol, a rarer one three.
SYMBOLS = 63
#: Rarer letters that share their first symbol: as many as two further symbols tell apart.
LETTERS_OF_LEAD = (SYMBOLS + 1) ** 2
#: Long texts are parsed in stretches, side by side; a stretch begins a new phrase.
STRETCH = 1_024
#: Characters parsed at a time: a multiple of the stretch.
PART_CHARS = 1 << 22


def character_numbers(samples: list[str]) -> np.ndarray:
    """A number for each code point: letters of the samples from 1 on, 0 for others, and white space as one.

    A number holds a letter's symbols as digits to the base 64, the first one lowest.
    """
    counts = Counter(c for s in samples for c in s if c.isalpha())
    letters = [" ", *(c for c, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0])))]
    leads = 0
    while len(letters) > SYMBOLS - leads + leads * LETTERS_OF_LEAD:
        leads += 1
    table = np.zeros(0x110000, dtype=np.int32)
    for n, c in enumerate(letters, 1):
        lead, rest = divmod(n - 1 - (SYMBOLS - leads), LETTERS_OF_LEAD)
        # The added bit marks three symbols, also where the last ones are 0.
        table[ord(c)] = n if lead < 0 else SYMBOLS - lead + (rest + LETTERS_OF_LEAD) * (SYMBOLS + 1)
    table[[9, 10, 11, 12, 13]] = 1
    return table


def symbols_of(texts: list[str], numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts written in symbols, one after the other, and the number of symbols of each."""
    codes = numbers[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    rare = codes > SYMBOLS
    if rare.any():
        ends = np.r_[0, np.cumsum(np.where(rare, 3, 1))]
        written = np.empty(ends[-1], dtype=np.int32)
        written[ends[:-1]] = codes % (SYMBOLS + 1)
        at, codes = ends[:-1][rare], codes[rare]
        for digit in (1, 2):
            codes = codes // (SYMBOLS + 1)
            written[at + digit] = codes % (SYMBOLS + 1)
        codes, sizes = written, np.diff(ends[np.r_[0, np.cumsum(sizes)]])
    return codes, sizes


def suffix_automaton(text: list[int], symbols: int) -> np.ndarray:
    """Transitions of the automaton of all substrings of a text; -1 where no substring goes on."""
    nexts, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(nexts)
        nexts.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in nexts[at]:
            nexts[at][c] = new
            at = link[at]
        if at >= 0:
            to = nexts[at][c]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(nexts)
                nexts.append(dict(nexts[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and nexts[at].get(c) == to:
                    nexts[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    table = np.full((len(nexts), symbols), -1, dtype=np.int32)
    for state, out in enumerate(nexts):
        for c, to in out.items():
            table[state, c] = to
    return table


def parser_table(samples: dict[str, str]) -> dict:
    """Automata of all languages in one table that also starts the next phrase where a match ends.

    An entry is twice the next state's first cell, plus one if a phrase ended.
    """
    numbers = character_numbers(list(samples.values()))
    tables, roots, states = [], [], 0
    for text in samples.values():
        table = suffix_automaton(symbols_of([text], numbers)[0].tolist(), SYMBOLS + 1)
        # A character that the language lacks is a phrase of its own: it leads to an added state that only ends.
        root = np.where(table[0] < 0, len(table), table[0])
        table = np.vstack([table, np.full_like(table[:1], -1)])
        ended = table < 0
        ended[0] = False
        tables.append(((np.where(table < 0, root, table) + states) * (SYMBOLS + 1) * 2 + ended).astype(np.int32))
        roots.append(states * (SYMBOLS + 1))
        states += len(table)
    # Phrases grow with the logarithm of the labelled text; the 2 keeps languages with next to none from winning.
    reach = np.array([2 + np.log(max(1, len(text))) for text in samples.values()])
    return {"languages": list(samples), "weights": reach / reach.max(initial=1), "numbers": numbers, "roots": np.array(roots, dtype=np.int32),
            "table": np.concatenate(tables).ravel() if tables else np.empty(0, dtype=np.int32)}


def phrase_counts(texts: list[str], model: dict) -> np.ndarray:
    """Phrases that each text falls into per language: the longest matches, one after the other."""
    parts = [(row, text[at:at + PART_CHARS]) for row, text in enumerate(texts) for at in range(0, len(text), PART_CHARS)]
    counts = np.zeros((len(model["languages"]), len(texts)))
    for start, end in slices([part for _, part in parts], PART_CHARS):
        found = _parse([part for _, part in parts[start:end]], model)
        np.add.at(counts.T, [row for row, _ in parts[start:end]], found.T)
    return counts


def _parse(texts: list[str], model: dict) -> np.ndarray:
    """Parse all texts side by side, one symbol of every stretch per step."""
    codes, sizes = symbols_of(texts, model["numbers"])
    stretches = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(texts)), stretches)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    start = (np.cumsum(sizes) - sizes)[owner] + within * STRETCH
    length = np.minimum(sizes[owner] - within * STRETCH, STRETCH)
    order = np.argsort(-length, kind="stable")
    owner, start, length = owner[order], start[order], length[order]
    active = np.searchsorted(-length, -np.arange(int(length.max(initial=0))), "left")
    state = np.repeat(model["roots"][:, None], len(owner), axis=1)
    phrases = np.ones(state.shape, dtype=np.int32)
    table = model["table"]
    for step, n in enumerate(active):
        entry = table[state[:, :n] + codes[start[:n] + step]]
        phrases[:, :n] += entry & 1
        state[:, :n] = entry >> 1
    return np.array([np.bincount(owner, row, len(texts)) for row in phrases]).reshape(-1, len(texts))


def _predicted(batches, model):
    held = model.value
    for batch in batches:
        texts = batch["text"].tolist()
        languages, scores = [], []
        for start, end in slices(texts):
            own = [t.lower() for t in texts[start:end]]
            counts = phrase_counts(own, held) * held["weights"][:, None]
            if not len(counts):
                languages += ["und"] * len(own)
                scores += [0.0] * len(own)
                continue
            least = counts.argmin(axis=0)
            # Each phrase more makes a language half as likely.
            sure = 1 / np.exp2(np.minimum(counts.min(axis=0) - counts, 0)).sum(axis=0)
            for text, best, score in zip(own, least, sure):
                letters = any(map(str.isalpha, text))
                languages.append(held["languages"][best] if letters else "und")
                scores.append(float(score) if letters else 0.0)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores})


def learn_languages(labelled: DataFrame) -> dict:
    """Build the automata from ``text`` and ``lang`` of labelled documents.

    Each language gives at most 64 documents, chosen by a hash of their ids, with a stretch of at most
    1,000 characters from the middle of each and 20,000 characters in all. One without any letter is left out.
    """
    known = labelled.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= SAMPLE_DOCUMENTS)
    middle = F.substring("text", F.greatest(F.lit(1), (F.length("text") / 2).cast("int") - SAMPLE_OF_EACH // 2), F.lit(SAMPLE_OF_EACH))
    ids = F.broadcast(chosen.select("doc_id").distinct())
    texts: dict[str, str] = {}
    for r in sorted(known.join(ids, "doc_id").select("lang", "doc_id", middle.alias("text")).collect()):
        texts[r["lang"]] = (texts.get(r["lang"], "") + " " + r["text"].lower())[:SAMPLE_CHARS]
    return parser_table({lang: text for lang, text in texts.items() if any(map(str.isalpha, text))})


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every text.

    ``docs`` needs ``doc_id`` and ``text``, ``labelled`` also ``lang``; other columns are ignored, and only
    the text enters a prediction. A text is cut into the longest stretches that occur in a language's
    labelled text; the language that needs the fewest wins (a tie goes to the first by name). More labelled
    text makes for longer stretches, so the counts are first brought to the same amount of it. A text that is null or has no letter is
    ``und`` with score 0, as is every text when nothing is labelled. Repeated rows are predicted each.

    Returns ``doc_id, lang_pred, score``: the score is the winner's share when each phrase more halves a
    language's weight.
    """
    ship_by_value(common, sys.modules[__name__])
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(labelled))
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInPandas(partial(_predicted, model=model), "doc_id string, lang_pred string, score double")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learnt without the third of labels held out for tests."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = id_residue("doc_id", 3) == 1
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
