"""How far the sources of one language differ in the words they use."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelog.llm import common
from ridelog.llm.common import cut_at_blanks, stored
from ridelog.session import ship_by_value

#: Shares are whole numbers of this size, so that every sum is exact.
UNIT = 1_000_000_000
#: Distinct terms and pair sums that a task holds before it passes them on.
HELD_TERMS, HELD_SUMS = 1 << 19, 1 << 20

#: Small letters for capitals, and a blank for every other ASCII character that is no letter.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _term_counts(batches):
    """Occurrences and documents of each term by language and source, summed over a task's rows."""
    uses, documents, held = defaultdict(Counter), defaultdict(Counter), 0

    def rows():
        for (lang, source), counts in uses.items():
            if n := len(counts):
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang), n), pa.repeat(pa.scalar(source), n), pa.array(counts.keys(), pa.binary()),
                     pa.array(counts.values(), pa.int64()), pa.array(map(documents[lang, source].get, counts), pa.int64())],
                    ["lang", "source", "term", "uses", "documents"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            own, distinct = uses[lang, source], set()
            held -= len(own)
            for part in cut_at_blanks(text.translate(_LETTERS)):
                terms = part.split()
                own.update(terms)
                distinct.update(terms)
            documents[lang, source].update(distinct)
            held += len(own)
            if held > HELD_TERMS:
                yield from rows()
                uses, documents, held = defaultdict(Counter), defaultdict(Counter), 0
    yield from rows()


def difference(p, q):
    """Squared difference of two shares over their sum, rounded down: for whole numbers, arrays of them, or columns."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) ** 2 // (p + q)


def pair_corrections(rows):
    """What terms that two sources share add to the sources' distance, summed through a frequent-pattern tree.

    ``rows`` yields paths in lexicographic order, each with the number of terms that follow it: whole
    numbers ``(source, share, share without occurrences)`` by source. In that order the tree needs only
    its current branch. A node is complete when the next path leaves it; then it meets each ancestor
    once, for all terms that run through it. Yields ``(source, other source, sum)`` arrays.
    """
    path, through = np.empty((0, 3), dtype=np.int64), np.empty(0, dtype=np.int64)
    left, right, sums, held = [], [], [], 0

    def leave(depth: int) -> int:
        below, above = path[depth:, None], path[None]
        added = (difference(above[..., 1], below[..., 1]) - difference(above[..., 1], below[..., 2])
                 - difference(above[..., 2], below[..., 1]) + difference(above[..., 2], below[..., 2])) * through[depth:, None]
        node, ancestor = np.nonzero(np.arange(len(path)) < np.arange(depth, len(path))[:, None])
        left.append(path[ancestor, 0])
        right.append(path[depth + node, 0])
        sums.append(added[node, ancestor])
        return len(node)

    def summed():
        keys, each = np.concatenate(left) << 32 | np.concatenate(right), np.concatenate(sums)
        order = np.argsort(keys, kind="stable")
        keys, each = keys[order], each[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, dtype=np.int64)
        return keys[starts] >> 32, keys[starts] & 0xFFFFFFFF, np.add.reduceat(each, starts) if len(starts) else each

    for items, terms in rows:
        n = min(len(path), len(items))
        same = (path[:n] == items[:n]).all(axis=1)
        depth = n if same.all() else int(same.argmin())
        if depth < len(path):
            held += leave(depth)
        path, through = items, np.concatenate([through[:depth], np.zeros(len(items) - depth, dtype=np.int64)]) + terms
        if held > HELD_SUMS:
            yield summed()
            left, right, sums, held = [], [], [], 0
    leave(0)
    yield summed()


def _tree_sums(batches):
    """One frequent-pattern tree per language over a task's sorted term rows."""
    codes: dict[str, int] = {}

    def rows():
        for batch in batches:
            langs, paths, terms = batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_numpy()
            ends = np.asarray(paths.offsets)
            items = paths.values
            names = items.field(0).dictionary_encode()
            known = np.array([codes.setdefault(name, len(codes)) for name in names.dictionary.to_pylist()], dtype=np.int64)
            table = np.stack([known[names.indices.to_numpy()], items.field(1).to_numpy(), items.field(2).to_numpy()], axis=1)
            for i, lang in enumerate(langs):
                yield lang, table[ends[i]:ends[i + 1]], terms[i]

    def of_one_language(first):
        nonlocal following
        following = None
        yield first[1:]
        for row in source:
            if row[0] != first[0]:
                following = row
                return
            yield row[1:]

    source, following = rows(), None
    following = next(source, None)
    while following is not None:
        lang = following[0]
        for left, right, sums in pair_corrections(of_one_language(following)):
            names = pa.array(list(codes), pa.string())
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(left)), names.take(pa.array(left)),
                                              names.take(pa.array(right)), pa.array(sums)], ["lang", "source", "item", "value"])


def _share(uses: Column, total: Column) -> Column:
    """Smoothed share of a term in whole units; null where a language keeps no term."""
    return F.lit(1) + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (uses + 2).cast("decimal(20,0)"),
                                      F.nullif(total, F.lit(0)).cast("decimal(20,0)"))


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the word use of every source with the other sources of its language, and name its own words.

    ``docs`` needs ``text``, ``lang`` and ``source``, null read as empty; other columns are ignored. Terms
    are runs of letters and of characters outside ASCII, with A-Z in lower case. A language keeps the terms
    that ``least_documents`` of its documents hold. A term's share in a source or language is smoothed by
    two occurrences and counted in billionths; two shares ``p`` and ``q`` differ by ``(p - q)^2 / (p + q)``,
    rounded down. Repeated rows count each; a source without terms is compared like any other; no rows give
    an empty result.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the item is another source and the
    value the difference over all kept terms; in part ``term`` it is a term that the source uses more than
    its language does, up to rank ``top_terms``. Ranks go by falling value, then by item.

    Most terms are missing in most sources, so a pair's value is that of two sources without any term,
    corrected for each source's own terms by its histogram of shares, and for common terms by a
    frequent-pattern tree (see :func:`pair_corrections`).
    """
    spark = docs.sparkSession
    ship_by_value(common, sys.modules[__name__])
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = read.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        _term_counts, "lang string, source string, term binary, uses long, documents long")
    per_source = (counts.repartition("lang", "term").groupBy("lang", "term", "source")
                  .agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")))
    kept = stored(spark, per_source.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "uses")).alias("by_source"), F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least_documents), "kept-terms")

    used = kept.select("lang", "term", F.col("uses").alias("in_lang"), F.inline("by_source"))
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("uses").alias("lang_total"))
    sources = stored(spark, read.select("lang", "source").distinct()
                     .join(used.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left")
                     .join(of_lang, "lang", "left").na.fill(0, ["total", "kept", "lang_total"])
                     .withColumn("total", F.col("total") + 2 * F.col("kept"))
                     .withColumn("lang_total", F.col("lang_total") + 2 * F.col("kept"))
                     .withColumn("none", _share(F.lit(0), F.col("total"))), "sources")

    shares = stored(spark, used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share(F.col("uses"), F.col("total")).alias("share"),
        _share(F.col("in_lang"), F.col("lang_total")).alias("usual")), "term-shares")

    paths = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "share", "none"))).alias("path"))
             .groupBy("lang", "path").agg(F.count("*").alias("terms")))
    common_terms = (paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
                    .mapInArrow(_tree_sums, "lang string, source string, item string, value long"))

    others = sources.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    of_none = difference(F.col("none"), F.col("other_none"))
    empty = (sources.join(others, "lang").where("source != item")
             .select("lang", "source", "item", F.coalesce(F.col("kept") * of_none, F.lit(0)).alias("value")))
    own_terms = (shares.groupBy("lang", "source", "none", "share").agg(F.count("*").alias("terms"))
                 .join(others, "lang").where("source != item")
                 .select("lang", "source", "item", (F.col("terms") * (difference(F.col("share"), F.col("other_none")) - of_none)).alias("value")))
    one_way = own_terms.unionByName(common_terms)
    pairs = (empty.unionByName(one_way)
             .unionByName(one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    terms = shares.where(F.col("share") > F.col("usual")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
        difference(F.col("share"), F.col("usual")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Word differences between the sources of the whole ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{tables}/documents.parquet"))
