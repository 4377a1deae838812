"""Source divergence against a plain count over small documents made here."""

import random
import re
from collections import Counter, defaultdict

from ridelog.llm.divergence import source_divergence

UNIT = 1_000_000_000


def expected(rows, least, top):
    uses, documents, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang, source].update(terms)
        documents[lang].update(set(terms))
        langs[lang].add(source)
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = Counter()
        for s in sources:
            whole.update({t: uses[lang, s][t] for t in kept})

        def share(counts, term):
            return 1 + UNIT * (counts[term] + 2) // (sum(counts[t] for t in kept) + 2 * len(kept))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            own = {t: share(uses[lang, s], t) for t in kept}
            pairs = [(-sum(apart(own[t], share(uses[lang, o], t)) for t in kept), o) for o in sources if o != s]
            usual = {t: share(whole, t) for t in kept}
            terms = [(-apart(own[t], usual[t]), t) for t in kept if uses[lang, s][t] and own[t] > usual[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def frame(spark, rows):
    """Documents with columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, value int, term string")


def test_matches_a_plain_count(spark):
    r = random.Random(4)
    words = ["Haus", "haus", "über", "of", "字", "x1y", "rare", "don't", "a", "B"]
    rows = [(" ".join(r.choices(words, weights=range(1, 11), k=r.randint(0, 40))), r.choice(["de", "en", None]), r.choice(["s1", "s2", "s3", "ü", None]))
            for _ in range(120)]
    rows += [(None, "en", "silent"), ("", "fr", "alone"), ("one two", "it", "a"), ("three", "it", "b"), rows[0], rows[0], ("of " * 9000, "en", "s1")]
    got = source_divergence(frame(spark, rows), least_documents=4, top_terms=3)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(x) for x in got.collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 4, 3)
    assert {x[4] for x in found if x[0] == "it"} == {0}


def test_no_documents(spark):
    assert source_divergence(frame(spark, [])).count() == 0
