"""Corpus operators against brute force, round trips and held-out labels, on small rows made here."""

import os
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridelog.llm import (decontamination, fixity, labelled_pages, language, licences, main_text, near_duplicates, packing, quality,
                         sharding, toxicity)
from ridelog.llm.bins import BinTree, pack_bins, pack_into, plan_windows
from ridelog.llm.common import numbered

DOCS = "doc_id long, text string, lang string, source string, size int"

#: Made-up texts with what trips text code up: no text, white space of all kinds, marks outside ASCII.
ODD = [None, "", " \n\t ", "a", "ÄÖ ü x \x1c y\u0085z", "one  two \n three\r\nfour", "<|endoftext|> it's 12345", "字" * 300, "x" * 5000, "a b c d " * 700]


def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None, 1) for i, t in enumerate(texts)], DOCS)


def words(n, seed, letters="abcdefghij"):
    r = random.Random(seed)
    return ["".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n)]


def test_plan_matches_single_item_packing():
    r = random.Random(3)
    for trial in range(30):
        counts = {n: r.randint(1, 12) for n in r.sample(range(1, 65), r.randint(1, 30))}
        plan = plan_windows(counts, 64)
        used, places = defaultdict(int), defaultdict(list)
        for length, first, last, window, each, offset in plan.tolist():
            for k in range(last - first + 1):
                used[window + k // each] += length
                places[window + k // each].append((offset + k % each * length, length))
        assert sum(n * c for n, c in counts.items()) == sum(used.values()) and max(used.values()) <= 64
        for held in places.values():
            end = 0
            for offset, length in sorted(held):
                assert offset == end
                end += length
        assert len(used) == max(pack_bins([n for n, c in counts.items() for _ in range(c)], 64)) + 1


def test_bin_tree_finds_the_tightest():
    r, tree, held = random.Random(5), BinTree(), set()
    for i in range(600):
        if held and r.random() < 0.4:
            key = r.choice(sorted(held))
            tree.remove(key)
            held.remove(key)
        else:
            key = (r.randint(0, 50), i)
            tree.add(key)
            held.add(key)
        size = r.randint(0, 55)
        assert tree.tightest(size) == min((k for k in held if k[0] >= size), default=None)


def test_pack_into_needs_no_more_bins():
    placed = pack_into([5, 5, 4, 4, 3, 3, 3, 3], 3)
    loads = np.bincount(placed, [5, 5, 4, 4, 3, 3, 3, 3])
    assert len(loads) <= 3 and loads.max() <= 11
    assert pack_into([], 3) == []


def test_numbering_is_gapless(spark):
    rows = spark.range(500).select("id", F.when(F.col("id") < 400, 0).otherwise(F.col("id") % 3).alias("g"))
    for _, own in numbered(rows, "g", ["id"], "n").toPandas().groupby("g"):
        assert sorted(own["n"]) == list(range(len(own)))


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, texts = Tokenizer.from_file(file), [*ODD, *(" ".join(words(n, n)) for n in (3, 40, 400)), ODD[4],
                                                         "a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "x" * 1_000_000]
    out = packing.pack_documents(docs(spark, texts), file, length=64).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = out[out.doc_id == i].sort_values("start")
        assert own.length.sum() == len(ids) and set(own.doc_tokens) == {len(ids)}
        for piece in own.itertuples():
            assert piece.ids_crc32 == packing.crc32(ids[piece.start:piece.start + piece.length].tobytes())
    for _, own in out.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 64
    assert packing.pack_documents(docs(spark, []), file).count() == 0


def test_shards_keep_equal_texts_together(spark):
    texts = [*ODD, *(" ".join(words(n % 50 + 1, n % 90)) for n in range(400))]
    out = sharding.shard_documents(docs(spark, texts), shards=4).toPandas()
    loads = out.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() < 0.05 * loads.mean() and len(out) == len(texts)
    homes = defaultdict(set)
    for row in out.itertuples():
        homes[texts[row.doc_id] or ""].add(row.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in out.groupby("shard"))
    hot = sharding.shard_documents(docs(spark, ["same text"] * 200), shards=4).toPandas()
    assert hot.groupby("shard").size().max() <= 60
    assert sharding.shard_documents(docs(spark, [])).count() == 0


def simhash(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    own = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not own:
        return 0
    shingles = [" ".join(own[i:i + 4]) for i in range(max(1, len(own) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base, texts = words(300, 1), [*ODD]
    for i in range(60):  # chains of near copies
        changed = list(base)
        for k in range(i // 6):
            changed[(37 * i + k) % 300] = f"w{i}"
        texts.append(" ".join(changed))
    texts += [" ".join(words(200, 100 + i)) for i in range(30)] + [texts[12], texts[20]]
    marks = [simhash(t) for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, b in combinations(range(len(texts)), 2):
            if (marks[a] ^ marks[b]).bit_count() <= 4 and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    rows = near_duplicates.near_duplicates(docs(spark, texts)).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in rows} == {i: (marks[i], root[i]) for i in range(len(texts))}
    kept = near_duplicates.distinct_documents(docs(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root)) and kept.columns == docs(spark, []).columns


def test_distinct_documents_with_missing_and_shared_ids(spark):
    a, b, c, d = (" ".join(words(100, i)) for i in range(4))
    rows = [(None, a), (None, a), (1, b), (1, c), (None, c), (3, d), (2, d), (2, d)]
    kept = near_duplicates.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (1, b), (1, c), (2, d)], key=str)


@pytest.mark.parametrize("distance", [2, 3, 4, 6])
def test_anchors_join_all_near_fingerprints(spark, distance):
    r = random.Random(distance)
    pairs = []
    for _ in range(200):
        mark = r.getrandbits(64)
        pairs.append((mark, mark ^ sum(1 << b for b in r.sample(range(64), distance))))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = spark.createDataFrame([(signed(m),) for p in pairs for m in p], "fingerprint long")
    anchors = defaultdict(set)
    for row in near_duplicates.anchored(rows, distance).collect():
        anchors[row["fingerprint"]].add(row["anchor"])
    assert all(anchors[signed(a)] & anchors[signed(b)] for a, b in pairs)


def test_dense_bucket_gives_few_links():
    r = random.Random(1)
    marks = np.array(sorted({sum(1 << b for b in r.sample(range(12), r.randint(0, 6))) for _ in range(400)}), dtype=np.int64)
    a, b = near_duplicates.bucket_links(marks, 4)
    assert len(a) == len(marks) - 1 and (near_duplicates.bit_distance(a, b) <= 4).all()


def test_benchmark_matches_equal_brute_force(spark, monkeypatch):
    items = [("7", " ".join(words(30, 7))), ("12", "Short ITEM, of five words"), ("3", " ".join(words(15, 9))), ("9", None), ("5", "")]
    texts = [*ODD, *(" ".join([*words(40, i), *words(30, 7)[i:i + 12], *words(9, i)]) for i in range(12)), "x short item of five words y", items[2][1].upper()]
    bench = spark.createDataFrame([(int(i), t) for i, t in items], "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for name, text in items:
        own = cut(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(name)
    expected = {}
    for i, text in enumerate(texts):
        own, hit, found = cut(text), set(), set()
        for window, names in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit |= {*range(k, k + len(window))}
                    found |= names
        expected[i] = (len(own), len(hit), sorted(found))
    for block in (1_000_000, 20):  # one pass, and one for each item or so
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        got = decontamination.benchmark_matches(docs(spark, texts), bench).collect()
        assert {r["doc_id"]: (r["n_words"], sum(r["ends"]) - sum(r["starts"]), r["items"]) for r in got} == expected
    assert decontamination.clean_documents(docs(spark, texts), bench.limit(0)).count() == len(texts)


def test_quality_counts_and_labels(spark):
    good = ["\n".join(" ".join(words(12, 50 * i + k)).capitalize() + "." for k in range(8)) for i in range(40)]
    bad = ["\n".join(" ".join(w + "%%%" for w in words(12, 9000 + 50 * i + k)) for k in range(8)) for i in range(40)]
    texts = [*good, *bad, *ODD, "a b c\na b c\n\n \na b c"]
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80) if i % 2], "doc_id long, quality int")
    out = {r["doc_id"]: r for r in quality.quality_rules(docs(spark, texts), labels).collect()}
    assert all(out[i]["kept"] == (i < 40) for i in range(80))
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[k:k + 3]) for k in range(len(own) - 2)]
        twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(windows) < 3000 else None
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = out[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"]) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert twice is None or r["n_repeat_words"] == len(twice)
    assert quality.good_documents(docs(spark, texts), labels.limit(0)).where("doc_id < 80").count() == 80


def test_viterbi_finds_the_best_path():
    r = np.random.default_rng(2)
    for _ in range(50):
        model = {"weights": r.normal(size=quality.FEATURES), "moves": r.normal(size=(2, 2))}
        x = r.normal(size=(6, quality.FEATURES))
        score = lambda path: sum(x[i] @ model["weights"] for i in range(6) if path[i]) + sum(model["moves"][a, b] for a, b in zip(path, path[1:]))
        best = max((tuple(n >> i & 1 for i in range(6)) for n in range(64)), key=score)
        assert tuple(quality.content_lines(x, model).astype(int)) == best


def test_toxicity_learns_words_it_was_shown(spark):
    insults = ["blockhead", "nitwit"]  # made up for the test
    texts = [" ".join([*words(60, i), *([insults[i // 3 % 2]] if i % 3 == 0 else []), *words(20, 999 + i)]) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    out = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs(spark, [*texts, *ODD]), labels).collect()}
    assert np.mean([out[i]["predicted"] == (i % 3 == 0) for i in range(200, 300)]) > 0.95
    assert len(out) == 300 + len(ODD) and all(0 <= r["score"] <= 1 for r in out.values())
    assert toxicity.civil_documents(docs(spark, texts), labels.limit(0)).count() == 300


def test_text_grams_do_not_depend_on_cuts(monkeypatch):
    texts = [" ".join(words(80, i)).encode() for i in range(5)]
    whole = toxicity.text_grams(texts)
    monkeypatch.setattr(toxicity, "PART_SIZE", 37)
    assert all((a == b).all() for a, b in zip(whole, toxicity.text_grams(texts)))


def test_text_grams_are_characters_in_any_script():
    """A padded text of n characters has n - 1, n - 2 and n - 3 runs of 4, 5 and 6, however many bytes they take."""
    for text in ("abcdefg", "злойтек", "罵詈雑言悪口屋", "😀😁😂😃😄😅😆"):
        assert len(toxicity.text_grams([text.encode()])[1]) == 6 + 5 + 4
    assert (toxicity.text_grams(["ЗЛОЙ, Ab".encode()])[1] == toxicity.text_grams(["злой  ab".encode()])[1]).all()
    assert len(toxicity.text_grams([b"\xff\xfe broken", b""])[1]) > 0


def test_phrases_equal_greedy_parsing():
    samples = {"a": "abcabdab ca", "b": "zzxy zyx"}
    model = language.parser_table(samples)
    for text in ("abcab", "abdxyz", "zyxabc dab", "q", ""):
        for row, sample in enumerate(samples.values()):
            phrases, at = 0, 0
            while at < len(text):
                end = at + 1
                while end < len(text) and text[at:end + 1] in sample:
                    end += 1
                phrases, at = phrases + 1, end
            assert language.phrase_counts([text], model)[row, 0] == phrases


def test_boilerplate_at_the_end_of_long_pages_is_learnt(spark):
    """The pages are made up: all begin alike, and poor ones go on with menu lines."""
    prose = lambda n, seed: [" ".join(words(9, 1_000 * seed + i)) + "." for i in range(n)]
    menu = lambda n, seed: [" | ".join(words(5, 1_000 * seed + 500 + i)) for i in range(n)]
    texts = ["\n".join(prose(64, i) + (prose if i % 2 else menu)(192, i)) for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.good_documents(docs(spark, texts), labels).collect()}
    assert kept == set(range(1, 60, 2))


def test_languages_on_held_out_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop"}
    rows = [(i, " ".join(words(40, i, letters[name])), name) for i, name in enumerate([*letters] * 40)]
    known = spark.createDataFrame(rows[:60], "doc_id long, text string, lang string")
    out = {r["doc_id"]: r for r in language.identify_languages(docs(spark, [t for _, t, _ in rows] + [None, "12 34", ""]), known).collect()}
    assert all(out[i]["lang_pred"] == name for i, _, name in rows)
    assert all((out[i]["lang_pred"], out[i]["score"]) == ("und", 0.0) for i in (120, 121, 122))
    assert language.identify_languages(docs(spark, ["text"]), known.limit(0)).first()["lang_pred"] == "und"


def test_language_with_little_labelled_text(spark):
    letters = {"aa": "aaaabbbbccccddddefgh", "bb": "abcdeeeeffffgggghhhh"}
    known = [(i, " ".join(words(150, i, letters["aa"])), "aa") for i in range(30)] + [(30, " ".join(words(60, 30, letters["bb"])), "bb"), (31, "12", "cc")]
    truth = ["aa", "bb"] * 40
    found = language.identify_languages(docs(spark, [" ".join(words(40, 100 + i, letters[name])) for i, name in enumerate(truth)]),
                                        spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == truth


def test_languages_with_thousands_of_letters(spark):
    """The texts are made up: each language has 1,500 letters, half of them shared with the next."""
    letters = {name: "".join(map(chr, range(0x4E00 + at, 0x4E00 + at + 1_500))) for name, at in (("aa", 0), ("bb", 750), ("cc", 1_500))}
    rows = [(i, " ".join(words(40, i, letters[name])), name) for i, name in enumerate([*letters] * 40)]
    numbers = language.character_numbers([t for _, t, _ in rows])
    assert len({numbers[ord(c)] for _, t, _ in rows for c in t}) == len({c for _, t, _ in rows for c in t})
    found = language.identify_languages(docs(spark, [t for _, t, _ in rows[90:]]), spark.createDataFrame(rows[:90], "doc_id long, text string, lang string"))
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == [name for _, _, name in rows[90:]]


def test_beliefs_equal_enumeration():
    r = random.Random(4)
    parents = [-1, 0, 0, 1, 1, 2]
    own, pairs = [r.gauss(0, 1) for _ in parents], [[r.gauss(0, 1) for _ in range(2)] for _ in range(2)]
    weight = np.zeros((6, 2))
    for n in range(64):
        y = [n >> i & 1 for i in range(6)]
        w = np.exp(sum(o for o, v in zip(own, y) if v) + sum(pairs[y[parents[i]]][y[i]] for i in range(1, 6)))
        for i in range(6):
            weight[i, y[i]] += w
    assert np.allclose(main_text.beliefs(parents, own, pairs)[2], np.log(weight[:, 1] / weight[:, 0]))


def test_main_text_of_pages(spark):
    article = "<h1>A &amp; B</h1><p>First   line,<br>still <b>first.<p>Second &lt;line&gt;.</p>"
    pages = [f'<html><head><title>T</title></head><body><nav><a href="/">Menu</a></nav><article>{article}</article><script>var x="</p>"</script><footer>Rights</footer></body></html>',
             f'<body><div class="cookie-banner">We use cookies here.</div><div class="article">{article}</div><div class="comments"><p>I liked this.</p></div></body>',
             None, "", "<![odd[", "<p", "<div>" * 3000]
    rows = spark.createDataFrame([(i, "u", h, 1) for i, h in enumerate(pages)], "page_id long, url string, html string, text int")
    out = {r["page_id"]: r for r in main_text.extract_main_text(rows).collect()}
    assert out[0]["text"] == out[1]["text"] == "A & B\nFirst line, still first.\nSecond <line>."
    assert [out[i]["n_chars"] for i in (2, 3, 6)] == [0, 0, 0] and len(out) == len(pages)
    assert len(labelled_pages.layout_pages()) > 50


def test_licences_are_confirmed_by_notices(spark):
    texts = ["Some text.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.\nAll rights reserved.",
             "She was released under the bridge.", *ODD]
    out = {r["doc_id"]: r["families"] for r in licences.scan_licences(docs(spark, texts)).collect()}
    assert out[0] == ["mit"] and out[1] == ["apache", "proprietary"] and not any(out[i] for i in range(2, len(texts)))


def test_wrapped_and_double_licence_notices(spark):
    """The documents are made up; the licence sentences are the usual ones."""
    texts = ["Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
             "Licensed under the MIT License or the Apache License, Version 2.0.",
             " ".join(words(70, 1)) + "\n# Licensed under the Mozilla\n# Public License, version 2.0.\n" + " ".join(words(70, 2)),
             "Redistribution and use in source and binary forms\n\nare permitted to nobody."]
    out = {r["doc_id"]: r["families"] for r in licences.scan_licences(docs(spark, texts)).collect()}
    assert out == {0: ["bsd"], 1: ["apache", "mit"], 2: ["mpl"], 3: []}


def test_audit_finds_damaged_records(spark):
    """The damage is made up: some records changed, lost or added."""
    rows = [(i // 200, 9_000 * (i % 200), bytes([i % 256]) * 50) for i in range(600)]
    other = {(a, o): r for a, o, r in rows}
    other[0, 0], other[2, 9_000 * 150] = b"x", b"yy"
    del other[1, 9_000 * 7]
    other[3, 5] = b"new"
    schema = "archive long, offset long, record binary"
    left = spark.createDataFrame(rows, schema)
    right = spark.createDataFrame([(a, o, r) for (a, o), r in other.items()], schema)
    found = {(r["archive"], r["offset"], r["state"]) for r in fixity.audit_replicas(left, right).collect()}
    assert found == {(0, 0, "changed"), (2, 1_350_000, "changed"), (1, 63_000, "missing"), (3, 5, "extra")}
    assert fixity.audit_replicas(left, left).count() == 0 and fixity.audit_replicas(left.limit(0), left.limit(0)).count() == 0
