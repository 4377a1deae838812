"""The prefix tree against a plain dictionary of beginnings, over small conversations made up here."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ridelog.llm.prefix_tree import ordered_turns, prefix_tree

TURNS = "conv_id long, turn int, role string, text string, part int, own boolean"
NAMES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(conversations):
    """Expected rows for ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, m in members.items()}


def check(spark, conversations, empty=()):
    rows = [(c, i, role, text, 1, None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = ordered_turns(spark.createDataFrame(rows, TURNS))
    if empty:
        turns = turns.unionByName(spark.createDataFrame([(c, None) for c in empty], "conv_id long, turns array<struct<key:binary,words:long>>"))
    got = prefix_tree(turns)
    assert got.columns == NAMES
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree({**conversations, **{c: [] for c in empty}})


@pytest.mark.parametrize("parts", ["1", "8", "40"])
def test_matches_a_plain_tree(spark, parts):
    r = random.Random(int(parts))
    texts = ["hello there", "yes", "no \t thanks  a lot", "", "x y z"]
    conversations = {i: [(r.choice("ua"), r.choices(texts, [6, 3, 1, 1, 1])[0]) for _ in range(r.randint(1, 6))] for i in range(150)}
    conversations |= {i: [("u", "hello there"), ("a", "yes"), ("u", "bye")] for i in range(200, 320)}
    conversations[999] = [("u", "hello there")] * 60
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        check(spark, conversations, empty=(500, 501))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_few_and_no_conversations(spark):
    check(spark, {7: [("u", "a")]})
    check(spark, {7: [("u", "a")], 3: [("u", "a")]})
    check(spark, {}, empty=(4,))
    assert prefix_tree(ordered_turns(spark.createDataFrame([], TURNS))).count() == 0


def test_nulls_and_repeated_turns(spark):
    rows = [(1, 2, "u", "last", 0, None), (1, None, None, None, 0, None), (1, 2, "u", "last", 0, None), (2, 0, "", "", 0, None), (None, 1, "u", "lost", 0, None)]
    got = {tuple(r) for r in prefix_tree(ordered_turns(spark.createDataFrame(rows, TURNS))).collect()}
    assert got == plain_tree({1: [("", ""), ("u", "last"), ("u", "last")], 2: [("", "")]})
