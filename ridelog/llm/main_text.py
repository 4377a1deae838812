"""Main text of web pages, by belief propagation over the element tree."""

from __future__ import annotations

import re
import sys
from collections import Counter
from functools import partial
from html.parser import HTMLParser
from math import exp, log1p

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm import common, labelled_pages
from ridelog.session import ship_by_value

#: Elements that run inside a line of text; all others begin a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
UNSEEN = frozenset("head title script style noscript template iframe object svg math select textarea audio video canvas".split())
#: Elements that a new one of the listed kind closes, up to the named containers.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, {"html"})}
#: Elements that say what the text in them is for.
SECTIONS = frozenset("article main nav header footer aside form".split())


class PageTree(HTMLParser):
    """A page as a list of nodes, parents first: block elements, and runs of text between them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.texts, self.marks = [-1], [["tag:html"]], [None], [None]
        self.open, self.unseen, self.link = [("html", 0)], 0, 0
        self.opened, self.sections = Counter(), []
        self.run, self.letters, self.linked = [], 0, 0
        self.feed(html)
        self.close()
        self.end_run()

    def parse_marked_section(self, i, report=1):
        """Sections like <![...]> are comments in HTML."""
        return self.parse_bogus_comment(i)

    def end_run(self) -> None:
        """Make a node of the text since the last block boundary."""
        text = " ".join("".join(self.run).split())
        if text:
            size = len(text)
            kinds = [f"text:{min(4, size.bit_length() // 2)}", "text:sentence" if text[-1] in ".!?\"')" else "text:open"]
            if 2 * self.linked > self.letters:
                kinds.append("text:links")
            kinds.append(self.place("text"))
            self.parents.append(self.open[-1][1])
            self.features.append(kinds)
            self.texts.append(text)
            self.marks.append(None)
        self.run, self.letters, self.linked = [], 0, 0

    def place(self, tag: str) -> str:
        """An element or text with the two innermost sections that it stands in."""
        return f"in:{' '.join(self.sections[-2:])}:{tag}"

    def leave(self, depth: int) -> None:
        """Close all open elements from a depth on."""
        for tag, _ in self.open[depth:]:
            self.unseen -= tag in UNSEEN
            self.opened[tag] -= 1
            if tag in SECTIONS:
                self.sections.pop()
        del self.open[depth:]
        if self.link > depth:
            self.link = 0

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            if tag == "br":
                self.run.append(" ")
            elif tag == "a":
                self.link = len(self.open)
            return
        self.end_run()
        if tag in VOID or tag == "html":
            return
        if self.open[-1][0] == "p" and tag not in UNSEEN:
            self.leave(len(self.open) - 1)
        closed, within = CLOSES.get(tag, ((), ()))
        for depth in range(len(self.open) - 1, 0, -1) if any(self.opened[t] for t in closed) else ():
            if self.open[depth][0] in within:
                break
            if self.open[depth][0] in closed:
                self.leave(depth)
                break
        kinds, given = [f"tag:{tag}", self.place(tag)] if tag in SECTIONS else [f"tag:{tag}"], dict(attrs)
        for name in ("class", "id", "role"):
            kinds += {f"name:{word}" for word in re.findall("[a-z]+", (given.get(name) or "").lower())}
        self.parents.append(self.open[-1][1])
        self.features.append(kinds)
        self.texts.append(None)
        self.marks.append(given.get("data-text"))
        self.open.append((tag, len(self.parents) - 1))
        self.opened[tag] += 1
        if tag in SECTIONS:
            self.sections.append(tag)
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag):
        if tag == "a":
            self.link = 0
        if tag in INLINE:
            return
        self.end_run()
        # An end tag without an open element is ignored, whatever the depth.
        for depth in range(len(self.open) - 1, 0, -1) if self.opened[tag] else ():
            if self.open[depth][0] == tag:
                self.leave(depth)
                break

    def handle_data(self, data):
        if not self.unseen:
            self.run.append(data)
            self.letters += len(data)
            if self.link:
                self.linked += len(data)


def _either(a: float, b: float) -> float:
    """log(exp(a) + exp(b))."""
    return max(a, b) + log1p(exp(-abs(a - b)))


def _share(x: float) -> float:
    return 1 / (1 + exp(-x)) if x > -700 else 0.0


def beliefs(parents: list[int], own: list[float], pairs: list[list[float]]) -> tuple[list[float], list[float], list[float]]:
    """Sum-product over the tree: log-odds of content below each node, sent to its parent, and in all.

    ``pairs[p][c]`` is the potential of a parent labelled ``p`` and its child labelled ``c``.
    """
    (p00, p01), (p10, p11) = pairs
    below, sent = list(own), [0.0] * len(own)
    for i in range(len(own) - 1, 0, -1):
        sent[i] = _either(p11 + below[i], p10) - _either(p01 + below[i], p00)
        below[parents[i]] += sent[i]
    total = list(below)
    for i in range(1, len(own)):
        above = total[parents[i]] - sent[i]
        total[i] += _either(p11 + above, p01) - _either(p10 + above, p00)
    return below, sent, total


def train_pages(pages: list[str], steps: int = 120, rate: float = 0.5, penalty: float = 0.00002) -> dict:
    """Fit node weights and parent-child potentials to labelled pages by gradient ascent."""
    trees = []
    for page in pages:
        tree, labels = PageTree(page), []
        for parent, mark in zip(tree.parents, tree.marks):
            labels.append(int(mark == "yes") if mark else labels[parent] if parent >= 0 else 0)
        trees.append((tree.parents, tree.features, labels))
    weights = {kind: 0.0 for _, features, _ in trees for kinds in features for kind in kinds}
    past, pairs, past_pairs = dict.fromkeys(weights, 1e-8), [[0.0, 0.0], [0.0, 0.0]], [[1e-8, 1e-8], [1e-8, 1e-8]]
    nodes = sum(len(labels) for _, _, labels in trees)
    for _ in range(steps):
        step = {kind: -penalty * w for kind, w in weights.items()}
        step_pairs = [[-penalty * w for w in row] for row in pairs]
        for parents, features, labels in trees:
            below, sent, total = beliefs(parents, [sum(weights[k] for k in kinds) for kinds in features], pairs)
            for i, kinds in enumerate(features):
                left = (labels[i] - _share(total[i])) / nodes
                for kind in kinds:
                    step[kind] += left
                if i:
                    above = total[parents[i]] - sent[i]
                    joint = [[exp(pairs[p][c] + p * above + c * below[i] - max(0, above) - max(0, below[i])) for c in (0, 1)] for p in (0, 1)]
                    whole = sum(map(sum, joint))
                    for p in (0, 1):
                        for c in (0, 1):
                            step_pairs[p][c] += ((labels[parents[i]] == p and labels[i] == c) - joint[p][c] / whole) / nodes
        for kind, s in step.items():
            past[kind] += s * s
            weights[kind] += rate * s / past[kind] ** 0.5
        for p in (0, 1):
            for c in (0, 1):
                past_pairs[p][c] += step_pairs[p][c] ** 2
                pairs[p][c] += rate * step_pairs[p][c] / past_pairs[p][c] ** 0.5
    return {"weights": weights, "pairs": pairs}


def main_text(html: str, model: dict) -> str:
    """Text runs that are more likely content than not, one per line."""
    tree, weight = PageTree(html), model["weights"].get
    own = [sum(weight(kind, 0.0) for kind in kinds) for kinds in tree.features]
    return "\n".join(text for text, odds in zip(tree.texts, beliefs(tree.parents, own, model["pairs"])[2]) if text and odds > 0)


def _extracted(batches, model: dict):
    for batch in batches:
        batch["text"] = [main_text(html, model) for html in batch["html"]]
        batch["n_chars"] = batch["text"].map(len).astype("int64")
        yield batch.drop(columns="html")


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """Extract the article of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Block elements and text
    runs form a tree; each node has a weight for what it looks like (tag, class, id and role words, text
    length, links) and a potential with its parent. Messages up and down the tree give each text run its
    probability of being content. The weights are trained from ``labelled`` pages (those of
    ``labelled_pages`` unless given). White space in a run becomes single spaces and runs are joined by
    line feeds. A null or empty page gives an empty text; repeated rows are extracted each.

    Returns ``page_id, url, text, n_chars``.
    """
    ship_by_value(common, labelled_pages, sys.modules[__name__])
    model = train_pages(labelled or [*labelled_pages.PAGES, *labelled_pages.layout_pages()])
    rows = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    texts = rows.mapInPandas(partial(_extracted, model=model), "page_id string, url string, text string, n_chars long")
    return texts.withColumn("page_id", F.col("page_id").cast("long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
