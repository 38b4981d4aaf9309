"""Main text of web pages: boosted trees judge the blocks, a decoder makes them agree.

Every block element of a page is described by its size, link density, depth, its place
among its siblings, its tag and the words in its class, id and role. Boosted trees give
the probability that it holds text of the article. Taken alone, those verdicts can
contradict each other, such as a kept paragraph inside a dropped side column. The
decoder therefore picks the most likely set of kept blocks in which every kept
block's parents are kept as well.

The trees are trained on made-up pages whose main text is known.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.boosting import BoostedTrees, fit_trees
from kassa.llm.dom import Node, Segment, parse
from kassa.llm.sample_pages import DROP, PageMaker

TRAINING_PAGES = 1_800
_TAGS = (
    ("article", "main"),
    ("p", "blockquote", "pre", "figcaption"),
    ("h1", "h2", "h3", "h4", "h5", "h6"),
    ("ul", "ol", "li", "menu", "dl", "dt", "dd"),
    ("table", "tbody", "thead", "tr", "td", "th"),
    ("nav", "footer", "aside", "dialog", "search"),
    ("header", "hgroup"),
    ("form", "button", "select", "option", "fieldset", "legend"),
)
_TAG_KIND = {tag: kind for kind, tags in enumerate(_TAGS) for tag in tags}
#: The parts that name a node's role by tag alone: navigation and the like, and forms.
_OUTER = (5, 7)


def describe(nodes: list[Node], segments: list[Segment], weights: dict[str, float]) -> np.ndarray:
    """One row of features for each node; ``weights`` says how much a name speaks for the article."""
    lengths = np.array([0, *(len(s.text) for s in segments)]).cumsum().tolist()
    linked = np.array([0, *(s.linked for s in segments)]).cumsum().tolist()
    stops = np.array([0, *(s.text.count(".") + s.text.count(",") + s.text.count("?") for s in segments)]).cumsum().tolist()
    everything = max(1, lengths[-1])
    rows, names, outer = [], [], []
    for i, node in enumerate(nodes):
        size = lengths[node.last] - lengths[node.first]
        known = [weights[n] for n in node.names if n in weights]
        low, high = min(known, default=0.0), max(known, default=0.0)
        kind = _TAG_KIND.get(node.tag, -1)
        if i:
            parent = nodes[node.parent]
            around = lengths[parent.last] - lengths[parent.first]
            above_low, above_high, above_outer = names[node.parent][0], names[node.parent][1], outer[node.parent]
            siblings = len(parent.children)
        else:
            around, above_low, above_high, above_outer, siblings = size, 0.0, 0.0, 0, 1
        names.append((min(low, above_low), max(high, above_high)))
        outer.append(above_outer + (kind in _OUTER))
        count = node.last - node.first
        rows.append(
            (
                node.depth, size, size / everything, size / max(1, around), size / max(1, count),
                (linked[node.last] - linked[node.first]) / max(1, size), (stops[node.last] - stops[node.first]) / max(1, size),
                node.tags / max(1, size), len(node.children), siblings, lengths[node.first] / everything,
                kind, low, high, above_low, above_high, above_outer, count,
            )
        )
    return np.array(rows, float)


@dataclass
class PageModel:
    """Weights of attribute words and the trees that use them."""

    weights: dict[str, float]
    trees: BoostedTrees

    def main_text(self, pages: list[str]) -> list[str]:
        """The main text of each page, blocks joined by line feeds."""
        parsed = [parse(p) for p in pages]
        features = [describe(*p, self.weights) for p in parsed]
        chances = self.trees.probability(np.concatenate(features)) if features else np.zeros(0)
        texts, at = [], 0
        for nodes, segments in parsed:
            kept = decode(nodes, chances[at : at + len(nodes)])
            at += len(nodes)
            texts.append("\n".join(s.text for s in segments if kept[s.node]))
        return texts


def decode(nodes: list[Node], chances: np.ndarray) -> list[bool]:
    """The most likely kept nodes among those choices in which the parents of kept nodes are kept; the page itself is."""
    chances = np.clip(chances, 1e-6, 1 - 1e-6)
    keep, drop = np.log(chances).tolist(), np.log(1 - chances).tolist()
    for i in range(len(nodes) - 1, 0, -1):  # children stand behind their parents
        parent = nodes[i].parent
        keep[parent] += max(keep[i], drop[i])
        drop[parent] += drop[i]
    kept = [True] * len(nodes)
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and keep[i] > drop[i]
    return kept


@lru_cache(maxsize=1)
def trained_model(pages: int = TRAINING_PAGES, seed: int = 5) -> PageModel:
    """The model fitted to ``pages`` made-up pages."""
    maker, parsed = PageMaker(seed), []
    for _ in range(pages):
        nodes, segments = parse(maker.page())
        targets = []
        for node in nodes:
            # The mark is the last name; the page itself has none.
            targets.append(node.names[-1:] != (DROP,))
            node.names = node.names[:-1]
        parsed.append((nodes, segments, targets))
    seen, kept = Counter(), Counter()
    for nodes, _, targets in parsed:
        for node, target in zip(nodes, targets):
            seen.update(set(node.names))
            kept.update(set(node.names) if target else ())
    weights = {n: float(np.log((kept[n] + 1) / (seen[n] - kept[n] + 1))) for n in seen if seen[n] >= 5}
    rows = np.concatenate([describe(nodes, segments, weights) for nodes, segments, _ in parsed])
    target = np.concatenate([t for *_, t in parsed]).astype(float)
    return PageModel(weights, fit_trees(rows, target))


def with_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of the whole page (null or empty pages: an empty text).

    White space inside a block becomes one space, blocks are joined by a line feed.
    A column already named ``out`` is replaced.
    """
    model = pages.sparkSession.sparkContext.broadcast(trained_model())

    @F.pandas_udf("string")
    def main_text(content: pd.Series) -> pd.Series:
        texts = []
        for start in range(0, len(content), 200):
            texts += model.value.main_text([c or "" for c in content[start : start + 200]])
        return pd.Series(texts)

    return pages.withColumn(out, main_text(html))
