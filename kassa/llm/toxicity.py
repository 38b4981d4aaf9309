"""Toxicity scores from a chain of linear classifiers.

The categories of a label table are predicted one after another. Each model is a
logistic regression over the words of a document and, from the second category
on, over the probabilities of the categories before it. While training, those
probabilities are out-of-fold predictions: they come from models that have not
seen the document, as will be the case for every document scored later.

Features are the presence of whole words, of word beginnings, which also cover
inflected forms never seen in training, and of symbols. Those most associated
with a category are kept, however few documents it has; the weaker the association,
the less a feature can weigh.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.columns import unused_name
from kassa.llm.words import words_of
from kassa.session import materialize

#: Labelled documents that a model is fitted on at most. Half of the places go to documents of
#: the categories first, in equal parts, so rare ones all take part; a hash of the id decides the rest.
TRAINING_DOCUMENTS = 6_000
#: Features kept for each category, and the training documents that must hold a feature.
FEATURES, LEAST_DOCUMENTS = 2_000, 2
#: How far, as a chi-squared value, a feature's documents must be from an even share of the category
#: for full weight. Where no feature gets there, the strongest one has full weight.
CLEAR_SURPRISE = 20.0
_BEGINNINGS = (4, 5)
_SYMBOLS = frozenset(b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~")


def features_of(text: bytes) -> set[bytes]:
    """Words, word beginnings (marked ``*``) and symbols that occur in a text."""
    words = set(words_of(text))
    found = {bytes((c,)) for c in _SYMBOLS.intersection(text)}
    for n in _BEGINNINGS:
        found |= {w[:n] + b"*" for w in words if len(w) > n}
    return words | found


@dataclass
class ToxicityChain:
    """Weights of the fitted chain; ``weights[c]`` belongs to ``categories[c]``."""

    categories: list[str]
    index: dict[bytes, int]
    weights: list[np.ndarray] = field(default_factory=list)

    def knows(self, category: str) -> bool:
        """Whether the training documents told ``category`` apart; if not, its scores say nothing."""
        return bool(self.weights[self.categories.index(category)].any())

    def vector(self, text: bytes) -> list[int]:
        """Numbers of the known features in a text."""
        return [self.index[x] for x in self.index.keys() & features_of(text)]

    def scores(self, vectors: list[list[int]]) -> np.ndarray:
        """Probabilities, one row per document and one column per category."""
        docs = _Sparse(vectors)
        earlier = np.zeros((len(vectors), 0))
        for weights in self.weights:
            earlier = np.c_[earlier, docs.probability(earlier, weights)]
        return earlier


class _Sparse:
    """Documents as lists of feature numbers, with the sums that logistic regression needs."""

    def __init__(self, vectors: Sequence[Sequence[int]]):
        sizes = np.array([len(v) for v in vectors], np.int64)
        self.row = np.repeat(np.arange(len(vectors)), sizes)
        self.column = np.fromiter((x for v in vectors for x in v), np.int64, sizes.sum())
        self.rows = len(vectors)

    def probability(self, earlier: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Weights are ordered: intercept, earlier categories, features."""
        n = earlier.shape[1]
        z = weights[0] + earlier @ weights[1 : n + 1]
        z = z + np.bincount(self.row, weights[n + 1 :][self.column], self.rows)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def fit(self, earlier: np.ndarray, target: np.ndarray, use: np.ndarray, strength: np.ndarray, penalty: float = 1e-4, steps: int = 60) -> np.ndarray:
        """Logistic regression by Adam steps over the rows in ``use``; both classes weigh the same.

        Features are scaled by their ``strength``, so the steps and the penalty hold weak ones back.
        """
        share = np.clip(target[use].mean(), 1e-3, 1 - 1e-3) if use.any() else 0.5
        balance = np.where(target > 0, 0.5 / share, 0.5 / (1 - share)) * use / max(1, use.sum())
        n = earlier.shape[1]
        scale = np.r_[np.ones(1 + n), strength]
        weights = np.zeros(len(scale))
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            error = (self.probability(earlier, weights * scale) - target) * balance
            gradient = np.r_[error.sum(), error @ earlier, np.bincount(self.column, error[self.row], len(strength))] * scale
            gradient[1:] += penalty * weights[1:]
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient**2
            weights -= 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return weights * scale


def _feature_counts(sample: DataFrame, categories: list[str]) -> DataFrame:
    """``(feature, documents, in_<category>...)`` over the training documents."""
    columns = ["documents", *(f"in_{c}" for c in range(len(categories)))]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = [Counter() for _ in columns]
            for text, labels in zip(batch["text"], batch[categories].to_numpy()):
                found = features_of(text)
                for counter, holds in zip(seen, [True, *labels]):
                    if holds:
                        counter.update(found)
            names = list(seen[0])
            yield pd.DataFrame({"feature": names} | {c: [s[n] for n in names] for c, s in zip(columns, seen)})

    counted = sample.mapInPandas(count, "feature binary, " + ", ".join(f"{c} bigint" for c in columns))
    return counted.groupBy("feature").agg(*(F.sum(c).alias(c) for c in columns))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    doc_id: str = "doc_id",
    text: str = "text",
    documents: int = TRAINING_DOCUMENTS,
    folds: int = 3,
) -> ToxicityChain:
    """Fit the chain on labelled documents; ``categories`` name boolean columns of ``labels``, in chain order.

    At most ``documents`` labelled ids take part. Ids labelled twice count as
    positive if one label says so, ids that label several texts use one of them,
    and rows with a null id or no text are left out. A category that none or all of the
    training documents have cannot be learned: its scores are 0.5 and the chain does not
    know it.
    """
    categories = list(categories)
    flags = [F.max(F.coalesce(F.col(c).cast("int"), F.lit(0))).alias(c) for c in categories]
    labelled = materialize(labels.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(*flags))
    positives = labelled.agg(*(F.sum(c) for c in categories)).first()
    places = documents / (2 * len(categories))
    turn = F.pmod(F.xxhash64(F.lit("place"), "id"), F.lit(1_000_000)) / 1_000_000
    first = [(F.col(c) == 1) & (turn < places / max(1, n or 0)) for c, n in zip(categories, positives)]
    picked = labelled.orderBy(F.desc(F.greatest(F.lit(False), *first)), F.xxhash64("id"), "id").limit(documents)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text")).where("text is not null")
    # The picked labels are bounded by ``documents``, so every task can hold them.
    sample = materialize(texts.join(F.broadcast(picked), "id").dropDuplicates(["id"]))

    counts = materialize(_feature_counts(sample, categories).where(F.col("documents") >= LEAST_DOCUMENTS))
    totals = sample.agg(F.count(F.lit(1)), *(F.sum(c) for c in categories)).first()
    surprises = []
    for c in range(len(categories)):
        positive = totals[c + 1] or 0
        inside, outside = F.col(f"in_{c}"), F.col("documents") - F.col(f"in_{c}")
        expected = F.col("documents") * (positive / max(1, totals[0]))
        surprise = F.pow(inside - expected, 2) / (expected + 1) + F.pow(outside - (F.col("documents") - expected), 2) / (F.col("documents") - expected + 1)
        surprises.append(surprise.alias(f"surprise_{c}"))
    judged = counts.select("feature", *surprises)
    kept: dict[bytes, list[float]] = {}
    for c in range(len(categories)):
        kept |= {bytes(r[0]): list(r[1:]) for r in judged.orderBy(F.desc(f"surprise_{c}"), "feature").limit(FEATURES).collect()}
    strengths = np.array([kept[x] for x in sorted(kept)]).reshape(-1, len(categories))
    strengths = np.minimum(1, strengths / np.clip(strengths.max(axis=0, initial=0), 1e-9, CLEAR_SURPRISE))

    chain = ToxicityChain(categories, {x: i for i, x in enumerate(sorted(kept))})
    shared = sample.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf("array<int>")
    def vectors(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.vector(t) for t in texts])

    rows = sample.select(vectors("text").alias("vector"), F.pmod(F.xxhash64(F.lit("fold"), "id"), F.lit(folds)).alias("fold"), *categories).toPandas()
    found, fold = _Sparse(rows["vector"].tolist()), rows["fold"].to_numpy()
    earlier = np.zeros((len(rows), 0))
    for c, strength in zip(categories, strengths.T):
        target = rows[c].to_numpy(float)
        if len(np.unique(target)) < 2:
            chain.weights.append(np.zeros(1 + earlier.shape[1] + len(kept)))
            earlier = np.c_[earlier, np.full(len(rows), 0.5)]
            continue
        unseen = np.zeros(len(rows))
        for k in range(folds):
            weights = found.fit(earlier, target, fold != k, strength)
            unseen[fold == k] = found.probability(earlier, weights)[fold == k]
        chain.weights.append(found.fit(earlier, target, np.ones(len(rows), bool), strength))
        earlier = np.c_[earlier, unseen]
    return chain


def with_toxicity(docs: DataFrame, chain: ToxicityChain, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add the struct ``out`` with the probability of each category, judged on the whole text.

    A null text is scored like an empty one. A column already named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def scores(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        return pd.DataFrame(model.scores([model.vector(t or b"") for t in texts]), columns=model.categories)

    return docs.withColumn(out, scores(F.col(text).cast("binary")))


def without_toxic(docs: DataFrame, chain: ToxicityChain, category: str, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is less likely than ``threshold`` to belong to ``category``.

    All rows stay if the chain could not learn the category.
    """
    if not chain.knows(category):
        return docs
    scores = unused_name(docs, "toxicity")
    return with_toxicity(docs, chain, text, scores).where(F.col(scores)[category] < threshold).drop(scores)
