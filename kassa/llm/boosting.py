"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of equal depth; ``feature``, ``limit`` and ``value`` hold a row per tree, nodes in level order."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the positive class for each row of features."""
        score, every = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            at = np.zeros(len(rows), np.int64)
            while at.size and at[0] < inner:
                at = 2 * at + 1 + (rows[every, feature[at]] > limit[at])
            score += value[at - inner]
        return 1 / (1 + np.exp(-score))


def fit_trees(rows: np.ndarray, target: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.25, smooth: float = 2.0) -> BoostedTrees:
    """Fit ``trees`` to 0/1 ``target`` by second-order boosting over binned features."""
    count, features = rows.shape
    edges = np.stack([np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1]) for f in range(features)])
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], "left") for f in range(features)])
    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, inner = np.full(count, start), 2**depth - 1
    feature, limit, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = target - p, p * (1 - p)
        at = np.zeros(count, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            choice, border = np.zeros(width, np.int64), np.full(width, BINS)
            for f in range(features):
                slot = (at - first) * BINS + binned[f]
                left, weight = (np.cumsum(np.bincount(slot, x, width * BINS).reshape(width, BINS), axis=1) for x in (slope, curve))
                total, all_weight = left[:, -1:], weight[:, -1:]
                gain = left**2 / (weight + smooth) + (total - left) ** 2 / (all_weight - weight + smooth) - total**2 / (all_weight + smooth)
                top = gain[:, :-1].argmax(axis=1)
                better = gain[np.arange(width), top] > best
                best = np.where(better, gain[np.arange(width), top], best)
                choice, border = np.where(better, f, choice), np.where(better, top, border)
            split = border < BINS
            feature[tree, first : first + width] = choice
            limit[tree, first : first + width][split] = edges[choice[split], border[split]]
            at = 2 * at + 1 + (binned[choice[at - first], np.arange(count)] > border[at - first])
        leaf = at - inner
        value[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smooth)
        score += value[tree, leaf]
    return BoostedTrees(start, feature, limit, value)
