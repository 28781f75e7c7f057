"""Gradient-boosted regression trees in numpy, with monotonic constraints.

Trees are complete binary trees of a fixed depth, held as arrays with one row
per tree and one column per node (the children of node i are 2i+1 and 2i+2).
Scoring walks all trees level by level for a whole block of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Scores above zero speak for the positive class."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        depth = int(np.log2(self.leaf.shape[1])) if len(self.leaf) else 0
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total


def fit(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 48, smooth: float = 1.0) -> Trees:
    """Boost trees on the logistic loss.

    ``monotone`` has -1 for a feature that may only lower the score as it
    grows, 1 for one that may only raise it, and 0 for a free one.  With no
    rows, or labels of a single class, the model is a constant.
    """
    share = (labels.sum() + smooth) / (len(labels) + 2 * smooth)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    if len(labels) == 0 or labels.min() == labels.max():
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    cuts = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, bins + 1)[1:-1])) for k in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(c, rows[:, k], side="left") for k, c in enumerate(cuts)], axis=1)
    total = np.full(len(labels), base)
    features, thresholds, values = [], [], []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        split, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        node = np.zeros(len(labels), np.int64)
        for at in range(inner):
            own = np.flatnonzero(node == at)
            best = _best_split(binned[own], slope[own], weight[own], cuts, monotone, (low[at], high[at]), smooth)
            left, right = 2 * at + 1, 2 * at + 2
            low[[left, right]], high[[left, right]] = low[at], high[at]
            if best is None:
                node[own] = left
                continue
            split[at], k, middle = best
            cut[at] = cuts[split[at]][k]
            node[own] = np.where(binned[own, split[at]] > k, right, left)
            if monotone[split[at]] > 0:
                high[left] = low[right] = middle
            elif monotone[split[at]] < 0:
                low[left] = high[right] = middle
        place = node - inner
        sums = np.bincount(place, slope, leaves), np.bincount(place, weight, leaves)
        leaf = rate * np.clip(sums[0] / (sums[1] + smooth), low[inner:], high[inner:])
        total += leaf[place]
        features.append(split)
        thresholds.append(cut)
        values.append(leaf)
    return Trees(base, np.array(features), np.array(thresholds), np.array(values))


def _best_split(binned, slope, weight, cuts, monotone, bounds, smooth):
    """The feature, bin and middle value of the split that gains most, or None."""
    best, found = 1e-6, None
    value = lambda s, w: np.clip(s / (w + smooth), *bounds)
    gain = lambda s, w, v: s * v - 0.5 * (w + smooth) * v * v
    whole = slope.sum(), weight.sum()
    for k, cut in enumerate(cuts):
        if len(slope) < 2 or not len(cut):
            continue
        left = [np.cumsum(np.bincount(binned[:, k], x, len(cut) + 1))[:-1] for x in (slope, weight)]
        right = whole[0] - left[0], whole[1] - left[1]
        a, b = value(*left), value(*right)
        gains = gain(*left, a) + gain(*right, b) - gain(*whole, value(*whole))
        gains[(b - a) * monotone[k] < 0] = -np.inf
        at = int(np.argmax(gains))
        if gains[at] > best:
            best, found = gains[at], (k, at, (a[at] + b[at]) / 2)
    return found
