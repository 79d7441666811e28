"""Histogram gradient-boosted trees for two classes, flattened into arrays.

Features are cut into at most ``bins`` quantile bins, so finding a split is a
histogram of gradients per node instead of a sort.  Every tree is a complete
binary tree of fixed depth stored as three rows of arrays (feature, threshold,
leaf value), which lets numpy walk all trees for a whole batch of rows at once.

Fitting runs on one machine over a bounded sample that the caller chooses;
prediction runs wherever the rows are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``threshold`` are ``(trees, 2^depth - 1)``, ``leaf`` is ``(trees, 2^depth)``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of a ``(rows, features)`` matrix."""
        rows = np.nan_to_num(np.asarray(rows, dtype=np.float64))
        trees, inner = self.feature.shape
        total = np.full(len(rows), self.bias)
        if trees:
            at = np.arange(len(rows))[:, None]
            tree = np.arange(trees)[None, :]
            node = np.zeros((len(rows), trees), dtype=np.int64)
            for _ in range(int(np.log2(inner + 1))):
                right = rows[at, self.feature[tree, node]] > self.threshold[tree, node]
                node = 2 * node + 1 + right
            total += self.leaf[tree, node - inner].sum(axis=1)
        return 1.0 / (1.0 + np.exp(-np.clip(total, -500, 500)))


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.2,
    l2: float = 1.0,
    min_rows: int = 10,
) -> BoostedTrees:
    """Fit on ``(rows, features)`` and 0/1 ``labels`` with logistic loss.

    Without rows the model scores everything 0.5; with one class only, it
    scores everything by the smoothed share of that class.
    """
    rows = np.nan_to_num(np.asarray(rows, dtype=np.float64))
    labels = np.asarray(labels, dtype=np.float64)
    inner, n = 2**depth - 1, len(labels)
    bias = float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    if n == 0 or labels.min() == labels.max():
        empty = np.zeros((0, inner))
        return BoostedTrees(empty.astype(np.int64), empty, np.zeros((0, inner + 1)), bias)

    edges = [_bin_edges(rows[:, f], bins) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], axis=1)
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    total = np.full(n, bias)
    for t in range(trees):
        p = 1.0 / (1.0 + np.exp(-total))
        slope, curve = p - labels, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for f, cuts in enumerate(edges):
                if not len(cuts):
                    continue
                cell = (node - first) * (len(cuts) + 1) + binned[:, f]
                g, h, c = (
                    np.bincount(cell, w, width * (len(cuts) + 1)).reshape(width, -1).cumsum(axis=1)
                    for w in (slope, curve, None)
                )
                left = g[:, :-1] ** 2 / (h[:, :-1] + l2)
                right = (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + l2)
                gain = left + right - g[:, -1:] ** 2 / (h[:, -1:] + l2)
                gain[(c[:, :-1] < min_rows) | (c[:, -1:] - c[:, :-1] < min_rows)] = 0
                cut = gain.argmax(axis=1)
                found = gain[np.arange(width), cut]
                better = found > best + 1e-9
                best[better] = found[better]
                feature[t, first : first + width][better] = f
                threshold[t, first : first + width][better] = cuts[cut[better]]
            # A node without a useful split keeps an infinite threshold: all its rows go left.
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > threshold[t, node])
        sums = [np.bincount(node - inner, w, inner + 1) for w in (slope, curve)]
        leaf[t] = -rate * sums[0] / (sums[1] + l2)
        total += leaf[t, node - inner]
    return BoostedTrees(feature, threshold, leaf, bias)
