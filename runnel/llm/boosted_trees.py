"""Gradient-boosted trees for a yes/no label, small enough to send to tasks.

Each tree asks one question per level, the same for all its nodes, so a row's
leaf is a number made of the answers' bits and prediction is a table lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Per tree: its questions (feature, threshold) and its leaf values."""
    base: float
    trees: list[tuple[list[tuple[int, float]], np.ndarray]]

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for rows of feature values."""
        total = np.full(len(x), self.base)
        for questions, values in self.trees:
            leaf = np.zeros(len(x), dtype=np.int64)
            for feature, threshold in questions:
                leaf = 2 * leaf + (x[:, feature] > threshold)
            total += values[leaf]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 4,
              step: float = 0.2, bins: int = 16) -> BoostedTrees:
    """Fit to the log loss; every level takes the question that helps most."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[:-1])) for c in x.T]
    binned = [np.searchsorted(c, v) for c, v in zip(cuts, x.T)]  # v > cuts[k] if bin > k
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    total, trees = np.full(len(y), base), []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        g, h = y - p, p * (1 - p)
        leaf, questions = np.zeros(len(y), dtype=np.int64), []
        for level in range(depth):
            best = (-np.inf, 0, 0)
            for f, b in enumerate(binned):
                size = len(cuts[f]) + 1
                cell = leaf * size + b
                low_g, low_h = (np.bincount(cell, w, (1 << level) * size)
                                .reshape(-1, size).cumsum(1) for w in (g, h))
                high_g, high_h = low_g[:, -1:] - low_g, low_h[:, -1:] - low_h
                gain = (low_g ** 2 / (low_h + 1) + high_g ** 2 / (high_h + 1)).sum(0)[:-1]
                if gain.size and gain.max() > best[0]:
                    best = (gain.max(), f, int(gain.argmax()))
            _, f, k = best
            questions.append((f, float(cuts[f][k])))
            leaf = 2 * leaf + (binned[f] > k)
        values = step * np.bincount(leaf, g, 1 << depth) / (np.bincount(leaf, h, 1 << depth) + 1)
        trees.append((questions, values))
        total += values[leaf]
    return BoostedTrees(base, trees)
