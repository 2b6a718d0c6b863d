"""Gradient-boosted decision trees for yes/no labels, in numpy, for small dense feature tables."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of a fixed depth, each stored as heap-ordered arrays: node i has children 2i + 1 and
    2i + 2; a row goes right where its feature is above the threshold."""

    rounds: int = 60
    depth: int = 3
    rate: float = 0.2
    penalty: float = 2.0
    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(rate / (1 - rate)))
        margin = np.full(len(y), self.base)
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[:-1])) for c in x.T]
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-margin))
            tree = self._grow(x, cuts, y - p, p * (1 - p))
            self.trees.append(tree)
            margin += self._values(tree, x)
        return self

    def _grow(self, x, cuts, gradient, weight):
        inner = (1 << self.depth) - 1
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(x), int)
        gain_of = lambda g, w: g * g / (w + self.penalty)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            best = 1e-6
            g, w = gradient[rows], weight[rows]
            for f, edges in enumerate(cuts):
                if len(rows) < 2 or len(edges) < 2:
                    continue
                slot = np.searchsorted(edges, x[rows, f], "left")  # rows above edges[k] have slot > k
                gs = np.bincount(slot, g, len(edges) + 1).cumsum()
                ws = np.bincount(slot, w, len(edges) + 1).cumsum()
                gains = gain_of(gs, ws) + gain_of(gs[-1] - gs, ws[-1] - ws) - gain_of(gs[-1], ws[-1])
                k = int(gains[:-1].argmax())
                if gains[k] > best:
                    best, feature[i], threshold[i] = gains[k], f, edges[k]
            node[rows] = 2 * i + 1 + (x[rows, feature[i]] > threshold[i])
        leaf = node - inner
        leaves = np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + self.penalty)
        return feature, threshold, self.rate * leaves

    def _values(self, tree, x):
        feature, threshold, leaves = tree
        node = np.zeros(len(x), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        return leaves[node - len(feature)]

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin = np.full(len(x), self.base)
        for tree in self.trees:
            margin += self._values(tree, x)
        return 1 / (1 + np.exp(-margin))
