"""Small boosted trees for a bounded table of numeric features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAVES = 8  # of each tree, three questions deep
BINS = 32


@dataclass
class BoostedTrees:
    """Logistic boosting of complete trees; scores become calibrated probabilities."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    start: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for feature, cut, leaf in self.trees:
            at = np.zeros(len(x), np.int64)
            while len(at) and at[0] < LEAVES - 1:
                at = 2 * at + 1 + (x[np.arange(len(x)), feature[at]] > cut[at])
            total += leaf[at - (LEAVES - 1)] if len(at) else 0
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.score(x) + self.shift, -50, 50)))


def fit_trees(x: np.ndarray, y: np.ndarray, turns: int = 40, rate: float = 0.3, smooth: float = 1.0) -> BoostedTrees:
    """Fit to three quarters of the rows and calibrate on the others."""
    out = np.arange(len(y)) % 4 == 3
    a, b = x[~out], y[~out]
    model = BoostedTrees(start=float(np.log((b.sum() + 1) / (len(b) - b.sum() + 1))))
    cuts = [np.unique(np.quantile(a[:, k], np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for k in range(a.shape[1])]
    bins = np.stack([np.searchsorted(c, a[:, k]) for k, c in enumerate(cuts)], axis=1)
    score = np.full(len(b), model.start)
    for _ in range(turns):
        p = 1 / (1 + np.exp(-score))
        slope, curve = b - p, p * (1 - p)
        feature, cut = np.zeros(LEAVES - 1, np.int64), np.full(LEAVES - 1, np.inf)
        at = np.zeros(len(b), np.int64)
        for node in range(LEAVES - 1):
            own = np.flatnonzero(at == node)
            best = 1e-6
            g, h = slope[own].sum(), curve[own].sum()
            chosen = np.zeros(len(own), np.int64)
            for k, c in enumerate(cuts):
                left_g = np.cumsum(np.bincount(bins[own, k], slope[own], len(c) + 1))[:-1]
                left_h = np.cumsum(np.bincount(bins[own, k], curve[own], len(c) + 1))[:-1]
                gain = left_g**2 / (left_h + smooth) + (g - left_g) ** 2 / (h - left_h + smooth) - g**2 / (h + smooth)
                if len(gain) and gain.max() > best:
                    best, j = float(gain.max()), int(gain.argmax())
                    feature[node], cut[node], chosen = k, c[j], bins[own, k] > j
            at[own] = 2 * node + 1 + chosen
        leaf = at - (LEAVES - 1)
        value = rate * np.bincount(leaf, slope, LEAVES) / (np.bincount(leaf, curve, LEAVES) + smooth)
        score += value[leaf]
        model.trees.append((feature, cut, value))
    held = out if len(np.unique(y[out])) == 2 else ~out
    s, t = model.score(x[held]), y[held]
    for _ in range(50):  # Newton steps for slope and shift, slightly drawn to the identity
        p = 1 / (1 + np.exp(-np.clip(model.slope * s + model.shift, -50, 50)))
        w = p * (1 - p)
        grad = np.array([((p - t) * s).sum() + (model.slope - 1), (p - t).sum() + model.shift])
        hess = np.array([[(w * s * s).sum() + 1, (w * s).sum()], [(w * s).sum(), w.sum() + 1]])
        step = np.linalg.solve(hess, grad)
        model.slope, model.shift = model.slope - float(step[0]), model.shift - float(step[1])
        if np.abs(step).max() < 1e-8:
            break
    return model
