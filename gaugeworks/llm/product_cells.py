"""An inverted multi-index over unit vectors: two codebooks, a grid of cells.

Each half of a vector has its own codebook, and a pair of codewords names a
cell.  The cells around a vector are visited in the order of a multi-sequence
walk, nearest halves first, until no cell further on can hold a vector within
the wanted distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _codebook(points: np.ndarray, words: int, turns: int = 12) -> np.ndarray:
    """K-means; starts from evenly spread rows of the sample."""
    found = np.unique(points, axis=0)
    centers = found[np.linspace(0, len(found) - 1, min(words, len(found))).astype(int)]
    for _ in range(turns):
        near = _squares(points, centers).argmin(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, near, points)
        n = np.bincount(near, minlength=len(centers))
        centers = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centers)
    return np.unique(centers, axis=0)


def _squares(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centers."""
    return np.maximum(0, (points**2).sum(1)[:, None] - 2 * points @ centers.T + (centers**2).sum(1))


@dataclass
class ProductCells:
    """Codebooks of the first and second halves."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, words: int) -> ProductCells:
        half = sample.shape[1] // 2
        return cls(_codebook(sample[:, :half], words), _codebook(sample[:, half:], words))

    def _halves(self, points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half: the nearest codeword, and the least squared step that
        takes the half-vector to where another codeword is nearest."""
        halves, at = [], self.first.shape[1]
        for part, book in ((points[:, :at], self.first), (points[:, at:], self.second)):
            d = _squares(part, book)
            near = d.argmin(axis=1)
            apart = np.sqrt(_squares(book, book))[near]
            step = (d - d[np.arange(len(d)), near][:, None]) / np.maximum(2 * apart, 1e-12)
            step[np.arange(len(d)), near] = 0
            halves.append((near, np.maximum(0, step) ** 2))
        return halves

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The cell that holds each point."""
        (a, _), (b, _) = self._halves(points)
        return a * len(self.second) + b

    def visits(self, points: np.ndarray, distance: float) -> tuple[np.ndarray, np.ndarray]:
        """All cells that may hold a vector within ``distance`` of each point.

        Returns indexes of points and their cells.  Both halves' steps are
        sorted, and the walk through their sums ends where it passes the
        squared distance, so nothing within it is missed.
        """
        (_, a), (_, b) = self._halves(points)
        limit = distance**2 + 1e-9
        order_a, order_b = np.argsort(a, axis=1), np.argsort(b, axis=1)
        a, b = np.take_along_axis(a, order_a, 1), np.take_along_axis(b, order_b, 1)
        who, cells = [], []
        for k in range(a.shape[1]):  # k-th nearest first half with as many second halves as fit
            fits = a[:, k : k + 1] + b <= limit
            if not fits.any():
                break
            rows, columns = np.nonzero(fits)
            who.append(rows)
            cells.append(order_a[rows, k] * len(self.second) + order_b[rows, columns])
        return np.concatenate(who), np.concatenate(cells)

    def reach(self, sample: np.ndarray, cosine: float, recall: float) -> float:
        """How far the walk must go to find a partner at ``cosine`` with chance ``recall``.

        Measured on partners drawn at exactly that similarity, the hardest
        that still count, for every vector of the sample.
        """
        noise = np.random.default_rng(5).normal(size=sample.shape)
        noise -= (noise * sample).sum(1)[:, None] * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1)[:, None], 1e-12)
        (_, a), (_, b) = self._halves(sample)
        (p, _), (q, _) = self._halves(cosine * sample + np.sqrt(1 - cosine**2) * noise)
        rows = np.arange(len(sample))
        return float(np.sqrt(np.quantile(a[rows, p] + b[rows, q], recall, method="higher")))
