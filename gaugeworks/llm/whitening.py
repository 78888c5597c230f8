"""Whitening of vectors: decorrelated components of unit variance.

Vectors are put on an integer grid first, so that equal ones are recognised
and sums are exact.  The scatter of the distinct grid vectors is added up in
parallel; on the driver only a square matrix as wide as one vector remains.
A pivoted Cholesky factor of it is rotated column by column until its columns
are orthogonal (one-sided Jacobi).  Their squared lengths are then the
eigenvalues and their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.interim import stored

#: Entries must stay below this on the grid, which keeps all sums exact.
GRID_LIMIT = 1 << 24
#: Sums of products are split at this factor, so that neither part leaves 64 bits.
_SPLIT = 1 << 26


@dataclass
class Whitening:
    """What is needed to whiten a vector of the same kind.

    ``sums`` are the totals per dimension of the ``n`` distinct grid vectors,
    ``components`` the unit eigenvectors of their covariance as columns, by
    falling eigenvalue, ``explained`` the share of the variance of each.
    ``identity_error`` is the largest difference between the measured
    covariance of the whitened vectors and the identity.
    """

    scale: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """The components of grid vectors, one row each."""
        return self.centred(x) @ (self.components / np.sqrt(self.eigenvalues))

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x * self.n - self.sums) / self.n

    def deviations(self, x: np.ndarray) -> list[int]:
        """The sum over dimensions of ``(n * x - sums) ** 2`` of each grid vector, exact."""
        high, low = np.divmod(self.sums, _SPLIT)
        constant = sum(int(s) ** 2 for s in self.sums)
        parts = zip((x * x).sum(axis=1).tolist(), (x @ high).tolist(), (x @ low).tolist(), strict=True)
        return [self.n * (self.n * square - 2 * (a * _SPLIT + b)) + constant for square, a, b in parts]


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor`` and ``order`` with ``scatter[order][:, order] = factor @ factor.T``.

    The factor is lower triangular and has as many columns as the rank.
    """
    rest, order, factor = scatter.copy(), np.arange(len(scatter)), np.zeros_like(scatter)
    least = rest.diagonal().max(initial=0.0) * len(rest) * np.finfo(float).eps
    for k in range(len(rest)):
        top = k + int(rest.diagonal()[k:].argmax())
        if rest[top, top] <= least:
            return factor[:, :k], order
        for rows in (rest, rest.T, factor, order):
            rows[[k, top]] = rows[[top, k]]
        factor[k, k] = np.sqrt(rest[k, k])
        factor[k + 1 :, k] = rest[k + 1 :, k] / factor[k, k]
        rest[k + 1 :, k + 1 :] -= np.outer(factor[k + 1 :, k], factor[k + 1 :, k])
    return factor, order


def orthogonal_columns(factor: np.ndarray, tolerance: float = 1e-15, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal.

    Every sweep meets each pair once, in rounds of disjoint pairs that are
    rotated together.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    seats = np.arange(columns.shape[1])
    half = len(seats) // 2
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(seats) - 1):
            i, j = seats[:half], seats[half:][::-1]
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            size = np.sqrt(aa * bb)
            turn = np.abs(ab) > tolerance * size
            worst = max(worst, float((np.abs(ab[turn]) / size[turn]).max(initial=0.0)))
            lean = np.where(turn, (bb - aa) / (2 * np.where(turn, ab, 1.0)), 0.0)
            tangent = np.where(turn, np.where(lean < 0, -1.0, 1.0) / (np.abs(lean) + np.hypot(1.0, lean)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, i], columns[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst <= 10 * tolerance:
            break
    return columns[:, : factor.shape[1]]


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues of a scatter matrix, falling, and their unit vectors as columns."""
    factor, order = pivoted_cholesky(scatter)
    columns = orthogonal_columns(factor)
    lengths = np.sqrt((columns * columns).sum(axis=0))
    falling = np.argsort(-lengths, kind="stable")
    axes = np.empty_like(columns)
    axes[order] = (columns / lengths)[:, falling]
    return lengths[falling] ** 2, axes


def grid_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * entry)`` of each entry, null if an entry is unusable."""
    entries = F.transform(vector, lambda c: c.cast("double") * scale)
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < GRID_LIMIT, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(entries, lambda c: F.floor(c).cast("int")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), width)


def _total(points: DataFrame, width: int, summed: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the matrix that ``summed`` makes of a block of them.

    Each task adds up its own blocks.  The matrices of the tasks are then
    added row by row in parallel, so the driver gets one matrix only.
    """

    def packed(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array([r.tobytes() for r in rows.values()], pa.binary())], ["row", "total"])

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(summed(_matrix(batch.column(0), width)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield packed(dict(enumerate(total)))

    def of_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows[k] = rows.get(k, 0) + np.frombuffer(part, kind)
        if rows:
            yield packed(rows)

    schema = "row int, total binary"
    rows = points.mapInArrow(of_task, schema).repartition("row").mapInArrow(of_all, schema).collect()
    return np.array([np.frombuffer(r.total, kind) for r in sorted(rows)])


def fit_whitening(vectors: DataFrame, components: int | None = None, scale: int = 256) -> Whitening | None:
    """Fit a whitening to every distinct vector of ``vectors``.

    ``vectors`` needs ``embedding`` (an array of numbers).  Entries are
    rounded down to multiples of ``1 / scale``; equal grid vectors count once.
    Vectors that are null, empty, or hold null, non-finite or huge entries
    (``scale`` times the entry beyond 2^24) take no part, nor do vectors of
    another length than most distinct ones (the longer, if two lengths tie).
    At most ``components`` components are kept, and never more than the
    vectors span.  Returns None if no vector is usable.
    """
    points = stored(vectors.select(grid_vector(F.col("embedding"), scale).alias("x")).where("x is not null").distinct(), "vectors")
    common = points.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not common:
        return None
    width = common.width
    points = points.where(F.size("x") == width)
    sums = _total(points, width, lambda x: np.append(x.sum(axis=0), len(x))[None, :], "<i8")[0]
    fitted = Whitening(scale, int(sums[-1]), sums[:-1], np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    scatter = _total(points, width, lambda x: fitted.centred(x).T @ fitted.centred(x), "<f8")
    values, axes = principal_axes(scatter)
    fitted.components, fitted.eigenvalues = axes[:, :components], values[:components] / fitted.n
    fitted.explained = values[:components] / scatter.trace() if len(values) else values
    if len(values):
        covariance = _total(points, width, lambda x: fitted.whiten(x).T @ fitted.whiten(x), "<f8") / fitted.n
        fitted.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return fitted


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """The whitened form of every usable vector.

    ``vectors`` needs ``vec_id`` and ``embedding``; further columns are not
    read.  Returns ``vec_id``, ``whitened`` (a number per component; none if
    the fitted vectors were all equal) and ``deviation``, the exact sum over
    dimensions of ``(n * x - sums) ** 2``.  Rows that
    :func:`fit_whitening` leaves out are left out here too; repeated rows stay.
    """
    width = len(fitted.sums)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            columns = [
                batch.column(0),
                pa.array(list(fitted.whiten(x)), pa.list_(pa.float64())),
                pa.array(fitted.deviations(x), pa.decimal128(38, 0)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "whitened", "deviation"])

    points = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), grid_vector(F.col("embedding"), fitted.scale).alias("x"))
    return points.where(F.size("x") == width).mapInArrow(apply, "vec_id bigint, whitened array<double>, deviation decimal(38, 0)")
