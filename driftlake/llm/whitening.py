"""Whitening of embeddings: uncorrelated components of equal variance.

Spark sums the vectors and then their centred products, so that only one matrix of
``d x d`` numbers reaches the driver, whatever the number of vectors. There the matrix
is made tridiagonal by Householder reflections, bisection on Sturm counts finds its
leading eigenvalues, and inverse iteration their eigenvectors, made orthogonal within
clusters of close eigenvalues. All vectors are then projected with the broadcast
components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Eigenvalues below this share of the largest one are rounding errors of no variance at all.
NO_VARIANCE = 1e-12
#: Eigenvalues closer than this share of the matrix's norm form a cluster.
CLUSTERED = 1e-3
_EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """``projection`` turns centred vectors into components of variance 1, by falling variance."""

    n: int
    sums: np.ndarray
    projection: np.ndarray  # d x components
    explained: np.ndarray  # share of each component in all variance


def complete_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has a finite number in every place.

    A vector shorter than the longest one lacks numbers and is left out, too.
    """
    whole = vectors.where(F.forall(column, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf"))))
    size = whole.agg(F.max(F.size(column))).first()[0]
    return whole.where(F.size(column) == (size or 1))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _sum(vectors: DataFrame, column: str, parts: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum what ``parts`` makes of all vectors: within each task first, then position by position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = parts(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    rows = (vectors.select(column).mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part"))
            .groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect())
    return np.array([r.total for r in rows])


def sums(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum in each dimension, exact for whole numbers."""
    whole = vectors.schema[column].dataType.elementType.typeName() not in ("float", "double")
    kind = np.int64 if whole else np.float64

    def parts(x: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(x)], x.astype(kind).sum(axis=0)])

    found = _sum(vectors, column, parts, "long" if whole else "double")
    return (int(found[0]), found[1:]) if len(found) else (0, found)


def covariance(vectors: DataFrame, column: str, n: int, total: np.ndarray) -> np.ndarray:
    """Covariance matrix with divisor ``n``; vectors are centred before they are multiplied."""
    centre = total / n

    def parts(x: np.ndarray) -> np.ndarray:
        centred = x - centre
        return centred.T @ centred

    return _sum(vectors, column, parts, "double").reshape(len(total), -1) / n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, subdiagonal and orthogonal ``q`` with ``matrix = q @ t @ q.T``, by Householder reflections."""
    a, q = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, below: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection.

    The signs of a Sturm sequence tell how many eigenvalues are smaller than a number.
    """
    d = len(diagonal)
    reach = np.abs(np.concatenate([below, [0]])) + np.abs(np.concatenate([[0], below]))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny / _EPS
    wanted = d - np.arange(count)  # so many eigenvalues are at most the one looked for
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        smaller, step = np.zeros(count, int), np.ones(count)
        for i in range(d):
            step = diagonal[i] - middle - (below[i - 1] ** 2 / step if i else 0)
            step = np.where(np.abs(step) < tiny, -tiny, step)
            smaller += step < 0
        above = smaller >= wanted
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def _solver(diagonal: np.ndarray, below: np.ndarray, shift: float, least: float) -> Callable[[np.ndarray], np.ndarray]:
    """Solves systems with the tridiagonal matrix less ``shift``, by elimination with row exchanges."""
    d = len(diagonal)
    main, over, far = (diagonal - shift).tolist(), [*below.tolist(), 0.0], [0.0] * d
    under, steps = below.tolist(), []
    for i in range(d - 1):
        swap = abs(under[i]) > abs(main[i])
        if swap:
            main[i], under[i] = under[i], main[i]
            over[i], main[i + 1] = main[i + 1], over[i]
            far[i], over[i + 1] = over[i + 1], 0.0
        main[i] = main[i] or least
        factor = under[i] / main[i]
        main[i + 1] -= factor * over[i]
        over[i + 1] -= factor * far[i]
        steps.append((swap, factor))
    main = [m if abs(m) > least else least for m in main]

    def solve(b: np.ndarray) -> np.ndarray:
        x = b.tolist()
        for i, (swap, factor) in enumerate(steps):
            if swap:
                x[i], x[i + 1] = x[i + 1], x[i]
            x[i + 1] -= factor * x[i]
        for i in range(d - 1, -1, -1):
            if i + 1 < d:
                x[i] -= over[i] * x[i + 1]
            if i + 2 < d:
                x[i] -= far[i] * x[i + 2]
            x[i] /= main[i]
        return np.array(x)

    return solve


def eigenvectors(diagonal: np.ndarray, below: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Eigenvectors of a tridiagonal matrix as columns, by inverse iteration.

    Within a cluster of close eigenvalues each vector is made orthogonal to the ones before it.
    """
    norm = max(np.abs(diagonal).max(), np.abs(below).max(initial=0)) or 1.0
    random = np.random.default_rng(3)
    out, cluster, shift = np.zeros((len(diagonal), len(values))), 0, np.inf
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLUSTERED * norm:
            cluster = j
        # Equal eigenvalues are told apart a little, so that their vectors don't all come out alike.
        shift = min(value, shift - 10 * _EPS * norm)
        solve = _solver(diagonal, below, shift, _EPS * norm)
        vector, near = random.uniform(-1, 1, len(diagonal)), out[:, cluster:j]
        for _ in range(5):
            vector = solve(vector / np.linalg.norm(vector))
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= near @ (near.T @ vector)
        out[:, j] = vector / np.linalg.norm(vector)
    return out


def fit(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Fit the leading ``components`` to vectors that are all complete.

    There are fewer where the vectors have fewer dimensions or vary in fewer directions,
    and none without vectors or for equal ones.
    """
    n, total = sums(vectors, column)
    if not n:
        return Whitening(0, total, np.zeros((0, 0)), np.zeros(0))
    matrix = covariance(vectors, column, n, total)
    diagonal, below, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, below, min(components, len(total)))
    values = values[values > NO_VARIANCE * max(values[0], 0)]
    found = q @ eigenvectors(diagonal, below, values)
    return Whitening(n, total, found / np.sqrt(values), values / np.trace(matrix))


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """Add ``whitened``, the components of each vector; all vectors must be complete.

    Other columns stay; one named ``whitened`` gives way.
    """
    vectors = vectors.drop("whitened")
    held = vectors.sparkSession.sparkContext.broadcast(fitted)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = held.value
        for rows in batches:
            if not rows.num_rows:
                continue
            found = (_matrix(rows[column]) - fitted.sums / fitted.n) @ fitted.projection
            bounds = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(bounds, found.ravel())],
                                             [*rows.schema.names, "whitened"])

    return vectors.mapInArrow(run, ", ".join([*fields, "whitened array<double>"]))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest difference between the covariance of whitened vectors and the identity matrix; 0 without vectors."""
    n, total = sums(whitened, column)
    return float(np.abs(covariance(whitened, column, n, total) - np.eye(len(total))).max()) if len(total) else 0.0


def squared_deviation(column: str, fitted: Whitening) -> Column:
    """Sum over dimensions of ``(n * x - sum) ** 2`` for vectors of whole numbers, exact; null beyond a long."""
    wide = "decimal(38,0)"
    return F.aggregate(
        F.zip_with(column, F.array(*[F.lit(int(s)) for s in fitted.sums]),
                   lambda x, s: F.try_subtract(x.cast("decimal(19,0)") * F.lit(fitted.n).cast("decimal(19,0)"), s)),
        F.lit(0).cast(wide), lambda a, v: F.try_add(a, F.try_multiply(v, v)).cast(wide)).try_cast("long")
