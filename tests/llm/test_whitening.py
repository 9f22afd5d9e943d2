"""Whitening against numpy's own decomposition. All vectors are made up for the tests."""

import numpy as np
import pytest

from driftlake.llm import whitening


def matrices():
    rng = np.random.default_rng(1)
    for d in (1, 2, 3, 40):
        b = rng.normal(size=(d, d))
        yield b @ b.T
        yield np.eye(d) * 3
        q, _ = np.linalg.qr(b)
        close = q @ np.diag([5 + 1e-12 * i if i % 2 else 1.0 for i in range(d)]) @ q.T
        yield (close + close.T) / 2


@pytest.mark.parametrize("matrix", list(matrices()))
def test_leading_eigenvectors(matrix):
    count = min(len(matrix), 20)
    diagonal, below, q = whitening.tridiagonal(matrix)
    values = whitening.leading_eigenvalues(diagonal, below, count)
    vectors = q @ whitening.eigenvectors(diagonal, below, values)
    scale = np.abs(matrix).max()
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:count], abs=1e-13 * scale * len(matrix))
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale * len(matrix)


def test_whitened_components_far_from_zero(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "gives way") for i, v in enumerate(x)]
    rows += [(500, None, ""), (501, [None] * 6, ""), (502, [1, 2], ""), (503, [], "")]
    vectors = whitening.complete_vectors(spark.createDataFrame(rows, "id long, v array<long>, whitened string"), "v")
    fitted = whitening.fit(vectors, "v", 4)
    assert fitted.n == 500 and fitted.sums.tolist() == x.sum(axis=0).tolist()
    found = whitening.whiten(vectors, "v", fitted)
    assert whitening.identity_error(found) < 1e-9
    values = np.linalg.eigvalsh(np.cov((x - 1_000_000.0).T, bias=True))[::-1]
    assert fitted.explained == pytest.approx(values[:4] / values.sum())
    exact = {r.id: r.d for r in found.select("id", whitening.squared_deviation("v", fitted).alias("d")).collect()}
    assert exact == {i: int(((500 * v - x.sum(axis=0)) ** 2).sum()) for i, v in enumerate(x)}


def test_vectors_that_do_not_vary(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [float("nan"), 1.0])], "id long, v array<double>")
    for rows, n in ((vectors, 2), (vectors.limit(0), 0)):
        complete = whitening.complete_vectors(rows, "v")
        fitted = whitening.fit(complete, "v", 2)
        found = whitening.whiten(complete, "v", fitted)
        assert fitted.n == n and [r.whitened for r in found.collect()] == [[]] * n
        assert whitening.identity_error(found) == 0
