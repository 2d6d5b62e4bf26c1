"""Whitened embeddings against numpy's own eigenvectors of the same covariance."""

import math

import numpy as np
import pytest

from equiscan.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, n long, whitened string"


def _table(spark, vectors, ids=None):
    rows = [(i, v, 1, 2, "z") for i, v in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _vectors(seed, n, size):
    rnd = np.random.RandomState(seed)
    return (rnd.randn(n, size) * np.linspace(1, 3, size) @ rnd.randn(size, size) / size).astype(np.float32)


@pytest.mark.parametrize("size", [1, 2, 3, 12])
def test_whitened_coordinates_match_numpy(spark, size):
    vectors = _vectors(size, 300, size)
    given = [*vectors.tolist(), *vectors[:50].tolist(), None, [], [math.nan] * size, [math.inf] * size,
             [None] * size, [0.5] * (size + 1), [1e30] * size]
    rows = whitening.whiten(_table(spark, given)).collect()

    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    x = np.vstack([x, x[:50]])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    covariance = centred.T @ centred / n
    values, axes = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    k = min(size, 4)
    want = (x - sums / n) @ axes[:, :k] / np.sqrt(values[:k])
    got = np.zeros_like(want)
    assert len(rows) == want.size
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-9
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got * signs, want, atol=1e-7)


def _symmetric(values, seed=5):
    q = np.linalg.qr(np.random.RandomState(seed).randn(len(values), len(values)))[0]
    return q * values @ q.T


@pytest.mark.parametrize("matrix", [
    np.eye(6), np.diag([3.0, 1, 3, 3, 2]), np.zeros((5, 5)), np.array([[2.0]]), np.ones((7, 7)),
    _symmetric([5, 5, 5, 5 - 1e-12, 1, 0.1]), _symmetric([1e8, 1, 1e-3, 1e-9, 0]), _symmetric(np.linspace(1, 2, 80)),
], ids=["identity", "repeated", "zero", "single", "rank one", "cluster", "graded", "large"])
def test_eigenpairs(matrix):
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-13 * scale * len(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * scale * len(matrix))


def test_tables_without_variation(spark):
    for given in ([], [None], [[]], [[math.nan, 1.0]], [[1.0, 2.0]] * 3):
        assert whitening.whiten(_table(spark, given)).count() == 0
    rows = whitening.whiten(_table(spark, [[0.0, 1.0], [0.0, 3.0]], [None, None])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in rows) == [(None, 1, 1.0), (None, 1, 1.0)]
