"""Whitening against numpy on small made-up vectors."""

import numpy as np
import pytest

from civitas.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, component string, x int"


def frame(spark, vectors):
    return spark.createDataFrame([(n, v, None, "clash", 1) for n, v in enumerate(vectors)], SCHEMA).repartition(3)


def expected(vectors):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    values, components = np.linalg.eigh(np.cov((x - x.mean(axis=0)).T, bias=True))
    return x, values[::-1], components[:, ::-1]


def test_equals_a_full_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))).tolist()
    good += [good[0]] * 40
    odd = [None, [], [1.0] * 3, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11]
    rows = whitening.whiten(frame(spark, good + odd)).collect()
    x, values, components = expected(good)
    assert sorted((r.vec_id, r.component) for r in rows) == [(n, k) for n in range(len(good)) for k in range(1, 9)]
    whitened = np.zeros((len(good), 8))
    for r in rows:
        whitened[r.vec_id, r.component - 1] = r.whitened
        n, sums = len(good), x.sum(axis=0)
        assert (r.n, r.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums)))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-10)
    plain = (x - x.mean(axis=0)) @ components[:, :8] / np.sqrt(values[:8])
    signs = np.sign((plain * whitened).sum(axis=0))
    assert np.abs(plain * signs - whitened).max() < 1e-9
    assert rows[0].identity_error == pytest.approx(np.abs(np.cov(whitened.T, bias=True) - np.eye(8)).max(), abs=1e-12)
    assert rows[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 5, 0), ([[0.0, 1.0], [1.0, 3.0]], 1), ([[1.0], [2.0], [4.0]], 1),
    (np.vstack([np.eye(10), -np.eye(10)]).tolist(), 8),  # all eigenvalues nearly equal
    (np.outer(range(9), range(1, 13)).astype(float).tolist(), 1),
])
def test_few_equal_or_dependent_vectors(spark, vectors, components):
    rows = whitening.whiten(frame(spark, vectors)).collect()
    assert len(rows) == len(vectors) * components if components else not rows
    assert all(r.identity_error < 1e-6 for r in rows)


def test_components_of_equal_and_close_eigenvalues_are_orthogonal():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    true = np.r_[5, 5, 5, 5 - 1e-9, 4, 3.999999, 3, 1e-3, np.linspace(1e-4, 0, 32)]
    cov = basis * true @ basis.T
    values, vectors = whitening.principal_components((cov + cov.T) / 2)
    assert np.abs(values - true[:8]).max() < 1e-13 * 50
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-12
    assert np.abs(cov @ vectors - vectors * values).max() < 1e-12
