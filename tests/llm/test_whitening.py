"""Spectrum slicing against a dense solver, and whitening against plain covariances."""

import numpy as np
import pytest

from churnwise.llm import spectrum, whitening


def _matrices():
    rng = np.random.default_rng(1)
    turned, _ = np.linalg.qr(rng.normal(size=(20, 20)))
    yield from (np.cov(rng.normal(size=(100, d)).T).reshape(d, d) for d in (1, 2, 30))
    yield from (np.zeros((4, 4)), np.eye(9), np.diag([3.0, 3, 2, 2, 2, 0]))
    yield (turned * np.array([5.0] * 4 + [1.0] * 16)) @ turned.T
    yield (turned * np.r_[1 + 1e-9 * np.arange(9), np.zeros(11)]) @ turned.T


@pytest.mark.parametrize("matrix", list(_matrices()), ids=lambda m: f"{len(m)}")
def test_leading_eigenpairs_match_a_dense_solver(matrix):
    values, vectors = spectrum.leading_eigenpairs(matrix, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)


def test_counts_hold_for_matrices_without_a_diagonal():
    rng = np.random.default_rng(2)
    for _ in range(50):
        matrix = np.round(rng.normal(size=(6, 6)) * 3)
        matrix += matrix.T
        np.fill_diagonal(matrix, 0)
        assert spectrum.count_above(matrix, 0.5) == (np.linalg.eigvalsh(matrix) > 0.5).sum()


def test_whitened_vectors_match_plain_covariances(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) / 10
    odd = [(900, None), (901, []), (902, [float("nan")] * 5), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [float("inf")] * 5)]
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), (0, vectors[0].tolist()), *odd, (950, [1.0]), (951, [3.0]), (960, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    found = whitening.whiten(table, most=3).collect()
    assert len(found) == 301 * 3 + 2 + 2

    steps = np.floor(1024 * np.vstack([vectors, vectors[:1]])).astype(int) + 100_000
    n, sums = len(steps), steps.sum(0)
    values, components = np.linalg.eigh(np.cov(steps.T, bias=True))
    expected = (steps - sums / n) @ components[:, ::-1] / np.sqrt(values[::-1])
    signs = {}
    for r in found:
        if r.vec_id < 300:
            value = expected[r.vec_id][r.component - 1]
            assert abs(r.whitened) == pytest.approx(abs(value), abs=1e-9)
            signs.setdefault(r.component, set()).add(r.whitened * value > 0)
            assert (r.n, r.deviation) == (n, ((n * steps[r.vec_id] - sums) ** 2).sum())
            assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum()) and r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())
    others = {(r.vec_id, r.component): (r.n, r.whitened) for r in found if r.vec_id >= 300}
    assert others == {(950, 1): (2, -1.0), (951, 1): (2, 1.0), (960, 1): (1, None), (960, 2): (1, None)}
    assert whitening.whiten(table.limit(0)).count() == 0


def test_deviations_stay_exact_where_longs_are_tight():
    model = whitening.Whitening(3, [3 * (1 << 30), 0], np.eye(2), np.ones(2), np.ones(2))
    assert model.deviations(np.array([[1 << 30, 5], [1 << 40, 0]])) == [225, None]
    assert model.deviations(np.array([[(1 << 30) + 900_000_000, 0]])) == [2_700_000_000**2]
