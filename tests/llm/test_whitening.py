"""Whitened vectors against a dense eigensolver."""

import numpy as np
import pytest

from ridecast.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def whitened(spark, rows):
    return whitening.whiten(spark.createDataFrame([(k, v, "clash") for k, v in rows], SCHEMA).repartition(3)).collect()


def test_whitening_matches_dense_solver(spark):
    random = np.random.default_rng(5)
    matrix = (random.standard_normal((400, 12)) @ np.diag(np.linspace(1, 0.1, 12))).astype(np.float32)
    odd = [(900, None), (901, [float("nan")] * 12), (902, [None] + [0.0] * 11), (903, []), (904, [1.0] * 5), (905, [float("inf")] * 12), (906, [1e30] * 12)]
    found = whitened(spark, [(k, v.tolist()) for k, v in enumerate(matrix)] + [(0, matrix[0].tolist())] + odd)
    grid = np.floor(np.vstack([matrix, matrix[:1]]).astype(float) * 1024).astype(int) + 100_000
    n, sums = len(grid), grid.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(grid.T, bias=True))
    want = (grid - sums / n) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(found) == n * 8
    signs = {row.component: np.sign(row.whitened * want[1, row.component - 1]) for row in found if row.vec_id == 1}
    for row in found:
        at, k = row.vec_id, row.component - 1
        assert row.n == n and row.deviation == ((n * grid[at] - sums) ** 2).sum()
        assert row.whitened * signs[row.component] == pytest.approx(want[at, k], abs=1e-8)
        assert row.explained == pytest.approx(values[::-1][k] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9


def test_few_directions(spark):
    assert whitened(spark, []) == [] and whitened(spark, [(1, None)]) == []
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    line = whitened(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])
    assert sorted((row.vec_id, row.component, round(abs(row.whitened), 9)) for row in line) == [(1, 1, 1.0), (2, 1, 1.0)]


@pytest.mark.parametrize("spectrum", [[1.0] * 20, list(range(1, 31)), [10.0 ** -k for k in range(9)], [5.0] * 18 + [1.0] * 3 + [0.0] * 9])
def test_eigenpairs_of_known_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    values, vectors = whitening.leading_eigenpairs((matrix + matrix.T) / 2, len(spectrum))
    kept = sorted((v for v in spectrum if v), reverse=True)
    assert values == pytest.approx(kept, abs=1e-12 * max(kept))
    assert np.abs(vectors.T @ vectors - np.eye(len(kept))).max() < 1e-6


def test_inertia_counts():
    random = np.random.default_rng(2)
    for size in (1, 2, 5, 20):
        for _ in range(20):
            matrix = random.integers(-2, 3, (size, size)).astype(float)
            matrix += matrix.T
            shift = random.standard_normal()
            assert whitening.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()
