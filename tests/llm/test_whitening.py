"""Whitened vectors against a dense eigendecomposition and exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from hitparade.llm import whitening


def test_cholesky_and_rotations_give_the_eigenvectors():
    """Random matrices, one of them of low rank and one with eigenvalues far apart."""
    draw = np.random.default_rng(5)
    for matrix in (draw.standard_normal((9, 40)), draw.standard_normal((9, 4)), draw.standard_normal((8, 50)) * 10.0 ** -np.arange(8)[:, None]):
        scatter = matrix @ matrix.T
        factor = whitening.pivoted_cholesky(scatter)
        assert factor.shape[1] == np.linalg.matrix_rank(scatter)
        assert np.allclose(factor @ factor.T, scatter, rtol=1e-12, atol=1e-12 * scatter.max())
        columns = whitening.orthogonal_columns(factor)
        found = np.sort((columns * columns).sum(axis=0))[::-1]
        assert np.allclose(found, np.linalg.svd(matrix, compute_uv=False)[: len(found)] ** 2, rtol=1e-9)


def test_whole_table_matches_a_dense_fit(spark):
    """Made-up vectors with every kind of row that must be left out, a repeated row and a clashing column."""
    draw = np.random.default_rng(6)
    good = (draw.standard_normal((80, 5)) @ draw.standard_normal((5, 5))).tolist()
    good[7] = good[3]
    bad = [None, [], [0.1, None, 0.2, 0.3, 0.4], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0]]
    rows = [(i, v, 1.0) for i, v in enumerate([*good, *bad])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n double").repartition(7)
    got = whitening.whiten(vectors, whitening.fit(vectors), k=3).toPandas().sort_values(["vec_id", "component"])
    assert got[["vec_id", "component"]].values.tolist() == [[i, c] for i in range(80) for c in (1, 2, 3)]
    x = np.floor(64 * np.array(good)).astype(int) + 1_000_000
    sums, covariance = x.sum(axis=0), np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    expected = (x - sums / 80) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    found = got["whitened"].to_numpy().reshape(80, 3)
    assert np.allclose(found * np.sign(found[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert got["deviation"].tolist() == np.repeat(((80 * x - sums) ** 2).sum(axis=1), 3).tolist()
    assert np.allclose(got["explained"][:3], values[::-1][:3] / values.sum(), rtol=1e-9)
    assert (got["n"] == 80).all() and got["identity_error"].max() < 1e-10


def test_lengths_have_fits_of_their_own(spark):
    """Made-up vectors of two lengths; equal vectors have no component."""
    rows = [(i, [float(i % 5), float(i % 3)]) for i in range(15)] + [(20 + i, [1.0, 2.0, 3.0]) for i in range(4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = whitening.whiten(vectors, whitening.fit(vectors))
    assert {tuple(r) for r in got.select("vec_id", "component").collect()} == {(i, c) for i in range(15) for c in (1, 2)}


@pytest.mark.parametrize("n", [10, 2**20, 2**31])
def test_deviations_are_exact_or_null(n):
    model = whitening.Whitening(n, np.array([0, 5]), np.eye(2), np.eye(2), np.ones(2))
    rows = [[3, 4], [2**31, 1], [2**40, 2]]
    exact = [(n * a) ** 2 + (n * b - 5) ** 2 for a, b in rows]
    assert whitening._exact_deviation(np.array(rows), model) == [v if v < 2**63 else None for v in exact]


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert whitening.whiten(vectors, whitening.fit(vectors)).count() == 0
