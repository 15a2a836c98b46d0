"""Whitening agrees with a plain eigendecomposition, also with small variances beside large ones."""

import numpy as np
import pytest

from tidepool.llm import queries
from tidepool.llm.whitening import eigen_of, fit_whitening, pivoted_cholesky, whiten


def test_factor_and_eigenvalues_of_uneven_scales():
    rng = np.random.default_rng(1)
    scales = 10.0 ** -np.arange(0, 14, 2)
    rows = rng.normal(size=(50, 7)) * scales
    scatter = rows.T @ rows
    factor = pivoted_cholesky(scatter)
    assert (np.abs(factor @ factor.T - scatter) <= 1e-13 * np.sqrt(np.outer(scatter.diagonal(), scatter.diagonal()))).all()
    values, vectors = eigen_of(scatter)
    exact = np.linalg.svd(rows, compute_uv=False) ** 2
    assert np.allclose(values, exact, rtol=1e-9)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)


@pytest.mark.parametrize("size", [1, 2, 3, 8, 33])
def test_eigenvectors(size):
    rows = np.random.default_rng(size).normal(size=(100, size))
    scatter = rows.T @ rows
    values, vectors = eigen_of(scatter)
    assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1], rtol=1e-12)
    assert np.allclose(scatter @ vectors.T, vectors.T * values, rtol=0, atol=1e-10 * values[0])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    mixed = (rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20)) * 30).round().astype(int) + 1_000_000
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(mixed)]
    rows += [(1000 + i, mixed[0].tolist(), "x") for i in range(150)]
    rows += [(2000, None, "x"), (2001, [None] * 20, "x"), (2002, [1, 2], "x"), (2003, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string").repartition(7)
    found = queries.whitened_vectors(table.drop("whitened")).toPandas()
    assert len(found) == 550 * 16 and (found["n"] == 400).all()
    assert found["identity_error"].max() < 1e-9
    wide = found.pivot(index="vec_id", columns="component", values="whitened")
    fit = wide.loc[:399].to_numpy()
    assert np.abs(fit.T @ fit / 400 - np.eye(16)).max() < 1e-9
    values = np.linalg.eigvalsh(np.cov(mixed.T, bias=True))[::-1]
    shares = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, values[:16] / values.sum(), rtol=1e-9)
    exact = ((400 * mixed - mixed.sum(0)) ** 2).sum(1)
    assert (found[found["component"] == 1].set_index("vec_id")["deviation"].sort_index().loc[:399] == exact).all()
    assert np.allclose(wide.loc[1000], wide.loc[0])


def test_float_vectors_and_few_directions(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0]) for i in range(10)] + [(10, [1.0, float("nan"), 0.0]), (11, [1.0, float("inf"), 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    model = fit_whitening(table, 16)
    assert model.n == 10 and len(model.eigenvalues) == 1 and model.explained[0] == pytest.approx(1)
    assert whiten(table, model).count() == 10


def test_distances_beyond_a_long_are_null(spark):
    table = spark.createDataFrame([(0, [0]), (1, [4_000_000_000])], "vec_id long, vector array<long>")
    assert {row["deviation"] for row in whiten(table, fit_whitening(table, 2)).collect()} == {None}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3, 4]), (2, [3, 4])]])
def test_nothing_to_whiten(spark, rows):
    assert queries.whitened_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>")).count() == 0
