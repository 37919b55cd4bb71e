"""Whitening against floating-point eigenvectors and known polynomials."""

import os

import numpy as np
import pytest

from cohortlab.llm import queries, whitening
from tests.llm.corpora import table

SCHEMA = "vec_id long, embedding array<double>, key string, whitened int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(rows)], SCHEMA)


def test_polynomial_of_a_known_matrix(spark):
    rng = np.random.default_rng(2)
    half = rng.integers(-10**9, 10**9, (6, 4)).astype(object)
    matrix = half @ half.T  # two eigenvalues are 0
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    power, expected = matrix * 0 + np.diag([1] * 6).astype(object), [1]
    for k in range(1, 7):  # Faddeev-LeVerrier
        power = matrix @ power
        expected.append(-int(np.trace(power)) // k)
        power = power + expected[-1] * np.diag([1] * 6).astype(object)
    assert polynomial == expected and polynomial[-2:] == [0, 0]
    assert whitening.roots_above(polynomial, 0) == 4


def test_roots_are_isolated_and_counted():
    polynomial = [1]
    for root in (3, 50, 50, 51, 1000):
        polynomial = [a - root * b for a, b in zip([*polynomial, 0], [0, *polynomial])]
    assert whitening.largest_roots(polynomial, 1104, 9) == [(1000, 1), (51, 1), (50, 2), (3, 1)]
    assert whitening.largest_roots(polynomial, 1104, 2) == [(1000, 1), (51, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_whitened_vectors(spark, folder):
    kept = {r["vec_id"]: r["embedding"] for r in table(spark, "embeddings", folder).collect()}
    x = np.floor(64 * np.array(list(kept.values()), np.float64)) + 1_000_000
    centred = x - x.mean(0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(x))
    values, basis = values[::-1][:32], basis[:, ::-1][:, :32]
    rows = queries.whitened_vectors(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).toPandas()
    assert len(rows) == 32 * len(x) and rows.n.eq(len(x)).all() and rows.identity_error.max() < 1e-12
    grid = rows.pivot(index="vec_id", columns="component", values="whitened").loc[list(kept)].to_numpy()
    expected = centred @ basis / np.sqrt(values)
    assert np.allclose(grid, expected * np.sign((grid * expected).sum(0)), atol=1e-8)
    assert np.allclose(grid.T @ grid / len(x), np.eye(32), atol=1e-10)
    first = rows[rows.component == 1].set_index("vec_id").loc[list(kept)]
    n, whole = len(x), x.astype(int).astype(object)
    assert first.deviation.tolist() == ((n * whole - whole.sum(0)) ** 2).sum(1).tolist()
    share = rows.groupby("component").explained.first()
    assert np.allclose(share, values / np.trace(centred.T @ centred / n), rtol=1e-10)


def test_equal_variances_nulls_and_flat_directions(spark):
    # a cube has the same variance in three directions and none in the fourth
    cube = [[float(a), float(b), float(c), 5.0] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    odd = [None, [], [1.0, None, 2.0, 3.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [1.0, 2.0], [1e300, 0.0, 0.0, 0.0]]
    df = vectors(spark, [*cube, *odd, *cube[:0]]).repartition(3)
    model = whitening.fit_whitening(df)
    assert model.rows == 8 and model.components.shape == (4, 3) and model.identity_error < 1e-12
    assert np.allclose(model.explained, 1 / 3)
    rows = whitening.whitened(df, model).collect()
    assert sorted(r["vec_id"] for r in rows) == list(range(8))
    w = np.array([r["whitened"] for r in rows])
    assert np.allclose(w.T @ w / 8, np.eye(3)) and {int(r["deviation"]) for r in rows} == {3 * 64 * 64 * 64}


def test_large_entries_stay_exact(spark):
    rows = [[2.0 ** 40, 1.0], [-2.0 ** 40, 3.0], [2.0 ** 39, -7.0]]
    df = vectors(spark, rows)
    model = whitening.fit_whitening(df)
    whole = np.array([[int(64 * c) for c in r] for r in rows], object)
    expected = ((3 * whole - whole.sum(0)) ** 2).sum(1).tolist()
    assert [int(r["deviation"]) for r in whitening.whitened(df, model).orderBy("vec_id").collect()] == expected


def test_tables_without_variance(spark):
    assert whitening.fit_whitening(vectors(spark, [])) is None
    model = whitening.fit_whitening(vectors(spark, [[1.0, 2.0]] * 3))
    assert model.components.shape == (2, 0)
    assert all(r["whitened"] == [] and r["deviation"] == 0 for r in whitening.whitened(vectors(spark, [[1.0, 2.0]] * 3), model).collect())
