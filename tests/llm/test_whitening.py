"""Whitening against numpy's own solver, on matrices and vectors that the tests make up."""

import math

import numpy as np
import pytest

from gradeline.llm import whitening


def symmetric(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


CASES = {
    "spread": symmetric(np.linspace(1, 100, 64)),
    "close": symmetric(50 + np.linspace(0, 1e-3, 40)),
    "equal": symmetric([5.0] * 10 + [3.0] * 10 + [0.0] * 5),
    "wide range": symmetric(10.0 ** np.arange(-6, 7)),
    "diagonal": np.diag([3.0, 1.0, 2.0, 2.0]),
    "single": np.array([[4.0]]),
    "zero": np.zeros((3, 3)),
    "median is an eigenvalue": np.array([[2.0, 0, 0], [0, 2.0, 1.0], [0, 1.0, 2.0]]),
    "constant": np.ones((6, 6)),
}


@pytest.mark.parametrize("name", CASES)
def test_components_solve_the_matrix(name):
    a = CASES[name]
    values, axes = whitening.components(a)
    size = max(np.abs(a).max(), 1e-300)
    assert np.abs(values - np.linalg.eigvalsh(a)[::-1]).max() <= 1e-13 * len(a) * size
    assert np.abs(axes.T @ axes - np.eye(len(a))).max() < 1e-13 * len(a)
    assert np.abs(a @ axes - axes * values).max() <= 1e-13 * len(a) * size


def test_whitened_vectors_equal_a_direct_solution(spark):
    chance = np.random.default_rng(2)
    vectors = (chance.standard_normal((300, 20)) * np.linspace(0.1, 2, 20)).astype(np.float32).tolist()
    vectors += vectors[:50]
    odd = [None, [], [None] * 20, [math.nan] * 20, [math.inf] + [0.0] * 19, [0.5] * 19, [1e30] * 20]
    rows = [(k, v, "extra") for k, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(4)
    whole = whitening.whole_vectors(table)
    found = whitening.whiten(whole, whitening.fit_whitening(spark, whole)).toPandas()

    x = np.floor(64 * np.array(vectors, float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    spread = np.cov((fit - 1_000_000).T, bias=True)
    values, axes = np.linalg.eigh(spread)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    assert len(found) == 350 * 16 and set(found.n) == {n}
    found = found.sort_values(["vec_id", "component"])
    assert np.abs(np.abs(found.whitened.to_numpy().reshape(350, 16)) - np.abs(expected)).max() < 1e-7
    assert found.deviation.to_numpy().reshape(350, 16)[:, 0].tolist() == [sum(int(n * a - s) ** 2 for a, s in zip(row, sums)) for row in x]
    assert np.allclose(found.explained.to_numpy()[:16], values / np.trace(spread), rtol=1e-10)
    assert found.identity_error.nunique() == 1 and found.identity_error.max() < 1e-10


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_that_do_not_vary_have_no_components(spark, rows):
    whole = whitening.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert whitening.whiten(whole, whitening.fit_whitening(spark, whole)).count() == 0


def test_deviations_too_large_for_their_column_are_null():
    x = np.array([[2**40, 0], [0, 0]])
    assert whitening.Centre(2, (2**20, 0)).deviation(x // 2**20).to_pylist() == [2**40, 2**40]
    assert whitening.Centre(2, (2**40, 0)).deviation(x).to_pylist() == [None, None]
