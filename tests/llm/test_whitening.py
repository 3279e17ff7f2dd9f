"""Whitening by exact arithmetic, against plain exact and floating-point versions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from framewise.llm import whitening


def plain_polynomial(matrix):
    """Coefficients from traces of powers, in fractions."""
    size, out = len(matrix), [Fraction(1)]
    m = matrix * 0
    for k in range(1, size + 1):
        m = matrix @ m + np.eye(size, dtype=object) * out[-1]
        out.append(Fraction(-int(np.trace(matrix @ m)), k) if not isinstance(np.trace(matrix @ m), Fraction) else -np.trace(matrix @ m) / k)
    return out


def gram(rows):
    rows = np.array(rows).astype(object)
    return rows.T @ rows


@pytest.mark.parametrize("rows", [[[3]], [[0, 0], [0, 5]], [[1, 2, 3], [1, 2, 3]], np.random.default_rng(1).integers(-10**7, 10**7, (9, 6)), np.eye(5, dtype=int) * 7])
def test_polynomials_are_exact(spark, rows):
    assert whitening.characteristic_polynomial(spark, gram(rows)) == plain_polynomial(gram(rows))


def test_roots_with_their_number():
    polynomial = np.array([1], object)
    for root in (0, 0, 7, 1000, 1000, 1000, 1001, 10**30):
        polynomial = np.convolve(polynomial, np.array([1, -root], object))
    assert whitening.largest_roots(list(polynomial), 99) == [(10**30 - 1, 1), (1000, 1), (999, 3), (6, 1)]
    assert whitening.largest_roots(list(polynomial), 2) == [(10**30 - 1, 1), (1000, 1)]


def model_of(spark, rows, most=32):
    vectors = spark.createDataFrame([(i, [int(x) for x in r]) for i, r in enumerate(rows)], "id long, vector array<long>")
    return vectors, whitening.fit(vectors, most)


def test_components_of_random_vectors(spark):
    rng = np.random.default_rng(4)
    rows = (rng.normal(0, 1, (700, 9)) @ rng.normal(0, 20, (9, 9))).astype(np.int64) + 10**15
    vectors, model = model_of(spark, rows, 5)
    near = (rows - 10**15).astype(float)
    values, axes = np.linalg.eigh(np.cov(near.T, bias=True))
    assert np.allclose(model.values / 700**2, values[::-1][:5], rtol=1e-10) and np.allclose(np.abs(model.components @ axes[:, ::-1][:, :5]), np.eye(5), atol=1e-9)
    got = {r["id"]: (int(r["deviation"]), r["whitened"]) for r in whitening.whiten(vectors, model).collect()}
    sums = rows.astype(object).sum(axis=0)
    assert {i: d for i, (d, _) in got.items()} == {i: sum((700 * int(x) - s) ** 2 for x, s in zip(r, sums)) for i, r in enumerate(rows)}
    want = (near - near.mean(axis=0)) @ model.components.T / np.sqrt(values[::-1][:5])
    assert np.allclose([got[i][1] for i in range(700)], want, atol=1e-9)
    assert whitening.identity_error(whitening.whiten(vectors, model)) < 1e-9


@pytest.mark.parametrize("rows, count", [
    (np.concatenate([np.eye(6), -np.eye(6)]) * 50, 6),  # all eigenvalues equal
    (np.repeat(np.random.default_rng(2).integers(-9, 9, (40, 3)), 2, axis=1), 3),  # every dimension twice
    ([[1, 2, 3]] * 20, 0), ([[5, 5]], 0), ([[0, 1], [0, 3]], 1), ([[2**30, 0], [-(2**30), 1], [0, 5]], 2)])
def test_equal_and_missing_directions(spark, rows, count):
    vectors, model = model_of(spark, rows)
    assert len(model.values) == count and np.allclose(model.components @ model.components.T, np.eye(count), atol=1e-12)
    out = whitening.whiten(vectors, model)
    assert out.count() == len(rows) and whitening.identity_error(out) < 1e-6


def test_neighbouring_eigenvalues_keep_their_own_components(spark):
    rows = np.concatenate([np.eye(3), -np.eye(3)]) * [10**9, 10**9 + 1, 7]
    _, model = model_of(spark, rows)
    assert np.allclose(np.abs(model.components), [[0, 1, 0], [1, 0, 0], [0, 0, 1]], atol=1e-15)


def test_nulls_short_vectors_and_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [4, 0]), (2, [4]), (3, None), (4, [9, 9]), (4, [9, 9])], "id int, vector array<long>")
    model = whitening.fit(vectors)
    assert model.n == 4 and whitening.whiten(vectors, model).count() == 4
    empty = vectors.limit(0)
    assert whitening.whiten(empty, whitening.fit(empty)).count() == 0 and whitening.identity_error(whitening.whiten(empty, whitening.fit(empty))) == 0


def test_a_deviation_of_more_than_38_digits_is_null(spark):
    vectors, model = model_of(spark, [[2**62], [-(2**62)], [3]])
    assert [r["deviation"] is None for r in whitening.whiten(vectors, model).orderBy("id").collect()] == [True, True, False]
