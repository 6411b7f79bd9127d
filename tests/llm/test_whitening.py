"""Components against a library eigenvalue routine, and whitened vectors against dense arithmetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from ridgeline.llm.whitening import leading_components, polar_factor, whitened_vectors


def spectra():
    rng = np.random.default_rng(2)
    yield "spread", rng.uniform(0, 9, 40)
    yield "one large", np.r_[1e6, rng.uniform(0, 1, 30)]
    yield "shift on an eigenvalue", np.array([-1.0, 0.0, 1.0]) + 5
    yield "repeated", np.array([3.0, 3.0, 3.0, 1.0, 1.0])
    yield "singular", np.r_[np.zeros(20), 1.0, 2.0]
    yield "single", np.array([4.0])


@pytest.mark.parametrize("name, values", list(spectra()))
def test_components_equal_a_direct_eigenvalue_routine(name, values):
    q, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = (q * values) @ q.T
    found, vectors = leading_components(matrix, 4)
    expected = np.sort(values)[::-1][:4]
    assert np.allclose(found, expected, atol=1e-12 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * values.max() * len(values))


def test_the_polar_factor_is_orthogonal_and_leaves_a_positive_rest():
    matrix = np.random.default_rng(0).normal(size=(12, 12))
    factor = polar_factor(matrix)
    rest = factor.T @ matrix
    assert np.allclose(factor.T @ factor, np.eye(12), atol=1e-13)
    assert np.allclose(rest, rest.T, atol=1e-12) and np.linalg.eigvalsh(rest).min() > 0


def check(found, vectors):
    """Compare with exact sums and a dense covariance over the distinct vectors in whole steps."""
    steps = {k: [int(np.floor(float(np.float32(c)) * 256)) for c in v] for k, v in vectors.items()}
    distinct = sorted(set(map(tuple, steps.values())))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct, strict=True)]
    x = np.array(distinct, float) - [s / n for s in sums]
    values, directions = np.linalg.eigh(x.T @ x / n)
    count = min(4, len(sums))
    assert len(found) == count * len(vectors)
    signs = {}
    for row in found:
        own, k = steps[row["vec_id"]], row["component"]
        assert row["n"] == n and row["deviation"] == sum((n * c - s) ** 2 for c, s in zip(own, sums, strict=True))
        white = (np.array([float(Fraction(c) - Fraction(s, n)) for c, s in zip(own, sums, strict=True)])) @ directions[:, -k] / np.sqrt(values[-k])
        if abs(white) > 1e-6:
            signs.setdefault(k, np.sign(white * row["whitened"]))
        assert row["whitened"] == pytest.approx(white * signs.get(k, 1), rel=1e-7, abs=1e-9)
        assert row["explained"] == pytest.approx(values[-k] / values.sum()) and row["identity_error"] < 1e-9


@pytest.mark.parametrize("scale", [1, 1e9])
def test_whitened_vectors_equal_dense_arithmetic(spark, scale):
    rng = np.random.default_rng(4)
    vectors = dict(enumerate((scale * (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 7)).astype(np.float32).tolist()))
    vectors |= {1000 + i: vectors[0] for i in range(200)}
    odd = [(2000, None), (2001, [None] * 6), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (2004, []), (2005, [1.0])]
    rows = [(k, v, "x", 1) for k, v in [*vectors.items(), *odd]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, component int").repartition(5)
    check(whitened_vectors(frame).collect(), vectors)


def test_few_vectors_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whitened_vectors(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    one = whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], schema)).collect()
    assert len(one) == 4 and all(tuple(r)[2:] == (1, 0, None, None, None) for r in one)
    line = whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0]), (None, [3.0, 6.0])], schema)).collect()
    assert {r["component"]: round(r["explained"], 9) for r in line} == {1: 1.0, 2: 0.0}
    assert all((r["whitened"] is None) == (r["component"] == 2) for r in line)
