"""Operators where a class is absent, a value fills most of a column, or a fit does not converge."""

from __future__ import annotations

import numpy as np
import pytest

from ridgeline.operators import scaling
from ridgeline.operators.linear import _newton, fit_grouped
from ridgeline.operators.scaling import exact_quantiles


@pytest.mark.parametrize("repeated", [0, 5_000])
def test_quantiles_are_exact_when_one_value_fills_the_column(spark, repeated):
    values = [*np.random.default_rng(8).normal(size=997), *[0.25] * repeated]
    frame = spark.createDataFrame([(float(v), None) for v in values] + [(None, None)], "x double, nothing double")
    probs = [0.0, 0.25, 0.5, 0.93, 1.0]
    got = exact_quantiles(frame, ["x", "nothing"], probs)
    assert got["x"] == pytest.approx(np.quantile(values, probs), abs=1e-12)
    assert got["nothing"] == [None] * 5


def test_solver_reports_a_fit_that_has_not_converged(spark):
    rows = spark.createDataFrame([(0.0, 0), (1.0, 1), (2.0, 0), (3.0, 1)], "x double, y int")
    with pytest.raises(RuntimeError, match="not converged"):
        fit_grouped(rows, [], ["x"], "y", max_iter=2)


def test_steps_end_where_rounding_hides_the_gain():
    rng = np.random.default_rng(3)
    x, y = np.column_stack([rng.normal(size=500), np.ones(500)]), rng.random(500) < 0.4
    calls = []

    def evaluate(points):
        calls.append(1)
        p = 1 / (1 + np.exp(-x @ points[0]))
        loss = -np.log(np.where(y, p, 1 - p)).sum()
        # The sum of many rows comes out a little different each time.
        return {0: (loss * (1 + 1e-14 * rng.normal()), x.T @ (p - y) + 1e-11 * rng.normal(size=2), x.T @ (x * (p * (1 - p))[:, None]))}

    w = _newton([0], 2, evaluate, 200, 1e-16)[0]
    assert len(calls) < 12
    assert np.abs(x.T @ (1 / (1 + np.exp(-x @ w)) - y)).max() < 1e-8


def test_quantiles_are_exact_however_small_the_sample(spark, monkeypatch):
    monkeypatch.setattr(scaling, "SAMPLED_ROWS", 40)
    values = np.random.default_rng(9).normal(size=3_001)
    frame = spark.createDataFrame([(float(v),) for v in values], "x double")
    assert exact_quantiles(frame, ["x"], [0.25, 0.5, 0.75])["x"] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]), abs=1e-12)
