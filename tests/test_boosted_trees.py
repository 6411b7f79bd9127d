"""Boosting steps worked out by hand on one two-valued feature."""

from __future__ import annotations

import math

import pytest

from ridgeline.operators.trees import fit_boosted, positive_probability


def test_steps_start_at_the_base_rate_and_shrink(spark):
    rows = [(i, float(i % 2), int(i % 2 == 1 and i % 10 != 1 or i % 10 == 2)) for i in range(40)]
    train = spark.createDataFrame(rows, "row_id long, u double, y int")
    base = sum(y for *_, y in rows) / 40
    expected = {u: math.log(base / (1 - base)) for u in (0.0, 1.0)}
    for steps in (0, 1, 2):
        model = fit_boosted(train, ["u"], "y", "row_id", iterations=steps)
        found = {r["u"]: r["probability"] for r in positive_probability(model, train, ["u"]).collect()}
        assert found == pytest.approx({u: 1 / (1 + math.exp(-m)) for u, m in expected.items()})
        for u, m in expected.items():
            p = 1 / (1 + math.exp(-m))
            rate = sum(y for _, v, y in rows if v == u) / 20
            expected[u] = m + 0.1 * (rate - p) / (p * (1 - p))
