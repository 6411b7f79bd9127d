"""Regression trees whose lower parts grow in tasks of their own."""

from __future__ import annotations

import numpy as np

from ridgeline.operators import trees


def test_full_trees_tell_all_training_rows_apart(spark, monkeypatch):
    monkeypatch.setattr(trees, "UPPER_LEVELS", 2)
    monkeypatch.setattr(trees, "LEAF_ROWS", 100)
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 30).astype(float)
    values = [(i, float(i % 30), float(labels[i % 30])) for i in range(240)]
    rows = spark.createDataFrame(values, "id long, a double, y double")
    got = trees.regressor_predictions(rows, rows.drop("y"), ["a"], "y", "id", "id").toPandas().sort_values("id")
    y = np.array([v[2] for v in values])
    assert (got["decision_tree"] == y).all()
    assert (got["extra_trees"] == y).all()
    assert np.abs(got["random_forest"] - y).mean() < 0.1
    assert got["gradient_boosting"].notna().all()
