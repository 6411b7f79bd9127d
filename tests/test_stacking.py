"""Full trees, and stacked accuracies from counts against models fitted row by row."""

from __future__ import annotations

import numpy as np
import pytest
from ridgeline.operators.linear import fit_counts
from ridgeline.operators.splits import stratified_folds


def test_weights_from_counts_have_no_gradient():
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.integers(0, 2, (8, 2)), np.ones(8)]).astype(float)
    counts = rng.integers(0, 50, (8, 2))
    w = fit_counts(x, counts, 0.1)
    p = 1 / (1 + np.exp(-x @ w))
    assert w + 0.1 * x.T @ (counts.sum(axis=1) * p - counts[:, 1]) == pytest.approx(np.zeros(3), abs=1e-8)
