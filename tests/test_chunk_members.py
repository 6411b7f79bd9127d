"""Members fitted inside their chunk's task, on small rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators import chunk_members as cm
from ridgeline.operators.calibration import chunk_sigmoids, fit_sigmoid, sigmoid_map
from ridgeline.operators.splits import chunk_assign

FEATURES = ["u", "v"]


@pytest.fixture(scope="module")
def rows(spark):
    """Three chunks of 60: ordinary, of one class, and with features that never vary."""
    draw = np.random.default_rng(2)
    made = []
    for i in range(180):
        y = int(draw.random() < 0.5) if not 60 <= i < 120 else 1
        u, v = (draw.normal(y, 1), draw.normal(-y, 2)) if i < 120 else (3.0, 3.0)
        made.append((i, float(u), float(v), y))
    return spark.createDataFrame(made, "row_id long, u double, v double, target int").repartition(5)


def test_chunks_that_cannot_be_calibrated_keep_raw_probabilities(rows):
    members = {m["chunk_id"]: m for m in cm.fit_members(chunk_assign(rows, "row_id", 60), FEATURES).collect()}
    assert [members[i]["calibrated"] for i in range(3)] == [True, False, False]
    assert members[1]["a"] is None and members[2]["b"] is None
    assert members[1]["test_log_loss"] < 1e-9 < members[0]["test_log_loss"] < np.log(2)


def test_mean_vote_is_the_same_in_blocks_and_by_hand(rows, monkeypatch):
    members = cm.fit_members(chunk_assign(rows, "row_id", 60), FEATURES).persist()
    score = rows.select(F.col("row_id").alias("t_id"), *FEATURES)
    whole = {r["t_id"]: r["p1"] for r in cm.mean_vote(score, members, FEATURES).collect()}
    monkeypatch.setattr(cm, "MEMBER_BLOCK", 2)
    parts = {r["t_id"]: r["p1"] for r in cm.mean_vote(score, members, FEATURES).collect()}
    assert whole == pytest.approx(parts)

    fitted = members.collect()
    for r in score.limit(20).collect():
        x, votes = np.array([r["u"], r["v"]]), []
        for m in fitted:
            mean, variance = (np.reshape(m[name], (2, 2)) for name in ("mean", "variance"))
            density = np.exp(m["log_prior"]) * np.prod(np.exp(-((x - mean) ** 2) / (2 * variance)) / np.sqrt(2 * np.pi * variance), axis=1)
            p = density[1] / density.sum()
            votes.append(p if m["a"] is None else 1 / (1 + np.exp(m["a"] * p + m["b"])))
        assert whole[r["t_id"]] == pytest.approx(np.mean(votes), abs=1e-9)


def test_without_members_probabilities_are_null(rows):
    score = rows.select(F.col("row_id").alias("t_id"), *FEATURES)
    none = cm.mean_vote(score, cm.fit_members(chunk_assign(rows.limit(0), "row_id", 60), FEATURES), FEATURES)
    assert none.count() == 180 and none.filter("p1 is not null").count() == 0


def test_sigmoid_maps_agree_with_the_distributed_fit(rows):
    chunked = chunk_assign(rows, "row_id", 60)
    found = {r["chunk_id"]: r for r in chunk_sigmoids(chunked, "u", "target").collect()}
    a, b, positives, negatives, _ = fit_sigmoid(chunked.filter("chunk_id = 0"), [], "u", "target")[()]
    assert (found[0]["a"], found[0]["b"]) == (pytest.approx(a, rel=1e-6), pytest.approx(b, rel=1e-6))
    assert (found[0]["positives"], found[0]["negatives"]) == (positives, negatives)
    assert found[1]["a"] is None and found[1]["positives"] == 60 and found[2]["a"] is None


def test_separable_scores_have_a_finite_map():
    a, b = sigmoid_map(np.array([0.0, 0.1, 0.9, 1.0]), np.array([0, 0, 1, 1]))
    assert np.isfinite([a, b]).all() and a < 0
