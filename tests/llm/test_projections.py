"""Vector near-duplicates against all cosines."""

from __future__ import annotations

import numpy as np

from ridgeline.llm import projections


def test_links_equal_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(projections, "LEAF", 64)
    monkeypatch.setattr(projections, "BLOCK", 50)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    near = base[rng.integers(0, 20, 200)] + rng.normal(size=(200, 16)) * 0.25
    vectors = np.vstack([base, near, base[:10], 3 * base[:5]])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"), (903, [None] * 16, "x"), (904, [], "x"), (905, [1.0, 2.0], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    label = np.arange(len(vectors))
    for _ in range(50):
        label = np.array([label[row].min() for row in linked])
    expected = {i: (int(linked[i].sum()) - 1, int(label[i])) for i in range(len(vectors))} | {i: (0, i) for i in range(900, 906)}
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in projections.near_vectors(frame).collect()}
    assert found == expected
    assert projections.near_vectors(frame.limit(0)).count() == 0


def test_pairs_at_the_threshold_stay_linked_through_many_levels(spark, monkeypatch):
    monkeypatch.setattr(projections, "LEAF", 4)
    rng = np.random.default_rng(6)
    common, own, other = np.eye(64)[0], rng.normal(size=(1500, 64)) / 8, rng.normal(size=(1500, 64))
    first = np.sqrt(0.7) * common + np.sqrt(0.3) * own
    first /= np.linalg.norm(first, axis=1)[:, None]
    other -= (other * first).sum(axis=1)[:, None] * first
    other /= np.linalg.norm(other, axis=1)[:, None]
    second = 0.9501 * first + np.sqrt(1 - 0.9501**2) * other
    frame = spark.createDataFrame(list(enumerate(np.vstack([first, second]).tolist())), "vec_id long, embedding array<double>")
    assert projections.near_vectors(frame).filter("n_links = 0").count() <= 2 * 4


def test_the_calculated_miss_stays_below_its_bound_at_every_depth():
    for spread in (1.0, 0.55, 0.3, 0.1):
        chance = projections.parting_chance(np.sqrt(0.1), spread)
        for depth in range(1, 30):
            trees, levels = projections.forest_size(depth, chance)
            assert levels <= depth and (1 - (1 - chance) ** levels) ** trees < 1e-3
