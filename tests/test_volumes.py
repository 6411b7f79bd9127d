"""The segmentation network against a loop over pixels, candidates against a flood fill."""

from __future__ import annotations

import numpy as np
import pytest
from compare import duckdb_views

from ridgeline.operators.segmentation import Network, best_network, slice_scores, volume_candidates
from ridgeline.plans import volumes
from ridgeline.sources.tables import read_table, without_copies


def flood_fill(volume: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Groups of true voxels that touch, by their first voxel."""
    left, groups = set(map(tuple, np.argwhere(volume).tolist())), []
    for start in sorted(left):
        if start not in left:
            continue
        left.discard(start)
        group, queue = [], [start]
        while queue:
            group.append(voxel := queue.pop())
            near = {tuple(np.add(voxel, np.subtract(step, 1)).tolist()) for step in np.ndindex(3, 3, 3)} & left
            left -= near
            queue += near
        groups.append(group)
    return groups


def test_candidates_equal_a_flood_fill(spark):
    rng = np.random.default_rng(5)
    scans = {7: rng.random((9, 14, 11)) * (rng.random((9, 14, 11)) < 0.3), 8: np.zeros((3, 4, 4)), 9: np.ones((2, 3, 5)), 10: rng.random((6, 20, 20)) * 0.62}
    scans[7][4] = 0.0
    rows = [(k, z, s.shape[2], s[z].ravel().tolist()) for k, s in scans.items() for z in range(len(s)) if (k, z) != (7, 4)]
    found = volume_candidates(spark.createDataFrame(rows, "scan_id long, z int, width int, probs array<double>").repartition(5), "scan_id").collect()
    expected = {}
    for k, s in scans.items():
        for n, group in enumerate(flood_fill(s > 0.5)):
            at = np.array(group)
            expected[k, n] = (len(group), at[:, 0].min(), at[:, 0].max(), *at.mean(axis=0)[::-1], max(s[v] for v in group))
    got = {(r["scan_id"], r["candidate_no"]): tuple(r)[2:] for r in found}
    assert got.keys() == expected.keys() and len({k for k, _ in got}) == 3
    for key, values in expected.items():
        order = (0, 1, 2, 3, 4, 5, 6)
        assert [got[key][i] for i in order] == pytest.approx([values[i] for i in order])


def test_scores_equal_a_loop_over_pixels(spark):
    rng = np.random.default_rng(3)
    k1, b1, k2, b2 = rng.normal(size=(3, 1, 3, 3)), rng.normal(size=3), rng.normal(size=(2, 3, 3, 3)), rng.normal(size=2)
    weights, bias = rng.normal(size=2), -0.3
    image = rng.integers(-900, 300, (5, 7))

    def layer(values, kernel, offset):
        out = np.zeros((len(kernel), *values.shape[1:]))
        for o, y, x in np.ndindex(out.shape):
            total = offset[o]
            for c, i, j in np.ndindex(kernel.shape[1:]):
                if 0 <= y + i - 1 < out.shape[1] and 0 <= x + j - 1 < out.shape[2]:
                    total += kernel[o, c, i, j] * values[c, y + i - 1, x + j - 1]
            out[o, y, x] = max(total, 0.0)
        return out

    hidden = layer(layer(((image + 500) / 400.0)[None], k1, b1), k2, b2)
    expected = 1 / (1 + np.exp(-(np.tensordot(weights, hidden, axes=1) + bias)))
    network = Network(-500.0, 400.0, ((k1, b1), (k2, b2)), weights, bias)
    frame = spark.createDataFrame([(1, "x", 5, 7, image.ravel().tolist())], "z int, note string, height int, width int, pixels array<smallint>")
    row = slice_scores(frame, network).first()
    assert row["note"] == "x" and row["probs"] == pytest.approx(expected.ravel().tolist())


def test_the_best_network_is_a_finished_one(spark, sf001):
    networks = read_table(spark, sf001, "mask_networks")
    best = min((r for r in networks.collect() if r["loss"] is not None), key=lambda r: (r["loss"], r["network_id"]))
    assert best_network(networks).bias == best["bias3"]
    assert best_network(networks.filter("loss is null")) is None


def test_repeated_slices_are_kept_once(spark, data_root):
    rows = read_table(spark, f"{data_root}/odd", "screening_slices")
    once = without_copies(rows, ["scan_id", "z"])
    assert rows.count() > once.count() == once.select("scan_id", "z").distinct().count() == rows.select("scan_id", "z").distinct().count()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_screened_scans_store_masks_and_hold_all_foreground(spark, data_root, tables, tmp_path):
    found = volumes.screen_scans(spark, f"{data_root}/{tables}", str(tmp_path)).toPandas()
    masks = spark.read.parquet(str(tmp_path / "masks"))
    inside = masks.selectExpr("scan_id", "size(filter(probs, p -> p > 0.5)) as n").groupBy("scan_id").sum("n").collect()
    assert found.groupby("scan_id")["voxels"].sum().to_dict() == {r[0]: r[1] for r in inside if r[1]}
    assert (found["max_score"] > 0.5).all() and (found["volume_mm3"] > 0).all()


def test_the_detection_curve_counts_what_each_threshold_finds(spark, sf001):
    curve = volumes.nodule_detection_curve(spark, sf001).toPandas().sort_values("threshold", ascending=False)
    tables = duckdb_views(sf001)
    scans = {r[0] for r in tables.execute("SELECT DISTINCT series_id FROM mask_scores JOIN scan_slices USING (series_id)").fetchall()}
    geometry = {r[0]: r[1:] for r in tables.execute("SELECT DISTINCT series_id, origin, spacing FROM scan_slices").fetchall()}
    marks = [m for m in tables.execute("SELECT DISTINCT * FROM nodule_marks WHERE diameter_mm IS NOT NULL").fetchall() if m[0] in scans]
    candidates = []
    for scan in scans:
        slices = tables.execute("SELECT z, height, width, probs FROM mask_scores WHERE series_id = ? ORDER BY z", [scan]).fetchall()
        volume = np.zeros((slices[-1][0] + 1, *slices[0][1:3]), np.float32)
        for z, height, width, probs in slices:
            volume[z] = np.reshape(probs, (height, width))
        origin, spacing = ([g[a] for a in "xyz"] for g in geometry[scan])
        for group in flood_fill(volume > 0.5):
            centre = np.mean(group, axis=0)[::-1] * spacing + origin
            hits = {m for m in marks if m[0] == scan and np.linalg.norm(centre - m[1:4]) <= m[4] / 2}
            candidates.append((max(volume[v] for v in group), hits))
    for row in curve.itertuples():
        taken = [hits for score, hits in candidates if score >= np.float32(row.threshold)]
        assert (row.found, row.false_alarms) == (len(set().union(*taken)), sum(not hits for hits in taken))
        assert row.sensitivity == pytest.approx(row.found / len(marks)) and row.alarms_per_scan == pytest.approx(row.false_alarms / len(scans))
    assert len(curve) == len({score for score, _ in candidates}) > 0
