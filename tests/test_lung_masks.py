"""Lung segmentation on small made-up slices, one of them constant."""

from __future__ import annotations

import numpy as np

from ridgeline.operators.imaging import component_labels, region_properties
from ridgeline.plans import imaging

SIDE = 24


def test_constant_slice_has_no_lung_and_a_dark_square_is_found(spark):
    lungs = np.full((SIDE, SIDE), 40)
    lungs[0, 0], lungs[0, 1] = 1000, -2000
    lungs[8:16, 9:15] = -840
    slices = spark.createDataFrame(
        [("flat", 0, SIDE, SIDE, [7] * SIDE**2), ("chest", 0, SIDE, SIDE, lungs.ravel().tolist())],
        "series_id string, z int, height int, width int, pixels array<smallint>",
    )
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    masks = imaging.lung_masks(slices, lo=4, hi=20, erosion=1, dilation=1, max_extent=20, min_top=2, max_bottom=22)
    got = {r["series_id"]: r for r in masks.collect()}
    assert got["flat"]["lung_pixels"] == 0 and set(got["flat"]["mask"]) == {0}
    assert np.array_equal(np.reshape(got["chest"]["mask"], (SIDE, SIDE)), (lungs == -840).astype(int))
    boxes = imaging.crop_boxes(masks).collect()
    assert [(r["series_id"], r["min_row"], r["max_row"], r["min_col"], r["max_col"]) for r in boxes] == [("chest", 8, 16, 9, 17)]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_region_properties_match_pixel_statistics():
    mask = np.random.default_rng(2).random((15, 11)) < 0.4
    labels = component_labels(mask.ravel(), 11)
    found = region_properties(labels, 11)
    assert found["region_id"].tolist() == sorted({*labels.tolist()} - {-1})
    for i, region in enumerate(found["region_id"]):
        y, x = np.divmod(np.flatnonzero(labels == region), 11)
        box = [found[name][i] for name in ("min_row", "min_col", "max_row", "max_col")]
        assert box == [y.min(), x.min(), y.max() + 1, x.max() + 1] and found["area"][i] == len(y)
        small, large = np.linalg.eigvalsh(np.cov(np.array([y, x]), bias=True)) if len(y) > 1 else (0, 0)
        assert np.isclose(found["eccentricity"][i], np.sqrt(1 - small / large) if large > 0 else 0, atol=1e-6)
