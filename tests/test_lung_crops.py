"""Lung crops with nodule masks, on a made-up slice."""

from __future__ import annotations

import numpy as np

from ridgeline.plans import imaging
from ridgeline.sources.tables import SCHEMAS

SIDE = 512


def test_crops_are_made_in_one_pass_over_the_pixels(spark, tmp_path):
    chest = np.full((SIDE, SIDE), 40)
    chest[0, 0], chest[0, 1] = 1000, -2000
    chest[150:250, 150:250] = -840
    chest[190:200, 190:200] = -700
    place, spacing = (0.0, 0.0, 0.0), (1.0, 1.0, 2.5)
    rows = [("scan", 0, 1, SIDE, SIDE, place, spacing, "folder/scan.mhd", chest.ravel().tolist())]
    spark.createDataFrame(rows, SCHEMAS["scan_slices"]).write.parquet(str(tmp_path / "scan_slices.parquet"))
    marks = [("scan", 195.0, 195.0, 0.0, 6.0), ("scan", 170.0, 230.0, 0.0, 4.0)]
    spark.createDataFrame(marks, SCHEMAS["nodule_marks"]).write.parquet(str(tmp_path / "nodule_marks.parquet"))

    result = imaging.roi_dataset(spark, str(tmp_path), size=64)
    assert result._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    found = result.collect()
    assert sorted((r["mark_no"], r["slice_offset"]) for r in found) == [(m, o) for m in (0, 1) for o in (0, 1, 2)]
    (box,) = imaging.roi_crop_box(spark, str(tmp_path)).collect()
    for r in found:
        image, mask = (np.reshape(r[name], (64, 64)) for name in ("image", "nodule_mask"))
        assert 0 < image.max() - image.min() <= 1 + 1e-12 and 0 <= mask.min() < mask.max() <= 1
        y, x = ((np.indices(mask.shape)[axis] * mask).sum() / mask.sum() for axis in (0, 1))
        mark = marks[1 - r["mark_no"]]
        expected = [(mark[2] - box["min_row"] + 0.5) * 64 / box["crop_height"] - 0.5, (mark[1] - box["min_col"] + 0.5) * 64 / box["crop_width"] - 0.5]
        assert np.allclose([y, x], expected, atol=0.1)
