"""Joins with images bring the few small rows to the images, however small the image files are."""

from __future__ import annotations

import numpy as np

from ridgeline.operators.imaging import nodule_mask
from ridgeline.sources.tables import with_wide_rows


def test_images_stay_in_place(spark, tmp_path):
    spark.range(40).selectExpr("id", "array_repeat(0, 50000) AS pixels").write.parquet(f"{tmp_path}/images")
    keys = spark.createDataFrame([(3, "a"), (3, "b"), (99, "c")], "id long, mark string")
    joined = with_wide_rows(keys, spark.read.parquet(f"{tmp_path}/images"), ["id"])
    assert sorted((r["id"], r["mark"], len(r["pixels"])) for r in joined.collect()) == [(3, "a", 50000), (3, "b", 50000)]
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan and "leftHint" not in plan


def test_nodule_mask_measures_in_millimetres():
    origin, spacing = {"x": 0.0, "y": 10.0, "z": -5.0}, {"x": 1.0, "y": 2.0, "z": 5.0}
    mask = nodule_mask(4, 5, 1, origin, spacing, (2.0, 12.0, 0.0), 2.0)
    assert np.array_equal(mask, [[0, 0, 1, 0, 0], [1, 1, 1, 1, 1], [0, 0, 1, 0, 0], [0, 0, 0, 0, 0]])
