"""Marks take the geometry of their own scan, also when one scan id contains another."""

from __future__ import annotations

from ridgeline.plans import imaging


def test_nested_scan_ids_keep_their_own_origin(spark, tmp_path):
    scans = [("1.2.3", 0.0, "subset0/1.2.3.mhd"), ("1.2.34", 100.0, "subset0/1.2.34.mhd")]
    spark.createDataFrame(
        [(s, 0, 4, 1, 1, (o, o, o), (1.0, 1.0, 1.0), p, [0]) for s, o, p in scans],
        "series_id string, z int, depth int, height int, width int, origin struct<x:double,y:double,z:double>, "
        "spacing struct<x:double,y:double,z:double>, path string, pixels array<smallint>",
    ).write.parquet(f"{tmp_path}/scan_slices.parquet")
    spark.createDataFrame(
        [("1.2.3", 10.0, 10.0, 2.0, 5.0)], "seriesuid string, coord_x double, coord_y double, coord_z double, diameter_mm double"
    ).write.parquet(f"{tmp_path}/nodule_marks.parquet")
    assert {(r["vx"], r["vz"]) for r in imaging.mark_voxels(spark, str(tmp_path)).collect()} == {(10, 2)}
