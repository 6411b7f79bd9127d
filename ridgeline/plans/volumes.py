"""Jobs over whole scans: predicted nodule masks, the candidates they form in three
dimensions, and how well candidates find the annotated nodules."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.ranking import running_totals
from ridgeline.operators.segmentation import best_network, slice_scores, volume_candidates
from ridgeline.session import scratch_path
from ridgeline.sources import files
from ridgeline.sources.tables import read_distinct, read_table, without_copies


def predict_masks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every pixel of every screening slice with the best trained network.

    The masks are written to ``out_dir`` (by default a new folder under the checkpoint
    folder), one row per scan and z, and read back from there. Without a finished
    network there are no masks.
    """
    path = os.path.join(out_dir or scratch_path(spark, f"predicted-masks-{uuid4().hex}"), "masks")
    slices = without_copies(read_table(spark, data_dir, "screening_slices"), ["scan_id", "z"])
    network = best_network(read_table(spark, data_dir, "mask_networks"))
    if network is None:
        masks = slices.limit(0).withColumn("probs", F.array().cast("array<double>")).drop("pixels")
    else:
        masks = slice_scores(slices, network)
    files.write_parquet(masks, path)
    return spark.read.parquet(path)


def screen_scans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """List the nodule candidates of every screening scan: size, place in mm and highest score."""
    masks = predict_masks(spark, data_dir, out_dir)
    # A scan's slices all have the same spacing.
    spacing = masks.groupBy("scan_id").agg(F.first("spacing").alias("spacing"))
    found = volume_candidates(masks, "scan_id").join(spacing, "scan_id")
    volume = F.col("voxels") * F.col("spacing.x") * F.col("spacing.y") * F.col("spacing.z")
    return found.select(
        "scan_id", "candidate_no", "voxels", "first_z", "last_z", volume.alias("volume_mm3"),
        (F.col("mean_col") * F.col("spacing.x")).alias("centre_x"), (F.col("mean_row") * F.col("spacing.y")).alias("centre_y"),
        (F.col("mean_z") * F.col("spacing.z")).alias("centre_z"), "max_score",
    )


def nodule_detection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of annotated nodules found, and false alarms per scan, at each score of a candidate.

    A candidate finds every nodule of its scan whose centre is within the nodule's
    radius of its own. Scans count when they have both slices and predicted masks.
    """
    masks = read_table(spark, data_dir, "mask_scores")
    geometry = read_table(spark, data_dir, "scan_slices").groupBy("series_id").agg(F.first("origin").alias("origin"), F.first("spacing").alias("spacing"))
    geometry = geometry.join(masks.select("series_id").distinct(), "series_id").persist()
    scans = geometry.count()

    centre = [
        (F.col(f"mean_{name}") * F.col(f"spacing.{axis}") + F.col(f"origin.{axis}")).alias(f"at_{axis}") for axis, name in (("x", "col"), ("y", "row"), ("z", "z"))
    ]
    candidates = volume_candidates(masks, "series_id").join(geometry, "series_id").select(
        "series_id", "candidate_no", F.col("max_score").cast("float").alias("threshold"), *centre).persist()
    marks = read_distinct(spark, data_dir, "nodule_marks").filter("diameter_mm is not null").withColumnRenamed("seriesuid", "series_id")
    marks = marks.join(geometry.select("series_id"), "series_id", "left_semi").persist()
    nodules = marks.count()

    away = sum((F.col(f"at_{axis}") - F.col(f"coord_{axis}")) ** 2 for axis in "xyz")
    hits = candidates.join(marks, "series_id").filter(F.sqrt(away) <= F.col("diameter_mm") / 2)
    # A nodule counts from the highest score that finds it on.
    found = hits.groupBy("series_id", "coord_x", "coord_y", "coord_z", "diameter_mm").agg(F.max("threshold").alias("threshold"))
    alarms = candidates.join(hits.select("series_id", "candidate_no").distinct(), ["series_id", "candidate_no"], "left_anti")
    steps = candidates.select("threshold", F.lit(0).alias("found"), F.lit(0).alias("false_alarms")).unionByName(
        found.select("threshold", F.lit(1).alias("found"), F.lit(0).alias("false_alarms"))).unionByName(
        alarms.select("threshold", F.lit(0).alias("found"), F.lit(1).alias("false_alarms")))
    steps = steps.groupBy("threshold").agg(F.sum("found").alias("found"), F.sum("false_alarms").alias("false_alarms"))
    return detection_totals(steps, nodules, scans)


def detection_totals(steps: DataFrame, nodules: int, scans: int) -> DataFrame:
    """Counts per threshold, added up from the highest threshold down."""
    totals = running_totals(steps.withColumn("all", F.lit(0)), ["all"], "threshold", ["found", "false_alarms"], descending=True)
    found, alarms = (F.col(f"{c}__below") + F.col(c) for c in ("found", "false_alarms"))
    return totals.select(
        "threshold", found.cast("long").alias("found"), (found / F.lit(nodules or None)).cast("double").alias("sensitivity"),
        alarms.cast("long").alias("false_alarms"), (alarms / F.lit(scans)).alias("alarms_per_scan"),
    )
