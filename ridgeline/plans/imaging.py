"""CT jobs: scan inventory, matching nodule marks to volume files, voxel
coordinates, nodule slices and masks, lung segmentation, region-of-interest
crops, Dice scores, candidate regions and per-patient features.

Slices are keyed by (series_id, z); exact copies are dropped on that key.
Default constants are those of 512 x 512 slices (centre window 100..399,
erosion 4, dilation 10, region box limits 475 / 40 / 472) and are parameters.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators import imaging as im
from ridgeline.operators import splits
from ridgeline.session import cut_lineage
from ridgeline.sources import files
from ridgeline.sources.tables import read_distinct, read_table, with_wide_rows, without_copies

SCAN_INVENTORY_SQL = """
WITH s AS (SELECT series_id, z, depth, path FROM scan_slices),
d AS (SELECT DISTINCT series_id, z FROM s),
g AS (SELECT series_id, any_value(path) AS path, any_value(depth) AS depth, count(*) AS rows FROM s GROUP BY series_id),
dz AS (SELECT series_id, count(*) AS slices, list(z) AS zs FROM d GROUP BY series_id),
m AS (SELECT seriesuid, count(*) AS marks FROM (SELECT DISTINCT * FROM nodule_marks) GROUP BY seriesuid)
SELECT g.series_id, g.path, g.depth, dz.slices::INTEGER AS slices,
       coalesce(list_sort(list_filter(range(g.depth), lambda x: NOT list_contains(dz.zs, x)))::INTEGER[], []::INTEGER[]) AS missing_z,
       (g.rows - dz.slices)::INTEGER AS extra_rows,
       len(list_filter(dz.zs, lambda x: x < 0 OR x >= g.depth))::INTEGER AS out_of_range,
       coalesce(m.marks, 0)::INTEGER AS marks
FROM g JOIN dz USING (series_id) LEFT JOIN m ON m.seriesuid = g.series_id
"""

MARK_FILE_MATCH_SQL = """
WITH p AS (SELECT DISTINCT path FROM scan_slices),
m AS (SELECT DISTINCT * FROM nodule_marks),
j AS (SELECT m.*, (SELECT min(path) FROM p WHERE contains(p.path, m.seriesuid)) AS file_path FROM m)
SELECT * FROM j WHERE seriesuid IS NOT NULL AND coord_x IS NOT NULL AND coord_y IS NOT NULL AND coord_z IS NOT NULL
  AND diameter_mm IS NOT NULL AND file_path IS NOT NULL
"""

MARK_VOXELS_SQL = "WITH kept AS (" + MARK_FILE_MATCH_SQL.strip() + """),
geo AS (SELECT DISTINCT series_id, origin, spacing FROM scan_slices)
SELECT seriesuid, coord_x, coord_y, coord_z, diameter_mm,
       round_even((coord_x - origin.x) / spacing.x, 0)::INTEGER AS vx,
       round_even((coord_y - origin.y) / spacing.y, 0)::INTEGER AS vy,
       round_even((coord_z - origin.z) / spacing.z, 0)::INTEGER AS vz
FROM kept JOIN geo ON geo.series_id = kept.seriesuid
"""

SLICE_UINT16_SQL = """
WITH d AS (SELECT DISTINCT ON (series_id, z) series_id, z, pixels FROM scan_slices),
b AS (SELECT series_id, z, pixels, list_min(pixels)::DOUBLE AS lo, list_max(pixels)::DOUBLE AS hi FROM d)
SELECT series_id, z, CASE WHEN hi = lo THEN [0 for v in pixels] ELSE
       [round_even((v - lo) / (hi - lo) * 65535, 0)::INTEGER for v in pixels] END AS pixels FROM b
"""


def _slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_copies(read_table(spark, data_dir, "scan_slices"), ["series_id", "z"])


def scan_inventory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per delivered scan: file, depth, distinct and missing slices, repeated
    rows, out-of-range slices and its nodule marks. With ``out_dir``, repeated
    slice rows are quarantined and scans with missing slices are reported."""
    rows = read_table(spark, data_dir, "scan_slices").select("series_id", "z", "depth", "path")
    per_scan = rows.groupBy("series_id").agg(
        F.first("path").alias("path"), F.first("depth").alias("depth"), F.count(F.lit(1)).alias("rows"))
    per_z = rows.select("series_id", "z").distinct().groupBy("series_id").agg(
        F.count(F.lit(1)).alias("slices"), F.collect_list("z").alias("zs"))
    marks = read_distinct(spark, data_dir, "nodule_marks").groupBy(F.col("seriesuid").alias("series_id")).agg(
        F.count(F.lit(1)).alias("marks"))
    inv = per_scan.join(per_z, ["series_id"]).join(marks, ["series_id"], "left").select(
        "series_id", "path", "depth", F.col("slices").cast("int"),
        F.array_sort(F.array_except(F.sequence(F.lit(0), F.col("depth") - 1), F.col("zs"))).cast("array<int>")
        .alias("missing_z"),
        (F.col("rows") - F.col("slices")).cast("int").alias("extra_rows"),
        F.size(F.filter("zs", lambda v: (v < 0) | (v >= F.col("depth")))).cast("int").alias("out_of_range"),
        F.coalesce(F.col("marks"), F.lit(0)).cast("int").alias("marks"),
    )
    inv = inv.withColumn("missing_z", F.when(F.col("depth") <= 0, F.array().cast("array<int>")).otherwise(
        F.col("missing_z")))
    if out_dir:
        full = read_table(spark, data_dir, "scan_slices")
        w = Window.partitionBy("series_id", "z").orderBy(F.lit(0))
        repeated = full.withColumn("__copy", F.row_number().over(w)).filter(F.col("__copy") > 1).drop("__copy")
        files.write_parquet(repeated, os.path.join(out_dir, "quarantined_slices"))
        files.write_parquet(inv.filter(F.size("missing_z") > 0), os.path.join(out_dir, "scans_missing_slices"))
    return inv


def substring_lookup(keys: DataFrame, key_col: str, paths: DataFrame, path_col: str) -> DataFrame:
    """For each key, the least path containing it as a substring (or null).

    Exact without pairing every key with every path: each path is expanded
    into its substrings of the lengths the keys actually have (bounded by the
    path length), and those are equi-joined with the keys."""
    lengths = [r[0] for r in keys.select(F.length(key_col).alias("n")).distinct().collect() if r[0]]
    grams = None
    for n in lengths:
        part = paths.select(path_col, F.explode(F.sequence(F.lit(1), F.greatest(F.length(path_col) - n + 1, F.lit(0))))
                            .alias("pos")).select(path_col, F.substring(path_col, F.col("pos"), n).alias("__sub"))
        part = part.filter(F.length("__sub") == n)
        grams = part if grams is None else grams.unionByName(part)
    if grams is None:
        return keys.select(key_col).distinct().withColumn("file_path", F.lit(None).cast("string"))
    best = grams.groupBy("__sub").agg(F.min(path_col).alias("file_path"))
    return keys.select(key_col).distinct().join(best, keys[key_col] == best["__sub"], "left").select(
        key_col, "file_path")


def matched_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    marks = read_distinct(spark, data_dir, "nodule_marks")
    paths = read_table(spark, data_dir, "scan_slices").select("path").distinct()
    lookup = substring_lookup(marks.filter(F.col("seriesuid").isNotNull()), "seriesuid", paths, "path")
    return marks.join(lookup, ["seriesuid"], "left").na.drop("any")


def mark_file_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return matched_marks(spark, data_dir).select("seriesuid", "coord_x", "coord_y", "coord_z", "diameter_mm",
                                                 "file_path")


def mark_voxels_with_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept marks with the geometry of their own scan and voxel indices
    rint((coord - origin) / spacing), halves to even, unclipped."""
    geo = read_table(spark, data_dir, "scan_slices").select(
        "series_id", "origin", "spacing", "depth", "height", "width"
    ).dropDuplicates(["series_id"])
    kept = matched_marks(spark, data_dir).join(geo, F.col("seriesuid") == F.col("series_id"), "inner")
    return kept.withColumns({
        "vx": F.rint((F.col("coord_x") - F.col("origin.x")) / F.col("spacing.x")).cast("int"),
        "vy": F.rint((F.col("coord_y") - F.col("origin.y")) / F.col("spacing.y")).cast("int"),
        "vz": F.rint((F.col("coord_z") - F.col("origin.z")) / F.col("spacing.z")).cast("int"),
    })


def mark_voxels(spark: SparkSession, data_dir: str) -> DataFrame:
    return mark_voxels_with_geometry(spark, data_dir).select(
        "seriesuid", "coord_x", "coord_y", "coord_z", "diameter_mm", "vx", "vy", "vz")


def mark_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept mark with its geometry, once for each of the three axial slices around it (edge slices repeat)."""
    marks = mark_voxels_with_geometry(spark, data_dir)
    w = Window.partitionBy("seriesuid").orderBy("coord_x", "coord_y", "coord_z", "diameter_mm")
    marks = marks.withColumn("mark_no", (F.row_number().over(w) - 1).cast("int"))
    return marks.withColumn("slice_offset", F.explode(F.sequence(F.lit(0), F.lit(2)))).withColumn(
        "z", F.least(F.greatest(F.col("vz") - 1 + F.col("slice_offset"), F.lit(0)), F.col("depth") - 1))


#: What the mask of a mark on a slice depends on.
_MASK_OF = ["mask_height", "z", "origin", "spacing", "coord_x", "coord_y", "coord_z", "diameter_mm"]


def _mask(width: int, radius_scale: float, height: int, z: int, origin: dict, spacing: dict, x: float, y: float, z_mm: float, diameter: float):
    return im.nodule_mask(height, width, z, origin, spacing, (x, y, z_mm), radius_scale * diameter)


def nodule_extraction(spark: SparkSession, data_dir: str, radius_scale: float = 1.0,
                      out_dir: str | None = None) -> DataFrame:
    """Three axial slices around each kept mark (edge slices repeat), each with
    a mask of pixels within ``radius_scale * diameter_mm`` of the centre in
    world millimetres. The images stay in place; the marks are brought to them."""
    marks = mark_slices(spark, data_dir).withColumnRenamed("height", "mask_height").drop("width")
    joined = with_wide_rows(marks, _slices(spark, data_dir).select("series_id", "z", "width", "pixels"), ["series_id", "z"])

    def cut(image, *mark):
        mask = _mask(image.shape[1], radius_scale, *mark)
        return {"pixels": [image.ravel()], "mask": [mask.ravel()], "mask_pixels": [int(mask.sum())]}

    out = im.per_slice(joined, ["seriesuid", "mark_no", "slice_offset", "z"], "pixels", cut,
                       "pixels array<smallint>, mask array<tinyint>, mask_pixels int", also=_MASK_OF)
    if out_dir:
        files.write_parquet(out, os.path.join(out_dir, "nodule_slices"), ["seriesuid"])
    return out


def slice_uint16(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slices(spark, data_dir).select("series_id", "z", im.stretch_uint16("pixels").alias("pixels"))


def dataset_standardize(spark: SparkSession, data_dir: str, training: DataFrame | None = None) -> DataFrame:
    """One pooled mean and population std over every pixel of the training
    slices (all slices unless a caller passes keys), applied to all slices.
    Per-slice sums and squared deviations are combined exactly (parallel
    variance), so no pixel leaves its slice row to be pooled."""
    slices = _slices(spark, data_dir).select("series_id", "z", "pixels")
    train = slices if training is None else slices.join(training.select("series_id", "z"), ["series_id", "z"],
                                                        "left_semi")
    per = train.select(im.as_double("pixels").alias("a")).select(
        F.size("a").alias("n"), im.array_mean(F.col("a")).alias("m"), F.col("a"))
    per = per.select("n", "m", im.let({"a": F.col("a"), "m": F.col("m")}, lambda s: F.aggregate(
        s["a"], F.lit(0.0), lambda acc, v: acc + (v - s["m"]) * (v - s["m"]))).alias("m2"))
    tot = per.agg(F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("mean")).first()
    mean = tot["mean"]
    m2 = per.agg(F.sum(F.col("m2") + F.col("n") * (F.col("m") - F.lit(mean)) * (F.col("m") - F.lit(mean)))).first()[0]
    std = (m2 / tot["n"]) ** 0.5
    return slices.select(
        "series_id", "z",
        F.transform("pixels", lambda v: (v.cast("double") - F.lit(mean)) / F.lit(std)).alias("pixels"),
        F.lit(mean).alias("pooled_mean"), F.lit(std).alias("pooled_std"))


def lung_threshold(spark: SparkSession, data_dir: str, lo: int = 100, hi: int = 400) -> DataFrame:
    def levels(image):
        return {name: [value] for name, value in im.lung_levels(image, lo, hi)[0].items()}

    return im.per_slice(
        _slices(spark, data_dir), ["series_id", "z"], "pixels", levels,
        "slice_mean double, slice_std double, window_mean double, threshold double, lung_fraction double")


def _segment(image, lo: int = 100, hi: int = 400, erosion: int = 4, dilation: int = 10,
             max_extent: int = 475, min_top: int = 40, max_bottom: int = 472):
    return im.lung_region_mask(im.lung_levels(image, lo, hi)[1], erosion, dilation, max_extent, min_top, max_bottom)


def lung_masks(slices: DataFrame, **limits: int) -> DataFrame:
    """Lung mask per slice: threshold, erode, dilate, keep regions whose box
    fits the limits, unite them and dilate again. A slice without a threshold
    gives an all-zero mask. ``limits`` replace defaults of ``_segment``."""
    def segment(image):
        mask = _segment(image, **limits)
        return {"mask": [mask.ravel()], "lung_pixels": [int(mask.sum())]}

    return im.per_slice(slices, ["series_id", "z", "height", "width"], "pixels", segment,
                        "mask array<tinyint>, lung_pixels int")


def lung_mask(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = lung_masks(_slices(spark, data_dir)).select("series_id", "z", "mask", "lung_pixels")
    if out_dir:
        files.write_parquet(out, os.path.join(out_dir, "lung_masks"))
    return out


def crop_boxes(masks: DataFrame, min_side: int = 5) -> DataFrame:
    """The ``lung_box`` of each mask, and its size inside the image; masks without one are dropped."""
    names = ("min_row", "min_col", "max_row", "max_col", "crop_height", "crop_width")

    def box(mask):
        found = im.lung_box(mask, min_side)
        if found is None:
            return {name: [] for name in names}
        top, left, bottom, right = found
        values = (*found, min(bottom, mask.shape[0]) - top, min(right, mask.shape[1]) - left)
        return {name: [value] for name, value in zip(names, values, strict=True)}

    return im.per_slice(masks, ["series_id", "z"], "mask", box, ", ".join(f"{name} int" for name in names))


def roi_crop_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return crop_boxes(lung_masks(_slices(spark, data_dir)))


def masked_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices standardised by the mean and deviation inside their lung mask; see ``masked_pixels``."""
    def normalize(image):
        found = im.masked_pixels(image, _segment(image))
        return {"pixels": [], "mu": [], "sd": []} if found is None else {"pixels": [found[0].ravel()], "mu": [found[1]], "sd": [found[2]]}

    return im.per_slice(_slices(spark, data_dir), ["series_id", "z"], "pixels", normalize, "pixels array<double>, mu double, sd double")


def range_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lung crops of the masked slices, centred and divided by their value range; slices without one are dropped."""
    def normalize(image):
        found = im.lung_crop(image, _segment(image))
        if found is None:
            return {"crop_height": [], "crop_width": [], "pixels": []}
        return {"crop_height": [found[0].shape[0]], "crop_width": [found[0].shape[1]], "pixels": [found[0].ravel()]}

    return im.per_slice(_slices(spark, data_dir), ["series_id", "z"], "pixels", normalize, "crop_height int, crop_width int, pixels array<double>")


def roi_dataset(spark: SparkSession, data_dir: str, size: int = 512, test_fraction: float = 0.2, seed: int = 42,
                out_dir: str | None = None) -> DataFrame:
    """Segmentation training rows: every nodule slice (mark and offset) with
    its masked, renormalised lung crop resized to size x size, the nodule mask
    cropped and resized the same way, and the slice's train / test split.

    The marks are brought to the slices, and each row is made in one pass over the pixels."""
    keys = read_table(spark, data_dir, "scan_slices").select("series_id", "z").distinct()
    split = splits.holdout_fraction(keys, ["series_id", "z"], test_fraction, seed, round_up=False,
                                    labels=("test", "train"))
    marks = mark_slices(spark, data_dir).withColumnRenamed("height", "mask_height").drop("width").join(split, ["series_id", "z"])
    joined = with_wide_rows(marks, _slices(spark, data_dir).select("series_id", "z", "width", "pixels"), ["series_id", "z"])
    latest = {}

    def cut(image, series_id, split, *mark):
        # Marks of one slice follow each other, and its lungs are sought once.
        if latest.get("slice") != (series_id, mark[1]):
            latest.update(slice=(series_id, mark[1]), found=im.lung_crop(image, _segment(image)))
        if latest["found"] is None:
            return {"image": [], "nodule_mask": [], "split": []}
        crop, box = latest["found"]
        images = (im.bilinear_resize(part, size, size).ravel() for part in (crop, _mask(image.shape[1], 1.0, *mark)[box]))
        return dict(zip(("image", "nodule_mask", "split"), ([v] for v in (*images, split)), strict=True))

    out = im.per_slice(joined, ["series_id", "z", "mark_no", "slice_offset"], "pixels", cut,
                       "image array<double>, nodule_mask array<double>, split string", also=["series_id", "split", *_MASK_OF])
    if out_dir:
        files.write_parquet(out, os.path.join(out_dir, "roi"), ["split"])
    return out


def mask_dice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled and mean Dice of the predicted masks against the true masks of all mark slices.

    True masks are drawn beside the predicted ones, so only marks move between tasks."""
    delivered = read_table(spark, data_dir, "scan_slices").select("series_id", "z")
    marks = mark_slices(spark, data_dir).withColumnRenamed("height", "mask_height").drop("width").join(delivered, ["series_id", "z"], "left_semi")
    pred = read_table(spark, data_dir, "mask_scores").select("series_id", "z", "width", "probs")

    def sums(predicted, *mark):
        true = _mask(predicted.shape[1], 1.0, *mark)
        predicted = predicted.astype(float)
        return {"i": [float((true * predicted).sum())], "t": [float(true.sum())], "p": [float(predicted.sum())]}

    per = im.per_slice(with_wide_rows(marks, pred, ["series_id", "z"]), ["series_id", "z"], "probs", sums, "i double, t double, p double", also=_MASK_OF)
    per = per.withColumn("dice", (2 * F.col("i") + 1) / (F.col("t") + F.col("p") + 1))
    return per.agg(F.count(F.lit(1)).alias("slices"),
                   ((2 * F.sum("i") + 1) / (F.sum("t") + F.sum("p") + 1)).alias("pooled_dice"),
                   F.avg("dice").alias("mean_dice"))


def candidate_region_table(scores: DataFrame, max_share: float = 0.10, polarity: str = "above") -> DataFrame:
    """Regions of each predicted mask: pixels strictly above the slice mean
    (``polarity="below"`` takes pixels at or below it), 8-connected, dropping
    regions over ``max_share`` of the image. Copies of a slice count once."""
    def regions(image):
        image = image.astype(float)
        above = image > image.mean()
        found = im.region_properties(im.component_labels(above if polarity == "above" else ~above, image.shape[1]), image.shape[1])
        small = found["area"] <= max_share * image.size
        return {name: values[small] for name, values in found.items()}

    return im.per_slice(
        scores, ["series_id", "z"], "probs", regions,
        "region_id int, area int, min_row int, min_col int, max_row int, max_col int, centroid_row double, "
        "centroid_col double, diameter double, eccentricity double").dropDuplicates(["series_id", "z", "region_id"])


def candidate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidate_region_table(read_table(spark, data_dir, "mask_scores"))


def patient_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nine region features per patient and the patients without a label."""
    scores = read_table(spark, data_dir, "mask_scores")
    regions = candidate_region_table(scores)
    slice_patient = scores.select("series_id", "z", "patient_id").dropDuplicates(["series_id", "z"])
    per_slice = slice_patient.groupBy("patient_id").agg(F.count(F.lit(1)).alias("slice_count"))
    r = regions.join(slice_patient, ["series_id", "z"])
    stats = r.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("region_count"),
        F.avg("area").alias("mean_area"), F.max("area").cast("double").alias("max_area"),
        F.avg("eccentricity").alias("mean_eccentricity"),
        F.avg("diameter").alias("mean_diameter"), F.stddev_pop("diameter").alias("std_diameter"),
        (F.sum(F.col("area") * F.col("centroid_row")) / F.sum("area")).alias("centroid_row"),
        (F.sum(F.col("area") * F.col("centroid_col")) / F.sum("area")).alias("centroid_col"),
    )
    feats = per_slice.join(stats, ["patient_id"], "left").withColumn(
        "region_count", F.coalesce(F.col("region_count"), F.lit(0)).cast("bigint")).withColumn(
        "regions_per_slice", F.col("region_count") / F.col("slice_count"))
    patients = read_table(spark, data_dir, "patients")
    labelled = feats.join(patients, ["patient_id"], "left")
    missing = labelled.filter(F.col("cancer").isNull()).select("patient_id")
    out = labelled.filter(F.col("cancer").isNotNull()).select(
        "patient_id", "cancer", "mean_area", "max_area", "mean_eccentricity", "mean_diameter", "std_diameter",
        "centroid_row", "centroid_col", "region_count", "regions_per_slice", F.col("slice_count").cast("bigint"))
    return out, missing


def patient_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, missing = patient_features(spark, data_dir)
    if out_dir:
        files.write_parquet(out, os.path.join(out_dir, "patient_features"))
        files.write_parquet(missing, os.path.join(out_dir, "patients_without_label"))
    return out


PATIENT_FEATURES = ["mean_area", "max_area", "mean_eccentricity", "mean_diameter", "std_diameter", "centroid_row",
                    "centroid_col", "region_count", "regions_per_slice"]


def _fold_predictions(rows: DataFrame, folds: int, seed: int) -> DataFrame:
    """Out-of-fold positive-class probabilities from a random forest (100
    trees) and boosted trees (100 of depth 3, rate 0.1); a fitting part with a
    single class predicts that class with certainty, an empty one neither."""
    from ridgeline.operators import full_trees, trees

    label_counts = {(r["fold"], r["cancer"]): r["n"] for r in
                    rows.groupBy("fold", "cancer").agg(F.count(F.lit(1)).alias("n")).collect()}

    def predicted(fold: int, name: str) -> DataFrame:
        fit = rows.filter(F.col("fold") != fold)
        held = rows.filter(F.col("fold") == fold)
        fit_classes = sorted({c for (g, c), n in label_counts.items() if g != fold and n > 0})
        if len(fit_classes) < 2:
            scored = held.withColumn("probability", F.lit(float(fit_classes[0]) if fit_classes else 0.5))
        elif name == "forest":
            forest = full_trees.fit_forest(fit, PATIENT_FEATURES, "cancer", "patient_id", seed=seed)
            scored = full_trees.forest_probability(held, forest, PATIENT_FEATURES)
        else:
            model = trees.fit_boosted(fit, PATIENT_FEATURES, "cancer", "patient_id", seed=seed)
            scored = trees.positive_probability(model, held, PATIENT_FEATURES)
        return scored.select("patient_id", "cancer", F.lit(name).alias("model"), "probability")

    # The fits are independent and made of many small jobs, so they run side by side.
    fits = [(fold, name) for fold in sorted({f for f, _ in label_counts}) for name in ("forest", "boosted")]
    with ThreadPoolExecutor(max_workers=max(1, len(fits))) as pool:
        parts = list(pool.map(lambda fit: predicted(*fit), fits))
    nobody = rows.limit(0).select("patient_id", "cancer", F.lit("").alias("model"), F.lit(0.0).alias("probability"))
    return reduce(DataFrame.unionByName, parts, nobody)


def patient_classify(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 42) -> DataFrame:
    """Out-of-fold cancer predictions per patient from region features, with
    forest and boosted trees against all-positive and all-negative baselines:
    precision, recall, F1 and support per class and support-weighted, log
    loss of the hard labels and, for the learned models, of the
    probabilities (both clipped to [1e-15, 1 - 1e-15])."""
    from ridgeline.operators.metrics import classification_report, log_loss

    feats, _ = patient_features(spark, data_dir)
    rows = feats.fillna(0, subset=PATIENT_FEATURES).select(
        "patient_id", F.col("cancer").cast("int").alias("cancer"),
        *[F.col(c).cast("double").alias(c) for c in PATIENT_FEATURES])
    # Finding the regions in all masks is the larger part of the work and done once.
    rows = splits.stratified_folds(cut_lineage(rows), "patient_id", "cancer", folds).persist()
    learned = _fold_predictions(rows, folds, seed).withColumn("pred", (F.col("probability") > 0.5).cast("int"))
    base = rows.select("patient_id", "cancer")
    baselines = base.select("patient_id", "cancer", F.lit("all_positive").alias("model"),
                            F.lit(None).cast("double").alias("probability"), F.lit(1).alias("pred")).unionByName(
        base.select("patient_id", "cancer", F.lit("all_negative").alias("model"),
                    F.lit(None).cast("double").alias("probability"), F.lit(0).alias("pred")))
    preds = learned.unionByName(baselines)
    report = classification_report(preds, "cancer", "pred", ["model"])
    losses = preds.groupBy("model").agg(
        log_loss("cancer", F.col("pred").cast("double")).alias("log_loss"),
        F.when(F.count("probability") > 0, log_loss("cancer", "probability")).alias("prob_log_loss"))
    # Without patients there is nothing to count, but the report keeps its rows.
    names = F.explode(F.array(*map(F.lit, ("forest", "boosted", "all_positive", "all_negative")))).alias("model")
    every = rows.sparkSession.range(1).select(names).select("model", F.explode(F.array(*map(F.lit, ("0", "1", "weighted")))).alias("label_class"))
    found = every.join(report, ["model", "label_class"], "left").join(losses, ["model"], "left").fillna(0, ["precision_score", "recall", "f1", "support"])
    return found.select("model", "label_class", "precision_score", "recall", "f1", "support", "log_loss", "prob_log_loss")
