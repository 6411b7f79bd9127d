"""Explicit schemas and readers for the input tables.

Every table is read with a declared schema (no inference), so column pruning
and filter pushdown reach the Parquet scan and a drifting file fails loudly.
Exact copies of a row are removed on the table's key, which needs one shuffle
on that key and keeps any one of the identical copies.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_FEATURES = 21
FEATURES = [f"feature{i}" for i in range(1, N_FEATURES + 1)]

_XYZ = T.StructType([T.StructField(a, T.DoubleType()) for a in ("x", "y", "z")])

SCHEMAS: dict[str, T.StructType] = {
    "train_rows": T.StructType(
        [T.StructField("row_id", T.LongType())]
        + [T.StructField(f, T.DoubleType()) for f in FEATURES]
        + [T.StructField("target", T.IntegerType()), T.StructField("loaded_at", T.TimestampType())]
    ),
    "score_rows": T.StructType(
        [T.StructField("t_id", T.LongType())] + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    ),
    "question_pairs": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("qid1", T.LongType()),
            T.StructField("qid2", T.LongType()),
            T.StructField("question1", T.StringType()),
            T.StructField("question2", T.StringType()),
            T.StructField("is_duplicate", T.IntegerType()),
        ]
    ),
    "pair_tests": T.StructType(
        [
            T.StructField("test_id", T.LongType()),
            T.StructField("question1", T.StringType()),
            T.StructField("question2", T.StringType()),
        ]
    ),
    "scan_slices": T.StructType(
        [
            T.StructField("series_id", T.StringType()),
            T.StructField("z", T.IntegerType()),
            T.StructField("depth", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("origin", _XYZ),
            T.StructField("spacing", _XYZ),
            T.StructField("path", T.StringType()),
            T.StructField("pixels", T.ArrayType(T.ShortType())),
        ]
    ),
    "nodule_marks": T.StructType(
        [
            T.StructField("seriesuid", T.StringType()),
            T.StructField("coord_x", T.DoubleType()),
            T.StructField("coord_y", T.DoubleType()),
            T.StructField("coord_z", T.DoubleType()),
            T.StructField("diameter_mm", T.DoubleType()),
        ]
    ),
    "mask_scores": T.StructType(
        [
            T.StructField("series_id", T.StringType()),
            T.StructField("z", T.IntegerType()),
            T.StructField("patient_id", T.LongType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("probs", T.ArrayType(T.FloatType())),
        ]
    ),
    "screening_slices": T.StructType(
        [
            T.StructField("scan_id", T.LongType()),
            T.StructField("z", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("spacing", _XYZ),
            T.StructField("pixels", T.ArrayType(T.ShortType())),
        ]
    ),
    "mask_networks": T.StructType(
        [T.StructField("network_id", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in ("loss", "pixel_mean", "pixel_std")]
        + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("kernel1", "bias1", "kernel2", "bias2", "kernel3")]
        + [T.StructField("bias3", T.DoubleType())]
    ),
    "demand_hours": T.StructType(
        [
            T.StructField("obs_id", T.LongType()),
            T.StructField("observed_at", T.TimestampType()),
            T.StructField("site", T.StringType()),
            T.StructField("weather", T.StringType()),
            *(T.StructField(c, T.DoubleType()) for c in ("temperature", "humidity", "wind", "demand")),
        ]
    ),
    "patients": T.StructType(
        [T.StructField("patient_id", T.LongType()), T.StructField("cancer", T.IntegerType())]
    ),
    "orders": T.StructType(
        [
            T.StructField("o_orderkey", T.LongType()),
            T.StructField("o_custkey", T.LongType()),
            T.StructField("o_orderstatus", T.StringType()),
            T.StructField("o_totalprice", T.DoubleType()),
            T.StructField("o_orderdate", T.TimestampNTZType()),
            T.StructField("o_orderpriority", T.StringType()),
        ]
    ),
    "documents": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("lang", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("n_chars", T.LongType()),
        ]
    ),
    "labels": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("quality", T.IntegerType()),
            T.StructField("toxic", T.IntegerType()),
        ]
    ),
}

# Key of each table; rows equal on the key are exact copies.
KEYS: dict[str, list[str]] = {
    "train_rows": ["row_id"],
    "score_rows": ["t_id"],
    "question_pairs": ["id"],
    "pair_tests": ["test_id"],
    "scan_slices": ["series_id", "z"],
    "mask_scores": ["series_id", "z"],
    "screening_slices": ["scan_id", "z"],
    "demand_hours": ["obs_id"],
    "patients": ["patient_id"],
    "orders": ["o_orderkey"],
    "documents": ["doc_id"],
    "labels": ["doc_id"],
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Remove exact copies of a table's rows by its key.

    nodule_marks has no key: its exact copies are removed on all columns."""
    key = KEYS.get(name)
    if key is None:
        return df.dropDuplicates()
    return df.dropDuplicates(key)


#: Up to this many repeated keys go to every task.
BROADCAST_KEYS = 1_000_000


def without_copies(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row for each key, without moving wide rows such as images between tasks.

    ``rows`` must come straight from files. The keys alone are counted, and of those
    that repeat only the first row in order of file and place is kept. Only if very many
    repeat are whole rows shuffled.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    repeated = rows.select(*key, place.alias("__first")).groupBy(*key).agg(F.count(F.lit(1)).alias("__n"), F.min("__first").alias("__first"))
    repeated = repeated.filter("__n > 1").drop("__n").persist()
    if repeated.count() > BROADCAST_KEYS:
        return rows.dropDuplicates(key)
    marked = rows.withColumn("__place", place).join(F.broadcast(repeated), key, "left")
    return marked.filter(F.col("__first").isNull() | (F.col("__first") == F.col("__place"))).select(*rows.columns)


def with_wide_rows(keys: DataFrame, wide: DataFrame, on: list[str]) -> DataFrame:
    """``keys`` joined with wide rows such as images, which stay where they are.

    Image files may be small and their rows large, so the side that travels isn't left
    to a guess from file sizes: it is always ``keys``. Only if these are very many,
    both sides are shuffled."""
    keys = keys.persist()
    if keys.count() > BROADCAST_KEYS:
        return keys.join(wide.hint("merge"), on)
    return wide.join(F.broadcast(keys), on)


def read_distinct(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return distinct_rows(read_table(spark, base_dir, name), name)


def feature_columns(df: DataFrame) -> list[str]:
    """The featureN columns of a table, in numeric order."""
    found = [c for c in df.columns if re.fullmatch(r"feature\d+", c)]
    return sorted(found, key=lambda c: int(c[len("feature"):]))
