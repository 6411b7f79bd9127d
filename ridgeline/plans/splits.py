"""Split jobs over the delivered training rows and CT slices."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import splits
from ridgeline.sources import files
from ridgeline.sources.tables import read_distinct, read_table

CHUNK_ASSIGN_SQL = """
WITH d AS (SELECT DISTINCT row_id FROM train_rows),
r AS (SELECT row_id, row_number() OVER (ORDER BY row_id) AS r, count(*) OVER () AS n FROM d)
SELECT row_id, ((r - 1) // 15000)::BIGINT AS chunk_id,
       least(15000, n - ((r - 1) // 15000) * 15000)::BIGINT AS chunk_rows
FROM r
"""

ALTERNATING_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT row_id FROM train_rows),
r AS (SELECT row_id, row_number() OVER (ORDER BY row_id) AS r FROM d)
SELECT row_id, CASE WHEN r % 2 = 1 THEN 'train' ELSE 'test' END AS split FROM r
"""

STRATIFIED_FOLDS_SQL = """
WITH d AS (SELECT DISTINCT row_id, target FROM train_rows),
r AS (SELECT row_id, target, row_number() OVER (PARTITION BY target ORDER BY row_id) - 1 AS r,
             count(*) OVER (PARTITION BY target) AS c FROM d),
q AS (SELECT row_id, r, c // 3 AS q, c % 3 AS rem FROM r)
SELECT row_id, (CASE WHEN r < rem * (q + 1) THEN r // (q + 1) ELSE rem + (r - rem * (q + 1)) // q END)::INTEGER AS fold
FROM q
"""


def _train_keys(spark: SparkSession, data_dir: str, cols=("row_id",)) -> DataFrame:
    return read_table(spark, data_dir, "train_rows").select(*cols).dropDuplicates(["row_id"])


def chunk_assign(spark: SparkSession, data_dir: str, size: int = 15_000) -> DataFrame:
    keys = _train_keys(spark, data_dir)
    return splits.chunk_assign(keys, "row_id", size).select("row_id", "chunk_id", "chunk_rows")


def holdout_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    keys = _train_keys(spark, data_dir)
    return splits.holdout_fraction(keys, ["row_id"], fraction, seed).select("row_id", "split")


def holdout_count(spark: SparkSession, data_dir: str, k: int = 5_000, seed: int = 42) -> DataFrame:
    keys = _train_keys(spark, data_dir)
    n = keys.count()
    if n <= k:
        k = splits.ceil_fraction(0.25, n)
    return splits.holdout_count(keys, ["row_id"], k, seed, n_rows=n).select("row_id", "split")


def three_way_split(spark: SparkSession, data_dir: str, size: int = 15_000, seed: int = 42) -> DataFrame:
    keys = _train_keys(spark, data_dir)
    chunked = splits.chunk_assign(keys, "row_id", size)
    return splits.three_way_split(chunked, "row_id", seed).select("row_id", "chunk_id", "part")


def alternating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _train_keys(spark, data_dir)
    return splits.alternating_split(keys, "row_id").select("row_id", "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    keys = _train_keys(spark, data_dir, ("row_id", "target"))
    return splits.stratified_folds(keys, "row_id", "target", k).select("row_id", "fold")


def image_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 42,
                out_dir: str | None = None) -> DataFrame:
    """Seeded split of distinct slices: int(0.2 n) test, the rest train. With
    ``out_dir`` the slices are written partitioned by split."""
    slices = read_distinct(spark, data_dir, "scan_slices")
    keys = slices.select("series_id", "z")
    result = splits.holdout_fraction(keys, ["series_id", "z"], test_fraction, seed, round_up=False,
                                     labels=("test", "train")).select("series_id", "z", "split")
    if out_dir:
        files.write_parquet(slices.join(result, ["series_id", "z"]), os.path.join(out_dir, "slices"), ["split"])
    return result


HOLDOUT_FRACTION_SQL = """
WITH d AS (SELECT DISTINCT row_id FROM train_rows),
h AS (SELECT row_id, ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT AS h FROM d),
r AS (SELECT row_id, row_number() OVER (ORDER BY h, row_id) AS r, count(*) OVER () AS n FROM h)
SELECT row_id, CASE WHEN r <= ceil(0.25 * n) THEN 'holdout' ELSE 'train' END AS split FROM r
"""

HOLDOUT_COUNT_SQL = """
WITH d AS (SELECT DISTINCT row_id FROM train_rows),
h AS (SELECT row_id, ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT AS h FROM d),
r AS (SELECT row_id, row_number() OVER (ORDER BY h, row_id) AS r, count(*) OVER () AS n FROM h)
SELECT row_id, CASE WHEN r <= (CASE WHEN n <= 5000 THEN ceil(n / 4.0) ELSE 5000 END) THEN 'holdout' ELSE 'train' END AS split
FROM r
"""

IMAGE_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT series_id, z FROM scan_slices),
h AS (SELECT series_id, z,
             ('0x' || substr(md5('42:' || series_id || ':' || CAST(z AS VARCHAR)), 1, 8))::BIGINT AS h FROM d),
r AS (SELECT series_id, z, row_number() OVER (ORDER BY h, series_id, z) AS r, count(*) OVER () AS n FROM h)
SELECT series_id, z, CASE WHEN r <= floor(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""
