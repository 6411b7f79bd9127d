"""Fitted linear models kept as versions in a table, and read back as of a date.

A version holds everything that scoring needs: the features in order, the means that
stand in for missing ones, the weights and the intercept. Versions are only ever
added, so what a model said at any time can be worked out again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.probability import sigmoid

_SCHEMA = (
    "name string, as_of date, fitted_rows long, positive_share double, features array<string>, means array<double>, "
    "weights array<double>, intercept double"
)


def version(name: str, as_of: date, fitted_rows: int, positive_share: float, features: Sequence[str], means: np.ndarray, weights: np.ndarray) -> tuple:
    """A row of the store; the last of ``weights`` is the intercept."""
    *slopes, intercept = map(float, weights)
    return name, as_of, int(fitted_rows), float(positive_share), list(features), list(map(float, means)), slopes, intercept


def add_versions(spark: SparkSession, path: str, versions: Sequence[tuple]) -> None:
    spark.createDataFrame(list(versions), _SCHEMA).coalesce(1).write.mode("append").parquet(path)


def read_versions(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path).filter(F.col("name") == name)


def model_as_of(spark: SparkSession, path: str, name: str, day: date) -> DataFrame:
    """The newest version fitted for ``day`` or earlier, as one row; no row if there is none."""
    return read_versions(spark, path, name).filter(F.col("as_of") <= F.lit(day)).orderBy(F.desc("as_of")).limit(1)


def stored_probability(features: Sequence[str]) -> Column:
    """Probability of a row that stands beside the columns of its model's version."""
    values = F.array(*(F.col(f).cast("double") for f in features))
    filled = F.zip_with(values, "means", lambda x, mean: F.coalesce(x, mean))
    return sigmoid(F.aggregate(F.zip_with(filled, "weights", lambda x, w: x * w), F.col("intercept"), lambda total, x: total + x))


def score_as_of(rows: DataFrame, models: DataFrame, features: Sequence[str]) -> DataFrame:
    """``rows`` with a ``probability`` from the single version in ``models``."""
    return rows.crossJoin(F.broadcast(models.drop("name", "as_of", "features"))).withColumn("probability", stored_probability(features)).select(*rows.columns, "probability")
