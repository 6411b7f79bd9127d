"""Probability calibration: Platt's sigmoid map fitted per group (chunk,
fold or member) by Newton steps on regularised targets, isotonic regression
on pooled scores, and the fallback that keeps a raw score when a map cannot
be fitted."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators import linear
from ridgeline.session import ship_package


def sigmoid_map(f: np.ndarray, y: np.ndarray) -> tuple[float, float] | None:
    """(A, B) of Platt's map for scores held in memory, or None if it cannot be fitted.

    The targets are those of ``fit_sigmoid``. Damped Newton steps go on until no
    step lowers the loss any more. A single class or a single score has no map.
    """
    positive = y == 1
    p, n = int(positive.sum()), int((~positive).sum())
    if not p or not n or f.min() == f.max():
        return None
    centre, spread = f.mean(), f.std()
    x = np.column_stack([(f - centre) / spread, np.ones(len(f))])
    t = np.where(positive, (p + 1) / (p + 2), 1 / (n + 2))

    def loss(w: np.ndarray) -> float:
        m = x @ w
        return float((np.logaddexp(0, m) - t * m).sum())

    w = np.array([0.0, np.log((p + 1) / (n + 1))])
    now = loss(w)
    while True:
        q = 1 / (1 + np.exp(-(x @ w)))
        step = np.linalg.lstsq(x.T @ (x * (q * (1 - q))[:, None]), x.T @ (q - t), rcond=None)[0]
        size = 1.0
        while size > 1e-10 and not loss(w - size * step) < now:
            size /= 2
        if size <= 1e-10:
            break
        w = w - size * step
        now = loss(w)
    a, b = -w[0] / spread, -(w[1] - w[0] * centre / spread)
    return (float(a), float(b)) if np.isfinite(a) and np.isfinite(b) else None


def chunk_sigmoids(chunked: DataFrame, score: str, label: str) -> DataFrame:
    """(chunk_id, a, b, positives, negatives): Platt's map of each chunk, fitted inside the chunk's task.

    Rows with a null score are skipped. A chunk without a map has null ``a`` and ``b``.
    """
    ship_package(chunked.sparkSession)

    def fit(chunk: pd.DataFrame) -> pd.DataFrame:
        known = chunk[chunk["f"].notna()].sort_values(["f", "y"])
        y = known["y"].to_numpy()
        a, b = sigmoid_map(known["f"].to_numpy(), y) or (None, None) if len(y) else (None, None)
        return pd.DataFrame({
            "chunk_id": [chunk["chunk_id"].iloc[0]], "a": [a], "b": [b], "positives": [int((y == 1).sum())], "negatives": [int((y != 1).sum())],
        })

    rows = chunked.select("chunk_id", F.col(score).cast("double").alias("f"), F.col(label).alias("y"))
    return rows.groupBy("chunk_id").applyInPandas(fit, "chunk_id bigint, a double, b double, positives bigint, negatives bigint")


def fit_sigmoid(df: DataFrame, group_cols: Sequence[str], score: str, label: str) -> dict[tuple, tuple]:
    """Per group: (A, B, positives, negatives, fitted) for
    p = 1 / (1 + exp(A f + B)), maximising the likelihood of the targets
    (P + 1)/(P + 2) for positives and 1/(N + 2) for negatives.

    Groups with a single class or a single score value, or a non-finite fit,
    get A = B = None and fitted = False."""
    keys = list(group_cols) or ["__g"]
    data = (df if group_cols else df.withColumn("__g", F.lit(0))).filter(F.col(score).isNotNull())
    stats = data.groupBy(*keys).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("P"),
        F.sum((F.col(label) != 1).cast("long")).alias("N"),
        F.min(score).alias("lo"),
        F.max(score).alias("hi"),
    )
    rows = stats.collect()
    info = {tuple(r[k] for k in keys): (r["P"], r["N"], r["lo"], r["hi"]) for r in rows}
    fit_keys = [k for k, (p, n, lo, hi) in info.items() if p > 0 and n > 0 and lo != hi]
    result = {k: (None, None, v[0], v[1], False) for k, v in info.items()}
    if fit_keys:
        fittable = (F.col("P") > 0) & (F.col("N") > 0) & (F.col("lo") != F.col("hi"))
        targets = stats.filter(fittable).select(
            *keys,
            ((F.col("P") + 1.0) / (F.col("P") + 2.0)).alias("__tp"),
            (F.lit(1.0) / (F.col("N") + 2.0)).alias("__tn"),
        )
        soft = data.join(F.broadcast(targets), keys).withColumn(
            "__t", F.when(F.col(label) == 1, F.col("__tp")).otherwise(F.col("__tn")))
        coefs = linear.fit_grouped(soft, keys, [score], "__t", "logistic", c=1.0, reg=0.0,
                                   max_iter=200, tol=1e-13)
        for k, w in coefs.items():
            a, b = -float(w[0]), -float(w[1])
            p, n = info[k][0], info[k][1]
            if math.isfinite(a) and math.isfinite(b):
                result[k] = (a, b, p, n, True)
    if not group_cols:
        return {(): result[(0,)]} if (0,) in result else {}
    return result


def sigmoid(a: float, b: float, f: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * f + F.lit(b)))


def isotonic_fit(df: DataFrame, score: str, label: str) -> DataFrame:
    """Least-squares non-decreasing fit of label on score, pooled by distinct
    score (weight = rows). Returns (score, fitted, n_rows) per distinct score."""
    pooled = (
        df.filter(F.col(score).isNotNull())
        .groupBy(F.col(score).cast("double").alias("score"))
        .agg(F.avg(F.col(label).cast("double")).alias("rate"), F.count(F.lit(1)).alias("n_rows"))
    )
    model = IsotonicRegression(isotonic=True, featuresCol="score", labelCol="rate", weightCol="w",
                               predictionCol="fitted").fit(pooled.withColumn("w", F.col("n_rows").cast("double")))
    return model.transform(pooled).select("score", "fitted", F.col("n_rows").cast("bigint").alias("n_rows"))


def calibrated_or_raw(raw: Column, a: Column, b: Column) -> Column:
    """Calibrated probability where a map exists, else the raw probability."""
    return F.when(a.isNull() | b.isNull(), raw).otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(a * raw + b)))
