"""One calibrated Gaussian naive Bayes member per chunk of rows, and their mean vote.

A chunk has a bounded number of rows, so its member is fitted, calibrated and
tested inside one task. Members stay in a table with a row per chunk; scoring
takes them in blocks of ``MEMBER_BLOCK`` and adds up the votes of all blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.probability import EPS
from ridgeline.operators import splits
from ridgeline.operators.calibration import sigmoid_map
from ridgeline.operators.naive_bayes import VAR_SMOOTHING
from ridgeline.session import ship_package

#: Members sent to the scoring tasks at a time.
MEMBER_BLOCK = 4096
_SLICE_ROWS = 512
MEMBER_SCHEMA = (
    "chunk_id bigint, a double, b double, calibrated boolean, test_log_loss double, "
    "log_prior array<double>, mean array<double>, variance array<double>"
)


def gaussian_parameters(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log priors (2), means and variances (2 x features) of the classes 0 and 1.

    A class without rows has the log prior minus infinity. If no feature varies,
    the variances are 1 and the priors decide.
    """
    smoothing = VAR_SMOOTHING * x.var(axis=0).max()
    mean, variance, prior = np.zeros((2, x.shape[1])), np.ones((2, x.shape[1])), np.zeros(2)
    for c in (0, 1):
        rows = x[y == c]
        prior[c] = len(rows) / len(x)
        if len(rows):
            mean[c], variance[c] = rows.mean(axis=0), rows.var(axis=0) + smoothing
    with np.errstate(divide="ignore"):
        return np.log(prior), mean, np.where(variance > 0, variance, 1.0)


def positive_probabilities(x: np.ndarray, log_prior: np.ndarray, mean: np.ndarray, variance: np.ndarray) -> np.ndarray:
    """P(class 1), rows x members, for parameters of the shapes (members, 2) and (members, 2, features)."""
    centre = mean.mean(axis=(0, 1))
    x, mean = x - centre, mean - centre
    logs = []
    for c in (0, 1):
        m, v = mean[:, c], variance[:, c]
        constant = log_prior[:, c] - 0.5 * (np.log(2 * np.pi * v) + m * m / v).sum(axis=1)
        logs.append(constant + x @ (m / v).T - 0.5 * (x * x) @ (1 / v).T)
    return 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def calibrated(raw: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Calibrated probabilities; a member whose map is NaN keeps its raw ones."""
    return np.where(np.isnan(a), raw, 1.0 / (1.0 + np.exp(np.clip(a * raw + b, -700, 700))))


def _fit(features: list[str], label: str, key: str):
    def fit(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values(key)
        x, y, part = chunk[features].to_numpy(np.float64), chunk[label].to_numpy(), chunk["part"].to_numpy()
        train, calibrate, test = (part == name for name in ("train", "calibrate", "test"))
        if not train.any():
            return pd.DataFrame()
        log_prior, mean, variance = gaussian_parameters(x[train], y[train])
        raw = positive_probabilities(x, log_prior[None], mean[None], variance[None])[:, 0]
        a, b = sigmoid_map(raw[calibrate], y[calibrate]) or (np.nan, np.nan)
        p = np.clip(calibrated(raw[test], np.float64(a), np.float64(b)), EPS, 1 - EPS)
        fitted = not np.isnan(a)
        return pd.DataFrame({
            "chunk_id": [chunk["chunk_id"].iloc[0]], "a": [a if fitted else None], "b": [b if fitted else None], "calibrated": [fitted],
            "test_log_loss": [-np.log(np.where(y[test] == 1, p, 1 - p)).mean()],
            "log_prior": [log_prior], "mean": [mean.ravel()], "variance": [variance.ravel()],
        })

    return fit


def fit_members(chunked: DataFrame, features: Sequence[str], label: str = "target", key: str = "row_id", seed: int = 42) -> DataFrame:
    """A row of ``MEMBER_SCHEMA`` per chunk of ``chunked`` (from ``splits.chunk_assign``, no null features).

    The member is fitted on the chunk's train part and calibrated on its calibrate
    part. Where no map can be fitted, ``calibrated`` is false and ``a`` and ``b``
    are null. A chunk too small to have a train part has no member.
    """
    ship_package(chunked.sparkSession)
    parted = splits.three_way_split(chunked, key, seed).select("chunk_id", key, *features, label, "part")
    return parted.groupBy("chunk_id").applyInPandas(_fit(list(features), label, key), MEMBER_SCHEMA)


def _votes(members: pd.DataFrame, features: list[str]):
    shape = (len(members), 2, len(features))
    log_prior = np.stack(members["log_prior"])
    mean, variance = (np.stack(members[name]).reshape(shape) for name in ("mean", "variance"))
    a, b = (members[name].to_numpy(np.float64) for name in ("a", "b"))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE_ROWS):
                rows = batch.slice(start, _SLICE_ROWS)
                x = np.column_stack([rows.column(name).to_numpy(zero_copy_only=False) for name in features])
                votes = calibrated(positive_probabilities(x, log_prior, mean, variance), a, b)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(votes.sum(axis=1))], ["id", "votes"])

    return run


def mean_vote(rows: DataFrame, members: DataFrame, features: Sequence[str], key: str = "t_id") -> DataFrame:
    """(key, p0, p1): the equal-weight mean of all members' probabilities for every row.

    ``members`` should be a written or checkpointed table, as each block reads it.
    Without members the probabilities are null.
    """
    ship_package(rows.sparkSession)
    count, last = members.agg(F.count("*"), F.coalesce(F.max("chunk_id"), F.lit(0))).first()
    data = rows.select(F.col(key).cast("long").alias("id"), *(F.col(f).cast("double").alias(f) for f in features))
    votes = data.select("id", F.lit(None).cast("double").alias("votes")) if not count else None
    for first in range(0, last + 1 if count else 0, MEMBER_BLOCK):
        block = members.filter(F.col("chunk_id").between(first, first + MEMBER_BLOCK - 1)).toPandas().sort_values("chunk_id")
        if len(block):
            part = data.mapInArrow(_votes(block, list(features)), "id long, votes double")
            votes = part if votes is None else votes.unionByName(part)
    p1 = F.sum("votes") / F.lit(float(max(1, count)))
    return votes.groupBy(F.col("id").alias(key)).agg(p1.alias("p1")).select(key, (1 - F.col("p1")).alias("p0"), "p1")
