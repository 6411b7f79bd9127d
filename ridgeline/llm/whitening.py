"""Principal components and whitening of vectors by spectral divide and conquer.

Entries become whole numbers first, so equal vectors are found exactly and sums have
no rounding. Spark collects the distinct vectors, their sums, and their covariance,
which every partition adds up from centred rows. Only the covariance, whose size is
the square of the dimension, reaches Spark's driver.

There it is split without an eigenvalue routine. The polar factor of the covariance,
shifted to the middle of its spectrum, is +1 on the directions of greater variance
and -1 on the others, which gives the projector on each part. A QR-based, dynamically
weighted Halley iteration (QDWH) finds that factor in about six steps. Each part is
split again until it is a single component. Parts below the wanted components are
left alone. The components then go to every task, which whitens its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import scratch_path, ship_package

#: Whole steps in one unit of a vector's entry.
STEPS = 256
COMPONENTS = 4
_EPS = float(np.finfo(float).eps)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by the QDWH iteration."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = _EPS
    for _ in range(20):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        last, x = x, b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
        if 1 - low < 10 * _EPS and np.linalg.norm(x - last) < np.cbrt(_EPS):
            break
    return x


def _halves(matrix: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces, that of the greater eigenvalues first.

    The mean eigenvalue, and a stretch around it, always lies between the least and
    the greatest. Should the shift hit an eigenvalue, another shift of that stretch is taken.
    """
    size = len(matrix)
    centre = np.trace(matrix) / size
    stretch = np.linalg.norm(matrix - centre * np.eye(size)) / size
    best = None
    for step in (0, 0.5, -0.5, 0.25, -0.25, 0.75, -0.75, 0.125, -0.125):
        upper = (np.eye(size) + polar_factor(matrix - (centre + step * stretch) * np.eye(size))) / 2
        rank = int(np.clip(round(np.trace(upper)), 1, size - 1))
        draws = rng.normal(size=(size, size))
        for _ in range(2):
            draws, _ = np.linalg.qr(np.hstack([upper @ draws[:, :rank], draws[:, rank:] - upper @ draws[:, rank:]]))
        mixed = np.linalg.norm(draws[:, :rank].T @ matrix @ draws[:, rank:])
        if best is None or mixed < best[0]:
            best = mixed, draws[:, :rank], draws[:, rank:]
        if mixed <= 10 * size * _EPS * np.linalg.norm(matrix):
            break
    return best[1:]


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    rng = np.random.default_rng(7)
    flat = len(matrix) * _EPS * np.linalg.norm(matrix)

    def split(part: np.ndarray, wanted: int) -> np.ndarray:
        if len(part) == 1 or np.linalg.norm(part - np.trace(part) / len(part) * np.eye(len(part))) <= flat:
            return np.eye(len(part))[:, :wanted]
        found = []
        for basis in _halves(part, rng):
            if wanted > 0:
                inner = basis.T @ part @ basis
                found.append(basis @ split((inner + inner.T) / 2, min(wanted, basis.shape[1])))
                wanted -= basis.shape[1]
        return np.hstack(found)

    vectors = split(matrix, min(count, len(matrix)))
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ik,ij,jk->k", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


class Whitening(NamedTuple):
    """What was learned from n distinct vectors of whole numbers with the sums ``sums``."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float | None

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Projections on the components in standard deviations; NaN where a component has no variance."""
        scale = np.where(self.variances > 0, self.variances, np.nan)
        return (x - np.array([s / self.n for s in self.sums])) @ self.components / np.sqrt(scale)


def whole_steps(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, x) for the rows whose vector has only finite entries: each entry in whole steps, rounded down."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    kept = rows.filter(F.col(vector).isNotNull() & finite)
    return kept.select(F.col(key).alias("id"), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(size: int):
    """Sums per dimension, the upper and the lower 32 bits apart so that none overflows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                high += (x >> 32).sum(axis=0)
                low += (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(high), pa.array(low)], ["cell", "high", "low"])

    return run


def _products(centred, size: int):
    """Sums of the products of each pair of columns of the centred rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = centred(_matrix(batch.column(0)))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    return run


def _covariance(vectors: DataFrame, centred, size: int, n: int) -> np.ndarray:
    found = np.zeros(size * size)
    for cell, value in vectors.mapInArrow(_products(centred, size), "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        found[cell] = value / n
    return found.reshape(size, size)


def fit_whitening(steps: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors ``x`` of ``steps``; None without any.

    Vectors must have one length; where they don't, those of the most frequent length count.
    """
    spark = steps.sparkSession
    ship_package(spark)
    path = scratch_path(spark, f"distinct-vectors-{uuid4().hex}")
    steps.select("x").distinct().write.parquet(path)
    vectors = spark.read.parquet(path)
    lengths = vectors.filter("size(x) > 0").groupBy(F.size("x").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common
    vectors = vectors.filter(F.size("x") == size)
    halves = vectors.mapInArrow(_sums(size), "cell long, high long, low long").groupBy("cell").agg(
        *(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low"))
    )
    sums = [0] * size
    for cell, high, low in halves.collect():
        sums[cell] = (int(high) << 32) + int(low)

    mean = np.array([s / n for s in sums])
    covariance = _covariance(vectors, lambda x: x - mean, size, n)
    values, directions = leading_components(covariance, components)
    values = np.where(values > size * _EPS * np.trace(covariance), values, 0.0)
    fit = Whitening(n, sums, values, directions, float(np.trace(covariance)), None)
    live = np.flatnonzero(values)
    if not len(live):
        return fit
    white = _covariance(vectors, lambda x: fit.whiten(x)[:, live], len(live), n)
    return fit._replace(identity_error=float(np.abs(white - np.eye(len(live))).max()))


def _deviations(x: np.ndarray, fit: Whitening) -> list[Decimal]:
    """Sums over the dimensions of (n·x - sum)², exact at any size."""
    reach = fit.n * float(np.abs(x).max(initial=0)) + max(map(abs, fit.sums))
    if x.shape[1] * reach**2 < 2**62:
        moved = fit.n * x - np.array(fit.sums)
    else:
        moved = fit.n * x.astype(object) - np.array(fit.sums, object)
    return [Decimal(int(d)) for d in (moved * moved).sum(axis=1)]


def _whiten(fit):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = fit.value
        count = len(known.variances)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            of = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(of)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(_deviations(x, known), pa.decimal128(38, 0)).take(pa.array(of)), pa.array(known.whiten(x).ravel(), from_pandas=True),
                ],
                ["id", "component", "deviation", "whitened"],
            )

    return run


def whitened_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for each usable row and component.

    A row whose vector is null or holds null or non-finite entries is left out, as is
    one whose length is not the most frequent. Components count from 1 by falling
    variance; there are at most as many as dimensions. ``n`` is the number of
    distinct vectors, in whole steps of 1/256. ``deviation`` is the exact sum of
    (n·x - sum)² over the dimensions. ``whitened`` has variance 1 over the distinct
    vectors and is null for a component without variance. ``explained`` is the
    component's share of all variance, null if there is none. ``identity_error`` is the
    largest entry by which the covariance of the whitened vectors misses the identity.
    Repeated rows get equal results; an empty table gives no rows.
    """
    spark = rows.sparkSession
    steps = whole_steps(rows, key, vector)
    fit = fit_whitening(steps, components)
    id_type = steps.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, component int, deviation decimal(38,0), whitened double"
    if fit is None:
        found = spark.createDataFrame([], schema)
        n, shares, error = 0, [None], None
    else:
        found = steps.filter(F.size("x") == len(fit.sums)).mapInArrow(_whiten(spark.sparkContext.broadcast(fit)), schema)
        n, error = fit.n, fit.identity_error
        shares = [float(v / fit.total_variance) if fit.total_variance else None for v in fit.variances]
    explained = F.element_at(F.array(*(F.lit(s).cast("double") for s in shares)), F.col("component"))
    return found.select(
        F.col("id").alias(key), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten all embeddings on their four leading components; a deviation beyond 64 bits is null."""
    found = whitened_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
