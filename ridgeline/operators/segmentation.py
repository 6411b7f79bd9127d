"""A small trained segmentation network, applied slice by slice, and the candidates
that its foreground voxels form across the slices of a scan.

Every slice is scored on its own in an Arrow pass. Its foreground then shrinks to
runs of neighbouring pixels in a row, and only these runs are brought together per
scan, so no task ever holds the pixels of a whole volume.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import ship_package

THRESHOLD = 0.5


class Network(NamedTuple):
    """Two 3 x 3 layers with rectified outputs, and a pointwise one with a sigmoid.

    Kernels are (output channels, input channels, rows, columns) and are laid over the
    image as they are, not flipped. Edges are padded with zeros after standardising.
    """

    mean: float
    std: float
    layers: tuple[tuple[np.ndarray, np.ndarray], ...]
    weights: np.ndarray
    bias: float

    def scores(self, image: np.ndarray) -> np.ndarray:
        """Score of each pixel of a two-dimensional image, in [0, 1]."""
        values = ((image - self.mean) / self.std)[None]
        height, width = image.shape
        for kernel, bias in self.layers:
            padded = np.pad(values, ((0, 0), (1, 1), (1, 1)))
            values = np.broadcast_to(bias[:, None, None], (len(bias), height, width)).copy()
            for y in range(3):
                for x in range(3):
                    values += np.tensordot(kernel[:, :, y, x], padded[:, y : y + height, x : x + width], axes=1)
            np.maximum(values, 0, out=values)
        margin = np.tensordot(self.weights, values, axes=1) + self.bias
        return np.exp(-np.logaddexp(0, -margin))


def best_network(networks: DataFrame) -> Network | None:
    """The checkpoint with the lowest training loss, ties to the smaller id; None if no run was finished."""
    best = networks.filter("loss is not null and not isnan(loss)").orderBy("loss", "network_id").first()
    if best is None:
        return None
    bias1, bias2 = np.array(best["bias1"], float), np.array(best["bias2"], float)
    kernel1, kernel2 = np.array(best["kernel1"], float), np.array(best["kernel2"], float)
    layers = (kernel1.reshape(len(bias1), -1, 3, 3), bias1), (kernel2.reshape(len(bias2), -1, 3, 3), bias2)
    return Network(best["pixel_mean"], best["pixel_std"] or 1.0, layers, np.array(best["kernel3"], float), best["bias3"])


def slice_scores(slices: DataFrame, network: Network, pixels: str = "pixels") -> DataFrame:
    """``slices`` with ``probs``, an array of doubles, in place of the column of pixels.

    ``height`` and ``width`` give each slice's size; pixels are row-major. Other columns stay.
    """
    spark = slices.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(network)
    kept = [c for c in slices.columns if c != pixels]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                shape = one.column("height")[0].as_py(), one.column("width")[0].as_py()
                image = one.column(pixels).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(shape)
                probs = shared.value.scores(image).ravel()
                lists = pa.ListArray.from_arrays(np.array([0, len(probs)], np.int32), probs)
                yield pa.RecordBatch.from_arrays([*(one.column(c) for c in kept), lists], [*kept, "probs"])

    from pyspark.sql import types as T

    schema = T.StructType([*(slices.schema[c] for c in kept), T.StructField("probs", T.ArrayType(T.DoubleType()))])
    return slices.select(*kept, pixels).mapInArrow(run, schema)


def foreground_runs(masks: DataFrame, scan: str, threshold: float = THRESHOLD) -> DataFrame:
    """(scan, z, line, first, last, score): stretches of a row whose pixels score above the threshold, with their highest score."""
    scan_type = masks.schema[scan].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                width = one.column(2)[0].as_py()
                probs = one.column(3).flatten().to_numpy(zero_copy_only=False)
                inside = np.pad((probs > threshold).reshape(-1, width), ((0, 0), (1, 1))).astype(np.int8)
                # One step into a run and one out of it, in an image with an empty column on either side.
                lines, edges = np.nonzero(np.diff(inside, axis=1))
                lines, first, last = lines[::2], edges[::2], edges[1::2] - 1
                if not len(lines):
                    continue
                bounds = np.column_stack([lines * width + first, lines * width + last + 1]).ravel()
                score = np.maximum.reduceat(np.append(probs, 0), bounds)[::2]
                same = pa.array(np.zeros(len(lines), np.int32))
                places = (pa.array(x.astype(np.int32)) for x in (lines, first, last))
                yield pa.RecordBatch.from_arrays(
                    [one.column(0).take(same), one.column(1).take(same), *places, pa.array(score.astype(float))],
                    ["scan", "z", "line", "first", "last", "score"],
                )

    ship_package(masks.sparkSession)
    rows = masks.select(F.col(scan).alias("scan"), F.col("z").cast("int").alias("z"), F.col("width").cast("int").alias("width"), "probs")
    return rows.mapInArrow(run, f"scan {scan_type}, z int, line int, first int, last int, score double")


def touching_runs(z: np.ndarray, line: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of runs with neighbouring voxels, diagonals included. Runs are sorted by z, line and first column."""
    width, depth = int(last.max()) + 3, int(line.max()) + 3
    row = (z - z.min()).astype(np.int64) * depth + line + 1
    starts, ends = row * width + first + 1, row * width + last + 1
    pairs = []
    for step in (1, depth - 1, depth, depth + 1):
        low = np.searchsorted(ends, starts + step * width - 1)
        high = np.searchsorted(starts, ends + step * width + 1, side="right")
        count = np.maximum(high - low, 0)
        of = np.repeat(np.arange(len(row)), count)
        pairs.append((of, np.arange(len(of)) - np.repeat(np.cumsum(count) - count - low, count)))
    a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
    return a, b


def joined_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each member's group, for ``n`` members joined by pairs."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]


_CANDIDATE = "candidate_no int, voxels long, first_z int, last_z int, mean_col double, mean_row double, mean_z double, max_score double"


def volume_candidates(masks: DataFrame, scan: str, threshold: float = THRESHOLD) -> DataFrame:
    """Connected groups of foreground voxels of each scan.

    ``masks`` has one row per slice: the scan, ``z``, ``width`` and ``probs``. Voxels
    touch when z, row and column each differ by at most 1, so a missing slice parts
    what lies on its sides. Candidates are numbered from 0 by their first voxel in order
    of z, row and column. Scans without foreground give no row.
    """
    runs = foreground_runs(masks, scan, threshold)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("z", "ascending"), ("line", "ascending"), ("first", "ascending")])
        z, line, first, last, score = (table.column(c).to_numpy() for c in ("z", "line", "first", "last", "score"))
        roots, of = np.unique(joined_groups(len(z), *touching_runs(z, line, first, last)), return_inverse=True)
        size = (last - first + 1).astype(np.int64)
        voxels = np.bincount(of, size)
        top, low, high = np.zeros(len(roots)), np.full(len(roots), z.max()), np.full(len(roots), z.min())
        np.maximum.at(top, of, score)
        np.minimum.at(low, of, z)
        np.maximum.at(high, of, z)
        means = (np.bincount(of, x * size) / voxels for x in ((first + last) / 2, line, z))
        columns = [np.arange(len(roots), dtype=np.int32), voxels.astype(np.int64), low.astype(np.int32), high.astype(np.int32), *means, top]
        same = table.column("scan").take(pa.array(np.zeros(len(roots), np.int32)))
        return pa.Table.from_arrays([same, *map(pa.array, columns)], ["scan", *(c.split()[0] for c in _CANDIDATE.split(", "))])

    scan_type = runs.schema["scan"].dataType.simpleString()
    return runs.groupBy("scan").applyInArrow(run, f"scan {scan_type}, {_CANDIDATE}").withColumnRenamed("scan", scan)
