"""Image-table operators over slice tables (one row per axial slice, pixels
as a flat row-major array of ``height * width`` values).

Simple per-pixel arithmetic is array higher-order functions evaluated on the
JVM. Segmentation (thresholds, erosion and dilation, connected components, region
statistics), crops and resampling run with NumPy in one Arrow pass over the slices. Either way a slice is one row that never leaves its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.session import ship_package


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def let(values: dict[str, Column], body) -> Column:
    """Evaluate ``values`` once per row and pass them to ``body`` as fields of
    a struct. The optimizer inlines plain column references into lambdas, so
    an array statistic referenced inside ``transform`` would otherwise be
    recomputed for every element; binding it through a one-element array
    keeps per-row work linear in the slice size."""
    bound = F.struct(*[v.alias(k) for k, v in values.items()])
    return F.element_at(F.transform(F.array(bound), body), 1)


def array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v.cast("double"))


def array_mean(a: Column) -> Column:
    return array_sum(a) / F.size(a)


def array_pop_std(a: Column, mean: Column) -> Column:
    def body(s):
        m = s["m"]
        ss = F.aggregate(s["a"], F.lit(0.0), lambda acc, v: acc + (v.cast("double") - m) * (v.cast("double") - m))
        return F.sqrt(ss / F.size(s["a"]))

    return let({"a": a, "m": mean}, body)


def as_double(a: str | Column) -> Column:
    return F.transform(_c(a), lambda v: v.cast("double"))


def stretch_uint16(pixels: str | Column) -> Column:
    """rint((v - lo) / (hi - lo) * 65535) in double; a constant slice gives 0."""
    a = _c(pixels)

    def body(s):
        lo, hi = s["lo"], s["hi"]
        return F.when(hi == lo, F.transform(s["a"], lambda v: F.lit(0))).otherwise(
            F.transform(s["a"], lambda v: F.rint((v.cast("double") - lo) / (hi - lo) * F.lit(65535.0)).cast("int")))

    return let({"a": a, "lo": F.array_min(a).cast("double"), "hi": F.array_max(a).cast("double")}, body)


def square_offsets(k: int) -> range:
    """A k-square covers offsets -((k - 1) // 2) .. k // 2 on each axis; an
    even k puts its extra offset on the positive side."""
    return range(-((k - 1) // 2), k // 2 + 1)


def square_filter(img, k: int, op: str):
    """Minimum (``op="min"``, erosion) or maximum (``"max"``, dilation) of a
    2-D array over a k-square, separably along x then y; windows are clipped
    at the border, so only pixels inside the image count."""
    reduce = np.minimum if op == "min" else np.maximum
    fill = np.iinfo(np.int64).max if op == "min" else np.iinfo(np.int64).min
    out = np.asarray(img, dtype=np.int64)
    for axis in (1, 0):
        acc = np.full(out.shape, fill, dtype=np.int64)
        n = out.shape[axis]
        for d in square_offsets(k):
            if abs(d) >= n:
                continue
            src = [slice(None), slice(None)]
            dst = [slice(None), slice(None)]
            src[axis] = slice(max(d, 0), n + min(d, 0))
            dst[axis] = slice(max(-d, 0), n - max(d, 0))
            acc[tuple(dst)] = reduce(acc[tuple(dst)], out[tuple(src)])
        out = acc
    return out


def per_slice(df: DataFrame, keys: Sequence[str], image: str, kernel: Callable[..., dict], columns: str,
              also: Sequence[str] = ()) -> DataFrame:
    """The rows that ``kernel`` makes of each slice, behind the slice's ``keys``.

    ``kernel`` takes the column ``image`` as a 2-D array of ``width`` pixels a
    row, then the values of the columns ``also``, and returns one sequence for
    each of ``columns`` (a DDL string), all of the same length. Slices are
    handled and returned one at a time."""
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(df.sparkSession)
    used = df.select(*keys, *(F.col(c).alias(f"__{i}") for i, c in enumerate(also)), F.col("width").alias("__width"), F.col(image).alias("__image"))
    schema = T.StructType(used.schema.fields[: len(keys)] + T.StructType.fromDDL(columns).fields)
    arrow = to_arrow_schema(schema)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for i in range(batch.num_rows):
                *values, width, pixels = (column[i] for column in batch.columns)
                key, more = values[: len(keys)], [v.as_py() for v in values[len(keys):]]
                made = kernel(pixels.values.to_numpy(zero_copy_only=False).reshape(-1, width.as_py()), *more)
                n = len(next(iter(made.values())))
                values = [[k.as_py()] * n for k in key] + [made[name] for name in arrow.names[len(key):]]
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, arrow)], schema=arrow)

    return used.mapInArrow(run, schema)


def nodule_mask(height: int, width: int, z: int, origin: dict, spacing: dict, centre: Sequence[float], radius: float) -> np.ndarray:
    """0/1 mask of the pixels of slice ``z`` within ``radius`` of ``centre``, both in world millimetres."""
    x, y = (start + np.arange(n) * step - c for start, n, step, c in (
        (origin["x"], width, spacing["x"], centre[0]), (origin["y"], height, spacing["y"], centre[1])))
    away = origin["z"] + z * spacing["z"] - centre[2]
    return (np.sqrt((x * x)[None, :] + (y * y)[:, None] + away * away) <= radius).astype(np.int8)


def component_labels(mask, width: int) -> np.ndarray:
    """8-connected region of each pixel of a 0/1 mask (row-major): the least
    ``y * width + x`` of its region, -1 for background.

    Union-find over row runs; two runs in adjacent rows touch when their column
    ranges overlap after widening by one."""
    m = np.asarray(mask, dtype=np.int8).reshape(-1, width)
    h = m.shape[0]
    out = np.full(m.size, -1, dtype=np.int32)
    padded = np.zeros((h, width + 2), dtype=np.int8)
    padded[:, 1:-1] = m != 0
    diff = np.diff(padded, axis=1)
    starts = [np.flatnonzero(diff[y] == 1) for y in range(h)]
    ends = [np.flatnonzero(diff[y] == -1) for y in range(h)]
    parent: list[int] = []
    runs: list[tuple[int, int, int]] = []

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    prev_lo, prev_hi = 0, 0
    for y in range(h):
        first = len(runs)
        j = prev_lo
        for s, e in zip(starts[y], ends[y]):
            idx = len(runs)
            runs.append((y, int(s), int(e)))
            parent.append(idx)
            while j < prev_hi and runs[j][2] < s:
                j += 1
            k = j
            while k < prev_hi and runs[k][1] <= e:
                a, b = find(k), find(idx)
                if a != b:
                    if a < b:
                        parent[b] = a
                    else:
                        parent[a] = b
                k += 1
        prev_lo, prev_hi = first, len(runs)
    for idx, (y, s, e) in enumerate(runs):
        root = find(idx)
        ry, rs, _ = runs[root]
        out[y * width + s: y * width + e] = ry * width + rs
    return out


def region_properties(labels: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """Per region of ``component_labels``: area, half-open box, centroid,
    equivalent diameter, and eccentricity from the population covariance of its
    pixel coordinates."""
    (at,) = np.nonzero(labels >= 0)
    ids, region = np.unique(labels[at], return_inverse=True)
    y, x = np.divmod(at, width)
    area = np.bincount(region, minlength=len(ids))

    def mean(values):
        return np.bincount(region, values, len(ids)) / area

    low, high = np.full((2, len(ids)), labels.size), np.zeros((2, len(ids)), np.int64)
    for axis, values in enumerate((y, x)):
        np.minimum.at(low[axis], region, values)
        np.maximum.at(high[axis], region, values + 1)
    row, col = mean(y), mean(x)
    dy, dx = y - row[region], x - col[region]
    vyy, vxx, vxy = mean(dy * dy), mean(dx * dx), mean(dy * dx)
    root = np.hypot((vyy - vxx) / 2, vxy)
    longer = (vyy + vxx) / 2 + root
    share = np.divide(longer - 2 * root, longer, out=np.ones(len(ids)), where=longer > 0)
    return {
        "region_id": ids, "area": area, "min_row": low[0], "min_col": low[1], "max_row": high[0], "max_col": high[1],
        "centroid_row": row, "centroid_col": col, "diameter": np.sqrt(4 * area / np.pi),
        "eccentricity": np.sqrt(np.maximum(0.0, 1 - share)),
    }


def two_means_threshold(values: np.ndarray) -> float | None:
    """Exact best split of the values into a low and a high group (least total
    within-group squared error): the mean of the two group means, lowest on
    ties; None when all values are equal."""
    distinct, counts = np.unique(np.asarray(values, float), return_counts=True)
    if len(distinct) < 2:
        return None
    n, total = np.cumsum(counts), np.cumsum(distinct * counts)
    below, above = total[:-1], total[-1] - total[:-1]
    low, high = below / n[:-1], above / (n[-1] - n[:-1])
    explained = below * low + above * high
    return float(((low + high) / 2)[explained == explained.max()].min())


def lung_levels(image: np.ndarray, lo: int, hi: int) -> tuple[dict[str, float | None], np.ndarray]:
    """Statistics of a slice, with the threshold that parts lungs from tissue,
    and the pixels that are below it.

    Pixels are standardised, the extremes take the mean of the centre window
    (rows and columns ``lo`` to ``hi - 1``), and the window's values are split in
    two. A constant slice or window has no threshold and no pixel below it."""
    pixels = image.astype(float)
    found = dict.fromkeys(("slice_mean", "slice_std", "window_mean", "threshold", "lung_fraction"))
    found["slice_mean"], found["slice_std"] = float(pixels.mean()), float(pixels.std())
    nothing = np.zeros(image.shape, bool)
    if found["slice_std"] == 0:
        return found, nothing
    pixels = (pixels - found["slice_mean"]) / found["slice_std"]
    if not pixels[lo:hi, lo:hi].size:
        return found, nothing
    found["window_mean"] = float(pixels[lo:hi, lo:hi].mean())
    pixels[(pixels == pixels.max()) | (pixels == pixels.min())] = found["window_mean"]
    found["threshold"] = two_means_threshold(pixels[lo:hi, lo:hi])
    if found["threshold"] is None:
        return found, nothing
    below = pixels < found["threshold"]
    found["lung_fraction"] = float(below.mean())
    return found, below


def lung_region_mask(below: np.ndarray, erosion: int, dilation: int, max_extent: int, min_top: int, max_bottom: int) -> np.ndarray:
    """0/1 lung mask from the pixels below the threshold: erode, dilate, keep the
    regions whose box fits the limits, and dilate their union."""
    width = below.shape[1]
    opened = square_filter(square_filter(below, erosion, "min"), dilation, "max")
    labels = component_labels(opened, width)
    box = region_properties(labels, width)
    fits = (
        (box["max_row"] - box["min_row"] < max_extent) & (box["max_col"] - box["min_col"] < max_extent)
        & (box["min_row"] > min_top) & (box["max_row"] < max_bottom)
    )
    kept = np.isin(labels, box["region_id"][fits]).reshape(below.shape)
    return square_filter(kept, dilation, "max").astype(np.int8)


def lung_box(mask: np.ndarray, min_side: int = 5) -> tuple[int, int, int, int] | None:
    """First row and column of the mask's box and those behind its last, squared by
    extending the shorter side (down or right, maybe beyond the image); None for an
    empty mask and a box under ``min_side``."""
    rows, columns = (np.flatnonzero(mask.any(axis=axis)) for axis in (1, 0))
    if not len(rows):
        return None
    top, left = int(rows[0]), int(columns[0])
    side = max(int(rows[-1]) + 1 - top, int(columns[-1]) + 1 - left)
    return None if side < min_side else (top, left, top + side, left + side)


def _mean(values: np.ndarray) -> float:
    """Mean of the values added one after the other, as array functions on the JVM do."""
    return float(np.cumsum(values)[-1] / values.size)


def masked_pixels(image: np.ndarray, mask: np.ndarray, fill_factor: float = 1.2) -> tuple[np.ndarray, float, float] | None:
    """img = mask * pixel; its whole-slice minimum pixels become mu - 1.2 sd
    (mu, sd over mask pixels); then (img - mu) / sd. Also returns mu and sd; None
    for an empty mask and for a constant slice inside it."""
    inside = image[mask == 1].astype(float)
    if not len(inside) or inside.min() == inside.max():
        return None
    mu = _mean(inside)
    sd = _mean((inside - mu) ** 2) ** 0.5
    pixels = mask * image.astype(float)
    return (np.where(pixels == pixels.min(), mu - fill_factor * sd, pixels) - mu) / sd, mu, sd


def lung_crop(image: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple[slice, slice]] | None:
    """The masked pixels in the lung box (clipped to the image), centred on their mean
    and divided by their value range, with the box; None if there is no box or no range."""
    box, found = lung_box(mask), masked_pixels(image, mask)
    if box is None or found is None:
        return None
    taken = slice(box[0], min(box[2], image.shape[0])), slice(box[1], min(box[3], image.shape[1]))
    crop = found[0][taken]
    crop = crop - _mean(crop)
    extent = crop.max() - crop.min()
    return (crop / extent, taken) if extent > 0 else None


def bilinear_resize(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resampling with source position (i + 0.5) * scale - 0.5,
    clamped at the edges."""
    def source(n: int, out: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.clip((np.arange(out) + 0.5) * (n / out) - 0.5, 0, n - 1)
        first = np.floor(at).astype(int)
        return first, np.minimum(first + 1, n - 1), at - first

    (y0, y1, wy), (x0, x1, wx) = source(image.shape[0], height), source(image.shape[1], width)
    across = image[:, x0] * (1 - wx) + image[:, x1] * wx
    return across[y0] * (1 - wy)[:, None] + across[y1] * wy[:, None]
