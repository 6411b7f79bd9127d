"""Feature scalers fitted on training rows and applied to any table.

A fit is one aggregate pass that returns a small parameter table (one entry
per feature); applying it is a projection with the parameters inlined as
literals, so it stays inside whole-stage code generation with no join.
Quantiles are exact: a sample bounds each target rank, then the values inside
the bounds are counted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.ranking import running_totals
from ridgeline.session import persist

#: Rows that tell about where in a column its quantiles are.
SAMPLED_ROWS = 100_000


def fit_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Mean of each column's non-null values."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute(df: DataFrame, cols: Sequence[str], means: dict[str, float | None]) -> DataFrame:
    """Replace nulls by the given means (a column without a mean stays null)."""
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")) for c in cols}
    )


def fit_standard(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(mean, population std) per feature; a zero std counts as 1."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    out = {}
    for c in cols:
        s = row[f"{c}__s"]
        out[c] = (row[f"{c}__m"], 1.0 if (s is None or s == 0) else s)
    return out


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(min, range) per feature; a zero range counts as 1."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    row = df.agg(*aggs).first()
    out = {}
    for c in cols:
        lo, hi = row[f"{c}__lo"], row[f"{c}__hi"]
        rng = None if lo is None else hi - lo
        out[c] = (lo, 1.0 if (rng is None or rng == 0) else rng)
    return out


def fit_maxabs(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(0, max |x|) per feature; a zero maximum counts as 1."""
    row = df.agg(*[F.max(F.abs(c)).alias(c) for c in cols]).first()
    return {c: (0.0, 1.0 if (row[c] is None or row[c] == 0) else row[c]) for c in cols}


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact linear-interpolation quantiles (position (n - 1) p, from 0) of
    each column's non-null values.

    A bounded random sample bounds the two order statistics that each quantile
    needs. The values inside the bounds are then counted per distinct value, and
    running totals tell which value stands at each position, so a value that fills
    most of a column is one row. The sample only decides how many values are
    counted: bounds that miss a position are widened to the column's range."""
    df = persist(df.select(*(F.col(c).cast("double").alias(c) for c in cols)))
    known = df.agg(F.count(F.lit(1)).alias("__rows"), *(F.struct(F.count(c).alias("n"), F.min(c).alias("min"), F.max(c).alias("max")).alias(c) for c in cols)).first()
    wanted = {(c, i): (known[c]["n"] - 1) * p for c in cols if known[c]["n"] for i, p in enumerate(probs)}
    sample = df.sample(min(1.0, SAMPLED_ROWS / max(1, known["__rows"])), seed=1).toPandas()
    bounds = {}
    for c in {c for c, _ in wanted}:
        values = np.sort(sample[c].dropna().to_numpy(float))
        for i, p in enumerate(probs):
            middle, margin = p * (len(values) - 1), 5 * math.sqrt(p * (1 - p) * len(values)) + 2
            low, high = math.floor(middle - margin), math.ceil(middle + margin)
            bounds[c, i] = (float(values[low]) if low >= 0 else known[c]["min"], float(values[high]) if high < len(values) else known[c]["max"])
    found = _order_statistics(df, wanted, bounds)
    missed = {key: pos for key, pos in wanted.items() if key not in found}
    if missed:
        found |= _order_statistics(df, missed, {key: (known[key[0]]["min"], known[key[0]]["max"]) for key in missed})
    df.unpersist()
    return {c: [found.get((c, i)) for i in range(len(probs))] for c in cols}


def _order_statistics(df: DataFrame, wanted: dict, bounds: dict) -> dict[tuple[str, int], float]:
    """The interpolated value at each position of ``wanted`` that lies within its bounds."""
    keys = list(wanted)
    if not keys:
        return {}
    values = [F.col(c).cast("double") for c, _ in keys]
    below = df.agg(*(F.count_if(x < bounds[key][0]).alias(f"b{j}") for j, (key, x) in enumerate(zip(keys, values)))).first()
    inside = F.array_compact(F.array(*(
        F.when(x.between(*bounds[key]), F.struct(F.lit(j).alias("key"), x.alias("x"))) for j, (key, x) in enumerate(zip(keys, values)))))
    counts = df.select(F.explode(inside).alias("v")).groupBy("v.key", "v.x").agg(F.count(F.lit(1)).alias("n")).persist()
    first = [math.floor(wanted[key]) - below[j] for j, key in enumerate(keys)]
    start = F.get(F.array(*map(F.lit, first)), F.col("key"))
    placed = running_totals(counts, ["key"], "x", ["n"])
    near = placed.filter((F.col("n__below") <= start + 1) & (F.col("n__below") + F.col("n") > start)).collect()
    counts.unpersist()
    found = {}
    for j, key in enumerate(keys):
        part = wanted[key] - math.floor(wanted[key])
        at = {k: r["x"] for r in near if r["key"] == j for k in (first[j], first[j] + 1) if r["n__below"] <= k < r["n__below"] + r["n"]}
        if first[j] in at and (part == 0 or first[j] + 1 in at):
            found[key] = at[first[j]] + (at.get(first[j] + 1, at[first[j]]) - at[first[j]]) * part
    return found


def fit_robust(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(median, interquartile range) per feature; a zero range counts as 1."""
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    out = {}
    for c in cols:
        q25, med, q75 = q[c]
        iqr = None if q25 is None else q75 - q25
        out[c] = (med, 1.0 if (iqr is None or iqr == 0) else iqr)
    return out


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """q25, median and q75 of each feature in one pass (rank error below
    1/accuracy of the rows), for robust scaling of very large tables."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(c) for c in cols]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("q")) for c in cols])).alias("s")
    )
    return stacked.select(
        F.col("s.feature").alias("feature"),
        F.col("s.q")[0].alias("q25"),
        F.col("s.q")[1].alias("median"),
        F.col("s.q")[2].alias("q75"),
    )


def affine_array(cols: Sequence[str], params: dict[str, tuple[float, float]]) -> Column:
    """Array of (x - shift) / scale in feature order; nulls stay null."""
    parts = []
    for c in cols:
        shift, scale = params[c]
        if shift is None:
            parts.append(F.lit(None).cast("double"))
        else:
            parts.append((F.col(c).cast("double") - F.lit(float(shift))) / F.lit(float(scale)))
    return F.array(*parts)


def affine_columns(df: DataFrame, cols: Sequence[str], params: dict[str, tuple[float, float]]) -> DataFrame:
    """The same transform in place, column by column."""
    out = {}
    for c in cols:
        shift, scale = params[c]
        out[c] = (F.col(c).cast("double") - F.lit(float(shift or 0.0))) / F.lit(float(scale))
    return df.withColumns(out)


SCALERS = {
    "maxabs": fit_maxabs,
    "minmax": fit_minmax,
    "robust": fit_robust,
    "standard": fit_standard,
}


def row_norm(cols: Sequence[str], norm: str) -> Column:
    """The L1, L2 or max-absolute norm of a row's features."""
    xs = [F.col(c).cast("double") for c in cols]
    if norm == "l1":
        total = F.lit(0.0)
        for x in xs:
            total = total + F.abs(x)
        return total
    if norm == "l2":
        total = F.lit(0.0)
        for x in xs:
            total = total + x * x
        return F.sqrt(total)
    if norm == "max":
        return F.greatest(*[F.abs(x) for x in xs])
    raise ValueError(f"unknown norm {norm!r}")


def row_normalize_array(cols: Sequence[str], norm: str | Column) -> Column:
    """Row divided by its norm; an all-zero row stays zero; any null gives null.

    ``norm`` is a norm name, or a column already holding the row's norm
    (cheaper when several outputs share it)."""
    n = row_norm(cols, norm) if isinstance(norm, str) else norm
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    scaled = F.transform(F.array(*[F.col(c).cast("double") for c in cols]),
                         lambda x: F.when(n == 0, x).otherwise(x / n))
    return F.when(any_null, F.lit(None)).otherwise(scaled)


def row_normalize_columns(df: DataFrame, cols: Sequence[str], norm: str) -> DataFrame:
    n = row_norm(cols, norm)
    df = df.withColumn("__norm", n)
    return df.withColumns(
        {c: F.when(F.col("__norm") == 0, F.col(c).cast("double")).otherwise(F.col(c) / F.col("__norm")) for c in cols}
    ).drop("__norm")


def polynomial_terms(cols: Sequence[str]) -> Column:
    """Bias, linear and all degree-2 terms x_i x_j (i <= j, i then j)."""
    xs = [F.col(c).cast("double") for c in cols]
    terms = [F.lit(1.0)] + xs
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            terms.append(xs[i] * xs[j])
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return F.when(any_null, F.lit(None)).otherwise(F.array(*terms))
