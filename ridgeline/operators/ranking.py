"""Distributed ranks, exact seeded cuts and running totals.

Spark has no row order, and a window without ``partitionBy`` runs in a single
task. These helpers give exact global ranks and running sums without that:

* the sort key is cut into buckets whose boundaries come from a small random
  sample (or, for a uniform hash, from its top bits). They only decide how even
  the buckets are, never a rank;
* each bucket is counted (a small table: groups x buckets rows);
* the running totals of that small table are broadcast back, and a window
  partitioned by bucket adds the rank within the bucket.

Bucket count follows the row count, so a bucket holds at most a few hundred
thousand rows at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.hashing import hash32

TARGET_BUCKET_ROWS = 250_000
MAX_BUCKETS = 1 << 20
#: Sampled rows for each bucket.
SAMPLED = 16


def _n_buckets(n_rows: int, target_rows: int = TARGET_BUCKET_ROWS) -> int:
    return int(min(MAX_BUCKETS, max(1, math.ceil(n_rows / target_rows))))


def add_quantile_buckets(df: DataFrame, cols: Sequence[str], n_rows: int, suffix: str = "__bucket",
                         target_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """Add ``<col><suffix>`` bucket numbers, monotone in each column's value.

    Uses one Bucketizer over all columns (binary search on the JVM side);
    nulls go to an extra bucket that callers filter out."""
    nb = _n_buckets(n_rows, target_rows)
    if nb <= 1:
        return df.withColumns({f"{c}{suffix}": F.lit(0.0) for c in cols})
    sample = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).sample(min(1.0, SAMPLED * nb / n_rows), seed=1).toPandas()
    splits = []
    for c in cols:
        values = sample[c].to_numpy(float)
        values = np.sort(values[np.isfinite(values)])
        bounds = np.unique(values[np.arange(1, nb) * len(values) // nb]) if len(values) else values
        splits.append([-math.inf, *bounds.tolist(), math.inf])
    casted = df.withColumns({f"{c}__dbl": F.col(c).cast("double") for c in cols})
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=[f"{c}__dbl" for c in cols],
        outputCols=[f"{c}{suffix}" for c in cols],
        handleInvalid="keep",
    )
    return bucketizer.transform(casted).drop(*[f"{c}__dbl" for c in cols])


def _offsets_frame(spark, counts: list, group_cols: Sequence[str], bucket_col: str, count_cols: Sequence[str]):
    """Running totals (exclusive) of per-bucket counts within each group."""
    running: dict[tuple, list[float]] = {}
    rows = []
    for r in sorted(counts, key=lambda r: (tuple(r[g] for g in group_cols), r[bucket_col])):
        g = tuple(r[g] for g in group_cols)
        acc = running.setdefault(g, [0] * len(count_cols))
        rows.append(tuple(g) + (r[bucket_col],) + tuple(acc))
        for i, c in enumerate(count_cols):
            acc[i] += r[c] or 0
    from pyspark.sql import types as T

    fields = []
    for g in group_cols:
        fields.append(T.StructField(g, _infer_type(counts, g)))
    fields.append(T.StructField(bucket_col, T.DoubleType()))
    for c in count_cols:
        fields.append(T.StructField(f"{c}__before", T.DoubleType() if _is_float(counts, c) else T.LongType()))
    return spark.createDataFrame(rows, T.StructType(fields))


def _is_float(rows, c) -> bool:
    return any(isinstance(r[c], float) for r in rows)


def _infer_type(rows, c):
    from pyspark.sql import types as T

    for r in rows:
        v = r[c]
        if v is None:
            continue
        if isinstance(v, bool):
            return T.BooleanType()
        if isinstance(v, int):
            return T.LongType()
        if isinstance(v, float):
            return T.DoubleType()
        return T.StringType()
    return T.StringType()


def global_rank(df: DataFrame, order_cols: Sequence[str], partition_cols: Sequence[str] = (),
                rank_col: str = "rank", n_rows: int | None = None) -> DataFrame:
    """Exact 1-based rank by ``order_cols`` (ascending, unique per partition
    group) within each ``partition_cols`` group, without a single-task window.

    The first order column decides the bucket; the rest break ties."""
    spark = df.sparkSession
    lead = order_cols[0]
    if n_rows is None:
        n_rows = df.count()
    bucketed = add_quantile_buckets(df, [lead], n_rows, suffix="__rb")
    bcol = f"{lead}__rb"
    counts = bucketed.groupBy(*partition_cols, bcol).agg(F.count(F.lit(1)).alias("n")).collect()
    if not counts:
        return bucketed.drop(bcol).withColumn(rank_col, F.lit(None).cast("long"))
    offsets = _offsets_frame(spark, counts, partition_cols, bcol, ["n"])
    w = Window.partitionBy(*partition_cols, bcol).orderBy(*order_cols)
    joined = bucketed.join(F.broadcast(offsets), [*partition_cols, bcol], "left")
    out = joined.withColumn(rank_col, (F.col("n__before") + F.row_number().over(w)).cast("long"))
    return out.drop(bcol, "n__before")


def exact_hash_cut(df: DataFrame, key_cols: Sequence[str], k: int, seed: int, flag: str = "selected",
                   n_rows: int | None = None) -> DataFrame:
    """Flag exactly ``k`` rows: the k least by (h(seed, key), key).

    Rows are counted per top-bits bucket of the hash (a small histogram);
    buckets wholly below the cut are selected and wholly above are not,
    with no shuffle; only the one boundary bucket is ranked by a window.
    The same seed gives the same rows whatever the partitioning."""
    if n_rows is None:
        n_rows = df.count()
    bits = 0 if n_rows <= 2 * TARGET_BUCKET_ROWS else min(16, math.ceil(math.log2(n_rows / TARGET_BUCKET_ROWS)))
    hashed = df.withColumn("__h", hash32(seed, *key_cols))
    hashed = hashed.withColumn("__hb", F.shiftright(F.col("__h"), 32 - bits) if bits else F.lit(0).cast("bigint"))
    if k <= 0:
        return hashed.drop("__h", "__hb").withColumn(flag, F.lit(False))
    if k >= n_rows:
        return hashed.drop("__h", "__hb").withColumn(flag, F.lit(True))
    hist = sorted((r["__hb"], r["n"]) for r in hashed.groupBy("__hb").agg(F.count(F.lit(1)).alias("n")).collect())
    before = 0
    boundary, need = hist[-1][0], k
    for b, n in hist:
        if before + n >= k:
            boundary, need = b, k - before
            break
        before += n
    outer = hashed.filter(F.col("__hb") != boundary).withColumn(flag, F.col("__hb") < F.lit(boundary))
    w = Window.partitionBy("__hb").orderBy("__h", *key_cols)
    inner = (
        hashed.filter(F.col("__hb") == boundary)
        .withColumn("__rn", F.row_number().over(w))
        .withColumn(flag, F.col("__rn") <= F.lit(need))
        .drop("__rn")
    )
    return outer.unionByName(inner).drop("__h", "__hb")


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str],
                   n_rows: int | None = None, descending: bool = False) -> DataFrame:
    """Add ``<c>__below``: the sum of ``c`` over rows of the same group whose
    ``order_col`` is strictly smaller (strictly larger when descending).

    ``df`` must hold one row per distinct (group, order value)."""
    spark = df.sparkSession
    if n_rows is None:
        n_rows = df.count()
    sign_col = "__ord"
    base = df.withColumn(sign_col, -F.col(order_col).cast("double") if descending else F.col(order_col).cast("double"))
    bucketed = add_quantile_buckets(base, [sign_col], n_rows, suffix="__b")
    bcol = f"{sign_col}__b"
    totals = bucketed.groupBy(*group_cols, bcol).agg(*[F.sum(c).alias(c) for c in sum_cols]).collect()
    if not totals:
        return df.withColumns({f"{c}__below": F.lit(0) for c in sum_cols})
    offsets = _offsets_frame(spark, totals, group_cols, bcol, list(sum_cols))
    w = Window.partitionBy(*group_cols, bcol).orderBy(sign_col).rowsBetween(Window.unboundedPreceding, -1)
    joined = bucketed.join(F.broadcast(offsets), [*group_cols, bcol], "left")
    out = joined.withColumns(
        {f"{c}__below": F.col(f"{c}__before") + F.coalesce(F.sum(c).over(w), F.lit(0)) for c in sum_cols}
    )
    return out.drop(bcol, sign_col, *[f"{c}__before" for c in sum_cols])
