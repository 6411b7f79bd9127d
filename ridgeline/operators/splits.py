"""Reproducible splits: chunks in file order, seeded random holdouts with
exact sizes, per-chunk three-way parts, alternating positions and unshuffled
stratified folds.

File order is the order of the key (``row_id`` is the line number of the
delivered file). Random choices use the seeded hash, so the same seed gives the
same split on any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.hashing import hash32
from ridgeline.operators.ranking import exact_hash_cut, global_rank

DEFAULT_SEED = 42


def ceil_fraction(fraction: float, n: int) -> int:
    """ceil(f * n) in exact arithmetic, f taken as its decimal literal."""
    f = Fraction(str(fraction))
    return -((-f.numerator * n) // f.denominator)


def floor_fraction(fraction: float, n: int) -> int:
    f = Fraction(str(fraction))
    return (f.numerator * n) // f.denominator


def chunk_assign(df: DataFrame, key: str = "row_id", size: int = 15_000, n_rows: int | None = None) -> DataFrame:
    """Consecutive chunks of ``size`` rows in key order; the last may be short.

    Adds ``chunk_id`` (from 0) and ``chunk_rows``. ``df`` must be distinct on key."""
    if n_rows is None:
        n_rows = df.count()
    ranked = global_rank(df, [key], rank_col="__r", n_rows=n_rows)
    chunk = F.floor((F.col("__r") - 1) / F.lit(size)).cast("bigint")
    return (
        ranked.withColumn("chunk_id", chunk)
        .withColumn("chunk_rows", F.least(F.lit(size), F.lit(n_rows) - F.col("chunk_id") * F.lit(size)).cast("bigint"))
        .drop("__r")
    )


def holdout_count(df: DataFrame, key_cols: Sequence[str], k: int, seed: int = DEFAULT_SEED,
                  n_rows: int | None = None, labels: tuple[str, str] = ("holdout", "train"),
                  split_col: str = "split") -> DataFrame:
    """Exactly ``k`` seeded random rows get ``labels[0]``, the rest ``labels[1]``."""
    flagged = exact_hash_cut(df, key_cols, k, seed, flag="__sel", n_rows=n_rows)
    return flagged.withColumn(split_col, F.when(F.col("__sel"), F.lit(labels[0])).otherwise(F.lit(labels[1]))).drop("__sel")


def holdout_fraction(df: DataFrame, key_cols: Sequence[str], fraction: float = 0.25, seed: int = DEFAULT_SEED,
                     n_rows: int | None = None, round_up: bool = True,
                     labels: tuple[str, str] = ("holdout", "train"), split_col: str = "split") -> DataFrame:
    """A seeded random ``fraction`` of rows (rounded up, or down) is held out."""
    if n_rows is None:
        n_rows = df.count()
    k = ceil_fraction(fraction, n_rows) if round_up else floor_fraction(fraction, n_rows)
    return holdout_count(df, key_cols, k, seed, n_rows=n_rows, labels=labels, split_col=split_col)


def three_way_split(chunked: DataFrame, key: str = "row_id", seed: int = DEFAULT_SEED,
                    test_fraction: float = 0.15, train_fraction: float = 0.8) -> DataFrame:
    """Within each chunk of m rows, ceil(0.15 m) seeded random rows are 'test';
    of the other r rows, int(0.8 r) are 'train' and the rest 'calibrate'.

    A chunk is bounded (15,000 or 1,000 rows), so a window per chunk is safe."""
    tf = Fraction(str(test_fraction))
    rf = Fraction(str(train_fraction))
    w = Window.partitionBy("chunk_id").orderBy("__h", key)
    m = F.col("chunk_rows")
    n_test = F.floor((m * F.lit(tf.numerator) + F.lit(tf.denominator - 1)) / F.lit(tf.denominator))
    n_train = F.floor((m - n_test) * F.lit(rf.numerator) / F.lit(rf.denominator))
    rn = F.row_number().over(w)
    return (
        chunked.withColumn("__h", hash32(seed, key))
        .withColumn("__rn", rn)
        .withColumn(
            "part",
            F.when(F.col("__rn") <= n_test, F.lit("test"))
            .when(F.col("__rn") <= n_test + n_train, F.lit("train"))
            .otherwise(F.lit("calibrate")),
        )
        .drop("__h", "__rn")
    )


def alternating_split(df: DataFrame, key: str = "row_id", n_rows: int | None = None) -> DataFrame:
    """Even file positions (0, 2, ...) train, odd positions test."""
    ranked = global_rank(df, [key], rank_col="__r", n_rows=n_rows)
    return ranked.withColumn(
        "split", F.when(F.pmod(F.col("__r") - 1, F.lit(2)) == 0, F.lit("train")).otherwise(F.lit("test"))
    ).drop("__r")


def _fold_of_rank(r: Column, c: Column, k: int) -> Column:
    """Block number of 0-based position r among c rows cut into k blocks, the
    first c mod k blocks one row larger."""
    q = F.floor(c / F.lit(k))
    rem = c - q * F.lit(k)
    big = rem * (q + 1)
    return F.when(r < big, F.floor(r / (q + 1))).otherwise(rem + F.floor((r - big) / q)).cast("int")


def stratified_folds(df: DataFrame, key: str = "row_id", label: str = "target", k: int = 3,
                     n_rows: int | None = None, fold_col: str = "fold") -> DataFrame:
    """Unshuffled stratified folds: within each class, rows in key order are cut
    into k contiguous blocks, earlier blocks one larger when sizes differ."""
    ranked = global_rank(df, [key], partition_cols=[label], rank_col="__r", n_rows=n_rows)
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__c"))
    joined = ranked.join(F.broadcast(counts), [label], "left")
    return joined.withColumn(fold_col, _fold_of_rank(F.col("__r") - 1, F.col("__c"), k)).drop("__r", "__c")
