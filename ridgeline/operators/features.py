"""Feature transforms for mixed tables: calendar parts and their one-hot
vectors, a least-squares time trend, one-hot factors and tag indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_hot(index: Column, size: int) -> Column:
    """Indicator array of ``size`` entries with 1 at ``index`` (from 0); a
    null index gives all zeros."""
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.when(i == index, F.lit(1)).otherwise(F.lit(0)))


def calendar_columns(ts: str) -> dict[str, Column]:
    """Hour, weekday (Monday = 0) and month of a wall-clock timestamp, with
    one-hot weekday and month vectors."""
    t = F.col(ts)
    weekday = F.weekday(t)
    month = F.month(t)
    return {
        "hour": F.hour(t).cast("int"),
        "weekday": weekday.cast("int"),
        "month": month.cast("int"),
        "weekday_onehot": one_hot(weekday, 7),
        "month_onehot": one_hot(month - 1, 12),
    }


def epoch_seconds(ts: str) -> Column:
    """Seconds since 1970-01-01 of a wall-clock (time-zone free) timestamp."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts})") / F.lit(1e6)


def fit_time_trend(df: DataFrame, t: Column, y: str) -> tuple[float, float]:
    """Least-squares slope and intercept of y on t over rows with both; all
    equal times give slope 0 and the mean target."""
    both = df.select(t.alias("__t"), F.col(y).cast("double").alias("__y")).filter(
        F.col("__t").isNotNull() & F.col("__y").isNotNull())
    row = both.agg(F.covar_pop("__t", "__y").alias("c"), F.var_pop("__t").alias("v"),
                   F.avg("__t").alias("mt"), F.avg("__y").alias("my")).first()
    if row["v"] is None:
        return 0.0, None
    if row["v"] == 0:
        return 0.0, row["my"]
    slope = row["c"] / row["v"]
    return slope, row["my"] - slope * row["mt"]


def one_hot_factor(df: DataFrame, col: str, out: str) -> DataFrame:
    """Append ``out``: one indicator per distinct non-null value of ``col`` in
    code-point order, 1 for the row's own value; a null gives all zeros.

    The categories are numbered in a table that is joined, so their number has no
    limit but the length of the vectors themselves."""
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    size = values.count()
    if not size:
        return df.withColumn(out, F.array().cast("array<int>"))
    # A category's number is how many categories come before it.
    order = values.orderBy(col).rdd.map(lambda r: r[0]).zipWithIndex().toDF(f"{col} string, __index bigint")
    return df.join(order, col, "left").withColumn(out, one_hot(F.col("__index"), size)).drop("__index")


def tag_indicators(df: DataFrame, tags_col: str, vocabulary: Sequence[str], prefix: str = "tag_") -> DataFrame:
    """One 0/1 column per tag of a sorted vocabulary, 1 when the row's tag set
    contains it."""
    return df.withColumns({
        f"{prefix}{v}": F.coalesce(F.array_contains(F.col(tags_col), F.lit(v)).cast("int"), F.lit(0))
        for v in vocabulary
    })
