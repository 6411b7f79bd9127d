"""Profiles of labelled pair tables: counts, base rate, id appearances and an
equal-width histogram of appearance counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.probability import binary_entropy


def stack_ids(pairs: DataFrame, left: str = "qid1", right: str = "qid2", out: str = "qid") -> DataFrame:
    """Both id columns stacked into one, in a single scan."""
    return pairs.select(F.explode(F.array(F.col(left), F.col(right))).alias(out))


def id_frequencies(pairs: DataFrame, left: str = "qid1", right: str = "qid2") -> DataFrame:
    """Appearances per question id over both sides (map-side partial counts)."""
    return stack_ids(pairs, left, right).groupBy("qid").agg(F.count(F.lit(1)).alias("appearances"))


def frequency_histogram(freqs: DataFrame, count_col: str = "appearances", bins: int = 50,
                        out_col: str = "questions") -> DataFrame:
    """``bins`` equal-width bins from the least to the largest count, the last
    closed; every bin is returned, empty ones with 0. When all counts are
    equal, the range is widened by 0.5 each way."""
    spark = freqs.sparkSession
    stats = freqs.agg(F.min(count_col).alias("lo"), F.max(count_col).alias("hi")).first()
    if stats["lo"] is None:
        spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
        return spine.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias(out_col))
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    c = F.col(count_col).cast("double")
    guess = F.floor((c - F.lit(lo)) / F.lit(width)) + 1

    def lower_of(b):
        return F.lit(lo) + (b - 1) * F.lit(width)

    # Correct a guess that floating division put one bin off the stated bounds.
    fixed = (
        F.when(c < lower_of(guess), guess - 1)
        .when(c >= lower_of(guess + 1), guess + 1)
        .otherwise(guess)
    )
    binned = freqs.select(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(out_col))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        spine.join(F.broadcast(counts), ["bin"], "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce(F.col(out_col), F.lit(0)).cast("bigint").alias(out_col),
        )
    )


def pair_profile(pairs: DataFrame, label: str = "is_duplicate") -> DataFrame:
    """One-row profile of distinct pairs: count, positive percentage, distinct
    and repeated ids, the busiest id's count and the base-rate log loss."""
    spark = pairs.sparkSession
    base = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.col(label).cast("double")).alias("p")).first()
    ids = id_frequencies(pairs).agg(
        F.count(F.lit(1)).alias("distinct_qids"),
        F.count_if(F.col("appearances") > 1).alias("repeated_qids"),
        F.max("appearances").alias("max_appearances"),
    ).first()
    p = base["p"]
    row = (
        int(base["pairs"]),
        p,
        int(ids["distinct_qids"]),
        int(ids["repeated_qids"]),
        int(ids["max_appearances"]) if ids["max_appearances"] is not None else None,
        binary_entropy(p) if p is not None else None,
    )
    out = spark.createDataFrame(
        [row], "pairs bigint, p double, distinct_qids bigint, repeated_qids bigint, max_appearances bigint, prior_log_loss double"
    )
    return out.select(
        "pairs",
        F.bround(F.col("p") * 100.0, 2).alias("positive_pct"),
        "distinct_qids",
        "repeated_qids",
        "max_appearances",
        "prior_log_loss",
    )
