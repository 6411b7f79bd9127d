"""Models refitted as rows arrive, and what each would have scored live."""

from __future__ import annotations

from datetime import date, timedelta
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.probability import binary_log_loss_term
from ridgeline.operators import linear
from ridgeline.session import cut_lineage, scratch_path
from ridgeline.sources import model_store
from ridgeline.sources.tables import FEATURES, read_distinct

MODEL = "weekly"
#: Weeks count from the Monday before the first day of 1970.
_MONDAY = date(1969, 12, 29)


def week_number(moment: str) -> F.Column:
    """Weeks since a fixed Monday, 00:00 UTC, whatever the session's time zone."""
    return F.floor((F.unix_micros(moment) + 3 * 86_400_000_000) / (7 * 86_400_000_000)).cast("int")


def weekly_retrain(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit a logistic model each week on all rows loaded before, and score the week's rows with it.

    Each version goes with its training means to the model store in ``out_dir`` (by
    default a new folder under the checkpoint folder), and the week is scored by the
    version read back from there. A week has no losses when the rows before it lack a class.
    """
    path = out_dir or scratch_path(spark, f"weekly-models-{uuid4().hex}")
    train = read_distinct(spark, data_dir, "train_rows").select("row_id", *FEATURES, "target", "loaded_at")
    rows = cut_lineage(train.withColumn("week", week_number("loaded_at")))
    sums = rows.groupBy("week").agg(
        F.count(F.lit(1)).alias("n"), F.sum("target").alias("positives"),
        *(F.sum(f).alias(f) for f in FEATURES), *(F.count(f).alias(f"n_{f}") for f in FEATURES),
    ).orderBy("week").toPandas()
    weeks = sums["week"].tolist()
    # Totals of all earlier weeks; one row per week comes to the driver.
    before = sums.drop(columns="week").fillna(0).astype(float).cumsum().shift(1, fill_value=0.0)
    means = before[FEATURES].to_numpy() / np.maximum(before[[f"n_{f}" for f in FEATURES]].to_numpy(), 1)
    fitted, positives = before["n"].to_numpy(), before["positives"].to_numpy()

    views = {
        i: linear.View(lambda parts, week=week: parts < week, means[i])
        for i, week in enumerate(weeks) if 0 < positives[i] < fitted[i]
    }
    weights = linear.fit_views(rows, FEATURES, "target", F.col("week"), views) if views else {}
    starts = [_MONDAY + timedelta(weeks=week) for week in weeks]
    model_store.add_versions(spark, path, [
        model_store.version(MODEL, starts[i], fitted[i], positives[i] / fitted[i], FEATURES, means[i], w) for i, w in weights.items()
    ])

    known = spark.createDataFrame([(w, s, int(n)) for w, s, n in zip(weeks, starts, fitted, strict=True)], "week int, week_start date, fitted_before long")
    versions = model_store.read_versions(spark, path, MODEL).drop("name", "features", "fitted_rows")
    beside = known.join(versions, known["week_start"] == versions["as_of"], "left")
    scored = rows.join(F.broadcast(beside), "week").withColumn("probability", model_store.stored_probability(FEATURES))
    return scored.groupBy("week_start").agg(
        F.first("fitted_before").alias("fitted_rows"), F.count(F.lit(1)).alias("scored_rows"),
        *(F.avg(F.when(F.col("as_of").isNotNull(), binary_log_loss_term("target", p))).alias(name)
          for p, name in (("probability", "log_loss"), ("positive_share", "prior_log_loss"))),
    )
