"""A search over scalings, models and settings that spends most rows on the best of them."""

from __future__ import annotations

from datetime import timedelta
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.hashing import hash_uniform
from ridgeline.functions.probability import binary_log_loss_term, sigmoid
from ridgeline.operators import linear
from ridgeline.session import cut_lineage, scratch_path
from ridgeline.sources import model_store
from ridgeline.sources.tables import FEATURES, read_distinct

MODEL = "search"
SCALINGS, STRENGTHS, WEIGHTINGS, SMOOTHINGS = ("none", "standard", "minmax", "maxabs"), (0.01, 1.0, 100.0), ("none", "balanced"), (1e-9, 1e-2, 1.0)
_PARTS = 1_000_000


def candidates() -> dict[str, tuple]:
    """Logistic models by scaling, C and class weights, and naive Bayes with one variance per feature by its smoothing."""
    logistic = {f"logistic,{s},C={c:g},weights={w}": ("logistic", s, c, w) for s in SCALINGS for c in STRENGTHS for w in WEIGHTINGS}
    return logistic | {f"bayes,smoothing={s:g}": ("bayes", s) for s in SMOOTHINGS}


def _scaling(name: str, stats: dict) -> tuple[np.ndarray, np.ndarray]:
    """What is taken off each feature, and what it is then divided by."""
    mean, std, low, high = (np.array([stats[f"{kind}_{f}"] or 0.0 for f in FEATURES], float) for kind in ("avg", "std", "min", "max"))
    zero = np.zeros(len(FEATURES))
    shift, scale = {
        "none": (zero, zero + 1), "standard": (mean, std), "minmax": (low, high - low), "maxabs": (zero, np.maximum(np.abs(low), np.abs(high))),
    }[name]
    return shift, np.where(scale > 0, scale, 1.0)


def _bayes_weights(rows: DataFrame, smoothings: list[float]) -> list[np.ndarray]:
    """Log odds of naive Bayes are linear when both classes share their variances."""
    moments = (f(x).alias(f"{n}_{x}") for n, f in (("avg", F.avg), ("var", F.var_pop)) for x in FEATURES)
    found = rows.groupBy("target").agg(F.count(F.lit(1)).alias("n"), *moments).orderBy("target").toPandas()
    if len(found) < 2:
        return [np.zeros(len(FEATURES) + 1) for _ in smoothings]
    n, mean, var = found["n"].to_numpy(float), found[[f"avg_{f}" for f in FEATURES]].to_numpy(), found[[f"var_{f}" for f in FEATURES]].to_numpy()
    pooled = n @ var / n.sum()
    weights = []
    for smoothing in smoothings:
        spread = pooled + smoothing * pooled.max() + 1e-300
        weights.append(np.append((mean[1] - mean[0]) / spread, np.log(n[1] / n[0]) - ((mean[1] ** 2 - mean[0] ** 2) / spread).sum() / 2))
    return weights


def model_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shares: tuple[float, ...] = (1 / 9, 1 / 3, 1.0), holdout: float = 0.25,
) -> DataFrame:
    """Leaderboard of all candidates by log loss on held-out rows.

    The search runs in rounds, one for each of ``shares``. All candidates start on a
    small random share of the fitting rows, and the best third of each round goes on to
    the next share. With the default shares every round costs as many rows as three
    candidates on the whole table. The best model of the last round goes to the model
    store in ``out_dir`` (by default a new folder under the checkpoint folder).
    """
    train = read_distinct(spark, data_dir, "train_rows").select("row_id", *FEATURES, "target", "loaded_at")
    split = cut_lineage(train.withColumn("held_out", hash_uniform(41, "row_id") < holdout).withColumn("part", (hash_uniform(43, "row_id") * _PARTS).cast("long")))
    fitting = split.filter("not held_out")
    kinds = (("avg", F.avg), ("std", F.stddev_pop), ("min", F.min), ("max", F.max))
    stats = fitting.agg(F.max("loaded_at").alias("newest"), F.avg("target").alias("share"), *(f(x).alias(f"{n}_{x}") for n, f in kinds for x in FEATURES)).first().asDict()
    means = np.array([stats[f"avg_{f}"] or 0.0 for f in FEATURES])
    filled = {f: F.coalesce(f, F.lit(float(mean))) for f, mean in zip(FEATURES, means, strict=True)}
    fitting, held = fitting.withColumns(filled), split.filter("held_out").select("target", F.array(*filled.values()).alias("x"))
    balanced = tuple(0.5 / p if p else 1.0 for p in (1 - stats["share"], stats["share"]))

    left, board, weights = candidates(), {}, {}
    for turn, share in enumerate(shares):
        limit = int(share * _PARTS)
        rows = fitting.filter(F.col("part") < limit)
        views, scalings = {}, {}
        for name, (kind, *setting) in left.items():
            if kind == "logistic":
                scalings[name] = shift, scale = _scaling(setting[0], stats)
                views[name] = linear.View(
                    lambda parts: parts >= 0, means, lambda x, shift=shift, scale=scale: (x - shift) / scale,
                    balanced if setting[2] == "balanced" else (1.0, 1.0), setting[1],
                )
        # Weights are turned into those of unscaled features, so every model is stored and applied alike.
        for name, w in (linear.fit_views(rows, FEATURES, "target", F.col("part"), views) if views else {}).items():
            shift, scale = scalings[name]
            weights[name] = np.append(w[:-1] / scale, w[-1] - (w[:-1] * shift / scale).sum())
        bayes = [name for name, setting in left.items() if setting[0] == "bayes"]
        if bayes:
            weights |= dict(zip(bayes, _bayes_weights(rows, [left[name][1] for name in bayes]), strict=True))

        def loss(w: np.ndarray):
            slopes = F.array(*map(F.lit, w[:-1].tolist()))
            margin = F.aggregate(F.zip_with("x", slopes, lambda a, b: a * b), F.lit(float(w[-1])), lambda total, v: total + v)
            return F.avg(binary_log_loss_term("target", sigmoid(margin)))

        losses = held.agg(*(loss(weights[name]).alias(str(i)) for i, name in enumerate(left))).first()
        fitted = rows.count()
        board |= {name: (turn + 1, fitted, losses[i]) for i, name in enumerate(left)}
        ranked = sorted(left, key=lambda name: (board[name][2] if board[name][2] is not None else np.inf))
        best = ranked[0]
        left = {name: left[name] for name in ranked[: -(-len(ranked) // 3)]}

    path = out_dir or scratch_path(spark, f"searched-models-{uuid4().hex}")
    as_of = stats["newest"].date() + timedelta(days=1)
    model_store.add_versions(spark, path, [model_store.version(MODEL, as_of, board[best][1], stats["share"], FEATURES, means, weights[best])])
    result = [(name, *place, name == best) for name, place in board.items()]
    return spark.createDataFrame(result, "candidate string, last_round int, fitted_rows long, log_loss double, is_best boolean")
