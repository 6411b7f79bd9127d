"""Calibration, ensemble and model-comparison jobs over the tabular rows.

Every job fits several models at once where it can: chunk members, fold
models, sweep candidates and learning-curve sizes are groups of one grouped
fit, not separate Spark jobs per model.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.hashing import hash_uniform
from ridgeline.functions.probability import binary_log_loss_term
from ridgeline.operators import calibration, chunk_members, full_trees, linear, metrics, naive_bayes, ranking, scaling, selection, splits, trees
from ridgeline.operators.ensemble import hard_vote_columns, soft_vote_columns
from ridgeline.plans.models import fit_logistic, grid_search, load_imputed
from ridgeline.session import cut_lineage, persist
from ridgeline.sources import files
from ridgeline.sources.tables import FEATURES, read_distinct

SUCCESS_LOG_LOSS = 0.69


def sigmoid_calibration(spark: SparkSession, data_dir: str, size: int = 15_000) -> DataFrame:
    """Per chunk, Platt's map of the stand-in score feature1 to the target."""
    train = read_distinct(spark, data_dir, "train_rows").select("row_id", "feature1", "target")
    return calibration.chunk_sigmoids(splits.chunk_assign(train, "row_id", size), "feature1", "target")


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_distinct(spark, data_dir, "train_rows").select("row_id", "feature1", "target")
    return calibration.isotonic_fit(train, "feature1", "target")


def chunk_calibrated_ensemble(spark: SparkSession, data_dir: str, size: int = 15_000,
                              out_dir: str | None = None) -> DataFrame:
    """Mean probability of one calibrated naive Bayes member per chunk of training rows."""
    train, score, _ = load_imputed(spark, data_dir)
    members = cut_lineage(chunk_members.fit_members(splits.chunk_assign(train, "row_id", size), FEATURES))
    result = chunk_members.mean_vote(score, members, FEATURES)
    if out_dir:
        files.write_class_probabilities(result, os.path.join(out_dir, "class_probabilities"))
        members.select("chunk_id", "calibrated", "test_log_loss").write.mode("overwrite").parquet(os.path.join(out_dir, "members"))
    return result


def calibrated_nb(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    train, score, _ = load_imputed(spark, data_dir)
    n = train.count()
    split = persist(splits.holdout_count(train, ["row_id"], n - splits.floor_fraction(0.8, n), seed, n_rows=n,
                                         labels=("calibrate", "fit")))
    params = naive_bayes.fit_gaussian(split.filter(F.col("split") == "fit"), FEATURES, "target")
    cal = naive_bayes.score_gaussian(split.filter(F.col("split") == "calibrate"), params, FEATURES, out="f")
    a, b, _, _, ok = calibration.fit_sigmoid(cal, [], "f", "target")[()]
    scored = naive_bayes.score_gaussian(score, params, FEATURES, out="f")
    prob = calibration.calibrated_or_raw(F.col("f"), F.lit(a).cast("double"), F.lit(b).cast("double"))
    return scored.select("t_id", prob.alias("probability"))


def cv_calibration(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per fold: linear SVC margins fitted on the other folds, a sigmoid map
    fitted on the fold; scoring rows get the mean calibrated P(1)."""
    train, score, _ = load_imputed(spark, data_dir)
    folded = persist(splits.stratified_folds(train, "row_id", "target", k))
    views = {(fold,): linear.View(lambda parts, fold=fold: parts != fold, np.zeros(len(FEATURES))) for fold in range(k)}
    coefs = linear.fit_views(folded, FEATURES, "target", F.col("fold"), views, "squared_hinge")
    margins = None
    for (model,), w in coefs.items():
        part = folded.filter(F.col("fold") == model).select(
            "row_id", "target", F.lit(model).alias("model"), linear.margin(FEATURES, w[:-1], w[-1]).alias("f"))
        margins = part if margins is None else margins.unionByName(part)
    fits = calibration.fit_sigmoid(margins, ["model"], "f", "target")
    probs = []
    for (model,), w in coefs.items():
        a, b = fits[(model,)][0], fits[(model,)][1]
        probs.append(calibration.sigmoid(a, b, linear.margin(FEATURES, w[:-1], w[-1])))
    mean_p = probs[0]
    for p in probs[1:]:
        mean_p = mean_p + p
    return score.select("t_id", (mean_p / F.lit(float(len(probs)))).alias("p1"))


def _holdout(train: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    return persist(splits.holdout_fraction(train, ["row_id"], fraction, seed))


def voting_comparison(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    train, _, _ = load_imputed(spark, data_dir, with_score=False)
    split = _holdout(train, 0.33, seed)
    fit_part = split.filter(F.col("split") == "train")
    w = fit_logistic(fit_part)
    forest = full_trees.fit_forest(fit_part, FEATURES, "target", "row_id", seed=seed)
    gnb = naive_bayes.fit_gaussian(fit_part, FEATURES, "target")
    scored = linear.predict_logistic(split, FEATURES, w, out="p_lr")
    scored = full_trees.forest_probability(scored, forest, FEATURES, out="p_rf")
    scored = naive_bayes.score_gaussian(scored, gnb, FEATURES, out="p_gnb")
    probs = [F.col("p_lr"), F.col("p_rf"), F.col("p_gnb")]
    labels = [(p > 0.5).cast("int") for p in probs]
    hard = hard_vote_columns(labels, [1, 1, 1])["pred"]
    soft = soft_vote_columns(probs, [1, 1, 1])["p1"]
    weighted = soft_vote_columns(probs, [2, 1, 1])["p1"]
    long = scored.select(
        "split", "target",
        F.explode(F.array(
            F.struct(F.lit("lr").alias("model"), F.col("p_lr").alias("p"), labels[0].alias("pred")),
            F.struct(F.lit("rf").alias("model"), F.col("p_rf").alias("p"), labels[1].alias("pred")),
            F.struct(F.lit("gnb").alias("model"), F.col("p_gnb").alias("p"), labels[2].alias("pred")),
            F.struct(F.lit("hard").alias("model"), F.lit(None).cast("double").alias("p"), hard.alias("pred")),
            F.struct(F.lit("soft").alias("model"), soft.alias("p"), (soft > 0.5).cast("int").alias("pred")),
            F.struct(F.lit("weighted").alias("model"), weighted.alias("p"), (weighted > 0.5).cast("int").alias("pred")),
        )).alias("m"))
    return long.groupBy(F.col("m.model").alias("model"), "split").agg(
        metrics.accuracy(F.col("target"), F.col("m.pred")).alias("accuracy"),
        F.avg(F.when(F.col("m.p").isNotNull(), binary_log_loss_term("target", "m.p"))).alias("log_loss"),
    )


def baseline_comparison(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    train, _, _ = load_imputed(spark, data_dir, with_score=False)
    split = _holdout(train, 0.33, seed)
    fit_part = split.filter(F.col("split") == "train")
    hold = split.filter(F.col("split") == "holdout")
    w = fit_logistic(fit_part)
    p = fit_part.agg(F.avg(F.col("target").cast("double"))).first()[0]
    majority = 1 if p > 0.5 else 0
    scored = linear.predict_logistic(hold, FEATURES, w, out="p_lr")
    strat = (hash_uniform(seed + 7, "row_id") < F.lit(p)).cast("double")
    unif = (hash_uniform(seed + 8, "row_id") < F.lit(0.5)).cast("int")
    long = scored.select("row_id", "target", F.explode(F.array(
        F.struct(F.lit("lr").alias("model"), F.col("p_lr").alias("p"), (F.col("p_lr") > 0.5).cast("int").alias("pred")),
        F.struct(F.lit("most_frequent").alias("model"), F.lit(float(majority)).alias("p"), F.lit(majority).alias("pred")),
        F.struct(F.lit("prior").alias("model"), F.lit(p).alias("p"), F.lit(majority).alias("pred")),
        F.struct(F.lit("stratified").alias("model"), strat.alias("p"), strat.cast("int").alias("pred")),
        F.struct(F.lit("uniform").alias("model"), F.lit(0.5).alias("p"), unif.alias("pred")),
    )).alias("m")).select("row_id", "target", "m.model", "m.p", "m.pred")
    return metrics.binary_scores(long, ["model"], "target", "p", pred="pred").select(
        "model", "accuracy", "log_loss", "auc")


def learning_curve(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    train, _, _ = load_imputed(spark, data_dir, with_score=False)
    n = train.count()
    split = persist(splits.holdout_fraction(train, ["row_id"], 0.2, seed, n_rows=n, round_up=False))
    rest = split.filter(F.col("split") == "train").withColumn("__h", hash_uniform(seed + 1, "row_id"))
    ranked = ranking.global_rank(rest, ["__h", "row_id"], rank_col="__r")
    fractions = [round(0.1 * i, 1) for i in range(1, 9)]
    sizes = [splits.floor_fraction(f, n) for f in fractions]
    views = {(i,): linear.View(lambda ranks, size=size: ranks <= size, np.zeros(len(FEATURES))) for i, size in enumerate(sizes) if size}
    coefs = linear.fit_views(ranked, FEATURES, "target", F.col("__r"), views)
    hold = split.filter(F.col("split") == "holdout")
    # All models score a row at once. The scores are kept in few parts, as every part reports to the driver each time it is read.
    scores = [F.struct(F.lit(i).alias("size_idx"), (F.lit(1.0) / (F.lit(1.0) + F.exp(-linear.margin(FEATURES, w[:-1], w[-1])))).alias("p")) for (i,), w in coefs.items()]
    scored = hold.select("target", F.explode(F.array(*scores)).alias("s")).select("target", "s.*")
    scored = cut_lineage(scored.coalesce(spark.sparkContext.defaultParallelism))
    res = {r["size_idx"]: r for r in metrics.binary_scores(scored, ["size_idx"], "target", "p").collect()}
    rows = [(fractions[i], sizes[i], res[i]["n_rows"], res[i]["log_loss"], res[i]["auc"]) for i in sorted(res)]
    return spark.createDataFrame(rows, "fraction double, train_count bigint, holdout_count bigint, "
                                       "log_loss double, auc double")


SWEEP = ["none", "maxabs", "minmax", "robust", "standard", "l1", "l2", "max"]


def _transformed(df: DataFrame, name: str, params: dict | None) -> DataFrame:
    if name == "none":
        return df
    if name in scaling.SCALERS:
        return scaling.affine_columns(df, FEATURES, params)
    return scaling.row_normalize_columns(df, FEATURES, name)


def _row_change(name: str, params: dict | None):
    """The same transform for rows held as a NumPy matrix."""
    if name == "none":
        return None
    if name in scaling.SCALERS:
        shift, scale = (np.array([float(params[f][i] or 0.0) for f in FEATURES]) for i in (0, 1))
        return lambda x: (x - shift) / scale
    order = {"l1": 1, "l2": 2, "max": np.inf}[name]

    def normalised(x: np.ndarray) -> np.ndarray:
        norm = np.linalg.norm(x, order, axis=1)[:, None]
        return x / np.where(norm == 0, 1.0, norm)

    return normalised


def transformer_sweep(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    raw = read_distinct(spark, data_dir, "train_rows").select("row_id", *FEATURES, "target")
    n = raw.count()
    k = 13_000 if n >= 52_000 else splits.ceil_fraction(0.25, n)
    split = persist(splits.holdout_count(raw, ["row_id"], k, seed, n_rows=n))
    fit_raw = split.filter(F.col("split") == "train")
    means = scaling.fit_means(fit_raw, FEATURES)
    fit_part = scaling.impute(fit_raw, FEATURES, means)
    # These few rows are read again for every candidate, and every part that is read reports to the driver.
    hold = cut_lineage(scaling.impute(split.filter(F.col("split") == "holdout"), FEATURES, means).repartition(1))
    params = {name: scaling.SCALERS[name](fit_part, FEATURES) for name in SWEEP if name in scaling.SCALERS}
    hold_all = None
    for i, name in enumerate(SWEEP):
        h = _transformed(hold, name, params.get(name)).withColumn("cand", F.lit(i))
        hold_all = h if hold_all is None else hold_all.unionByName(h)
    changes = {(i,): _row_change(name, params.get(name)) for i, name in enumerate(SWEEP)}
    views = {i: linear.View(lambda parts: parts == 0, np.zeros(len(FEATURES)), change) for i, change in changes.items()}
    coefs = linear.fit_views(fit_part, FEATURES, "target", F.lit(0), views)
    cdf = spark.createDataFrame([(i, *[float(v) for v in w]) for (i,), w in coefs.items()],
                                "cand int, " + ", ".join(f"w{j} double" for j in range(len(FEATURES) + 1)))
    m = F.col(f"w{len(FEATURES)}")
    for j, f in enumerate(FEATURES):
        m = m + F.col(f) * F.col(f"w{j}")
    scored = hold_all.join(F.broadcast(cdf), ["cand"]).withColumn("p", F.lit(1.0) / (F.lit(1.0) + F.exp(-m)))
    res = {r["cand"]: r for r in metrics.binary_scores(scored, ["cand"], "target", "p").collect()}
    best = selection.best_index([res[i]["log_loss"] for i in range(len(SWEEP))], higher_is_better=False)
    rows = [(SWEEP[i], res[i]["auc"], res[i]["log_loss"], i == best) for i in range(len(SWEEP))]
    return spark.createDataFrame(rows, "candidate string, auc double, log_loss double, is_best boolean")


def train_and_submit(spark: SparkSession, data_dir: str, scaler: str | None = None, grid: bool = False,
                     out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Impute, optionally scale and grid-search, fit L2 logistic regression on
    all training rows and score every scoring row. With ``out_dir`` the
    submission is written only if a model fitted on three quarters of the
    rows scores a holdout log loss below 0.69."""
    train, score, _ = load_imputed(spark, data_dir)
    train = persist(train)
    if scaler:
        params = scaling.SCALERS[scaler](train, FEATURES)
        train = persist(scaling.affine_columns(train, FEATURES, params))
        score = scaling.affine_columns(score, FEATURES, params)
    c, weighted = 1.0, False
    if grid:
        rows = grid_search(train)
        best = next(r for r in rows if r[4])
        c, weighted = best[0], best[1] == "balanced"
    fit_data = train
    weight_col = None
    if weighted:
        counts = train.groupBy("target").agg(F.count(F.lit(1)).alias("__nc"))
        total = train.count()
        fit_data = train.join(F.broadcast(counts), ["target"]).withColumn(
            "__w", F.lit(float(total)) / (F.lit(2.0) * F.col("__nc")))
        weight_col = "__w"
    w = fit_logistic(fit_data, c=c, weight_col=weight_col)
    result = linear.predict_logistic(score, FEATURES, w).select("t_id", "probability")
    if out_dir:
        split = persist(splits.holdout_fraction(fit_data, ["row_id"], 0.25, seed))
        wq = fit_logistic(split.filter(F.col("split") == "train"), c=c, weight_col=weight_col)
        check = linear.predict_logistic(split.filter(F.col("split") == "holdout"), FEATURES, wq)
        ll = check.agg(metrics.log_loss("target", "probability")).first()[0]
        if ll < SUCCESS_LOG_LOSS:
            files.write_submission(result, os.path.join(out_dir, "submission"), "t_id", "probability")
    return result


def forest_scores(spark: SparkSession, data_dir: str, labelled_rows: int = full_trees.LABELLED_ROWS, seed: int = 42) -> DataFrame:
    """Scores from a forest of full trees; ``labelled_rows`` bounds the training rows that it learns from."""
    train, score, _ = load_imputed(spark, data_dir)
    forest = full_trees.fit_forest(train, FEATURES, "target", "row_id", labelled_rows=labelled_rows, seed=seed)
    return full_trees.forest_probability(score, forest, FEATURES).select("t_id", "probability")


def boosted_tree_scores(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    train, score, _ = load_imputed(spark, data_dir)
    model = trees.fit_boosted(train, FEATURES, "target", "row_id", seed=seed)
    return trees.positive_probability(model, score, FEATURES).select("t_id", "probability")


def tree_regressors(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Regression-tree members of a stack, fitted on the training target and
    applied to every scoring row: one prediction column per member."""
    train, score, _ = load_imputed(spark, data_dir)
    return trees.regressor_predictions(train, score, FEATURES, "target", "row_id", "t_id", seed=seed)
