"""Model jobs on the tabular training and scoring rows: naive Bayes, logistic
and linear SVC fits, least squares, elastic net, PCA, k-means, out-of-fold
predictions, cross-validation and the logistic grid search.

Conventions shared by the jobs: training rows are the distinct rows of
``train_rows``; a null feature takes the mean of that feature over the rows a
model is fitted on, in every table the model scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import linear, metrics, naive_bayes, neighbours, scaling, selection, splits
from ridgeline.session import persist
from ridgeline.sources.tables import FEATURES, read_distinct

C_GRID = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0]


def load_imputed(spark: SparkSession, data_dir: str, with_score: bool = True):
    """Distinct training rows and scoring rows, nulls at training means."""
    train = read_distinct(spark, data_dir, "train_rows").select("row_id", *FEATURES, "target")
    means = scaling.fit_means(train, FEATURES)
    train_i = scaling.impute(train, FEATURES, means)
    if not with_score:
        return train_i, None, means
    score = read_distinct(spark, data_dir, "score_rows").select("t_id", *FEATURES)
    return train_i, scaling.impute(score, FEATURES, means), means


def gaussian_nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    train, score, _ = load_imputed(spark, data_dir)
    params = naive_bayes.fit_gaussian(train, FEATURES, "target")
    return naive_bayes.score_gaussian(score, params, FEATURES).select("t_id", "probability")


def out_of_fold_gnb(train: DataFrame, k: int = 3) -> DataFrame:
    """Gaussian NB predictions for every row from the model fitted on the other
    folds of ``k`` unshuffled stratified folds; imputation uses each model's
    fitting rows. ``train`` has row_id, features (nulls allowed) and target."""
    folded = persist(splits.stratified_folds(train, "row_id", "target", k))
    fit_rows = selection.fold_fitting_rows(folded, "fold", k)
    means = selection.group_means(fit_rows, "model", FEATURES)
    fit_imputed = selection.impute_from(fit_rows, means, "model", FEATURES)
    params = naive_bayes.fit_gaussian(fit_imputed, FEATURES, "target", group_cols=["model"])
    scored_rows = selection.impute_from(folded.withColumn("model", F.col("fold")), means, "model", FEATURES)
    scored = naive_bayes.score_gaussian(scored_rows, params, FEATURES, group_cols=["model"])
    return scored.select("row_id", "fold", "target", "probability",
                         (F.col("probability") > 0.5).cast("int").alias("pred"))


def oof_gnb(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_distinct(spark, data_dir, "train_rows").select("row_id", *FEATURES, "target")
    return out_of_fold_gnb(train).select("row_id", "fold", "probability", "pred")


def fold_scores(preds: DataFrame) -> DataFrame:
    """Per-fold n_rows, accuracy and log loss with their mean and population
    std repeated on each row."""
    spark = preds.sparkSession
    rows = preds.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_rows"),
        metrics.accuracy("target", "pred").alias("accuracy"),
        metrics.log_loss("target", "probability").alias("log_loss"),
    ).orderBy("fold").collect()
    ma, sa = selection.mean_std([r["accuracy"] for r in rows])
    ml, sl = selection.mean_std([r["log_loss"] for r in rows])
    out = [(r["fold"], r["n_rows"], r["accuracy"], r["log_loss"], ma, sa, ml, sl) for r in rows]
    return spark.createDataFrame(out, "fold int, n_rows bigint, accuracy double, log_loss double, "
                                      "mean_accuracy double, std_accuracy double, mean_log_loss double, "
                                      "std_log_loss double")


def cross_val_gnb(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_distinct(spark, data_dir, "train_rows").select("row_id", *FEATURES, "target")
    return fold_scores(out_of_fold_gnb(train))


def decision_grid(spark: SparkSession, data_dir: str, step: float = 0.02) -> DataFrame:
    train = read_distinct(spark, data_dir, "train_rows").select("row_id", "feature1", "feature2", "target")
    both = train.filter(F.col("feature1").isNotNull() & F.col("feature2").isNotNull())
    params = naive_bayes.fit_gaussian(both, ["feature1", "feature2"], "target")
    b = both.agg(F.min("feature1"), F.max("feature1"), F.min("feature2"), F.max("feature2")).first()
    lo1, hi1, lo2, hi2 = (float(v) for v in b)

    def count_steps(lo, hi):
        i = 0
        while lo - 1 + step * i < hi + 1:
            i += 1
        return i

    nx, ny = count_steps(lo1, hi1), count_steps(lo2, hi2)
    grid = spark.range(nx * ny).select(
        (F.col("id") / F.lit(ny)).cast("int").alias("i"), (F.col("id") % F.lit(ny)).cast("int").alias("j"))
    grid = grid.select("i", "j", (F.lit(lo1 - 1) + F.lit(step) * F.col("i")).alias("feature1"),
                       (F.lit(lo2 - 1) + F.lit(step) * F.col("j")).alias("feature2"))
    scored = naive_bayes.score_gaussian(grid, params, ["feature1", "feature2"])
    return scored.select("i", "j", F.col("feature1").alias("x"), F.col("feature2").alias("y"),
                         (F.col("probability") > 0.5).cast("int").alias("pred"))


def fit_logistic(train: DataFrame, c: float = 1.0, weight_col: str | None = None) -> np.ndarray:
    """L2 logistic regression with the intercept penalised (liblinear form)."""
    return linear.fit_grouped(train, [], FEATURES, "target", "logistic", c=c, reg=1.0, weight_col=weight_col)[()]


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    train, score, _ = load_imputed(spark, data_dir)
    w = fit_logistic(train)
    return linear.predict_logistic(score, FEATURES, w).select("t_id", "probability")


def holdout_logistic(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    raw = read_distinct(spark, data_dir, "train_rows").select("row_id", *FEATURES, "target")
    split = persist(splits.holdout_fraction(raw, ["row_id"], 0.25, seed))
    fit_part = split.filter(F.col("split") == "train")
    means = scaling.fit_means(fit_part, FEATURES)
    fit_i = scaling.impute(fit_part, FEATURES, means)
    hold_i = scaling.impute(split.filter(F.col("split") == "holdout"), FEATURES, means)
    w = fit_logistic(fit_i)
    scored = linear.predict_logistic(hold_i, FEATURES, w)
    s = metrics.binary_scores(scored, [], "target", "probability").first()
    n_train = fit_part.count()
    return spark.createDataFrame([(n_train, s["n_rows"], s["auc"], s["log_loss"])],
                                 "train_count bigint, holdout_count bigint, auc double, log_loss double")


def linear_svc_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    train, score, _ = load_imputed(spark, data_dir)
    w = linear.fit_grouped(train, [], FEATURES, "target", "squared_hinge", c=1.0, reg=1.0)[()]
    return score.select("t_id", linear.margin(FEATURES, w[:-1], w[-1]).alias("margin"))


def _terms_frame(spark, coef: np.ndarray) -> DataFrame:
    names = ["intercept"] + FEATURES
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, coef)], "term string, coefficient double")


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _, _ = load_imputed(spark, data_dir, with_score=False)
    return _terms_frame(spark, linear.ols_from_gram(linear.gram_statistics(train, FEATURES, "target")))


def elastic_net_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0, l1_ratio: float = 0.5) -> DataFrame:
    train, _, _ = load_imputed(spark, data_dir, with_score=False)
    stats = linear.gram_statistics(train, FEATURES, "target")
    return _terms_frame(spark, linear.elastic_net_from_gram(stats, alpha, l1_ratio))


def grid_search(train: DataFrame, k: int = 3, c_values=C_GRID, weightings=("none", "balanced")):
    """Cross-validated grid over C and class weighting for L2 logistic
    regression. ``train`` has row_id, features (nulls allowed) and target.
    Returns rows (c, class_weight, mean_accuracy, std_accuracy, is_best)."""
    folded = persist(splits.stratified_folds(train, "row_id", "target", k))
    sums = folded.groupBy("fold", "target").agg(F.count(F.lit(1)).alias("n"), *(F.sum(f).alias(f) for f in FEATURES), *(F.count(f).alias(f"n_{f}") for f in FEATURES)).toPandas()
    settings = [(c, wt) for c in c_values for wt in weightings]
    fills, views = {}, {}
    for fold in range(k):
        rest = sums[sums["fold"] != fold]
        totals, counts = (rest[[prefix + f for f in FEATURES]].to_numpy(float) for prefix in ("", "n_"))
        fills[fold] = np.nansum(totals, axis=0) / np.maximum(counts.sum(axis=0), 1)
        classes = rest.groupby("target")["n"].sum()
        balanced = tuple(float(classes.sum() / (len(classes) * classes[y])) if y in classes else 1.0 for y in (0, 1))
        for s, (c, weighting) in enumerate(settings):
            views[fold, s] = linear.View(lambda parts, fold=fold: parts != fold, fills[fold], None, balanced if weighting == "balanced" else (1.0, 1.0), c)
    weights = linear.fit_views(folded, FEATURES, "target", F.col("fold"), views)

    correct = []
    own = F.element_at(F.array(*(F.array(*map(F.lit, fills[fold].tolist())) for fold in range(k))), F.col("fold") + 1)
    filled = folded.withColumn("__own", own).select("fold", "target", F.array(*(F.coalesce(F.col(f), F.col("__own")[j]) for j, f in enumerate(FEATURES)), F.lit(1.0)).alias("x"))
    for s in range(len(settings)):
        w = F.element_at(F.array(*(F.array(*map(F.lit, weights[fold, s].tolist())) for fold in range(k))), F.col("fold") + 1)
        margin = F.aggregate(F.zip_with("x", w, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
        correct.append(F.avg(((margin > 0).cast("int") == F.col("target")).cast("double")).alias(f"s{s}"))
    scores = filled.groupBy("fold").agg(*correct).toPandas()
    stats = [selection.mean_std(scores[f"s{s}"]) for s in range(len(settings))]
    best = selection.best_index([m for m, _ in stats])
    folded.unpersist()
    return [(settings[s][0], settings[s][1], stats[s][0], stats[s][1], s == best) for s in range(len(settings))]


def grid_search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_distinct(spark, data_dir, "train_rows").select("row_id", *FEATURES, "target")
    rows = grid_search(train)
    return spark.createDataFrame(rows, "c double, class_weight string, mean_accuracy double, std_accuracy double, "
                                       "is_best boolean")


def pca_components(train: DataFrame, cols=FEATURES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, eigenvalues (descending) and unit components (rows), each signed
    so its largest-magnitude entry is positive; fitted on rows with no null."""
    stats = linear.gram_statistics(train, cols)
    vals, vecs = np.linalg.eigh(stats["cov"])
    order = np.argsort(vals)[::-1]
    vals, comps = vals[order], vecs[:, order].T
    for i in range(len(comps)):
        if comps[i][np.argmax(np.abs(comps[i]))] < 0:
            comps[i] = -comps[i]
    return stats["mean"], vals, comps


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_distinct(spark, data_dir, "train_rows").select(*FEATURES)
    mean, _, comps = pca_components(train)
    score = read_distinct(spark, data_dir, "score_rows").select("t_id", *FEATURES).na.drop("any", subset=FEATURES)
    centred = score.select("t_id", *[(F.col(f) - F.lit(float(mean[j]))).alias(f) for j, f in enumerate(FEATURES)])
    return centred.select("t_id", F.array(*[linear.margin(FEATURES, comp) for comp in comps]).alias("components"))


def kmeans_two(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Two-cluster k-means: MLlib's k-means|| and Lloyd iterations, then Lloyd
    refinement passes (grouped means) until no row changes its cluster."""
    train, _, _ = load_imputed(spark, data_dir, with_score=False)
    data = persist(VectorAssembler(inputCols=FEATURES, outputCol="v").transform(train).select("row_id", "v", *FEATURES))
    model = KMeans(k=2, seed=seed, maxIter=200, tol=0.0, featuresCol="v").fit(data)
    centers = [np.array(c, dtype=float) for c in model.clusterCenters()]

    def assign(cs):
        d0 = F.lit(0.0)
        d1 = F.lit(0.0)
        for j, f in enumerate(FEATURES):
            d0 = d0 + F.pow(F.col(f) - F.lit(float(cs[0][j])), 2)
            d1 = d1 + F.pow(F.col(f) - F.lit(float(cs[1][j])), 2)
        return F.when(d1 < d0, F.lit(1)).otherwise(F.lit(0))

    last = F.lit(-1)
    while True:
        now = assign(centers)
        rows = data.groupBy(now.alias("k")).agg(F.count_if(now != last).alias("moved"), *[F.avg(f).alias(f) for f in FEATURES]).collect()
        if not any(r["moved"] for r in rows):
            break
        last = now
        new = list(centers)
        for r in rows:
            new[r["k"]] = np.array([r[f] for f in FEATURES], dtype=float)
        centers = new
    if centers[1][0] < centers[0][0]:
        centers = [centers[1], centers[0]]
    out = data.select("row_id", assign(centers).alias("cluster"))
    center_arr = F.when(F.col("cluster") == 0, F.array(*[F.lit(float(v)) for v in centers[0]])).otherwise(
        F.array(*[F.lit(float(v)) for v in centers[1]]))
    return out.select("row_id", F.col("cluster").cast("int"), center_arr.alias("center"))


def _neighbour_share(spark: SparkSession, data_dir: str, labelled_rows: int) -> DataFrame:
    train, score, _ = load_imputed(spark, data_dir)
    found = neighbours.neighbour_labels(score, train, FEATURES, most=labelled_rows)
    share = F.aggregate("labels", F.lit(0.0), lambda total, x: total + x) / F.size("labels")
    return found.select("t_id", F.get("labels", F.lit(0)).cast("int").alias("pred_k1"), share.alias("share_k5"))


def knn_classify(spark: SparkSession, data_dir: str, labelled_rows: int = neighbours.LABELLED_ROWS) -> DataFrame:
    """Label of the nearest training row, and majority and positive share of the nearest five.

    A tied vote gives 0. ``labelled_rows`` bounds the training rows that are searched.
    """
    found = _neighbour_share(spark, data_dir, labelled_rows)
    return found.select("t_id", "pred_k1", (F.col("share_k5") > 0.5).cast("int").alias("pred_k5"), "share_k5")


def knn_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The nearest training rows of every scoring row, with their rank from 1 and their distance."""
    train, score, _ = load_imputed(spark, data_dir)
    found = neighbours.nearest_known(score, train, FEATURES, "target", k=k)
    ranked = found.select("t_id", F.posexplode("neighbours").alias("at", "n"))
    return ranked.select("t_id", (F.col("at") + 1).alias("nn_rank"), F.col("n.known").alias("row_id"), F.col("n.distance").alias("distance"))


def knn_regress(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean target of the nearest training rows of every scoring row."""
    train, score, _ = load_imputed(spark, data_dir)
    found = neighbours.nearest_known(score, train, FEATURES, "target", k=k)
    total = F.aggregate("neighbours", F.lit(0.0), lambda sum, n: sum + n["value"])
    return found.select("t_id", (total / F.size("neighbours")).alias("prediction"))


_RANKED_SQL = f"""
WITH train AS (SELECT DISTINCT ON (row_id) row_id, target, {", ".join(FEATURES)} FROM train_rows ORDER BY row_id),
means AS (SELECT {", ".join(f"avg({f}) AS {f}" for f in FEATURES)} FROM train),
t AS (SELECT row_id, target, {", ".join(f"coalesce(train.{f}, means.{f}) AS {f}" for f in FEATURES)} FROM train, means),
s AS (SELECT DISTINCT ON (t_id) t_id, {", ".join(f"coalesce(score_rows.{f}, means.{f}) AS {f}" for f in FEATURES)}
      FROM score_rows, means ORDER BY t_id),
pairs AS (SELECT t_id, row_id, target, {" + ".join(f"(s.{f} - t.{f}) ** 2" for f in FEATURES)} AS square FROM s, t),
ranked AS (SELECT *, row_number() OVER (PARTITION BY t_id ORDER BY square, row_id) AS r FROM pairs QUALIFY r <= 5)
"""

#: These compare every scoring row with every training row.
KNN_CLASSIFY_SQL = _RANKED_SQL + """
SELECT t_id, CAST(max(target) FILTER (r = 1) AS INTEGER) AS pred_k1, CAST(avg(target) > 0.5 AS INTEGER) AS pred_k5, avg(target) AS share_k5
FROM ranked GROUP BY t_id
"""

KNN_NEIGHBOURS_SQL = _RANKED_SQL + "SELECT t_id, r::INTEGER AS nn_rank, row_id, sqrt(square) AS distance FROM ranked"

KNN_REGRESS_SQL = _RANKED_SQL + "SELECT t_id, avg(target) AS prediction FROM ranked GROUP BY t_id"
