"""Tree ensembles through MLlib: gradient-boosted trees and regression trees, with a partitioning that depends only on the row keys so a
fixed seed gives the same model on any input layout.

MLlib bins each feature (``max_bins`` candidate splits) and caps depth at 30;
"fully grown" therefore means depth 30 with single-row leaves allowed.
Boosted classifiers add up MLlib regression trees, starting from the base-rate
log odds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import cut_lineage, persist, ship_package

ROWS_PER_PARTITION = 200_000
#: Boosting steps between two checkpoints of the rows.
LINEAGE_STEPS = 10
#: Candidate cuts of a feature, levels of a full tree, and trees of a forest.
BINS, MOST_LEVELS, FOREST_TREES = 32, 30, 10
#: Levels of the upper part of a full tree; more if its leaves would have more than so many rows on average.
UPPER_LEVELS, LEAF_ROWS = 6, 10_000


def keyed_layout(df: DataFrame, key: str, n_rows: int | None = None) -> DataFrame:
    """Hash-partition by key into a count that depends only on the row count,
    sorted by key within partitions, so sampling inside MLlib sees the same
    rows in the same order whatever the input partitioning."""
    if n_rows is None:
        n_rows = df.count()
    parts = max(1, math.ceil(n_rows / ROWS_PER_PARTITION))
    return df.repartition(parts, key).sortWithinPartitions(key)


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


@dataclass
class BoostedTrees:
    """Regression trees whose scaled outputs add up to the log odds of class 1."""

    start: float
    rate: float
    trees: list

    def add_log_odds(self, df: DataFrame, out: str = "log_odds") -> DataFrame:
        """``df``, which has a vector column ``features``, with the summed outputs."""
        df = df.withColumn(out, F.lit(self.start))
        for tree in self.trees:
            df = _stepped(tree, df, out, self.rate)
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with the class probabilities as a vector, like a fitted MLlib classifier."""
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("log_odds")))
        return self.add_log_odds(df).withColumn("probability", array_to_vector(F.array(1 - p, p))).drop("log_odds")


def _stepped(tree, df: DataFrame, log_odds: str, rate: float) -> DataFrame:
    kept = [c for c in df.columns if c != log_odds]
    return tree.transform(df).select(*kept, (F.col(log_odds) + rate * F.col("step")).alias(log_odds))


def fit_boosted(train: DataFrame, cols: Sequence[str], label: str, key: str, iterations: int = 100,
                depth: int = 3, rate: float = 0.1, seed: int = 42) -> BoostedTrees:
    """Gradient boosting on the logistic loss, from the base-rate log odds on.

    Each tree is an MLlib regression tree on the Newton step of every row: the
    residual over ``p (1 - p)``, weighted by ``p (1 - p)``. Both classes must occur.
    """
    rows = assemble(keyed_layout(train, key), cols).select("features", F.col(label).cast("double").alias("y"))
    base = rows.agg(F.avg("y")).first()[0]
    model = BoostedTrees(math.log(base / (1 - base)), rate, [])
    state = persist(rows.withColumn("log_odds", F.lit(model.start)))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("log_odds")))
    weight = F.greatest(p * (1 - p), F.lit(1e-12))
    learner = DecisionTreeRegressor(featuresCol="features", labelCol="residual", weightCol="weight", predictionCol="step",
                                    maxDepth=depth, seed=seed)
    used = None
    for number in range(1, iterations + 1):
        tree = learner.fit(state.withColumn("weight", weight).withColumn("residual", (F.col("y") - p) / weight))
        model.trees.append(tree)
        if used is not None:
            used.unpersist()
        moved = _stepped(tree, state, "log_odds", rate)
        used, state = state, cut_lineage(moved) if number % LINEAGE_STEPS == 0 else persist(moved)
    if used is not None:
        used.unpersist()
    state.unpersist()
    return model


def positive_probability(model, df: DataFrame, cols: Sequence[str], out: str = "probability") -> DataFrame:
    """Append P(class 1) from a fitted MLlib classifier."""
    scored = model.transform(assemble(df, cols, "features"))
    keep = [c for c in df.columns if c != out]
    return scored.select(*keep, vector_to_array("probability")[1].alias(out))


def _grown_values(x: np.ndarray, y: np.ndarray, weight: np.ndarray, asked: np.ndarray, tries: int, levels: int, rng: np.random.Generator) -> np.ndarray:
    """What a regression tree over binned rows predicts for other binned rows. All nodes of a level are cut at once.

    Each node takes the best cut of ``tries`` random features, until no cut lowers the variance."""
    value, places = np.zeros(len(asked)), np.arange(len(asked))
    x, y, weight = x[weight > 0], y[weight > 0], weight[weight > 0]
    node, asking = np.zeros(len(x), np.int64), np.zeros(len(asked), np.int64)
    for level in range(levels + 1):
        count = int(node.max()) + 1
        total, summed = np.bincount(node, weight, count), np.bincount(node, weight * y, count)
        value[places] = (summed / total)[asking]
        if level == levels or not len(places):
            break
        least = summed**2 / total
        best, feature, cut = least + 1e-9 * (1 + np.abs(least)), np.full(count, -1), np.zeros(count, np.int64)
        features = rng.random((count, x.shape[1])).argsort(axis=1)[:, :tries]
        for tried in features.T:
            at = node * BINS + x[np.arange(len(x)), tried[node]]
            low, ones = (np.bincount(at, w, count * BINS).reshape(count, BINS).cumsum(axis=1)[:, :-1] for w in (weight, weight * y))
            high = total[:, None] - low
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where((low > 0) & (high > 0), ones**2 / low + (summed[:, None] - ones) ** 2 / high, -np.inf)
            top = gain.argmax(axis=1)
            better = gain[np.arange(count), top] > best
            best[better], feature[better], cut[better] = gain[better, top[better]], tried[better], top[better]
        first = 2 * (np.cumsum(feature >= 0) - 1)
        kept, open_places = feature[node] >= 0, feature[asking] >= 0
        x, y, weight, node = x[kept], y[kept], weight[kept], node[kept]
        places, asking = places[open_places], asking[open_places]
        if not len(node):
            break
        node = first[node] + (x[np.arange(len(x)), feature[node]] > cut[node])
        asking = first[asking] + (asked[places, feature[asking]] > cut[asking])
    return value


def _finished(members: list[tuple[int, bool]], levels: int, seed: int):
    """Grows the lower part of one tree below one leaf of its upper part, and applies it to the rows that are asked about."""

    def run(key: tuple, known: pa.Table, asked: pa.Table) -> pa.Table:
        tree, leaf = (k.as_py() for k in key)
        values = np.zeros(0)
        if len(asked):
            known = known.sort_by("id")
            x, other = (t.column("x").combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (known, asked))
            tries, bootstrap = members[tree]
            rng = np.random.default_rng([seed, tree, int(leaf)])
            weight = np.bincount(rng.integers(0, len(x), len(x)), minlength=len(x)) if bootstrap else np.ones(len(x))
            values = _grown_values(x, known.column("y").to_numpy(), weight.astype(float), other, tries, levels, rng)
        return pa.table({"id": asked.column("id"), "boosted": asked.column("boosted"), "tree": pa.array([tree] * len(asked), pa.int32()), "value": values})

    return run


def regressor_predictions(train: DataFrame, rows: DataFrame, cols: Sequence[str], label: str, key: str, row_key: str, seed: int = 42) -> DataFrame:
    """(row_key, one prediction per member): gradient boosted, single, extra (no bootstrap, random feature subsets)
    and random-forest regression trees, fitted on all rows of ``train``. ``row_key`` is unique.

    Full trees have about as many nodes as there are rows, so no single process holds one.
    MLlib grows their upper part. Below each of its leaves, the training rows and the rows
    to predict that end there meet in a task, which grows the rest of the tree and applies it.
    With at most ``LEAF_ROWS`` training rows, trees are small and MLlib grows them whole."""
    ship_package(train.sparkSession)
    n = train.count()
    whole = n <= LEAF_ROWS
    upper = MOST_LEVELS if whole else max(UPPER_LEVELS, math.ceil(math.log2(n / LEAF_ROWS)))
    data = persist(assemble(keyed_layout(train, key, n), cols).withColumn(label, F.col(label).cast("double")))
    common = {"featuresCol": "features", "labelCol": label, "seed": seed}
    boosted = GBTRegressor(maxIter=100, maxDepth=3, stepSize=0.1, predictionCol="boosted", **common).fit(data)
    some = math.ceil(len(cols) / 3)
    members = {"decision_tree": (1, len(cols), False), "extra_trees": (FOREST_TREES, some, False), "random_forest": (FOREST_TREES, some, True)}
    tops = []
    for name, (trees, _, bootstrap) in members.items():
        if trees == 1:
            learner = DecisionTreeRegressor(maxDepth=upper, leafCol=name, predictionCol=f"{name}_value", **common)
        else:
            learner = RandomForestRegressor(numTrees=trees, maxDepth=upper, bootstrap=bootstrap, featureSubsetStrategy="onethird", leafCol=name, predictionCol=f"{name}_value", **common)
        tops.append(learner.fit(data))
    if whole:
        found = boosted.transform(assemble(rows, cols))
        for top in tops:
            found = top.transform(found)
        return found.select(row_key, F.col("boosted").alias("gradient_boosting"), *(F.col(f"{name}_value").alias(name) for name in members))
    bins = QuantileDiscretizer(numBuckets=BINS, inputCols=list(cols), outputCols=[f"__bin_{c}" for c in cols]).fit(data)

    def dealt(table: DataFrame, own_key: str, more: str) -> DataFrame:
        """Each row once for every tree, with the leaf that it reaches in the tree's upper part."""
        for top in tops:
            table = top.transform(table)
        leaves = F.concat(*(F.array(name) if trees == 1 else vector_to_array(name) for name, (trees, _, _) in members.items()))
        packed = F.array(*(F.col(f"__bin_{c}").cast("byte") for c in cols)).alias("x")
        return bins.transform(table).select(F.col(own_key).cast("long").alias("id"), packed, more, F.posexplode(leaves).alias("tree", "leaf"))

    known = dealt(data.withColumn("y", F.col(label)), key, "y").groupBy("tree", "leaf")
    asked = dealt(boosted.transform(assemble(rows, cols)), row_key, "boosted").groupBy("tree", "leaf")
    each = [(tries, bootstrap) for trees, tries, bootstrap in members.values() for _ in range(trees)]
    values = known.cogroup(asked).applyInArrow(_finished(each, MOST_LEVELS - upper, seed), "id long, boosted double, tree int, value double")
    means, first = [], 0
    for name, (trees, _, _) in members.items():
        means.append(F.avg(F.when(F.col("tree").between(first, first + trees - 1), F.col("value"))).alias(name))
        first += trees
    return values.groupBy(F.col("id").alias(row_key)).agg(F.first("boosted").alias("gradient_boosting"), *means)
