"""Linear models fitted by distributed Newton iterations.

Each iteration is one pass over the (cached) data: every partition
accumulates, per model group, the objective, its gradient and its
(generalised) Hessian with NumPy (the Hessian is one matrix product), and
Spark sums those partials by (group, position) with a shuffle of a few
hundred values per group and task. The small totals come back to the driver,
which takes a damped Newton step per group (22 x 22 systems). Many models (folds x settings x chunks) are fitted in the
same passes by grouping, instead of one Spark job per model.

Objectives, with ``x`` extended by a constant 1 so the intercept is a weight:

* ``logistic``:      0.5 * reg * |w|^2 + C * sum_i v_i * logloss(y_i, sigmoid(w.x_i))
  (labels may be soft targets in [0, 1], as Platt scaling needs);
* ``squared_hinge``: 0.5 * reg * |w|^2 + C * sum_i v_i * max(0, 1 - s_i w.x_i)^2,
  s_i = 2 y_i - 1.

With ``reg = 1`` the intercept is penalised like any weight (the liblinear
convention); with ``reg = 0`` the fit is plain maximum likelihood.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.session import persist, ship_package

BIAS = "__one"
#: Gains below this share of the objective are lost in the rounding of its sum. A search for a
#: lower objective would go on by chance there, so the last step is taken without one.
ROUNDING = 1e-13


def margin(cols: Sequence[str], coef: Sequence[float], bias: float = 0.0) -> Column:
    """w . x + b as a column expression with literal weights."""
    m = F.lit(float(bias))
    for c, w in zip(cols, coef):
        m = m + F.col(c).cast("double") * F.lit(float(w))
    return m


def _loss_numpy(loss: str, m: np.ndarray, y: np.ndarray):
    if loss == "logistic":
        p = 1.0 / (1.0 + np.exp(-m))
        return np.log1p(np.exp(-np.abs(m))) + np.maximum(m, 0.0) - y * m, p - y, p * (1.0 - p)
    s = 2.0 * y - 1.0
    viol = np.maximum(1.0 - s * m, 0.0)
    return viol * viol, -2.0 * s * viol, np.where(viol > 0, 2.0, 0.0)


def _partial_sums(group_cols: list[str], x_names: list[str], loss: str, params: dict, out_schema):
    """mapInArrow function: one output row per group seen in the partition,
    holding [sum v l, sum v l' x (d), sum v l'' x x^T (d*d)]."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(out_schema)

    def run(batches):
        d = len(x_names)
        acc: dict[tuple, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            cols = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
            X = np.column_stack([cols[n].astype(float) for n in x_names])
            y = cols["__y"].astype(float)
            v = cols["__v"].astype(float)
            codes = np.zeros(len(y), np.int64)
            for g in group_cols:
                distinct, code = np.unique(cols[g], return_inverse=True)
                codes = codes * len(distinct) + code
            order = np.argsort(codes, kind="stable")
            for idx in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
                k = tuple(cols[g][idx[0]].item() if hasattr(cols[g][idx[0]], "item") else cols[g][idx[0]] for g in group_cols)
                w = params.get(k)
                if w is None:
                    continue
                Xk, yk, vk = X[idx], y[idx], v[idx]
                lv, g1, h1 = _loss_numpy(loss, Xk @ w, yk)
                a = acc.setdefault(k, np.zeros(1 + d + d * d))
                a[0] += float(vk @ lv)
                a[1:1 + d] += Xk.T @ (vk * g1)
                a[1 + d:] += (Xk.T @ (Xk * (vk * h1)[:, None])).ravel()
        if not acc:
            return
        data = {g: [k[i] for k in acc] for i, g in enumerate(group_cols)}
        data["vals"] = [a.tolist() for a in acc.values()]
        yield pa.RecordBatch.from_pydict(data, schema=arrow_schema)

    return run


def _newton(keys: Sequence, d: int, evaluate: Callable[[dict], dict], max_iter: int, tol: float) -> dict:
    """Damped Newton steps of all models side by side; ``evaluate`` gives objective, gradient and Hessian at each point."""
    state = {k: {"w": np.zeros(d), "f": None, "g": None, "dir": None, "t": 1.0, "it": 0} for k in keys}

    def direction(grad, hess):
        try:
            return -np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            return -np.linalg.lstsq(hess + 1e-12 * np.eye(len(grad)), grad, rcond=None)[0]

    trial = {k: s["w"].copy() for k, s in state.items()}
    for _ in range(max_iter * 4):
        if not trial:
            break
        res = evaluate(trial)
        next_trial = {}
        for k, w_try in trial.items():
            s = state[k]
            if k not in res:
                continue
            f, grad, hess = res[k]
            accept = s["f"] is None or f <= s["f"] + 1e-4 * s["t"] * float(s["g"] @ s["dir"]) or s["t"] < 1e-8
            if accept:
                step = w_try - s["w"]
                s.update(w=w_try, f=f, g=grad, it=s["it"] + 1)
                small = np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(w_try))) if s["dir"] is not None else False
                if small or np.max(np.abs(grad)) <= 1e-12 * max(1.0, abs(f)) or not np.isfinite(w_try).all():
                    continue
                if s["it"] >= max_iter:
                    raise RuntimeError(f"the fit of group {k} has not converged after {max_iter} steps")
                s["dir"] = direction(grad, hess)
                s["t"] = 1.0
                if -float(grad @ s["dir"]) <= ROUNDING * abs(f):
                    s["w"] = s["w"] + s["dir"]
                    continue
                next_trial[k] = s["w"] + s["dir"]
            else:
                s["t"] *= 0.5
                next_trial[k] = s["w"] + s["t"] * s["dir"]
        trial = next_trial
    return {k: s["w"] for k, s in state.items()}


def fit_grouped(
    data: DataFrame,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
    loss: str = "logistic",
    c: float | dict = 1.0,
    reg: float = 1.0,
    weight_col: str | None = None,
    max_iter: int = 100,
    tol: float = 1e-10,
    cache_input: bool = True,
) -> dict[tuple, np.ndarray]:
    """Fit one model per group; returns {group key tuple: weights}, the last
    weight being the intercept. ``c`` is one value or {group key: C}. Raises
    RuntimeError if a group has not converged after ``max_iter`` steps; a group
    whose weights are no longer finite keeps them, for the caller to judge."""
    spark = data.sparkSession
    ship_package(spark)
    single = not group_cols
    if single:
        data = data.withColumn("__g", F.lit(0))
        group_cols = ["__g"]
        if isinstance(c, dict):
            c = {(0,): c[()]}
    d = len(feature_cols) + 1
    xs = [F.col(f).cast("double") for f in feature_cols] + [F.lit(1.0)]
    base = data.select(
        *group_cols,
        *[x.alias(f"__x{j}") for j, x in enumerate(xs)],
        F.col(label_col).cast("double").alias("__y"),
        (F.col(weight_col).cast("double") if weight_col else F.lit(1.0)).alias("__v"),
    )
    if cache_input:
        base = persist(base)
    keys = [(0,)] if single else [tuple(r) for r in base.select(*group_cols).distinct().collect()]
    c_of = (lambda k: float(c[k])) if isinstance(c, dict) else (lambda k: float(c))
    gfields = []
    for g in group_cols:
        gfields.append(data.schema[g])

    out_schema = T.StructType(gfields + [T.StructField("vals", T.ArrayType(T.DoubleType()))])
    x_names = [f"__x{j}" for j in range(d)]

    def evaluate(points: dict[tuple, np.ndarray]) -> dict[tuple, tuple[float, np.ndarray, np.ndarray]]:
        # Per partition, NumPy accumulates each group's loss, gradient and
        # Hessian (X^T diag(h) X is one matrix product); Spark then sums the
        # per-partition partials by (group, position).
        params = {k: np.asarray(w, dtype=float) for k, w in points.items()}
        partial = _partial_sums(list(group_cols), x_names, loss, params, out_schema)
        parts = base.mapInArrow(partial, out_schema)
        summed = (
            parts.select(*group_cols, F.posexplode("vals").alias("pos", "val"))
            .groupBy(*group_cols, "pos").agg(F.sum("val").alias("val"))
            .collect()
        )
        acc: dict[tuple, np.ndarray] = {}
        for r in summed:
            key = tuple(r[g] for g in group_cols)
            acc.setdefault(key, np.zeros(1 + d + d * d))[r["pos"]] = r["val"]
        out = {}
        for key, vals in acc.items():
            cc = c_of(key)
            w = points[key]
            f = 0.5 * reg * float(w @ w) + cc * vals[0]
            grad = reg * w + cc * vals[1:1 + d]
            hess = reg * np.eye(d) + cc * vals[1 + d:].reshape(d, d)
            out[key] = (f, grad, hess)
        return out

    found = _newton(keys, d, evaluate, max_iter, tol)
    if cache_input:
        base.unpersist()
    return {(): found[0,]} if single else found


class View(NamedTuple):
    """One model of ``fit_views``: which rows it is fitted on, and how it sees them."""

    #: From the parts of a batch of rows, which of them are fitted.
    takes: Callable[[np.ndarray], np.ndarray]
    #: Values for missing features.
    fill: np.ndarray
    #: What is done to the filled features, row by row. It may add some, the same number in all views.
    change: Callable[[np.ndarray], np.ndarray] | None = None
    #: Weights of the classes 0 and 1.
    weights: tuple[float, float] = (1.0, 1.0)
    c: float = 1.0

    def seen(self, x: np.ndarray) -> np.ndarray:
        filled = np.where(np.isnan(x), self.fill, x)
        return np.column_stack([self.change(filled) if self.change else filled, np.ones(len(x))])


def fit_views(
    data: DataFrame, feature_cols: Sequence[str], label_col: str, part: Column, views: dict, loss: str = "logistic",
    reg: float = 1.0, max_iter: int = 100, tol: float = 1e-10,
) -> dict:
    """Fit many models over one cached copy of the rows; {view key: weights}, the last being the intercept.

    ``part`` is a number for each row, such as its fold, by which a view takes rows.
    Every pass reads each row once and adds to the sums of all models that take it.
    """
    spark = data.sparkSession
    ship_package(spark)
    base = persist(data.select(
        F.array(*(F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))) for f in feature_cols)).alias("x"),
        F.col(label_col).cast("double").alias("y"), part.cast("long").alias("part"),
    ))
    numbered = list(views)
    d = views[numbered[0]].seen(np.ones((1, len(feature_cols)))).shape[1] if views else 0

    def evaluate(points: dict) -> dict:
        models = [(i, views[k], points[k]) for i, k in enumerate(numbered) if k in points]

        def run(batches):
            import pyarrow as pa

            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                y, parts = (batch.column(c).to_numpy(zero_copy_only=False) for c in (1, 2))
                for i, view, w in models:
                    taken = view.takes(parts)
                    if not taken.any():
                        continue
                    own, label = view.seen(x[taken]), y[taken]
                    value, slope, curve = _loss_numpy(loss, own @ w, label)
                    v = np.where(label > 0, view.weights[1], view.weights[0])
                    total = np.concatenate([[v @ value], own.T @ (v * slope), (own.T @ (own * (v * curve)[:, None])).ravel()])
                    sums[i] = sums[i] + total if i in sums else total
            if sums:
                flat = np.concatenate(list(sums.values()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(list(sums), 1 + d + d * d).astype(np.int32)), pa.array(np.tile(np.arange(1 + d + d * d, dtype=np.int32), len(sums))), pa.array(flat)],
                    ["model", "pos", "value"],
                )

        found: dict = {}
        for model, pos, value in base.mapInArrow(run, "model int, pos int, value double").groupBy("model", "pos").agg(F.sum("value")).collect():
            found.setdefault(numbered[model], np.zeros(1 + d + d * d))[pos] = value
        out = {}
        for k, total in found.items():
            w, c = points[k], views[k].c
            out[k] = 0.5 * reg * float(w @ w) + c * total[0], reg * w + c * total[1 : 1 + d], reg * np.eye(d) + c * total[1 + d :].reshape(d, d)
        return out

    found = _newton(numbered, d, evaluate, max_iter, tol)
    base.unpersist()
    return found


def fit_counts(x: np.ndarray, counts: np.ndarray, c: float) -> np.ndarray:
    """L2 logistic weights from how often each row of ``x`` comes with class 0 and class 1; the last column is the constant."""
    both, labels = np.vstack([x, x]), np.repeat([0.0, 1.0], len(x))
    often = counts.T.ravel().astype(float)

    def evaluate(points: dict) -> dict:
        w = points[0]
        value, slope, curve = _loss_numpy("logistic", both @ w, labels)
        hessian = np.eye(len(w)) + c * both.T @ (both * (often * curve)[:, None])
        return {0: (0.5 * w @ w + c * often @ value, w + c * both.T @ (often * slope), hessian)}

    return _newton([0], x.shape[1], evaluate, 100, 1e-10)[0]


def predict_logistic(df: DataFrame, cols: Sequence[str], w: np.ndarray, out: str = "probability") -> DataFrame:
    m = margin(cols, w[:-1], w[-1])
    return df.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(-m)))


def gram_statistics(df: DataFrame, cols: Sequence[str], y: str | None = None) -> dict:
    """One pass: n, means and population (co)variances of the columns (and of
    y against them). Rows with a null in any used column are skipped."""
    use = list(cols) + ([y] if y else [])
    clean = df.select(*[F.col(c).cast("double").alias(c) for c in use]).na.drop("any")
    d = len(use)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{j}") for j, c in enumerate(use)]
    aggs += [F.covar_pop(use[j], use[k]).alias(f"c{j}_{k}") for j in range(d) for k in range(j, d)]
    r = clean.agg(*aggs).first()
    mean = np.array([r[f"m{j}"] or 0.0 for j in range(d)])
    cov = np.zeros((d, d))
    for j in range(d):
        for k in range(j, d):
            cov[j, k] = cov[k, j] = r[f"c{j}_{k}"] or 0.0
    return {"n": r["n"], "mean": mean, "cov": cov}


def ols_from_gram(stats: dict) -> np.ndarray:
    """Least squares with an intercept from the Gram statistics of (x, y):
    returns [intercept, w_1 .. w_d]."""
    cov, mean = stats["cov"], stats["mean"]
    sxx, sxy = cov[:-1, :-1], cov[:-1, -1]
    w = np.linalg.solve(sxx, sxy)
    return np.concatenate([[mean[-1] - mean[:-1] @ w], w])


def elastic_net_from_gram(stats: dict, alpha: float = 1.0, l1_ratio: float = 0.5,
                          max_iter: int = 100_000, tol: float = 1e-13) -> np.ndarray:
    """Minimise (1/2n) |y - b - X w|^2 + alpha r |w|_1 + alpha (1 - r)/2 |w|^2
    by exact coordinate descent on the centred Gram matrix (one data pass)."""
    cov, mean = stats["cov"], stats["mean"]
    sxx, sxy = cov[:-1, :-1], cov[:-1, -1]
    d = len(sxy)
    w = np.zeros(d)
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(d):
            rho = sxy[j] - sxx[j] @ w + sxx[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (sxx[j, j] + l2)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol:
            break
    return np.concatenate([[mean[-1] - mean[:-1] @ w], w])
