"""Feature preparation jobs: imputation, scalers fitted on training rows and
applied to scoring rows, row norms, polynomial terms, and feature
transforms over dated, factor and tagged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import features as feat
from ridgeline.operators import scaling
from ridgeline.sources.tables import FEATURES, read_distinct, read_table


def _scaled_sql(expr_of) -> str:
    cols = ", ".join(expr_of(f) for f in FEATURES)
    return f"""
WITH t AS (SELECT DISTINCT * FROM train_rows), s AS (SELECT DISTINCT * FROM score_rows),
st AS (SELECT {", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS sd_{f}, min({f}) AS lo_{f}, max({f}) AS hi_{f}, max(abs({f})) AS ma_{f}, quantile_cont({f}, 0.5) AS med_{f}, quantile_cont({f}, 0.75) - quantile_cont({f}, 0.25) AS iqr_{f}" for f in FEATURES)} FROM t)
SELECT t_id, [{cols}] AS features FROM s, st
"""


IMPUTE_MISSING_SQL = _scaled_sql(lambda f: f"coalesce({f}, m_{f})")
STANDARD_SCALE_SQL = _scaled_sql(lambda f: f"({f} - m_{f}) / CASE WHEN sd_{f} = 0 THEN 1 ELSE sd_{f} END")
MINMAX_SCALE_SQL = _scaled_sql(lambda f: f"({f} - lo_{f}) / CASE WHEN hi_{f} = lo_{f} THEN 1 ELSE hi_{f} - lo_{f} END")
MAXABS_SCALE_SQL = _scaled_sql(lambda f: f"{f} / CASE WHEN ma_{f} = 0 THEN 1 ELSE ma_{f} END")
ROBUST_SCALE_SQL = _scaled_sql(lambda f: f"({f} - med_{f}) / CASE WHEN iqr_{f} = 0 THEN 1 ELSE iqr_{f} END")

_ANY_NULL = " OR ".join(f"{f} IS NULL" for f in FEATURES)
_L1 = " + ".join(f"abs({f})" for f in FEATURES)
_L2 = "sqrt(" + " + ".join(f"{f} * {f}" for f in FEATURES) + ")"
_LINF = "greatest(" + ", ".join(f"abs({f})" for f in FEATURES) + ")"


def _normed(norm: str) -> str:
    parts = ", ".join(f"CASE WHEN {norm} = 0 THEN {f} ELSE {f} / ({norm}) END" for f in FEATURES)
    return f"CASE WHEN {_ANY_NULL} THEN NULL ELSE [{parts}] END"


ROW_NORMALIZE_SQL = f"""
SELECT DISTINCT t_id, {_normed(_L1)} AS l1, {_normed(_L2)} AS l2, {_normed(_LINF)} AS linf FROM score_rows
"""

_POLY = ["1.0"] + FEATURES + [f"{FEATURES[i]} * {FEATURES[j]}" for i in range(21) for j in range(i, 21)]
POLYNOMIAL_FEATURES_SQL = f"""
SELECT DISTINCT t_id, CASE WHEN {_ANY_NULL} THEN NULL ELSE [{", ".join(_POLY)}] END AS terms FROM score_rows
"""

CALENDAR_FEATURES_SQL = """
SELECT o_orderkey, hour(o_orderdate)::INTEGER AS hour, (isodow(o_orderdate) - 1)::INTEGER AS weekday,
       month(o_orderdate)::INTEGER AS month,
       [CASE WHEN o_orderdate IS NOT NULL AND isodow(o_orderdate) - 1 = i THEN 1 ELSE 0 END FOR i IN range(7)] AS weekday_onehot,
       [CASE WHEN o_orderdate IS NOT NULL AND month(o_orderdate) - 1 = i THEN 1 ELSE 0 END FOR i IN range(12)] AS month_onehot
FROM orders
"""

TIME_TREND_SQL = """
WITH d AS (SELECT o_orderkey, o_totalprice AS y, epoch_us(o_orderdate) / 1e6 AS t FROM orders),
f AS (SELECT CASE WHEN var_pop(t) = 0 THEN 0 ELSE covar_pop(t, y) / var_pop(t) END AS slope,
             avg(y) AS my, avg(t) AS mt FROM d WHERE t IS NOT NULL AND y IS NOT NULL)
SELECT o_orderkey, my - slope * mt + slope * t AS trend, slope, my - slope * mt AS intercept FROM d, f
"""

ONE_HOT_FACTORS_SQL = """
WITH s AS (SELECT list(DISTINCT o_orderstatus ORDER BY o_orderstatus) FILTER (WHERE o_orderstatus IS NOT NULL) AS c FROM orders),
p AS (SELECT list(DISTINCT o_orderpriority ORDER BY o_orderpriority) FILTER (WHERE o_orderpriority IS NOT NULL) AS c FROM orders)
SELECT o_orderkey,
       [CASE WHEN x = o_orderstatus THEN 1 ELSE 0 END FOR x IN s.c] AS status_onehot,
       [CASE WHEN x = o_orderpriority THEN 1 ELSE 0 END FOR x IN p.c] AS priority_onehot
FROM orders, s, p
"""


def _train_score(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_distinct(spark, data_dir, "train_rows"), read_distinct(spark, data_dir, "score_rows")


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    train, score = _train_score(spark, data_dir)
    means = scaling.fit_means(train, FEATURES)
    filled = scaling.impute(score, FEATURES, means)
    return filled.select("t_id", F.array(*FEATURES).alias("features"))


def _scaled(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    train, score = _train_score(spark, data_dir)
    params = scaling.SCALERS[kind](train, FEATURES)
    return score.select("t_id", scaling.affine_array(FEATURES, params).alias("features"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "standard")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "minmax")


def maxabs_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "maxabs")


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "robust")


def robust_scale_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_distinct(spark, data_dir, "train_rows")
    return scaling.approx_quartiles(train, FEATURES)


def row_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    score = read_distinct(spark, data_dir, "score_rows")
    normed = score.select("t_id", *FEATURES, *[scaling.row_norm(FEATURES, k).alias(f"__{k}") for k in ("l1", "l2", "max")])
    return normed.select(
        "t_id",
        scaling.row_normalize_array(FEATURES, F.col("__l1")).alias("l1"),
        scaling.row_normalize_array(FEATURES, F.col("__l2")).alias("l2"),
        scaling.row_normalize_array(FEATURES, F.col("__max")).alias("linf"),
    )


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    score = read_distinct(spark, data_dir, "score_rows")
    return score.select("t_id", scaling.polynomial_terms(FEATURES).alias("terms"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate")
    return orders.select("o_orderkey", *[c.alias(n) for n, c in feat.calendar_columns("o_orderdate").items()])


def time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate", "o_totalprice")
    t = feat.epoch_seconds("o_orderdate")
    slope, intercept = feat.fit_time_trend(orders, t, "o_totalprice")
    return orders.select(
        "o_orderkey",
        (F.lit(intercept) + F.lit(slope) * t).cast("double").alias("trend"),
        F.lit(slope).cast("double").alias("slope"),
        F.lit(intercept).cast("double").alias("intercept"),
    )


def one_hot_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderstatus", "o_orderpriority")
    coded = feat.one_hot_factor(orders, "o_orderstatus", "status_onehot")
    coded = feat.one_hot_factor(coded, "o_orderpriority", "priority_onehot")
    return coded.select("o_orderkey", "status_onehot", "priority_onehot")


def tag_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag sets per document (its language and its source), as one 0/1 column
    per tag of the sorted vocabulary of all tags. Other characters than letters
    and digits become _ in a column's name; where names then clash, later tags
    get a number behind theirs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source")
    tagged = docs.select(
        "doc_id",
        F.array_compact(F.array(F.concat(F.lit("lang:"), F.col("lang")),
                                F.concat(F.lit("source:"), F.col("source")))).alias("tags"),
    )
    vocab = [r[0] for r in tagged.select(F.explode("tags").alias("t")).distinct().orderBy("t").collect()]
    out = feat.tag_indicators(tagged, "tags", vocab, prefix="")
    return out.toDF(*out.columns[: len(out.columns) - len(vocab)], *column_names(vocab))


def column_names(tags: list[str]) -> list[str]:
    """A column name for each tag, distinct also where case does not count."""
    names, taken = [], set()
    for tag in tags:
        plain = name = "tag_" + "".join(ch if ch.isalnum() else "_" for ch in tag)
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{plain}_{number}"
        taken.add(name.lower())
        names.append(name)
    return names
