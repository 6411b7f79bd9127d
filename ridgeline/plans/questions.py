"""Jobs that compare question texts: the known questions closest to new ones, and
the probability that two questions ask the same thing."""

from __future__ import annotations

import os
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.hashing import hash_uniform
from ridgeline.functions.probability import clip_probability
from ridgeline.operators import linear, metrics, text
from ridgeline.operators.similar_sets import FREQUENT, frequent_terms, similar_sets
from ridgeline.plans.text import CHOSEN_SQL, TOKEN_SQL
from ridgeline.session import cut_lineage, scratch_path
from ridgeline.sources import files
from ridgeline.sources.tables import read_distinct

_SIDE_SQL = """
side{n} AS (SELECT test_id, qid, similarity FROM sides LEFT JOIN best USING (terms) WHERE side = {n})"""

#: Similarities from an inverted list of all terms.
MATCH_KNOWN_QUESTIONS_SQL = CHOSEN_SQL + f""",
known AS (SELECT list_sort(list_distinct({TOKEN_SQL.format(t="text")})) AS terms, min(qid) AS qid FROM chosen GROUP BY 1),
k AS (SELECT qid, len(terms) AS n, unnest(terms) AS term FROM known),
sides AS (SELECT test_id, 1 AS side, list_sort(list_distinct({TOKEN_SQL.format(t="question1")})) AS terms FROM (SELECT DISTINCT * FROM pair_tests)
          UNION ALL SELECT test_id, 2, list_sort(list_distinct({TOKEN_SQL.format(t="question2")})) FROM (SELECT DISTINCT * FROM pair_tests)),
t AS (SELECT terms, len(terms) AS m, unnest(terms) AS term FROM (SELECT DISTINCT terms FROM sides)),
met AS (SELECT terms, qid, n, m, count(*) AS shared FROM t JOIN k USING (term) WHERE 5 * n >= 4 * m AND 5 * m >= 4 * n GROUP BY ALL),
close AS (SELECT terms, qid, shared / (n + m - shared) AS similarity FROM met WHERE 5 * shared >= 4 * (n + m - shared)),
best AS (SELECT terms, qid, similarity FROM close QUALIFY row_number() OVER (PARTITION BY terms ORDER BY similarity DESC, qid) = 1),
{_SIDE_SQL.format(n=1)},{_SIDE_SQL.format(n=2)}
SELECT test_id, side1.qid AS known_qid1, side1.similarity AS similarity1, side2.qid AS known_qid2, side2.similarity AS similarity2
FROM side1 JOIN side2 USING (test_id)
"""


def closest_known(texts: DataFrame, known: DataFrame) -> DataFrame:
    """(all columns of ``texts``, qid, similarity): the known question most similar to each text.

    Both hold ``terms``, a sorted array without repeats. Ties go to the smaller
    ``qid``, and both columns are null where no known question reaches 0.8. Equal
    sets are compared once, however often they appear.
    """
    named = F.sha2(F.array_join("terms", " "), 256)
    texts = cut_lineage(texts.withColumn("id", named))
    # Short numbers stand for the sets while they are compared.
    asked = cut_lineage(texts.groupBy("id").agg(F.first("terms").alias("terms")).select(F.col("id").alias("set"), F.monotonically_increasing_id().alias("id"), "terms"))
    first = known.withColumn("set", named).groupBy("set").agg(F.min("qid").alias("id"), F.first("terms").alias("terms"))
    found = similar_sets(asked, first)
    best = found.groupBy(F.col("left_id").alias("id")).agg(F.max(F.struct("similarity", (-F.col("right_id")).alias("order"))).alias("best"))
    best = best.join(asked.select("id", "set"), "id").select(F.col("set").alias("id"), (-F.col("best.order")).alias("qid"), F.col("best.similarity").alias("similarity"))
    return texts.join(best, "id", "left").drop("id")


def match_known_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link both texts of each test pair to the most similar known question.

    Texts are compared as sets of terms, so case, white space and word order don't
    matter. A text without terms, and one with no known question at 0.8 or more, gets nulls.
    """
    terms = F.array_sort(F.array_distinct(text.tokens("text")))
    pairs = read_distinct(spark, data_dir, "question_pairs").select("id", "qid1", "qid2", "question1", "question2")
    known = text.chosen_texts(pairs).select("qid", terms.alias("terms"))
    tests = read_distinct(spark, data_dir, "pair_tests")
    sides = tests.select("test_id", F.posexplode(F.array("question1", "question2")).alias("side", "text")).select("test_id", "side", terms.alias("terms"))
    found = closest_known(sides, known)

    def of_side(side: int, name: str):
        return F.max(F.when(F.col("side") == side, F.col(name)))

    return found.groupBy("test_id").agg(
        of_side(0, "qid").alias("known_qid1"), of_side(0, "similarity").alias("similarity1"),
        of_side(1, "qid").alias("known_qid2"), of_side(1, "similarity").alias("similarity2"),
    )


PAIR_FEATURES = [
    "equal", "shared_terms", "shared_weight", "shared_steps", "rarest_apart", "rarest_shared", "longer", "length_ratio",
]


def folded_tokens(text_column: str) -> F.Column:
    """Tokens that upper- or lower-casing the text does not change (ß and SS are one)."""
    return text.tokens(F.upper(text_column))


def _ratio(part: F.Column, whole: F.Column) -> F.Column:
    """Their quotient, 0 for an empty whole; neither is worked out twice."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def _once(rows: DataFrame, **columns: F.Column) -> DataFrame:
    """``rows`` with more columns, worked out once for each row however often they are used later.

    Spark would otherwise put a column's expression wherever the column is used."""
    return rows.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def pair_features(pairs: DataFrame, key: str, frequent: DataFrame, entries: int) -> DataFrame:
    """(key, other columns, features) of the texts ``question1`` and ``question2``; both orders give the same.

    Terms weigh by their rarity: the logarithm of how many of all ``entries`` there
    are for one of the term. Terms too rare to be in ``frequent`` weigh alike.
    """
    kept = [c for c in pairs.columns if c not in (key, "question1", "question2")]
    sides = _once(pairs.select(key, *kept, "question1", "question2"), a=folded_tokens("question1"), b=folded_tokens("question2"))

    def steps(tokens: str) -> F.Column:
        """Each token with the one after it."""
        return F.zip_with(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))), lambda x, y: F.concat_ws(" ", x, y))

    sides = _once(
        sides.drop("question1", "question2"), both=F.array_intersect("a", "b"), either=F.array_union("a", "b"), steps_a=steps("a"), steps_b=steps("b"),
    )
    short, long = F.least(F.size("a"), F.size("b")), F.greatest(F.size("a"), F.size("b"))
    plain = {
        "equal": (F.col("a") == F.col("b")).cast("double"), "shared_terms": _ratio(F.size("both"), F.size("either")),
        "shared_steps": _ratio(F.size(F.array_intersect("steps_a", "steps_b")), F.size(F.array_union("steps_a", "steps_b"))),
        "longer": F.log1p(long.cast("double")), "length_ratio": _ratio(short, long),
    }
    rows = _once(sides, **{n: c.cast("double") for n, c in plain.items()}).select(key, *kept, *plain, "both", F.explode_outer("either").alias("term"))
    rows = rows.select(key, *kept, *plain, "term", F.array_contains("both", F.col("term")).alias("both"))
    weight = F.when(F.col("term").isNotNull(), F.log1p(F.lit(float(entries)) / F.coalesce("n", F.lit(max(1.0, entries / FREQUENT))))).otherwise(0.0)
    rows = rows.join(F.broadcast(frequent), "term", "left").withColumn("weight", weight)
    shared, apart = F.when(F.col("both"), F.col("weight")).otherwise(0.0), F.when(F.col("both"), 0.0).otherwise(F.col("weight"))
    # Rounding the sums keeps them the same in whatever order the terms of a pair are added.
    found = rows.groupBy(key).agg(
        *(F.first(c).alias(c) for c in [*kept, *plain]), F.round(F.sum(shared), 9).alias("s"), F.round(F.sum("weight"), 9).alias("w"),
        F.max(apart).alias("rarest_apart"), F.max(shared).alias("rarest_shared"),
    )
    return found.select(key, *kept, *plain, _ratio(F.col("s"), F.col("w")).alias("shared_weight"), "rarest_apart", "rarest_shared")


#: All products of two features, so that a linear model can weigh one by another. ``equal`` is 0 or 1, its own square.
_PRODUCTS = [(a, b) for i, a in enumerate(PAIR_FEATURES) for b in PAIR_FEATURES[i:] if (a, b) != ("equal", "equal")]


def _with_products(x: np.ndarray) -> np.ndarray:
    left, right = ([PAIR_FEATURES.index(pair[side]) for pair in _PRODUCTS] for side in (0, 1))
    return np.hstack([x, x[:, left] * x[:, right]])


def _probability(features: DataFrame, weights: np.ndarray) -> DataFrame:
    products = {f"{a}_x_{b}": F.col(a) * F.col(b) for a, b in _PRODUCTS}
    return linear.predict_logistic(features.withColumns(products), [*PAIR_FEATURES, *products], weights)


def pair_duplicate_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None, holdout: float = 0.25) -> DataFrame:
    """The probability that both questions of each test pair ask the same thing.

    A logistic model is fitted on features of the two texts alone, first without a
    random quarter of the labelled pairs to measure its log loss, then with all of
    them. ``out_dir`` (by default a new folder under the checkpoint folder) gets the
    ``submission`` as CSV and ``holdout_report``, where the log loss stands beside
    that of always predicting the duplicate share of the other pairs.
    """
    out_dir = out_dir or scratch_path(spark, f"pair-scores-{uuid4().hex}")
    labelled = read_distinct(spark, data_dir, "question_pairs").select("id", "question1", "question2", "is_duplicate")
    tests = read_distinct(spark, data_dir, "pair_tests")
    texts = labelled.select(F.explode(F.array("question1", "question2")).alias("text")).distinct()
    terms = cut_lineage(texts.select(F.array_distinct(folded_tokens("text")).alias("terms")))
    entries = terms.agg(F.sum(F.size("terms"))).first()[0] or 0
    frequent = cut_lineage(frequent_terms(terms))

    known = cut_lineage(pair_features(labelled, "id", frequent, entries).withColumn("held_out", hash_uniform(29, "id") < holdout))
    fitting, held = known.filter("not held_out"), known.filter("held_out")
    # Both models are fitted in the same passes, and the products are made there.
    nothing = np.zeros(len(PAIR_FEATURES))
    weights = linear.fit_views(known, PAIR_FEATURES, "is_duplicate", F.col("held_out").cast("int"), {
        "measured": linear.View(lambda held: held == 0, nothing, _with_products), "final": linear.View(lambda held: held >= 0, nothing, _with_products),
    })
    scored = _probability(held, weights["measured"])
    share = fitting.agg(F.avg("is_duplicate")).first()[0]
    report = scored.agg(
        F.count(F.lit(1)).alias("pairs"), metrics.log_loss("is_duplicate", "probability").alias("log_loss"),
        metrics.log_loss("is_duplicate", F.lit(share).cast("double")).alias("base_rate_log_loss"),
    )
    files.write_csv(report, os.path.join(out_dir, "holdout_report"))

    asked = _probability(pair_features(tests, "test_id", frequent, entries), weights["final"])
    result = cut_lineage(asked.select("test_id", clip_probability("probability", 1e-9).alias("is_duplicate")))
    files.write_submission(result, os.path.join(out_dir, "submission"), "test_id", "is_duplicate")
    return result
