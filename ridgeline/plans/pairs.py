"""Jobs over labelled question pairs: the pair profile, the base-rate
submission, id appearances and their histogram, and groups of equal questions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import profile
from ridgeline.operators.components import connected_components
from ridgeline.sources import files
from ridgeline.sources.tables import SCHEMAS, read_distinct, read_table

PAIR_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT id, qid1, qid2, is_duplicate FROM question_pairs),
ids AS (SELECT qid, count(*) AS n FROM (SELECT qid1 AS qid FROM p UNION ALL SELECT qid2 FROM p) GROUP BY qid),
r AS (SELECT avg(is_duplicate::DOUBLE) AS rate FROM p),
c AS (SELECT least(greatest(rate, 1e-15), 1 - 1e-15) AS q, rate FROM r)
SELECT (SELECT count(*) FROM p)::BIGINT AS pairs,
       round_even((SELECT rate FROM r) * 100, 2) AS positive_pct,
       (SELECT count(*) FROM ids)::BIGINT AS distinct_qids,
       (SELECT count(*) FILTER (WHERE n > 1) FROM ids)::BIGINT AS repeated_qids,
       (SELECT max(n) FROM ids)::BIGINT AS max_appearances,
       (SELECT -(rate * ln(q) + (1 - rate) * ln(1 - q)) FROM c) AS prior_log_loss
"""

QID_FREQUENCIES_SQL = """
WITH p AS (SELECT DISTINCT id, qid1, qid2 FROM question_pairs)
SELECT qid, count(*)::BIGINT AS appearances
FROM (SELECT qid1 AS qid FROM p UNION ALL SELECT qid2 FROM p) GROUP BY qid
"""

QID_HISTOGRAM_SQL = """
WITH p AS (SELECT DISTINCT id, qid1, qid2 FROM question_pairs),
f AS (SELECT qid, count(*) AS n FROM (SELECT qid1 AS qid FROM p UNION ALL SELECT qid2 FROM p) GROUP BY qid),
b AS (SELECT CASE WHEN min(n) = max(n) THEN min(n) - 0.5 ELSE min(n) END::DOUBLE AS lo,
             CASE WHEN min(n) = max(n) THEN max(n) + 0.5 ELSE max(n) END::DOUBLE AS hi FROM f),
w AS (SELECT lo, hi, (hi - lo) / 50.0 AS w FROM b),
bins AS (SELECT range::INTEGER AS bin FROM range(1, 51)),
edges AS (SELECT bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper FROM bins, w)
SELECT e.bin, e.lower, e.upper,
       (SELECT count(*) FROM f WHERE f.n >= e.lower AND (f.n < e.upper OR (e.bin = 50 AND f.n <= e.upper)))::BIGINT AS questions
FROM edges e
"""

PAIR_BASE_RATE_SUBMISSION_SQL = """
WITH p AS (SELECT DISTINCT id, is_duplicate FROM question_pairs)
SELECT DISTINCT test_id, (SELECT avg(is_duplicate::DOUBLE) FROM p) AS is_duplicate FROM pair_tests
"""

QUESTION_GROUPS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT qid1, qid2, is_duplicate FROM question_pairs),
q AS (SELECT qid1 AS qid FROM p UNION SELECT qid2 FROM p),
l AS (SELECT qid1 AS a, qid2 AS b FROM p WHERE is_duplicate = 1 UNION SELECT qid2, qid1 FROM p WHERE is_duplicate = 1),
r(qid, other) AS (SELECT qid, qid FROM q UNION SELECT r.qid, l.b FROM r JOIN l ON l.a = r.other),
g AS (SELECT qid, min(other) AS group_id, count(*) AS group_size FROM r GROUP BY qid),
c AS (SELECT DISTINCT least(qid1, qid2) AS a, greatest(qid1, qid2) AS b FROM p WHERE is_duplicate = 0 AND qid1 <> qid2),
k AS (SELECT x.group_id, count(*) AS n FROM c JOIN g x ON x.qid = c.a JOIN g y ON y.qid = c.b
      WHERE x.group_id = y.group_id GROUP BY x.group_id)
SELECT g.qid, g.group_id, g.group_size, coalesce(k.n, 0) AS conflicts FROM g LEFT JOIN k USING (group_id)
"""


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled pairs from a CSV export: explicit schema, quoted multi-line texts."""
    return files.read_csv(spark, path, SCHEMAS["question_pairs"], free_text=True)


def base_rate_submission(pairs: DataFrame, tests: DataFrame) -> DataFrame:
    """Every distinct test pair gets the training duplicate rate."""
    p = pairs.agg(F.avg(F.col("is_duplicate").cast("double"))).first()[0]
    return tests.select("test_id").distinct().withColumn("is_duplicate", F.lit(p).cast("double"))


def pair_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile of labelled pairs; with ``out_dir``, also writes the base-rate
    submission and the appearance histogram beside it."""
    pairs = read_distinct(spark, data_dir, "question_pairs").select("id", "qid1", "qid2", "is_duplicate")
    result = profile.pair_profile(pairs)
    if out_dir:
        tests = read_distinct(spark, data_dir, "pair_tests")
        files.write_submission(base_rate_submission(pairs, tests), os.path.join(out_dir, "submission"),
                               "test_id", "is_duplicate")
        files.write_csv(profile.frequency_histogram(profile.id_frequencies(pairs)),
                        os.path.join(out_dir, "qid_histogram"))
    return result


def pair_base_rate_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    pairs = read_distinct(spark, data_dir, "question_pairs").select("id", "is_duplicate")
    tests = spark.read.schema(SCHEMAS["pair_tests"]).parquet(os.path.join(data_dir, "pair_tests.parquet"))
    result = base_rate_submission(pairs, tests)
    if out_dir:
        files.write_submission(result, os.path.join(out_dir, "submission"), "test_id", "is_duplicate")
    return result


def qid_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = read_distinct(spark, data_dir, "question_pairs").select("id", "qid1", "qid2")
    return profile.id_frequencies(pairs)


def qid_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = read_distinct(spark, data_dir, "question_pairs").select("id", "qid1", "qid2")
    return profile.frequency_histogram(profile.id_frequencies(pairs))


def question_groups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Groups of questions that ask the same thing, by following duplicate labels,
    with the number of pairs inside the group that a label calls different. With
    ``out_dir``, those contradicting pairs are written for review."""
    pairs = read_table(spark, data_dir, "question_pairs").select(
        F.least("qid1", "qid2").alias("a"), F.greatest("qid1", "qid2").alias("b"), "is_duplicate").distinct()
    questions = pairs.select(F.explode(F.array("a", "b")).alias("qid")).distinct()
    linked = connected_components(pairs.filter("is_duplicate = 1").select("a", "b")).withColumnRenamed("node", "qid")
    groups = questions.join(linked, "qid", "left").select("qid", F.coalesce("component", "qid").alias("group_id"))
    ends = [groups.select(F.col("qid").alias(end), F.col("group_id").alias(f"{end}_group")) for end in ("a", "b")]
    against = pairs.filter("is_duplicate = 0 and a <> b").join(ends[0], "a").join(ends[1], "b").filter("a_group = b_group")
    if out_dir:
        files.write_parquet(against.select(F.col("a_group").alias("group_id"), F.col("a").alias("qid1"), F.col("b").alias("qid2")),
                            os.path.join(out_dir, "contradicting_pairs"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    conflicts = against.groupBy(F.col("a_group").alias("group_id")).agg(F.count(F.lit(1)).alias("conflicts"))
    totals = sizes.join(conflicts, "group_id", "left").select("group_id", "group_size", F.coalesce("conflicts", F.lit(0)).alias("conflicts"))
    return groups.join(totals, "group_id").select("qid", "group_id", "group_size", "conflicts")
