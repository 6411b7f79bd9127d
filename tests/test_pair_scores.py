"""What two texts may and may not change in their score, and the report on held-out pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridgeline.plans.questions import PAIR_FEATURES, pair_duplicate_scores, pair_features

# Made-up questions.
PAIRS = [
    ("How do I bake bread?", "What is the way to bake a bread"), ("Straße und Haus", "haus"), (None, "where is it"), (None, None), ("", "?"),
    ("what is what is what", "is what"), ("alpha beta gamma delta", "alpha beta gamma delta"),
]


def test_order_case_and_white_space_do_not_change_features(spark):
    def changed(change):
        return [(i, *change(*pair)) for i, pair in enumerate(PAIRS)]

    frequent = spark.createDataFrame([("is", 9), ("what", 5)], "term string, n long")
    results = []
    for change in (
        lambda a, b: (a, b), lambda a, b: (b, a), lambda a, b: (a and a.upper(), b and b.lower()),
        lambda a, b: (a and f"  {a}\n", b and b.replace(" ", " \t")),
    ):
        frame = spark.createDataFrame(changed(change), "id long, question1 string, question2 string")
        results.append({r["id"]: [r[f] for f in PAIR_FEATURES] for r in pair_features(frame, "id", frequent, 100).collect()})
    assert len(results[0]) == len(PAIRS) and all(r == results[0] for r in results)
    by_name = {i: dict(zip(PAIR_FEATURES, values, strict=True)) for i, values in results[0].items()}
    assert by_name[6]["equal"] == by_name[6]["shared_weight"] == by_name[6]["shared_steps"] == 1.0
    assert by_name[5]["shared_terms"] == 1.0 and by_name[5]["shared_steps"] == 0.5 and by_name[5]["equal"] == 0.0
    assert by_name[2]["shared_weight"] == 0.0


@pytest.mark.parametrize("tables", ["odd"])
def test_scores_are_written_and_beat_the_base_rate(spark, data_root, tmp_path, tables):
    result = pair_duplicate_scores(spark, f"{data_root}/{tables}", out_dir=str(tmp_path))
    tests = spark.read.parquet(f"{data_root}/{tables}/pair_tests.parquet")
    assert result.count() == result.select("test_id").distinct().count() == tests.select("test_id").distinct().count()
    assert result.filter("is_duplicate > 0 and is_duplicate < 1").count() == result.count()
    report = spark.read.csv(str(tmp_path / "holdout_report"), header=True, inferSchema=True).first()
    assert report["log_loss"] < report["base_rate_log_loss"] and report["pairs"] > 10
    written = spark.read.csv(str(tmp_path / "submission"), header=True, inferSchema=True)
    assert written.columns == ["test_id", "is_duplicate"] and written.count() == result.count()
    same = result.join(tests.distinct(), "test_id").groupBy("question1", "question2").agg((F.max("is_duplicate") - F.min("is_duplicate")).alias("gap"))
    assert same.filter("gap > 0").count() == 0


def test_texts_are_split_once_for_all_features(spark):
    pairs = spark.createDataFrame([(i, *pair) for i, pair in enumerate(PAIRS)], "id long, question1 string, question2 string").repartition(1)
    frequent = spark.createDataFrame([("is", 9)], "term string, n long")
    plan = pair_features(pairs, "id", frequent, 100)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 2
