"""Column helpers, user metrics and file readers against plain Python."""

from __future__ import annotations

import math

import pytest

from ridgeline.functions.probability import argmax_class, softmax
from ridgeline.plans.pairs import read_pairs_csv
from ridgeline.sources import files
from ridgeline.sources.tables import SCHEMAS, feature_columns


def test_softmax_sums_to_one_and_its_largest_entry_wins(spark):
    rows = [[1.0, 3.0, 2.0], [1000.0, 1000.0, -1000.0], [0.0]]
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, m array<double>")
    found = frame.select("id", softmax("m").alias("p"), softmax("m", negate=True).alias("q"), argmax_class("m").alias("best")).orderBy("id").collect()
    for row, margins in zip(found, rows, strict=True):
        for name, sign in (("p", 1), ("q", -1)):
            top = max(sign * m for m in margins)
            total = sum(math.exp(sign * m - top) for m in margins)
            assert row[name] == pytest.approx([math.exp(sign * m - top) / total for m in margins])
        assert row["best"] == margins.index(max(margins))


def test_question_texts_survive_a_csv_file(spark, tmp_path):
    # Made-up questions with quotes, separators and line breaks.
    rows = [(1, 2, 3, 'What is "x", y?', "two\nlines", 1), (2, 4, 5, "é, 日本", "back\\slash", 0)]
    files.write_csv(spark.createDataFrame(rows, SCHEMAS["question_pairs"]), str(tmp_path / "pairs"), single_file=True)
    assert sorted(map(tuple, read_pairs_csv(spark, str(tmp_path / "pairs")).collect())) == rows
    paths = [r["path"] for r in files.file_manifest(spark, str(tmp_path), "*.csv").collect()]
    assert len(paths) == 1 and paths[0].endswith(".csv")


def test_partitioned_files_and_groups_of_columns(spark, tmp_path):
    frame = spark.createDataFrame([(1, 0.5, 0.25, "train"), (2, 0.1, 0.2, "test")], "id int, feature10 double, feature2 double, split string")
    files.write_parquet(frame, str(tmp_path / "parts"), ["split"])
    assert (tmp_path / "parts" / "split=train").is_dir() and spark.read.parquet(str(tmp_path / "parts")).count() == 2
    assert feature_columns(frame) == ["feature2", "feature10"]
