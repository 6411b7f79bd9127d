"""Jobs with an output folder write the rows that they return."""

from __future__ import annotations

import pytest

from ridgeline.plans import ensembles


def test_submission_is_written_when_the_holdout_loss_is_low(spark, sf001, tmp_path, monkeypatch):
    result = ensembles.train_and_submit(spark, sf001, out_dir=str(tmp_path / "good"))
    written = spark.read.csv(str(tmp_path / "good" / "submission"), header=True, inferSchema=True)
    expected = {r["t_id"]: r["probability"] for r in result.collect()}
    assert {r["t_id"]: r["probability"] for r in written.collect()} == pytest.approx(expected)

    monkeypatch.setattr(ensembles, "SUCCESS_LOG_LOSS", 0.0)
    ensembles.train_and_submit(spark, sf001, out_dir=str(tmp_path / "bad"))
    assert not (tmp_path / "bad").exists()


def test_chunk_ensemble_writes_class_probabilities_and_members(spark, sf001, tmp_path):
    result = ensembles.chunk_calibrated_ensemble(spark, sf001, size=500, out_dir=str(tmp_path))
    written = spark.read.csv(str(tmp_path / "class_probabilities"), header=True, inferSchema=True)
    assert set(written.columns) == {"0", "1", "t_id"} and written.count() == result.count()
    members = spark.read.parquet(str(tmp_path / "members"))
    assert members.count() == members.select("chunk_id").distinct().count() > 1
