"""Jobs on tables with hardly any rows, and names that clash."""

from __future__ import annotations

import pytest

from ridgeline.plans import features, imaging
from ridgeline.sources.tables import SCHEMAS


@pytest.mark.parametrize("patients", [0, 1])
def test_patients_are_reported_when_there_are_hardly_any(spark, tmp_path, patients):
    masks = [(f"s{i}", 0, i, 4, 4, [0.0] * 15 + [1.0]) for i in range(patients)]
    for name, rows in (("mask_scores", masks), ("patients", [(i, 1) for i in range(patients)])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = imaging.patient_classify(spark, str(tmp_path)).collect()
    assert len(rows) == 12 and {r["support"] for r in rows if r["label_class"] == "1"} == {patients}


def test_regions_are_found_once_for_all_models(spark, tmp_path, monkeypatch):
    for name, rows in (("mask_scores", [("s", 0, 1, 4, 4, [0.0] * 15 + [1.0])]), ("patients", [(1, 1)])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    folded, deal = [], imaging.splits.stratified_folds
    monkeypatch.setattr(imaging.splits, "stratified_folds", lambda rows, *args: folded.append(rows) or deal(rows, *args))
    imaging.patient_classify(spark, str(tmp_path))
    assert not folded[0].inputFiles()


def test_tags_that_differ_in_punctuation_keep_their_own_columns(spark, tmp_path):
    rows = [(1, "t", "en", "a-b", 1), (2, "t", None, "a_b", 1), (3, "t", "en", "A b", 1)]
    spark.createDataFrame(rows, SCHEMAS["documents"]).write.parquet(str(tmp_path / "documents.parquet"))
    result = features.tag_indicators(spark, str(tmp_path))
    result.write.parquet(str(tmp_path / "out"))
    found = {r["doc_id"]: tuple(r)[2:] for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert len(set(found.values())) == 3 and [sum(found[i]) for i in (1, 2, 3)] == [2, 1, 2]
    assert len({c.lower() for c in result.columns}) == len(result.columns)
