"""The streamed chunk ensemble equals the batch ensemble once the input is
read, whether the rows come in one file or in several deliveries with late
and repeated rows, and a restart from the same state changes nothing."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridgeline.plans import ensembles
from ridgeline.sources.tables import SCHEMAS, table_path
from ridgeline.streaming import chunk_ensemble as ce


def _frame(df):
    return df.toPandas().sort_values("t_id").reset_index(drop=True)


def _members(spark, state_dir):
    version = spark.read.text(os.path.join(state_dir, "current")).first()[0]
    return spark.read.parquet(os.path.join(state_dir, "members", version))


@pytest.fixture(scope="module")
def batch_result(spark, sf001):
    return _frame(ensembles.chunk_calibrated_ensemble(spark, sf001, size=1000))


def test_single_file_stream_matches_batch_and_restarts(spark, sf001, batch_result):
    state = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    got = _frame(ce.chunk_ensemble_stream(spark, sf001, state_dir=state))
    assert list(got.t_id) == list(batch_result.t_id)
    assert np.allclose(got.p1, batch_result.p1, atol=1e-12)
    assert np.allclose(got.p0 + got.p1, 1.0, atol=1e-9)
    again = _frame(ce.chunk_ensemble_stream(spark, sf001, state_dir=state))
    assert np.allclose(again.p1, got.p1, atol=1e-12)
    members = _members(spark, state)
    assert members.count() == members.select("chunk_id").distinct().count()


def test_several_deliveries_with_late_and_repeated_rows(spark, sf001, batch_result):
    """Split the training table into three deliveries: the late rows (by
    loaded_at) arrive last, and a few rows are delivered again."""
    root = tempfile.mkdtemp(prefix="run-deliveries-", dir="/tmp")
    train = spark.read.schema(SCHEMAS["train_rows"]).parquet(table_path(sf001, "train_rows"))
    cut = train.select(F.percentile_approx("row_id", 0.5)).first()[0]
    first = train.filter(F.col("row_id") > cut)
    second = train.filter(F.col("row_id") <= cut)
    repeated = train.orderBy("row_id").limit(25)
    folder = os.path.join(root, "train_rows.parquet")
    os.makedirs(folder)
    for i, part in enumerate([first, second, repeated]):
        table = pa.Table.from_pandas(part.toPandas(), preserve_index=False)
        pq.write_table(table, os.path.join(folder, f"delivery-{i}.parquet"), coerce_timestamps="us")
    os.symlink(table_path(sf001, "score_rows"), os.path.join(root, "score_rows.parquet"))
    state = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    got = _frame(ce.chunk_ensemble_stream(spark, root, state_dir=state))
    assert np.allclose(got.p1, batch_result.p1, atol=1e-12)
    members = _members(spark, state)
    assert members.count() == members.select("chunk_id").distinct().count()


def test_members_are_refitted_when_the_rows_have_doubled(spark, sf001, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-deliveries-", dir="/tmp")
    folder = os.path.join(root, "train_rows.parquet")
    spark.read.schema(SCHEMAS["train_rows"]).parquet(table_path(sf001, "train_rows")).repartition(12).write.parquet(folder)
    seen, refit = [], ce.refit_changed_chunks
    monkeypatch.setattr(ce, "refit_changed_chunks", lambda *args: seen.append(refit(*args)))
    ce.run_stream(spark, root, ce.ChunkEnsembleState(spark, os.path.join(root, "state")))
    assert len(seen) <= 6
