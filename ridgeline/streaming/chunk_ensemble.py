"""Incremental chunk ensemble over a stream of training rows.

Training rows arrive as a Structured Streaming file source with the table's
declared schema. Each micro-batch appends its rows to a state table in the
job's state folder; exact copies (late re-deliveries) collapse on ``row_id``
when the state is read, so a repeated row changes nothing. Whenever the rows
have doubled, and when the input is exhausted, the distinct rows are imputed at their current means and cut into chunks by ``row_id`` rank;
a fingerprint per chunk (row count and the xor of row hashes) shows which
chunks changed, and only those are refitted. Members are upserted by
``chunk_id``: a new members version keeps the unchanged members and replaces
the changed ones, so there is never more than one member per chunk.

The stream's checkpoint and the members versions live in the state folder
(under ``spark.checkpoint.dir`` unless the caller names one), so a stopped
job restarts from its last committed batch without losing or doubling
members. When the input is exhausted the scoring rows are scored with every
member, equal weight, as ``chunk_calibrated_ensemble`` does in batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import scaling, splits
from ridgeline.operators.chunk_members import MEMBER_SCHEMA, fit_members, mean_vote
from ridgeline.session import cut_lineage, persist, scratch_path
from ridgeline.sources import files
from ridgeline.sources.tables import FEATURES, SCHEMAS, distinct_rows, read_distinct, table_path

#: A member with the row count and the fingerprint of the chunk it was fitted on.
STATE_SCHEMA = f"{MEMBER_SCHEMA}, rows bigint, fingerprint bigint"


class ChunkEnsembleState:
    """Folders of one incremental ensemble: arrived rows, members versions,
    the pointer to the current version and the stream checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.rows = os.path.join(root, "rows")
        self.members = os.path.join(root, "members")
        self.current = os.path.join(root, "current")
        self.checkpoint = os.path.join(root, "checkpoint")

    def current_members(self) -> DataFrame:
        if not _exists(self.spark, os.path.join(self.current, "_SUCCESS")):
            return self.spark.createDataFrame([], STATE_SCHEMA)
        version = self.spark.read.text(self.current).first()[0]
        return self.spark.read.schema(STATE_SCHEMA).parquet(os.path.join(self.members, version))

    def commit(self, members: DataFrame) -> None:
        """Write a new version, then point to it; a replayed batch never writes over the version it reads."""
        version = uuid.uuid4().hex
        members.write.parquet(os.path.join(self.members, version))
        self.spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("overwrite").text(
            self.current)

    def distinct_rows(self) -> DataFrame:
        seen = self.spark.read.schema(SCHEMAS["train_rows"]).parquet(self.rows)
        return distinct_rows(seen, "train_rows").select("row_id", *FEATURES, "target")


def refit_changed_chunks(state: ChunkEnsembleState, size: int, seed: int) -> None:
    """Refit the members of chunks whose imputed rows changed and keep all others."""
    rows = state.distinct_rows()
    means = scaling.fit_means(rows, FEATURES)
    chunked = persist(splits.chunk_assign(scaling.impute(rows, FEATURES, means), "row_id", size))
    prints = chunked.groupBy("chunk_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bit_xor(F.xxhash64("row_id", *FEATURES, "target")).alias("fingerprint"))
    previous = state.current_members()
    known = ["chunk_id", "rows", "fingerprint"]
    changed = cut_lineage(prints.join(previous.select(*known), known, "left_anti"))
    if not changed.isEmpty():
        fresh = fit_members(chunked.join(changed.select("chunk_id"), "chunk_id", "left_semi"), FEATURES, seed=seed)
        kept = previous.join(changed, "chunk_id", "left_anti")
        state.commit(kept.unionByName(fresh.join(changed, "chunk_id")))
    chunked.unpersist()


def _path(spark: SparkSession, path: str):
    """The cluster's file system and ``path`` on it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def run_stream(spark: SparkSession, data_dir: str, state: ChunkEnsembleState, size: int = 1000, seed: int = 42,
               max_files_per_trigger: int = 1) -> None:
    """Consume every available training file, one micro-batch per
    ``max_files_per_trigger`` files, then stop (``availableNow``).

    A late row can shift all chunks, so members are refitted from all rows. That is
    done whenever the arrived rows have doubled, and at the end: however many files
    there are, the refits together read a few times the rows of the table."""
    path = table_path(data_dir, "train_rows")
    reader = spark.readStream.schema(SCHEMAS["train_rows"]).option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_directory(spark, path):
        # A single delivered file: watch its folder for that file name only.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    source = reader.parquet(path)

    fitted = 0

    def upsert(batch: DataFrame, batch_id: int) -> None:
        nonlocal fitted
        batch.write.mode("append").parquet(state.rows)
        arrived = spark.read.schema(SCHEMAS["train_rows"]).parquet(state.rows).count()
        if arrived >= 2 * fitted:
            refit_changed_chunks(state, size, seed)
            fitted = arrived

    query = (
        source.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    refit_changed_chunks(state, size, seed)


def score_with_members(spark: SparkSession, data_dir: str, state: ChunkEnsembleState) -> DataFrame:
    """Equal-weight mean over all current members for each distinct scoring
    row, with nulls at the training means of every row received."""
    rows = state.distinct_rows()
    means = scaling.fit_means(rows, FEATURES)
    score = scaling.impute(read_distinct(spark, data_dir, "score_rows").select("t_id", *FEATURES), FEATURES, means)
    return mean_vote(score, state.current_members(), FEATURES)


def chunk_ensemble_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 1000,
                          seed: int = 42, state_dir: str | None = None) -> DataFrame:
    """Stream the training rows into one calibrated member per ``size``-row
    chunk and score every scoring row with all members (t_id, p0, p1).

    Pass the same ``state_dir`` to resume a stopped run; without one a new
    state folder is taken under the session's checkpoint folder. With
    ``out_dir`` the probabilities are written as CSV (columns 0, 1, t_id)."""
    root = state_dir or scratch_path(spark, f"chunk-ensemble-{uuid.uuid4().hex}")
    state = ChunkEnsembleState(spark, root)
    run_stream(spark, data_dir, state, size, seed)
    result = score_with_members(spark, data_dir, state)
    if out_dir:
        files.write_class_probabilities(result, os.path.join(out_dir, "class_probabilities"))
    return result
