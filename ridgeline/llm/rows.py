"""Selecting whole rows by their key without moving texts when the keys are few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir

#: Up to this many keys (16 MB) go to every task; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose key is among those of ``dropped``."""
    ensure_checkpoint_dir(docs.sparkSession)
    keys = dropped.select(key).checkpoint()
    return docs.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, key, "left_anti").select(*docs.columns)
