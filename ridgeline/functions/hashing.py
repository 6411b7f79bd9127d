"""Seeded hash used for every random choice.

``h(seed, key)`` is the first 8 hex digits of ``md5("<seed>:<key>")`` read as an
unsigned 32-bit integer. It depends only on the key, never on partitioning or
row order, so a split is the same on any cluster and can be recomputed in SQL
(DuckDB: ``('0x' || substr(md5(seed || ':' || key), 1, 8))::BIGINT``).
Ties of the 32-bit value are broken by the key itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = float(1 << 32)


def hash_key_string(*cols: str | Column) -> Column:
    """Key text hashed for a row: the key columns joined by ':'."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.concat_ws(":", *[p.cast("string") for p in parts])


def hash32(seed: int, *cols: str | Column) -> Column:
    """Seeded 32-bit hash in [0, 2^32) as a bigint."""
    text = F.concat(F.lit(f"{seed}:"), hash_key_string(*cols))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_uniform(seed: int, *cols: str | Column) -> Column:
    """Seeded pseudo-uniform value in [0, 1)."""
    return hash32(seed, *cols) / F.lit(HASH_RANGE)
