"""Order-insensitive comparison of a Spark result with a DuckDB result:
rows are normalised (NaN and null agree, lists become tuples, timestamps lose
their zone), sorted, and floats compared with a relative tolerance."""

from __future__ import annotations

import datetime
import glob
import math
import os

import numpy as np
import pandas as pd


def duckdb_views(folder: str):
    import duckdb

    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(v):
    if isinstance(v, np.ndarray):
        if v.ndim == 0:
            return normalise(v.item())
        return tuple(normalise(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, (int, float)):
            out.append((1, round(float(x), 4)))
        else:
            out.append((2, str(x)))
    return tuple(out)


def mismatch(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> str | None:
    """None when both frames hold the same rows over the expected columns."""
    cols = list(expected.columns)
    missing = [c for c in cols if c not in got.columns]
    if missing:
        return f"missing columns {missing}"
    a = sorted((tuple(normalise(v) for v in r) for r in got[cols].itertuples(index=False)), key=_sort_key)
    b = sorted((tuple(normalise(v) for v in r) for r in expected[cols].itertuples(index=False)), key=_sort_key)
    if len(a) != len(b):
        return f"{len(a)} rows, expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    if bad:
        return f"{len(bad)} rows differ, first: got {str(bad[0][0])[:400]} expected {str(bad[0][1])[:400]}"
    return None
