"""Weekly models against fits made week by week with dense arithmetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from ridgeline.plans.retraining import MODEL, weekly_retrain
from ridgeline.sources import model_store
from ridgeline.sources.tables import FEATURES, SCHEMAS, read_table


def fitted(x, y):
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(np.eye(len(w)) + (x * (p * (1 - p))[:, None]).T @ x, w + x.T @ (p - y))
    return w


def test_each_week_is_scored_by_what_was_loaded_before(spark, tmp_path):
    draw = np.random.default_rng(11)
    rows = []
    for i in range(400):
        values = draw.random(len(FEATURES)).tolist()
        values[i % 21] = None if i % 9 == 0 else values[i % 21]
        values[20] = None if i < 80 else values[20]
        # Four weeks with a gap; the first second of a Monday belongs to the new week.
        loaded = datetime(2017, 1, 2) + timedelta(days=7 * [0, 1, 3, 4][i // 100], seconds=0 if i % 100 == 0 else i * 1000)
        rows.append((i, *values, int(draw.random() < 0.3 + 0.4 * (values[0] or 0)), loaded))
    frame = spark.createDataFrame(rows, SCHEMAS["train_rows"])
    frame.unionByName(frame.limit(50)).write.parquet(str(tmp_path / "train_rows.parquet"))
    found = {r["week_start"]: r for r in weekly_retrain(spark, str(tmp_path), str(tmp_path / "models")).collect()}
    assert sorted(found) == [date(2017, 1, 2), date(2017, 1, 9), date(2017, 1, 23), date(2017, 1, 30)]
    assert tuple(found[date(2017, 1, 2)])[1:] == (0, 100, None, None)

    x = np.array([[np.nan if v is None else v for v in r[1:22]] for r in rows])
    y = np.array([r[22] for r in rows])
    for n, start in enumerate(sorted(found)[1:], 1):
        means = np.nan_to_num(np.nansum(x[: 100 * n], axis=0) / np.maximum((~np.isnan(x[: 100 * n])).sum(axis=0), 1))
        full = np.column_stack([np.where(np.isnan(x), means, x), np.ones(len(x))])
        p = 1 / (1 + np.exp(-full[100 * n : 100 * n + 100] @ fitted(full[: 100 * n], y[: 100 * n])))
        own, share = y[100 * n : 100 * n + 100], y[: 100 * n].mean()
        assert found[start]["fitted_rows"] == 100 * n and found[start]["scored_rows"] == 100
        assert found[start]["log_loss"] == pytest.approx(-np.mean(np.where(own == 1, np.log(p), np.log(1 - p))))
        assert found[start]["prior_log_loss"] == pytest.approx(-np.mean(np.where(own == 1, np.log(share), np.log(1 - share))))

    stored = str(tmp_path / "models")
    assert model_store.model_as_of(spark, stored, MODEL, date(2017, 1, 8)).count() == 0
    newest = model_store.model_as_of(spark, stored, MODEL, date(2017, 1, 29))
    assert newest.first()["as_of"] == date(2017, 1, 23)
    scored = model_store.score_as_of(read_table(spark, str(tmp_path), "train_rows"), newest, FEATURES)
    assert scored.filter("probability > 0 and probability < 1").count() == 450
