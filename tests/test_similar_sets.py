"""The similarity join against comparing all pairs, at thresholds and sizes where filters could cut too much."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from ridgeline.operators.similar_sets import _signatures, similar_sets


@pytest.mark.parametrize("least, of", [(4, 5), (1, 2), (9, 10), (1, 1)])
def test_similar_sets_equal_all_pairs(spark, least, of):
    draw = random.Random(least * 10 + of)
    # A few terms are in most sets, most terms in few.
    weights = [1000 / (i + 1) for i in range(300)]

    def sets(n):
        found = {frozenset(draw.choices([f"w{i}" for i in range(300)], weights, k=draw.choice([1, 2, 3, 5, 8, 13, 40]))) for _ in range(n)}
        return sorted(map(sorted, found))

    left = sets(250)
    right = sorted(map(sorted, {frozenset(s) for s in sets(250)} | {frozenset(s[:-1] + draw.choices(["w1", "w2", "x"])) for s in left[::2]}))
    expected = {
        (i, j): Fraction(len({*a} & {*b}), len({*a} | {*b}))
        for i, a in enumerate(left) for j, b in enumerate(right) if of * len({*a} & {*b}) >= least * len({*a} | {*b})
    }
    frames = [spark.createDataFrame([*enumerate(side), (9999, [])], "id long, terms array<string>") for side in (left, right)]
    found = {(r["left_id"], r["right_id"]): r["similarity"] for r in similar_sets(*frames, least, of).collect()}
    assert len(expected) > 5 and found == {k: float(v) for k, v in expected.items()}


def test_empty_tables_have_no_similar_sets(spark):
    none = spark.createDataFrame([], "id long, terms array<string>")
    some = spark.createDataFrame([(1, ["a"])], "id long, terms array<string>")
    assert similar_sets(none, some).count() == similar_sets(some, none).count() == 0


def test_few_sets_meet_when_the_vocabulary_is_small(spark):
    draw = random.Random(8)
    sets = sorted({tuple(sorted(draw.sample([f"w{i}" for i in range(60)], 10))) for _ in range(1000)})
    signed = _signatures(spark.createDataFrame([*enumerate(map(list, sets))], "id long, terms array<string>"), 4, 5)
    meeting = signed.join(signed.withColumnRenamed("id", "other"), ["differing", "signature"]).filter("id < other")
    assert meeting.count() < 2 * len(sets)
