"""The whole pipeline on small tables: each stage takes out what it should and nothing else."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def saved(spark, tmp_path):
    def save(documents, labels, benchmark) -> str:
        tables = {
            "documents": (documents, DOCUMENTS), "labels": (labels, "doc_id long, quality double, toxic int"),
            "benchmark": (benchmark, "item_id string, text string"),
        }
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return save


def test_stages_remove_only_what_they_should(spark, saved):
    draw = random.Random(3)
    # Words and insults are invented for this test.
    words = [f"{a}{b}{c}on" for a in "bdfgklmn" for b in "aeiou" for c in "rstv"]
    insults = ["zurkified", "zurkish", "vlobbed", "vlobby"]
    texts = {i: " ".join(draw.choices(words, k=60) + draw.choices(insults, k=6) * (i % 5 == 0)) for i in range(800)}
    question = " ".join(draw.choices(words, k=14))
    clean = {i for i in texts if i % 5}
    texts |= {1001: texts[1], 1002: texts[2].upper() + " end", 1003: texts[3] + " " + question, 1004: None, 1005: ""}
    texts[1006] = " ".join(draw.choices(words, k=30)) + " mail jo.doe@example.org"
    labels = [(i, 0.5, int(i % 5 == 0)) for i in range(800)]
    folder = saved([(i, t, "en", None, None if t is None else len(t)) for i, t in texts.items()], labels, [("q1", question), ("q2", None)])

    pieces = defaultdict(int)
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces[r["doc_id"]] += r["size"]
    # A few texts may be misjudged by the classifier; the other stages are exact.
    expected = clean | {1005, 1006}
    assert len(expected ^ set(pieces)) <= 8
    assert not {1001, 1002, 1003, 1004} & set(pieces)
    assert all(size == len(texts[i].encode()) + 1 for i, size in pieces.items())


def test_near_copies_from_four_fifths_on_are_removed(spark, saved):
    # One word in the middle is in 5 of 45 or 44 shingles: similarities of 40 / 50 and 39 / 49.
    first, second = ([f"{name}{i}" for i in range(size)] for name, size in (("a", 49), ("b", 48)))
    rows = [(2 * n + k, " ".join(w[:20] + ["new"] * k + w[20 + k :])) for n, w in enumerate((first, second)) for k in (0, 1)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows], DOCUMENTS)
    kept = corpus_pipeline.near_duplicate_texts(spark, docs, saved([], [], []))
    assert {r["doc_id"] for r in kept.collect()} == {0, 2, 3}


def test_empty_tables_give_no_sequences(spark, saved):
    assert corpus_pipeline.run(spark, saved([], [], [])).count() == 0


def test_stages_keep_columns_whose_names_they_use_themselves(spark, saved, docs):
    folder = saved([], [(1, 0.5, 0), (2, None, None)], [("q", "one two")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
