"""Small texts, made up for these tests, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, score string"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeilnorstu", k=draw.randint(2, 7))) for _ in range(400)] + ["the", "of", "and"] * 60
    made = {i: " ".join(draw.choices(words, k=draw.randint(6, 90))) for i in range(60)}
    for i in range(8):
        made[100 + i] = made[i]
        made[200 + i] = made[i] + " " + draw.choice(words)
        made[300 + i] = made[i].replace(" ", "  ").upper()
    made |= {900: None, 901: "", 902: " \t\n ", 903: "one two", 904: "One  two", 905: "Ärger über çédille", 906: " ".join(draw.choices(words, k=30_000))}
    return made


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with nulls and with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t), 1, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
