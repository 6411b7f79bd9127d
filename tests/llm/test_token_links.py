"""Token links against a version that compares all pairs of tokens of a text."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from ridgeline.llm import token_links
from ridgeline.llm.token_links import Rows, Vocabularies, product, transposed

# Made up for this test: special tokens as plain text, white space, other scripts, and a text that
# the second vocabulary does not give back.
ODD = {
    1000: "x <|endoftext|> </s> <unk> <0x41>", 1001: "a▁b", 1002: " " * 400 + "x", 1003: "日本語 のテキスト 🎉🎉", 1004: "\n\n\t \r\n",
    1005: "\x00", 1006: "x", 1007: "naïve café " * 300,
}


@pytest.fixture(scope="module")
def names():
    folder = os.environ["TOKENIZER_DIR"]
    return Vocabularies(*(open(os.path.join(folder, f), "rb").read() for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")))


def spans(ids, tokens):
    end, found = 0, []
    for i in ids:
        found.append((end, end := end + len(tokens[i]), i))
    return found


def plain(texts, names, links):
    """Expected rows by text, from all pairs of tokens."""
    rows, linked = {}, {}
    for key, text in texts.items():
        a = names.first.encode_ordinary(" " + text) if text else []
        b = names.second.encode(text) if text else []
        if text and b"".join(names.bytes_b[i] for i in b) != (" " + text).encode():
            a, b = [], []
        a, b = spans(a, names.bytes_a), spans(b, names.bytes_b)
        cuts = sorted({x[1] for x in a} & {x[1] for x in b})
        group = {x: next(k for k, cut in enumerate(cuts) if x[1] <= cut) for x in {*a, *b}}
        test = {
            "ends": lambda x, y: x[1] == y[1], "overlap": lambda x, y: x[0] < y[1] and y[0] < x[1], "group": lambda x, y: group[x] == group[y],
        }[links]
        linked[key] = Counter((x[2], y[2]) for x in a for y in b if test(x, y))
        sides = [[[str(x[2]) for x in side if group[x] == k] for side in (a, b)] for k in range(len(cuts))]
        listed = ";".join("|".join(",".join(side) for side in g) for g in sides)
        rows[key] = (len(a), len(b), len(cuts), sum(linked[key].values()), sha256(listed.encode()).hexdigest() if a else "")
    total = sum(linked.values(), Counter())
    highest = {b: max(n for (_, y), n in total.items() if y == b) for _, b in total}
    best = {k: sum(n for p, n in found.items() if total[p] == highest[p[1]]) for k, found in linked.items()}
    return {k: (*rows[k][:4], best[k], sum(n * total[p] for p, n in linked[k].items()), rows[k][4]) for k in texts}, total


@pytest.mark.parametrize("links", token_links.LINKS)
def test_links_equal_all_pairs_of_tokens(spark, texts, names, links, monkeypatch):
    monkeypatch.setattr(token_links, "BROADCAST_PAIRS", 10 if links == "group" else 1_000_000)
    short = {k: t for k, t in texts.items() if t is None or len(t) < 600} | {k: t for k, t in ODD.items() if len(t) < 600}
    rows = [(k, t, 1, "x") for k, t in short.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id long, pairs string")
    expected, total = plain(short, names, links)
    found, pairs = token_links.token_links(frame, links=links)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    assert {(r["a"], r["b"]): r["links"] for r in pairs.collect()} == total
    assert expected[1001] == (0, 0, 0, 0, 0, 0, "") and expected[1002][0] > 100


def test_repeated_rows_long_texts_and_empty_tables(spark, texts, no_docs):
    frame = spark.createDataFrame([(1, texts[906]), (1, texts[906]), (None, ODD[1007]), (2, None)], "doc_id long, text string")
    found = token_links.token_links(frame)[0].collect()
    assert len(found) == 4 and len({tuple(r) for r in found}) == 3
    assert all(r["n_groups"] == r["n_links"] for r in found)
    assert token_links.token_links(no_docs)[0].count() == 0


def test_tokens_equal_the_full_tokenizer_file(names, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    for text in [*texts.values(), *ODD.values()]:
        assert whole.encode(" " + (text or ""), add_special_tokens=False).ids == names.first.encode_ordinary(" " + (text or ""))


def test_products_equal_dense_ones_in_blocks_of_any_size(monkeypatch):
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 3, (40, 30)), rng.integers(0, 3, (30, 20))

    def sparse(dense):
        rows, columns = np.nonzero(dense)
        return Rows(np.searchsorted(rows, np.arange(len(dense) + 1)), columns, dense[rows, columns], dense.shape[1])

    for size in (1, 50, 10**6):
        monkeypatch.setattr(token_links, "BLOCK_ENTRIES", size)
        out = np.zeros((40, 20), int)
        for rows, columns, values in product(sparse(a), transposed(sparse(b.T))):
            out[rows, columns] = values
        assert (out == a @ b).all()
