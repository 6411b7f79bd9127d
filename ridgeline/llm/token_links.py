"""Links between the tokens of two tokenizers, from products of sparse incidence matrices.

Both tokenizers cut the same bytes. Matrix A has a row for each token of the first
and a column for each byte, B likewise for the second, both in compressed rows.
Row i of A·Bᵀ adds up the rows of Bᵀ for the bytes of token i (Gustavson's way), so
its entries are the tokens of B that overlap it and the bytes they share. Overlaps
that end at the same byte cut a text into groups. A second pair of matrices says how
often a token id stands in each group, and their product counts the links of tokens
that share a group without listing them one by one.

Texts are tokenized once. What a text keeps is one entry for each pair of ids that
it links. These entries are added up over the corpus, and the sums go back to the
texts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import scratch_path, ship_package

#: Bytes of text whose matrices are held at once; a longer text is handled alone.
PORTION_BYTES = 500_000
#: Entries added up at once in a product.
BLOCK_ENTRIES = 2_000_000
#: Up to this many linked id pairs (16 bytes each) go to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000

#: How the byte-level vocabulary splits texts before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LINKS = ("ends", "overlap", "group")


class Rows(NamedTuple):
    """A sparse matrix by rows: entries ``starts[i]`` to ``starts[i + 1]`` belong to row i."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def transposed(matrix: Rows) -> Rows:
    order = np.argsort(matrix.columns, kind="stable")
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    starts = np.concatenate([[0], np.cumsum(np.bincount(matrix.columns, minlength=matrix.width))])
    return Rows(starts, rows[order], matrix.values[order], len(matrix.starts) - 1)


def product(a: Rows, b: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and values of the entries of a·b, some rows at a time."""
    sizes = np.diff(b.starts)[a.columns]
    before = np.concatenate([[0], np.cumsum(sizes)])[a.starts]
    low, n_rows = 0, len(a.starts) - 1
    while low < n_rows:
        high = max(low + 1, int(np.searchsorted(before, before[low] + BLOCK_ENTRIES, side="right")) - 1)
        part = slice(a.starts[low], a.starts[high])
        size, named = sizes[part], a.columns[part]
        at = np.arange(size.sum()) + np.repeat(b.starts[named] - (np.cumsum(size) - size), size)
        rows = np.repeat(np.repeat(np.arange(low, high), np.diff(a.starts[low : high + 1])), size)
        key = rows * b.width + b.columns[at]
        order = np.argsort(key, kind="stable")
        key, values = key[order], (np.repeat(a.values[part], size) * b.values[at])[order]
        if len(key):
            heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            yield key[heads] // b.width, key[heads] % b.width, np.add.reduceat(values, heads)
        low = high


class Vocabularies:
    """Two tokenizers over the same bytes: a space and the text."""

    def __init__(self, ranks: bytes, pieces: bytes) -> None:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(merges.values()) + 1)
        for token, rank in merges.items():
            self.bytes_a[rank] = token
        model = self.second
        self.bytes_b = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) or model.is_unknown(i)
            else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]
        self.length_a, self.length_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))
        # A token's decimal id with what follows it: inside its side of a group, and at the side's end.
        self.names = [f"{i}{mark}" for i in range(len(self.bytes_a)) for mark in ",|"]
        self.names += [f"{i}{mark}" for i in range(len(self.bytes_b)) for mark in ",;"]

    def encoded(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """Both token lists of each text; empty ones where a tokenizer does not give back the text's bytes."""
        seconds = self.second.encode([text or "" for text in texts], num_threads=1)
        for text, b in zip(texts, seconds, strict=True):
            if not text:
                yield [], []
                continue
            spaced = " " + text
            a, expected = self.first.encode_ordinary(spaced), spaced.encode()
            same = all(b"".join(map(names.__getitem__, ids)) == expected for names, ids in ((self.bytes_a, a), (self.bytes_b, b)))
            yield (a, b) if same else ([], [])


@lru_cache(maxsize=1)
def _vocabularies(ranks: bytes, pieces: bytes) -> Vocabularies:
    return Vocabularies(ranks, pieces)


def _tokens_by_bytes(ends: np.ndarray) -> Rows:
    size = int(ends[-1])
    return Rows(np.concatenate([[0], ends]), np.arange(size), np.ones(size, np.int64), size)


def _ids_by_groups(ids: np.ndarray, groups: np.ndarray, n_groups: int) -> tuple[np.ndarray, Rows]:
    """The distinct ids, and how often each stands in each group."""
    distinct, row = np.unique(ids, return_inverse=True)
    cells, values = np.unique(row * n_groups + groups, return_counts=True)
    starts = np.searchsorted(cells, np.arange(len(distinct) + 1) * n_groups)
    return distinct, Rows(starts, cells % n_groups, values, n_groups)


def linked_texts(tokens: list[tuple[list[int], list[int]]], names: Vocabularies, links: str) -> list[tuple]:
    """(n_a, n_b, n_groups, n_links, groups_sha256, pairs, counts) for each text.

    ``pairs`` holds the linked id pairs as ``a * size of the second vocabulary + b``
    and ``counts`` how many links of the text hold each.
    """
    n_a, n_b = (np.array([len(t[side]) for t in tokens]) for side in (0, 1))
    empty = (0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))
    if not n_a.any():
        return [empty] * len(tokens)
    a, b = (np.concatenate([np.array(t[side], np.int64) for t in tokens]) for side in (0, 1))
    text_a, text_b = (np.repeat(np.arange(len(tokens)), n) for n in (n_a, n_b))
    ends_a, ends_b = np.cumsum(names.length_a[a]), np.cumsum(names.length_b[b])
    overlaps = [(i, j) for i, j, _ in product(_tokens_by_bytes(ends_a), transposed(_tokens_by_bytes(ends_b)))]
    i, j = (np.concatenate(x) for x in zip(*overlaps, strict=True))
    together = ends_a[i] == ends_b[j]
    cuts = ends_a[i[together]]
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    text_cut = text_a[i[together]]

    vocabulary = len(names.bytes_b)
    span = len(names.bytes_a) * vocabulary
    if links == "group":
        # Ids count per text, so that a product never mixes texts.
        ids_a, rows_a = _ids_by_groups(text_a * len(names.bytes_a) + a, group_a, len(cuts))
        ids_b, rows_b = _ids_by_groups(text_b * vocabulary + b, group_b, len(cuts))
        found = [(ids_a[r] * vocabulary + ids_b[c] % vocabulary, n) for r, c, n in product(rows_a, transposed(rows_b))]
        keys, counts = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    else:
        kept = together if links == "ends" else slice(None)
        keys, counts = np.unique(text_a[i[kept]] * span + a[i[kept]] * vocabulary + b[j[kept]], return_counts=True)

    last_a, last_b = (np.concatenate([g[1:] != g[:-1], [True]]) for g in (group_a, group_b))
    in_order = np.empty(len(a) + len(b), np.int64)
    in_order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + last_a
    in_order[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = 2 * (len(names.bytes_a) + b) + last_b

    edges = np.arange(len(tokens) + 1)
    of_pairs, of_groups = np.searchsorted(keys, edges * span), np.searchsorted(text_cut, edges)
    of_tokens = np.concatenate([[0], np.cumsum(n_a + n_b)])
    rows = []
    for k in range(len(tokens)):
        if not n_a[k]:
            rows.append(empty)
            continue
        listed = "".join(map(names.names.__getitem__, in_order[of_tokens[k] : of_tokens[k + 1]].tolist()))[:-1]
        own = slice(of_pairs[k], of_pairs[k + 1])
        rows.append((
            int(n_a[k]), int(n_b[k]), int(of_groups[k + 1] - of_groups[k]), int(counts[own].sum()),
            sha256(listed.encode()).hexdigest(), keys[own] - k * span, counts[own],
        ))
    return rows


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start = size = 0
    for row, text in enumerate(batch.column(1)):
        size += text.as_buffer().size if text.is_valid else 0
        if size > PORTION_BYTES or row + 1 - start == 1000:
            yield batch.slice(start, row + 1 - start)
            start, size = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


_LINKED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, counts array<long>"


def _link(files, links: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _vocabularies(*files.value)
        for batch in batches:
            for part in _portions(batch):
                rows = linked_texts(list(names.encoded(part.column(1).to_pylist())), names, links)
                *plain, pairs, counts = zip(*rows, strict=True)
                offsets = np.concatenate([[0], np.cumsum([len(p) for p in pairs])]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, np.concatenate(x)) for x in (pairs, counts)]
                columns = [part.column(0), *(pa.array(x) for x in plain), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", *(c.split()[0] for c in _LINKED.split(", "))])

    return run


def token_links(
    docs: DataFrame, key: str = "doc_id", text: str = "text", links: str = "ends", folder: str | None = None,
    first: str = "byte_bpe_50k.tiktoken", second: str = "piece_bpe_32k.model",
) -> tuple[DataFrame, DataFrame]:
    """Rows of texts (key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), and counts of
    linked id pairs (a, b, links, is_best).

    ``links`` says which tokens are linked: those that end at the same byte
    ("ends"), share a byte ("overlap") or share a group ("group"). ``links`` of the
    second table counts the links of two ids in all texts, and ``is_best`` marks the
    highest count of b, ties included. A text's ``n_best`` counts its links whose
    pair is best, and ``count_sum`` adds up the pairs' counts over its links.

    A null or empty text, and one that a tokenizer does not give back byte by byte,
    has no tokens: its counts are 0 and ``groups_sha256`` is ''. Each row gets its
    own result, also where keys repeat. ``folder`` holds both vocabularies and
    defaults to the environment variable TOKENIZER_DIR.
    """
    if links not in LINKS:
        raise ValueError(f"links must be one of {LINKS}")
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (first, second):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    files = spark.sparkContext.broadcast(tuple(contents))
    vocabulary = len(_vocabularies(*contents).bytes_b)

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    path = scratch_path(spark, f"token-links-{uuid4().hex}")
    linked = texts.mapInArrow(_link(files, links), f"id long, {_LINKED}").withColumn("row", F.monotonically_increasing_id())
    linked.write.parquet(f"{path}/texts")
    rows = spark.read.parquet(f"{path}/texts")
    entries = rows.select("row", F.explode(F.arrays_zip("pairs", "counts")).alias("x")).select("row", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("n"))

    sums = entries.groupBy("pair").agg(F.sum("n").alias("links")).withColumn("b", F.col("pair") % vocabulary)
    sums.write.parquet(f"{path}/pairs")
    sums = spark.read.parquet(f"{path}/pairs")
    # One row for each id of the second vocabulary, whatever the corpus.
    highest = F.broadcast(sums.groupBy("b").agg(F.max("links").alias("highest")))
    pairs = sums.join(highest, "b").select("pair", "links", (F.col("links") == F.col("highest")).alias("is_best"))

    few = sums.count() <= BROADCAST_PAIRS
    scored = entries.join(F.broadcast(pairs) if few else pairs, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("links")).alias("count_sum"),
    )
    best, count_sum = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum"))
    found = rows.join(scored, "row", "left").select(F.col("id").alias(key), "n_a", "n_b", "n_groups", "n_links", best, count_sum, "groups_sha256")
    ids = (F.col("pair") / vocabulary).cast("long").alias("a"), (F.col("pair") % vocabulary).alias("b")
    return found, pairs.select(*ids, "links", "is_best")


def document_token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the tokens of two public vocabularies over all documents."""
    return token_links(spark.read.parquet(f"{sf_dir}/documents.parquet"))[0]
