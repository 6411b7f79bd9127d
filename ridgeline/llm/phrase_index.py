"""Benchmark passages in training texts, found through a positional inverted index.

The index holds postings (doc_id, pos, term) of the training tokens that can take
part in a match. A first pass counts how often each benchmark term occurs in the
corpus. The rarest term of every benchmark window is its anchor, so a token needs
a posting only within one window of an anchor; all other tokens are common words
far from any rare test term.

Matching goes from rare to common. The postings of an anchor, moved back by its
offset in the item, give places where the item might start. The list of the
second-rarest term, moved by its own offset, confirms or drops them. Only what is
left is compared word by word, and runs of matching words of at least a window's
length are exact matches. Proximity matches allow words to be put in, left out or
replaced: most words of a window stand in order, each near its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ridgeline.llm.texts import plain_words, small, utf8_texts
from ridgeline.session import ensure_checkpoint_dir, ship_package

WINDOW = 10
#: Benchmark text handled per pass over the corpus; a larger benchmark takes more passes.
PASS_BYTES = 4_000_000
#: Share of a window's words that a proximity match must hold in order.
NEAR_SHARE = 0.8
_CHUNK_WORDS = 200_000


def _term_counts(terms: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for batch in small(batches):
            for text in utf8_texts(batch.column(0)):
                found = [terms[w] for w in plain_words(text) if w in terms]
                if found:
                    np.add.at(counts, found, 1)
        (seen,) = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["term", "n"])

    return run


def _postings(terms: dict[bytes, int], anchors: np.ndarray, reach: int):
    """Postings near an anchor, and for every text one row of position -1 whose term is its number of words."""

    def rows(ids: list[int], sizes: list[int], codes: list[int]) -> pa.RecordBatch:
        code = np.array(codes, np.int32)
        (at,) = np.nonzero(anchors[code])
        edge = np.zeros(len(code) + 1, np.int64)
        np.add.at(edge, np.maximum(at - reach, 0), 1)
        np.add.at(edge, np.minimum(at + reach + 1, len(code)), -1)
        (kept,) = np.nonzero((np.cumsum(edge[:-1]) > 0) & (code >= 0))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        owner = np.searchsorted(starts, kept, side="right") - 1
        keys = np.array(ids, np.int64)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([keys, keys[owner]])),
                pa.array(np.concatenate([np.full(len(ids), -1), kept - starts[owner]]).astype(np.int32)),
                pa.array(np.concatenate([np.array(sizes), code[kept]]).astype(np.int32)),
            ],
            ["id", "pos", "term"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        sizes: list[int] = []
        codes: list[int] = []
        for batch in small(batches):
            for key, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1)), strict=True):
                words = plain_words(text)
                ids.append(key)
                sizes.append(len(words))
                codes += [terms.get(w, -1) for w in words]
                if len(codes) > _CHUNK_WORDS:
                    yield rows(ids, sizes, codes)
                    ids, sizes, codes = [], [], []
        if ids:
            yield rows(ids, sizes, codes)

    return run


def _rare_pairs(codes: np.ndarray, counts: np.ndarray, window: int, ranks: tuple[tuple[int, int], ...]) -> list[tuple[int, int]]:
    """Offsets of the terms with the given ranks, 0 for the rarest, in each window of an item, without repeats."""
    size = min(window, len(codes))
    found = set()
    for start in range(len(codes) - size + 1):
        order = np.argsort(counts[codes[start : start + size]], kind="stable") + start
        found |= {(int(order[min(a, size - 1)]), int(order[min(b, size - 1)])) for a, b in ranks}
    return sorted(found)


def aligned(postings: DataFrame, anchors: DataFrame, slack: int = 0) -> DataFrame:
    """(id, item, start) where both rarest terms of a window stand in a text as in the item.

    With ``slack`` the second term may stand up to that many words off its place,
    which gives proximity matches: passages with words put in, left out or moved.
    """
    first = postings.join(anchors, postings["term"] == anchors["term1"]).select(
        "id", "item", (F.col("pos") - F.col("offset1")).alias("start"), "term2",
        F.explode(F.sequence(F.col("pos") + F.col("gap") - slack, F.col("pos") + F.col("gap") + slack)).alias("pos2"),
    )
    second = postings.select(F.col("id"), F.col("pos").alias("pos2"), F.col("term").alias("term2"))
    return first.join(second, ["id", "pos2", "term2"], "left_semi").select("id", "item", "start").distinct()


def exact_runs(postings: DataFrame, starts: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(id, item, low, high): the runs of words that equal the item's for a window or longer."""
    places = starts.join(items, "item").select(
        "id", "item", "start", "offset", "n_item", "term", (F.col("start") + F.col("offset")).alias("pos")
    )
    same = places.join(postings, ["id", "pos", "term"])
    island = F.col("offset") - F.row_number().over(W.partitionBy("id", "item", "start").orderBy("offset"))
    return (
        same.withColumn("island", island).groupBy("id", "item", "start", "n_item", "island")
        .agg(F.min("pos").alias("low"), F.max("pos").alias("high"))
        .filter(F.col("high") - F.col("low") + 1 >= F.least(F.lit(window), "n_item")).select("id", "item", "low", "high")
    )


def near_passages(postings: DataFrame, starts: DataFrame, items: DataFrame, slack: int, window: int = WINDOW) -> DataFrame:
    """(id, item, start): the starts from which ``NEAR_SHARE`` of a window's words stand in order, each within ``slack`` words of its place."""
    place = F.col("start") + F.col("offset")
    near = starts.join(items, "item").select(
        "id", "item", "start", "offset", "n_item", "term", F.explode(F.sequence(place - slack, place + slack)).alias("pos")
    )
    found = near.join(postings, ["id", "pos", "term"]).groupBy("id", "item", "start", "n_item", "offset").agg(F.min("pos").alias("pos"))
    along = W.partitionBy("id", "item", "start").orderBy("offset")
    before = F.max("pos").over(along.rowsBetween(W.unboundedPreceding, -1))
    ordered = found.withColumn("ordered", F.coalesce(F.col("pos") > before, F.lit(True)).cast("int"))
    held = ordered.withColumn("held", F.sum("ordered").over(along.rangeBetween(1 - window, 0)))
    return held.filter(F.col("held") >= NEAR_SHARE * F.least(F.lit(window), "n_item")).select("id", "item", "start").distinct()


def _benchmark_pass(docs: DataFrame, items: list[tuple[int, bytes]], window: int, slack: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Postings, exact runs and proximity matches of one bounded part of the benchmark."""
    spark = docs.sparkSession
    terms: dict[bytes, int] = {}
    coded = [(i, np.array([terms.setdefault(w, len(terms)) for w in plain_words(text)], np.int32)) for i, text in items]
    coded = [(i, codes) for i, codes in coded if len(codes)]
    counts = np.zeros(len(terms) + 1, np.int64)
    for row in docs.select("text").mapInArrow(_term_counts(terms), "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row["term"]] = row["n"]

    def anchors(*ranks: tuple[int, int]) -> list[tuple[int, int, int, int, int]]:
        return [(i, int(codes[a]), a, int(codes[b]), b - a) for i, codes in coded for a, b in _rare_pairs(codes, counts, window, ranks)]

    exact_pairs = anchors((0, 1))
    # The rarest word alone is an anchor, so near matches need no more postings than exact ones.
    near_pairs = anchors((0, 1), (0, 2)) if slack else exact_pairs
    is_anchor = np.zeros(len(terms) + 1, bool)
    is_anchor[[a[1] for a in near_pairs]] = True
    postings = docs.select("id", "text").mapInArrow(_postings(terms, is_anchor, window - 1 + slack), "id long, pos int, term int").checkpoint()

    exact_rows, near_rows = (spark.createDataFrame(x, "item int, term1 int, offset1 int, term2 int, gap int") for x in (exact_pairs, near_pairs))
    places = [(i, o, int(t), len(codes)) for i, codes in coded for o, t in enumerate(codes)]
    item_rows = spark.createDataFrame(places, "item int, offset int, term int, n_item int")
    found = postings.filter("pos >= 0")
    starts = aligned(found, exact_rows)
    near = near_passages(found, aligned(found, near_rows, slack), item_rows, slack, window) if slack else starts
    return postings, exact_runs(found, starts, item_rows, window), near


def passage_matches(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", window: int = WINDOW, slack: int = 0,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Word counts (id, n_words), exact runs (id, item, low, high) and proximity matches (id, item, start).

    Words are lower-cased runs of letters and digits. An exact run covers at
    least ``window`` consecutive words of an item, or the whole of a shorter one;
    ``low`` and ``high`` are word positions from 0. A proximity match holds the
    rarest word of a window, one of the next two and most others, in order, each within
    ``slack`` words of its place; without ``slack`` only the two rarest are compared. Null and empty texts have no
    words, and items without words match nothing. Items may repeat.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    wanted = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).filter("length(text) > 0")
    passes = max(1, -(-(wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    words = runs = near = None
    for number in range(passes):
        rows = wanted.filter(part == number).collect()
        postings, exact, starts = _benchmark_pass(texts, [(i, r["text"].encode()) for i, r in enumerate(rows)], window, slack)
        names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(rows)], "number int, name string")
        exact, starts = (
            x.join(names, x["item"] == names["number"]).drop("item", "number").withColumnRenamed("name", "item") for x in (exact, starts)
        )
        if words is None:
            words = postings.filter("pos = -1").select("id", F.col("term").cast("long").alias("n_words"))
            runs, near = exact, starts
        else:
            runs, near = runs.unionByName(exact), near.unionByName(starts)
    return words, runs, near


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, slack: int = 0) -> DataFrame:
    """(key, n_words, n_hit, n_items, items_sha256, contaminated) for every row of ``docs``.

    ``n_hit`` counts the words inside any exact run, ``n_items`` the benchmark
    items found, ``items_sha256`` is the digest of their sorted, comma-joined ids.
    With ``slack``, ``n_near`` counts the items that have a proximity match or an exact one.
    ``key`` must be a unique long; other columns are ignored.
    """
    words, runs, near = passage_matches(docs, benchmark, key, text, window=window, slack=slack)
    runs = runs.checkpoint()
    hits = (
        runs.select("id", "low", "high").distinct().select("id", F.explode(F.sequence("low", "high")).alias("pos"))
        .distinct().groupBy("id").agg(F.count("*").alias("n_hit"))
    )
    items = runs.select("id", "item").distinct().groupBy("id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    found = words.join(hits, "id", "left").join(items, "id", "left")
    more = []
    if slack:
        either = near.select("id", "item").unionByName(runs.select("id", "item")).distinct()
        found = found.join(either.groupBy("id").agg(F.count("*").alias("n_near")), "id", "left")
        more = [F.coalesce("n_near", F.lit(0)).alias("n_near")]
    return found.select(
        F.col("id").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"), *more,
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find benchmark passages in every document, word for word and with a word put in, left out or replaced."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination(docs, benchmark, slack=1)
