"""Brown-style class n-gram language model.

Exchange clustering puts words into classes. A text's probability is the
product, over its words and one end mark, of a class transition and a word
emission:

    P(w | w') = P(class(w) | class(w')) * P(w | class(w))

Emissions are ``(count + 0.5)`` over the class total. Transitions mix the class
bigram with the class unigram, so a transition never seen still has mass.

How the work is spread:

* Word counts cover every training text. The most frequent words (at most
  ``HEAD_WORDS``) travel to the tasks; all others are looked up by a shuffled
  join. What is left for that join holds no frequent word, hence no hot key.
* Clustering starts with the bigram counts between at most ``UNITS`` units. A unit
  is one frequent word, or all other words with the same last three bytes. The
  count table that reaches the driver has at most ``UNITS`` squared cells however
  large the corpus is.
* Then all frequent words move at once, each to the class that suits its own
  neighbours best. How often a word stands beside which class is counted and added
  up in Spark. Only words too rare to be among the ``HEAD_WORDS``, and words never
  seen, take the class of their ending.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.texts import space_words, small, utf8_texts
from ridgeline.session import ensure_checkpoint_dir, ship_package

#: Bound on the frequent words whose counts are sent to every task.
HEAD_WORDS = 131_072
#: Bound on clustered units: frequent words, word endings, the rest, and the end mark.
UNITS = 1024
CLASSES = 64
#: Share of the class unigram in a transition.
UNIGRAM_SHARE = 0.05

#: The end mark; no word holds a space.
END = b" "
_FLUSH_WORDS = 400_000
_CHUNK_WORDS = 200_000


@dataclass
class ClassModel:
    """A fitted model: distributed counts of all words, and bounded tables for the tasks."""

    counts: DataFrame
    train_tokens: int
    train_words: int
    head: dict[bytes, int]
    head_min: int
    endings: dict[bytes, int]
    unit_class: np.ndarray
    #: Class of each word of ``head``, in its order.
    head_class: np.ndarray
    transition: np.ndarray


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"]
        )

    counts: Counter = Counter()
    for batch in small(batches):
        for text in utf8_texts(batch.column(0)):
            counts.update(space_words(text))
            counts[END] += 1
            if len(counts) > _FLUSH_WORDS:
                yield rows(counts)
                counts = Counter()
    if counts:
        yield rows(counts)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts, with one end mark per text."""
    parts = docs.select(text).mapInArrow(_word_counts, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, most: int) -> tuple[dict[bytes, int], int]:
    """The words whose count reaches the lowest limit that at most ``most`` words reach, and that limit."""
    step = F.floor(F.log2("n") * 16)
    bands = counts.groupBy(step.alias("band")).agg(F.count("*").alias("words"), F.min("n").alias("least")).collect()
    limit, total = None, 0
    for band in sorted(bands, key=lambda b: -b["band"]):
        total += band["words"]
        if total > most:
            break
        limit = band["least"]
    if limit is None:
        return {}, np.iinfo(np.int64).max
    return {bytes(r["word"]): r["n"] for r in counts.filter(F.col("n") >= limit).collect()}, limit


def _unit_pairs(units: dict[bytes, int], endings: dict[bytes, int], size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size * size, np.int64)
        stream = [units[END]]

        def add() -> None:
            ids = np.array(stream, np.int64)
            np.add(cells, np.bincount(ids[:-1] * size + ids[1:], minlength=size * size), out=cells)
            del stream[:-1]

        for batch in small(batches):
            for text in utf8_texts(batch.column(0)):
                stream.extend([units.get(w) or endings.get(w[-3:], size - 1) for w in space_words(text)])
                stream.append(units[END])
                if len(stream) > 4 * _CHUNK_WORDS:
                    add()
        add()
        (seen,) = np.nonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(cells[seen])], ["cell", "n"])

    return count


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def exchange_classes(pairs: np.ndarray, end: int, classes: int = CLASSES, passes: int = 20) -> np.ndarray:
    """Class of each unit by exchange clustering.

    ``pairs[u, v]`` counts unit v after unit u. Each unit in turn, most frequent
    first, moves to the class that gives the class bigram model the highest
    likelihood, until a pass moves none or ``passes`` are done. The end mark
    keeps class 0 to itself. Ties go to the lower class.
    """
    size = len(pairs)
    pairs = pairs.astype(np.float64)
    order = [u for u in np.argsort(-pairs.sum(axis=0), kind="stable") if u != end]
    label = np.zeros(size, np.int64)
    label[order] = 1 + np.arange(size - 1) % (classes - 1)
    hot = np.eye(classes)[label]
    grid = hot.T @ pairs @ hot
    after, before = pairs @ hot, pairs.T @ hot
    for _ in range(passes):
        moved = 0
        for u in order:
            row, col, own, old = after[u].copy(), before[u].copy(), pairs[u, u], label[u]
            if not row.any() and not col.any():
                continue
            row[old] -= own
            col[old] -= own
            grid[old, :] -= row
            grid[:, old] -= col
            grid[old, old] -= own
            diagonal = np.diag(grid)
            gain = (_xlogx(grid + row) - _xlogx(grid)).sum(axis=1) + (_xlogx(grid.T + col) - _xlogx(grid.T)).sum(axis=1)
            gain += _xlogx(diagonal + row + col + own) - _xlogx(diagonal + row) - _xlogx(diagonal + col) + _xlogx(diagonal)
            left, right = grid.sum(axis=1), grid.sum(axis=0)
            gain -= _xlogx(left + row.sum() + own) - _xlogx(left) + _xlogx(right + col.sum() + own) - _xlogx(right)
            gain[0] = -np.inf
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = int(old)
            grid[new, :] += row
            grid[:, new] += col
            grid[new, new] += own
            if new != old:
                moved += 1
                label[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u, :]
                before[:, new] += pairs[u, :]
        if not moved:
            break
    return label


def _labelled(model: dict):
    """A function from words to their places in ``head`` (-1 for others) and their classes."""
    endings, unit_class = model["endings"], model["unit_class"]
    index = {word: i for i, word in enumerate(model["head"].value)}
    classes = np.append(model["head_class"], 0).astype(np.int64)

    def label(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.array([index.get(w, -1) for w in words], np.int64)
        found = classes[codes]
        (tail,) = np.nonzero(codes < 0)
        found[tail] = [unit_class[endings.get(words[i][-3:], len(unit_class) - 1)] for i in tail]
        return codes, found

    return label


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """The words of some whole texts at a time, with an end mark after each text."""
    words: list[bytes] = []
    for batch in small(batches):
        for text in utf8_texts(batch.column(0)):
            words += space_words(text)
            words.append(END)
            if len(words) > _CHUNK_WORDS:
                yield words
                words = []
    if words:
        yield words


def _class_pairs(model: dict, classes: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label, cells = _labelled(model), np.zeros(classes * classes, np.int64)
        for words in _streams(batches):
            _, found = label(words)
            # The end mark has class 0, so it also stands before a stream.
            cells += np.bincount(np.concatenate([[0], found[:-1]]) * classes + found, minlength=classes * classes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(classes * classes, dtype=np.int32)), pa.array(cells)], ["cell", "n"])

    return count


def _neighbour_classes(model: dict, classes: int):
    """(word, side, n): how often each frequent word stands before (side below ``classes``) or after a class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = _labelled(model)
        cells = np.zeros(len(model["head_class"]) * 2 * classes, np.int32)
        for words in _streams(batches):
            codes, found = label(words)
            (own,) = np.nonzero(codes >= 0)
            np.add.at(cells, codes[own] * 2 * classes + np.append(found[1:], 0)[own], 1)
            np.add.at(cells, codes[own] * 2 * classes + classes + np.concatenate([[0], found[:-1]])[own], 1)
        (seen,) = np.nonzero(cells)
        for start in range(0, len(seen), _CHUNK_WORDS):
            part = seen[start : start + _CHUNK_WORDS]
            columns = part // (2 * classes), part % (2 * classes), cells[part]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32)) for c in columns], ["word", "side", "n"])

    return count


def best_classes(texts: DataFrame, model: dict, grid: np.ndarray) -> DataFrame:
    """(word, best): for each frequent word the class in which its own neighbours raise the likelihood most.

    ``grid`` counts class pairs. The gain is that of a small step towards a class, so
    all words can be judged at once; words are their places in ``head``.
    """
    classes = len(grid)
    log = np.log(grid + 0.5)
    both = np.log(grid.sum(axis=1) + 0.5 * classes), np.log(grid.sum(axis=0) + 0.5 * classes)
    # Rows: the class after a word, then the class before it. Columns: the class that the word might have.
    gains = np.vstack([log.T - both[0], log - both[1]])
    gains[:, 0] = -1e9

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch.column(1)
            flat, of = sides.flatten(), np.repeat(np.arange(len(sides)), np.diff(sides.offsets.to_numpy()))
            counts = np.zeros((len(sides), 2 * classes))
            counts[of, flat.field("side").to_numpy()] = flat.field("n").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((counts @ gains).argmax(axis=1).astype(np.int32))], ["word", "best"])

    beside = texts.mapInArrow(_neighbour_classes(model, classes), "word int, side int, n int").groupBy("word", "side").agg(F.sum("n").alias("n"))
    # At most two entries per class for each word.
    return beside.groupBy("word").agg(F.collect_list(F.struct("side", "n")).alias("sides")).mapInArrow(choose, "word int, best int")


def fit(train: DataFrame, text: str = "text", units: int = UNITS, classes: int = CLASSES) -> ClassModel:
    """Count words, cluster them and estimate transitions from all training texts.

    Null and empty texts count as texts with no word. Without training texts all
    counts are 0 and every word is unknown.
    """
    spark = train.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    counts = word_counts(train, text).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    head, head_min = _frequent(counts, HEAD_WORDS)
    # Few long texts have few end marks, which the limit for frequent words would leave out.
    ends = counts.filter(F.col("word") == F.lit(END)).first()
    head[END] = ends["n"] if ends else 0

    top = sorted((w for w in head if w != END), key=lambda w: (-head[w], w))[: units // 2 - 1]
    unit_of = {word: 1 + i for i, word in enumerate(top)}
    named = F.col("word").isin([bytearray(w) for w in [END, *top]])
    ending = F.substring("word", -3, 3).alias("ending")
    groups = (
        counts.filter(~named).groupBy(F.when(F.length("word") < 3, F.col("word")).otherwise(ending).alias("ending"))
        .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(units - 2 - len(top)).collect()
    )
    ending_of = {bytes(r["ending"]): 1 + len(top) + i for i, r in enumerate(groups)}
    # The end mark is unit 0; get() in the tasks treats it as missing, and no word equals it.
    unit_of[END] = 0

    cells = train.select(text).mapInArrow(_unit_pairs(unit_of, ending_of, units), "cell int, n long")
    table = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(units * units, np.int64)
    pairs[table["cell"].to_numpy()] = table["n"].to_numpy()
    pairs = pairs.reshape(units, units)
    label = exchange_classes(pairs, 0, classes)

    hot = np.eye(classes)[label]
    grid = hot.T @ pairs @ hot
    words_in_order = list(head)
    head_class = np.array([label[unit_of.get(w, ending_of.get(w[-3:], units - 1))] for w in words_in_order])
    known = {"head": spark.sparkContext.broadcast(head), "endings": ending_of, "unit_class": label}
    moved = best_classes(train.select(text), known | {"head_class": head_class}, grid)
    for word, best in moved.collect():
        if words_in_order[word] != END:
            head_class[word] = best

    grid = np.zeros(classes * classes)
    cells = train.select(text).mapInArrow(_class_pairs(known | {"head_class": head_class}, classes), "cell int, n long")
    for cell, n in cells.groupBy("cell").agg(F.sum("n")).collect():
        grid[cell] = n
    grid = grid.reshape(classes, classes)

    # Rare words count for the class of their ending.
    by_ending = F.when(ending.isin([bytearray(e) for e in ending_of]), F.substring("word", -3, 3)).alias("ending")
    rare = counts.filter((F.col("n") < head_min) & (F.col("word") != F.lit(END))).groupBy(by_ending).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    tokens, words = np.bincount(head_class, list(head.values()), classes), np.bincount(head_class, minlength=classes).astype(float)
    for r in rare.collect():
        own = label[units - 1 if r["ending"] is None else ending_of[bytes(r["ending"])]]
        tokens[own] += r["n"]
        words[own] += r["words"]
    mass = tokens + 0.5 * (words + 1)
    unigram = mass / mass.sum()
    seen = grid.sum(axis=1, keepdims=True)
    share = np.where(seen > 0, UNIGRAM_SHARE, 1.0)
    transition = (1 - share) * grid / np.maximum(seen, 1) + share * unigram
    return ClassModel(
        counts, total["n"], total["words"], head, head_min, ending_of, label, head_class, np.log10(transition / mass)
    )


def _scored(model: dict):
    """Per text: bounded sums for the words known here, and one row for each other word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label_words, transition = _labelled(model), model["transition"]
        count = np.array([*model["head"].value.values(), 0], np.int64)
        log = np.log10(count + 0.5)
        log[-1] = 0.0

        def rows(ids: list[int], starts: list[int], words: list[bytes]) -> Iterator[pa.RecordBatch]:
            codes, label = label_words(words)
            (tail,) = np.nonzero(codes < 0)
            rare = [words[i] for i in tail]
            before = np.concatenate([[0], label[:-1]])
            sums = [
                np.add.reduceat(x, starts)
                for x in (np.ones(len(codes), np.int64), (count[codes] > 0).astype(np.int64), log[codes], transition[before, label])
            ]
            names = ["n_tokens", "n_known", "emission", "transition"]
            ids_array = np.array(ids, np.int64)
            texts = pa.StructArray.from_arrays([pa.array(x) for x in sums], names)
            keys = pa.array([END + i.tobytes() for i in ids_array], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(ids_array), keys, texts], ["id", "word", "known"])
            if rare:
                owner = ids_array[np.searchsorted(starts, tail, side="right") - 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner), pa.array(rare, pa.binary()), pa.nulls(len(rare), texts.type)], ["id", "word", "known"]
                )

        ids: list[int] = []
        starts: list[int] = []
        words: list[bytes] = []
        for batch in small(batches):
            for key, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1)), strict=True):
                ids.append(key)
                starts.append(len(words))
                words += space_words(text)
                words.append(END)
                if len(words) > _CHUNK_WORDS:
                    yield from rows(ids, starts, words)
                    ids, starts, words = [], [], []
        if ids:
            yield from rows(ids, starts, words)

    return run


def score(docs: DataFrame, model: ClassModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per key: ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text and its end mark,
    ``base_score`` that of a smoothed unigram model. ``key`` must be a unique
    long; rows that share a key are added up. An empty or null text has only its
    end mark. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = {
        "head": spark.sparkContext.broadcast(model.head), "endings": model.endings,
        "unit_class": model.unit_class, "head_class": model.head_class, "transition": model.transition,
    }
    parts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        _scored(shared),
        "id long, word binary, known struct<n_tokens: long, n_known: long, emission: double, transition: double>",
    )
    rare = model.counts.filter(F.col("n") < model.head_min)
    joined = parts.join(rare, "word", "left")
    emission = F.coalesce("known.emission", F.log10(F.coalesce("n", F.lit(0)) + 0.5))
    sums = joined.groupBy("id").agg(
        F.sum("known.n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("known.n_known", F.col("n").isNotNull().cast("long"))).alias("n_known"),
        F.sum(emission).alias("emission"),
        F.sum("known.transition").alias("transition"),
    )
    log_mass = float(np.log10(model.train_tokens + 0.5 * (model.train_words + 1)))
    return sums.select(
        F.col("id").alias(key), "n_tokens", "n_known",
        (F.col("emission") - F.col("n_tokens") * F.lit(log_mass)).alias("base_score"),
        (F.col("emission") + F.col("transition")).alias("score"),
    )


def class_ngram_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a class bigram model fitted on four fifths of them.

    Documents whose id has the checksum remainder 1 of 5 are held out of the fit.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = fit(docs.filter(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
