"""Near-duplicate texts by MinHash over word shingles.

A text's set holds its distinct shingles of ``WORDS`` words. Universal hash
functions give its minima, and bands of 8 minima put texts into buckets. There are
as many bands as it takes for two texts at the threshold to miss every common
bucket with a chance of at most 3 in a million: 40 at a similarity of 0.85, 70 at
0.80. Unrelated texts that share a passage rarely meet.

Texts with equal sets are one text from the start. Buckets are followed as stars
(each text to the smallest id in its bucket), never as pairs. That joins whatever
shares a bucket, directly or not, into candidate groups. A group that fits one task
is compared there as a whole. In a larger one, such as pages that share much
boilerplate, only texts of a common bucket meet if that moves fewer texts, so a text
goes out at most about once per band however many pages there are. The minima are
compared first and full sets then confirm each link, so a link is never inferred.
Groups and buckets of any size are dealt out in blocks that all meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.blocks import by_task, meet_in_blocks, tasks
from ridgeline.operators.components import connected_components
from ridgeline.llm.texts import space_words, small, utf8_texts
from ridgeline.session import ensure_checkpoint_dir, ship_package

WORDS = 5
#: Fewest bands, and minima in each.
BANDS, ROWS = 40, 8
#: Chance that a pair at the threshold shares no bucket.
MISSED = 3e-6
#: Links need ``100 * shared >= PERCENT * union``.
PERCENT = 85
#: Estimates this far below the threshold (5 standard deviations) are still confirmed on full sets.
SLACK = 0.10
#: Shingles in one block of a candidate group, each text counting for 300 more.
BLOCK_SHINGLES = 400_000
#: Up to this many places of candidates go to every task that reads texts; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_BYTES = np.random.default_rng(20_001).integers(0, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def band_count(percent: int) -> int:
    """Bands that pairs with a similarity of ``percent`` per cent miss with a chance of at most ``MISSED``."""
    if percent >= 100:
        return BANDS
    return max(BANDS, math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** ROWS))))


@cache
def _functions(bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Factors and offsets of the hash functions, then those of the band keys."""
    rng = np.random.default_rng(20_000)
    factors = rng.integers(0, 2**32, bands * ROWS, dtype=np.uint32) | np.uint32(1)
    offsets = rng.integers(0, 2**32, bands * ROWS, dtype=np.uint32)
    band_factors = rng.integers(0, 2**63, (bands, ROWS), dtype=np.uint64) | np.uint64(1)
    return factors, offsets, band_factors, rng.integers(0, 2**63, bands, dtype=np.uint64)


class _Powers:
    """Powers of an odd base and of its inverse, modulo 2^64, as far as texts have needed them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if len(self.up) < size:
            size = max(size, 2 * len(self.up), 1 << 14)
            steps = np.full(size, _BASE, np.uint64)
            back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(back)


_powers = _Powers()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; a text of fewer words is one shingle."""
    parts = space_words(text)
    if not parts:
        return np.empty(0, np.uint64)
    joined = np.frombuffer(b" ".join(parts), np.uint8)
    _powers.reach(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTES[joined] * _powers.up[: len(joined)], out=sums[1:])
    gaps = np.flatnonzero(joined == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(joined)]])
    span = min(words, len(parts)) - 1
    starts, ends = starts[: len(starts) - span], ends[span:]
    return np.unique(_mixed((sums[ends] - sums[starts]) * _powers.down[starts]))


def minima(hashes: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """The least value of each universal hash function over a set that is not empty."""
    factors, offsets, _, _ = _functions(bands)
    low = np.full(len(factors), 2**32 - 1, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 256):
        np.minimum(low, (short[start : start + 256, None] * factors + offsets).min(axis=0), out=low)
    return low


def _bands(low: np.ndarray) -> np.ndarray:
    _, _, factors, offsets = _functions(len(low) // ROWS)
    keys = (low.reshape(-1, ROWS).astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64)
    return _mixed(keys + offsets).view(np.int64)


def _signatures(n_bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sizes, digests, bands = [], [], []
            for text in utf8_texts(batch.column(1)):
                found = shingles(text)
                sizes.append(len(found))
                digests.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(_bands(minima(found, n_bands)) if len(found) else np.empty(0, np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
            keys = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *bands]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), keys],
                ["id", "n_shingles", "digest", "bands"],
            )

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        sets = [shingles(text).tobytes() for text in utf8_texts(batch.column(2))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary())], ["id", "places", "shingles"])


def _confirmed(percent: int):
    """Links that join the texts of a task into their linked groups, each confirmed on full sets."""
    n_bands = band_count(percent)

    def linked(a: np.ndarray, b: np.ndarray) -> bool:
        if len(a) > len(b):
            a, b = b, a
        if 100 * len(a) < percent * len(b):
            return False
        shared = int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))
        return 100 * shared >= percent * (len(a) + len(b) - shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tasks(batches):
            ids = table["id"].to_numpy()
            if len(ids) < 2:
                continue
            side = table["side"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
            low = np.array([minima(s, n_bands) for s in sets])
            root = np.arange(len(ids))
            links = []
            for i in range(len(ids) - 1):
                alike = (low[i + 1 :] == low[i]).mean(axis=1)
                near = (alike >= percent / 100 - SLACK) & ((side[i] == 2) | (side[i + 1 :] != side[i]))
                for j in (i + 1 + np.flatnonzero(near))[np.argsort(-alike[near], kind="stable")]:
                    if root[i] != root[j] and linked(sets[i], sets[j]):
                        root[root == root[j]] = root[i]
                        links.append((ids[i], ids[j]))
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def meeting_places(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, task, side): the tasks in which each text is compared with others.

    ``members`` (id, n_shingles, bucket) are the texts of each shared bucket,
    ``groups`` (id, grp) their candidate groups. Either a whole group meets or each
    of its buckets does, whichever sends out fewer texts. Buckets with the same
    members meet once.
    """
    load = F.col("n_shingles") + 300
    copies = F.count("*") * F.ceil(F.sum(load) / F.lit(BLOCK_SHINGLES))
    placed = members.join(groups, "id")
    whole = placed.select("grp", "id", "n_shingles").distinct()
    content = F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("content")
    buckets = placed.groupBy("grp", "bucket").agg(F.count("*").alias("n"), content, copies.alias("copies"))
    buckets = buckets.groupBy("grp", "n", "content", "copies").agg(F.min("bucket").alias("bucket"))
    together = whole.groupBy("grp").agg(copies.alias("together"))
    apart = buckets.groupBy("grp").agg(F.sum("copies").alias("apart")).join(together, "grp").filter("apart < together").select("grp")
    by_bucket = placed.join(buckets.join(apart, "grp", "left_semi").select("bucket"), "bucket", "left_semi")
    meetings = whole.join(apart, "grp", "left_anti").select("id", "n_shingles", F.concat(F.lit("group "), "grp").alias("meeting")).unionByName(
        by_bucket.select("id", "n_shingles", F.concat(F.lit("bucket "), "bucket").alias("meeting"))
    )
    return meet_in_blocks(meetings, "meeting", "id", load, BLOCK_SHINGLES).select("id", "task", "side")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    Links are texts whose shingle sets have a Jaccard similarity of at least
    ``percent`` per cent; a lower one takes more bands and time. ``component_id``
    is the smallest key reachable by links, ``kept`` marks the row that has it. A
    null, empty or blank text has an empty set and links with nothing. ``key``
    must be a unique long; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = texts.mapInArrow(_signatures(band_count(percent)), "id long, n_shingles long, digest binary, bands array<long>").checkpoint()

    first = signed.filter("digest is not null").groupBy("digest").agg(F.min("id").alias("first")).checkpoint()
    keys = signed.join(first.select(F.col("first").alias("id")), "id", "left_semi").select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
    members = keys.join(shared, "bucket").select("id", "n_shingles", "bucket", "least").checkpoint()
    groups = connected_components(members.select(F.col("id").alias("a"), F.col("least").alias("b")))
    placed = meeting_places(members.drop("least"), groups.select(F.col("node").alias("id"), F.col("component").alias("grp")).checkpoint()).checkpoint()

    few = placed.count() <= BROADCAST_ROWS
    places = placed.groupBy("id").agg(F.collect_list(F.struct("task", "side")).alias("places"))
    found = texts.join(F.broadcast(places) if few else places, "id").select("id", "places", "text")
    sets = found.mapInArrow(_shingle_sets, "id long, places array<struct<task: string, side: int>>, shingles binary")
    dealt = sets.select("id", "shingles", F.explode("places").alias("place")).select("place.task", "place.side", "id", "shingles")
    links = by_task(dealt).mapInArrow(_confirmed(percent), "a long, b long")
    merged = connected_components(links).withColumnRenamed("node", "first")

    component = F.coalesce("component", "first", "id")
    return (
        signed.select("id", "n_shingles", "digest").join(first, "digest", "left").join(merged, "first", "left")
        .select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
    )


def minhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near copies among all documents and mark the one of each group to keep."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
