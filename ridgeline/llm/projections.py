"""Near-duplicate vectors by counting collisions on many sorted one-dimensional projections.

Two unit vectors at the threshold differ by a known length, so their projections
on a random Gaussian direction differ by a normal amount of known spread. In a
block, each of ``COUNTED`` projections is sorted, and a window centred on the
query holds those it collides with. A pair is verified when its collisions reach
the count that all but 1 in 100,000 pairs at the threshold reach.

Blocks come from projections too. Each tree halves the vectors at the medians of
some more projections, and vectors close to a median go to both halves. Trees get
deeper as the table grows, and each level may part a pair, the more so the closer
the vectors lie together. The number of trees therefore follows from the depth and
the measured spread of the projections: a pair at the threshold stays together in
at least one tree with a chance of over 0.999, closer ones with more. Where that
would take more than ``MOST_TREES``, trees have fewer levels and larger leaves.
What a task emits is a row per vector, never a row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.blocks import by_task, meet_in_blocks, tasks
from ridgeline.operators.components import connected_components
from ridgeline.session import ensure_checkpoint_dir, ship_package

COSINE = 0.95
#: Fewest trees, and most; and the chance that all of them part a pair at the threshold.
TREES, MOST_TREES = 4, 16
PARTED = 1e-3
COUNTED = 32
#: Aimed size of a leaf before vectors near a median are repeated.
LEAF = 512
BLOCK = 2048
#: Half width of a collision window and of the band around a median, in spreads of a pair at the threshold.
WINDOW, OVERLAP = 2.0, 0.5
MISSED = 1e-5


def least_count(chance: float, trials: int = COUNTED, missed: float = MISSED) -> int:
    """The highest count that pairs colliding with ``chance`` fall short of with at most the probability ``missed``."""
    below = 0.0
    for count in range(trials + 1):
        below += math.comb(trials, count) * chance**count * (1 - chance) ** (trials - count)
        if below > missed:
            return count
    return trials


def parting_chance(apart: float, spread: float) -> float:
    """Chance that one level parts two vectors whose projections differ by ``apart`` and spread by ``spread`` (standard deviations)."""
    edge = 2 * OVERLAP
    beyond = math.erfc(edge / math.sqrt(2))
    excess = 2 * math.exp(-edge * edge / 2) / math.sqrt(2 * math.pi) - edge * beyond
    # The density is highest at the median; only pairs further apart than both overlaps can be parted at all.
    return min(beyond, excess * apart / (spread * math.sqrt(2 * math.pi))) if spread > 0 else beyond


def forest_size(depth: int, chance: float) -> tuple[int, int]:
    """Trees and levels, at most ``depth``, that part a pair in all trees with a chance below ``PARTED``."""
    for levels in range(depth, 0, -1):
        trees = math.floor(math.log(PARTED) / math.log1p(-((1 - chance) ** levels))) + 1
        if trees <= MOST_TREES:
            return max(TREES, trees), levels
    return 1, 0


def _directions(seed: int, size: int, count: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).normal(size=(size, count))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, digests, sizes, units = [], [], [], []
        for key, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            vector = np.array(values.as_py() or [], np.float64)
            scale = np.abs(vector).max(initial=0)
            if not np.isfinite(scale) or scale == 0:
                continue
            unit = vector / scale
            unit /= np.linalg.norm(unit)
            keys.append(key)
            digests.append(blake2b(vector.tobytes(), digest_size=16).digest())
            sizes.append(len(unit))
            units.append(unit.tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(digests, pa.binary()), pa.array(sizes, pa.int32()), pa.array(units, pa.binary())],
            ["id", "digest", "size", "unit"],
        )


def _projected(units: DataFrame, seed: int, count: int) -> DataFrame:
    """``units`` (id, copies, size, unit) with ``lead``: projections on ``count`` random directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            vectors = batch.column("unit").to_pylist()
            leads = np.empty((len(sizes), count))
            for size in set(sizes.tolist()):
                (rows,) = np.nonzero(sizes == size)
                leads[rows] = np.frombuffer(b"".join(vectors[i] for i in rows), np.float64).reshape(-1, size) @ _directions(seed, size, count)
            lists = pa.array(list(leads), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "copies", "size", "unit", "lead"])

    return units.select("id", "copies", "size", "unit").mapInArrow(run, "id long, copies long, size int, unit binary, lead array<double>")


def _leaves(medians: np.ndarray, trees: int, depth: int, band: float):
    bits = 1 << np.arange(depth, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in ("leaf", "id", "copies", "unit", "code", "both")}
            for key, copies, size, unit, lead in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                off = (np.array(lead, np.float64) - medians).reshape(trees, depth)
                code, both = (off > 0) @ bits, (np.abs(off) <= band) @ bits
                for tree in range(trees):
                    spread = [int(code[tree] & ~both[tree])]
                    for bit in bits[(both[tree] & bits) > 0].tolist():
                        spread += [leaf | bit for leaf in spread]
                    for leaf in spread:
                        for name, value in zip(rows, (f"{size}-{tree}-{leaf}", key, copies, unit, code.tobytes(), both.tobytes()), strict=True):
                            rows[name].append(value)
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows.values(), kinds, strict=True)], list(rows))

    return run


def _linked(cosine: float):
    spread = math.sqrt(2 - 2 * cosine)
    enough = least_count(math.erf(WINDOW / math.sqrt(2)))

    def pairs(units: np.ndarray, side: np.ndarray, code: np.ndarray, both: np.ndarray, tree: int, leaf: int):
        """Index arrays of the linked pairs that this tree and leaf answer for."""
        n = len(units)
        projected = units @ _directions(2, units.shape[1], COUNTED)
        ranks, low, width = (np.empty((COUNTED, n), np.uint16) for _ in range(3))
        for k in range(COUNTED):
            order = np.argsort(projected[:, k])
            line = projected[order, k]
            ranks[k, order] = np.arange(n)
            low[k] = np.searchsorted(line, projected[:, k] - WINDOW * spread, "left")
            width[k] = np.searchsorted(line, projected[:, k] + WINDOW * spread, "right") - low[k]
        for start in range(0, n, 64):
            queries = slice(start, min(start + 64, n))
            count = np.zeros((queries.stop - start, n - start), np.uint8)
            for k in range(COUNTED):
                count += (ranks[k, start:] - low[k, queries, None]) < width[k, queries, None]
            i, j = np.nonzero(count >= enough)
            i, j = i + start, j + start
            keep = (j > i) & ((side[i] == 2) | (side[i] != side[j])) & ((leaf & both[i, tree] & both[j, tree]) == 0)
            i, j = i[keep], j[keep]
            apart = (code[i, :tree] ^ code[j, :tree]) & ~(both[i, :tree] | both[j, :tree])
            new = (apart != 0).all(axis=1)
            i, j = i[new], j[new]
            for cut in range(0, len(i), 20_000):
                a, b = i[cut : cut + 20_000], j[cut : cut + 20_000]
                near = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
                yield a[near], b[near]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tasks(batches):
            if table.num_rows < 2:
                continue
            ids, copies, side = (table[name].to_numpy() for name in ("id", "copies", "side"))
            units, code, both = (
                np.frombuffer(b"".join(table[name].to_pylist()), kind).reshape(len(ids), -1)
                for name, kind in (("unit", np.float64), ("code", np.int64), ("both", np.int64))
            )
            tree, leaf = map(int, table["task"][0].as_py().split("/")[0].split("-")[1:])
            found = [*pairs(units, side, code, both, tree, leaf)]
            if not found:
                continue
            i, j = (np.concatenate([pair[x] for pair in found]) for x in (0, 1))
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            root, last = ids.copy(), None
            while last is None or (root != last).any():
                last = root.copy()
                least = np.minimum(root[i], root[j])
                np.minimum.at(root, i, least)
                np.minimum.at(root, j, least)
            (hit,) = np.nonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[hit]), pa.array(root[hit]), pa.array(links[hit].astype(np.int64))], ["a", "b", "n"]
            )

    return run


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``vectors``.

    Links are pairs with a cosine of at least ``cosine`` in double precision.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest key reachable by links. Vectors that are null, empty, all zero, or
    hold a null or a non-finite value link with nothing; vectors of different
    lengths never link. ``key`` must be a unique long; other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    depth = max(0, math.ceil(math.log2(max(1, rows.count()) / LEAF)))
    whole = rows.filter(F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    units = whole.mapInArrow(_units, "id long, digest binary, size int, unit binary").checkpoint()
    groups = units.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    one_each = units.join(groups.select("id", "copies"), "id").select("id", "copies", "size", "unit")

    apart = math.sqrt(2 - 2 * cosine)
    trees, medians = 1, np.zeros(0)
    if depth:
        spreads = _projected(one_each, 3, COUNTED).agg(*(F.stddev_pop(F.col("lead")[i]).alias(f"s{i}") for i in range(COUNTED))).first()
        trees, depth = forest_size(depth, float(np.mean([parting_chance(apart, s or 0.0) for s in spreads])))
    if depth:
        leads = _projected(one_each, 1, trees * depth)
        found = leads.agg(*(F.percentile_approx(F.col("lead")[i], 0.5).alias(f"m{i}") for i in range(trees * depth))).first()
        medians = np.array([m or 0.0 for m in found])
    leaves = _projected(one_each, 1, trees * depth).mapInArrow(
        _leaves(medians, trees, depth, OVERLAP * apart), "leaf string, id long, copies long, unit binary, code binary, both binary"
    ).checkpoint()
    dealt = by_task(meet_in_blocks(leaves, "leaf", "id", F.lit(1), BLOCK))
    found = dealt.mapInArrow(_linked(cosine), "a long, b long, n long").checkpoint()
    merged = connected_components(found.select("a", "b")).withColumnRenamed("node", "first")
    linked = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))

    of_copies = groups.select("digest", F.col("id").alias("first"), "copies").join(linked, "first", "left").join(merged, "first", "left")
    known = units.select("id", "digest").join(of_copies, "digest").select(
        "id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component")
    )
    component = F.coalesce("component", "id")
    return rows.select("id").join(known, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )


def projection_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near copies among all embeddings and count each vector's links."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
