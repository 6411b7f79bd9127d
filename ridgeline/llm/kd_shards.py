"""Shards of near-equal bytes from a k-d tree over document metadata.

The tree starts with all documents and halves a node at a weighted median until
each leaf holds the target bytes. The split runs along the node's widest
dimension, measured against the width of the whole table. Documents that share
language, source or length thus share shards.

Every dimension is a whole number: the metadata value, then 20 bits of a hash of
the key, so a value that a third of all rows share can still be cut anywhere.
Medians come from histograms that Spark aggregates, 1,024 bins per node, refined
three times; the driver sees bins, never rows. Only keys, sizes and dimensions
are shuffled, texts stay where they are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir

BINS = 1024
REFINEMENTS = 4
#: Rows numbered in one window; slots of a shard are numbered in parts of about this size.
SLOT_ROWS = 2_000
#: Bytes that a row takes besides its text.
ROW_BYTES = 16


@dataclass
class _Node:
    """A cut sends rows with ``dimension < cut`` to ``low``; a leaf has no cut."""

    leaves: int
    first: int
    dimension: str = ""
    cut: int = 0
    low: _Node | None = None
    high: _Node | None = None


def _place(node: _Node, value) -> Column:
    """``value`` of the lowest node that a row reaches."""
    if node.low is None:
        return value(node)
    return F.when(F.col(node.dimension) < F.lit(node.cut), _place(node.low, value)).otherwise(_place(node.high, value))


def _split(rows: DataFrame, root: _Node, open_nodes: list[_Node], dimensions: list[str], whole: dict[str, int]) -> None:
    """Cut each open node in two at its weighted median."""
    spread = [f(d).alias(f"{name}_{d}") for d in dimensions for name, f in (("min", F.min), ("max", F.max))]
    at = _place(root, lambda n: F.lit(n.first if n.leaves > 1 else -1)).alias("node")
    sums = {r["node"]: r for r in rows.groupBy(at).agg(F.sum("size").alias("size"), *spread).collect()}
    ranges, targets, last = {}, {}, {}
    for node in open_nodes:
        found = sums.get(node.first)
        width = {d: (found[f"max_{d}"] - found[f"min_{d}"]) / max(1, whole[d]) if found else 0 for d in dimensions}
        node.dimension = max(dimensions, key=lambda d: width[d])
        low, high = (found[f"{x}_{node.dimension}"] if found else 0 for x in ("min", "max"))
        ranges[node.first] = (low, high + 1)
        targets[node.first] = (found["size"] if found else 0) * (node.leaves // 2) / node.leaves
    for _ in range(REFINEMENTS):
        active = [n for n in open_nodes if ranges[n.first][1] - ranges[n.first][0] > 1]
        if not active:
            break
        names = {n.first for n in active}
        steps = {n.first: -(-(ranges[n.first][1] - ranges[n.first][0]) // BINS) for n in active}

        def binned(n: _Node, names=names, steps=steps) -> Column:
            if n.first not in names or n.leaves < 2:
                return F.lit(None).cast("long")
            low, high = ranges[n.first]
            value = F.col(n.dimension)
            inside = F.floor((value - F.lit(low)) / F.lit(steps[n.first]))
            return F.when(value.between(low, high - 1), F.lit(n.first * BINS) + inside)

        bins = rows.groupBy(_place(root, binned).alias("bin")).agg(F.sum("size").alias("size")).filter("bin is not null").collect()
        held: dict[int, dict[int, int]] = {}
        for r in bins:
            held.setdefault(r["bin"] // BINS, {})[r["bin"] % BINS] = r["size"]
        for n in active:
            low, high = ranges[n.first]
            step = steps[n.first]
            for number, size in sorted(held.get(n.first, {}).items()):
                if size > targets[n.first]:
                    ranges[n.first] = (low + number * step, min(high, low + (number + 1) * step))
                    last[n.first] = size
                    break
                targets[n.first] -= size
            else:
                ranges[n.first] = (high, high + 1)
    for node in open_nodes:
        node.cut = ranges[node.first][2 * targets[node.first] > last.get(node.first, 0)]
        few = node.leaves // 2
        node.low, node.high = _Node(few, node.first), _Node(node.leaves - few, node.first + few)


def kd_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", metadata: tuple[str, ...] = ("lang", "source", "n_chars")
) -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16, ``slot`` numbers a shard's rows
    from 0 without gaps. Numeric metadata keeps its order, other values are
    ordered by checksum; nulls come first. A null text has no bytes. Fewer rows
    than shards leave some shards empty. ``key`` must be unique.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kinds = dict(docs.dtypes)
    bytes_of = F.coalesce(docs[text], F.lit("")).cast("binary")
    dimensions = [f"d{i}" for i in range(len(metadata))]
    values = []
    for i, name in enumerate(metadata):
        number = kinds[name] in ("tinyint", "smallint", "int", "bigint")
        value = F.greatest(docs[name].cast("long"), F.lit(0)) if number else F.crc32(docs[name].cast("string").cast("binary")) % 65_536
        values.append((F.coalesce(value + 1, F.lit(0)) * 1_048_576 + F.pmod(F.xxhash64(docs[key], F.lit(i)), F.lit(1_048_576))).alias(f"d{i}"))
    rows = docs.select(
        docs[key].alias("id"), (F.length(bytes_of) + ROW_BYTES).cast("long").alias("size"), F.crc32(bytes_of).alias("text_crc32"), *values
    ).checkpoint()

    spans = rows.agg(F.count("*"), *(F.max(d) - F.min(d) for d in dimensions)).first()
    whole = {d: spans[i + 1] or 0 for i, d in enumerate(dimensions)}
    root = _Node(shards, 0)
    open_nodes = [root] if shards > 1 else []
    while open_nodes:
        _split(rows, root, open_nodes, dimensions, whole)
        open_nodes = [half for node in open_nodes for half in (node.low, node.high) if half.leaves > 1]

    parts = max(1, -(-spans[0] // (shards * SLOT_ROWS)))
    placed = rows.select(
        "id", "size", "text_crc32", _place(root, lambda n: F.lit(n.first)).alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"),
    )
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("shard").orderBy("part")) - F.col("n")
    starts = counts.select("shard", "part", before.alias("start"))
    within = F.row_number().over(W.partitionBy("shard", "part").orderBy("id")) - 1
    return placed.withColumn("within", within).join(starts, ["shard", "part"]).select(
        F.col("id").alias(key), "size", "text_crc32", "shard", (F.col("start") + F.col("within")).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place all documents in 40 shards of near-equal bytes."""
    placed = kd_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
