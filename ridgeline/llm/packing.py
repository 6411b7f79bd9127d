"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into full sequences and a
rest. Within a block, pieces go in from long to short. Each goes to the open
sequence it fills best. If none has room, a new one opens at the permitted length
that costs least per token, counting what the block still has to fill it with. In
the end each sequence shrinks to the shortest permitted length that holds its
contents.

Blocks of about ``BLOCK_PIECES`` pieces, dealt by hash, are packed side by side,
so memory is bounded and the loss at a block's end stays in the last sequences.
Only keys and lengths are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.blocks import by_task, tasks
from ridgeline.session import ship_package

LENGTHS = (2048, 4096, 8192, 16384)
BLOCK_PIECES = 4_000
#: Sequence length at which attention costs as much as everything else.
BALANCE = 32_768


def sequence_cost(length: int) -> float:
    """Cost of one training step over a sequence: a linear part and attention's quadratic part."""
    return length * (1 + length / BALANCE)


def pack(sizes: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the length of each sequence."""
    lengths = tuple(sorted(lengths))
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[tuple[int, int]] = []
    used: list[int] = []
    opened: list[int] = []
    left = int(sizes.sum())
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free = min((x for x in lengths if x >= size), key=lambda x: (sequence_cost(x) / min(x, left), x))
            number = len(used)
            used.append(0)
            opened.append(free)
        sequence[piece], offset[piece] = number, used[number]
        used[number] += size
        left -= size
        if free > size:
            insort(room, (free - size, number))
    return sequence, offset, np.array([next(x for x in lengths if x >= u) for u in used], np.int64)


def _packed(lengths: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tasks(batches):
            order = np.lexsort((table["piece"].to_numpy(), table["id"].to_numpy()))
            table = table.take(order)
            sequence, offset, length = pack(table["size"].to_numpy(), lengths)
            used = np.bincount(sequence, table["size"].to_numpy()).astype(np.int64)
            names = ["id", "piece", "start", "size", "sequence", "offset", "sequence_length", "sequence_used"]
            numbers = (int(table["task"][0].as_py()) << 20) + sequence
            columns = [*(table[name].combine_chunks() for name in names[:4]), *(pa.array(x) for x in (numbers, offset, length[sequence], used[sequence]))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def packed_sequences(docs: DataFrame, tokens: Column, key: str = "doc_id", lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """(key, piece, start, size, sequence, offset, sequence_length, sequence_used), one row per piece.

    Tokens ``start`` to ``start + size`` of a document stand at ``offset`` in the
    sequence. ``tokens`` gives a document's length; null or less than 1 leaves
    the document out, as it has nothing to train on. ``key`` must be a unique long.
    """
    ship_package(docs.sparkSession)
    longest = max(lengths)
    sized = docs.select(docs[key].cast("long").alias("id"), tokens.cast("long").alias("tokens")).filter("tokens > 0")
    pieces = sized.agg(F.sum(F.ceil(F.col("tokens") / longest))).first()[0] or 0
    cut = sized.select("id", "tokens", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / longest).cast("int"))).alias("piece"))
    start = F.col("piece").cast("long") * longest
    dealt = cut.select(
        F.pmod(F.xxhash64("id", "piece"), F.lit(max(1, -(-pieces // BLOCK_PIECES)))).cast("string").alias("task"),
        "id", "piece", start.alias("start"), F.least(F.lit(longest), F.col("tokens") - start).alias("size"),
    )
    packed = by_task(dealt).mapInArrow(
        _packed(lengths),
        "id long, piece int, start long, size long, sequence long, offset long, sequence_length long, sequence_used long",
    )
    return packed.withColumnRenamed("id", key)


def byte_tokens(text: Column) -> Column:
    """Tokens of a text under a byte-level vocabulary: its UTF-8 bytes and one end token; none for a null text."""
    return F.octet_length(text) + 1


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents, measured in byte-level tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return packed_sequences(docs, byte_tokens(docs["text"]))
