"""Deals the members of groups into tasks of bounded size so that all pairs within a group still meet.

A group within the limit is one task. A larger one is cut into n blocks and each
pair of blocks is a task, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def meet_in_blocks(members: DataFrame, group: str, member: str, weight: Column, limit: int) -> DataFrame:
    """Adds ``task`` (string) and ``side``, repeating members of large groups.

    Side 2 marks a task whose rows are all compared with each other; rows of
    sides 0 and 1 are compared across the sides only. ``limit`` bounds the
    expected weight of a block.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.sum(weight) / F.lit(limit)).cast("int").alias("n_blocks"))
    dealt = members.join(sizes, group).withColumn("own", F.pmod(F.xxhash64(member), F.col("n_blocks")).cast("int"))
    other = F.explode(F.expr("sequence(0, greatest(n_blocks, 1) - 1)")).alias("other")
    return dealt.select("*", other).select(
        *members.columns,
        F.concat_ws("/", F.col(group).cast("string"), F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
    )


def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each task in turn, from batches that are sorted by their column ``task``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = batch.column("task").dictionary_encode().indices.to_numpy(zero_copy_only=False)
        cuts = [0, *(i + 1 for i in (codes[1:] != codes[:-1]).nonzero()[0].tolist()), len(codes)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            part = batch.slice(start, end - start)
            if held and held[-1].column("task")[0].as_py() != part.column("task")[0].as_py():
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def by_task(dealt: DataFrame) -> DataFrame:
    """``dealt`` laid out for ``tasks``: each task's rows together in one partition."""
    return dealt.repartition("task").sortWithinPartitions("task")
