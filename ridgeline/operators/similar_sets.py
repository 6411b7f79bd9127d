"""Exact similarity join of term sets, without comparing all pairs.

Two sets of n and m terms with a Jaccard similarity of at least t differ in at most
``d = (n + m) (1 - t) / (1 + t)`` terms. If all terms are dealt into d + g parts by
their hash, at least g parts are therefore the same in both sets. Sets meet where g
parts are equal, which takes several terms in common: few sets meet by chance, also
when the vocabulary is small. A 64-bit sketch then shows where more than d terms
differ, before anything is moved. Only what is left is compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import cut_lineage

#: A term that makes up at least one in this many of all entries is frequent; there can't be more such terms.
FREQUENT = 50_000
#: Up to this many different terms, two equal parts are asked for.
_PAIRED = 4


def frequent_terms(sets: DataFrame) -> DataFrame:
    """(term, n) for each term in at least one in ``FREQUENT`` of all entries of ``terms``, and in two at least."""
    counts = sets.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    total = sets.agg(F.sum(F.size("terms"))).first()[0] or 0
    return counts.filter(F.col("n") >= max(2.0, total / FREQUENT))


def _signatures(sets: DataFrame, least: int, of: int) -> DataFrame:
    """(id, size, sketch, differing, signature): equal signatures of two sets mean equal parts.

    ``differing`` is how many terms may differ; a set has signatures for each number
    that a partner's size can lead to."""

    def allowed(sizes: str) -> str:
        return f"(({sizes}) * {of - least}) div {of + least}"

    sets = sets.select("id", F.size("terms").alias("size"), F.transform("terms", lambda t: F.xxhash64(t)).alias("hashes"))
    bits = F.aggregate("hashes", F.lit(0).cast("long"), lambda seen, h: seen.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(h, 32), F.lit(64)).cast("int"))))
    smallest, largest = f"(size * {least} + {of - 1}) div {of}", f"(size * {of}) div {least}"
    levels = F.explode(F.expr(f"sequence({allowed('size + ' + smallest)}, {allowed('size + ' + largest)})")).alias("differing")
    sets = sets.select("id", "size", "hashes", bits.alias("sketch"), levels)

    paired = F.col("differing").between(1, _PAIRED)
    count = (F.col("differing") + F.when(paired, 2).otherwise(1)).cast("int")
    sets = sets.withColumn("count", count).withColumn("parts", F.transform(F.sequence(F.lit(0), F.col("count") - 1), lambda i: F.xxhash64(i, F.aggregate(
        F.filter("hashes", lambda h: F.pmod(h, F.col("count")) == i), F.lit(0).cast("long"), lambda seen, h: seen.bitwiseXOR(h)))))
    pairs = F.flatten(F.transform("parts", lambda a, i: F.transform(F.slice("parts", i + 2, F.col("count")), lambda b: F.xxhash64(a, b))))
    return sets.select("id", "size", "sketch", "differing", F.explode(F.when(paired, pairs).otherwise(F.col("parts"))).alias("signature"))


def similar_sets(left: DataFrame, right: DataFrame, least: int = 4, of: int = 5) -> DataFrame:
    """(left_id, right_id, similarity) for all pairs with a Jaccard similarity of at least ``least / of``.

    Both tables have a unique ``id`` and ``terms``, an array without repeats or nulls.
    Empty sets are similar to nothing. Tables should hold each set once: equal sets
    in one of them all match the same ones.
    """
    left, right = (cut_lineage(side.filter("size(terms) > 0").select("id", "terms")) for side in (left, right))
    a, b = (_signatures(side, least, of) for side in (left, right))
    a = a.select(F.col("id").alias("left_id"), F.col("size").alias("n"), F.col("sketch").alias("x"), "differing", "signature")
    b = b.select(F.col("id").alias("right_id"), F.col("size").alias("m"), F.col("sketch").alias("y"), "differing", "signature")
    fits = F.expr(f"differing = ((n + m) * {of - least}) div {of + least} and n * {of} >= m * {least} and m * {of} >= n * {least} and bit_count(x ^ y) <= differing")
    candidates = a.join(b, ["differing", "signature"]).filter(fits).select("left_id", "right_id").distinct()

    pairs = candidates.join(left.select(F.col("id").alias("left_id"), F.col("terms").alias("a")), "left_id").join(
        right.select(F.col("id").alias("right_id"), F.col("terms").alias("b")), "right_id")
    shared = F.size(F.array_intersect("a", "b"))
    counted = pairs.select("left_id", "right_id", shared.alias("shared"), (F.size("a") + F.size("b") - shared).alias("either"))
    return counted.filter(F.col("shared") * of >= F.col("either") * least).select("left_id", "right_id", (F.col("shared") / F.col("either")).alias("similarity"))
