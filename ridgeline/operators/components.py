"""Connected components of a link table, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star step over links (a, b) with a > b.

    Large-star links every greater neighbour of a node to the least of the
    node's neighbourhood, small-star does so for the smaller neighbours and the
    node itself. The least neighbour comes from an aggregate and a join, so the
    neighbours of a hub are never gathered in one place.
    """
    if large:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = around.join(least, "a")
    if large:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    moved = joined.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Nodes are longs. Self links and repeated links are allowed; a null end drops
    the link. Each round is checkpointed, so a lost executor costs one round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.isnull("a").alias("x"), F.isnull("b").alias("y"))
    links = links.filter("not x and not y and a > b").select("a", "b").distinct().checkpoint()
    state = None
    while True:
        links = _star(_star(links, large=True), large=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
