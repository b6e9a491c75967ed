"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(edges: DataFrame, up: bool) -> DataFrame:
    """Link neighbours of each node to the least of them.

    With ``up`` the neighbours greater than the node are moved, else the others
    with the node itself.
    """
    if up:
        seen = edges.union(edges.select("b", "a"))
    else:
        seen = edges.select(F.greatest("a", "b"), F.least("a", "b"))
    seen = seen.toDF("node", "other")
    least = seen.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = seen.join(least.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"))
    if up:
        links = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        links = moved.select(F.col("other").alias("a"), F.col("least").alias("b")) \
            .union(least.select("node", "least"))
    return links.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the least id of its component, for every node but the roots.

    ``edges`` has two integer columns; direction, order and repeats don't matter and
    links of a node to itself are left out.  Alternating star operations shrink every
    component to one star in a number of rounds that grows with the logarithm of its
    size.  Each round is a shuffle on ids, kept in the checkpoint folder.
    """
    a, b = edges.columns
    stars = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")) \
        .where("a != b").distinct().checkpoint(eager=True)
    state = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return stars.toDF("id", "root")
        state = now
        stars = _towards_least(_towards_least(stars, up=True), up=False).checkpoint(eager=True)
