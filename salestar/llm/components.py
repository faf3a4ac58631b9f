"""Connected components of an undirected graph of ids, as DataFrame steps.

Each round lets every node pass the smallest id among its neighbours on to its
larger neighbours, then to its smaller ones.  The edges turn into stars around the
smallest id of each component after a number of rounds that grows with the
logarithm of the graph, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Edges that one task handles.
ROWS_IN_PART = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it can reach) for every id in ``edges`` (``a``, ``b``).

    Loops, repeated edges and edges with a null are ignored.  Rounds are cut by
    checkpoints, so a lost executor costs at most one round.
    """
    around = Window.partitionBy("a")
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    count, digest = _summary(links)
    while True:
        # The edges shrink from round to round, and so do the tasks and files that carry them.
        parts = 1 + count // ROWS_IN_PART
        both = links.union(links.select("b", "a"))
        outward = both.withColumn("low", F.least("a", F.min("b").over(around))).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        inward = outward.coalesce(parts).where("a > b").withColumn("low", F.min("b").over(around)).coalesce(parts)
        before = digest
        links = inward.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a > b").distinct().coalesce(parts).checkpoint()
        count, digest = _summary(links)
        if digest == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _summary(links: DataFrame) -> tuple[int, tuple]:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], tuple(row)
