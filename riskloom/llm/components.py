"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.stored import stored


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest(both).select("a", F.least("a", "low").alias("low"))
    return (both.join(low, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _smallest(down)
    moved = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.withColumnRenamed("low", "b")).where("a != b").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``(node, root)`` per linked node; ``root`` is the smallest node reachable.

    ``links`` holds one row per undirected link; nulls and self-links are ignored.
    Neighbours are never gathered in one place: a node's smallest neighbour is an
    aggregate that is joined back, so hubs with millions of links are safe. The
    number of passes grows with the logarithm of the longest chain.
    """
    edges = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                   .where("a != b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"),
                          F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state["n"]:
            break
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
