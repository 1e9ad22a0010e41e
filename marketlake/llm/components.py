"""Connected components of a graph that is spread over many machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (columns a and b, whole numbers), where the
    component is its smallest node.

    Rounds of two steps hang each node onto the smallest node it knows: first the larger
    neighbours of a node, then the node and its smaller neighbours. The number of rounds grows
    with the logarithm of the longest chain. A node with very many neighbours is joined, never
    gathered in one row."""
    edges = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = kept(smaller.unionAll(least.select("a", F.col("least").alias("b"))).distinct())
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(centres)
