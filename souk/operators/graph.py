"""Connected groups of an undirected graph, found on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected `edges` (a, b), root being its smallest reachable node.

    Each round ties every node's larger neighbours to the smallest neighbour, then every node's
    smaller ones, until nothing changes; the number of rounds grows with the logarithm of the
    longest chain. Edges of a round are written to the shared folder.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = large.filter("a != b").distinct()
        least = small.groupBy("a").agg(F.min("b").alias("root"))
        joined = small.join(least, "a")
        edges = stored(
            joined.select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"),
                          F.col("root").alias("b")).filter("a != b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
