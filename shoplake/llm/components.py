"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import stage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every linked node.

    Alternates two steps until nothing changes: each node hangs its larger
    neighbours, then its smaller ones, on its smallest neighbour.  The number
    of rounds grows with the logarithm of the longest path.  Minima are
    aggregated before the shuffle and joined back, so a node with very many
    links never has them gathered in one place.  Nodes must not be NULL.
    """
    stars = stage(links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct(), "links")
    # Settled once neither the number of edges nor the sum of their hashes moves.
    state = lambda edges: edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    before, now = None, state(stars)
    while now != before:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Every edge now points from a node to a smaller one.
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        stars = stage(small.where("u <> v").distinct(), "links")
        before, now = now, state(stars)
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
