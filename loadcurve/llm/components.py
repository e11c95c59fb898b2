"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component, for every node with a link.

    ``links`` has ``a`` and ``b``.  Returns ``node`` and ``root`` for all nodes but
    the roots themselves.  Large-star and small-star steps alternate until nothing
    changes; both only hang nodes on smaller neighbours, so a chain shrinks by half
    each time and a node with very many links is handled by partial aggregation.
    """
    checkpoint_root(links.sparkSession)
    up = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    up = up.distinct().checkpoint()
    before = None
    while True:
        state = up.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return up
        before = state
        # Every larger neighbour of a node hangs on the node's smallest neighbour.
        ends = F.array(F.struct(F.col("node").alias("x"), F.col("root").alias("y")),
                       F.struct(F.col("root").alias("x"), F.col("node").alias("y")))
        both = up.select(F.explode(ends).alias("e")).select("e.x", "e.y")
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("least"))
        large = both.where("y > x").join(least, "x").select(
            F.col("y").alias("node"), F.col("least").alias("root"))
        # Every smaller neighbour of a node, and the node, hang on the smallest one.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root <> least").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        up = small.unionByName(least.select("node", F.col("least").alias("root"))).distinct().checkpoint()
