"""Connected components of a graph of any size.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) keep pointing nodes at smaller
neighbours until every component is a star around its smallest node.  The
number of rounds grows with the logarithm of a component's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Edges with ``a`` larger than ``b``."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def component_stars(edges: DataFrame) -> DataFrame:
    """Each node with an edge to another one, and ``label``, the smallest node that it
    reaches; smallest nodes themselves are left out.

    ``edges`` has ``node`` and ``other``, read both ways.  Self-loops, repeated edges
    and nulls have no effect.  Two sums come back to Spark's driver each round."""
    now = _towards_smallest(edges.select(F.col("node").alias("a"), F.col("other").alias("b"))
                            .where("a is not null and b is not null")).distinct().checkpoint()
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("label"))
        seen = state
        # Large star: a node's larger neighbours move to its smallest neighbour.
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = _towards_smallest(both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")))
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        now = _towards_smallest(large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                                .unionByName(least.select("a", F.col("m").alias("b")))
                                ).distinct().checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every ``node`` of ``nodes`` with the smallest node of its component."""
    return (nodes.select("node").distinct().join(component_stars(edges), "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))
