"""Connected components of a graph given as a table of links.

Links are rewritten until every node points at the smallest node of its component, by turns
attaching each node's larger neighbours, then its smaller ones, to its smallest neighbour.
That takes about log(n) rounds even for long chains. No step gathers a component: minima are
combined before the shuffle, and each round is written to shared storage, which bounds the
lineage and lets lost tasks be redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest id each linked node can reach.

    ``links`` has two long columns, ``a`` and ``b``. Repeated links, both directions and links
    of a node with itself are fine; links with a null end are ignored. Nodes that are smallest
    in their component or have no link to another node are left out.
    """
    stars = stored(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
                   .distinct(), "links")
    before = None
    while (now := _signature(stars)) != before:
        before = now
        stars = stored(_attach_smaller(_attach_larger(stars)), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                 .first())


def _attach_larger(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node, linked to the node's smallest neighbour or itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .selectExpr("b AS a", "least AS b").distinct())


def _attach_smaller(links: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node, linked to its smallest neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").where("b > least").selectExpr("b AS a", "least AS b")
            .union(least).distinct())
