"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demlake.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``node, component`` per node of ``links(a, b)``; a component is named by its least node.

    Alternates two star steps: every node hands its larger neighbours, then its smaller ones, to
    the least node it knows. The number of links never grows and the number of rounds is about
    the logarithm of the longest chain. Each round is checkpointed, so a lost executor repeats
    one round at most. Links with a null end and links of a node with itself are ignored.
    """
    stars = cut_lineage(_oriented(links.select("a", "b")))
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = _oriented(both.join(least, "a").where("b > a").select("b", "least"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("b", "least").union(least)
        stars = cut_lineage(_oriented(small))
        now = stars.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(stars.select("b", "b").distinct())


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    x, y = (F.col(c) for c in links.columns)
    return links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b").distinct()
