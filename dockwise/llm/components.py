"""Connected components of a graph given as links, by star contraction.

Each round hangs every node's larger neighbours, then its smaller ones, onto
the smallest node it knows.  Chains shrink by a constant factor per round and
a node with very many links is only ever aggregated, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.text import durable


def _hang(links: DataFrame, smaller: bool) -> DataFrame:
    """Link each node's neighbours (and, for the smaller ones, the node itself) to the least of them."""
    sides = links.select("a", "b") if smaller else links.select("a", "b").union(links.select("b", "a"))
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    met = sides.join(least, "a")
    if smaller:
        hung = met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(met.select("a", F.col("least").alias("b")))
    else:
        hung = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long): the smallest node it can reach.

    Direction, repeated links and links of a node to itself do not matter;
    links with a null end are ignored.  Nodes without links are not listed.
    """
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") + F.col("b")).alias("both"))
    stars = durable(ends.where(F.col("both").isNotNull() & (F.col("a") != F.col("b"))).select("a", "b").distinct())
    before = None
    while True:
        # Two numbers describe the links; they stand still once every component is a star.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        stars = durable(_hang(_hang(stars, smaller=False), smaller=True))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
