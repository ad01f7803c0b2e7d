"""Graph measures over the station-to-station trip network.

Both algorithms iterate DataFrame joins over an edge table with one row per
station pair, which is bounded by the square of the station count and does
not grow with the number of trips.  The Spark driver only runs the loop and
reads one convergence number per round; ranks and labels stay distributed,
and every few rounds the lineage is cut with a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 10


def route_edges(j: DataFrame) -> DataFrame:
    """Weighted directed edges (src, dst, w): trips between two stations, both known ids."""
    return (
        j.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def flow_rank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 400, block: int = 10
) -> DataFrame:
    """Random-walk (PageRank) score of every node: the fixed point of
    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + dangling mass / N),
    where nodes without out-going weight spread their score evenly.  Scores sum to 1.

    With uniform teleport and uniform spreading of dangling nodes, r is the
    solution y of y = (1-d)/N + d * sum_u y(u) w(u,v)/out(u) scaled to sum 1.
    That iteration needs no global sum per round, so ``block`` rounds are
    chained into one plan; each block ends with a reliable checkpoint and one
    convergence number (the L1 change over the block, scaled) read back.
    """
    nodes = _nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("station_id"), F.lit(None).cast("double").alias("score"))
    out = edges.groupBy("src").agg(F.sum("w").alias("__out"))
    links = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("__out")).alias("__p")).checkpoint()
    teleport = (1 - damping) / n
    y = nodes.select("id", F.lit(1.0 / n).alias("y")).checkpoint()
    done = 0
    while done < max_iter:
        prev = y
        for _ in range(block):
            contrib = (
                y.join(links, y["id"] == links["src"])
                .groupBy(F.col("dst").alias("id"))
                .agg(F.sum(F.col("y") * F.col("__p")).alias("__c"))
            )
            y = nodes.join(contrib, "id", "left").select(
                "id", (F.lit(teleport) + F.lit(damping) * F.coalesce("__c", F.lit(0.0))).alias("y")
            )
        y = y.checkpoint()
        done += block
        change, total = (
            y.join(prev.select("id", F.col("y").alias("__old")), "id")
            .agg(F.sum(F.abs(F.col("y") - F.col("__old"))), F.sum("y"))
            .first()
        )
        if change <= tol * total:
            break
    else:
        raise RuntimeError(f"the scores still move after {max_iter} rounds; raise max_iter or tol")
    total = y.select(F.sum("y")).scalar()
    return y.select(F.col("id").alias("station_id"), (F.col("y") / total).alias("score"))


def connected_parts(edges: DataFrame, min_weight: int = 5, max_iter: int = 1000) -> DataFrame:
    """Connected parts of the undirected graph whose links are station pairs
    (different stations) with at least ``min_weight`` trips in both directions
    together.  Every node seen in ``edges`` is listed; ``community`` is the
    smallest id of its part and ``size`` the part's node count.

    Labels spread by repeated min-label propagation along the links until no
    label changes.
    """
    nodes = _nodes(edges).checkpoint()
    pair = F.least("src", "dst"), F.greatest("src", "dst")
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(pair[0].alias("a"), pair[1].alias("b"))
        .agg(F.sum("w").alias("w"))
        .where(F.col("w") >= min_weight)
        .select("a", "b")
    )
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    label = nodes.select("id", F.col("id").alias("community")).checkpoint()
    for i in range(max_iter):
        incoming = (
            both.join(label, both["a"] == label["id"])
            .groupBy(F.col("b").alias("id"))
            .agg(F.min("community").alias("__m"))
        )
        new = label.join(incoming, "id", "left").select(
            "id", F.least(F.col("community"), F.coalesce("__m", F.col("community"))).alias("community")
        )
        new = new.checkpoint() if (i + 1) % CHECKPOINT_EVERY == 0 else new.cache()
        changed = new.join(label.withColumnRenamed("community", "__old"), "id").where(
            F.col("community") != F.col("__old")
        ).limit(1).count()
        label.unpersist()
        label = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"labels still spread after {max_iter} rounds; raise max_iter")
    sizes = label.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return label.join(sizes, "community").select(F.col("id").alias("station_id"), "community", "size")
