"""Approximate statistics with bounded error.

Spark's sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) merge partial states from every partition, so a hot station only
makes its sketch busier, never its task larger.  Heavy hitters are found by
per-partition candidates and an exact count of the candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` count per ``key`` (relative standard deviation ``rsd``)."""
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.approx_count_distinct(value, rsd).cast("double").alias("approx_distinct"))
    )


def approx_quantiles_per_key(
    df: DataFrame, key: str, value: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per ``key``.

    Each reported quantile is a value of the group whose rank is within
    ``n / accuracy`` of the requested rank.
    """
    agg = (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(quantiles), accuracy).alias("__q"))
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(key, "n", *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, keys: list[str], share: float = 0.005) -> DataFrame:
    """Key combinations carrying at least ``share`` of all rows with non-NULL keys, with their exact counts.

    One scan: rows are counted per combination before the shuffle, and the
    total is the sum of those counts.
    """
    valid = df.select(*keys).dropna()
    counts = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("approx_count")).checkpoint()
    total = counts.agg(F.sum("approx_count")).first()[0] or 0
    return counts.where(F.col("approx_count") >= total * F.lit(share))
