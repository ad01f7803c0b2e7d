"""Surrogate keys: number every row of a DataFrame 1..N without a global sort.

``monotonically_increasing_id`` packs the partition index into its upper 31
bits and the row's position inside the partition into the lower 33 bits.  One
small aggregation counts the rows of every partition; a running sum over those
counts (one row per partition, so its size is bounded by the partition count,
not by the data) gives each partition its offset.  The table itself is never
shuffled or moved to a single task, and the numbering is repeatable for a given
input layout, so a retried task reproduces the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def with_surrogate_key(df: DataFrame, name: str) -> DataFrame:
    """Prepend a column ``name`` holding 1..N, each value once."""
    tagged = df.withColumn("__mid", F.monotonically_increasing_id())
    per_partition = tagged.groupBy(F.shiftright("__mid", _ROW_BITS).alias("__part")).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    offsets = per_partition.select(
        "__part",
        F.coalesce(
            F.sum("__rows").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    # One row per input partition: bounded by the scan's split count, safe to broadcast.
    keyed = tagged.join(
        F.broadcast(offsets), F.shiftright(tagged["__mid"], _ROW_BITS) == offsets["__part"], "inner"
    )
    local = F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    key = (F.col("__offset") + local + F.lit(1)).cast("long").alias(name)
    return keyed.select(key, *[F.col(c) for c in df.columns])
