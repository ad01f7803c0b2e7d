"""Profiling delivered files before a format is fixed: the narrowest type per position.

Positions are unpivoted into (position, value) rows and summarised with one
grouped aggregation; every partition contributes one partial row per
position, so the profile of any number of lines costs a single small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^-?[0-9]+\.[0-9]+$"


def infer_positions(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Per field position: ``NUMBER(p, 0)`` if every non-NULL value is an
    optionally signed run of digits, ``NUMBER(p, s)`` if every one is digits with
    one '.' between digits, else ``TEXT`` (also when there is no value at all);
    ``nullable`` if any row has NULL there.  Columns are named ``c1``... and
    positions are zero-based."""
    long = rows.select(
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("position"), F.col(f).alias("value")) for i, f in enumerate(fields)])
        )
    )
    v = F.col("value")
    is_int = v.rlike(_INTEGER)
    is_dec = v.rlike(_DECIMAL)
    digits = F.length(F.regexp_replace(v, "-", ""))
    before = F.length(F.regexp_extract(v, r"^-?([0-9]+)\.", 1))
    after = F.length(F.regexp_extract(v, r"\.([0-9]+)$", 1))
    stats = long.groupBy("position").agg(
        F.count(v).alias("__n"),
        F.count_if(is_int).alias("__ints"),
        F.count_if(is_dec).alias("__decs"),
        F.max(F.when(is_int, digits)).alias("__p"),
        F.max(F.when(is_dec, before)).alias("__before"),
        F.max(F.when(is_dec, after)).alias("__after"),
        (F.count_if(v.isNull()) > 0).alias("nullable"),
    )
    data_type = (
        F.when(F.col("__n") == 0, F.lit("TEXT"))
        .when(F.col("__ints") == F.col("__n"), F.format_string("NUMBER(%d, 0)", F.col("__p")))
        .when(
            F.col("__decs") == F.col("__n"),
            F.format_string("NUMBER(%d, %d)", F.col("__before") + F.col("__after"), F.col("__after")),
        )
        .otherwise(F.lit("TEXT"))
    )
    return stats.select(
        F.concat(F.lit("c"), (F.col("position") + 1).cast("string")).alias("column_name"),
        F.col("position").cast("int").alias("position"),
        data_type.alias("data_type"),
        "nullable",
    )
