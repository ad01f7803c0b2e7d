"""Comparing and merging a newly delivered dimension sheet with the loaded one.

Both sides are small, slowly changing dimensions; the comparison is one
NULL-safe full outer join on the key after counting rows per key, and the merge
is an anti-join plus a union, so neither side is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _per_key(df: DataFrame, key: str, values: list[str], tag: str) -> DataFrame:
    """One row per key value (NULL a group): row count and, for a single row, its values."""
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias(f"__n_{tag}"), *[F.first(v).alias(f"__{tag}_{v}") for v in values]
    )
    single = F.col(f"__n_{tag}") == 1
    return agg.select(
        F.col(key).alias(f"__{tag}_key"),
        f"__n_{tag}",
        *[F.when(single, F.col(f"__{tag}_{v}")).alias(f"__{tag}_{v}") for v in values],
    )


def sheet_changes(old: DataFrame, new: DataFrame, key: str, compared: list[str], shown: dict[str, str]) -> DataFrame:
    """Keys added, removed or changed between two versions of a dimension.

    A key that is NULL or listed more than once on either side is 'ambiguous'.
    ``compared`` columns decide 'changed' (NULL equals NULL); ``shown`` maps a
    column to the output prefix-less name reported as old_<name> and new_<name>.
    """
    values = sorted(set(compared) | set(shown))
    o = _per_key(old, key, values, "old")
    n = _per_key(new, key, values, "new")
    both = o.join(n, o["__old_key"].eqNullSafe(n["__new_key"]), "full")
    k = F.coalesce(F.col("__old_key"), F.col("__new_key"))
    differs = None
    for c in compared:
        d = ~F.col(f"__old_{c}").eqNullSafe(F.col(f"__new_{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(k.isNull() | (F.col("__n_old") > 1) | (F.col("__n_new") > 1), F.lit("ambiguous"))
        .when(F.col("__n_new").isNull(), F.lit("removed"))
        .when(F.col("__n_old").isNull(), F.lit("added"))
        .when(differs, F.lit("changed"))
    )
    out = [k.alias(key), change.alias("change")]
    for col, name in shown.items():
        out += [F.col(f"__old_{col}").alias(f"old_{name}"), F.col(f"__new_{col}").alias(f"new_{name}")]
    cols = [key, "change"] + [f"{side}_{nm}" for nm in shown.values() for side in ("old", "new")]
    return both.select(*out).where(F.col("change").isNotNull()).select(*cols)


def upsert_dimension(current: DataFrame, sheet: DataFrame, key: str) -> DataFrame:
    """Merge a delivered sheet into a dimension: every key in the sheet takes the
    sheet's row(s) (active), keys absent from the sheet keep their current rows
    (inactive).  NULL keys are ignored.  Merging the same sheet again gives the
    same table, so a rerun after a failure is safe."""
    columns = [c for c in sheet.columns]
    incoming = sheet.where(F.col(key).isNotNull()).select(*columns, F.lit(True).alias("active"))
    kept = (
        current.where(F.col(key).isNotNull())
        .join(incoming.select(key).distinct(), key, "left_anti")
        .select(*columns, F.lit(False).alias("active"))
    )
    return incoming.unionByName(kept)
