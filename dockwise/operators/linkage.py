"""Recognising the same station in two lists by its name and position alone."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions.columns import haversine_m
from dockwise.schemas import EARTH_RADIUS_M


def comparable_name(name: str | Column) -> Column:
    """Lower case, without edge spaces, each run of spaces as one."""
    name = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.btrim(F.lower(name), F.lit(" ")), " +", " ")


def _listed(stations: DataFrame, prefix: str) -> DataFrame:
    name = comparable_name("station_name")
    return stations.where(
        F.col("station_id").isNotNull() & (name != "") & F.col("latitude").isNotNull() & (F.col("latitude") != 0) & F.col("longitude").isNotNull()
    ).select(
        F.col("station_id").alias(f"{prefix}_station_id"),
        name.alias(f"{prefix}_name"),
        F.col("latitude").alias(f"{prefix}_latitude"),
        F.col("longitude").alias(f"{prefix}_longitude"),
    )


def link_stations(old: DataFrame, new: DataFrame, metres: float = 150.0, edits: int = 2) -> DataFrame:
    """Pairs of listings at most ``metres`` apart whose names differ by at most ``edits`` characters.

    One row per old and new station id with the fewest edits and the shortest
    distance among their matching rows.  Stations are compared only with those
    of neighbouring map cells, which are at least ``metres`` high and wide; near
    the poles a cell spans more degrees.
    """
    degrees = math.degrees(metres / EARTH_RADIUS_M) * 1.001
    band = lambda latitude: F.floor(latitude / degrees)

    def column_of(longitude: Column, row: Column) -> Column:
        # As wide as the band's end nearest to a pole needs.
        edge = F.least(F.greatest(F.abs(row), F.abs(row + 1)) * degrees, F.lit(90.0))
        return F.floor(longitude / F.least(F.lit(360.0), degrees / F.greatest(F.cos(F.radians(edge)), F.lit(1e-9))))

    near = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    here = _listed(new, "new").withColumn("__row", band(F.col("new_latitude")))
    here = here.withColumn("__column", column_of(F.col("new_longitude"), F.col("__row")))
    probes = (
        _listed(old, "old")
        .withColumn("__row", F.explode(F.transform(near, lambda k: band(F.col("old_latitude")) + k)))
        # A station just across the 180th meridian is near too.
        .withColumn("__turned", F.explode(F.transform(near, lambda k: F.col("old_longitude") + 360.0 * k)))
        .withColumn("__column", F.explode(F.transform(near, lambda k: column_of(F.col("__turned"), F.col("__row")) + k)))
        .drop("__turned")
        .distinct()
    )
    distance = haversine_m(F.col("old_latitude"), F.col("old_longitude"), F.col("new_latitude"), F.col("new_longitude"))
    return (
        probes.join(here, ["__row", "__column"])
        .withColumn("distance_m", distance)
        .where(F.col("distance_m") <= metres)
        .withColumn("name_edits", F.levenshtein("old_name", "new_name", edits))  # -1 beyond the limit
        .where(F.col("name_edits") >= 0)
        .groupBy("old_station_id", "new_station_id")
        .agg(F.min("name_edits").alias("name_edits"), F.min("distance_m").alias("distance_m"))
    )
