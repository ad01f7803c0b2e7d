"""Station geography: positions, nearest neighbours, trip speeds and service zones.

Nearest neighbours are found without pairing every station with every other:
stations are placed on a latitude/longitude grid and each is compared only
with the stations of its own and the eight surrounding cells.  A candidate is
accepted when it is closer than the smallest distance those cells are
guaranteed to cover around the station; stations without such a candidate
are retried on a grid twice as coarse, so the answer is exact while the work
stays local for all but isolated stations.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.columns import haversine_m
from dockwise.schemas import EARTH_RADIUS_M


def great_circle_m(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Metres between points in decimal degrees, for arrays (``haversine_m`` is for columns)."""
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    part = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(part)))


def station_positions(s: DataFrame) -> DataFrame:
    """One position per station id: rows with id and both coordinates, latitude
    not 0; a repeated id takes its row with the smallest (latitude, longitude)."""
    valid = s.where(
        F.col("station_id").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & (F.col("latitude") != 0)
    )
    return valid.groupBy("station_id").agg(F.min(F.struct("latitude", "longitude")).alias("__p")).select(
        "station_id", F.col("__p.latitude").alias("latitude"), F.col("__p.longitude").alias("longitude")
    )


def _cells(df: DataFrame, size_deg: float) -> DataFrame:
    return df.withColumn("__cy", F.floor(F.col("latitude") / size_deg).cast("long")).withColumn(
        "__cx", F.floor(F.col("longitude") / size_deg).cast("long")
    )


def nearest_neighbours(positions: DataFrame, cell_deg: float = 0.01, max_levels: int = 24) -> DataFrame:
    """For each station, the nearest other station (ties: smallest id) and the
    great-circle distance in metres.  Stations with no other station are left out."""
    pending = positions
    found: DataFrame | None = None
    size = cell_deg
    for _ in range(max_levels):
        # A grid of 360-degree cells puts every station within the 3 x 3 block.
        last = size >= 360.0
        here = _cells(pending, size)
        # Stations just across the 180th meridian are neighbours too, so each one also stands a turn to either side.
        turned = positions.withColumn("__turn", F.explode(F.array(F.lit(-360.0), F.lit(0.0), F.lit(360.0)))).withColumn(
            "longitude", F.col("longitude") + F.col("__turn")
        )
        others = _cells(turned, size).select(
            F.col("station_id").alias("__oid"),
            F.col("latitude").alias("__olat"),
            F.col("longitude").alias("__olon"),
            F.col("__cy").alias("__ocy"),
            F.col("__cx").alias("__ocx"),
        )
        offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        probe = here.withColumn("__dy", F.explode(offsets)).withColumn("__dx", F.explode(offsets))
        cond = (
            (F.col("__ocy") == F.col("__cy") + F.col("__dy"))
            & (F.col("__ocx") == F.col("__cx") + F.col("__dx"))
            & (F.col("__oid") != F.col("station_id"))
        )
        cand = probe.join(others, cond, "inner").withColumn(
            "__d", haversine_m(F.col("latitude"), F.col("longitude"), F.col("__olat"), F.col("__olon"))
        )
        best = cand.groupBy("station_id", "latitude").agg(F.min(F.struct("__d", "__oid")).alias("__b"))
        if last:
            ok = F.lit(True)
        elif size <= 90.0:
            # Any station outside the block is farther than this from the probing station.
            reach = F.lit(EARTH_RADIUS_M) * F.asin(
                F.least(F.lit(1.0), F.lit(math.sin(math.radians(size))) * F.cos(F.radians(F.col("latitude"))))
            )
            ok = F.col("__b.__d") <= reach
        else:
            ok = F.lit(False)
        level_found = (
            best.where(ok)
            .select("station_id", F.col("__b.__oid").alias("nearest_id"), F.col("__b.__d").alias("distance_m"))
            .checkpoint()
        )
        found = level_found if found is None else found.unionByName(level_found)
        if last:
            break
        pending = pending.join(level_found.select("station_id"), "station_id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        size *= 2
    return found


def trip_speeds(j: DataFrame, positions: DataFrame) -> DataFrame:
    """Straight-line distance and speed of trips with both station positions and
    a positive duration."""
    start = positions.select(
        F.col("station_id").alias("start_station_id"), F.col("latitude").alias("__slat"), F.col("longitude").alias("__slon")
    )
    end = positions.select(
        F.col("station_id").alias("end_station_id"), F.col("latitude").alias("__elat"), F.col("longitude").alias("__elon")
    )
    t = (
        j.where(F.col("journey_duration_seconds") > 0)
        .join(start, "start_station_id", "inner")
        .join(end, "end_station_id", "inner")
        .withColumn("distance_m", haversine_m(F.col("__slat"), F.col("__slon"), F.col("__elat"), F.col("__elon")))
        .withColumn("speed_kmh", F.col("distance_m") / F.col("journey_duration_seconds") * F.lit(3.6))
    )
    return t.select("journey_id", "start_station_id", "end_station_id", "journey_duration_seconds", "distance_m", "speed_kmh")


def trip_speed_outliers(j: DataFrame, positions: DataFrame, max_kmh: float = 30.0) -> DataFrame:
    """Trips whose straight-line speed between their stations exceeds ``max_kmh``."""
    return trip_speeds(j, positions).where(F.col("speed_kmh") > max_kmh)


def station_zones(positions: DataFrame, zones: int = 8, seed: int = 7) -> DataFrame:
    """Cluster station positions into ``zones`` service zones with k-means
    (Spark ML), reporting each station's zone and the zone centre."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    k = max(1, zones)
    # A degree of longitude is shorter than one of latitude by the cosine of the latitude.
    shrink = math.cos(math.radians(positions.select(F.avg("latitude")).first()[0] or 0.0))
    scaled = positions.withColumn("__x", F.col("longitude") * shrink)
    features = VectorAssembler(inputCols=["latitude", "__x"], outputCol="__features").transform(scaled)
    model = KMeans(k=k, seed=seed, featuresCol="__features", predictionCol="zone").fit(features)
    assigned = model.transform(features)
    centres = model.clusterCenters()
    centre_rows = [(i, float(c[0]), float(c[1]) / shrink) for i, c in enumerate(centres)]
    centre_df = positions.sparkSession.createDataFrame(centre_rows, "zone int, zone_latitude double, zone_longitude double")
    return assigned.join(F.broadcast(centre_df), "zone", "left").select(
        "station_id",
        F.col("zone").cast("int").alias("zone"),
        "latitude",
        "longitude",
        "zone_latitude",
        "zone_longitude",
        haversine_m(F.col("latitude"), F.col("longitude"), F.col("zone_latitude"), F.col("zone_longitude")).alias(
            "distance_to_centre_m"
        ),
    )
