"""Expected counts as a product of factors: what traffic would be if hour, season and weather, or two stations and the way between them, acted apart.

The factors are those whose expected counts add up to the counted ones at
every level of every factor (a Poisson regression on categories).  The fit
reads only those sums and the cells, so trips are counted by Spark first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.columns import haversine_m
from dockwise.operators.geo import great_circle_m
from dockwise.schemas import CLEAR_CODES


def balanced_factors(levels: list[np.ndarray], totals: list[np.ndarray], weight: np.ndarray | float = 1.0, rounds: int = 100) -> list[np.ndarray]:
    """Logarithms of the factors, by level; -inf for a level without counts.

    ``levels`` has for each factor the level of every cell, ``totals`` the
    counts of every level, ``weight`` how often each cell counts.  Where the sums
    are only met in the limit, expected counts are within 1e-9 of their limit.
    """
    live = np.logical_and.reduce([total[level] > 0 for level, total in zip(levels, totals)])
    held = [np.unique(level[live], return_inverse=True) for level in levels]
    wanted = np.concatenate([total[names] for (names, _), total in zip(held, totals)]).astype(float)
    sizes = [len(names) for names, _ in held]
    weight = np.broadcast_to(weight, live.shape)[live]
    found = [np.full(len(total), -np.inf) for total in totals]
    if not len(weight):
        return found
    starts = np.cumsum([0, *sizes])
    places = [place.ravel() for _, place in held]
    logs = np.zeros(starts[-1])
    part = lambda k: slice(starts[k], starts[k + 1])

    def expected(logs: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return weight * np.exp(sum(logs[part(k)][place] for k, place in enumerate(places)))

    # A few rounds of matching one factor after the other lead near enough for Newton steps.
    for _ in range(20):
        for k, place in enumerate(places):
            logs[part(k)] += np.log(wanted[part(k)] / np.bincount(place, expected(logs), sizes[k]))
    cells = expected(logs)
    for _ in range(rounds):
        curve = np.zeros((len(logs), len(logs)))
        for k, place in enumerate(places):
            sums = np.bincount(place, cells, sizes[k])
            curve[part(k), part(k)] = np.diag(sums)
            for m in range(k):
                both = np.bincount(place * sizes[m] + places[m], cells, sizes[k] * sizes[m]).reshape(sizes[k], sizes[m])
                curve[part(k), part(m)], curve[part(m), part(k)] = both, both.T
        missing = wanted - curve.diagonal()
        if np.abs(missing).max() < 1e-10 * (1 + wanted.max()):
            break
        # Factors may trade a constant, which leaves the curve flat in some directions.
        curve[np.diag_indices_from(curve)] *= 1 + 1e-12
        step = np.linalg.solve(curve, missing)
        height, size = wanted @ logs - cells.sum(), 1.0
        while size > 1e-6:
            tried = expected(logs + size * step)
            if wanted @ (logs + size * step) - tried.sum() >= height - 1e-12 * abs(height):
                break
            size /= 2
        logs, cells = logs + size * step, tried
    for k, (names, _) in enumerate(held):
        found[k][names] = logs[part(k)]
    return found


def weather_effect(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """How trips in each kind of weather compare with clear hours, all else equal.

    Returns weather_code, hours, trips and relative_demand (0.8: a fifth fewer
    trips than in clear weather at the same hour of day, kind of day and month;
    NULL without trips in clear hours).  Hours are those with a reading, on days on
    which any trip starts.  An hour read several times has its worst weather.
    """
    hourly = (
        trips.where(F.col("start_timestamp").isNotNull())
        .groupBy(F.to_date("start_timestamp").alias("day"), F.hour("start_timestamp").alias("hour"))
        .agg(F.count("*").alias("trips"))
        .checkpoint()
    )
    readings = (
        weather.where(F.col("weather_code").isNotNull())
        .groupBy(F.col("weather_date").alias("day"), F.col("weather_hour").alias("hour"))
        .agg(F.max("weather_code").alias("weather_code"), F.min("is_workingday").alias("working"))
        .join(hourly.select("day").distinct(), "day", "left_semi")
    )
    kind = F.struct("hour", "working").alias("kind")
    cells = (
        readings.join(hourly, ["day", "hour"], "left")
        .groupBy(kind, F.trunc("day", "month").alias("month"), "weather_code")
        .agg(F.count("*").alias("hours"), F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"))
    ).toPandas()  # as long as the calendar at most, however many trips
    levels = [cells["kind"].map(str).factorize()[0], cells["month"].factorize()[0], cells["weather_code"].factorize(sort=True)[0]]
    totals = [np.bincount(level, cells["trips"]) for level in levels]
    by_code = cells.groupby("weather_code")[["hours", "trips"]].sum().reset_index()
    factor = balanced_factors(levels, totals, cells["hours"].to_numpy(float))[2]
    clear = factor[by_code["weather_code"].isin(CLEAR_CODES)]
    known = len(clear) and np.isfinite(clear[0])
    relative = [float(np.exp(f - clear[0])) if known else None for f in factor]
    rows = list(zip(by_code["weather_code"].tolist(), by_code["hours"].tolist(), by_code["trips"].tolist(), relative))
    return trips.sparkSession.createDataFrame(rows, "weather_code long, hours long, trips long, relative_demand double")


def expected_route_flows(trips: DataFrame, positions: DataFrame) -> DataFrame:
    """Trips of every route beside what its stations' traffic and its length suggest.

    Returns start_station_id, end_station_id, band (0 for a round trip, else 1
    plus the whole kilometres between the stations), trips and expected, for
    every pair of a station with departures and one with arrivals.  The fit holds
    a number for each such pair in the Spark driver's memory, so it is bounded by
    the stations, not the trips.
    """
    place = lambda side: positions.select(*[F.col(c).alias(f"{side}_{c}") for c in ("station_id", "latitude", "longitude")])
    away = haversine_m(*[F.col(f"{side}_{c}") for side in ("start", "end") for c in ("latitude", "longitude")])
    band = F.when(F.col("start_station_id") == F.col("end_station_id"), 0).otherwise(1 + F.floor(away / 1000)).cast("int")
    routes = (
        trips.groupBy("start_station_id", "end_station_id").agg(F.count("*").alias("trips"))
        .join(place("start"), "start_station_id").join(place("end"), "end_station_id").withColumn("band", band).checkpoint()
    )
    sums = lambda *by: routes.groupBy(*by).agg(F.sum("trips").alias("trips")).orderBy(by[0]).toPandas()
    sides = [sums(*[f"{side}_{c}" for c in ("station_id", "latitude", "longitude")]) for side in ("start", "end")]
    (start, *here), (end, *there) = ([side.iloc[:, c].to_numpy() for c in range(3)] for side in sides)
    metres = great_circle_m(*[x[:, None] for x in here], *there)
    bands = np.where(start[:, None] == end, 0, 1 + metres // 1000).astype(np.int64)
    by_band = sums("band")
    in_band = np.bincount(by_band["band"], by_band["trips"], int(bands.max(initial=0)) + 1)
    levels = [np.repeat(np.arange(len(start)), len(end)), np.tile(np.arange(len(end)), len(start)), bands.ravel()]
    factors = balanced_factors(levels, [*[side["trips"].to_numpy() for side in sides], in_band])
    spark = trips.sparkSession
    known = [
        spark.createDataFrame(pa.table({f"{side}_station_id": pa.array(ids, pa.int64()), f"{side}_factor": pa.array(factor, pa.float64())})).join(place(side), f"{side}_station_id")
        for side, ids, factor in (("start", start, factors[0]), ("end", end, factors[1]))
    ]
    lengths = spark.createDataFrame(pa.table({"band": pa.array(np.arange(len(in_band)), pa.int32()), "band_factor": pa.array(factors[2], pa.float64())}))
    # Every pair is part of the result, so the pairs are no more than its rows.
    pairs = known[0].crossJoin(known[1]).withColumn("band", band).join(lengths, "band", "left")
    expected = F.coalesce(F.exp(F.col("start_factor") + F.col("end_factor") + F.col("band_factor")), F.lit(0.0))
    counted = routes.select("start_station_id", "end_station_id", "trips")
    return pairs.join(counted, ["start_station_id", "end_station_id"], "left").select(
        "start_station_id", "end_station_id", "band", F.coalesce("trips", F.lit(0)).alias("trips"), expected.alias("expected")
    )
