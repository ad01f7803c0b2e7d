"""Days on which a daily series moves to a new level."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def level_segments(values: np.ndarray, weight: float = 3.0) -> list[tuple[int, int]]:
    """First and last place of each stretch of about equal level.

    The stretches have the least total of squared distances to their means,
    plus a penalty for each one after the first that grows with the day-to-day
    noise.  Of equally good cuts the one with the fewest stretches wins.
    """
    count = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if count > 1 else 0.0
    penalty = weight * noise * math.log(count)
    sums = np.concatenate([[0.0], np.cumsum(values)])
    squares = np.concatenate([[0.0], np.cumsum(values**2)])
    best, cuts, start = np.zeros(count + 1), np.zeros(count + 1, int), np.zeros(count + 1, int)
    best[0], cuts[0] = -penalty, -1
    slack = 1e-9 * (1 + squares[-1])
    for end in range(1, count + 1):
        size = end - np.arange(end)
        total = best[:end] + squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / size + penalty
        equal = np.flatnonzero(total <= total.min() + slack)
        start[end] = equal[np.argmin(cuts[equal])]
        best[end], cuts[end] = total[start[end]], cuts[start[end]] + 1
    found, end = [], count
    while end:
        found.append((int(start[end]), end - 1))
        end = int(start[end])
    return found[::-1]


def demand_breaks(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Stretches of days with about equal departures: station_id, first_day, last_day, days and mean_departures.

    Only days on which any trip starts count, and a station without departures
    on them has zeros.  Trips are counted per station and day first, so a task
    gets a station's calendar, however many trips it has.
    """
    started = trips.where(F.col("start_timestamp").isNotNull()).groupBy(
        F.col("start_station_id").alias("station_id"), F.col("start_timestamp").cast("date").alias("day")
    ).agg(F.count("*").alias("departures")).checkpoint()
    days = sorted(row.day for row in started.select("day").distinct().collect())  # as long as the calendar, however many trips
    listed = stations.where(F.col("station_id").isNotNull()).select("station_id").distinct()
    place = {day: k for k, day in enumerate(days)}

    def cut(rows: pa.Table) -> pa.Table:
        values = np.zeros(len(days))
        for day, departures in zip(rows.column("day").to_pylist(), rows.column("departures").to_pylist()):
            if day is not None:
                values[place[day]] = departures
        found = level_segments(values) if days else []
        return pa.table(
            {
                "station_id": pa.array([rows.column("station_id")[0].as_py()] * len(found), pa.int64()),
                "first_day": pa.array([days[first] for first, _ in found], pa.date32()),
                "last_day": pa.array([days[last] for _, last in found], pa.date32()),
                "days": pa.array([last - first + 1 for first, last in found], pa.int64()),
                "mean_departures": pa.array([float(values[first : last + 1].mean()) for first, last in found], pa.float64()),
            }
        )

    return (
        listed.join(started, "station_id", "left")
        .groupBy("station_id")
        .applyInArrow(cut, "station_id long, first_day date, last_day date, days long, mean_departures double")
    )
