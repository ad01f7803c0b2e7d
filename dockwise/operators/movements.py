"""Movements and hourly joins.

A trip moves a bike twice: it leaves its start station and reaches its end
station.  :func:`trip_movements` turns every trip row into those two rows in a
single pass over the trips (``inline`` of a two-element array), where a UNION
ALL of two selects would scan the fact table twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.schemas import ARRIVAL, DEPARTURE


def trip_movements(trips: DataFrame, carry: tuple[str, ...] = ("bike_id",)) -> DataFrame:
    """One 'Departure' and one 'Arrival' row per trip row.

    Columns: ``carry`` (trip columns copied to both rows), station_id,
    activity_timestamp, activity_type and bike_change (-1 leaving, +1 arriving).
    NULL station ids and timestamps are kept; filtering is the caller's choice.
    """
    departure = F.struct(
        F.col("start_station_id").alias("station_id"),
        F.col("start_timestamp").alias("activity_timestamp"),
        F.lit(DEPARTURE).alias("activity_type"),
        F.lit(-1).alias("bike_change"),
    )
    arrival = F.struct(
        F.col("end_station_id").alias("station_id"),
        F.col("end_timestamp").alias("activity_timestamp"),
        F.lit(ARRIVAL).alias("activity_type"),
        F.lit(1).alias("bike_change"),
    )
    return trips.select(*[F.col(c) for c in carry], F.inline(F.array(departure, arrival)))


def station_visits(trips: DataFrame) -> DataFrame:
    """Station ids of both trip ends, one row per end (timestamps not needed)."""
    return trips.select(F.explode(F.array("start_station_id", "end_station_id")).alias("station_id"))


def hour_key(ts: Column | str, prefix: str) -> list[Column]:
    """Date and hour of a timestamp, the keys of the hourly weather series."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [ts.cast("date").alias(f"{prefix}_date"), F.hour(ts).alias(f"{prefix}_hour")]


def hourly_join(events: DataFrame, ts_col: str, series: DataFrame, how: str = "left") -> DataFrame:
    """Attach the readings of the same date and hour (not the nearest reading).

    A gap leaves the reading NULL in a left join, a NULL timestamp never matches,
    and a repeated reading gives the event once per reading.  The weather series
    is one year of hours, so Spark broadcasts it after checking its size.
    """
    keyed = events.withColumn("__d", F.col(ts_col).cast("date")).withColumn("__h", F.hour(ts_col))
    cond = (keyed["__d"] == series["weather_date"]) & (keyed["__h"] == series["weather_hour"])
    return keyed.join(series, cond, how).drop("__d", "__h")
