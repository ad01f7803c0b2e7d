"""Bikes and free docks that stations need at midnight to get through the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.operators.movements import trip_movements


def dock_needs(trips: DataFrame, stations: DataFrame, safe_percent: int = 95) -> DataFrame:
    """Bikes and free docks with which a station runs neither empty nor full on ``safe_percent`` of the days.

    Returns station_id, bikes, free_docks, docks (both together) and capacity
    for every station id.  Days are those on which any trip starts; a station
    without movement needs nothing on them.  Trips count per minute, so bikes that
    arrive and leave in the same minute need no dock.
    """
    started = trips.where(F.col("start_timestamp").isNotNull()).select(F.to_date("start_timestamp").alias("day")).distinct()
    moves = trip_movements(trips, carry=()).where(F.col("station_id").isNotNull() & F.col("activity_timestamp").isNotNull())
    by_minute = moves.groupBy("station_id", "activity_timestamp").agg(F.sum("bike_change").alias("change"))
    so_far = Window.partitionBy("station_id", "day").orderBy("activity_timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = by_minute.withColumn("day", F.to_date("activity_timestamp")).withColumn("balance", F.sum("change").over(so_far))
    daily = balance.groupBy("station_id", "day").agg((-F.min("balance")).alias("bikes"), F.max("balance").alias("free_docks"))
    needs = daily.join(started, "day", "left_semi").select(
        "station_id", F.explode(F.create_map(F.lit("bikes"), F.col("bikes"), F.lit("free_docks"), F.col("free_docks"))).alias("side", "need")
    )
    days = needs.where(F.col("need") > 0).groupBy("station_id", "side", "need").agg(F.count("*").alias("days"))
    # The need of the worst day that still has to go well: more days than may fail need at least as much.
    at_least = F.sum("days").over(Window.partitionBy("station_id", "side").orderBy(F.desc("need")))
    failing = started.agg(F.floor(F.count("*") * (100 - safe_percent) / 100).alias("failing"))
    enough = days.withColumn("at_least", at_least).crossJoin(F.broadcast(failing)).where(F.col("at_least") > F.col("failing"))
    most = lambda side: F.coalesce(F.max(F.when(F.col("side") == side, F.col("need"))), F.lit(0)).cast("long").alias(side)
    found = enough.groupBy("station_id").agg(most("bikes"), most("free_docks"))
    listed = stations.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.max("capacity").alias("capacity"))
    known = F.coalesce("bikes", F.lit(0)), F.coalesce("free_docks", F.lit(0))
    return listed.join(found, "station_id", "left").select(
        "station_id", known[0].alias("bikes"), known[1].alias("free_docks"), (known[0] + known[1]).alias("docks"), "capacity"
    )
