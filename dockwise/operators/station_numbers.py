"""Following renumbered stations to the number they have now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.columns import parse_iso_date, safe_integer


def last_successors(successors: DataFrame) -> DataFrame:
    """(station_id, current_id) for every number with a successor; NULL where the chain runs into a loop.

    Every round doubles the steps taken, so a chain of n numbers needs log2(n)
    rounds.  A chain still going on after as many steps as there are
    successors has met a number twice.
    """
    ahead = successors.select("station_id", F.col("successor").alias("current_id")).checkpoint()
    size, steps = ahead.count(), 1
    while steps < size:
        further = ahead.select(F.col("station_id").alias("current_id"), F.col("current_id").alias("__next"))
        ahead = (
            ahead.join(further, "current_id", "left")
            .select("station_id", F.coalesce("__next", "current_id").alias("current_id"))
            .checkpoint()
        )
        steps *= 2
    going_on = successors.select(F.col("station_id").alias("current_id"), F.lit(True).alias("__loop"))
    return ahead.join(going_on, "current_id", "left").select(
        "station_id", F.when(F.col("__loop").isNull(), F.col("current_id")).alias("current_id")
    )


def number_lineage(notices: DataFrame, stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Every station number of a notice, the dimension or a trip, with its current number, status and movements.

    Numbers without a renumbering are their own current number.  Trip ends are
    counted per number first; everything after that is as small as the list of
    station numbers.
    """
    told = notices.select(
        "notice_no",
        safe_integer("station_id").alias("station_id"),
        F.lower(F.trim("notice")).alias("notice"),
        parse_iso_date("notice_date").alias("day"),
        safe_integer("new_station_id").alias("successor"),
    )
    latest = F.max(F.struct("day", "notice_no", "successor"))
    successors = (
        told.where((F.col("notice") == "renumbered") & F.col("station_id").isNotNull() & F.col("successor").isNotNull())
        .groupBy("station_id")
        .agg(latest["successor"].alias("successor"))
    )
    moved = trips.select(F.explode(F.array("start_station_id", "end_station_id")).alias("station_id"), F.lit(1).alias("moves"))
    seen = [
        moved.groupBy("station_id").agg(F.sum("moves").alias("moves")),
        stations.select("station_id", F.lit(True).alias("listed")),
        told.select(
            "station_id",
            (F.col("notice") == "closed").alias("closed"),
            F.when(F.col("notice") == "opened", F.col("day")).alias("opened"),
        ),
        told.select(F.col("successor").alias("station_id")),
    ]
    rows = seen[0]
    for more in seen[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    numbers = rows.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.coalesce(F.sum("moves"), F.lit(0)).alias("movements"),
        F.coalesce(F.max("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.max("closed"), F.lit(False)).alias("closed"),
        F.min("opened").alias("opened"),
    )
    followed = last_successors(successors).withColumn("renumbered", F.lit(True))
    numbers = (
        numbers.join(followed, "station_id", "left")
        .withColumn("current_id", F.when(F.col("renumbered"), F.col("current_id")).otherwise(F.col("station_id")))
        .checkpoint()  # read twice below
    )
    totals = numbers.groupBy("current_id").agg(F.sum("movements").alias("current_movements"))
    status = (
        F.when(F.col("renumbered"), "renumbered").when(F.col("listed"), "listed").when(F.col("closed"), "closed").otherwise("unknown")
    )
    return numbers.join(totals, "current_id", "left").select(
        "station_id", "current_id", status.alias("status"), "opened", "movements", "current_movements"
    )
