"""Joining events to the latest reading before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.plans.quality import hour_start


def latest_reading(events: DataFrame, at: str, readings: DataFrame, read_at: str, hours: int = 3) -> DataFrame:
    """Every event with the latest reading at or before it, no more than ``hours`` old; NULLs without one.

    ``readings`` has one row per time ``read_at``.  Each holds until the next
    one or until it is too old, and is listed for the hours it covers.  Events
    meet readings by the hour, so no event is sorted or compared with the whole
    series, and an event never comes back twice.
    """
    known = readings.where(F.col(read_at).isNotNull())
    # The series is in time order as a whole; days pass on their first reading, so no task sorts all of them.
    day = F.col(read_at).cast("date")
    firsts = known.groupBy(day.alias("__day")).agg(F.min(read_at).alias("__first"))
    following = firsts.select("__day", F.lead("__first").over(Window.orderBy("__day")).alias("__after"))
    inside = F.lead(read_at).over(Window.partitionBy("__day").orderBy(read_at))
    spans = (
        known.withColumn("__day", day)
        .withColumn("__next", inside)
        .join(following, "__day")
        .withColumn("__next", F.coalesce("__next", "__after"))
        .withColumn("__last", F.col(read_at) + F.make_interval(hours=F.lit(hours)))
        .withColumn("__step", F.explode(F.sequence(F.lit(0), F.lit(hours + 1))))
        .withColumn("__hour", hour_start(read_at) + F.make_interval(hours=F.col("__step")))
        .where((F.col("__hour") <= F.col("__last")) & (F.col("__next").isNull() | (F.col("__hour") < F.col("__next"))))
        .drop("__day", "__after", "__step")
    )
    keyed = events.withColumn("__at_hour", hour_start(at))
    holds = (F.col(at) >= F.col(read_at)) & (F.col(at) <= F.col("__last")) & (F.col("__next").isNull() | (F.col(at) < F.col("__next")))
    return keyed.join(spans, (F.col("__at_hour") == F.col("__hour")) & holds, "left").drop("__at_hour", "__hour", "__next", "__last")


def one_reading_per_time(weather: DataFrame) -> DataFrame:
    """(weather_timestamp, weather_code, temp_celsius), of repeated readings the lowest code, then temperature; NULLs last."""
    last = lambda c: [F.col(c).isNull().alias(f"no_{c}"), F.col(c)]
    best = F.min(F.struct(*last("weather_code"), *last("temp_celsius"))).alias("best")
    return (
        weather.where(F.col("weather_timestamp").isNotNull())
        .groupBy("weather_timestamp")
        .agg(best)
        .select("weather_timestamp", "best.weather_code", "best.temp_celsius")
    )
