"""Operational analytics over the typed tables: weather effects, daily and
monthly trends, station flows, fleet usage and routes.

Inputs are the typed DataFrames ``j`` (trips), ``s`` (stations), ``b`` (bikes)
and ``w`` (weather).  Trip-side work is reduced by partial aggregation to one
row per group key (hour, station, bike, route) before it meets a dimension or
the weather series, so joins run on aggregates, not on trip rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.operators.movements import hour_key, hourly_join, trip_movements
from dockwise.plans.quality import hour_start
from dockwise.schemas import ARRIVAL, DEPARTURE, RAINY_CODES


def journeys_with_weather(j: DataFrame, w: DataFrame) -> DataFrame:
    """Each trip with the reading of its start date and hour (NULLs when none;
    once per reading when the hour is repeated)."""
    trips = j.select("journey_id", "start_timestamp", "journey_duration_minutes", "start_station_id")
    readings = w.select("weather_date", "weather_hour", "weather_code", "weather_desc", "temp_celsius", "is_workingday")
    return hourly_join(trips, "start_timestamp", readings).select(
        "journey_id",
        "start_timestamp",
        "journey_duration_minutes",
        "start_station_id",
        "weather_code",
        "weather_desc",
        "temp_celsius",
        "is_workingday",
    )


def _trips_per_hour(j: DataFrame) -> DataFrame:
    """Trip rows per start (date, hour): at most 24 rows per day of data, and a
    NULL hour for trips without a start, which matches no reading."""
    return j.groupBy(*hour_key("start_timestamp", "trip")).agg(F.count(F.lit(1)).alias("trips"))


def _same_hour(readings: DataFrame, trips: DataFrame) -> Column:
    """Join condition of readings that all have an hour and :func:`_trips_per_hour`.

    With ``==`` Spark would first drop trips without a start, and for that work
    out every trip's start from its text once more for each key.
    """
    return readings["weather_date"].eqNullSafe(trips["trip_date"]) & readings["weather_hour"].eqNullSafe(trips["trip_hour"])


def duration_by_weather(j: DataFrame, w: DataFrame) -> DataFrame:
    """Trips and duration statistics per weather condition of the start hour;
    trips without a reading form the NULL group.  The median is exact."""
    paired = hourly_join(
        j.select("start_timestamp", "journey_duration_minutes"),
        "start_timestamp",
        w.select("weather_date", "weather_hour", "weather_desc"),
    )
    m = F.col("journey_duration_minutes")
    return paired.groupBy("weather_desc").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(m).alias("mean_minutes"),
        F.min(m).alias("min_minutes"),
        F.max(m).alias("max_minutes"),
        F.median(m).cast("double").alias("median_minutes"),
    )


def popular_routes(j: DataFrame, s: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most travelled routes between known stations (round trips
    included), with each end's station name (smallest if listed twice)."""
    routes = (
        j.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    names = s.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.min("station_name").alias("name"))
    start = names.select(F.col("station_id").alias("start_station_id"), F.col("name").alias("start_name"))
    end = names.select(F.col("station_id").alias("end_station_id"), F.col("name").alias("end_name"))
    return (
        routes.join(start, "start_station_id", "inner")
        .join(end, "end_station_id", "inner")
        .select("start_station_id", "end_station_id", "start_name", "end_name", "trips")
        .orderBy(F.col("trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc())
        .limit(k)
    )


def hourly_trip_profile(j: DataFrame, w: DataFrame) -> DataFrame:
    """Mean trips per hour of day on working and non-working days.

    Calendar hours come from the weather feed; an hour whose readings disagree
    on the working-day flag is left out, and an hour without trips counts 0.
    """
    calendar = (
        w.where(F.col("weather_timestamp").isNotNull() & F.col("is_workingday").isNotNull())
        .groupBy("weather_date", "weather_hour")
        .agg(F.min("is_workingday").alias("__lo"), F.max("is_workingday").alias("__hi"))
        .where(F.col("__lo") == F.col("__hi"))
        .select("weather_date", "weather_hour", F.col("__lo").alias("is_workingday"))
    )
    trips = _trips_per_hour(j)
    joined = calendar.join(
        trips,
        (calendar["weather_date"] == trips["trip_date"]) & (calendar["weather_hour"] == trips["trip_hour"]),
        "left",
    )
    return (
        joined.groupBy("is_workingday", F.col("weather_hour").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("hours"), F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("trips"))
        .withColumn("mean_trips", F.col("trips") / F.col("hours"))
    )


def daily_trip_summary(j: DataFrame, w: DataFrame, rainy_codes: tuple[int, ...] = RAINY_CODES) -> DataFrame:
    """Per day: trips and their mean minutes beside the day's weather readings,
    rainy hours and mean temperature.  Days with only trips or only readings
    are kept."""
    trips = (
        j.where(F.col("start_timestamp").isNotNull())
        .groupBy(F.col("start_timestamp").cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("journey_duration_minutes").alias("mean_minutes"))
    )
    weather = (
        w.where(F.col("weather_date").isNotNull())
        .groupBy(F.col("weather_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct(F.when(F.col("weather_code").isin(*rainy_codes), F.col("weather_hour"))).alias(
                "rainy_hours"
            ),
            F.avg("temp_celsius").alias("mean_temp"),
        )
    )
    return trips.join(weather, "day", "full").select(
        "day",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        "mean_minutes",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        F.coalesce("rainy_hours", F.lit(0)).cast("long").alias("rainy_hours"),
        "mean_temp",
    )


def station_daily_flow(j: DataFrame) -> DataFrame:
    """Per station id and day: departures, arrivals and net change (arrivals -
    departures), unknown station ids included."""
    moves = trip_movements(j, carry=()).where(
        F.col("station_id").isNotNull() & F.col("activity_timestamp").isNotNull()
    )
    return (
        moves.groupBy("station_id", F.col("activity_timestamp").cast("date").alias("day"))
        .agg(
            F.count_if(F.col("activity_type") == DEPARTURE).alias("departures"),
            F.count_if(F.col("activity_type") == ARRIVAL).alias("arrivals"),
        )
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def stations_listed_once(s: DataFrame) -> DataFrame:
    """Station ids that occur exactly once in the dimension, with that row's capacity."""
    return (
        s.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("__n"), F.first("capacity").alias("capacity"))
        .where(F.col("__n") == 1)
        .select("station_id", "capacity")
    )


def station_hourly_balance(j: DataFrame, s: DataFrame) -> DataFrame:
    """Running bike balance of every known station, hour by hour, starting full.

    Movements are netted per (station, hour) first; the running sum then runs
    over at most one row per station-hour, so even the hub's window is small.
    """
    moves = trip_movements(j, carry=()).where(
        F.col("station_id").isNotNull() & F.col("activity_timestamp").isNotNull()
    )
    # Net per (station, date, hour) first; the hour's timestamp is built once per group.
    hourly = (
        moves.groupBy("station_id", *hour_key("activity_timestamp", "__a"))
        .agg(F.sum("bike_change").cast("long").alias("net_change"))
        .select(
            "station_id",
            (F.col("__a_date").cast("timestamp_ntz") + F.make_interval(hours=F.col("__a_hour"))).alias("hour_start"),
            "net_change",
        )
    )
    known = hourly.join(stations_listed_once(s), "station_id", "inner")
    running = Window.partitionBy("station_id").orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        known.withColumn("cumulative_change", F.sum("net_change").over(running).cast("long"))
        .withColumn("balance", F.col("capacity") + F.col("cumulative_change"))
        .select(
            "station_id",
            "hour_start",
            "net_change",
            "cumulative_change",
            "balance",
            (F.col("balance") < 0).alias("below_zero"),
            (F.col("balance") > F.col("capacity")).alias("above_capacity"),
        )
    )


def bike_usage(j: DataFrame, b: DataFrame) -> DataFrame:
    """Per bike id seen in the trips: trips, riding minutes, first start, last
    end, distinct stations visited and whether the fleet sheet knows the bike.

    Both trip ends are unpacked into one row each in a single pass; the trip
    itself is counted on its start row only, so one aggregation (with one
    distinct count) gives every figure.
    """
    ends = j.where(F.col("bike_id").isNotNull()).select(
        "bike_id",
        F.inline(
            F.array(
                F.struct(
                    F.lit(1).alias("__trip"),
                    F.col("start_station_id").alias("__station"),
                    F.col("journey_duration_minutes").alias("__minutes"),
                    F.col("start_timestamp").alias("__start"),
                    F.col("end_timestamp").alias("__end"),
                ),
                F.struct(
                    F.lit(0).alias("__trip"),
                    F.col("end_station_id").alias("__station"),
                    F.lit(None).cast("double").alias("__minutes"),
                    F.lit(None).cast("timestamp_ntz").alias("__start"),
                    F.lit(None).cast("timestamp_ntz").alias("__end"),
                ),
            )
        ),
    )
    usage = ends.groupBy("bike_id").agg(
        F.sum("__trip").cast("long").alias("trips"),
        F.sum("__minutes").alias("total_minutes"),
        F.min("__start").alias("first_start"),
        F.max("__end").alias("last_end"),
        F.count_distinct("__station").alias("stations"),
    )
    fleet = b.where(F.col("bike_id").isNotNull()).select("bike_id").distinct().withColumn("__known", F.lit(True))
    return usage.join(fleet, "bike_id", "left").select(
        "bike_id",
        "trips",
        "total_minutes",
        "first_start",
        "last_end",
        "stations",
        F.coalesce("__known", F.lit(False)).alias("known"),
    )


def bike_model_usage(j: DataFrame, b: DataFrame) -> DataFrame:
    """Trips and mean minutes per bike model and colour (NULLs are groups);
    unknown bikes drop out, a bike listed twice counts once per listing."""
    per_bike = (
        j.where(F.col("bike_id").isNotNull())
        .groupBy("bike_id")
        .agg(
            F.count(F.lit(1)).alias("__trips"),
            F.sum("journey_duration_minutes").alias("__sum"),
            F.count("journey_duration_minutes").alias("__cnt"),
        )
    )
    matched = per_bike.join(b.select("bike_id", "bike_model", "bike_color"), "bike_id", "inner")
    return matched.groupBy("bike_model", "bike_color").agg(
        F.sum("__trips").cast("long").alias("trips"),
        (F.sum("__sum") / F.when(F.sum("__cnt") > 0, F.sum("__cnt"))).alias("mean_minutes"),
    )


def sector_flow_matrix(j: DataFrame, s: DataFrame) -> DataFrame:
    """Trips between sectors: every trip matched to every listing of its start
    and end station (unknown or NULL ids dropped), counted per sector pair."""
    routes = (
        j.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(
            F.count(F.lit(1)).alias("__trips"),
            F.sum("journey_duration_minutes").alias("__sum"),
            F.count("journey_duration_minutes").alias("__cnt"),
        )
    )
    start = s.select(F.col("station_id").alias("start_station_id"), F.col("sector").alias("from_sector"))
    end = s.select(F.col("station_id").alias("end_station_id"), F.col("sector").alias("to_sector"))
    matched = routes.join(start, "start_station_id", "inner").join(end, "end_station_id", "inner")
    return matched.groupBy("from_sector", "to_sector").agg(
        F.sum("__trips").cast("long").alias("trips"),
        (F.sum("__sum") / F.when(F.sum("__cnt") > 0, F.sum("__cnt"))).alias("mean_minutes"),
    )


def round_trip_share(j: DataFrame, s: DataFrame) -> DataFrame:
    """Per known start station: trips, trips ending where they started, and the share."""
    known = s.where(F.col("station_id").isNotNull()).select("station_id").distinct()
    per_station = (
        j.where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("end_station_id") == F.col("start_station_id")).alias("round_trips"),
        )
    )
    return per_station.join(known, "station_id", "left_semi").withColumn(
        "share", F.col("round_trips") / F.col("trips")
    )


def busiest_hour_per_station(j: DataFrame) -> DataFrame:
    """Per start station id: the hour of day with most departures (earliest on
    ties), its departures and the station's total."""
    per_hour = (
        j.where(F.col("start_station_id").isNotNull() & F.col("start_timestamp").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), F.hour("start_timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # max of (count, -hour) picks the largest count and, among equals, the earliest hour.
    best = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return per_hour.groupBy("station_id").agg(best.alias("__best"), F.sum("n").cast("long").alias("total_departures")).select(
        "station_id",
        (-F.col("__best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("__best.n").alias("peak_departures"),
        "total_departures",
    )


def monthly_summary(j: DataFrame, w: DataFrame) -> DataFrame:
    """Per month: trips from the trip table beside the weather feed's rider counts."""
    trips = (
        j.where(F.col("start_timestamp").isNotNull())
        .groupBy(F.trunc(F.col("start_timestamp").cast("date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    riders = (
        w.where(F.col("weather_date").isNotNull())
        .groupBy(F.trunc("weather_date", "month").alias("month"))
        .agg(
            F.sum("casual_users").alias("casual"),
            F.sum("registered_users").alias("registered"),
            F.sum("total_users").alias("total"),
        )
    )
    both = trips.join(riders, "month", "full")
    denom = F.col("casual") + F.col("registered")
    return both.select(
        "month",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.col("casual").cast("long").alias("casual"),
        F.col("registered").cast("long").alias("registered"),
        F.col("total").cast("long").alias("total"),
        F.when(denom != 0, F.col("casual") / denom).alias("casual_share"),
    )


def rider_count_agreement(j: DataFrame, w: DataFrame) -> DataFrame:
    """Agreement between hourly trips and the weather feed's hourly rider total:
    hours compared, Pearson correlation, and hours whose total is not casual +
    registered.  Only hours with exactly one reading and a total are compared."""
    single = (
        w.where(F.col("weather_timestamp").isNotNull())
        .groupBy("weather_date", "weather_hour")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.first("total_users").alias("total_users"),
            F.first("casual_users").alias("casual_users"),
            F.first("registered_users").alias("registered_users"),
        )
        .where((F.col("__n") == 1) & F.col("total_users").isNotNull())
    )
    trips = _trips_per_hour(j)
    hours = single.join(trips, _same_hour(single, trips), "left").select(
        F.coalesce("trips", F.lit(0)).cast("double").alias("x"),
        F.col("total_users").cast("double").alias("y"),
        "total_users",
        "casual_users",
        "registered_users",
    )
    stats = hours.agg(
        F.count(F.lit(1)).alias("hours"),
        F.corr("x", "y").alias("__r"),
        F.var_pop("x").alias("__vx"),
        F.var_pop("y").alias("__vy"),
        F.count_if(
            F.col("casual_users").isNotNull()
            & F.col("registered_users").isNotNull()
            & (F.col("total_users") != F.col("casual_users") + F.col("registered_users"))
        ).alias("mismatched_total_hours"),
    )
    defined = (F.col("hours") >= 2) & (F.col("__vx") > 0) & (F.col("__vy") > 0)
    return stats.select("hours", F.when(defined, F.col("__r")).alias("pearson"), "mismatched_total_hours")


def temperature_band_usage(j: DataFrame, w: DataFrame, width: int = 5) -> DataFrame:
    """Trips per reading in each ``width``-degree temperature band (band_low =
    width * floor(temp / width)); a trip in a repeated hour counts per reading."""
    readings = w.where(F.col("weather_timestamp").isNotNull() & F.col("temp_celsius").isNotNull()).select(
        "weather_date",
        "weather_hour",
        (F.floor(F.col("temp_celsius") / width) * width).cast("int").alias("band_low"),
    )
    trips = _trips_per_hour(j)
    joined = readings.join(trips, _same_hour(readings, trips), "left")
    return joined.groupBy("band_low").agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("trips"),
    ).withColumn("trips_per_reading", F.col("trips") / F.col("readings"))


__all__ = [
    "bike_model_usage",
    "bike_usage",
    "busiest_hour_per_station",
    "daily_trip_summary",
    "duration_by_weather",
    "hourly_trip_profile",
    "journeys_with_weather",
    "monthly_summary",
    "popular_routes",
    "rider_count_agreement",
    "round_trip_share",
    "sector_flow_matrix",
    "station_daily_flow",
    "station_hourly_balance",
    "stations_listed_once",
    "temperature_band_usage",
]
