"""The operator's business reports, over the typed tables.

Inputs are the typed DataFrames: ``j`` trips (see
:func:`dockwise.operators.clean.type_journeys`), ``s`` stations, ``b`` bikes and
``w`` weather.  Every function returns a lazy DataFrame; nothing is collected.

Scale notes.  The dimensions (hundreds of stations, thousands of bikes, one
year of weather hours) are left to Spark's size-checked broadcast, so the trip
side streams through map-side hash joins without a shuffle, and the busy hub
station cannot skew a join.  Aggregations use partial (map-side) aggregation, so
a hot key is combined before the shuffle.  Where a report only needs counts per
station, trips are counted per id first and joined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.columns import clamp, day_part, format_day, safe_ratio
from dockwise.operators.movements import hourly_join, station_visits, trip_movements
from dockwise.schemas import CLEAR_CODES, DEFAULT_SECTOR, DEPARTURE, RAINY_CODES


def journey_summary(j: DataFrame, s: DataFrame, b: DataFrame) -> DataFrame:
    """One row per trip (and per matching dimension listing) with both stations'
    names and sectors, dd/MM/yyyy dates and the bike colour.  Orphan ids keep the
    trip with NULLs; ``bike_id`` comes from the trip itself."""
    start = s.select(
        F.col("station_id").alias("__s_id"),
        F.col("station_name").alias("nombre_estacion_inicio"),
        F.col("sector").alias("sector_estacion_inicio"),
    )
    end = s.select(
        F.col("station_id").alias("__e_id"),
        F.col("station_name").alias("nombre_estacion_fin"),
        F.col("sector").alias("sector_estacion_fin"),
    )
    bikes = b.select(F.col("bike_id").alias("__b_id"), F.col("bike_color").alias("color_bicicleta"))
    out = (
        j.join(start, j["start_station_id"] == start["__s_id"], "left")
        .join(bikes, j["bike_id"] == bikes["__b_id"], "left")
        .join(end, j["end_station_id"] == end["__e_id"], "left")
    )
    return out.select(
        "journey_id",
        "nombre_estacion_inicio",
        "sector_estacion_inicio",
        format_day("start_timestamp").alias("fecha_inicio"),
        format_day("end_timestamp").alias("fecha_fin"),
        "nombre_estacion_fin",
        "sector_estacion_fin",
        "color_bicicleta",
        j["bike_id"].alias("bike_id"),
    )


SUMMARY_COLUMNS = [
    "journey_id",
    "nombre_estacion_inicio",
    "sector_estacion_inicio",
    "fecha_inicio",
    "fecha_fin",
    "nombre_estacion_fin",
    "sector_estacion_fin",
    "color_bicicleta",
    "bike_id",
]


def report_page(summary: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` (1..10,000) rows of the trip summary in display order:
    by the ``fecha_inicio`` text (so 01/02 precedes 31/01), then every other
    column, NULLs last.  ``orderBy().limit()`` plans as a per-partition top-k
    followed by a merge, never a full sort of the trips."""
    if not 1 <= n <= 10_000:
        raise ValueError("page size must be between 1 and 10,000")
    order = [F.col("fecha_inicio").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in SUMMARY_COLUMNS if c != "fecha_inicio"
    ]
    return summary.orderBy(*order).limit(n)


ACTIVITY_KEYS = ["station_id", "station_name", "sector", "zona_horaria", "bike_color", "activity_type"]


def activity_page(activity: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` (1..10,000) rows of an activity report in display order,
    led by their ``position`` from 1; NULLs come last."""
    if not 1 <= n <= 10_000:
        raise ValueError("page size must be between 1 and 10,000")
    keys = ["station_name", "zona_horaria", "activity_type", "bike_color", "station_id", "sector", "numero_bicicletas"]
    order = [F.col(c).asc_nulls_last() for c in keys]
    # The window numbers one page, at most 10,000 rows.
    page = activity.orderBy(*order).limit(n)
    return page.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *activity.columns)


def station_activity(j: DataFrame, s: DataFrame, b: DataFrame) -> DataFrame:
    """Movements counted by station, day part, bike colour and direction.

    A movement is kept only when its own station id and timestamp are present.
    ``station_id`` is the dimension's, so all unknown stations merge into one
    NULL group; ``numero_bicicletas`` counts movements, not distinct bikes.
    """
    moves = trip_movements(j).where(F.col("station_id").isNotNull() & F.col("activity_timestamp").isNotNull())
    moves = moves.select(
        F.col("station_id").alias("__m_station"),
        F.col("bike_id").alias("__m_bike"),
        day_part(F.hour("activity_timestamp")).alias("zona_horaria"),
        "activity_type",
    )
    stations = s.select("station_id", "station_name", "sector")
    bikes = b.select(F.col("bike_id").alias("__b_id"), "bike_color")
    # Counted per station id first, so that names are joined to counts and not to movements.
    per_id = (
        moves.join(bikes, moves["__m_bike"] == bikes["__b_id"], "left")
        .groupBy("__m_station", "zona_horaria", "bike_color", "activity_type")
        .agg(F.count(F.lit(1)).alias("__moves"))
    )
    joined = per_id.join(stations, per_id["__m_station"] == stations["station_id"], "left")
    return joined.groupBy(*ACTIVITY_KEYS).agg(F.sum("__moves").alias("numero_bicicletas"))


def sector_activity(activity: DataFrame, sector: str = DEFAULT_SECTOR) -> DataFrame:
    """Station activity of one sector (exact text), which also drops unknown stations."""
    return activity.where(F.col("sector") == F.lit(sector))


def station_totals(j: DataFrame, s: DataFrame) -> DataFrame:
    """Departures plus arrivals per listed station (station_id, station_name, sector).

    Timestamps are not required; a round trip counts twice; unknown stations
    drop out; a station listed n times counts its movements once per listing.
    Trips are counted per id before the join, so the join sees one row per
    station id instead of one per movement.
    """
    per_id = (
        station_visits(j)
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("__moves"))
    )
    listed = per_id.join(s.select("station_id", "station_name", "sector"), "station_id", "inner")
    return listed.groupBy("station_id", "station_name", "sector").agg(
        F.sum("__moves").cast("long").alias("total_activity")
    )


def top_stations(j: DataFrame, s: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest known stations; ties by id, then name and sector."""
    return (
        station_totals(j, s)
        .orderBy(
            F.col("total_activity").desc(),
            F.col("station_id").asc_nulls_last(),
            F.col("station_name").asc_nulls_last(),
            F.col("sector").asc_nulls_last(),
        )
        .limit(k)
    )


def top_stations_per_sector(j: DataFrame, s: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest stations of every sector (NULL sector is a group)."""
    totals = station_totals(j, s)
    rank = F.row_number().over(
        Window.partitionBy("sector").orderBy(
            F.col("total_activity").desc(),
            F.col("station_id").asc_nulls_last(),
            F.col("station_name").asc_nulls_last(),
        )
    )
    return (
        totals.withColumn("rank_in_sector", rank)
        .where(F.col("rank_in_sector") <= k)
        .select("sector", "rank_in_sector", "station_id", "station_name", "total_activity")
    )


def rainy_share(j: DataFrame, w: DataFrame, codes: tuple[int, ...] = RAINY_CODES) -> DataFrame:
    """Share of trips that started in a rainy hour, as one row.

    Trips are matched to every reading of their start date and hour; a trip
    without a match counts once in the total only.  0.0 when there are no trips.
    """
    paired = hourly_join(j.select("start_timestamp"), "start_timestamp", w.select("weather_date", "weather_hour", "weather_code"))
    agg = paired.agg(
        F.count(F.lit(1)).alias("total_journeys"),
        F.count_if(F.col("weather_code").isin(*codes)).alias("rainy_journeys"),
    )
    return agg.select(
        "total_journeys",
        "rainy_journeys",
        safe_ratio(F.col("rainy_journeys") * F.lit(100.0), F.col("total_journeys")).alias("percentage_rainy"),
    )


def clear_weather_duration(j: DataFrame, w: DataFrame, codes: tuple[int, ...] = CLEAR_CODES) -> DataFrame:
    """Mean minutes of trips that started in a clear hour (one row, NULL if none)."""
    clear = w.where(F.col("weather_code").isin(*codes)).select("weather_date", "weather_hour")
    paired = hourly_join(j.select("start_timestamp", "journey_duration_minutes"), "start_timestamp", clear, "inner")
    return paired.agg(F.avg("journey_duration_minutes").alias("avg_duration_minutes_clear_days"))


def bike_color_usage(j: DataFrame, b: DataFrame) -> DataFrame:
    """Trips per bike colour, most used first (ties by colour, NULL last).

    Unknown bikes drop out; known bikes without a colour form a NULL group; a
    bike listed twice counts its trips once per listing.
    """
    per_bike = j.where(F.col("bike_id").isNotNull()).groupBy("bike_id").agg(F.count(F.lit(1)).alias("__trips"))
    matched = per_bike.join(b.select("bike_id", "bike_color"), "bike_id", "inner")
    return (
        matched.groupBy("bike_color")
        .agg(F.sum("__trips").cast("long").alias("journey_count"))
        .orderBy(F.col("journey_count").desc(), F.col("bike_color").asc_nulls_last())
    )


def station_stockouts(j: DataFrame, s: DataFrame, sector: str = DEFAULT_SECTOR) -> DataFrame:
    """Station-hours of one sector, on the first day of data, whose running bike
    balance (starting full) reaches zero or below.

    Departures count -1 at their start hour and arrivals +1 at their end hour,
    each filtered on its own date.  The clamp to [0, capacity] is applied after
    the running sum and is not carried into the next hour; an unknown capacity
    gives NULL, never a false stock-out.  Hours without movement have no row.

    The trips are read once: movements are netted per (sector station or none,
    date, hour, direction), a table bounded by stations x days x 24, which is
    materialised; the first day (earliest start of all trips) and the sector's
    hourly nets are both read from it.
    """
    listings = s.where(F.col("sector") == F.lit(sector)).select("station_id", "station_name", "capacity")
    ids = listings.select(F.col("station_id").alias("__sector_station")).where(F.col("__sector_station").isNotNull()).distinct()
    moves = trip_movements(j, carry=()).where(F.col("activity_timestamp").isNotNull())
    keyed = moves.join(ids, moves["station_id"] == ids["__sector_station"], "left")
    nets = (
        keyed.groupBy(
            "__sector_station",
            F.col("activity_timestamp").cast("date").alias("__date"),
            F.hour("activity_timestamp").alias("activity_hour"),
            "activity_type",
        )
        .agg(F.sum("bike_change").cast("long").alias("__net"))
        .checkpoint()
    )
    day = nets.where(F.col("activity_type") == DEPARTURE).select(F.min("__date")).scalar()
    hourly = (
        nets.where(F.col("__sector_station").isNotNull() & (F.col("__date") == day))
        .groupBy(F.col("__sector_station").alias("station_id"), "activity_hour")
        .agg(F.sum("__net").cast("long").alias("hourly_net_change"))
        .join(listings, "station_id", "inner")
    )
    running = Window.partitionBy("station_id", "station_name", "capacity").orderBy("activity_hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = (
        hourly.withColumn("cumulative_change", F.sum("hourly_net_change").over(running).cast("long"))
        .withColumn("simulated_balance_uncapped", F.col("capacity") + F.col("cumulative_change"))
        .withColumn(
            "simulated_inventory",
            clamp(F.col("simulated_balance_uncapped"), F.lit(0).cast("long"), F.col("capacity")),
        )
        .where(F.col("simulated_inventory") <= 0)
    )
    return out.select(
        day.alias("activity_date"),
        "activity_hour",
        "station_id",
        "station_name",
        "capacity",
        "hourly_net_change",
        "cumulative_change",
        "simulated_balance_uncapped",
        "simulated_inventory",
    )


def trip_key_counts(j: DataFrame) -> DataFrame:
    """One pass over the trips that counts them per key of three kinds:
    'station' (each non-NULL end of a trip), 'bike' (bike id) and 'hour' (start
    date and hour, with the minutes summed for averages).  Everything the
    dashboard headline needs is derived from this one partially aggregated
    table, so the trips are scanned and shuffled once, not once per figure."""
    def key(kind: str, id_col=None, day=None, hour=None, minutes=None):
        return F.struct(
            F.lit(kind).alias("kind"),
            (id_col if id_col is not None else F.lit(None)).cast("long").alias("id"),
            (day if day is not None else F.lit(None)).cast("date").alias("day"),
            (hour if hour is not None else F.lit(None)).cast("int").alias("hour"),
            (minutes if minutes is not None else F.lit(None)).cast("double").alias("minutes"),
        )

    start = F.col("start_timestamp")
    keyed = j.select(
        F.inline(
            F.array(
                key("station", F.col("start_station_id")),
                key("station", F.col("end_station_id")),
                key("bike", F.col("bike_id")),
                key("hour", day=start.cast("date"), hour=F.hour(start), minutes=F.col("journey_duration_minutes")),
            )
        )
    )
    return keyed.groupBy("kind", "id", "day", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("minutes").alias("minutes_sum"),
        F.count("minutes").alias("minutes_n"),
    )


def headline_from_counts(counts: DataFrame, s: DataFrame, b: DataFrame, w: DataFrame) -> DataFrame:
    """Headline figures from :func:`trip_key_counts` and the dimensions."""
    stations = counts.where((F.col("kind") == "station") & F.col("id").isNotNull()).select(
        F.col("id").alias("station_id"), F.col("n").alias("__moves")
    )
    top = (
        stations.join(s.select("station_id", "station_name", "sector"), "station_id")
        .groupBy("station_id", "station_name", "sector")
        .agg(F.sum("__moves").cast("long").alias("total_activity"))
    )
    bikes = counts.where((F.col("kind") == "bike") & F.col("id").isNotNull()).select(
        F.col("id").alias("bike_id"), F.col("n").alias("__trips")
    )
    colors = (
        bikes.join(b.select("bike_id", "bike_color"), "bike_id")
        .groupBy("bike_color")
        .agg(F.sum("__trips").cast("long").alias("journey_count"))
    )
    hours = counts.where(F.col("kind") == "hour")
    readings = w.select("weather_date", "weather_hour", "weather_code")
    paired = hours.join(
        readings, (hours["day"] == readings["weather_date"]) & (hours["hour"] == readings["weather_hour"]), "left"
    )
    rainy = paired.agg(
        F.sum("n").alias("total_journeys"),
        F.sum(F.when(F.col("weather_code").isin(*RAINY_CODES), F.col("n"))).alias("rainy_journeys"),
    ).select(safe_ratio(F.coalesce("rainy_journeys", F.lit(0)) * F.lit(100.0), F.col("total_journeys")).alias("percentage_rainy"))
    clear = paired.where(F.col("weather_code").isin(*CLEAR_CODES)).agg(
        (F.sum("minutes_sum") / F.when(F.sum("minutes_n") > 0, F.sum("minutes_n"))).alias("avg_duration_minutes_clear_days")
    )
    return headline_metrics(top, colors, rainy, clear)


def headline_metrics(top: DataFrame, colors: DataFrame, rainy: DataFrame, clear: DataFrame) -> DataFrame:
    """Dashboard headline in one row: busiest station, most used colour, rainy
    share and clear-weather mean duration.  Each figure is a scalar subquery over
    its report, so a report without rows gives NULL instead of losing the row."""
    first_station = top.orderBy(
        F.col("total_activity").desc(),
        F.col("station_id").asc_nulls_last(),
        F.col("station_name").asc_nulls_last(),
        F.col("sector").asc_nulls_last(),
    ).limit(1)
    first_color = colors.orderBy(F.col("journey_count").desc(), F.col("bike_color").asc_nulls_last()).limit(1)
    station = first_station.select(F.struct("station_name", "total_activity")).scalar()
    color = first_color.select(F.struct("bike_color", "journey_count")).scalar()
    return rainy.select(
        station.getField("station_name").alias("top_station_name"),
        station.getField("total_activity").alias("top_station_activity"),
        color.getField("bike_color").alias("top_color"),
        color.getField("journey_count").alias("top_color_journeys"),
        F.col("percentage_rainy"),
        clear.select("avg_duration_minutes_clear_days").scalar().alias("avg_duration_minutes_clear_days"),
    )
