"""Named jobs over a folder of raw tables.

Every job takes ``(spark, folder)``: ``folder`` holds the loaded raw tables as
``<name>.parquet`` (journey_raw, station_raw, bike_raw, weather_raw,
journey_lines, sheet_lines).  A job types what it reads, computes its result,
performs its publishing steps (tables in the ``processed`` layer, named views
for SQL users) and returns the result as a DataFrame without collecting it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.operators import asof, breaks, clean, dimensions, docks, effects, fleet, geo, graph, linkage, models, patterns, rebalancing, repair, sequences, sketches, station_numbers
from dockwise.operators.clean import clean_journeys as _clean_journeys
from dockwise.operators.clean import clean_weather as _clean_weather
from dockwise.operators.movements import trip_movements as _trip_movements
from dockwise.plans import analytics, quality, reports, star_schema
from dockwise.plans.inputs import TypedInputs
from dockwise.plans.publish import publish_table, publish_view
from dockwise.plans.star_tables import PROCESSED, TABLE_COMMENTS, publish_star_table, table_structure
from dockwise.schemas import (
    BIKE_FIELDS,
    DEFAULT_SECTOR,
    FLEET_SHEET_FILE,
    JOURNEY_FIELDS,
    STATION_FIELDS,
    STATION_SHEET_FILE,
)
from dockwise.session import shared_dir
from dockwise.sources import delimited, incremental, profile
from dockwise.streaming.jobs import daily_stockouts as first_stockout_hours


def _source_key(folder: str) -> str:
    """Short name for what belongs to the tables of one folder."""
    return hashlib.sha1(folder.encode("utf-8")).hexdigest()[:16]


# ---------------------------------------------------------------- cleaning ----


def clean_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Type the raw journeys into the trip fact table, replace the table whole,
    check that trip_sk is a key and attach table and column comments."""
    raw = TypedInputs(spark, folder).raw.journeys
    table = publish_star_table(_clean_journeys(raw), "fact_journeys")
    quality.assert_key(table, "trip_sk")
    return table


def clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Type the hourly weather rows, replace the weather table whole and check weather_sk."""
    raw = TypedInputs(spark, folder).raw.weather
    table = publish_star_table(_clean_weather(raw), "fact_weather")
    quality.assert_key(table, "weather_sk")
    return table


def clean_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Type the stations, replace the station table whole and publish the
    sector frequencies for review of the name split."""
    table = publish_star_table(TypedInputs(spark, folder).stations, "fact_stations")
    publish_view(quality.value_frequencies(table, "sector"), "sector_frequencies")
    return table


def clean_bikes(spark: SparkSession, folder: str) -> DataFrame:
    """Type the bikes, replace the bike table whole and publish the key checks
    (repeated and NULL bike ids) as views."""
    table = publish_star_table(TypedInputs(spark, folder).bikes, "fact_bikes")
    publish_view(quality.duplicate_keys(table, ["bike_id"]), "bike_id_repeats")
    publish_view(quality.null_keys(table, "bike_id"), "bike_id_nulls")
    return table


def trip_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Write the movement table (one departure and one arrival per trip row,
    tied to the trip by trip_sk) for the reports to share."""
    trips = clean_journeys(spark, folder)
    moves = _trip_movements(trips, carry=("trip_sk", "bike_id")).select(
        "trip_sk", "station_id", "activity_timestamp", "bike_id", "activity_type", "bike_change"
    )
    return publish_star_table(moves, "trip_movements")


# ----------------------------------------------------------------- reports ----


def journey_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip with station names and sectors, dd/MM/yyyy dates and
    bike colour; published as the view ``journeys_to_stations_view``."""
    t = TypedInputs(spark, folder)
    return publish_view(reports.journey_summary(t.trips, t.stations, t.bikes), "journeys_to_stations_view")


def station_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Movements by station, day part, colour and direction; view ``station_activity``."""
    t = TypedInputs(spark, folder)
    return publish_view(reports.station_activity(t.trips, t.stations, t.bikes), "station_activity")


def sector_activity(spark: SparkSession, folder: str, sector: str = DEFAULT_SECTOR) -> DataFrame:
    """Station activity of one sector; view ``station_activity_<sector>``."""
    t = TypedInputs(spark, folder)
    activity = reports.station_activity(t.trips, t.stations, t.bikes)
    view = "station_activity_" + "".join(ch if ch.isalnum() else "_" for ch in sector.lower())
    return publish_view(reports.sector_activity(activity, sector), view)


def top_stations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k busiest known stations by departures plus arrivals; view ``top_ten_stations``."""
    t = TypedInputs(spark, folder)
    return publish_view(reports.top_stations(t.trips, t.stations, k), "top_ten_stations")


def top_stations_per_sector(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest stations of every sector."""
    t = TypedInputs(spark, folder)
    return reports.top_stations_per_sector(t.trips, t.stations)


def rainy_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trips started in rain or snow; view ``rainy_percentage``."""
    t = TypedInputs(spark, folder)
    return publish_view(reports.rainy_share(t.trips, t.weather), "rainy_percentage")


def clear_weather_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean minutes of trips started in clear weather; view ``avg_journey_sunny``."""
    t = TypedInputs(spark, folder)
    return publish_view(reports.clear_weather_duration(t.trips, t.weather), "avg_journey_sunny")


def bike_color_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per bike colour, most used first; view ``bike_color``."""
    t = TypedInputs(spark, folder)
    return publish_view(reports.bike_color_usage(t.trips, t.bikes), "bike_color")


def station_stockouts(spark: SparkSession, folder: str, sector: str = DEFAULT_SECTOR) -> DataFrame:
    """Station-hours of a sector on the first day whose running balance reaches zero."""
    t = TypedInputs(spark, folder)
    return reports.station_stockouts(t.trips, t.stations, sector)


def report_page(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """First page of the trip summary in display order."""
    t = TypedInputs(spark, folder)
    return reports.report_page(reports.journey_summary(t.trips, t.stations, t.bikes), n)


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest station, most used colour, rainy share and clear-weather minutes in one row."""
    t = TypedInputs(spark, folder)
    # The per-key counts are small (stations + bikes + hours), so they are
    # materialised once and every figure is read from them: one scan of trips.
    counts = reports.trip_key_counts(t.trips).checkpoint()
    return reports.headline_from_counts(counts, t.stations, t.bikes, t.weather)


# ---------------------------------------------------------------- analytics ----


def journeys_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip with the weather reading of its start hour."""
    t = TypedInputs(spark, folder)
    return analytics.journeys_with_weather(t.trips, t.weather)


def popular_routes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most travelled routes between known stations."""
    t = TypedInputs(spark, folder)
    return analytics.popular_routes(t.trips, t.stations, k)


def hourly_trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean trips per hour of day on working and non-working days."""
    t = TypedInputs(spark, folder)
    return analytics.hourly_trip_profile(t.trips, t.weather)


def daily_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: trips, mean duration and the day's weather."""
    t = TypedInputs(spark, folder)
    return analytics.daily_trip_summary(t.trips, t.weather)


def station_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and day: departures, arrivals and net change."""
    return analytics.station_daily_flow(TypedInputs(spark, folder).trips)


def station_hourly_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Running bike balance of every known station, hour by hour."""
    t = TypedInputs(spark, folder)
    return analytics.station_hourly_balance(t.trips, t.stations)


def bike_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per bike: trips, minutes, first and last use, stations visited, known flag."""
    t = TypedInputs(spark, folder)
    return analytics.bike_usage(t.trips, t.bikes)


def bike_model_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean minutes per bike model and colour."""
    t = TypedInputs(spark, folder)
    return analytics.bike_model_usage(t.trips, t.bikes)


def duration_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Trip counts and duration statistics per weather condition."""
    t = TypedInputs(spark, folder)
    return analytics.duration_by_weather(t.trips, t.weather)


def sector_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination trip matrix between station sectors."""
    t = TypedInputs(spark, folder)
    return analytics.sector_flow_matrix(t.trips, t.stations)


def round_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per known start station, the share of trips returning to it."""
    t = TypedInputs(spark, folder)
    return analytics.round_trip_share(t.trips, t.stations)


def busiest_hour_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the hour of day with most departures."""
    return analytics.busiest_hour_per_station(TypedInputs(spark, folder).trips)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: trips beside the weather feed's rider counts."""
    t = TypedInputs(spark, folder)
    return analytics.monthly_summary(t.trips, t.weather)


def rider_count_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of hourly trips with the weather feed's rider totals."""
    t = TypedInputs(spark, folder)
    return analytics.rider_count_agreement(t.trips, t.weather)


def temperature_band_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per reading in each five-degree temperature band."""
    t = TypedInputs(spark, folder)
    return analytics.temperature_band_usage(t.trips, t.weather)


# ------------------------------------------------------------------ checks ----


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each loaded raw table."""
    raw = TypedInputs(spark, folder).raw
    return quality.load_row_counts({name: raw[name] for name in ("journey_raw", "station_raw", "bike_raw", "weather_raw")})


def duplicate_journey_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Journey ids shared by more than one trip row: the source id is not a key."""
    return quality.duplicate_keys(TypedInputs(spark, folder).trips.select("journey_id"), ["journey_id"], include_null=False)


def duplicate_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids listed more than once (NULL included as one group)."""
    return quality.duplicate_keys(TypedInputs(spark, folder).stations.select("station_id"), ["station_id"])


def null_bike_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Bike rows whose id is missing after typing."""
    return quality.null_keys(TypedInputs(spark, folder).bikes, "bike_id")


def sector_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Station rows per derived sector value."""
    return quality.value_frequencies(TypedInputs(spark, folder).stations.select("sector"), "sector")


def capacity_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Station-hours with more distinct departing bikes than docks."""
    t = TypedInputs(spark, folder)
    return quality.capacity_anomalies(t.trips, t.stations)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose station or bike ids are missing or unknown."""
    t = TypedInputs(spark, folder)
    return quality.orphan_references(t.trips, t.stations, t.bikes)


def duration_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose stated duration disagrees with end minus start by over two minutes."""
    return quality.duration_mismatch(TypedInputs(spark, folder).trips)


def journey_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """File rows received more than once, with their distinct contents and loads."""
    return quality.journey_exact_duplicates(TypedInputs(spark, folder).raw.journeys)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, blanks, distinct values and lengths of every raw journey text column."""
    return quality.raw_column_profile(TypedInputs(spark, folder).raw.journeys)


def late_journey_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per whole days between trip start and load."""
    return quality.late_journey_rows(TypedInputs(spark, folder).trips_with_lineage)


def weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the trip period with no weather reading or more than one."""
    t = TypedInputs(spark, folder)
    return quality.weather_gaps(t.trips, t.weather)


def quarantine_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw journey rows failing validation with every reason, written to the
    quarantine table; the trip fact table itself keeps every row."""
    rejected = quality.quarantine_journeys(TypedInputs(spark, folder).trips_with_lineage)
    return publish_table(rejected, PROCESSED, "journey_quarantine", "Raw journey rows that failed validation, with reasons.")


def preview_raw_journeys(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """A handful of raw journey rows, unchanged, to eyeball a load."""
    return TypedInputs(spark, folder).raw.journeys.limit(n)



# ---------------------------------------------------------------- deliveries ----

RAW = "raw"


def load_journey_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered ';' journey files (as lines) into the all-text raw
    journey table, replacing it whole.  Fields bind by position to the fifteen
    declared text columns; each row records its file, line number and load
    time; rows loaded per file are published as ``journey_load_counts``."""
    lines = TypedInputs(spark, folder).raw.journey_lines
    rows = delimited.parse_journey_lines(lines).withColumn("loaded_at", F.localtimestamp())
    table = publish_table(rows, RAW, "raw_journeys", "Journey rows as delivered, all text, with load lineage.")
    publish_view(
        table.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"), F.max("loaded_at").alias("loaded_at")),
        "journey_load_counts",
    )
    return table.drop("loaded_at")


def load_station_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered station sheet into the five-column all-text raw station
    table, replacing it whole; short and long rows are kept."""
    lines = TypedInputs(spark, folder).raw.sheet_lines
    rows = delimited.parse_quoted_lines(lines, STATION_SHEET_FILE, STATION_FIELDS)
    return publish_table(rows, RAW, "raw_stations_sheet", "Station sheet rows as delivered, all text.")


def load_fleet_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered fleet sheet into the three-column all-text raw bike
    table, replacing it whole; short and long rows are kept."""
    lines = TypedInputs(spark, folder).raw.sheet_lines
    rows = delimited.parse_quoted_lines(lines, FLEET_SHEET_FILE, BIKE_FIELDS)
    return publish_table(rows, RAW, "raw_bikes_sheet", "Fleet sheet rows as delivered, all text.")


def peek_station_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The first seven comma positions of every station sheet line, header
    included, before a format is defined."""
    return delimited.peek_positions(TypedInputs(spark, folder).raw.sheet_lines, STATION_SHEET_FILE, 7)


def infer_journey_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The narrowest type of every field position of the delivered journey files."""
    rows = delimited.parse_journey_lines(TypedInputs(spark, folder).raw.journey_lines)
    return profile.infer_positions(rows, JOURNEY_FIELDS)


def _new_stations(t: TypedInputs) -> DataFrame:
    return clean.clean_stations(delimited.parse_quoted_lines(t.raw.sheet_lines, STATION_SHEET_FILE, STATION_FIELDS))


def _new_bikes(t: TypedInputs) -> DataFrame:
    return clean.clean_bikes(delimited.parse_quoted_lines(t.raw.sheet_lines, FLEET_SHEET_FILE, BIKE_FIELDS))


def station_sheet_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stations added, removed, changed or ambiguous in the new sheet against the loaded table."""
    t = TypedInputs(spark, folder)
    return dimensions.sheet_changes(
        t.stations,
        _new_stations(t),
        "station_id",
        compared=["capacity", "station_name", "sector"],
        shown={"capacity": "capacity", "station_name": "name"},
    )


def activity_report_pages(spark: SparkSession, folder: str, n: int = 100, sector: str = "Marylebone") -> DataFrame:
    """The first ``n`` rows of the station activity report and of its sector report, in display order."""
    t = TypedInputs(spark, folder)
    activity = reports.station_activity(t.trips, t.stations, t.bikes)
    pages = [("all", activity), ("sector", reports.sector_activity(activity, sector))]
    first, second = [reports.activity_page(report, n).select(F.lit(name).alias("report"), "*") for name, report in pages]
    return first.unionByName(second)


def _merge_in_place(current: DataFrame, sheet: DataFrame, key: str, name: str) -> DataFrame:
    """Merge ``sheet`` into table ``processed.name`` in place."""
    merged = dimensions.upsert_dimension(current, sheet, key)
    return publish_table(merged, PROCESSED, name, "Dimension merged with the latest delivered sheet.")


def station_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the new station sheet into the station dimension in place: stations
    in the sheet take its rows (active), missing ones keep theirs (inactive).
    The loaded stations start the table off if there is none yet; later sheets
    build on what earlier ones left.  Every source folder has a table of its own."""
    t = TypedInputs(spark, folder)
    name = f"dim_stations_{_source_key(folder)}"
    current = _dimension(spark, t.stations, name, TABLE_COMMENTS["fact_stations"])
    return _merge_in_place(current, _new_stations(t), "station_id", name)


def fleet_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the new fleet sheet into the bike dimension in place (see
    :func:`station_dimension_upsert`)."""
    t = TypedInputs(spark, folder)
    name = f"dim_bikes_{_source_key(folder)}"
    current = _dimension(spark, t.bikes, name, TABLE_COMMENTS["fact_bikes"])
    return _merge_in_place(current, _new_bikes(t), "bike_id", name)


def _dimension(spark: SparkSession, loaded: DataFrame, name: str, comment: str) -> DataFrame:
    """The published dimension, first filled from the loaded rows where it does not exist."""
    if spark.catalog.tableExists(f"{PROCESSED}.{name}"):
        return spark.table(f"{PROCESSED}.{name}")
    return publish_table(loaded.withColumn("active", F.lit(True)), PROCESSED, name, comment)


# ------------------------------------------------------------------- network ----


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Moves of bikes between trips (the next trip starts elsewhere)."""
    return sequences.bike_relocations(TypedInputs(spark, folder).trips)


def bike_trip_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of each bike's trips continuing within thirty minutes at the same station."""
    return sequences.bike_trip_chains(TypedInputs(spark, folder).trips)


def overlapping_bike_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct trips of one bike that overlap in time."""
    return sequences.overlapping_bike_trips(TypedInputs(spark, folder).trips)


def station_nearest_neighbour(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's nearest other station by great-circle distance."""
    return geo.nearest_neighbours(geo.station_positions(TypedInputs(spark, folder).stations))


def trip_speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Trips faster than 30 km/h in a straight line between their stations."""
    t = TypedInputs(spark, folder)
    return geo.trip_speed_outliers(t.trips, geo.station_positions(t.stations))


def station_zones(spark: SparkSession, folder: str, zones: int = 8) -> DataFrame:
    """Service zones: k-means clusters of the station positions."""
    return geo.station_zones(geo.station_positions(TypedInputs(spark, folder).stations), zones)


def approx_distinct_bikes_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct bikes departing from each start station (HyperLogLog++)."""
    trips = TypedInputs(spark, folder).trips
    return sketches.approx_distinct_per_key(trips, "start_station_id", "bike_id").select(
        F.col("start_station_id").alias("station_id"), F.col("approx_distinct").alias("approx_bikes")
    )


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip minutes per start station."""
    trips = TypedInputs(spark, folder).trips
    return sketches.approx_quantiles_per_key(trips, "start_station_id", "journey_duration_minutes").withColumnRenamed(
        "start_station_id", "station_id"
    )


def approx_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Routes carrying at least half a percent of all trips."""
    trips = TypedInputs(spark, folder).trips
    return sketches.heavy_hitters(trips, ["start_station_id", "end_station_id"], 0.005).select(
        "start_station_id", "end_station_id", F.col("approx_count").alias("approx_trips")
    )


def station_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Random-walk importance score of every station in the trip network."""
    return graph.flow_rank(graph.route_edges(TypedInputs(spark, folder).trips))


def station_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of the network of regularly used routes (five trips or more)."""
    return graph.connected_parts(graph.route_edges(TypedInputs(spark, folder).trips), min_weight=5)


# ------------------------------------------------------------ whole batch ----


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole batch job: typed tables, checks and report views; returns
    the row count of every table built."""
    return star_schema.build_star_schema(spark, folder)


def published_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema and describe its typed tables column by column, to
    check a build and to document it."""
    star_schema.build_star_schema(spark, folder)
    return table_structure(spark, ["fact_journeys", "fact_weather", "fact_stations", "fact_bikes"])


def rebuild_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the batch job after a stop part-way; returns the row count and
    content fingerprint of every table, to compare with a clean run."""
    return star_schema.rebuild_after_failure(spark, folder)


def incremental_journey_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the journey files of ``folder`` not yet loaded into the raw table
    at ``target`` (by default a folder per source under the cluster's shared
    checkpoint location), each file exactly once; returns the whole table."""
    if target is None:
        target = shared_dir(spark, "dockwise", "journey_raw_incremental", _source_key(folder))
    return incremental.append_new_files(spark, TypedInputs(spark, folder).raw.journey_lines, target)


# ----------------------------------------------------------- fleet and trips ----


def repaired_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose missing or contradictory times and durations are worked out
    from the rest of their row, with the repairs made; written as a table."""
    trips = repair.earliest_loads(TypedInputs(spark, folder).trips_with_lineage)
    return publish_table(repair.repair_trips(trips), PROCESSED, "repaired_trips", "Trips after repair, one row per file row.")


def station_number_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every station number with its current number, status and traffic."""
    t = TypedInputs(spark, folder)
    return station_numbers.number_lineage(t.raw["station_notice_raw"], t.stations, t.trips)


def fleet_size_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes in service and bikes ridden, month by month."""
    t = TypedInputs(spark, folder)
    return fleet.fleet_by_month(t.raw["bike_service_raw"], t.trips)


def station_stock_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest and most bikes standing at every station each day, and its minutes without one."""
    t = TypedInputs(spark, folder)
    return fleet.stock_by_day(t.trips, t.stations)


def bike_service_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each model's bikes still in service after so many days, to plan replacements."""
    t = TypedInputs(spark, folder)
    return fleet.service_survival(t.raw["bike_service_raw"], t.bikes)


def trips_with_latest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with the latest weather reading of the three hours before its start."""
    t = TypedInputs(spark, folder)
    trips = t.trips_with_lineage.select("source_file", "file_row", "loaded_at", "start_timestamp")
    return asof.latest_reading(trips, "start_timestamp", asof.one_reading_per_time(t.weather), "weather_timestamp")


def station_sheet_links(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded stations and listings of the new sheet that are the same by name and position, whatever their numbers."""
    t = TypedInputs(spark, folder)
    return linkage.link_stations(t.stations, _new_stations(t))


def station_demand_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of days with about equal departures at each station, to date lasting changes."""
    t = TypedInputs(spark, folder)
    return breaks.demand_breaks(repair.earliest_loads(t.trips_with_lineage), t.stations)


def station_dock_needs(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes and free docks that every station needs at midnight to get through 95 of 100 days."""
    t = TypedInputs(spark, folder)
    return docks.dock_needs(repair.earliest_loads(t.trips_with_lineage), t.stations)


def weather_effect_on_demand(spark: SparkSession, folder: str) -> DataFrame:
    """How many trips each kind of weather brings or costs, compared with clear hours of the same kind."""
    t = TypedInputs(spark, folder)
    return effects.weather_effect(repair.earliest_loads(t.trips_with_lineage), t.weather)


def expected_route_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips between all stations beside what traffic and distance suggest, to find missing and unusually strong links."""
    t = TypedInputs(spark, folder)
    return effects.expected_route_flows(repair.earliest_loads(t.trips_with_lineage), geo.station_positions(t.stations))


def frequent_station_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Stations that bikes often visit one after the other on a day, to plan van tours and signposted routes."""
    t = TypedInputs(spark, folder)
    stops = ["bike_id", "start_timestamp", "end_timestamp", "start_station_id", "end_station_id"]
    trips = t.trips_with_lineage.select("source_file", "file_row", "loaded_at", *stops)
    return patterns.frequent_sequences(patterns.daily_tours(repair.earliest_loads(trips)))


# ------------------------------------------------------------------ models ----


def _model_dir(spark: SparkSession, folder: str, name: str) -> str:
    return shared_dir(spark, "dockwise", "models", _source_key(folder), name)


def hourly_rider_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the weather feed's hourly rider total from calendar and weather;
    saves the model and the test predictions, returns held-out accuracy."""
    base = _model_dir(spark, folder, "hourly_riders")
    return models.hourly_rider_model(TypedInputs(spark, folder).weather, f"{base}/model", f"{base}/test_predictions")


def station_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast December's daily departures of every station from earlier months and weather."""
    t = TypedInputs(spark, folder)
    result = models.station_demand_forecast(t.trips, t.stations, t.weather, _model_dir(spark, folder, "station_demand"))
    return result.select("station_id", "day", "actual", "predicted")


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict trip minutes from stations, start hour and weather; returns held-out accuracy.

    It learns from docks with meters, whose times are measured.
    """
    t = TypedInputs(spark, folder)
    return models.trip_duration_model(clean.type_journeys(t.raw["metered_journey_raw"]), t.stations, t.weather, _model_dir(spark, folder, "trip_duration"))


def station_hour_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Station-hours with far more departures than usual for the station, hour and weather."""
    t = TypedInputs(spark, folder)
    return models.station_hour_anomalies(t.trips, t.weather)


def rebalancing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly van moves restoring every station to half full, within sectors."""
    t = TypedInputs(spark, folder)
    return rebalancing.rebalancing_plan(t.trips, t.stations)


def daily_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and day, the first hour at which the bike balance, reset to
    capacity at each midnight, is zero or below: the batch form of the
    stock-out alerts, over every day of data (repeated file rows counted once)."""
    t = TypedInputs(spark, folder)
    trips = repair.earliest_loads(t.trips_with_lineage)
    moves = _trip_movements(trips, carry=()).where(
        F.col("station_id").isNotNull() & F.col("activity_timestamp").isNotNull()
    )
    nets = moves.groupBy(
        "station_id", F.col("activity_timestamp").cast("date").alias("day"), F.hour("activity_timestamp").alias("hour")
    ).agg(F.sum("bike_change").cast("long").alias("net"))
    return first_stockout_hours(nets, t.stations)
