"""What the typed tables and their columns hold, stored with every table that is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.plans.publish import publish_table

PROCESSED = "processed"

TABLE_COMMENTS = {
    "fact_journeys": "Trip facts typed from the raw journey rows, one row per raw row, keyed by trip_sk.",
    "fact_weather": "Hourly weather readings typed from the raw feed, keyed by weather_sk.",
    "fact_stations": "Station dimension with the name split into street and sector.",
    "fact_bikes": "Bike dimension with trimmed upper-case model and colour.",
    "trip_movements": "Departures (-1) and arrivals (+1) of every trip row.",
}

COLUMN_COMMENTS = {
    "fact_journeys": {
        "trip_sk": "Surrogate key numbering the rows 1..N, unique per row.",
        "journey_id": "Id of the rental as delivered. Different trips can share one, so it is not unique per trip.",
        "journey_duration_seconds": "Stated duration in whole seconds.",
        "journey_duration_minutes": "Stated duration divided by 60.",
        "start_station_id": "Station the trip started at.",
        "end_station_id": "Station the trip ended at.",
        "bike_id": "Bike used.",
        "start_timestamp": "Start of the trip, minute precision, no time zone.",
        "end_timestamp": "End of the trip, minute precision, no time zone.",
    },
    "fact_weather": {
        "weather_sk": "Surrogate key numbering the rows 1..N, unique per row.",
        "weather_timestamp": "Hour of the reading, no time zone.",
        "weather_date": "Date of the reading.",
        "weather_hour": "Hour of day of the reading, 0 to 23.",
        "season_code": "Season as delivered, 1 to 4.",
        "season_desc": "Season in words, Unknown for other codes.",
        "is_holiday": "Whether the day is a public holiday.",
        "is_workingday": "Whether the day is a working day.",
        "weather_code": "Weather as delivered, 1 (clear) to 4 (heavy rain or snow).",
        "weather_desc": "Weather in words, Unknown for other codes.",
        "temp_celsius": "Measured temperature.",
        "atemp_celsius": "Felt temperature.",
        "humidity_percent": "Relative humidity.",
        "windspeed": "Wind speed as delivered.",
        "casual_users": "Riders without a subscription in that hour.",
        "registered_users": "Riders with a subscription in that hour.",
        "total_users": "Total riders as the feed states them, which need not be the sum of both groups.",
    },
    "fact_stations": {
        "station_id": "Station number. Some are listed twice.",
        "capacity": "Number of docks.",
        "latitude": "Latitude in decimal degrees.",
        "longitude": "Longitude in decimal degrees.",
        "station_name": "Street part of the station's name.",
        "sector": "District part of the station's name, Unknown without one.",
    },
    "fact_bikes": {
        "bike_id": "Bike number. Some are listed twice.",
        "bike_model": "Model in upper case.",
        "bike_color": "Colour in upper case.",
    },
}


def publish_star_table(df: DataFrame, name: str) -> DataFrame:
    """Publish a table of the star schema with its comments."""
    return publish_table(df, PROCESSED, name, TABLE_COMMENTS[name], COLUMN_COMMENTS.get(name))


def table_structure(spark: SparkSession, names: list[str]) -> DataFrame:
    """The columns of published tables in order, with their types and stored comments."""
    parts = []
    for name in names:
        fields = spark.table(f"{PROCESSED}.{name}").schema.fields
        rows = [(name, k, f.name, f.dataType.simpleString(), f.metadata.get("comment")) for k, f in enumerate(fields, 1)]
        parts += rows
    return spark.createDataFrame(
        parts, "table_name string, position int, column_name string, data_type string, column_comment string"
    ).orderBy(F.col("table_name"), F.col("position"))
