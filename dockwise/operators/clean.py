"""Typing the raw tables into the star schema.

Each transform gives exactly one output row per input row: a bad value becomes
NULL and no row is dropped, repeated rows stay repeated.  They are single
projections, so they fuse with the Parquet scan into one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions.columns import (
    decode_labels,
    parse_iso_timestamp,
    safe_boolean,
    safe_double,
    safe_integer,
    strip_char,
    timestamp_from_parts,
)
from dockwise.operators.keys import with_surrogate_key
from dockwise.schemas import SEASON_LABELS, UNKNOWN_LABEL, WEATHER_LABELS

# Typed trip columns, without the surrogate key.
TRIP_COLUMNS = [
    "journey_id",
    "journey_duration_seconds",
    "journey_duration_minutes",
    "start_station_id",
    "end_station_id",
    "bike_id",
    "start_timestamp",
    "end_timestamp",
]


def trip_columns() -> list[Column]:
    """Typed trip columns as expressions over a raw journey row."""
    return [
        safe_integer("journey_id").alias("journey_id"),
        safe_integer("journey_duration").alias("journey_duration_seconds"),
        (safe_double("journey_duration") / F.lit(60.0)).alias("journey_duration_minutes"),
        safe_integer("start_station_id").alias("start_station_id"),
        safe_integer("end_station_id").alias("end_station_id"),
        safe_integer("bike_id").alias("bike_id"),
        timestamp_from_parts("start_year", "start_month", "start_date", "start_hour", "start_minute").alias(
            "start_timestamp"
        ),
        timestamp_from_parts("end_year", "end_month", "end_date", "end_hour", "end_minute").alias(
            "end_timestamp"
        ),
    ]


def type_journeys(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed trips without the surrogate key (what the reports need).

    ``keep`` names raw columns to carry along, e.g. the load lineage.
    """
    return raw.select(*trip_columns(), *[F.col(c) for c in (keep or [])])


def clean_journeys(raw: DataFrame) -> DataFrame:
    """The trip fact table: typed trips with ``trip_sk`` numbering rows 1..N."""
    return with_surrogate_key(type_journeys(raw), "trip_sk")


def type_weather(raw: DataFrame) -> DataFrame:
    """Typed hourly weather readings without the surrogate key."""
    ts = parse_iso_timestamp("datetime")
    season = safe_integer("season")
    code = safe_integer("weather")
    return raw.select(
        ts.alias("weather_timestamp"),
        ts.cast("date").alias("weather_date"),
        F.hour(ts).alias("weather_hour"),
        season.alias("season_code"),
        decode_labels(season, SEASON_LABELS).alias("season_desc"),
        safe_boolean("holiday").alias("is_holiday"),
        safe_boolean("workingday").alias("is_workingday"),
        code.alias("weather_code"),
        decode_labels(code, WEATHER_LABELS).alias("weather_desc"),
        safe_double("temp").alias("temp_celsius"),
        safe_double("atemp").alias("atemp_celsius"),
        safe_integer("humidity").alias("humidity_percent"),
        safe_double("windspeed").alias("windspeed"),
        safe_integer("casual").alias("casual_users"),
        safe_integer("registered").alias("registered_users"),
        # The feed's own total is read as delivered, never recomputed.
        safe_integer("conteo").alias("total_users"),
    )


def clean_weather(raw: DataFrame) -> DataFrame:
    """The weather fact table: typed readings with ``weather_sk`` numbering rows 1..N."""
    return with_surrogate_key(type_weather(raw), "weather_sk")


def station_name_parts(name: Column | str) -> tuple[Column, Column]:
    """Split ``street , sector`` into (street, sector).

    Quotes are stripped from both ends, the text is split on commas and each
    part trimmed; parts after the second are dropped.  No comma or a NULL name
    gives sector 'Unknown'; a trailing comma gives an empty sector.
    """
    name = F.col(name) if isinstance(name, str) else name
    unquoted = strip_char(name, '"')
    street = F.trim(F.split_part(unquoted, F.lit(","), F.lit(1)))
    sector = F.when(unquoted.contains(","), F.trim(F.split_part(unquoted, F.lit(","), F.lit(2)))).otherwise(
        F.lit(UNKNOWN_LABEL)
    )
    return street, sector


def clean_stations(raw: DataFrame) -> DataFrame:
    """The station dimension: typed ids, capacity and position, name split into street and sector."""
    street, sector = station_name_parts("station_name")
    return raw.select(
        safe_integer("station_id").alias("station_id"),
        safe_integer("capacity").alias("capacity"),
        safe_double("latitude").alias("latitude"),
        safe_double("longitude").alias("longitude"),
        street.alias("station_name"),
        sector.alias("sector"),
    )


def clean_bikes(raw: DataFrame) -> DataFrame:
    """The bike dimension: numeric id, trimmed upper-case model and colour."""
    return raw.select(
        safe_integer("bike_id").alias("bike_id"),
        F.trim(F.upper("bike_model")).alias("bike_model"),
        F.trim(F.upper("bike_color")).alias("bike_color"),
    )
