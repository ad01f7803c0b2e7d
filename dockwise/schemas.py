"""Raw layouts, processed layouts and the fixed label sets of the bike-share data.

Every delivered field is text: raw tables are declared with explicit all-string
schemas and are never type-inferred.  Typing happens later, in
:mod:`dockwise.operators.clean`, with casts that give NULL on failure.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Journey file fields, in file order (end of the trip comes before its start).
JOURNEY_FIELDS = [
    "journey_duration",
    "journey_id",
    "end_date",
    "end_month",
    "end_year",
    "end_hour",
    "end_minute",
    "end_station_id",
    "start_date",
    "start_month",
    "start_year",
    "start_hour",
    "start_minute",
    "start_station_id",
    "bike_id",
]

# Load lineage carried by the raw journey table after the bulk load.
JOURNEY_LINEAGE = [
    T.StructField("source_file", T.StringType()),
    T.StructField("file_row", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
]

# Hourly weather file fields, in file order ("conteo" is the total rider count).
WEATHER_FIELDS = [
    "datetime",
    "season",
    "holiday",
    "workingday",
    "weather",
    "temp",
    "atemp",
    "humidity",
    "windspeed",
    "casual",
    "registered",
    "conteo",
]

# Station sheet: the load keeps the first five positions.
STATION_FIELDS = ["station_id", "capacity", "latitude", "longitude", "station_name"]

# Fleet sheet.
BIKE_FIELDS = ["bike_id", "bike_model", "bike_color"]

# Raw delivery tables: one row per line of a delivered file.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def text_schema(fields: list[str]) -> T.StructType:
    """All-text schema for positional fields."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


JOURNEY_RAW_SCHEMA = T.StructType(text_schema(JOURNEY_FIELDS).fields + JOURNEY_LINEAGE)
WEATHER_RAW_SCHEMA = text_schema(WEATHER_FIELDS)
STATION_RAW_SCHEMA = text_schema(STATION_FIELDS)
BIKE_RAW_SCHEMA = text_schema(BIKE_FIELDS)

# Notices on station numbers, and spells in which bikes were in service.
STATION_NOTICE_SCHEMA = T.StructType(
    [T.StructField("notice_no", T.LongType()), *text_schema(["station_id", "notice", "notice_date", "new_station_id"]).fields]
)
BIKE_SERVICE_SCHEMA = T.StructType([T.StructField("spell_no", T.LongType()), *text_schema(["bike_id", "entered", "withdrawn"]).fields])

# Schemas of the raw tables as stored, by table name.
RAW_SCHEMAS = {
    "journey_raw": JOURNEY_RAW_SCHEMA,
    "weather_raw": WEATHER_RAW_SCHEMA,
    "station_raw": STATION_RAW_SCHEMA,
    "bike_raw": BIKE_RAW_SCHEMA,
    "journey_lines": LINES_SCHEMA,
    "sheet_lines": LINES_SCHEMA,
    "weather_lines": LINES_SCHEMA,
    "station_notice_raw": STATION_NOTICE_SCHEMA,
    "bike_service_raw": BIKE_SERVICE_SCHEMA,
}

# Season codes of the weather feed and their labels; anything else is "Unknown".
SEASON_LABELS = {1: "Spring", 2: "Summer", 3: "Fall", 4: "Winter"}

# Weather codes of the weather feed and their labels; anything else is "Unknown".
WEATHER_LABELS = {
    1: "Clear/Partly Cloudy",
    2: "Mist",
    3: "Light Snow/Light Rain",
    4: "Heavy Rain/Snow/Hail/Thunderstorm",
}

UNKNOWN_LABEL = "Unknown"

# Weather codes counted as rain or snow, and as clear weather.
RAINY_CODES = (3, 4)
CLEAR_CODES = (1,)

# Day parts of the activity report: (first hour, last hour, label), bounds inclusive,
# and the label of every other hour.
DAY_PARTS = [
    (7, 9, "Mañana (07-09)"),
    (10, 16, "Valle (10-16)"),
    (17, 23, "Tarde (17-23)"),
]
OTHER_DAY_PART = "Noche/Madrugada (00-06)"

# Movement directions of a trip.
DEPARTURE = "Departure"
ARRIVAL = "Arrival"

# Text spellings read as booleans (after trimming and lower-casing).
TRUE_TEXTS = ("1", "t", "true", "y", "yes")
FALSE_TEXTS = ("0", "f", "false", "n", "no")

# Sector reported by default in the sector reports.
DEFAULT_SECTOR = "Marylebone"

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6_371_000.0

# Delivered sheet files inside the sheet_lines table.
STATION_SHEET_FILE = "sheets/stations_2011q4.csv"
FLEET_SHEET_FILE = "sheets/fleet_2011q4.csv"
