"""A hand-sized set of delivered rows covering the dirty cases, built in the tests.

All values are made up for the tests: a repeated rental id, a bad duration, a
trip across midnight, unknown stations (98, 99) and bike (77), a four-digit
year, 30 February, an empty field and a short row; stations with a padded
comma, literal quotes, no comma, a bad capacity and a trailing comma; bikes
with padding, mixed case, a missing colour and a bad key; weather with all
four codes, missing hours and one junk row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.schemas import BIKE_RAW_SCHEMA, JOURNEY_FIELDS, STATION_RAW_SCHEMA, WEATHER_RAW_SCHEMA, text_schema

JOURNEY_LINES = """\
600;1;31;1;11;7;10;2;31;1;11;7;0;1;10
1200;1;31;1;11;7;25;2;31;1;11;7;5;1;11
1800;2;31;1;11;8;0;3;31;1;11;7;30;1;12
300;3;31;1;11;10;4;1;31;1;11;9;59;2;10
x;4;31;1;11;16;59;1;31;1;11;10;0;4;13
900;5;1;2;11;0;5;1;31;1;11;23;50;99;77
60;6;1;2;2011;17;1;3;1;2;2011;17;0;3;11
120;7;1;2;11;6;59;98;30;2;11;6;57;2;11
240;8;1;2;11;9;4;;1;2;11;9;0;2"""

STATIONS = [
    ("1", "2", "51.52", "-0.15", "Alder Row , Marylebone"),
    ("2", "10", "51.53", "-0.11", '"Birch Lane, Clerkenwell"'),
    ("3", "5", "51.50", "-0.12", "Cedar Yard"),
    ("4", "x", "51.51", None, "Dock Gate, Marylebone, West"),
    ("5", "8", "51.49", "-0.10", "Elm Walk,"),
]

BIKES = [
    ("10", " classic ", " blue"),
    ("11", "PBSC_EBIKE", "Yellow"),
    ("12", "Classic", "yellow"),
    ("13", "CLASSIC", None),
    ("x", "CLASSIC", "Red"),
]

WEATHER = [
    ("2011-01-31 07:00:00", "1", "0", "1", "1", "4.5", "2.0", "80", "0", "3", "20", "23"),
    ("2011-01-31 09:00:00", "2", "0", "1", "3", "5.5", "3.0", "91", "7.5", "1", "30", "31"),
    ("2011-01-31 10:00:00", "3", "0", "1", "2", "6.0", "4.5", "85", "6", "4", "11", "15"),
    ("2011-02-01 17:00:00", "4", "1", "0", "4", "3.0", "0.5", "99", "20", "0", "2", "2"),
    ("bad", "9", "2", None, "7", "x", None, None, None, None, None, None),
]


def journey_rows() -> list[tuple]:
    rows = []
    for line in JOURNEY_LINES.splitlines():
        parts = [p if p != "" else None for p in line.split(";")]
        parts += [None] * (len(JOURNEY_FIELDS) - len(parts))
        rows.append(tuple(parts[: len(JOURNEY_FIELDS)]))
    return rows


def raw_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "journeys": spark.createDataFrame(journey_rows(), text_schema(JOURNEY_FIELDS)),
        "stations": spark.createDataFrame(STATIONS, STATION_RAW_SCHEMA),
        "bikes": spark.createDataFrame(BIKES, BIKE_RAW_SCHEMA),
        "weather": spark.createDataFrame(WEATHER, WEATHER_RAW_SCHEMA),
    }
