"""Bulk load of a folder of delivered files into the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.plans.publish import publish_table
from dockwise.schemas import BIKE_FIELDS, JOURNEY_FIELDS, STATION_FIELDS, WEATHER_FIELDS
from dockwise.sources.deliveries import file_names, number_lines, text_blocks
from dockwise.sources.delimited import parse_journey_lines, parse_sheet_lines, without_blank_lines

# Sub-folder of a delivery, the raw table that its files load into, and their fields.
DELIVERIES = [
    ("journeys", "journey_raw", JOURNEY_FIELDS),
    ("weather", "weather_raw", WEATHER_FIELDS),
    ("stations", "station_raw", STATION_FIELDS),
    ("fleet", "bike_raw", BIKE_FIELDS),
]


def load_delivery_folder(spark: SparkSession, folder: str, layer: str = "raw") -> DataFrame:
    """Load the files under ``folder`` into the four raw tables and report on every file.

    ``folder`` has the sub-folders ``journeys``, ``weather``, ``stations`` and
    ``fleet``.  Each raw table is replaced whole; its rows are all text and
    carry source_file (relative to the sub-folder), file_row (the line number)
    and loaded_at.  Short, long and malformed lines are loaded as far as they
    go.  Returns source_file, table_name, row_count, filled_values (fields that
    are not NULL) and last_row (NULL for a file without rows); files of no bytes
    are passed over.
    """
    return reduce(DataFrame.unionByName, [_load(spark, f"{folder}/{kind}", layer, table, fields) for kind, table, fields in DELIVERIES])


def _load(spark: SparkSession, root: str, layer: str, table: str, fields: list[str]) -> DataFrame:
    lines = number_lines(text_blocks(spark.read, root, root))
    if table == "journey_raw":
        rows = parse_journey_lines(lines)
    elif table == "weather_raw":
        rows = parse_sheet_lines(without_blank_lines(lines), fields)
    else:
        rows = parse_sheet_lines(lines, fields)
    rows = rows.select(*fields, "source_file", F.col("line_no").alias("file_row"), F.localtimestamp().alias("loaded_at"))
    loaded = publish_table(rows, layer, table, "Delivered rows, all text, with the file, line and time of their load.")
    filled = F.size(F.array_compact(F.array(*fields)))
    per_file = loaded.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(filled).alias("filled_values"), F.max("file_row").alias("last_row")
    )
    files = file_names(spark, root).withColumnRenamed("file_name", "source_file")
    return files.join(per_file, "source_file", "left").select(
        "source_file",
        F.lit(table).alias("table_name"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("filled_values", F.lit(0)).alias("filled_values"),
        "last_row",
    )
