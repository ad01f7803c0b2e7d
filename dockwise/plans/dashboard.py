"""The dashboard's figures, from the delivered files on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwise.operators.clean import clean_bikes, clean_journeys, clean_stations, clean_weather
from dockwise.plans import quality, reports
from dockwise.plans.deliveries import load_delivery_folder
from dockwise.plans.inputs import PublishedInputs, TypedInputs
from dockwise.plans.star_tables import publish_star_table

# Each typed table with the raw table it is made from, the step that types it, and its key.
TYPED = [
    ("fact_journeys", "journey_raw", clean_journeys, "trip_sk"),
    ("fact_weather", "weather_raw", clean_weather, "weather_sk"),
    ("fact_stations", "station_raw", clean_stations, None),
    ("fact_bikes", "bike_raw", clean_bikes, None),
]


def dashboard(t: TypedInputs | PublishedInputs) -> DataFrame:
    """One row per figure: panel, position in the panel (from 1), label and value.

    The panels are top_ten_stations, bike_color, rainy_percentage and
    avg_journey_sunny; the last two have one figure without a label.
    """
    top = reports.top_stations(t.trips, t.stations)
    colors = reports.bike_color_usage(t.trips, t.bikes)
    last = lambda *names: [F.col(name).asc_nulls_last() for name in names]
    panels = [
        ("top_ten_stations", top, [F.desc("total_activity"), *last("station_id", "station_name", "sector")], F.col("station_name"), "total_activity"),
        ("bike_color", colors, [F.desc("journey_count"), *last("bike_color")], F.col("bike_color"), "journey_count"),
        ("rainy_percentage", reports.rainy_share(t.trips, t.weather), [F.lit(1)], F.lit(None), "percentage_rainy"),
        ("avg_journey_sunny", reports.clear_weather_duration(t.trips, t.weather), [F.lit(1)], F.lit(None), "avg_duration_minutes_clear_days"),
    ]
    # A panel has a handful of rows, so each is numbered in one task.
    rows = [
        figures.select(
            F.lit(panel).alias("panel"),
            F.row_number().over(Window.partitionBy(F.lit(panel)).orderBy(*order)).alias("position"),
            label.cast("string").alias("label"),
            F.col(value).cast("double").alias("value"),
        )
        for panel, figures, order, label, value in panels
    ]
    return reduce(DataFrame.unionByName, rows)


def dashboard_from_files(spark: SparkSession, folder: str, layer: str = "raw") -> DataFrame:
    """Load the delivered files under ``folder``, publish the four typed tables and report from these.

    ``folder`` is laid out as :func:`load_delivery_folder` expects.  All tables
    are replaced whole, so another run over the same files gives the same rows.
    """
    load_delivery_folder(spark, folder, layer)
    for name, raw, typed, key in TYPED:
        table = publish_star_table(typed(spark.table(f"{layer}.{raw}")), name)
        if key:
            quality.assert_key(table, key)
    return dashboard(PublishedInputs(spark))
