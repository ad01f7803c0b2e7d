"""Typed views of the raw tables of one folder, built lazily and at most once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dockwise.operators.clean import (
    clean_bikes,
    clean_stations,
    type_journeys,
    type_weather,
)
from dockwise.sources.tables import RawTables


class TypedInputs:
    """Typed trips, stations, bikes and weather of the raw tables in ``folder``.

    The typed trips carry no surrogate key: reports do not need one, and the
    key costs an extra pass over the trips.  Typing is a projection that fuses
    with the Parquet scan, so nothing is materialised here.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.raw = RawTables(spark, folder)

    @cached_property
    def trips(self) -> DataFrame:
        return type_journeys(self.raw.journeys)

    @cached_property
    def trips_with_lineage(self) -> DataFrame:
        return type_journeys(self.raw.journeys, keep=["source_file", "file_row", "loaded_at"])

    @cached_property
    def stations(self) -> DataFrame:
        return clean_stations(self.raw.stations)

    @cached_property
    def bikes(self) -> DataFrame:
        return clean_bikes(self.raw.bikes)

    @cached_property
    def weather(self) -> DataFrame:
        return type_weather(self.raw.weather)


class PublishedInputs:
    """The same typed inputs, read from the published star schema instead of
    re-typing the raw text: the typed Parquet tables prune to the columns a
    report needs and skip all parsing, which is how reports run day to day once
    :func:`dockwise.plans.star_schema.build_star_schema` has published them."""

    def __init__(self, spark: SparkSession, layer: str = "processed"):
        self.spark = spark
        self.layer = layer

    def _table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.layer}.{name}")

    @cached_property
    def trips(self) -> DataFrame:
        return self._table("fact_journeys").drop("trip_sk")

    @cached_property
    def stations(self) -> DataFrame:
        return self._table("fact_stations")

    @cached_property
    def bikes(self) -> DataFrame:
        return self._table("fact_bikes")

    @cached_property
    def weather(self) -> DataFrame:
        return self._table("fact_weather").drop("weather_sk")
