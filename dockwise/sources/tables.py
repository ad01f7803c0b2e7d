"""Reading the loaded raw tables.

A raw table is stored as Parquet under ``<folder>/<name>.parquet``.  Each is
read with its declared all-text layout, so a column that changed type upstream
fails loudly instead of being silently re-inferred, and Catalyst prunes columns
and pushes filters straight into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dockwise.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class RawTables:
    """The raw tables of one folder, read lazily and at most once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def journeys(self) -> DataFrame:
        return self["journey_raw"]

    @property
    def stations(self) -> DataFrame:
        return self["station_raw"]

    @property
    def bikes(self) -> DataFrame:
        return self["bike_raw"]

    @property
    def weather(self) -> DataFrame:
        return self["weather_raw"]

    @property
    def journey_lines(self) -> DataFrame:
        return self["journey_lines"]

    @property
    def sheet_lines(self) -> DataFrame:
        return self["sheet_lines"]
