"""The whole batch job: raw tables into the typed star schema, checks and views.

Every table is replaced whole from the raw inputs, and the surrogate keys
depend only on the input layout.  Each finished table carries the name of its
build, so a build that stopped part-way goes on with the tables still missing
and ends with the same tables as one clean run.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.operators.clean import clean_journeys, clean_weather
from dockwise.operators.movements import trip_movements
from dockwise.plans import quality, reports
from dockwise.plans.inputs import TypedInputs
from dockwise.plans.publish import publish_view
from dockwise.plans.star_tables import PROCESSED, publish_star_table

# Tables of the star schema, in build order.
STAR_TABLES = ["fact_journeys", "fact_weather", "fact_stations", "fact_bikes", "trip_movements"]


class StopRequested(RuntimeError):
    """Raised by a build asked to stop after a given table (used in failure drills)."""


def _built_by(spark: SparkSession, name: str) -> str | None:
    """The build that published a processed table."""
    if not spark.catalog.tableExists(f"{PROCESSED}.{name}"):
        return None
    properties = spark.sql(f"SHOW TBLPROPERTIES {PROCESSED}.{name}")
    return next((row["value"] for row in properties.collect() if row["key"] == "build"), None)


def build_star_schema(spark: SparkSession, folder: str, stop_after: str | None = None, build: str | None = None) -> DataFrame:
    """Build the four typed tables and the movement table, run the key checks,
    publish the report views and return one row per table with its row count.

    ``stop_after`` names a table after which the build raises
    :class:`StopRequested`, to rehearse a failure part-way.  Give a build a
    name to be able to resume it: called again with the same ``build``, the job
    keeps the tables that it had finished.
    """
    build = build or uuid4().hex
    t = TypedInputs(spark, folder)
    built: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        if _built_by(spark, name) == build:
            built[name] = spark.table(f"{PROCESSED}.{name}")
            return built[name]
        publish_star_table(df, name)
        spark.sql(f"ALTER TABLE {PROCESSED}.{name} SET TBLPROPERTIES ('build' = '{build}')")
        built[name] = spark.table(f"{PROCESSED}.{name}")
        if stop_after == name:
            raise StopRequested(name)
        return built[name]

    trips = publish("fact_journeys", clean_journeys(t.raw.journeys))
    quality.assert_key(trips, "trip_sk")
    weather = publish("fact_weather", clean_weather(t.raw.weather))
    quality.assert_key(weather, "weather_sk")
    stations = publish("fact_stations", t.stations)
    bikes = publish("fact_bikes", t.bikes)
    moves = trip_movements(trips, carry=("trip_sk", "bike_id")).select(
        "trip_sk", "station_id", "activity_timestamp", "bike_id", "activity_type", "bike_change"
    )
    publish("trip_movements", moves)

    publish_view(quality.duplicate_keys(bikes, ["bike_id"]), "bike_id_repeats")
    publish_view(quality.null_keys(bikes, "bike_id"), "bike_id_nulls")
    publish_view(quality.value_frequencies(stations, "sector"), "sector_frequencies")
    activity = reports.station_activity(trips, stations, bikes)
    publish_view(reports.journey_summary(trips, stations, bikes), "journeys_to_stations_view")
    publish_view(activity, "station_activity")
    publish_view(reports.sector_activity(activity), "station_activity_marylebone")
    publish_view(reports.top_stations(trips, stations), "top_ten_stations")
    publish_view(reports.rainy_share(trips, weather), "rainy_percentage")
    publish_view(reports.clear_weather_duration(trips, weather), "avg_journey_sunny")
    publish_view(reports.bike_color_usage(trips, bikes), "bike_color")

    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in built.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def table_fingerprints(spark: SparkSession, names: list[str] = STAR_TABLES) -> DataFrame:
    """Row count and an order-independent content hash of each processed table."""
    parts = []
    for name in names:
        table = spark.table(f"{PROCESSED}.{name}")
        parts.append(
            table.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.sum(F.xxhash64(*[F.col(c) for c in table.columns]).cast("decimal(38,0)")).alias("fingerprint"),
            ).select(F.lit(name).alias("table_name"), "row_count", F.col("fingerprint").cast("string").alias("fingerprint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_after_failure(spark: SparkSession, folder: str, stop_after: str = "fact_weather") -> DataFrame:
    """Stop a build after table ``stop_after``, resume it, and return the row
    count and content fingerprint of every table.  All tables are built once."""
    build = uuid4().hex
    try:
        build_star_schema(spark, folder, stop_after, build)
    except StopRequested:
        build_star_schema(spark, folder, build=build)
    return table_fingerprints(spark)
