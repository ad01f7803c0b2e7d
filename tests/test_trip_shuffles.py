"""What the trip checks and repairs move between tasks and hold in memory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import folder
from dockwise.plans import analytics, quality
from dockwise.plans.inputs import TypedInputs
from dockwise.schemas import JOURNEY_FIELDS, RAW_SCHEMAS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_are_found_in_one_shuffle_of_digests(spark):
    # Made-up rows: NULL and empty text differ, and so do fields that swap a value.
    empty = dict.fromkeys(JOURNEY_FIELDS)
    texts = [empty, empty | {"bike_id": ""}, empty | {"bike_id": "1"}, empty | {"journey_id": "1"}, empty]
    loads = [dt.datetime(2011, 1, day) for day in (1, 1, 2, 3, 3)]
    rows = [text | {"source_file": "a", "file_row": 1, "loaded_at": load} for text, load in zip(texts, loads)]
    raw = spark.createDataFrame(rows + [rows[0] | {"file_row": 2}], RAW_SCHEMAS["journey_raw"])
    found = quality.journey_exact_duplicates(raw)
    assert _plan(found).count("Exchange") == 1
    assert [tuple(r) for r in found.collect()] == [("a", 1, 5, 4, 3)]


def test_capacity_anomalies_count_after_the_shuffle(spark):
    t = TypedInputs(spark, folder("sf0.001"))
    before_shuffle = _plan(quality.capacity_anomalies(t.trips, t.stations)).split("REPARTITION_BY_COL")[1]
    assert "Aggregate" not in before_shuffle


def _assert_starts_are_typed_once(report):
    assert not any("Filter (" in line and "start_minute" in line for line in _plan(report).splitlines())


def test_temperature_bands_type_the_trips_starts_once(spark):
    t = TypedInputs(spark, folder("sf0.001"))
    _assert_starts_are_typed_once(analytics.temperature_band_usage(t.trips, t.weather))


def test_rider_count_agreement_types_the_trips_starts_once(spark):
    t = TypedInputs(spark, folder("sf0.001"))
    _assert_starts_are_typed_once(analytics.rider_count_agreement(t.trips, t.weather))


def _trips_and_readings(spark):
    # Made-up hours: one read twice, one without trips, the first of 1970, and readings and trips without a time.
    hours = [dt.datetime(2011, 1, 1, 7), dt.datetime(2011, 1, 1, 8), dt.datetime(2011, 1, 1, 9), dt.datetime(1970, 1, 1)]
    starts = [hours[0]] * 3 + [hours[1], hours[1], hours[2]] + [None] * 4
    readings = [(hours[0], 12.0, 7, 5), (hours[1], 14.9, 5, 3), (hours[2], -0.1, 9, 9), (hours[2], 4.9, 9, 9), (hours[3], 20.0, 1, 1), (None, 20.0, 4, 4)]
    readings = spark.createDataFrame(readings, "weather_timestamp timestamp_ntz, temp_celsius double, total_users long, casual_users long").select(
        "*",
        F.col("weather_timestamp").cast("date").alias("weather_date"),
        F.hour("weather_timestamp").alias("weather_hour"),
        F.lit(2).cast("long").alias("registered_users"),
    )
    return spark.createDataFrame([(at,) for at in starts], "start_timestamp timestamp_ntz"), readings


def test_trips_without_a_start_count_in_no_temperature_band(spark):
    trips, readings = _trips_and_readings(spark)
    bands = {tuple(r) for r in analytics.temperature_band_usage(trips, readings).collect()}
    assert bands == {(10, 2, 5, 2.5), (-5, 1, 1, 1.0), (0, 1, 1, 1.0), (20, 1, 0, 0.0)}
    bands = {tuple(r) for r in analytics.temperature_band_usage(trips.limit(0), readings).collect()}
    assert bands == {(10, 2, 0, 0.0), (-5, 1, 0, 0.0), (0, 1, 0, 0.0), (20, 1, 0, 0.0)}


def test_trips_without_a_start_do_not_change_the_rider_count_agreement(spark):
    trips, readings = _trips_and_readings(spark)
    # Compared are the hours of 7, 8 and 1970: 3, 2 and 0 trips beside 7, 5 and 1 riders, all on one line.
    hours, pearson, mismatched = analytics.rider_count_agreement(trips, readings).first()
    assert (hours, mismatched) == (3, 1)
    assert abs(pearson - 1) < 1e-12
