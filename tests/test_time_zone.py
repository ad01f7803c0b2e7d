"""Typing does not depend on the session time zone (timestamps carry no zone)."""

from __future__ import annotations

import datetime as dt

from dockwise.operators.clean import type_journeys, type_weather
from dockwise.schemas import JOURNEY_FIELDS, WEATHER_RAW_SCHEMA, text_schema


def test_typing_in_a_daylight_saving_zone(spark):
    # Made-up rows inside the hour London skips when clocks go forward (2011-03-27 01:00-02:00).
    trip = ("600", "1", "27", "3", "11", "1", "40", "2", "27", "3", "11", "1", "30", "1", "10")
    reading = ("2011-03-27 01:00:00", "1", "0", "0", "1", "5", "3", "80", "3", "1", "2", "3")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/London", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            j = type_journeys(spark.createDataFrame([trip], text_schema(JOURNEY_FIELDS))).first()
            w = type_weather(spark.createDataFrame([reading], WEATHER_RAW_SCHEMA)).first()
            assert j["start_timestamp"] == dt.datetime(2011, 3, 27, 1, 30)
            assert j["end_timestamp"] == dt.datetime(2011, 3, 27, 1, 40)
            assert (w["weather_timestamp"], w["weather_hour"]) == (dt.datetime(2011, 3, 27, 1, 0), 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
