"""Trip repair, station numbers, fleet size and daily stock against results worked out by hand or minute by minute."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from dockwise.operators import  station_numbers

TRIPS = (
    "journey_id bigint, journey_duration_seconds bigint, journey_duration_minutes double, start_station_id bigint, "
    "end_station_id bigint, bike_id bigint, start_timestamp timestamp_ntz, end_timestamp timestamp_ntz"
)


def trip(start, end, bike=1, origin=10, target=20, seconds=60, number=1):
    return (number, seconds, None, origin, target, bike, start, end)


def at(hour, minute=0, day=1):
    return datetime(2011, 5, day, hour, minute)


def test_numbers_are_followed_to_the_last_one(spark):
    notices = [
        (1, " 1", "Renumbered ", "2011-01-01", "2"),
        (2, "1", "renumbered", "2011-02-01", "3"),  # a later notice corrects the first
        (3, "3", "renumbered", None, "4"),
        (4, "4", "renumbered", "2011-01-01", "5"),
        (5, "7", "renumbered", "2011-01-01", "8"),
        (6, "8", "renumbered", "2011-01-01", "7"),
        (7, "9", "renumbered", "2011-01-01", "7"),
        (8, "5", "opened", "2010-03-01", None),
        (9, "5", "OPENED", "2010-02-01", None),
        (10, "6", "closed", "2010-02-30", None),
        (11, "6", "renumbered", "2011-01-01", None),
    ]
    told = spark.createDataFrame(notices, "notice_no bigint, station_id string, notice string, notice_date string, new_station_id string")
    stations = spark.createDataFrame([(5,), (5,), (None,)], "station_id bigint")
    trips = spark.createDataFrame([(1, 5), (1, 1), (9, None), (77, 3)], "start_station_id bigint, end_station_id bigint")
    found = {r.station_id: tuple(r)[1:] for r in station_numbers.number_lineage(told, stations, trips).collect()}
    assert found == {
        1: (5, "renumbered", None, 3, 5),
        2: (2, "unknown", None, 0, 0),
        3: (5, "renumbered", None, 1, 5),
        4: (5, "renumbered", None, 0, 5),
        5: (5, "listed", date(2010, 2, 1), 1, 5),
        6: (6, "closed", None, 0, 0),
        7: (None, "renumbered", None, 0, None),
        8: (None, "renumbered", None, 0, None),
        9: (None, "renumbered", None, 1, None),
        77: (77, "unknown", None, 1, 1),
    }
