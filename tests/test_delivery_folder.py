"""Loading a folder of delivered files, with made-up file names and damaged lines."""

from __future__ import annotations

import os

import pytest

from dockwise.plans.dashboard import dashboard_from_files
from dockwise.plans.deliveries import load_delivery_folder
from dockwise.plans.quality import assert_key, journey_exact_duplicates
from dockwise.schemas import BIKE_FIELDS, JOURNEY_FIELDS, WEATHER_FIELDS
from dockwise.sources.deliveries import number_lines, text_blocks


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_every_file_is_loaded_and_reported(spark, tmp_path):
    root = str(tmp_path / "new delivery")
    _write(root, "journeys/in box/week 1+é.csv", 'header\n60;1;1;1\r\n\r\n;"x";\n')
    _write(root, "journeys/in box/empty.csv", "header\n")
    _write(root, "weather/w.csv", 'datetime,season\r\n2011-01-01 00:00:00,"",3\r\n\r\n')
    _write(root, "stations/s.csv", 'id,capacity\n1,5,51.5,-0.1,"Alder Row, East",surplus\n')
    _write(root, "fleet/nothing.csv", "")
    report = {tuple(r) for r in load_delivery_folder(spark, root, "delivery_test").collect()}
    assert report == {
        ("in box/week 1+é.csv", "journey_raw", 2, 5, 4),
        ("in box/empty.csv", "journey_raw", 0, 0, None),
        ("w.csv", "weather_raw", 1, 3, 2),
        ("s.csv", "station_raw", 1, 5, 2),
    }
    rows = spark.table("delivery_test.journey_raw").orderBy("file_row").collect()
    assert [(r["journey_duration"], r["journey_id"], r["file_row"]) for r in rows] == [("60", "1", 2), (None, '"x"', 4)]
    assert all(r["loaded_at"] for r in rows)
    assert spark.table("delivery_test.bike_raw").count() == 0


def _line(fields, separator, **values):
    return separator.join(str(values.get(field, "")) for field in fields) + "\n"


def test_dashboard_from_files(spark, tmp_path):
    """Three made-up trips, the last from a station that is not listed; one starts in the rain."""
    root = str(tmp_path)
    trip = dict(start_year=11, start_month=1, start_date=1, start_minute=5, end_year=11, end_month=1, end_date=1, end_hour=9, end_minute=0)
    trips = [
        dict(trip, bike_id=1, journey_duration=600, start_hour=8, start_station_id=1, end_station_id=2),
        dict(trip, bike_id=1, journey_duration=1200, start_hour=8, start_station_id=2, end_station_id=2),
        dict(trip, bike_id=2, journey_duration=60, start_hour=7, start_station_id=9, end_station_id=1),
    ]
    _write(root, "journeys/week.csv", "header\n" + "".join(_line(JOURNEY_FIELDS, ";", **t) for t in trips) + "broken line\n")
    hours = [dict(datetime="2011-01-01 08:00:00", weather=1), dict(datetime="2011-01-01 07:00:00", weather=3)]
    _write(root, "weather/w.csv", "header\n" + "".join(_line(WEATHER_FIELDS, ",", **h) for h in hours))
    _write(root, "stations/s.csv", 'header\n1,5,51.5,-0.1,"Alder Row, East"\n2,5,51.6,-0.1,"Birch Row, East"\n')
    _write(root, "fleet/f.csv", "header\n" + _line(BIKE_FIELDS, ",", bike_id=1, bike_color="red") + _line(BIKE_FIELDS, ",", bike_id=2))
    runs = [sorted(map(tuple, dashboard_from_files(spark, root, "dashboard_test").collect())) for _ in range(2)]
    assert runs[0] == runs[1] == [
        ("avg_journey_sunny", 1, None, 15.0),
        ("bike_color", 1, "RED", 2.0),
        ("bike_color", 2, None, 1.0),
        ("rainy_percentage", 1, None, 25.0),  # the broken line counts as a trip without a reading
        ("top_ten_stations", 1, "Birch Row", 3.0),
        ("top_ten_stations", 2, "Alder Row", 2.0),
    ]


def test_lines_keep_their_numbers_when_a_file_is_read_in_blocks(spark, tmp_path):
    root = str(tmp_path)
    _write(root, "a.csv", "".join(f"{n}\n" for n in range(1, 3001)))
    _write(root, "b.csv", "".join(f"{n}\n" for n in range(1, 40)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        blocks = text_blocks(spark.read, root, root)
        assert blocks.select("file_name", "block").distinct().count() > 10
        lines = number_lines(blocks).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 3039
    assert all(str(r["line_no"]) == r["line"] for r in lines)


@pytest.mark.parametrize("keys,good", [([1, 2, 40_000], True), ([], True), ([1, 2, 2], False), ([1, None], False)])
def test_keys_are_checked(spark, keys, good):
    rows = spark.createDataFrame([(k,) for k in keys], "id long")
    if good:
        assert_key(rows, "id")
    else:
        with pytest.raises(ValueError, match="not a key"):
            assert_key(rows, "id")


def test_repeated_file_rows_with_their_contents(spark):
    fields = [None] * (len(JOURNEY_FIELDS) - 1)
    rows = [("f", 1, "x", *fields), ("f", 1, "x", *fields), ("f", 2, "x", *fields), (None, 3, "x", *fields), (None, 3, "y", *fields)]
    names = ["source_file string", "file_row long", *[f"{name} string" for name in JOURNEY_FIELDS]]
    raw = spark.createDataFrame(rows, ", ".join(names)).selectExpr("*", "timestamp_ntz '2011-01-01 00:00:00' AS loaded_at")
    assert {tuple(r) for r in journey_exact_duplicates(raw).collect()} == {("f", 1, 2, 1, 1), (None, 3, 2, 2, 1)}
