"""Streaming jobs on small made-up deliveries: lateness, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from dockwise.operators.clean import clean_bikes, clean_stations
from dockwise.schemas import BIKE_RAW_SCHEMA, JOURNEY_FIELDS, STATION_RAW_SCHEMA
from dockwise.streaming import jobs as streams

_STAMP = [1_700_000_000]


def _trip(file_row, start_day, start_hour, station, bike="10", minute=0, source="exports/a.csv"):
    # A made-up raw journey row: a 10-minute trip from ``station`` to station 2.
    end_hour, end_minute = (start_hour, minute + 10) if minute < 50 else (start_hour + 1, minute - 50)
    fields = ["600", str(file_row), str(start_day), "1", "11", str(end_hour), str(end_minute), "2",
              str(start_day), "1", "11", str(start_hour), str(minute), station, bike]
    return dict(zip(JOURNEY_FIELDS, fields)) | {"source_file": source, "file_row": file_row}


def _deliver(inbox, name, rows, loaded_at):
    os.makedirs(inbox, exist_ok=True)
    table = pa.Table.from_pylist(
        [r | {"loaded_at": loaded_at} for r in rows],
        schema=pa.schema([(f, pa.string()) for f in JOURNEY_FIELDS]
                         + [("source_file", pa.string()), ("file_row", pa.int64()), ("loaded_at", pa.timestamp("us"))]),
    )
    path = os.path.join(inbox, name)
    pq.write_table(table, path)
    _STAMP[0] += 10
    os.utime(path, (_STAMP[0], _STAMP[0]))


def test_hourly_departures_watermark_and_restart(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"hourly-{time.time_ns()}")
    inbox = os.path.join(root, "inbox")
    # Load 1: trips on 10 January.  Load 2: a trip on 8 January 09:00, more than
    # 48 hours before the latest start seen (10 January 12:00): dropped as late;
    # one on 8 January 13:00 is within 48 hours: kept; a repeat of row 1 is ignored.
    _deliver(inbox, "load_1.parquet", [_trip(1, 10, 12, "1"), _trip(2, 10, 12, "1", minute=30)], dt.datetime(2011, 1, 11, 5))
    first = streams.hourly_departures_stream(spark, inbox, os.path.join(root, "state"), os.path.join(root, "cp"))
    assert sorted(tuple(r) for r in first.collect()) == [(1, dt.datetime(2011, 1, 10, 12), 2)]
    _deliver(
        inbox,
        "load_2.parquet",
        [_trip(3, 8, 9, "1"), _trip(4, 8, 13, "1"), _trip(1, 10, 12, "1")],
        dt.datetime(2011, 1, 12, 5),
    )
    second = streams.hourly_departures_stream(spark, inbox, os.path.join(root, "state"), os.path.join(root, "cp"))
    assert sorted(tuple(r) for r in second.collect()) == [
        (1, dt.datetime(2011, 1, 8, 13), 1),
        (1, dt.datetime(2011, 1, 10, 12), 2),
    ]
    # A run with nothing new changes nothing.
    again = streams.hourly_departures_stream(spark, inbox, os.path.join(root, "state"), os.path.join(root, "cp"))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in second.collect())


def test_station_activity_counts_each_file_row_once(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"activity-{time.time_ns()}")
    inbox = os.path.join(root, "inbox")
    stations = clean_stations(spark.createDataFrame([("1", "5", "51.5", "-0.1", "Alder Row , Marylebone")], STATION_RAW_SCHEMA))
    bikes = clean_bikes(spark.createDataFrame([("10", "CLASSIC", "blue")], BIKE_RAW_SCHEMA))
    _deliver(inbox, "load_1.parquet", [_trip(1, 10, 8, "1")], dt.datetime(2011, 1, 11, 5))
    streams.station_activity_stream(spark, inbox, stations, bikes, os.path.join(root, "out"), os.path.join(root, "cp"))
    # The same file row arrives again a day later; it must not be counted twice.
    _deliver(inbox, "load_2.parquet", [_trip(1, 10, 8, "1"), _trip(2, 10, 18, "1")], dt.datetime(2011, 1, 12, 5))
    rows = streams.station_activity_stream(spark, inbox, stations, bikes, os.path.join(root, "out"), os.path.join(root, "cp"))
    got = {(r["station_id"], r["zona_horaria"], r["activity_type"]): r["numero_bicicletas"] for r in rows.collect()}
    assert got[(1, "Mañana (07-09)", "Departure")] == 1
    assert got[(1, "Tarde (17-23)", "Departure")] == 1
    assert got[(None, "Mañana (07-09)", "Arrival")] == 1


def test_bike_last_station_applies_late_rows(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"last-{time.time_ns()}")
    inbox = os.path.join(root, "inbox")
    _deliver(inbox, "load_1.parquet", [_trip(1, 10, 8, "1", bike="10")], dt.datetime(2011, 1, 11, 5))
    streams.bike_last_station_stream(spark, inbox, os.path.join(root, "out"), os.path.join(root, "cp"))
    # A late row of an earlier trip must not replace the later one.
    late = _trip(2, 9, 8, "3", bike="10") | {"end_station_id": "7"}
    _deliver(inbox, "load_2.parquet", [late], dt.datetime(2011, 1, 12, 5))
    rows = streams.bike_last_station_stream(spark, inbox, os.path.join(root, "out"), os.path.join(root, "cp")).collect()
    assert [(r["bike_id"], r["last_station"], r["last_end"]) for r in rows] == [(10, 2, dt.datetime(2011, 1, 10, 8, 10))]


def test_ingest_loads_each_file_once(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"ingest-{time.time_ns()}")
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    header = ";".join(["h"] * 15)
    # Made-up journey files: one with CRLF endings and a blank line, one short row.
    with open(os.path.join(inbox, "week1.csv"), "w", newline="") as fh:
        fh.write(header + "\r\n" + ";".join(str(i) for i in range(15)) + "\r\n\r\n")
    table, cp = os.path.join(root, "table"), os.path.join(root, "cp")
    streams.ingest_journey_files(spark, inbox, root, table, cp)
    with open(os.path.join(inbox, "week2.csv"), "w", newline="") as fh:
        fh.write(header + "\n1;2;3\n")
    out = streams.ingest_journey_files(spark, inbox, root, table, cp)
    rows = sorted(tuple(r)[:6] for r in out.collect())
    assert rows == [("inbox/week1.csv", 2, "0", "1", "2", "3"), ("inbox/week2.csv", 2, "1", "2", "3", None)]


def test_files_of_one_load_do_not_make_each_other_late(spark, scratch_dir):
    """One load in two files, the later trips first, in a session away from UTC."""
    from dockwise.schemas import JOURNEY_FIELDS

    root = os.path.join(scratch_dir, f"load-{time.time_ns()}")
    for number, day in enumerate(("20", "1")):
        parts = dict(start_year="11", start_month="6", start_day=day, start_date=day, start_hour="9", start_minute="0", start_station_id="7")
        fields = ", ".join(f"{parts[f]!r} AS {f}" if f in parts else f"CAST(NULL AS STRING) AS {f}" for f in JOURNEY_FIELDS)
        row = f"SELECT {fields}, 'file {number}' AS source_file, 1L AS file_row, TIMESTAMP_NTZ '2011-06-21 00:00:00' AS loaded_at"
        spark.sql(row).coalesce(1).write.mode("append").parquet(os.path.join(root, "inbox"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        counted = streams.hourly_departures_stream(spark, *[os.path.join(root, part) for part in ("inbox", "state", "checkpoint")])
        assert sorted(str(r["window_start"]) for r in counted.collect()) == ["2011-06-01 09:00:00", "2011-06-20 09:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_windows_of_a_load_in_two_files_are_emitted_once_and_whole(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"split-{time.time_ns()}")
    inbox, state = os.path.join(root, "inbox"), os.path.join(root, "state")
    run = lambda: streams.hourly_departures_stream(spark, inbox, state, os.path.join(root, "cp")).collect()
    hour = lambda day, hour: dt.datetime(2011, 1, day, hour)
    emitted = lambda **ended: sorted(tuple(r) for r in streams.emitted_windows(spark, state, **ended).collect())
    first, second, third = (dt.datetime(2011, 1, day, 5) for day in (16, 17, 25))
    _deliver(inbox, "a1.parquet", [_trip(1, 10, 12, "1"), _trip(2, 15, 12, "1")], first)
    run()
    assert emitted() == []  # the load may go on
    _deliver(inbox, "a2.parquet", [_trip(3, 10, 12, "1", minute=20), _trip(4, 11, 9, "1")], first)
    _deliver(inbox, "b.parquet", [_trip(5, 16, 7, "1")], second)
    run()
    assert emitted() == [(1, hour(10, 12), 2), (1, hour(11, 9), 1)]
    _deliver(inbox, "c.parquet", [_trip(6, 24, 7, "1")], third)
    counted = sorted(tuple(r) for r in run())
    assert len(emitted()) == 2 and emitted(ended=True) == counted == sorted(
        [(1, hour(10, 12), 2), (1, hour(11, 9), 1), (1, hour(15, 12), 1), (1, hour(16, 7), 1), (1, hour(24, 7), 1)]
    )


def test_overdue_bikes_are_raised_once_also_after_a_restart(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"overdue-{time.time_ns()}")
    inbox, state = os.path.join(root, "inbox"), os.path.join(root, "state")
    run = lambda: sorted(tuple(r) for r in streams.overdue_bikes_stream(spark, inbox, state, os.path.join(root, "cp")).collect())
    raised = lambda: sorted(tuple(r) for r in streams.raised_overdue_bikes(spark, state).collect())
    start = lambda day: dt.datetime(2011, 1, day, 12)
    _deliver(inbox, "1.parquet", [_trip(1, 2, 12, "1", bike="7"), _trip(2, 2, 12, "1", bike="8"), _trip(3, 1, 12, "1", bike="9")], dt.datetime(2011, 1, 3))
    assert run() == []
    # Bike 8 rides again exactly 14 days later; bike 9 a day too late; bike 7 not at all.
    _deliver(inbox, "2.parquet", [_trip(4, 16, 12, "1", bike="8"), _trip(5, 16, 12, "1", bike="9")], dt.datetime(2011, 1, 17))
    assert run() == []
    _deliver(inbox, "3.parquet", [_trip(6, 20, 12, "1", bike="5")], dt.datetime(2011, 1, 21))
    assert run() == [(7, start(2), 2), (9, start(1), 2)] and raised() == []
    _deliver(inbox, "4.parquet", [_trip(7, 21, 12, "1", bike="5"), _trip(1, 2, 12, "1", bike="7")], dt.datetime(2011, 1, 22))
    assert run() == raised() == [(7, start(2), 2), (9, start(1), 2)]
    assert run() == raised()


def _trips_of_four_days(inbox):
    # Made-up loads, one small file each.
    for day in range(1, 5):
        _deliver(inbox, f"{day}.parquet", [_trip(day, day, 12, "1")], dt.datetime(2011, 1, day + 1, 5))


def test_hourly_departures_take_small_files_in_one_batch(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"hourly-files-{time.time_ns()}")
    inbox, state, checkpoint = [os.path.join(root, part) for part in ("inbox", "state", "cp")]
    _trips_of_four_days(inbox)
    counted = streams.hourly_departures_stream(spark, inbox, state, checkpoint)
    assert sorted(tuple(r) for r in counted.collect()) == [(1, dt.datetime(2011, 1, day, 12), 1) for day in range(1, 5)]
    assert os.listdir(os.path.join(state, "counts")) == ["batch=0"]


def test_overdue_bikes_take_small_files_in_one_batch(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"overdue-files-{time.time_ns()}")
    inbox, state, checkpoint = [os.path.join(root, part) for part in ("inbox", "state", "cp")]
    _trips_of_four_days(inbox)
    _deliver(inbox, "late.parquet", [_trip(5, 25, 12, "1", bike="11")], dt.datetime(2011, 1, 26, 5))
    overdue = streams.overdue_bikes_stream(spark, inbox, state, checkpoint)
    assert [tuple(r) for r in overdue.collect()] == [(10, dt.datetime(2011, 1, 4, 12), 2)]
    assert os.listdir(os.path.join(state, "judged")) == ["batch=0"]


def test_station_activity_takes_small_files_in_one_batch(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"activity-files-{time.time_ns()}")
    inbox, state, checkpoint = [os.path.join(root, part) for part in ("inbox", "state", "cp")]
    stations = clean_stations(spark.createDataFrame([("1", "5", "51.5", "-0.1", "Alder Row , Marylebone")], STATION_RAW_SCHEMA))
    bikes = clean_bikes(spark.createDataFrame([("10", "CLASSIC", "blue")], BIKE_RAW_SCHEMA))
    _trips_of_four_days(inbox)
    activity = streams.station_activity_stream(spark, inbox, stations, bikes, state, checkpoint)
    assert {(r["station_id"], r["activity_type"]): r["numero_bicicletas"] for r in activity.collect()} == {(1, "Departure"): 4, (None, "Arrival"): 4}
    assert os.listdir(os.path.join(state, "counts")) == ["batch=0"]


def test_stockout_alerts_take_small_files_in_one_batch(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"stockout-files-{time.time_ns()}")
    inbox, state, checkpoint = [os.path.join(root, part) for part in ("inbox", "state", "cp")]
    stations = clean_stations(spark.createDataFrame([("1", "1", "51.5", "-0.1", "Alder Row , Marylebone")], STATION_RAW_SCHEMA))
    _trips_of_four_days(inbox)
    alerts = streams.stockout_alerts_stream(spark, inbox, stations, state, checkpoint)
    assert sorted(tuple(r) for r in alerts.collect()) == [(1, dt.date(2011, 1, day), 12, 0, 1) for day in range(1, 5)]
    assert os.listdir(os.path.join(state, "nets")) == ["batch=0"]


def test_bike_last_station_takes_small_files_in_one_batch(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"last-files-{time.time_ns()}")
    inbox, state, checkpoint = [os.path.join(root, part) for part in ("inbox", "state", "cp")]
    _trips_of_four_days(inbox)
    last = streams.bike_last_station_stream(spark, inbox, state, checkpoint)
    assert [tuple(r) for r in last.collect()] == [(10, 2, dt.datetime(2011, 1, 4, 12, 10))]
    assert "batch=1" not in os.listdir(state) or spark.read.parquet(os.path.join(state, "batch=1")).isEmpty()


def test_both_kinds_of_repeats_are_found_in_one_shuffle(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"repeats-{time.time_ns()}")
    # Made-up rows: the first was received in an earlier batch, the second comes in two loads.
    spark.sql("SELECT 'a' AS source_file, 1L AS file_row").write.parquet(os.path.join(root, "keys", "batch=0"))
    rows = spark.sql(
        "SELECT * FROM VALUES ('a', 1L, TIMESTAMP_NTZ '2011-01-02', 5L), ('a', 2L, TIMESTAMP_NTZ '2011-01-03', 6L), "
        "('a', 2L, TIMESTAMP_NTZ '2011-01-02', 7L), ('b', 1L, TIMESTAMP_NTZ '2011-01-02', NULL) AS v(source_file, file_row, loaded_at, bike_id)"
    )
    fresh = streams._first_copies(rows, spark, root, 1)
    assert {(r["source_file"], r["file_row"], r["bike_id"]) for r in fresh.collect()} == {("a", 2, 7), ("b", 1, None)}
    plan = fresh._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Repartition") == 1
