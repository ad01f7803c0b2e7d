"""The dirty hand-made rows run through typing and every report."""

from __future__ import annotations

import datetime as dt

import pytest

from dockwise.operators.clean import clean_bikes, clean_journeys, clean_stations, clean_weather, type_journeys, type_weather
from dockwise.plans import quality, reports
from edge_fixture import raw_tables


@pytest.fixture(scope="module")
def typed(spark):
    raw = raw_tables(spark)
    return {
        "j": type_journeys(raw["journeys"]),
        "s": clean_stations(raw["stations"]),
        "b": clean_bikes(raw["bikes"]),
        "w": type_weather(raw["weather"]),
        "raw": raw,
    }


def test_clean_journeys_keeps_rows_and_numbers_them(typed):
    rows = clean_journeys(typed["raw"]["journeys"]).collect()
    assert len(rows) == 9
    assert sorted(r["trip_sk"] for r in rows) == list(range(1, 10))
    by_id = {}
    for r in rows:
        by_id.setdefault(r["journey_id"], []).append(r)
    assert by_id[7][0]["start_timestamp"] is None  # 30 February
    assert by_id[4][0]["journey_duration_seconds"] is None and by_id[4][0]["journey_duration_minutes"] is None
    assert by_id[6][0]["start_timestamp"] == dt.datetime(2011, 2, 1, 17, 0)  # four-digit year
    assert by_id[5][0]["end_timestamp"] == dt.datetime(2011, 2, 1, 0, 5)  # across midnight
    assert by_id[8][0]["bike_id"] is None and by_id[8][0]["end_station_id"] is None  # short row


def test_clean_weather(typed):
    rows = clean_weather(typed["raw"]["weather"]).collect()
    assert len(rows) == 5
    junk = [r for r in rows if r["weather_timestamp"] is None][0]
    assert junk["is_holiday"] is None and junk["is_workingday"] is None
    assert junk["season_desc"] == "Unknown" and junk["weather_desc"] == "Unknown"
    assert sorted(r["weather_sk"] for r in rows) == [1, 2, 3, 4, 5]


def test_clean_stations_sectors(typed):
    sectors = {r["station_id"]: r["sector"] for r in typed["s"].collect()}
    assert sectors == {1: "Marylebone", 2: "Clerkenwell", 3: "Unknown", 4: "Marylebone", 5: ""}
    caps = {r["station_id"]: r["capacity"] for r in typed["s"].collect()}
    assert caps[4] is None


def test_clean_bikes_colours(typed):
    assert [r["bike_color"] for r in typed["b"].collect()] == ["BLUE", "YELLOW", "YELLOW", None, "RED"]


def test_journey_summary_one_row_per_trip(typed):
    assert reports.journey_summary(typed["j"], typed["s"], typed["b"]).count() == 9


def test_station_activity_groups(typed):
    rows = reports.station_activity(typed["j"], typed["s"], typed["b"]).collect()
    assert sum(r["numero_bicicletas"] for r in rows) == 16
    assert len(rows) == 15
    doubles = [r for r in rows if r["numero_bicicletas"] == 2]
    assert len(doubles) == 1
    d = doubles[0]
    assert (d["station_id"], d["zona_horaria"], d["bike_color"], d["activity_type"]) == (1, "Mañana (07-09)", "YELLOW", "Departure")
    assert sum(1 for r in rows if r["station_id"] is None) == 2


def test_sector_activity(typed):
    activity = reports.station_activity(typed["j"], typed["s"], typed["b"])
    rows = reports.sector_activity(activity).collect()
    assert sum(r["numero_bicicletas"] for r in rows) == 7 and len(rows) == 6


def test_top_stations(typed):
    rows = reports.top_stations(typed["j"], typed["s"]).collect()
    assert [(r["station_id"], r["total_activity"]) for r in rows] == [(1, 6), (2, 5), (3, 3), (4, 1)]


def test_rainy_share_and_clear_duration(typed):
    r = reports.rainy_share(typed["j"], typed["w"]).first()
    assert (r["total_journeys"], r["rainy_journeys"]) == (9, 2)
    assert r["percentage_rainy"] == pytest.approx(22.222222, abs=1e-6)
    c = reports.clear_weather_duration(typed["j"], typed["w"]).first()
    assert c["avg_duration_minutes_clear_days"] == pytest.approx(20.0)


def test_rainy_share_without_trips(typed):
    r = reports.rainy_share(typed["j"].limit(0), typed["w"]).first()
    assert (r["total_journeys"], r["rainy_journeys"], r["percentage_rainy"]) == (0, 0, 0.0)


def test_bike_color_usage(typed):
    rows = reports.bike_color_usage(typed["j"], typed["b"]).collect()
    assert [(r["bike_color"], r["journey_count"]) for r in rows] == [("YELLOW", 4), ("BLUE", 2), (None, 1)]


def test_station_stockouts_clamp_after_running_sum(typed):
    rows = reports.station_stockouts(typed["j"], typed["s"]).collect()
    got = sorted(
        (r["station_id"], r["activity_hour"], r["hourly_net_change"], r["cumulative_change"],
         r["simulated_balance_uncapped"], r["simulated_inventory"])
        for r in rows
    )
    assert got == [(1, 7, -3, -3, -1, 0), (1, 10, 1, -2, 0, 0)]
    assert all(r["activity_date"] == dt.date(2011, 1, 31) for r in rows)


def test_quality_checks(typed):
    dup = quality.duplicate_keys(typed["j"], ["journey_id"], include_null=False).collect()
    assert [(r["journey_id"], r["row_count"]) for r in dup] == [(1, 2)]
    assert quality.null_keys(typed["b"], "bike_id").first()["null_count"] == 1
    anomalies = quality.capacity_anomalies(typed["j"], typed["s"]).collect()
    assert [(r["station_id"], r["activity_date"], r["activity_hour"], r["distinct_bikes"], r["capacity"]) for r in anomalies] == [
        (1, dt.date(2011, 1, 31), 7, 3, 2)
    ]


def test_report_page_orders_by_text_date(typed):
    summary = reports.journey_summary(typed["j"], typed["s"], typed["b"])
    rows = reports.report_page(summary, 3).collect()
    assert [r["fecha_inicio"] for r in rows] == ["01/02/2011", "01/02/2011", "31/01/2011"]
    with pytest.raises(ValueError):
        reports.report_page(summary, 0)


def test_headline_metrics(typed):
    j, s, b, w = typed["j"], typed["s"], typed["b"], typed["w"]
    row = reports.headline_metrics(
        reports.top_stations(j, s, 1), reports.bike_color_usage(j, b), reports.rainy_share(j, w), reports.clear_weather_duration(j, w)
    ).first()
    assert row["top_station_name"] == "Alder Row" and row["top_station_activity"] == 6
    assert row["top_color"] == "YELLOW" and row["top_color_journeys"] == 4
    assert row["avg_duration_minutes_clear_days"] == pytest.approx(20.0)
