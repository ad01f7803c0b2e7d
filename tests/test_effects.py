"""Expected counts add up to the counted ones, and planted effects are found again."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from conftest import folder
from dockwise.operators import effects
from dockwise.plans import jobs


def _sums(level, values):
    return np.bincount(level, values)


def test_factors_give_back_a_planted_product():
    random = np.random.default_rng(2)
    levels = [random.integers(0, n, 4000) for n in (24, 12, 4)]
    planted = [random.uniform(0.2, 3, n) for n in (24, 12, 4)]
    counts = np.prod([f[level] for f, level in zip(planted, levels)], axis=0)
    found = effects.balanced_factors(levels, [_sums(level, counts) for level in levels])
    for own, true in zip(found, planted):
        assert np.exp(own - own[0]) == pytest.approx(true / true[0], rel=1e-7)


def test_factors_reach_sums_that_hold_only_in_the_limit():
    # The only cell of the third factor's level 1 takes all of row 0, so row 0's other cells go to 0.
    rows, columns = np.repeat([0, 1, 2], 3), np.tile([0, 1, 2], 3)
    third = (np.arange(9) == 0).astype(int)
    counts = np.array([4, 0, 0, 2, 1, 5, 3, 3, 1])
    levels = [rows, columns, third]
    found = effects.balanced_factors(levels, [_sums(level, counts) for level in levels])
    expected = np.exp(sum(f[level] for f, level in zip(found, levels)))
    for level in levels:
        assert _sums(level, expected) == pytest.approx(_sums(level, counts), abs=1e-6)
    assert expected[:3] == pytest.approx([4, 0, 0], abs=1e-6)


def test_levels_without_counts_expect_none():
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    found = effects.balanced_factors(levels, [np.array([3, 0]), np.array([1, 2])])
    assert np.exp(found[0])[1] == 0
    assert np.isneginf(effects.balanced_factors(levels, [np.zeros(2), np.zeros(2)])[0]).all()


def _hours(spark, rows):
    """Made-up readings and trips: (day, hour, weather code, working day, trips)."""
    weather = spark.createDataFrame(
        [(f"2011-0{1 + day // 28}-{1 + day % 28:02}", hour, code, working) for day, hour, code, working, _ in rows],
        "day string, weather_hour int, weather_code int, is_workingday boolean",
    ).selectExpr("CAST(day AS DATE) AS weather_date", "weather_hour", "weather_code", "is_workingday")
    trips = spark.createDataFrame(
        [(f"2011-0{1 + day // 28}-{1 + day % 28:02} {hour:02}:05:00",) for day, hour, _, _, count in rows for _ in range(count)], "at string"
    ).selectExpr("CAST(at AS TIMESTAMP_NTZ) AS start_timestamp")
    return trips, weather


def test_weather_effects_are_told_from_the_hour_and_season(spark):
    # Rain falls mostly in the busy hours of the busy month, which hides that it halves the trips.
    rows = []
    for day in range(56):
        for hour in (3, 8, 17):
            code = 3 if (day * 7 + hour) % (3 if day < 28 or hour == 3 else 2) == 0 else 1
            rows.append((day, hour, code, day % 7 < 5, (2 if day < 28 else 6) * (1 if hour == 3 else 4) * (2 if code == 1 else 1)))
    trips, weather = _hours(spark, rows)
    found = {r["weather_code"]: r for r in effects.weather_effect(trips, weather.unionAll(weather)).collect()}
    assert found[3]["relative_demand"] == pytest.approx(0.5, rel=1e-6) and found[1]["relative_demand"] == 1
    assert found[3]["hours"] == sum(code == 3 for _, _, code, _, _ in rows)
    assert found[3]["trips"] == sum(count for _, _, code, _, count in rows if code == 3)


def test_weather_effect_without_clear_hours_or_rows(spark):
    trips, weather = _hours(spark, [(0, 8, 2, True, 3), (0, 9, 3, True, 1)])
    assert [r["relative_demand"] for r in effects.weather_effect(trips, weather).collect()] == [None, None]
    assert effects.weather_effect(trips.limit(0), weather).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_expected_flows_keep_every_sum(spark, scale):
    rows = jobs.expected_route_flows(spark, folder(scale)).collect()
    assert len({(r["start_station_id"], r["end_station_id"]) for r in rows}) == len(rows) > 0
    for by in ("start_station_id", "end_station_id", "band"):
        counted, expected = Counter(), Counter()
        for r in rows:
            counted[r[by]] += r["trips"]
            expected[r[by]] += r["expected"]
        assert all(expected[k] == pytest.approx(counted[k], abs=1e-6) for k in counted)
    assert all((r["band"] == 0) == (r["start_station_id"] == r["end_station_id"]) for r in rows)


def test_no_trips_expect_no_flows(spark):
    trips = spark.createDataFrame([], "start_station_id long, end_station_id long")
    positions = spark.createDataFrame([(1, 51.5, 0.0)], "station_id long, latitude double, longitude double")
    assert effects.expected_route_flows(trips, positions).collect() == []
