"""Weather before a trip, relisted stations, demand levels and bike survival, against brute force or results worked out by hand."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from conftest import folder
from dockwise.operators import asof, breaks, linkage
from dockwise.plans import jobs


def test_latest_reading_matches_a_search(spark):
    choice = random.Random(4)
    start = datetime(2011, 3, 1)
    minutes = sorted(choice.sample(range(0, 60 * 24 * 6, 7), 90))
    readings = [(start + timedelta(minutes=m), k) for k, m in enumerate(minutes)] + [(None, 999)]
    events = [(k, start + timedelta(minutes=choice.randrange(-100, 60 * 24 * 6 + 500))) for k in range(600)]
    events += [(1000 + k, when + timedelta(hours=3, minutes=late)) for k, (when, _) in enumerate(readings[:40]) for late in (0, 1)] + [(2000, None)]
    found = asof.latest_reading(
        spark.createDataFrame(events, "number int, at timestamp_ntz"), "at", spark.createDataFrame(readings, "read timestamp_ntz, value int"), "read"
    )
    expected = []
    for number, when in events:
        before = [(read, value) for read, value in readings[:-1] if when and read <= when <= read + timedelta(hours=3)]
        expected.append((number, when, *(max(before) if before else (None, None))))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def metres(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (map(math.radians, place) for place in (a, b))
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))


@pytest.mark.parametrize("latitude, longitude", [(51.5, -0.1), (-0.0005, 179.9995), (89.99, 10.0)])
def test_links_match_all_pairs(spark, latitude, longitude):
    # Made-up listings, crowded around one place: the equator, the date line and a pole are among them.
    choice = random.Random(6)
    names = ["Elm Road", "elm  road ", "Elm Raod", "Elmroad", "Oak Street", "Oak Streets", "Öak Street", "", None]
    turn = lambda x: (x + 180) % 360 - 180
    wide = 0.002 / max(math.cos(math.radians(latitude)), 0.0005)

    def listing(number):
        place = (latitude + choice.uniform(-0.002, 0.002), turn(longitude + choice.uniform(-wide, wide)))
        return (choice.choice([number, number, None]), choice.choice(names), *choice.choice([place, place, place, (0.0, 0.0), (None, 1.0)]))

    old, new = ([listing(k) for k in range(70)] for _ in range(2))
    old += old[:5]
    expected: dict = {}
    plain = lambda name: " ".join(x for x in name.lower().split(" ") if x)
    for a, b in itertools.product(old, new):
        if None not in a and None not in b and plain(a[1]) and plain(b[1]) and a[2] and b[2]:
            apart, changed = metres(a[2:], b[2:]), edits(plain(a[1]), plain(b[1]))
            if apart <= 150 and changed <= 2:
                expected.setdefault((a[0], b[0]), []).append((changed, apart))
    schema = "station_id long, station_name string, latitude double, longitude double"
    found = linkage.link_stations(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {(row.old_station_id, row.new_station_id) for row in found} == set(expected) and expected
    for row in found:
        pairs = expected[row.old_station_id, row.new_station_id]
        assert row.name_edits == min(x for x, _ in pairs) and row.distance_m == pytest.approx(min(x for _, x in pairs), abs=1e-3)


def test_most_stations_are_found_again_without_their_number(spark):
    found = jobs.station_sheet_links(spark, folder("sf0.01")).collect()
    same = sum(row.old_station_id == row.new_station_id for row in found)
    assert same >= 0.9 * len(found) > 50


def test_levels_are_the_cheapest_cuts():
    choice = np.random.default_rng(3)
    for _ in range(60):
        values = choice.integers(0, 4, choice.integers(1, 9)).astype(float)
        values[len(values) // 2 :] += choice.choice([0, 12])
        count = len(values)
        penalty = 3 * (np.mean(np.diff(values) ** 2) / 2 if count > 1 else 0) * math.log(count)
        best = None
        for cuts in itertools.product([False, True], repeat=count - 1):
            parts = np.split(values, [k + 1 for k, cut in enumerate(cuts) if cut])
            cost = (round(sum(((part - part.mean()) ** 2).sum() for part in parts) + penalty * (len(parts) - 1), 6), len(parts))
            best = min(best or cost, cost)
        parts = [values[first : last + 1] for first, last in breaks.level_segments(values)]
        assert sum(map(len, parts)) == count
        assert (round(sum(((part - part.mean()) ** 2).sum() for part in parts) + penalty * (len(parts) - 1), 6), len(parts)) == best


def test_level_shifts_are_dated(spark):
    choice = random.Random(1)
    first = datetime(2011, 4, 1, 9)
    trips = [(1, first + timedelta(days=day)) for day in range(60) for _ in range((30 if 20 <= day < 45 else 10) + choice.randint(-2, 2))]
    trips += [(2, first), (None, first), (1, None)]
    stations = spark.createDataFrame([(1,), (2,), (3,), (1,), (None,)], "station_id long")
    found = breaks.demand_breaks(spark.createDataFrame(trips, "start_station_id long, start_timestamp timestamp_ntz"), stations).collect()
    spans = {number: sorted((row.first_day, row.last_day, row.days) for row in found if row.station_id == number) for number in (1, 2, 3)}
    day = lambda k: date(2011, 4, 1) + timedelta(days=k)
    assert spans[1] == [(day(0), day(19), 20), (day(20), day(44), 25), (day(45), day(59), 15)]
    assert spans[3] == [(day(0), day(59), 60)] and sum(row.days for row in found) == 180


def test_each_folder_has_its_own_station_dimension(spark):
    alone = jobs.station_dimension_upsert(spark, folder("sf0.001")).count()
    jobs.station_dimension_upsert(spark, folder("odd"))
    assert jobs.station_dimension_upsert(spark, folder("sf0.001")).count() == alone


def test_durations_are_predicted_better_than_by_their_mean(spark):
    row = jobs.trip_duration_model(spark, folder("sf0.001")).first()
    assert row.test_trips > 100 and row.rmse < 0.8 * row.baseline_rmse
