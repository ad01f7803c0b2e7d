"""Invariants of the planning outputs that have no single right answer."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import folder
from dockwise.operators import geo, rebalancing
from dockwise.operators.movements import trip_movements
from dockwise.plans.analytics import stations_listed_once
from dockwise.plans.inputs import TypedInputs


@pytest.fixture(scope="module")
def t(spark):
    return TypedInputs(spark, folder("sf0.001"))


def test_rebalancing_moves_restore_the_target(t):
    plan = rebalancing.rebalancing_plan(t.trips, t.stations).collect()
    # Expected surplus per (day, station): end-of-day stock minus the half-full target.
    listed = {r["station_id"]: r["capacity"] for r in stations_listed_once(t.stations).collect() if r["capacity"]}
    moves = trip_movements(t.trips, carry=()).where(F.col("station_id").isNotNull() & F.col("activity_timestamp").isNotNull())
    net = {}
    for r in moves.groupBy("station_id", F.col("activity_timestamp").cast("date").alias("day")).agg(F.sum("bike_change").alias("n")).collect():
        if r["station_id"] in listed:
            cap = listed[r["station_id"]]
            target = round(cap * 0.5 + 1e-9) if cap % 2 else cap // 2
            end = max(0, min(cap, target + r["n"]))
            if end != target:
                net[(r["day"], r["station_id"])] = end - target
    given, taken = {}, {}
    for r in plan:
        day = r["plan_date"].toordinal() - 1
        if r["from_station"] is not None:
            given[(day, r["from_station"])] = given.get((day, r["from_station"]), 0) + r["bikes"]
        if r["to_station"] is not None:
            taken[(day, r["to_station"])] = taken.get((day, r["to_station"]), 0) + r["bikes"]
    expected_give = {(d.toordinal(), s): v for (d, s), v in net.items() if v > 0}
    expected_take = {(d.toordinal(), s): -v for (d, s), v in net.items() if v < 0}
    assert given == expected_give
    assert taken == expected_take


def _least_cost(cost, spare, missing):
    """The least total cost over all ways to pair single units."""
    givers, takers = np.repeat(np.arange(len(spare)), spare), np.repeat(np.arange(len(missing)), missing)
    if len(givers) > len(takers):
        return _least_cost(cost.T, missing, spare)
    return min(sum(cost[g, t] for g, t in zip(givers, chosen)) for chosen in permutations(takers, len(givers)))


def test_moves_cost_no_more_than_the_best_pairing():
    random = np.random.default_rng(1)
    for _ in range(150):
        spare, missing = (random.integers(1, 4, random.integers(1, 4)) for _ in range(2))
        if max(spare.sum(), missing.sum()) > 6:
            continue
        cost = random.integers(0, 9, (len(spare), len(missing))).astype(float)
        moves = rebalancing.least_cost_moves(cost, spare, missing)
        assert (moves >= 0).all()
        assert moves[:-1].sum(axis=1).tolist() == spare.tolist() and moves[:, :-1].sum(axis=0).tolist() == missing.tolist()
        assert (moves[:-1, :-1] * cost).sum() == _least_cost(cost, spare, missing)


def test_vans_take_the_short_way(spark):
    # Made up: two stations with a bike too many, each beside one that lacks a bike, listed crosswise from north to south.
    stations = spark.createDataFrame(
        [(1, 10, 51.4, 0.0, "a"), (2, 10, 51.1, 0.0, "b"), (3, 10, 51.2, 0.0, "a"), (4, 10, 51.5, 0.0, "b"), (5, 10, None, None, "c")],
        "station_id long, capacity long, latitude double, longitude double, sector string",
    )
    trips = spark.sql(
        "SELECT start AS start_station_id, end AS end_station_id, 1L AS bike_id, timestamp_ntz'2011-01-01 09:00:00' AS start_timestamp, "
        "timestamp_ntz'2011-01-01 09:20:00' AS end_timestamp FROM VALUES (3L, 1L), (4L, 2L), (5L, 99L) AS v(start, end)"
    )
    rows = rebalancing.rebalancing_plan(trips, stations).collect()
    assert {(r["from_station"], r["to_station"], r["bikes"], r["sector"]) for r in rows} == {(1, 4, 1, "a"), (2, 3, 1, "b"), (None, 5, 1, "c")}
    assert all((r["distance_m"] is None) == (r["from_station"] is None) for r in rows)


def test_every_positioned_station_gets_a_zone(spark, t):
    positions = geo.station_positions(t.stations)
    zones = geo.station_zones(positions, zones=5).collect()
    assert len(zones) == positions.count()
    assert {r["zone"] for r in zones} <= set(range(5))
    assert all(r["distance_to_centre_m"] >= 0 for r in zones)


def test_no_spare_bike_is_left_while_one_is_missing(t):
    sides = {}
    for r in rebalancing.rebalancing_plan(t.trips, t.stations).where("from_station is null or to_station is null").collect():
        sides.setdefault(r["plan_date"], set()).add("missing" if r["from_station"] is None else "spare")
    assert sides and all(len(side) == 1 for side in sides.values())
