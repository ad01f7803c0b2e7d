"""Geography, sketches and graph measures against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import folder
from dockwise.operators import geo, graph, sketches
from dockwise.plans.inputs import TypedInputs

R = 6_371_000.0


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(spark, request):
    return TypedInputs(spark, folder(request.param))


def test_nearest_neighbour_is_exact(inputs):
    pos = {r["station_id"]: (r["latitude"], r["longitude"]) for r in geo.station_positions(inputs.stations).collect()}
    expected = {}
    for a, pa in pos.items():
        best = min(((_hav(pa, pb), b) for b, pb in pos.items() if b != a), default=None)
        if best:
            expected[a] = (best[1], best[0])
    got = {r["station_id"]: (r["nearest_id"], r["distance_m"]) for r in geo.nearest_neighbours(geo.station_positions(inputs.stations)).collect()}
    assert got.keys() == expected.keys()
    for k, (nid, d) in expected.items():
        assert got[k][0] == nid and got[k][1] == pytest.approx(d, rel=1e-9)


def test_nearest_neighbour_far_apart(spark):
    # Made-up positions: two close stations and one far away, which needs the coarser grids.
    pos = spark.createDataFrame([(1, 51.5, -0.1), (2, 51.5001, -0.1), (3, -33.9, 151.2)], "station_id long, latitude double, longitude double")
    got = {r["station_id"]: r["nearest_id"] for r in geo.nearest_neighbours(pos).collect()}
    assert got == {1: 2, 2: 1, 3: 2}


def test_speed_outliers(inputs):
    pos = {r["station_id"]: (r["latitude"], r["longitude"]) for r in geo.station_positions(inputs.stations).collect()}
    expected = 0
    for r in inputs.trips.collect():
        s, e, secs = r["start_station_id"], r["end_station_id"], r["journey_duration_seconds"]
        if s in pos and e in pos and secs is not None and secs > 0 and _hav(pos[s], pos[e]) / secs * 3.6 > 30:
            expected += 1
    assert geo.trip_speed_outliers(inputs.trips, geo.station_positions(inputs.stations)).count() == expected


def test_distinct_estimate_within_five_percent(inputs):
    exact = {}
    for r in inputs.trips.collect():
        if r["start_station_id"] is not None and r["bike_id"] is not None:
            exact.setdefault(r["start_station_id"], set()).add(r["bike_id"])
    got = {r["start_station_id"]: r["approx_distinct"] for r in sketches.approx_distinct_per_key(inputs.trips, "start_station_id", "bike_id").collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_quantiles_within_rank_tolerance(inputs):
    values = {}
    for r in inputs.trips.collect():
        if r["start_station_id"] is not None and r["journey_duration_minutes"] is not None:
            values.setdefault(r["start_station_id"], []).append(r["journey_duration_minutes"])
    got = {r["start_station_id"]: r for r in sketches.approx_quantiles_per_key(inputs.trips, "start_station_id", "journey_duration_minutes").collect()}
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[k][col]]
            assert ranks and any(abs(rk - q * n) <= tol for rk in ranks) or any(
                q * n - tol <= rk <= q * n + tol for rk in range(min(ranks), max(ranks) + 1)
            )


def test_heavy_hitters_bounds(inputs):
    counts, n = {}, 0
    for r in inputs.trips.collect():
        if r["start_station_id"] is not None and r["end_station_id"] is not None:
            key = (r["start_station_id"], r["end_station_id"])
            counts[key] = counts.get(key, 0) + 1
            n += 1
    got = {(r["start_station_id"], r["end_station_id"]): r["approx_count"] for r in sketches.heavy_hitters(inputs.trips, ["start_station_id", "end_station_id"]).collect()}
    for key, c in counts.items():
        if c >= 0.006 * n:
            assert key in got
        if c < 0.004 * n:
            assert key not in got
    for key, c in got.items():
        assert abs(c - counts[key]) <= 0.001 * n


def test_flow_rank_matches_power_iteration(spark):
    # Made-up network with a dangling station (4 receives trips, sends none) and a self-loop.
    edges = spark.createDataFrame(
        [(1, 2, 5), (2, 1, 3), (2, 3, 2), (3, 1, 1), (3, 4, 4), (1, 1, 2)], "src long, dst long, w long"
    )
    got = {r["station_id"]: r["score"] for r in graph.flow_rank(edges).collect()}
    nodes = [1, 2, 3, 4]
    idx = {v: i for i, v in enumerate(nodes)}
    out = {}
    for s, d, w in edges.collect():
        out.setdefault(s, {}).setdefault(d, 0)
        out[s][d] += w
    r = np.full(4, 0.25)
    for _ in range(500):
        new = np.full(4, 0.15 / 4)
        dangling = sum(r[idx[v]] for v in nodes if v not in out)
        new += 0.85 * dangling / 4
        for s, ds in out.items():
            tot = sum(ds.values())
            for d, w in ds.items():
                new[idx[d]] += 0.85 * r[idx[s]] * w / tot
        r = new
    for v in nodes:
        assert got[v] == pytest.approx(r[idx[v]], rel=1e-7)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_communities_match_union_find(inputs):
    edges = graph.route_edges(inputs.trips)
    rows = edges.collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    pair = {}
    for s, d, w in rows:
        find(s), find(d)
        if s != d:
            key = (min(s, d), max(s, d))
            pair[key] = pair.get(key, 0) + w
    for (a, b), w in pair.items():
        if w >= 5:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r["station_id"]: (r["community"], r["size"]) for r in graph.connected_parts(edges).collect()}
    assert got == expected
