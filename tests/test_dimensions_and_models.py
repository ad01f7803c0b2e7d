"""Sheet comparison and merges, and the held-out accuracy of the models."""

from __future__ import annotations

import os

import pytest

from conftest import folder
from dockwise.operators import dimensions
from dockwise.operators.clean import clean_stations
from dockwise.plans.inputs import TypedInputs
from dockwise.schemas import STATION_FIELDS, STATION_SHEET_FILE
from dockwise.sources import delimited


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(spark, request):
    return TypedInputs(spark, folder(request.param))


def _new_stations(t):
    return clean_stations(delimited.parse_quoted_lines(t.raw.sheet_lines, STATION_SHEET_FILE, STATION_FIELDS))


def test_sheet_changes_classification(inputs):
    old, new = inputs.stations.collect(), _new_stations(inputs).collect()
    def group(rows):
        g = {}
        for r in rows:
            g.setdefault(r["station_id"], []).append(r)
        return g
    go, gn = group(old), group(new)
    expected = {}
    for k in set(go) | set(gn):
        o, n = go.get(k, []), gn.get(k, [])
        if k is None or len(o) > 1 or len(n) > 1:
            expected[k] = "ambiguous"
        elif not n:
            expected[k] = "removed"
        elif not o:
            expected[k] = "added"
        elif (o[0]["capacity"], o[0]["station_name"], o[0]["sector"]) != (n[0]["capacity"], n[0]["station_name"], n[0]["sector"]):
            expected[k] = "changed"
    got = dimensions.sheet_changes(
        inputs.stations, _new_stations(inputs), "station_id", ["capacity", "station_name", "sector"],
        {"capacity": "capacity", "station_name": "name"},
    )
    assert {r["station_id"]: r["change"] for r in got.collect()} == expected
    assert got.columns == ["station_id", "change", "old_capacity", "new_capacity", "old_name", "new_name"]


def test_upsert_is_idempotent(inputs):
    sheet = _new_stations(inputs)
    once = dimensions.upsert_dimension(inputs.stations, sheet, "station_id")
    twice = dimensions.upsert_dimension(once, sheet, "station_id")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    sheet_ids = {r["station_id"] for r in sheet.collect() if r["station_id"] is not None}
    for r in once.collect():
        assert r["active"] == (r["station_id"] in sheet_ids)
