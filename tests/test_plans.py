"""Physical plans and the whole batch job."""

from __future__ import annotations

import pytest

from conftest import folder
from dockwise.operators.clean import clean_journeys
from dockwise.operators.movements import trip_movements
from dockwise.plans import jobs, reports, star_schema
from dockwise.plans.inputs import TypedInputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark):
    return TypedInputs(spark, folder("sf0.001"))


def test_movements_scan_the_trips_once(inputs):
    plan = _plan(trip_movements(inputs.trips))
    assert plan.count("FileScan parquet") == 1
    assert "Generate" in plan


def test_reports_use_no_python(inputs):
    for df in (
        reports.station_activity(inputs.trips, inputs.stations, inputs.bikes),
        reports.top_stations(inputs.trips, inputs.stations),
        reports.station_stockouts(inputs.trips, inputs.stations),
        reports.rainy_share(inputs.trips, inputs.weather),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_stations_is_top_k_with_pruned_scan(inputs):
    df = reports.top_stations(inputs.trips, inputs.stations)
    df.collect()
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    # Only the two station columns of the trip table are read.
    assert "ReadSchema: struct<end_station_id:string,start_station_id:string>" in plan


def test_dimension_joins_are_broadcast(inputs):
    df = reports.station_activity(inputs.trips, inputs.stations, inputs.bikes)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_surrogate_key_is_dense_and_independent_of_partitioning(spark, inputs):
    raw = inputs.raw.journeys
    for parts in (1, 3, 8):
        keys = sorted(r[0] for r in clean_journeys(raw.repartition(parts)).select("trip_sk").collect())
        assert keys == list(range(1, raw.count() + 1))


def test_rebuild_after_failure_matches_clean_run(spark):
    star_schema.build_star_schema(spark, folder("sf0.001"))
    clean = set(star_schema.table_fingerprints(spark).collect())
    assert {r["table_name"] for r in clean} == set(star_schema.STAR_TABLES)
    star_schema.build_star_schema(spark, folder("odd"))  # other content in between
    assert set(star_schema.table_fingerprints(spark).collect()) != clean
    assert set(star_schema.rebuild_after_failure(spark, folder("sf0.001")).collect()) == clean


def test_a_resumed_build_keeps_its_finished_tables(spark):
    def versions():
        return {name: spark.table(f"processed.{name}").inputFiles() for name in star_schema.STAR_TABLES}

    star_schema.build_star_schema(spark, folder("sf0.001"))
    with pytest.raises(star_schema.StopRequested):
        star_schema.build_star_schema(spark, folder("sf0.001"), "fact_weather", build="monday")
    stopped = versions()
    star_schema.build_star_schema(spark, folder("sf0.001"), build="monday")
    resumed = versions()
    kept = {name for name in resumed if resumed[name] == stopped[name]}
    assert kept == {"fact_journeys", "fact_weather"}


def test_published_tables_and_views(spark):
    jobs.build_star_schema(spark, folder("sf0.001")).collect()
    for view in ("journeys_to_stations_view", "station_activity", "top_ten_stations", "rainy_percentage", "avg_journey_sunny", "bike_color"):
        assert spark.table(view).count() > 0
    comments = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE TABLE processed.fact_journeys").collect()}
    assert "trip_sk" in comments
    jobs.clean_journeys(spark, folder("sf0.001"))
    comments = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE TABLE processed.fact_journeys").collect()}
    assert comments["journey_id"] and "not unique" in comments["journey_id"]


def test_reports_from_published_tables_match_raw(spark):
    from dockwise.plans.inputs import PublishedInputs

    jobs.build_star_schema(spark, folder("sf0.001")).collect()
    raw, published = TypedInputs(spark, folder("sf0.001")), PublishedInputs(spark)
    for make in (
        lambda t: reports.station_activity(t.trips, t.stations, t.bikes),
        lambda t: reports.rainy_share(t.trips, t.weather),
        lambda t: reports.top_stations(t.trips, t.stations),
    ):
        assert sorted(map(tuple, make(raw).collect()), key=str) == sorted(map(tuple, make(published).collect()), key=str)
