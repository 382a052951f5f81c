"""Check that every SQL-expressible query matches DuckDB in column names, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pedalpulse.operators import ordered
from pedalpulse.plans import (
    actions_sql,
    deliveries_sql,
    records_sql,
    sensors_sql,
    stations_sql,
    trips_sql,
    usage_sql,
)
from pedalpulse.plans.catalog import QUERIES
from tests.support.compare import assert_matches_sql
from tests.support.plans import assert_scalable, get_physical_plan, plans_written

SQL_MODULES = (
    actions_sql,
    deliveries_sql,
    records_sql,
    sensors_sql,
    stations_sql,
    trips_sql,
    usage_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}

ORDERED_QUERIES = {
    "action_counts_live_select",
    "action_window_report",
    "hourly_trips",
    "parameterized_select",
    "station_hour_counts",
    "stations_by_name_length",
    "top_routes_report",
    "trips_sorted",
}

PYTHON_UDF_QUERIES = {
    "custom_function_distance",
    "sensor_stream_dedup",
    "trip_terminal_recovery",
}

PROPERTY_TESTED_QUERIES = {
    "action_counts_bounded_state",
    "approx_daily_bikes",
    "approx_duration_quantiles",
    "landmark_demand_forecast",
    "random_columns",
    "rider_type_model",
    "service_areas",
    "stamp_readings",
    "station_rank",
    "station_usage_clusters",
    "synthetic_readings",
    "trip_duration_model",
    "trip_preview",
    "trip_terminal_recovery",
}


@pytest.fixture(scope="module")
def sessions(spark):
    """Create one session per data set, isolating views and stream names for concurrent runs."""
    return {data_set: spark.newSession() for data_set in ("sf0.01", "awkward", "empty")}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(sessions, data_sets, name):
    def check_data_set(data_set):
        session = sessions[data_set]
        data_dir = data_sets[data_set]
        result_df = QUERIES[name](session, data_dir)
        assert_matches_sql(
            result_df, data_dir, STATEMENTS[name], ordered=name in ORDERED_QUERIES
        )
        plans.append(get_physical_plan(result_df))
        assert not session.streams.active

    with plans_written() as plans, ThreadPoolExecutor() as pool:
        futures = {
            data_set: pool.submit(check_data_set, data_set) for data_set in sessions
        }
    for data_set, future in futures.items():
        if error := future.exception():
            error.add_note(f"on the data set {data_set}")
            raise error
    assert_scalable("".join(plans), calls_python=name in PYTHON_UDF_QUERIES)


@pytest.mark.parametrize(
    "name",
    [
        "bike_relocations",
        "melting_door_state",
        "overlapping_bike_rides",
        "rider_type_profile",
        "sensor_state_episodes",
        "sensor_time_in_state",
    ],
)
def test_query_matches_sql_when_hot_keys_are_split(spark, data_sets, monkeypatch, name):
    monkeypatch.setattr(ordered, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(ordered, "PROBE_FRACTION", 1.0)
    result_df = QUERIES[name](spark, data_sets["awkward"])
    assert "_slice" in get_physical_plan(result_df)
    assert_matches_sql(result_df, data_sets["awkward"], STATEMENTS[name])


def test_every_query_has_reference_sql_or_property_test():
    assert set(QUERIES) - set(STATEMENTS) == PROPERTY_TESTED_QUERIES
