"""Physical plan tests: predicate pushdown, column pruning, shuffles and disallowed operators."""

import re

import pytest

from pedalpulse.plans.catalog import QUERIES
from tests.support.compare import assert_matches_sql
from tests.support.plans import (
    assert_scalable,
    get_physical_plan,
    plans_written,
    settings,
)
from tests.test_queries_against_sql import PYTHON_UDF_QUERIES, STATEMENTS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(spark, data_sets):
    return lambda name: get_physical_plan(QUERIES[name](spark, data_sets["sf0.001"]))


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_queries_without_reference_sql_have_scalable_plans(plan, name):
    """Plans of queries with reference SQL are checked in the SQL comparison tests."""
    with plans_written() as plans:
        plans.append(plan(name))
    assert_scalable("".join(plans), calls_python=name in PYTHON_UDF_QUERIES)


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("enrich_trips", 0),
        ("trips_by_station_name", 0),
        ("trips_within_day_span", 0),
        ("sensor_nodes", 0),
        ("trips_per_minute", 1),
        ("sensor_state_episodes", 1),
        ("sensor_time_in_state", 1),
        ("melting_door_state", 1),
    ],
)
def test_number_of_shuffles(plan, name, count):
    assert count_shuffles(plan(name)) == count


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("route_counts", "StringStartsWith(start_date,8/31/2014 )"),
        ("route_counts", "EqualTo(landmark,San Francisco)"),
        ("parameterized_select", "EqualTo(zipcode,won't say)"),
        ("sensor_temperature_stats", "EqualTo(s_type,temp)"),
        ("drop_unmeasured_people", "IsNotNull(age)"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in "".join(re.findall(r"PushedFilters: .*", plan(name)))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("trips_per_minute", "start_date:string,end_date:string"),
        ("landmark_flows", "start_terminal:bigint,end_terminal:bigint"),
        (
            "custom_function_distance",
            "id:bigint,start_terminal:bigint,end_terminal:bigint",
        ),
        (
            "approx_daily_bikes",
            "start_date:string,start_terminal:bigint,bike_num:bigint",
        ),
    ],
)
def test_unused_trip_columns_are_pruned(plan, name, columns):
    assert f"ReadSchema: struct<{columns}>" in plan(name)


@pytest.mark.parametrize(
    "name", ["trips_per_minute", "trips_within_day_span", "daily_top_routes"]
)
def test_each_trip_timestamp_is_parsed_once(plan, name):
    assert plan(name).count("RLIKE") == 2


@pytest.mark.parametrize(
    "name", ["enrich_trips", "busy_slot_stats", "station_reference_audit"]
)
def test_station_joins_respect_broadcast_threshold(spark, data_sets, name):
    with settings(spark, NO_BROADCAST):
        result_df = QUERIES[name](spark, data_sets["awkward"])
        assert "Broadcast" not in get_physical_plan(result_df)
        assert_matches_sql(result_df, data_sets["awkward"], STATEMENTS[name])
