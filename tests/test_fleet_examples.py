"""Test fleet metrics on two-bike examples small enough to verify by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pedalpulse.bikeshare import fleet, quality
from pedalpulse.bikeshare.trips import filter_within_day_span
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.schemas import RAW_STATION, RAW_TRIP
from tests.support.compare import assert_rows, collect_rows

PIER, MILL, FARM = 1, 2, 3
DAY = dt.date(2014, 8, 4)


def make_timestamp(hour, minute=0):
    return dt.datetime.combine(DAY, dt.time(hour, minute))


def make_trip(number, bike_id, start, origin, end, destination):
    return number, 600, start, None, origin, end, None, destination, bike_id, None, None


@pytest.fixture
def trips(spark):
    rows = [
        make_trip(1, 70, "8/4/2014 8:00", PIER, "8/4/2014 8:30", MILL),
        make_trip(2, 71, "8/4/2014 8:10", PIER, "8/4/2014 11:00", MILL),
        make_trip(3, 70, "8/4/2014 8:30", FARM, "8/4/2014 8:45", PIER),
        make_trip(4, 71, "8/4/2014 10:50", MILL, "8/4/2014 10:55", FARM),
    ]
    return create_local_dataframe(spark, rows, RAW_TRIP)


def test_station_change_between_trips_counts_as_relocation(trips):
    assert_rows(fleet.count_relocations(trips.union(trips)), [(MILL, FARM, 1, 1)])


def test_overlap_detection_excludes_back_to_back_rides(trips):
    overlaps_df = quality.find_overlapping_rides(trips.union(trips))
    assert_rows(
        overlaps_df,
        [(71, 4, make_timestamp(10, 50), make_timestamp(10, 55), make_timestamp(11))],
    )


def test_concurrency_counts_long_ride_in_every_hour_before_its_end(trips):
    assert_rows(
        fleet.compute_hourly_peak_concurrency(trips),
        [(make_timestamp(8), 2), (make_timestamp(9), 1), (make_timestamp(10), 2)],
    )


def test_multi_day_ride_overlaps_nested_rides_and_counts_in_every_hour(spark):
    rows = [
        make_trip(1, 70, "8/4/2014 8:00", PIER, "8/8/2014 8:00", MILL),
        make_trip(2, 70, "8/4/2014 9:10", PIER, "8/4/2014 9:20", MILL),
    ]
    trips_df = create_local_dataframe(spark, rows, RAW_TRIP)
    end_time = make_timestamp(8) + dt.timedelta(days=4)
    assert_rows(
        quality.find_overlapping_rides(trips_df),
        [(70, 2, make_timestamp(9, 10), make_timestamp(9, 20), end_time)],
    )
    expected = [
        (make_timestamp(8) + dt.timedelta(hours=n), 2 if n == 1 else 1)
        for n in range(96)
    ]
    assert_rows(fleet.compute_hourly_peak_concurrency(trips_df), expected)


def test_redelivered_rides_are_deduplicated(spark, trips):
    stations_df = create_local_dataframe(spark, [], RAW_STATION)
    duplicated_df = trips.union(trips).union(
        trips.withColumn("zipcode", F.lit("corrected"))
    )
    assert_rows(
        fleet.compute_hourly_peak_concurrency(duplicated_df),
        collect_rows(fleet.compute_hourly_peak_concurrency(trips)),
    )
    assert_rows(
        fleet.compute_dock_requirements(duplicated_df, stations_df),
        collect_rows(fleet.compute_dock_requirements(trips, stations_df)),
    )


def test_rides_with_null_id_are_deduplicated_by_content(spark):
    rows = [
        make_trip(None, None, "8/4/2014 8:00", PIER, "8/4/2014 8:30", end)
        for end in (MILL, FARM)
    ]
    duplicated_df = create_local_dataframe(spark, rows * 2, RAW_TRIP)
    assert_rows(
        fleet.compute_hourly_peak_concurrency(duplicated_df), [(make_timestamp(8), 2)]
    )


def test_dock_requirements_cover_daily_inventory_range(spark, trips):
    station_rows = [
        (terminal, None, None, None, 1, None, None) for terminal in (PIER, MILL)
    ]
    result_df = fleet.compute_dock_requirements(
        trips, create_local_dataframe(spark, station_rows, RAW_STATION)
    )
    assert_rows(
        result_df,
        [(PIER, DAY, 2, 2, True), (MILL, DAY, 0, 1, False), (FARM, DAY, 1, 1, None)],
    )


def test_day_span_uses_calendar_days_not_elapsed_hours(spark):
    rows = [
        make_trip(1, 70, "8/4/2014 0:30", PIER, "8/6/2014 23:30", MILL),
        make_trip(2, 70, "8/4/2014 23:30", PIER, "8/7/2014 0:30", MILL),
        make_trip(3, 70, "8/9/2014 8:00", PIER, "8/4/2014 8:00", MILL),
        make_trip(4, 70, "8/4/2014 8:00", PIER, None, MILL),
    ]
    assert_rows(
        filter_within_day_span(create_local_dataframe(spark, rows, RAW_TRIP)).select(
            "id"
        ),
        [(1,), (3,)],
    )
