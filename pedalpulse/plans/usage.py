"""Bike-share network usage queries."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pedalpulse.bikeshare import demand, fleet, routes
from pedalpulse.jobs.bikeshare import start_landmark_demand
from pedalpulse.plans.defaults import FESTIVAL_DAY, MAIN_LANDMARK
from pedalpulse.sources.tables import read_table, read_tables, table_path
from pedalpulse.streaming.replay import run_over_table


def trips_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per start minute."""
    return demand.count_trips_per_minute(read_table(spark, data_dir, "trips"))


def minute_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips per minute with count, mean, standard deviation, min and max."""
    return demand.summarize_trips_per_minute(read_table(spark, data_dir, "trips"))


def busy_slot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip counts for minutes in which at least three trips start in one landmark."""
    return demand.summarize_busy_minutes(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def station_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per start station and hour of the day, busiest first."""
    return demand.count_trips_per_station_hour(read_table(spark, data_dir, "trips"))


def rider_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip start times and durations between subscribers and casual customers."""
    return demand.summarize_rider_types(read_table(spark, data_dir, "trips"))


def landmark_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per start landmark and hour with a streaming query."""
    start_query = partial(
        start_landmark_demand, stations=table_path(data_dir, "stations")
    )
    return run_over_table(spark, table_path(data_dir, "trips"), start_query)


def hourly_trips(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = FESTIVAL_DAY,
    landmark: str = MAIN_LANDMARK,
) -> DataFrame:
    """Count trips per hour within ``landmark`` on ``day``, latest hour first."""
    return routes.count_trips_per_hour(
        *read_tables(spark, data_dir, "trips", "stations"), day, landmark
    )


def route_counts(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = FESTIVAL_DAY,
    landmark: str = MAIN_LANDMARK,
) -> DataFrame:
    """Count trips per route within ``landmark`` on ``day``."""
    return routes.count_trips_per_route(
        *read_tables(spark, data_dir, "trips", "stations"), day, landmark
    )


def trip_stage_counts(
    spark: SparkSession, data_dir: str, hold_pieces: int | None = None
) -> DataFrame:
    """Count the rows remaining at each stage of the route analysis."""
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    return routes.count_rows_per_stage(
        trips, stations, FESTIVAL_DAY, MAIN_LANDMARK, hold_pieces
    )


def daily_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest routes per day and landmark."""
    return routes.rank_top_routes_per_day(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def landmark_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and mean distance within and between landmarks."""
    return routes.count_trips_between_landmarks(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily net bike flow and dock utilization per station."""
    return fleet.compute_daily_balance(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def bike_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count, total ride time and total distance per bike."""
    return fleet.compute_bike_mileage(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike relocations per origin and destination station."""
    return fleet.count_relocations(read_table(spark, data_dir, "trips"))


def station_dock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and docks each station needs to operate for a day without rebalancing."""
    return fleet.compute_dock_requirements(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def peak_rides_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent rides per hour."""
    return fleet.compute_hourly_peak_concurrency(read_table(spark, data_dir, "trips"))
