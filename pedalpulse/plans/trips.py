"""Queries that select, validate or sort individual trips."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse.bikeshare import quality, trips
from pedalpulse.bikeshare.recovery import recover_terminals
from pedalpulse.functions.geo import EARTH_RADIUS_M
from pedalpulse.functions.times import utc_day, utc_hour
from pedalpulse.functions.user_defined import register_sql_udf, vectorized_function
from pedalpulse.jobs.bikeshare import start_overlong_alerts
from pedalpulse.operators.aggregates import count_distinct_values
from pedalpulse.operators.cleaning import Repair
from pedalpulse.operators.ordered import add_row_numbers
from pedalpulse.operators.selection import Condition, preview, select
from pedalpulse.plans.defaults import TRAINING_CUTOFF
from pedalpulse.schemas import RAW_TRIP
from pedalpulse.sources.tables import read_table, read_tables, table_path
from pedalpulse.streaming.replay import run_over_table


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join trips to their start and end stations by terminal id; unmatched ids give nulls."""
    return trips.join_stations_by_id(*read_tables(spark, data_dir, "trips", "stations"))


def trips_by_station_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join trips to their start and end stations by name, dropping unmatched trips."""
    return trips.join_stations_by_name(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def trips_within_day_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start day, hour and span of trips ending at most two calendar days later."""
    start_time = F.col("start_date")
    return trips.filter_within_day_span(read_table(spark, data_dir, "trips")).select(
        "id",
        "start_date",
        "end_date",
        utc_day(start_time).alias("start_day"),
        utc_hour(start_time).alias("start_hour"),
        trips.day_span().alias("day_span"),
    )


def round_trips(
    spark: SparkSession, data_dir: str, station: str | None = None
) -> DataFrame:
    """Return trips with the same start and end station name."""
    return trips.find_same_station_trips(read_table(spark, data_dir, "trips"), station)


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips failing each data quality check that downstream analyses depend on."""
    return quality.count_failed_checks(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def station_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminal ids and station names in trips that do not match the stations table."""
    return quality.find_station_mismatches(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def overlapping_bike_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides that start before an earlier ride on the same bike has ended."""
    return quality.find_overlapping_rides(read_table(spark, data_dir, "trips"))


def overlong_ride_alerts(
    spark: SparkSession, data_dir: str, factor: float = 5
) -> DataFrame:
    """Stream post-cutoff trips, alerting on durations over ``factor`` times the past median."""
    path = table_path(data_dir, "trips")
    start_query = partial(
        start_overlong_alerts, history=path, factor=factor, since=TRAINING_CUTOFF
    )
    return run_over_table(spark, path, start_query)


def trip_terminal_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing or unknown terminal ids from the trips' station names."""
    return recover_terminals(*read_tables(spark, data_dir, "trips", "stations"))


def distinct_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct start station names."""
    return read_table(spark, data_dir, "trips").select("start_station").distinct()


def trip_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of ids, start stations, bikes, zip codes and full trip rows."""
    columns_by_metric = {
        "id_count": ["id"],
        "station_count": ["start_station"],
        "bike_count": ["bike_num"],
        "zipcode_count": ["zipcode"],
        "trip_count": RAW_TRIP.names,
    }
    return count_distinct_values(
        read_table(spark, data_dir, "trips"), columns_by_metric
    )


def parameterized_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides of ten minutes or more whose rider declined to give a zip code."""
    return select(
        read_table(spark, data_dir, "trips"),
        columns=["id", "duration", "zipcode"],
        where=[
            Condition("zipcode", "=", "won't say"),
            Condition("duration", ">=", 600),
        ],
        order_by=["duration", "id"],
    )


def trips_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all trips, ordered by start terminal, descending duration and id."""
    trips_df = read_table(spark, data_dir, "trips").select(
        "start_terminal", "duration", "id"
    )
    return add_row_numbers(trips_df, ["start_terminal", F.desc("duration"), "id"])


def trip_preview(
    spark: SparkSession, data_dir: str, count: int = 20, shorten: bool = True
) -> DataFrame:
    """Print and return a preview of up to ``count`` trips."""
    trips_df = read_table(spark, data_dir, "trips").select(*RAW_TRIP.names)
    return preview(trips_df, count, shorten=shorten)


def fill_trip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in every string column of the trips table with ``UNKNOWN``."""
    trips_df = read_table(spark, data_dir, "trips").select(*RAW_TRIP.names)
    return Repair(text_default="UNKNOWN").apply(trips_df)


def custom_function_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's haversine distance in metres with a vectorized Python UDF."""

    # Nested functions are serialized by value, so executors do not need this package installed.
    def haversine_distance(*coords_deg: np.ndarray) -> np.ndarray:
        masked_coords = np.where(np.isinf(coords_deg), np.nan, coords_deg)
        from_lat, from_lon, to_lat, to_lon = np.radians(masked_coords)
        lat_term = np.sin((to_lat - from_lat) / 2)
        lon_term = np.sin((to_lon - from_lon) / 2)
        haversine = lat_term**2 + np.cos(from_lat) * np.cos(to_lat) * lon_term**2
        return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(0, 1)))

    distance_udf = vectorized_function(haversine_distance, "double")
    enriched_df = enrich_trips(spark, data_dir)
    return enriched_df.select(
        "id", distance_udf(*trips.COORDINATE_COLUMNS).alias("distance_m")
    )


def named_function_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square each trip's duration by calling a registered SQL UDF by name."""
    register_sql_udf(spark, "square", {"x": "bigint"}, "bigint", "x * x")
    squared = F.call_function("square", F.col("duration")).alias("duration_squared")
    return read_table(spark, data_dir, "trips").select("id", "duration", squared)
