"""Trip demand by start time and location.

Only trips within the maximum day span are counted. Rows are not deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.bikeshare.stations import (
    get_unambiguous_stations,
    count_landmark_listings,
)
from pedalpulse.bikeshare.trips import join_route_endpoints, filter_within_day_span
from pedalpulse.functions.times import HOUR, floor_time, is_weekend, utc_hour
from pedalpulse.operators.aggregates import weighted_median
from pedalpulse.operators.columns import prefix_columns
from pedalpulse.storage import materialize
from pedalpulse.storage import materialize


def count_trips_per_minute(trips: DataFrame) -> DataFrame:
    """Count trips per ``start_minute``, omitting minutes without trips."""
    minute = F.col("start_date").alias("start_minute")
    return (
        filter_within_day_span(trips)
        .groupBy(minute)
        .agg(F.count("*").alias("trip_count"))
    )


def summarize_trips_per_minute(trips: DataFrame) -> DataFrame:
    """Summarise :func:`count_trips_per_minute` in one row, with the sample standard deviation."""
    return count_trips_per_minute(trips).agg(
        F.count("*").alias("minute_count"),
        F.avg("trip_count").alias("mean_trips"),
        F.stddev_samp("trip_count").alias("stddev_trips"),
        F.min("trip_count").alias("min_trips"),
        F.max("trip_count").alias("max_trips"),
    )


def find_busy_minutes(
    trips: DataFrame, stations: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Find the minutes in which at least ``min_trips`` trips start in the same landmark.

    A trip counts once per combination of matching start and end station rows. Trips from unlisted
    stations are grouped under a null landmark.
    """
    joined = join_route_endpoints(
        filter_within_day_span(trips), count_landmark_listings(stations)
    )
    fanout = F.coalesce("start_listings", F.lit(1)) * F.coalesce(
        "end_listings", F.lit(1)
    )
    return (
        joined.groupBy("start_landmark", F.col("start_date").alias("start_minute"))
        .agg(F.sum(fanout).alias("trip_count"))
        .where(F.col("trip_count") >= min_trips)
    )


def summarize_busy_minutes(
    trips: DataFrame, stations: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Return the maximum, minimum and mean trip count of :func:`find_busy_minutes` in one row."""
    return find_busy_minutes(trips, stations, min_trips).agg(
        F.max("trip_count").alias("max_trips"),
        F.min("trip_count").alias("min_trips"),
        F.avg("trip_count").alias("mean_trips"),
    )


def count_trips_per_station_hour(trips: DataFrame) -> DataFrame:
    """Count trips per recorded station name and hour of the day, busiest first."""
    return (
        filter_within_day_span(trips)
        .groupBy("start_station", utc_hour(F.col("start_date")).alias("start_hour"))
        .agg(F.count("*").alias("trip_count"))
        .orderBy(F.desc("trip_count"), "start_station", "start_hour")
    )


def count_trips_per_landmark_hour(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count batch or streaming trips per hour and start landmark (null for unknown stations)."""
    start_stations = prefix_columns(
        get_unambiguous_stations(stations).select("id", "landmark"), "start_"
    )
    if trips.isStreaming:
        # Materialize the station lookup to avoid recomputing it in every micro-batch.
        start_stations = materialize(start_stations, "known-stations")
    return (
        filter_within_day_span(trips)
        .join(start_stations, F.col("start_terminal") == F.col("start_id"), "left")
        .groupBy(
            "start_landmark", floor_time(F.col("start_date"), HOUR).alias("hour_start")
        )
        .agg(F.count("*").alias("trip_count"))
    )


def summarize_rider_types(trips: DataFrame) -> DataFrame:
    """Compute trip count, round trip count and median duration per rider type, day type and hour.

    The median is exact and covers positive durations only. It is computed from per-duration counts
    because the data is skewed: nearly all trips fall into a few groups.
    """
    group_keys = ["subscriber_type", "is_weekend", "start_hour"]
    start = F.col("start_date")
    duration = F.col("duration")
    duration_counts = (
        filter_within_day_span(trips)
        .groupBy(
            "subscriber_type",
            is_weekend(start).alias("is_weekend"),
            utc_hour(start).alias("start_hour"),
            F.when(duration > 0, duration).alias("seconds"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("start_terminal") == F.col("end_terminal")).alias(
                "round_trips"
            ),
        )
    )
    duration_counts = materialize(duration_counts, "durations")
    medians = weighted_median(duration_counts, group_keys, "seconds", "trips")
    return (
        duration_counts.drop("seconds")
        .unionByName(medians, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("round_trips").alias("round_trip_count"),
            F.max("seconds").alias("median_duration"),
        )
    )
