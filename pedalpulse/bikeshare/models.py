"""Models for trip duration prediction, rider classification and station usage clustering.

The predictive models train on trips before a ``cutoff`` date and score trips on or after it.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.bikeshare.trips import (
    distance_m,
    join_route_endpoints,
    filter_valid_start_time,
)
from pedalpulse.functions.times import DAY, is_weekend, midnight, utc_hour
from pedalpulse.operators.learning import assign_clusters, fit_linear

# Distances above this indicate incorrect coordinates in the station table.
MAX_RIDE_M = 100_000

# Longer distances are rare and get separate features so they do not distort the overall fit.
_LONG_HAUL_M = 10_000

# Approximate time overhead of taking and returning a bike, as an equivalent riding distance.
_HANDLING_M = 250


def predict_durations(
    trips: DataFrame, stations: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Add ``predicted_duration`` to trips on or after ``cutoff`` that last up to a day.

    The model is a linear regression on log duration, so its errors are multiplicative. Features
    are derived from the distance, start time and rider type.
    """
    rides = _with_distance(trips.where(F.col("duration").between(1, DAY)), stations)
    rider_type = F.lower(F.trim("subscriber_type"))
    features = _build_route_and_time_features() | {
        "customer": rider_type.eqNullSafe("customer"),
        "subscriber": rider_type.eqNullSafe("subscriber"),
    }
    before_cutoff = F.col("start_date") < midnight(cutoff)
    model = fit_linear(
        rides.where(before_cutoff), features, F.log("duration"), "gaussian"
    )
    prediction = F.least(
        F.greatest(F.exp(model.score(features)), F.lit(1.0)), F.lit(float(DAY))
    )
    return rides.where(~before_cutoff).withColumn("predicted_duration", prediction)


def score_customers(
    trips: DataFrame, stations: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Add ``customer_score``, the probability of a casual rider, to trips on or after ``cutoff``.

    A logistic regression is trained on trips labelled exactly ``Customer`` or ``Subscriber``.
    Customers ride at different times than commuters and take longer for the same distance.
    """
    rides = _with_distance(trips, stations)
    has_valid_duration = F.col("duration").between(1, DAY).eqNullSafe(True)
    features = _build_route_and_time_features() | {
        "timed": has_valid_duration,
        "log_duration": F.when(
            has_valid_duration, _quantize_log(F.col("duration"))
        ).otherwise(0.0),
    }
    rider_type = F.col("subscriber_type")
    before_cutoff = F.col("start_date") < midnight(cutoff)
    training = rides.where(before_cutoff & rider_type.isin("Customer", "Subscriber"))
    model = fit_linear(training, features, rider_type == "Customer", "binomial")
    probability = 1 / (1 + F.exp(-model.score(features)))
    return rides.where(~before_cutoff).withColumn("customer_score", probability)


def _with_distance(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``metres`` to trips with a valid start time; the join preserves their row count."""
    lat, lon = F.col("lat"), F.col("lon")
    has_location = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))
    coordinates = (
        stations.where(has_location)
        .groupBy("id")
        .agg(F.avg(lat).alias("lat"), F.avg(lon).alias("lon"))
    )
    rides = filter_valid_start_time(trips)
    return join_route_endpoints(rides, coordinates).select(
        *rides.columns, distance_m().alias("metres")
    )


def _build_route_and_time_features() -> dict[str, Column]:
    start = F.col("start_date")
    metres = F.col("metres")
    is_round_trip = (F.col("start_terminal") == F.col("end_terminal")).eqNullSafe(True)
    has_valid_distance = ~is_round_trip & (metres <= MAX_RIDE_M).eqNullSafe(True)
    log_distance = F.when(
        has_valid_distance, _quantize_log(metres + _HANDLING_M)
    ).otherwise(0.0)
    is_long_haul = has_valid_distance & (metres > _LONG_HAUL_M)
    hour = utc_hour(start)
    is_workday = ~is_weekend(start)
    return {
        "round_trip": is_round_trip,
        "measured": has_valid_distance,
        "log_distance": log_distance,
        "long_haul": is_long_haul,
        "long_haul_log_distance": F.when(is_long_haul, log_distance).otherwise(0.0),
        "workday": is_workday,
        "rush_hour": is_workday & hour.isin(7, 8, 9, 16, 17, 18),
        "office_hours": is_workday & hour.between(10, 15),
    }


def _quantize_log(value: Column) -> Column:
    """Round the logarithm to the nearest 0.1 to bound the feature's cardinality."""
    return F.rint(F.log(value) * 10) / 10


def cluster_terminals_by_usage(
    trips: DataFrame, num_clusters: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster start terminals by ``profile``, the fraction of their trips in each hour of the day.

    Terminals are weighted equally, regardless of ``trip_count``.
    """
    hourly_counts = (
        filter_valid_start_time(trips.where(F.col("start_terminal").isNotNull()))
        .groupBy("start_terminal", utc_hour(F.col("start_date")).alias("hour"))
        .count()
    )
    terminals = hourly_counts.groupBy("start_terminal").agg(
        F.sum("count").alias("trip_count"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("per_hour"),
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.col("per_hour")[hour], F.lit(0))
        / F.col("trip_count"),
    )
    profiles = terminals.select(
        "start_terminal", "trip_count", profile.alias("profile")
    )
    return assign_clusters(profiles, "profile", num_clusters, seed)
