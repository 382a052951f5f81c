"""Iterative, approximate and ML queries, tested against invariants rather than reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from pedalpulse.bikeshare import estimates, forecast, models, network
from pedalpulse.plans.defaults import TRAINING_CUTOFF
from pedalpulse.sources.tables import read_table, read_tables


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score terminals by their centrality in the directed trip graph."""
    return network.rank_terminals(read_table(spark, data_dir, "trips"))


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of stations linked by trips."""
    return network.find_station_components(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def approx_daily_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bikes departing each terminal, per day and overall."""
    return estimates.estimate_distinct_bikes(read_table(spark, data_dir, "trips"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration percentiles per start terminal."""
    return estimates.estimate_duration_percentiles(read_table(spark, data_dir, "trips"))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group terminals into three clusters by their time-of-day departure profile."""
    return models.cluster_terminals_by_usage(read_table(spark, data_dir, "trips")).drop(
        "profile"
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trip duration model and predict durations from the training cutoff onward."""
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    predictions = models.predict_durations(trips, stations, TRAINING_CUTOFF)
    return predictions.select("id", "duration", "predicted_duration")


def rider_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a customer vs. subscriber classifier and score trips from the cutoff onward."""
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    predictions = models.score_customers(trips, stations, TRAINING_CUTOFF)
    return predictions.select("id", "subscriber_type", "customer_score")


def landmark_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly departures per landmark from the previous four weeks."""
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    return forecast.forecast_departures(trips, stations, TRAINING_CUTOFF)
