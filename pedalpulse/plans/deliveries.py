"""Queries that ingest, validate and export source files."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse.jobs import bikeshare as jobs
from pedalpulse.jobs.current_trips import CurrentTrips
from pedalpulse.plans.defaults import FESTIVAL_DAY, MAIN_LANDMARK
from pedalpulse.sources.action_records import parse_actions
from pedalpulse.sources.csv_records import SENSOR_CSV, STATION_CSV, TRIP_CSV, read_csv
from pedalpulse.sources.lines import read_lines
from pedalpulse.sources.quarantine import count_parse_errors
from pedalpulse.sources.tables import read_table, table_path
from pedalpulse.storage import scratch_path


def station_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the station files into a typed table, quarantining malformed lines."""
    source_path = table_path(data_dir, "station_lines")
    return jobs.ingest_stations(
        spark, source_path, scratch_path(spark, "stations")
    ).records()


def trip_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip files into a typed table, quarantining malformed lines."""
    source_path = table_path(data_dir, "trip_lines")
    return jobs.ingest_trips(spark, source_path, scratch_path(spark, "trips")).records()


def trip_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the trip files in delivery order, keeping the latest version of each trip."""
    current_trips = CurrentTrips(spark, scratch_path(spark, "current-trips"))
    current_trips.backfill(read_table(spark, data_dir, "trip_lines"))
    return current_trips.trips()


def trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered trips, grouped by the fields that changed."""
    return jobs.build_correction_report(spark, table_path(data_dir, "trip_lines")).rows


def delivery_problem_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines and each type of parse error per source file across the four feeds."""
    action_lines = read_lines(spark, table_path(data_dir, "action_lines"), header=False)
    feeds = {
        "stations": read_csv(spark, table_path(data_dir, "station_lines"), STATION_CSV),
        "trips": read_csv(spark, table_path(data_dir, "trip_lines"), TRIP_CSV),
        "sensors": read_csv(spark, table_path(data_dir, "sensor_lines"), SENSOR_CSV),
        "actions": parse_actions(action_lines),
    }
    feed_counts = (
        count_parse_errors(parsed_df).select(F.lit(feed).alias("feed"), "*")
        for feed, parsed_df in feeds.items()
    )
    return reduce(DataFrame.unionByName, feed_counts)


def station_landmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total docks and mean coordinates per landmark from the station files."""
    return jobs.landmark_report(spark, table_path(data_dir, "station_lines")).rows


def trip_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trip's distance from the trip and station files, and export the trips."""
    trips = table_path(data_dir, "trip_lines")
    stations = table_path(data_dir, "station_lines")
    return jobs.distance_report(
        spark, trips, stations, scratch_path(spark, "trip-export")
    ).rows


def top_routes_report(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = FESTIVAL_DAY,
    landmark: str = MAIN_LANDMARK,
) -> DataFrame:
    """Report one day's ten busiest routes within a landmark from the trip and station files."""
    trips = table_path(data_dir, "trip_lines")
    stations = table_path(data_dir, "station_lines")
    return jobs.top_routes_report(
        spark, trips, stations, day=day, landmark=landmark
    ).rows


def trip_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed trips as JSON Lines and read them back."""
    trips = read_table(spark, data_dir, "trips")
    return jobs.export_trips(trips, scratch_path(spark, "trip-export"))


def exported_trips_on_date(
    spark: SparkSession, data_dir: str, day: dt.date = FESTIVAL_DAY
) -> DataFrame:
    """Export the trips as JSON, read them with schema inference and select one day in SQL."""
    export_path = scratch_path(spark, "trip-export")
    jobs.export_trips(read_table(spark, data_dir, "trips"), export_path)
    jobs.register_trip_export_view(spark, export_path)
    day_start = dt.datetime.combine(day, dt.time(), dt.UTC)
    return spark.sql(
        f"SELECT * FROM {jobs.EXPORT_VIEW} WHERE start_date >= :start AND start_date < :end",
        args={"start": day_start, "end": day_start + dt.timedelta(days=1)},
    )
