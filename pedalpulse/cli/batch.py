"""Commands for the batch jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from pedalpulse.cli.arguments import (
    Subparsers,
    add_command,
    add_setting_arguments,
    get_settings,
)
from pedalpulse.jobs import bikeshare, people, sensors
from pedalpulse.jobs.current_trips import CurrentTrips
from pedalpulse.sensors.synthetic import synthetic_readings
from pedalpulse.sources.quarantine import IngestTable
from pedalpulse.sources.tables import open_table

_STATIONS = "station CSV files with a header, or a .parquet archive of their lines"
_TRIPS = "trip CSV files with a header, or a .parquet archive of their lines"
_TABLE = "a Parquet table"
_NEW = "a folder that does not exist yet"
_CURRENT = "the table of current trips; the first run creates it"
_EXPORT = "the folder of the JSON export; an earlier export there is replaced"


def add_commands(subparsers: Subparsers) -> None:
    """Register the batch subcommands."""
    parser = add_command(
        subparsers, "ingest-stations", _ingest_stations, source=_STATIONS, target=_NEW
    )
    add_setting_arguments(parser, bikeshare.ingest_stations)

    parser = add_command(
        subparsers, "ingest-trips", _ingest_trips, source=_TRIPS, target=_NEW
    )
    add_setting_arguments(parser, bikeshare.ingest_trips)

    parser = add_command(
        subparsers, "upsert-trips", _upsert_trips, source=_TRIPS, target=_CURRENT
    )
    add_setting_arguments(parser, CurrentTrips.apply)

    parser = add_command(
        subparsers, "landmark-report", _landmark_report, stations=_STATIONS
    )
    add_setting_arguments(parser, bikeshare.landmark_report)
    parser.add_argument("--rows", type=int, default=1000, help="the most rows to print")

    parser = add_command(
        subparsers, "top-routes", _top_routes, trips=_TRIPS, stations=_STATIONS
    )
    add_setting_arguments(parser, bikeshare.top_routes_report)

    parser = add_command(
        subparsers,
        "trip-distances",
        _distances,
        trips=_TRIPS,
        stations=_STATIONS,
        export=_EXPORT,
    )
    add_setting_arguments(parser, bikeshare.distance_report)
    parser.add_argument("--rows", type=int, default=20, help="the most rows to print")

    add_command(
        subparsers, "export-trips", _export_trips, source=_TABLE, export=_EXPORT
    )

    add_command(
        subparsers, "publish-readings", _publish_readings, source=_TABLE, target=_NEW
    )

    parser = add_command(
        subparsers, "publish-synthetic", _publish_synthetic, target=_NEW
    )
    add_setting_arguments(parser, synthetic_readings)
    parser.add_argument("--start", type=int, default=1, help="the first id")
    parser.add_argument("--end", type=int, required=True, help="the id after the last")

    parser = add_command(
        subparsers, "export-people", _export_people, source=_TABLE, target=_NEW
    )
    add_setting_arguments(parser, people.export_people)


def _print_load_summary(table: IngestTable) -> None:
    print(
        f"{table.records().count()} records, {table.rejects().count()} bad lines set aside"
    )


def _ingest_stations(spark: SparkSession, args: Namespace) -> None:
    """Load station files into a typed table and quarantine malformed lines."""
    _print_load_summary(
        bikeshare.ingest_stations(spark, args.source, args.target, **get_settings(args))
    )


def _ingest_trips(spark: SparkSession, args: Namespace) -> None:
    """Load trip files into a typed table and quarantine malformed lines."""
    _print_load_summary(
        bikeshare.ingest_trips(spark, args.source, args.target, **get_settings(args))
    )


def _upsert_trips(spark: SparkSession, args: Namespace) -> None:
    """Upsert trip files into a table that holds the latest version of each trip."""
    CurrentTrips(spark, args.target).apply(args.source, **get_settings(args))


def _landmark_report(spark: SparkSession, args: Namespace) -> None:
    """Print the total docks and mean coordinates of each landmark."""
    bikeshare.landmark_report(spark, args.stations, **get_settings(args)).show(
        args.rows
    )


def _top_routes(spark: SparkSession, args: Namespace) -> None:
    """Print the busiest routes within a landmark on a given day."""
    bikeshare.top_routes_report(
        spark, args.trips, args.stations, **get_settings(args)
    ).show(args.count)


def _distances(spark: SparkSession, args: Namespace) -> None:
    """Print trip distances and export the typed trips as JSON Lines."""
    paths = args.trips, args.stations, args.export
    bikeshare.distance_report(spark, *paths, **get_settings(args)).show(args.rows)


def _export_trips(spark: SparkSession, args: Namespace) -> None:
    """Export a trip table as JSON Lines with parsed timestamps."""
    bikeshare.export_trips(open_table(spark, args.source), args.export)


def _publish_readings(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of sensor readings to a new directory as headerless CSV."""
    sensors.publish_readings(open_table(spark, args.source), args.target)


def _publish_synthetic(spark: SparkSession, args: Namespace) -> None:
    """Publish synthetic sensor readings to a new directory as headerless CSV for load testing."""
    readings = synthetic_readings(spark, args.start, args.end, **get_settings(args))
    sensors.publish_readings(readings, args.target)


def _export_people(spark: SparkSession, args: Namespace) -> None:
    """Export a table of people as headerless CSV, partitioned by the key column."""
    people.export_people(
        open_table(spark, args.source), args.target, **get_settings(args)
    )
