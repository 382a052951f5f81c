"""Jobs for station and trip source files.

For the batch jobs, ``source`` points to CSV files with a header, or an archive of such files; see
:func:`pedalpulse.sources.lines.read_lines`.
"""

import datetime as dt
import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse.bikeshare import demand, quality, routes
from pedalpulse.bikeshare.overlong import filter_measured_rides, detect_overlong_rides
from pedalpulse.bikeshare.stations import compute_landmark_positions
from pedalpulse.bikeshare.trips import (
    TRIPS_VIEW,
    starts_on,
    typed_trips,
    join_stations_by_id,
)
from pedalpulse.functions.geo import register_distance
from pedalpulse.functions.times import midnight
from pedalpulse.operators.records import restore_schema
from pedalpulse.schemas import DELIVERED_TRIP, RAW_TRIP, STATION, TRIP
from pedalpulse.sources.csv_records import STATION_CSV, TRIP_CSV, read_csv
from pedalpulse.sources.exports import export_json, read_json_export
from pedalpulse.sources.quarantine import IngestTable, load
from pedalpulse.sources.tables import open_table
from pedalpulse.storage import scratch_path
from pedalpulse.streaming.job import StreamJob
from pedalpulse.streaming.options import DEFAULT_OPTIONS, StreamOptions
from pedalpulse.streaming.sinks import append_and_print, merge_counts
from pedalpulse.streaming.watch import read_table_stream

STATIONS_VIEW = "typed_stations"
PAIRED_VIEW = "paired_trips"
EXPORT_VIEW = "exported_trips"

_SKIPPED_LINES_MESSAGE = "%s: %d bad lines left out"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """Report rows and the number of rejected lines per input."""

    rows: DataFrame
    bad_lines: dict[str, int]

    @classmethod
    def of(cls, rows: DataFrame, **inputs: IngestTable) -> Self:
        """Build a report from ``rows``, counting and logging the rejected lines of each input."""
        reject_counts = {
            name: table.rejects().count() for name, table in inputs.items()
        }
        for name, count in reject_counts.items():
            _log.log(
                logging.WARNING if count else logging.INFO,
                _SKIPPED_LINES_MESSAGE,
                name,
                count,
            )
        return cls(rows, reject_counts)

    def show(self, count: int) -> None:
        """Print up to ``count`` untruncated rows, followed by the rejected line counts."""
        self.rows.show(count, truncate=False)
        for entry in self.bad_lines.items():
            print(_SKIPPED_LINES_MESSAGE % entry)


def ingest_stations(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    separator: str = ",",
    strict: bool = False,
) -> IngestTable:
    """Ingest station files into a new typed table, quarantining malformed lines.

    If ``strict``, a malformed line fails the job instead.
    """
    return load(
        read_csv(spark, source, STATION_CSV, separator), STATION, target, strict=strict
    )


def ingest_trips(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    separator: str = ",",
    strict: bool = False,
) -> IngestTable:
    """Ingest trip files into a new typed table, quarantining malformed lines.

    If ``strict``, a malformed line fails the job instead.
    """
    return load(
        read_csv(spark, source, TRIP_CSV, separator), TRIP, target, strict=strict
    )


def landmark_report(
    spark: SparkSession, station_source: str, *, separator: str = ","
) -> Report:
    """Report the total docks and the mean position of each landmark in the station files."""
    target = scratch_path(spark, "stations")
    stations = ingest_stations(spark, station_source, target, separator=separator)
    return Report.of(compute_landmark_positions(stations.records()), stations=stations)


def top_routes_report(
    spark: SparkSession,
    trip_source: str,
    station_source: str,
    *,
    day: dt.date,
    landmark: str,
    count: int = 10,
    separator: str = ",",
) -> Report:
    """Report the top routes within a landmark on a given day, by descending trip count."""
    target = scratch_path(spark, "stations")
    stations = ingest_stations(spark, station_source, target, separator=separator)
    # Validate every line, but store only the rejects and the requested day's trips.
    parsed = read_csv(spark, trip_source, TRIP_CSV, separator)
    trips = load(
        parsed, TRIP, scratch_path(spark, "trips"), wanted=starts_on(parsed, day)
    )
    top_routes = routes.rank_top_routes(
        trips.records(), stations.records(), day, landmark, count
    )
    return Report.of(top_routes, trips=trips, stations=stations)


def distance_report(
    spark: SparkSession,
    trip_source: str,
    station_source: str,
    export: str,
    *,
    separator: str = ",",
) -> Report:
    """Report the distance between each trip's stations, and export the typed trips as JSON.

    Overwrites any previous export. Also registers the temporary views ``typed_stations``,
    ``typed_trips`` and ``paired_trips``, and the SQL function ``distance``.
    """
    stations_path = scratch_path(spark, "stations")
    trips_path = scratch_path(spark, "trips")
    stations = ingest_stations(
        spark, station_source, stations_path, separator=separator
    )
    trips = ingest_trips(spark, trip_source, trips_path, separator=separator)
    export_json(trips.records(), export)

    stations.records().createOrReplaceTempView(STATIONS_VIEW)
    trips.records().createOrReplaceTempView(TRIPS_VIEW)
    join_stations_by_id(trips.records(), stations.records()).createOrReplaceTempView(
        PAIRED_VIEW
    )
    register_distance(spark)
    distances = spark.sql(f"""
        SELECT id, start_terminal, end_terminal,
               distance(start_lat, start_lon, end_lat, end_lon) AS distance_m
        FROM {PAIRED_VIEW}
        """)
    return Report.of(distances, trips=trips, stations=stations)


def build_correction_report(
    spark: SparkSession, trip_source: str, *, separator: str = ","
) -> Report:
    """Report which fields change when a trip is redelivered."""
    parsed = read_csv(spark, trip_source, TRIP_CSV, separator)
    trips = load(parsed, DELIVERED_TRIP, scratch_path(spark, "trips"))
    return Report.of(quality.count_corrections(trips.records(), "arrival"), trips=trips)


def export_trips(trips: DataFrame, target: str) -> DataFrame:
    """Export typed trips as JSON Lines, overwriting any previous export, and read them back."""
    export_json(typed_trips(trips), target)
    return read_json_export(trips.sparkSession, target, TRIP)


def register_trip_export_view(
    spark: SparkSession, source: str, view: str = EXPORT_VIEW
) -> None:
    """Read a JSON trip export with schema inference and register it as a typed temporary view."""
    exported_trips = read_json_export(spark, source, times=("start_date", "end_date"))
    restore_schema(exported_trips, TRIP).createOrReplaceTempView(view)


def start_landmark_demand(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    stations: str,
    name: str = "landmark_demand",
) -> StreamJob:
    """Stream a trip table and count trips per start landmark and hour, including late data.

    ``stations`` is the path of the Parquet station table. The job resumes from its checkpoint when
    restarted with the same ``output``.
    """
    trips = read_table_stream(spark, source, RAW_TRIP, options)
    hourly_counts = demand.count_trips_per_landmark_hour(
        trips, open_table(spark, stations)
    )
    return merge_counts(hourly_counts, output, options, name=name)


def start_overlong_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    history: str,
    factor: float = 5,
    since: dt.date | None = None,
    name: str = "overlong_rides",
) -> StreamJob:
    """Stream a trip table, appending and printing rides with unusually long durations.

    ``history`` is the Parquet trip table used as the baseline. With ``since``, only rides before
    that day form the baseline and only the rest are evaluated, so both may be the same table.
    """
    baseline_rides = filter_measured_rides(open_table(spark, history))
    incoming_rides = filter_measured_rides(
        read_table_stream(spark, source, RAW_TRIP, options)
    )
    if since:
        is_new = F.col("started_at") >= midnight(since)
        baseline_rides = baseline_rides.where(~is_new)
        incoming_rides = incoming_rides.where(is_new)
    return append_and_print(
        detect_overlong_rides(incoming_rides, baseline_rides, factor),
        output,
        options,
        name=name,
    )
