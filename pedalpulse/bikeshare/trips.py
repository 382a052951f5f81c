"""Preparing trips: typing, choosing, and attaching their stations.

No join here forces a broadcast. Spark broadcasts the station list while it is under the session's
size limit, and beyond that it shuffles and splits the partitions of busy terminals.
"""

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse import schemas
from pedalpulse.bikeshare.stations import typed_stations
from pedalpulse.functions.geo import great_circle_m
from pedalpulse.functions.times import (
    list_date_strings,
    midnight,
    parse_minute,
    utc_day,
)
from pedalpulse.operators.columns import (
    evaluate_once,
    parse_text_columns,
    prefix_columns,
)

TRIP_ENDPOINTS = ("start", "end")
ROUTE_COLUMNS = ("start_terminal", "end_terminal")
COORDINATE_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")

# A trip that crosses more midnights than this is a lost bike, not a ride.
MAX_DAY_SPAN = 2

TRIPS_VIEW = "typed_trips"


def typed_trips(trips: DataFrame) -> DataFrame:
    """Return the eleven trip columns with both times as timestamps, null where unreadable."""
    parsed = parse_text_columns(trips, start_date=parse_minute, end_date=parse_minute)
    return parsed.select(*schemas.TRIP.names)


def filter_valid_start_time(trips: DataFrame) -> DataFrame:
    """Return the typed trips whose start time is readable."""
    return evaluate_once(typed_trips(trips), "start_date").where(
        F.col("start_date").isNotNull()
    )


def day_span() -> Column:
    """The number of midnights that a typed trip crosses, negative if it ends on an earlier day."""
    return F.datediff(utc_day(F.col("end_date")), utc_day(F.col("start_date")))


def filter_within_day_span(trips: DataFrame, max_days: int = MAX_DAY_SPAN) -> DataFrame:
    """Return the typed trips that have both times and cross at most ``max_days`` midnights."""
    return evaluate_once(typed_trips(trips), "start_date", "end_date").where(
        day_span() <= max_days
    )


def filter_valid_time_range(trips: DataFrame) -> DataFrame:
    """Return the typed trips that end after they start, however much later."""
    timed = evaluate_once(typed_trips(trips), "start_date", "end_date")
    return timed.where(F.col("end_date") > F.col("start_date"))


def ride_key() -> Column:
    """What the rows of one typed trip have in common: its id and bike, or without an id all."""
    content = F.when(F.col("id").isNull(), F.xxhash64(*schemas.TRIP.names))
    return F.struct("id", "bike_num", content.alias("content"))


def starts_on(trips: DataFrame, day: dt.date) -> Column:
    """Match the trips that start on ``day``, in a form that a scan can use to skip data.

    On text this looks at the day only, so it should come before the times are parsed and checked.
    """
    start = F.col("start_date")
    if dict(trips.dtypes)["start_date"] == "string":
        return reduce(
            operator.or_,
            (start.startswith(f"{text} ") for text in list_date_strings(day)),
        )
    return (start >= midnight(day)) & (start < midnight(day + dt.timedelta(days=1)))


def join_route_endpoints(
    routes: DataFrame, stations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``stations`` by id to either terminal, its columns prefixed ``start_`` and ``end_``."""
    for end in TRIP_ENDPOINTS:
        matches = F.col(f"{end}_terminal") == F.col(f"{end}_id")
        routes = routes.join(prefix_columns(stations, f"{end}_"), matches, how)
    return routes


def join_stations_by_id(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Pair each trip with its two stations by terminal number.

    A terminal that is not listed gives nulls; one that is listed twice gives two rows.
    """
    return join_route_endpoints(typed_trips(trips), typed_stations(stations))


def join_stations_by_name(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Pair each trip with its two stations by exact name, dropping trips with an unlisted name."""
    paired = typed_trips(trips)
    listed = typed_stations(stations)
    for end in TRIP_ENDPOINTS:
        matches = F.col(f"{end}_station") == F.col(f"{end}_name")
        paired = paired.join(prefix_columns(listed, f"{end}_"), matches)
    return paired


def distance_m() -> Column:
    """The great-circle metres between the stations of a paired trip, null without a position."""
    return great_circle_m(*COORDINATE_COLUMNS)


def find_same_station_trips(trips: DataFrame, station: str | None = None) -> DataFrame:
    """List the trips that end at the station they start from, by name, or only at ``station``.

    The typed trips stay available to SQL as the view ``typed_trips``.
    """
    typed_trips(trips).createOrReplaceTempView(TRIPS_VIEW)
    return trips.sparkSession.sql(
        f"""
        SELECT * FROM {TRIPS_VIEW}
        WHERE start_station = end_station AND (:station IS NULL OR start_station = :station)
        """,
        args={"station": station},
    )
