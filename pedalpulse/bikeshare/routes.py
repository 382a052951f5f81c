"""Where trips go. A route is a start terminal and an end terminal, in that direction."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.bikeshare.stations import (
    get_unambiguous_stations,
    count_landmark_listings,
)
from pedalpulse.bikeshare.trips import (
    MAX_DAY_SPAN,
    ROUTE_COLUMNS,
    day_span,
    distance_m,
    join_route_endpoints,
    starts_on,
    typed_trips,
    filter_within_day_span,
)
from pedalpulse.functions.times import utc_day, utc_hour
from pedalpulse.operators.aggregates import cross_join_totals, get_top_n_per_group
from pedalpulse.operators.selection import held
from pedalpulse.storage import materialize


def _filter_trips_within_landmark(
    trips: DataFrame, stations: DataFrame, day: dt.date, landmark: str
) -> DataFrame:
    """Return a day's trips with both ends in ``landmark``, and their number of ``pairings``."""
    listings = count_landmark_listings(stations.where(F.col("landmark") == landmark))
    rides = filter_within_day_span(trips.where(starts_on(trips, day)))
    pairings = F.col("start_listings") * F.col("end_listings")
    return join_route_endpoints(rides, listings, "inner").withColumn(
        "pairings", pairings
    )


def count_trips_per_hour(
    trips: DataFrame, stations: DataFrame, day: dt.date, landmark: str
) -> DataFrame:
    """Count the trips of :func:`per_route` per start hour instead, latest hour first."""
    return (
        _filter_trips_within_landmark(trips, stations, day, landmark)
        .groupBy(utc_hour(F.col("start_date")).alias("start_hour"))
        .agg(F.sum("pairings").alias("trip_count"))
        .orderBy(F.desc("start_hour"))
    )


def count_trips_per_route(
    trips: DataFrame, stations: DataFrame, day: dt.date, landmark: str
) -> DataFrame:
    """Count per route the trips within the day span that start on ``day`` and stay in ``landmark``.

    A trip counts once per pairing of its stations' rows, so a station listed twice doubles it.
    """
    rides = _filter_trips_within_landmark(trips, stations, day, landmark)
    return rides.groupBy(*ROUTE_COLUMNS).agg(F.sum("pairings").alias("trip_count"))


def _order_by_trip_count_desc() -> list[Column | str]:
    return [F.desc("trip_count"), *ROUTE_COLUMNS]


def rank_top_routes(
    trips: DataFrame, stations: DataFrame, day: dt.date, landmark: str, count: int = 10
) -> DataFrame:
    """Rank the ``count`` busiest routes of :func:`per_route`; ties go to the smaller terminals."""
    counted = (
        _filter_trips_within_landmark(trips, stations, day, landmark)
        .groupBy("start_landmark", *ROUTE_COLUMNS)
        .agg(F.sum("pairings").alias("trip_count"))
    )
    ranked = get_top_n_per_group(
        counted, ["start_landmark"], _order_by_trip_count_desc(), count
    )
    return ranked.select("place", *ROUTE_COLUMNS, "trip_count").orderBy("place")


def rank_top_routes_per_day(
    trips: DataFrame, stations: DataFrame, count: int = 10
) -> DataFrame:
    """Rank the busiest routes between known stations of one landmark, per day and landmark."""
    landmarks = get_unambiguous_stations(stations).select("id", "landmark")
    daily = (
        filter_within_day_span(trips)
        .groupBy(utc_day(F.col("start_date")).alias("start_day"), *ROUTE_COLUMNS)
        .agg(F.count("*").alias("trip_count"))
    )
    local = (
        join_route_endpoints(daily, landmarks, "inner")
        .where(F.col("start_landmark") == F.col("end_landmark"))
        .withColumnRenamed("start_landmark", "landmark")
    )
    ranked = get_top_n_per_group(
        local, ["start_day", "landmark"], _order_by_trip_count_desc(), count
    )
    return ranked.select("start_day", "landmark", "place", *ROUTE_COLUMNS, "trip_count")


def count_trips_between_landmarks(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count all trips per pair of landmarks, with the mean distance of those that have one.

    A terminal that is not a known station has a null landmark and no position.
    """
    routes = trips.groupBy(*ROUTE_COLUMNS).agg(F.count("*").alias("trips"))
    located = join_route_endpoints(
        routes, get_unambiguous_stations(stations)
    ).withColumn("metres", distance_m())
    route_trips = F.col("trips")
    metres = F.col("metres")
    measured = F.sum(F.when(metres.isNotNull(), route_trips).otherwise(0))
    return located.groupBy("start_landmark", "end_landmark").agg(
        F.sum(route_trips).alias("trip_count"),
        measured.alias("measured_trips"),
        F.try_divide(F.sum(route_trips * metres), measured).alias("mean_distance_m"),
    )


def count_rows_per_stage(
    trips: DataFrame,
    stations: DataFrame,
    day: dt.date,
    landmark: str,
    hold_pieces: int | None = None,
) -> DataFrame:
    """Count, in one row, what is left after each stage on the way to :func:`per_route`.

    The stages are all trips, those within the day span, their pairings with stations, the pairings
    of ``day``, and those inside ``landmark``. One pass over the paired trips gives all five. With
    ``hold_pieces`` the paired trips are cached in that many partitions, counted stage by stage and
    released.
    """
    listings = stations.groupBy("id").agg(
        F.count("*").alias("listings"),
        F.count_if(F.col("landmark") == landmark).alias("inside"),
    )
    typed = typed_trips(trips)
    pairings = F.coalesce("start_listings", F.lit(1)) * F.coalesce(
        "end_listings", F.lit(1)
    )
    paired = join_route_endpoints(typed, listings).select(
        (day_span() <= MAX_DAY_SPAN).alias("kept"),
        starts_on(typed, day).alias("on_day"),
        pairings.alias("pairings"),
        (F.col("start_inside") * F.col("end_inside")).alias("inside"),
    )

    def total(weight: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))

    kept = F.col("kept")
    kept_on_day = kept & F.col("on_day")
    counts = [
        F.count("*").alias("all_trips"),
        F.count_if(kept).alias("kept_trips"),
        total("pairings", kept).alias("paired_rows"),
        total("pairings", kept_on_day).alias("day_rows"),
        total("inside", kept_on_day).alias("landmark_rows"),
    ]
    if hold_pieces is None:
        return paired.agg(*counts)
    with held(paired, hold_pieces) as cached:
        return materialize(cross_join_totals(*map(cached.agg, counts)), "stage-counts")
