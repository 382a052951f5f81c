"""Fleet metrics: bike usage, rebalancing and dock capacity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalpulse import schemas
from pedalpulse.bikeshare.stations import get_unambiguous_stations
from pedalpulse.bikeshare.trips import (
    TRIP_ENDPOINTS,
    ROUTE_COLUMNS,
    distance_m,
    join_route_endpoints,
    ride_key,
    filter_valid_time_range,
    typed_trips,
    filter_valid_start_time,
)
from pedalpulse.functions.times import hours_between, utc_day
from pedalpulse.operators.ordered import (
    Scan,
    next_row,
    previous_row,
    running_sum,
    scan_groups,
    scan_table,
)


def compute_bike_mileage(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Total each bike's trips, positive durations and distances between known stations.

    Exact duplicate rows are counted once.
    """
    rides = (
        trips.where(F.col("bike_num").isNotNull())
        .select(*schemas.TRIP.names)
        .distinct()
    )
    coordinates = get_unambiguous_stations(stations).select("id", "lat", "lon")
    return (
        join_route_endpoints(rides, coordinates)
        .withColumn("metres", distance_m())
        .groupBy("bike_num")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(F.greatest("duration", F.lit(0))).alias("ride_seconds"),
            F.count("metres").alias("measured_trips"),
            F.coalesce(F.sum("metres"), F.lit(0.0)).alias("distance_m"),
        )
    )


def count_relocations(trips: DataFrame) -> DataFrame:
    """Count relocations and distinct relocated bikes per pair of terminals.

    A bike was relocated if a trip starts somewhere other than where its previous trip ended. Trips
    missing a bike number, an id, a start time or either terminal are ignored.
    """
    order_cols = ["start_date", "id", *ROUTE_COLUMNS]
    valid_trips = trips.dropna(subset=["bike_num", "id", *ROUTE_COLUMNS])
    rides = filter_valid_start_time(valid_trips).select("bike_num", *order_cols)

    def find_relocations(df: DataFrame, scan: Scan) -> DataFrame:
        previous = F.col("before")
        # Duplicate trips are adjacent in this sort order, so dropping them needs no shuffle.
        is_duplicate = previous == F.struct(*order_cols)
        return (
            scan(df, before=previous_row(*order_cols))
            .where(
                ~is_duplicate & (previous["end_terminal"] != F.col("start_terminal"))
            )
            .select(
                "bike_num",
                previous["end_terminal"].alias("from_terminal"),
                F.col("start_terminal").alias("to_terminal"),
            )
        )

    trips_with_bike = trips.where(F.col("bike_num").isNotNull())
    relocations = scan_groups(
        rides, ["bike_num"], order_cols, find_relocations, sized_like=trips_with_bike
    )
    return relocations.groupBy("from_terminal", "to_terminal").agg(
        F.count("*").alias("move_count"),
        F.count_distinct("bike_num").alias("bike_count"),
    )


def build_dock_events(trips: DataFrame) -> DataFrame:
    """Explode each trip into a departure event and an arrival event.

    Returns ``ride``, ``terminal``, ``time`` and ``arrives``. An event with a null terminal or time
    is dropped without affecting the trip's other event.
    """
    event_structs = (
        F.struct(
            F.col(f"{endpoint}_terminal").alias("terminal"),
            F.col(f"{endpoint}_date").alias("time"),
            F.lit(endpoint == "end").alias("arrives"),
        )
        for endpoint in TRIP_ENDPOINTS
    )
    events = typed_trips(trips).select(
        ride_key().alias("ride"), F.inline(F.array(*event_structs))
    )
    return events.dropna(subset=["terminal", "time"])


def compute_daily_balance(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute departures, arrivals and net bike inflow per terminal and day.

    ``uses_per_dock`` is null unless the terminal is a known station with a positive dock count.
    """
    daily_counts = (
        build_dock_events(trips)
        .groupBy("terminal", utc_day(F.col("time")).alias("trip_day"))
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
    )
    departures = F.col("departures")
    arrivals = F.col("arrivals")
    dockcount = F.col("dockcount")
    return daily_counts.join(_get_dock_counts(stations), "terminal", "left").select(
        *daily_counts.columns,
        (arrivals - departures).alias("net_bikes"),
        F.when(dockcount > 0, (departures + arrivals) / dockcount).alias(
            "uses_per_dock"
        ),
    )


def compute_dock_requirements(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the bikes and docks each terminal needs per day to operate without rebalancing.

    ``bikes_needed`` is the minimum inventory at midnight that covers the day's departures, and
    ``docks_needed`` is the resulting peak inventory. ``needs_van`` flags whether that peak exceeds
    the dock count; it is null unless the terminal is a known station with a dock count. Duplicate
    rides are counted once.
    """
    inventory_delta = F.when(F.col("arrives"), 1).otherwise(-1)
    minute_deltas = (
        build_dock_events(trips)
        .distinct()
        .groupBy("terminal", "time")
        .agg(F.sum(inventory_delta).alias("gain"))
        .withColumn("trip_day", utc_day(F.col("time")))
    )
    # Each partition has at most 1,440 rows (one per minute), regardless of terminal traffic.
    running_window = Window.partitionBy("terminal", "trip_day").orderBy("time")
    min_level = F.least(F.min("level"), F.lit(0))
    max_level = F.greatest(F.max("level"), F.lit(0))
    requirements = (
        minute_deltas.withColumn("level", F.sum("gain").over(running_window))
        .groupBy("terminal", "trip_day")
        .agg(
            (-min_level).alias("bikes_needed"),
            (max_level - min_level).alias("docks_needed"),
        )
    )
    return requirements.join(_get_dock_counts(stations), "terminal", "left").select(
        *requirements.columns,
        (F.col("docks_needed") > F.col("dockcount")).alias("needs_van"),
    )


def _get_dock_counts(stations: DataFrame) -> DataFrame:
    return get_unambiguous_stations(stations).select(
        F.col("id").alias("terminal"), "dockcount"
    )


def compute_hourly_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent rides per hour, for fleet sizing.

    A ride of any duration is active from its start (inclusive) to its end (exclusive). Hours with
    no active rides are omitted. Rides are deduplicated by bike, id, start time and end time.
    """
    rides = (
        filter_valid_time_range(trips)
        .select(ride_key(), "start_date", "end_date")
        .distinct()
    )
    deltas = F.create_map("start_date", F.lit(1), "end_date", F.lit(-1))
    net_changes = (
        rides.select(F.explode(deltas).alias("time", "step"))
        .groupBy("time")
        .agg(F.sum("step").alias("change"))
    )
    concurrency = scan_table(
        net_changes,
        ["time"],
        under_way=running_sum(F.col("change")),
        following=next_row("time"),
    )
    # Concurrency is constant until the next change, which may be hours later.
    hours = hours_between(F.col("time"), F.col("following.time"))
    return (
        concurrency.where(F.col("under_way") > 0)
        .select(F.explode(hours).alias("hour_start"), "under_way")
        .groupBy("hour_start")
        .agg(F.max("under_way").alias("peak_rides"))
    )
