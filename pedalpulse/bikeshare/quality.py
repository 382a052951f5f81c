"""Data quality checks to run on trips before analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.bikeshare.stations import get_distinct_station_ids
from pedalpulse.bikeshare.trips import (
    TRIP_ENDPOINTS,
    MAX_DAY_SPAN,
    day_span,
    join_route_endpoints,
    filter_valid_time_range,
    typed_trips,
)
from pedalpulse.operators.aggregates import cross_join_totals
from pedalpulse.operators.ordered import Scan, max_before, previous_row, scan_groups
from pedalpulse.schemas import TRIP


def count_failed_checks(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the trips failing each of eight checks, one row per check; a trip may fail several."""
    start = F.col("start_date")
    end = F.col("end_date")
    row_checks = {
        "missing_id": F.col("id").isNull(),
        "no_start_time": start.isNull(),
        "no_end_time": end.isNull(),
        "ends_before_start": end < start,
        "over_two_days": day_span() > MAX_DAY_SPAN,
        "unknown_start": F.col("start_id").isNull(),
        "unknown_end": F.col("end_id").isNull(),
    }
    failure_counts = join_route_endpoints(
        typed_trips(trips), get_distinct_station_ids(stations, "id")
    ).agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(condition).alias(name) for name, condition in row_checks.items()),
    )
    # Only the duplicate check needs a shuffle, so run it separately on just the id column.
    id_counts = trips.where(F.col("id").isNotNull()).groupBy("id").count()
    duplicate_count = id_counts.agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_id")
    )
    return (
        cross_join_totals(failure_counts, duplicate_count)
        .unpivot("total_rows", None, "check_name", "failed_rows")
        .select("check_name", "failed_rows", "total_rows")
    )


def find_station_mismatches(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Find (terminal, name) pairs at either trip endpoint that match no station row.

    For these trips, joining stations by id and by name would give different results. ``problem``
    is either ``unknown_terminal`` or ``name_differs``.
    """
    join_keys = ["terminal", "station_name"]
    endpoint_structs = (
        F.struct(
            F.col(f"{endpoint}_terminal").alias("terminal"),
            F.col(f"{endpoint}_station").alias("station_name"),
        )
        for endpoint in TRIP_ENDPOINTS
    )
    reference_counts = (
        trips.select(F.inline(F.array(*endpoint_structs))).groupBy(*join_keys).count()
    )
    problem = F.when(F.col("id").isNull(), "unknown_terminal").otherwise("name_differs")
    return (
        reference_counts.join(
            stations.select("id", "name").toDF(*join_keys), join_keys, "left_anti"
        )
        .join(
            get_distinct_station_ids(stations, "id"),
            F.col("terminal") == F.col("id"),
            "left",
        )
        .select(
            *join_keys,
            problem.alias("problem"),
            F.col("count").alias("reference_count"),
        )
    )


def find_overlapping_rides(trips: DataFrame) -> DataFrame:
    """Find rides that start before ``busy_until``, the latest end of the bike's earlier rides.

    An overlap means one of the rides has a wrong bike number or timestamp. All rides that end after
    they start are compared, regardless of duration. Rides are deduplicated by bike, id, start time
    and end time.
    """
    order_cols = ["start_date", "end_date", "id"]
    trips_with_bike = trips.where(F.col("bike_num").isNotNull())
    rides = filter_valid_time_range(trips_with_bike)

    def find_overlaps(df: DataFrame, scan: Scan) -> DataFrame:
        df = scan(
            df,
            before=previous_row(*order_cols),
            busy_until=max_before(F.col("end_date")),
        )
        is_duplicate = F.col("before") == F.struct(*order_cols)
        return df.where(
            ~is_duplicate & (F.col("start_date") < F.col("busy_until"))
        ).drop("before")

    overlaps = scan_groups(
        rides.select("bike_num", *order_cols),
        ["bike_num"],
        order_cols,
        find_overlaps,
        sized_like=trips_with_bike,
    )
    return overlaps.select("bike_num", "id", "start_date", "end_date", "busy_until")


def count_corrections(versions: DataFrame, order_col: str) -> DataFrame:
    """Count re-sent trips by their changed fields, to show which fields initially arrive wrong.

    ``versions`` holds typed trips, and ``order_col`` names the column that orders the versions.
    ``changed_fields`` is a comma-separated list of the fields that differ from the id's previous
    version; it is empty for an exact duplicate.
    """
    fields = [name for name in TRIP.names if name != "id"]
    previous = F.col("before")
    changed_fields = F.concat_ws(
        ",", *(F.when(~previous[name].eqNullSafe(F.col(name)), name) for name in fields)
    )

    def diff_versions(df: DataFrame, scan: Scan) -> DataFrame:
        resent_trips = scan(df, before=previous_row(*fields)).where(
            previous.isNotNull()
        )
        return resent_trips.select(changed_fields.alias("changed_fields"))

    changes = scan_groups(
        versions.where(F.col("id").isNotNull()), ["id"], [order_col], diff_versions
    )
    return changes.groupBy("changed_fields").agg(F.count("*").alias("resend_count"))
