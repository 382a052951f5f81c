"""Detection of unusually long rides per route, which suggest forgotten or badly docked bikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.bikeshare.trips import ROUTE_COLUMNS, filter_valid_start_time
from pedalpulse.operators.aggregates import weighted_median
from pedalpulse.operators.lookup import broadcast_if_small
from pedalpulse.storage import materialize, create_scratch_folder


def filter_measured_rides(trips: DataFrame) -> DataFrame:
    """Filter batch or streaming trips to those with a ``started_at`` and a positive duration."""
    rides = filter_valid_start_time(trips.where(F.col("duration") > 0))
    return rides.select(
        "id", F.col("start_date").alias("started_at"), *ROUTE_COLUMNS, "duration"
    )


def detect_overlong_rides(
    rides: DataFrame, history: DataFrame, factor: float = 5, min_rides: int = 5
) -> DataFrame:
    """Return the ``rides`` that took more than ``factor`` times their ``usual_duration``.

    Both inputs come from :func:`filter_measured_rides`, and ``rides`` may be a stream. The baseline
    ``usual_duration`` is the exact lower median of ``history`` for the same directed route, falling
    back to the overall median if the route has fewer than ``min_rides`` rides. It is computed once,
    at call time. Rows are not deduplicated, and an empty history yields no rows.
    """
    with create_scratch_folder(history.sparkSession, "durations") as scratch:
        counts = scratch.store(history.groupBy(*ROUTE_COLUMNS, "duration").count())
        route_medians = materialize(
            _compute_route_medians(counts, min_rides), "usual-durations"
        )
        baseline = F.coalesce(
            "usual_duration", F.lit(_compute_overall_median(counts)).cast("int")
        )
    return (
        rides.join(broadcast_if_small(route_medians), list(ROUTE_COLUMNS), "left")
        .select(*rides.columns, baseline.alias("usual_duration"))
        .where(F.col("duration") > float(factor) * F.col("usual_duration"))
    )


def _compute_route_medians(counts: DataFrame, min_rides: int) -> DataFrame:
    valid_counts = counts.dropna(subset=list(ROUTE_COLUMNS))
    frequent_routes = (
        valid_counts.groupBy(*ROUTE_COLUMNS)
        .agg(F.sum("count").alias("n"))
        .where(F.col("n") >= min_rides)
    )
    medians = weighted_median(valid_counts, ROUTE_COLUMNS, "duration", "count")
    return medians.join(frequent_routes, list(ROUTE_COLUMNS), "left_semi").toDF(
        *ROUTE_COLUMNS, "usual_duration"
    )


def _compute_overall_median(counts: DataFrame) -> int | None:
    overall_counts = counts.groupBy(F.lit(0).alias("all"), "duration").agg(
        F.sum("count").alias("count")
    )
    median_row = weighted_median(overall_counts, ["all"], "duration", "count").first()
    return median_row.duration if median_row else None
