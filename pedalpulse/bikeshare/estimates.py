"""Approximate aggregations using sketches, whose size is independent of a terminal's traffic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.bikeshare.trips import filter_valid_start_time
from pedalpulse.functions.times import utc_day


def estimate_distinct_bikes(trips: DataFrame, sketch_bits: int = 11) -> DataFrame:
    """Estimate distinct bikes per start terminal and day, plus a terminal total with a null day.

    A theta sketch keeps the ``2 ** sketch_bits`` smallest hashes. It is exact up to that many
    bikes, has about 2% error above that, and is unaffected by duplicates and row order. The total
    merges the daily sketches, so the trips are scanned only once.
    """
    daily_sketches = (
        filter_valid_start_time(trips.dropna(subset=["start_terminal", "bike_num"]))
        .groupBy("start_terminal", utc_day(F.col("start_date")).alias("day"))
        .agg(F.theta_sketch_agg("bike_num", sketch_bits).alias("sketch"))
    )
    merged_sketch = F.theta_union_agg("sketch", sketch_bits)
    return (
        daily_sketches.withColumn("start_day", F.explode(F.array("day", F.lit(None))))
        .groupBy("start_terminal", "start_day")
        .agg(F.theta_sketch_estimate(merged_sketch).alias("bike_estimate"))
    )


def estimate_duration_percentiles(
    trips: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of the positive durations per start terminal, as ``p50`` and so on.

    Each estimate is an observed duration with a relative rank error of at most ``rank_error``.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = (
        trips.where(F.col("duration") > 0)
        .groupBy("start_terminal")
        .agg(
            F.count("*").alias("trip_count"),
            F.percentile_approx("duration", quantiles, round(1 / rank_error)).alias(
                "values"
            ),
        )
    )
    return estimates.select(
        "start_terminal",
        "trip_count",
        *(
            F.col("values")[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )
