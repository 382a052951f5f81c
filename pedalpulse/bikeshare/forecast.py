"""Forecasting of hourly departures per landmark.

The forecast uses each landmark's typical workday or weekend profile. Two measures keep it stable:
days with outlier demand, such as festivals, are excluded from training, and the hourly profile of
a low-volume landmark is smoothed toward the network-wide profile.
"""

import datetime as dt
import statistics

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.bikeshare.stations import get_unambiguous_stations
from pedalpulse.bikeshare.trips import filter_valid_start_time
from pedalpulse.functions.times import (
    HOUR,
    floor_time,
    hours_between,
    is_weekend,
    midnight,
    utc_day,
    utc_hour,
)
from pedalpulse.storage import materialize

# A day is an outlier if network-wide trips exceed this multiple of the median for its day type.
DEMAND_OUTLIER_FACTOR = 2

# Weight of the network-wide hourly profile, as a pseudo-count of a landmark's own trips.
NETWORK_PRIOR_WEIGHT = 200


def forecast_departures(
    trips: DataFrame,
    stations: DataFrame,
    cutoff: dt.date,
    history_days: int = 28,
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast hourly departures for ``horizon_days`` from ``cutoff``, using the preceding days.

    Returns ``landmark``, ``hour_start``, ``actual_trips`` and ``predicted_trips`` for each landmark
    with a departure from a known station during the history period.
    """
    history = [
        cutoff - dt.timedelta(days=offset) for offset in range(history_days, 0, -1)
    ]
    end = cutoff + dt.timedelta(days=horizon_days)
    hourly_counts = materialize(
        _count_hourly_departures(trips, stations, history[0], end), "departures"
    )
    history_counts = hourly_counts.where(F.col("hour_start") < midnight(cutoff))

    hours = hours_between(midnight(cutoff), midnight(end))
    horizon = (
        history_counts.select("landmark")
        .distinct()
        .withColumn("hour_start", F.explode(hours))
    )
    return (
        _with_predicted_trips(
            horizon, history_counts, _find_typical_days(history_counts, history)
        )
        .join(hourly_counts, ["landmark", "hour_start"], "left")
        .select(
            "landmark",
            "hour_start",
            F.coalesce("trips", F.lit(0)).alias("actual_trips"),
            "predicted_trips",
        )
    )


def _count_hourly_departures(
    trips: DataFrame, stations: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    landmarks = get_unambiguous_stations(stations).select(
        F.col("id").alias("start_terminal"), "landmark"
    )
    departure_time = F.col("start_date")
    return (
        filter_valid_start_time(trips)
        .where((departure_time >= midnight(start)) & (departure_time < midnight(end)))
        .join(landmarks.dropna(), "start_terminal")
        .groupBy("landmark", floor_time(departure_time, HOUR).alias("hour_start"))
        .agg(F.count("*").alias("trips"))
    )


def _find_typical_days(
    history_counts: DataFrame, history: list[dt.date]
) -> dict[bool, list[dt.date]]:
    """Return the non-outlier days in ``history``, keyed by whether they fall on a weekend."""
    daily_totals = dict(
        history_counts.groupBy(utc_day(F.col("hour_start"))).sum("trips").collect()
    )
    typical_days = {}
    for weekend in (False, True):
        days = [day for day in history if (day.weekday() >= 5) == weekend]
        median = statistics.median(
            [daily_totals[day] for day in days if day in daily_totals] or [0]
        )
        typical_days[weekend] = [
            day
            for day in days
            if daily_totals.get(day, 0) <= DEMAND_OUTLIER_FACTOR * median
        ]
    return typical_days


def _with_predicted_trips(
    horizon: DataFrame,
    history_counts: DataFrame,
    typical_days: dict[bool, list[dt.date]],
) -> DataFrame:
    """Add ``predicted_trips``: the landmark's typical daily trips times a smoothed hourly share."""
    hour_start = F.col("hour_start")
    calendar_cols = {"weekend": is_weekend(hour_start), "hour": utc_hour(hour_start)}
    training = history_counts.where(
        utc_day(hour_start).isin(typical_days[False] + typical_days[True])
    ).withColumns(calendar_cols)

    aggregation_keys = {
        "own_hour": ["landmark", "weekend", "hour"],
        "own_day": ["landmark", "weekend"],
        "network_hour": ["weekend", "hour"],
        "network_day": ["weekend"],
    }
    enriched = horizon.withColumns(calendar_cols)
    for name, keys in aggregation_keys.items():
        totals = training.groupBy(*keys).agg(F.sum("trips").alias(name))
        enriched = enriched.join(totals, keys, "left")

    prior_count = NETWORK_PRIOR_WEIGHT * F.col("network_hour") / F.col("network_day")
    hourly_share = (F.coalesce("own_hour", F.lit(0)) + prior_count) / (
        F.col("own_day") + NETWORK_PRIOR_WEIGHT
    )
    day_count = F.when(F.col("weekend"), len(typical_days[True])).otherwise(
        len(typical_days[False])
    )
    prediction = F.coalesce(
        F.try_divide("own_day", day_count) * hourly_share, F.lit(0.0)
    )
    return enriched.select(*horizon.columns, prediction.alias("predicted_trips"))
