"""Burst detection for the action feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalpulse.actions.counts import ACTION_WINDOW
from pedalpulse.functions.times import utc_day
from pedalpulse.operators.ordered import running_sum, scan_table
from pedalpulse.operators.windows import count_per_window
from pedalpulse.storage import materialize


def detect_bursts(
    actions: DataFrame, factor: float = 5, size: str = ACTION_WINDOW
) -> DataFrame:
    """Find runs of consecutive windows whose counts exceed ``factor`` times the daily baseline.

    The baseline is the lower median count of the non-empty windows that start on that day. All
    rows with an event time are counted, regardless of action. A burst may cross midnight.
    """
    start = F.col("window_start")
    count = F.col("count")
    window_counts = count_per_window(actions, [], time="event_time", size=size)
    # Partition size is bounded: a day has a fixed number of windows regardless of event volume.
    day_window = Window.partitionBy(utc_day(start))
    median_index = ((F.count("*").over(day_window) - 1) / 2).cast("int")
    baseline = F.get(F.sort_array(F.collect_list(count).over(day_window)), median_index)
    burst_windows = window_counts.withColumn("usual", baseline).where(
        count > factor * F.col("usual")
    )

    window_micros = F.unix_micros("window_end") - F.unix_micros(start)
    cumulative = scan_table(
        materialize(burst_windows, "high-windows"),
        [start],
        so_far=running_sum(window_micros),
    )
    # Gaps and islands: total non-burst time is constant within a burst and grows between bursts.
    burst_key = (F.unix_micros("window_end") - F.col("so_far")).alias("burst")
    return (
        cumulative.groupBy(burst_key)
        .agg(
            F.min(start).alias("started_at"),
            F.max("window_end").alias("ended_at"),
            F.sum(count).alias("event_count"),
            F.max(count).alias("peak_count"),
        )
        .drop("burst")
    )
