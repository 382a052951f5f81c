"""Late data metrics and outage detection for the action feed."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.functions.times import is_clock_reset
from pedalpulse.operators.lookup import join_lookup
from pedalpulse.operators.ordered import max_before, next_row, scan_table

ALLOWED_LATENESS = dt.timedelta(minutes=10)

_MICROSECOND = dt.timedelta(microseconds=1)


def count_late_rows_per_file(
    actions: DataFrame, allowed_lateness: dt.timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count late rows per input file, to help choose a watermark delay.

    A row's delay is how far its event time lags the maximum event time of all earlier files. The
    row is late if its delay is at least ``allowed_lateness``. ``max_delay_seconds`` is null for a
    file without late rows.
    """
    file_max_times = actions.groupBy("file_id").agg(F.max("event_time").alias("latest"))
    high_water_marks = scan_table(
        file_max_times, ["file_id"], reached=max_before(F.col("latest"))
    )

    delay_micros = F.unix_micros("reached") - F.unix_micros("event_time")
    late_delay = F.when(delay_micros >= allowed_lateness // _MICROSECOND, delay_micros)
    return (
        join_lookup(actions, high_water_marks.drop("latest"), "file_id")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_time").isNull()).alias("untimed_count"),
            F.count(late_delay).alias("late_count"),
            F.call_function("div", F.max(late_delay), F.lit(10**6)).alias(
                "max_delay_seconds"
            ),
        )
    )


def detect_outages(
    actions: DataFrame, min_gap: dt.timedelta = dt.timedelta(minutes=5)
) -> DataFrame:
    """Find gaps of at least ``min_gap`` between consecutive events.

    A gap that borders a timestamp from a reset clock has ``kind`` set to ``clock_fault`` and a null
    ``silent_seconds``. Any other gap is a ``silence``, regardless of its length.

    A qualifying gap cannot fit inside a tumbling window of length ``min_gap``, so only the first
    and last event of each window need to be sorted.
    """
    min_gap_micros = min_gap // _MICROSECOND
    window_bounds = actions.groupBy(
        F.window("event_time", f"{min_gap_micros} microseconds")
    ).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    gap_micros = F.unix_micros("following.first") - F.unix_micros("last")
    is_clock_fault = is_clock_reset(F.col("last"))
    return (
        scan_table(window_bounds.drop("window"), ["first"], following=next_row("first"))
        .where(gap_micros >= min_gap_micros)
        .select(
            F.col("last").alias("gap_start"),
            F.col("following.first").alias("gap_end"),
            F.when(is_clock_fault, "clock_fault").otherwise("silence").alias("kind"),
            F.when(~is_clock_fault, gap_micros / 10**6).alias("silent_seconds"),
        )
    )
