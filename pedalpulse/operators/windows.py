"""Time-windowed counts for batch and streaming DataFrames."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.functions.times import midnight

# Timestamps on or after this date indicate a faulty clock.
FUTURE_DATE_CUTOFF = dt.date(2100, 1, 1)


def count_per_window(
    df: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    size: str,
    slide: str | None = None,
    name: str = "count",
) -> DataFrame:
    """Return ``keys``, ``window_start``, ``window_end`` and each group's row count as ``name``.

    Windows have duration ``size``, such as ``"3 minutes"``, and start every ``slide`` from the Unix
    epoch; omit ``slide`` for tumbling windows. The start is inclusive and the end exclusive. Rows
    with a null ``time`` are dropped. No watermark is set, so a stream counts all late rows and
    keeps every window in state.
    """
    windowed = df.groupBy(*keys, F.window(time, size, slide or size))
    return windowed.agg(F.count("*").alias(name)).select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        name,
    )


def count_per_watermarked_window(
    df: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    size: str,
    lateness: str,
    name: str = "count",
    future_cutoff: dt.date = FUTURE_DATE_CUTOFF,
) -> DataFrame:
    """Count like :func:`count_per_window`, using a watermark to bound streaming state.

    A window is evicted once its end is ``lateness`` behind the start of the latest window seen in
    earlier batches. Rows that arrive for an evicted window are dropped.

    The watermark depends only on event time. Rows dated ``future_cutoff`` or later are counted but
    do not advance it; otherwise one such row would permanently make all valid rows late.
    """
    start = F.col("_window.start")
    end = F.col("_window.end")
    # Spark's watermark starts at the epoch, so pre-epoch rows would otherwise always be late.
    watermark_time = F.greatest(end, F.timestamp_millis(F.lit(1)))
    windowed = df.select(*keys, F.window(time, size).alias("_window")).select(
        *keys,
        start.alias("window_start"),
        end.alias("window_end"),
        F.when(start < midnight(future_cutoff), watermark_time).alias("_clock"),
    )
    # A window's end can be a full window ahead of its events, so add its size to the delay.
    return (
        windowed.withWatermark("_clock", f"{lateness} {size}")
        .groupBy(*windowed.columns)
        .agg(F.count("*").alias(name))
        .drop("_clock")
    )
