"""Event sequence operators built on skew-tolerant scans of ordered groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.operators.ordered import (
    Scan,
    group_max,
    group_sum,
    last_non_null,
    next_row,
    previous_row,
    running_sum,
    scan_groups,
)


def collapse_runs(
    events: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    value: str,
    ties: Sequence[str] = (),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Collapse each key's consecutive events with the same ``value`` into one row per run.

    Events are ordered by ``time``, then ``ties``, then ``value``. Each row has the keys, a 1-based
    ``run_no``, the value, ``started_at``, ``ended_at`` (the start of the next run, or null),
    ``event_count`` and ``last_seen_at`` (the time of the key's last event). For ``sized_like``, see
    :func:`scan_groups`.
    """
    one = F.lit(1)

    def build_runs(df: DataFrame, scan: Scan) -> DataFrame:
        df = scan(
            df,
            _before=previous_row(value),
            _no=running_sum(one),
            _all=group_sum(one),
            last_seen_at=group_max(F.col(time)),
        )
        prev_event = F.col("_before")
        next_run = F.col("_next")
        run_starts = df.where(
            prev_event.isNull() | ~prev_event[value].eqNullSafe(F.col(value))
        )
        return scan(
            run_starts, run_no=running_sum(one), _next=next_row(time, "_no")
        ).select(
            *keys,
            "run_no",
            value,
            F.col(time).alias("started_at"),
            next_run[time].alias("ended_at"),
            (F.coalesce(next_run["_no"], F.col("_all") + 1) - F.col("_no")).alias(
                "event_count"
            ),
            "last_seen_at",
        )

    order_by = [time, *ties, value]
    return scan_groups(
        events.select(*keys, *order_by),
        keys,
        order_by,
        build_runs,
        sized_like=sized_like,
    )


def as_of_join(
    events: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    name: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the latest update for its key at or before its ``time``.

    The struct column ``name`` holds the update's time and payload columns, or null if no update
    matches. Ties on time resolve to the update with the greatest payload. Null keys and times never
    match. For ``sized_like``, see :func:`scan_groups`.

    Both tables are unioned into one timeline per key, which avoids a many-to-many join.
    """
    payload_cols = [column for column in updates.columns if column not in (*keys, time)]
    valid_updates = updates.dropna(subset=[*keys, time])
    timeline = events.unionByName(
        valid_updates.select(
            *keys, time, F.struct(time, *payload_cols).alias("_update")
        ),
        allowMissingColumns=True,
    )
    update = F.col("_update")

    def attach_latest_update(df: DataFrame, scan: Scan) -> DataFrame:
        forward_filled = scan(df, **{name: last_non_null(update)})
        return forward_filled.where(update.isNull()).select(*events.columns, name)

    order_by = [time, update.asc_nulls_last()]
    return scan_groups(
        timeline, keys, order_by, attach_latest_update, sized_like=sized_like
    )


def number_duplicates(df: DataFrame, name: str = "copy_no") -> DataFrame:
    """Number the duplicates of each distinct row starting at 1, making every row unique."""

    def add_duplicate_number(duplicates: DataFrame, scan: Scan) -> DataFrame:
        return scan(duplicates, **{name: running_sum(F.lit(1))})

    # Duplicates are interchangeable, so any column works as the sort key.
    return scan_groups(df, df.columns, df.columns[:1], add_duplicate_number)
