"""Skew-tolerant row numbers, running totals and lag/lead over ordered groups.

A window function processes each group in a single task, so a skewed group becomes a bottleneck.
This module range-partitions skewed (hot) groups into consecutive slices. Each slice is scanned
independently, then combined with the other slices' results using one summary row per slice.
Non-skewed groups use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pedalpulse.operators.partitioning import range_partition, get_shuffle_partitions
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.storage import checkpoint, materialize

# Below this size, a single task processes a group quickly regardless of its share of the rows.
MIN_HOT_ROWS = 20_000

# Smaller slices do not justify the overhead of a separate task.
MIN_SLICE_ROWS = 5_000

# Fraction of rows sampled to estimate group sizes.
PROBE_FRACTION = 0.01

_MIN_TASKS = 16

_GROUP = "_group"
_SLICE = "_slice"
_PLACE = "_place"


@dataclass(frozen=True)
class Fold:
    """A window calculation over an ordered group that can be evaluated slice by slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the value within a single slice or an unsliced group."""
    summary: Column
    """The aggregate expression that summarizes a slice."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over value from its group's slice summaries."""
    combine: Callable[[Column, Column], Column]
    """Merges the results of ``within`` and ``across`` into the final value."""


class Scan(Protocol):
    """Adds one column per named fold to ordered rows."""

    def __call__(self, rows: DataFrame, /, **folds: Fold) -> DataFrame: ...


def running_sum(value: Column) -> Fold:
    """The cumulative sum of ``value``, including the current row and treating nulls as 0."""
    amount = F.coalesce(value, F.lit(0))
    return Fold(
        within=lambda window: F.sum(amount).over(_running_frame(window)),
        summary=F.sum(amount),
        across=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        combine=lambda slice_sum, offset: slice_sum + F.coalesce(offset, F.lit(0)),
    )


def group_sum(value: Column) -> Fold:
    """The sum of ``value`` over the entire group."""
    return Fold(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=F.sum(value),
        across=lambda sums, window: F.sum(sums).over(_unbounded_frame(window)),
        combine=lambda slice_value, group_value: group_value,
    )


def group_max(value: Column) -> Fold:
    """The maximum ``value`` over the entire group."""
    return Fold(
        within=lambda window: F.max(value).over(_unbounded_frame(window)),
        summary=F.max(value),
        across=lambda maxima, window: F.max(maxima).over(_unbounded_frame(window)),
        combine=lambda slice_value, group_value: group_value,
    )


def max_before(value: Column) -> Fold:
    """The maximum ``value`` over the preceding rows."""
    return Fold(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=F.max(value),
        across=lambda maxima, window: F.max(maxima).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def last_non_null(value: Column) -> Fold:
    """The last non-null ``value`` up to and including the current row (forward fill)."""
    return Fold(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=F.max_by(value, F.when(value.isNotNull(), F.col(_PLACE))),
        across=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=F.coalesce,
    )


def previous_row(*columns: str) -> Fold:
    """The previous row's ``columns`` as a struct, or null for the first row of a group."""
    row = F.struct(*columns)
    return Fold(
        within=lambda window: F.lag(row).over(window),
        summary=F.max_by(row, _PLACE),
        across=lambda last_rows, window: F.lag(last_rows).over(window),
        combine=F.coalesce,
    )


def next_row(*columns: str) -> Fold:
    """The next row's ``columns`` as a struct, or null for the last row of a group."""
    row = F.struct(*columns)
    return Fold(
        within=lambda window: F.lead(row).over(window),
        summary=F.min_by(row, _PLACE),
        across=lambda first_rows, window: F.lead(first_rows).over(window),
        combine=F.coalesce,
    )


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], name: str = "row_no"
) -> DataFrame:
    """Sort the table globally and prepend a column of consecutive row numbers starting at 1.

    Tied rows get consecutive numbers. The table is shuffled once.
    """
    sliced = checkpoint(_slice(rows, order_by, get_shuffle_partitions(rows)))
    slice_stats = sliced.groupBy(_SLICE).agg(F.min(_PLACE), F.count("*"))
    # Safe to collect: one row per shuffle partition, regardless of table size.
    offsets, next_row_number = [], 1
    for slice_id, first_position, size in sorted(slice_stats.collect()):
        offsets.append((slice_id, next_row_number - first_position))
        next_row_number += size
    offsets_df = create_local_dataframe(
        rows.sparkSession, offsets, f"{_SLICE} int, _shift long"
    )
    joined = sliced.join(F.broadcast(offsets_df), _SLICE)
    return joined.select((F.col(_PLACE) + F.col("_shift")).alias(name), *rows.columns)


def scan_table(
    rows: DataFrame, order_by: Sequence[Column | str], /, **folds: Fold
) -> DataFrame:
    """Add one column per fold, evaluated over the entire table sorted by ``order_by``."""
    sliced = materialize(
        _slice(rows.withColumn(_GROUP, F.lit(0)), order_by, None), "slices"
    )
    return _scan_slices(None, sliced, **folds).drop(_GROUP, _SLICE, _PLACE)


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    transform: Callable[[DataFrame, Scan], DataFrame],
    *,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Run ``transform(rows, scan)``, where ``scan`` evaluates folds per ordered group of ``keys``.

    ``transform`` may scan, filter and scan again, but must not drop columns between scans. It is
    called once for the non-skewed groups and once for the hot groups, if there are any.

    Hot groups are detected from ``sized_like``, which defaults to ``rows``. Pass a cheaper table
    with the same keys, such as the unparsed input; the choice only affects performance.
    """
    group_window = Window.partitionBy(*keys).orderBy(*order_by)

    def scan_unsliced(df: DataFrame, /, **folds: Fold) -> DataFrame:
        return df.withColumns(
            {name: f.within(group_window) for name, f in folds.items()}
        )

    hot_groups = find_skewed_groups(rows if sized_like is None else sized_like, keys)
    if not hot_groups:
        return transform(rows, scan_unsliced)

    is_hot = F.xxhash64(*keys).isin(*hot_groups)
    # Size slices by row count: Spark uses compressed size, which is tiny for near-duplicate rows.
    num_slices = min(
        _get_task_count(rows), sum(hot_groups.values()) // MIN_SLICE_ROWS + 1
    )
    hot_rows = rows.where(is_hot).withColumn(_GROUP, F.struct(*keys))
    sliced = materialize(_slice(hot_rows, [*keys, *order_by], num_slices), "slices")
    hot_result = transform(sliced, partial(_scan_slices, num_slices)).drop(
        _GROUP, _SLICE, _PLACE
    )
    return transform(rows.where(~is_hot), scan_unsliced).unionByName(hot_result)


def find_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return estimated row counts by key hash for groups exceeding one task's share of the rows.

    The result has at most one entry per task. Sizes are estimated from a sample; misclassifying a
    group changes how it is processed, but not the output.
    """
    sample = rows.select(*keys).sample(PROBE_FRACTION, seed=0)
    sizes = sample.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    rows_per_task = sizes.select(F.sum("count") / _get_task_count(rows)).scalar()
    size = F.col("count")
    hot_groups = sizes.where(
        (size > rows_per_task) & (size >= MIN_HOT_ROWS * PROBE_FRACTION)
    )
    return {
        key_hash: round(sampled / PROBE_FRACTION)
        for key_hash, sampled in hot_groups.collect()
    }


def _get_task_count(rows: DataFrame) -> int:
    return max(get_shuffle_partitions(rows), _MIN_TASKS)


def _slice(
    rows: DataFrame, order_by: Sequence[Column | str], count: int | None
) -> DataFrame:
    """Range-partition ``rows`` into ``count`` slices and add each row's slice ID and position.

    Spark resamples the range boundaries on every action, so the result must be materialized before
    it is reused.
    """
    return (
        range_partition(rows, order_by, count)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _PLACE: F.monotonically_increasing_id()}
        )
    )


def _scan_slices(count: int | None, rows: DataFrame, /, **folds: Fold) -> DataFrame:
    """Evaluate folds over sliced rows, using one task per slice if the slice ``count`` is known."""
    summary_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    slice_window = Window.partitionBy(_GROUP, _SLICE).orderBy(_PLACE)

    summaries = rows.groupBy(_GROUP, _SLICE).agg(
        *(fold.summary.alias(name) for name, fold in folds.items())
    )
    # Safe to broadcast: at most one row per shuffle partition plus one per hot group.
    carry_over = summaries.select(
        _GROUP,
        _SLICE,
        F.struct(
            *(
                fold.across(F.col(name), summary_window).alias(name)
                for name, fold in folds.items()
            )
        ).alias("_carried"),
    )
    partitioned = rows if count is None else rows.repartitionById(count, _SLICE)
    return (
        partitioned.withColumns(
            {name: fold.within(slice_window) for name, fold in folds.items()}
        )
        .join(F.broadcast(carry_over), [_GROUP, _SLICE])
        .withColumns(
            {
                name: f.combine(F.col(name), F.col("_carried")[name])
                for name, f in folds.items()
            }
        )
        .drop("_carried")
    )


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
