"""Per-batch console reports whose cost scales with the batch size rather than the table size."""

import threading
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.operators.selection import Selection
from pedalpulse.sources.keyed_table import KeyedTable

Report = Callable[[DataFrame, KeyedTable, int], DataFrame]
"""Returns the rows to print, given a batch's changed rows, the table and the row limit."""

_console_lock = threading.Lock()


def print_rows(name: str, batch_id: int, df: DataFrame, count: int) -> None:
    """Print a title and up to ``count`` untruncated rows, never interleaved with other streams."""
    with _console_lock:
        print(f"{name} after batch {batch_id}")
        df.show(count, truncate=False)


def make_changed_rows_report(*sort_columns: str) -> Report:
    """Build a report of a batch's changed rows, sorted. If over the limit, keep the last rows."""

    def report(changed_df: DataFrame, table: KeyedTable, count: int) -> DataFrame:
        return (
            changed_df.orderBy(*map(F.desc, sort_columns))
            .limit(count)
            .orderBy(*sort_columns)
        )

    return report


class TopRowsReport:
    """Incrementally maintains the top N rows of a selection over the whole table.

    The top rows are cached and each batch is merged into them. All other rows sorted after the last
    cached row, so the result is exact as long as it does not extend past that cutoff. The full
    table is read only for a job's first batch, and when cached rows fall below the cutoff or stop
    matching the filter.
    """

    def __init__(self, selection: Selection):
        self._selection = selection
        self._shown: pa.Table | None = None

    def __call__(
        self, changed_df: DataFrame, table: KeyedTable, count: int
    ) -> DataFrame:
        top_n = None if self._shown is None else self._updated(changed_df, table, count)
        if top_n is None:
            matched_df = self._selection.matching(table.read())
            top_n = (
                matched_df.orderBy(*self._selection.order(), *table.keys)
                .limit(count)
                .toArrow()
            )
        self._shown = top_n
        return self._selection.project(changed_df.sparkSession.createDataFrame(top_n))

    def _updated(
        self, changed_df: DataFrame, table: KeyedTable, count: int
    ) -> pa.Table | None:
        spark = changed_df.sparkSession
        candidates_df = table.newest(
            changed_df.unionByName(spark.createDataFrame(self._shown))
        )
        # Empty unless the cached rows reached the limit; only then can other matching rows exist.
        cutoff_df = spark.createDataFrame(
            self._shown.slice(min(count - 1, len(self._shown)))
        )
        flagged_df = self._selection.matching(candidates_df).withColumn(
            "_limit", F.lit(False)
        )
        flagged_df = flagged_df.unionByName(cutoff_df.withColumn("_limit", F.lit(True)))
        top_n_df = flagged_df.orderBy(
            *self._selection.order(), *table.keys, "_limit"
        ).limit(count)
        top_n = top_n_df.toArrow()
        return (
            None if any(top_n["_limit"].to_pylist()) else top_n.drop_columns("_limit")
        )
