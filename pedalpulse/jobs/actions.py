"""Streaming jobs for the action feed.

Each job reads from ``source``, writes its table and checkpoint to ``output``, and resumes when
restarted with the same directory. By default, malformed lines do not fail a job. The aggregation
jobs expose their current counts as a SQL view called ``name``.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse.actions import counts
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.operators.selection import Selection
from pedalpulse.schemas import ACTION
from pedalpulse.sources.action_records import may_have_action, parse_actions
from pedalpulse.sources.quarantine import get_valid_records
from pedalpulse.streaming.job import StreamJob, start_job_group
from pedalpulse.streaming.options import DEFAULT_OPTIONS, StreamOptions
from pedalpulse.streaming.reports import TopRowsReport, make_changed_rows_report
from pedalpulse.streaming.sinks import load_into_table, merge_counts
from pedalpulse.streaming.watch import read_lines_stream, read_table_stream

_TIME_SORT_COLUMNS = ("window_end", "action")

ALL_BY_TIME = Selection(order_by=_TIME_SORT_COLUMNS)


def _parse_valid_actions(lines: DataFrame) -> DataFrame:
    return get_valid_records(parse_actions(lines), ACTION)


def start_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    strict: bool = False,
    name: str = "action_ingest",
) -> StreamJob:
    """Ingest a JSON Lines directory into a typed table, quarantining malformed lines.

    If ``strict``, a malformed line fails the job instead.
    """
    parsed = parse_actions(read_lines_stream(spark, source, options))
    return load_into_table(parsed, ACTION, output, options, name=name, strict=strict)


def start_window_report(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    window: str = counts.ACTION_WINDOW,
    selection: Selection = ALL_BY_TIME,
    name: str = "action_counts",
) -> StreamJob:
    """Count JSON Lines events per action and window, and print a selection of the counts.

    ``selection`` queries the running totals, with columns ``action``, ``window_end`` and
    ``event_count``. Its top rows are printed after each batch; the job's result has all its rows.
    """
    window_counts = counts.count_actions_per_window(
        _parse_valid_actions(read_lines_stream(spark, source, options)), window
    )
    counts_by_end = window_counts.drop("window_start")
    # Validate the selection on an empty DataFrame so errors surface before the stream starts.
    selection.apply(create_local_dataframe(spark, [], counts_by_end.schema))
    job = merge_counts(
        counts_by_end, output, options, name=name, report=TopRowsReport(selection)
    )
    return replace(job, result=lambda: selection.apply(job.result()))


def start_close_counts(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    window: str = counts.ACTION_WINDOW,
    name: str = "close_counts",
) -> StreamJob:
    """Count JSON Lines close events per window and action spelling, and print updated counts."""
    candidates = read_lines_stream(spark, source, options).where(
        may_have_action("close")
    )
    window_counts = counts.count_actions_per_window(
        _parse_valid_actions(candidates).where(counts.is_action("close")), window
    )
    return merge_counts(
        window_counts,
        output,
        options,
        name=name,
        report=make_changed_rows_report(*_TIME_SORT_COLUMNS),
    )


def start_fanout(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    actions: Sequence[str] = ("close", "open"),
    window: str = counts.ACTION_WINDOW,
    name: str = "branch",
) -> StreamJob:
    """Compute and print window counts concurrently for the given actions in a JSON Lines feed.

    Each action is matched exactly and has its own query, subdirectory of ``output`` and view
    ``<name>_<action>``, so one can lag or be added later without affecting the others.
    """
    if len({action.lower() for action in actions}) < len(set(actions)):
        raise ValueError("actions that differ only in letter case would share a view")
    lines = read_lines_stream(spark, source, options)

    def start_branch(action: str) -> StreamJob:
        candidates = _parse_valid_actions(lines.where(may_have_action(action)))
        window_counts = counts.count_actions_per_window(
            candidates.where(F.col("action") == action), window
        )
        view = f"{name}_{action}"
        report = TopRowsReport(ALL_BY_TIME)
        return merge_counts(
            window_counts, f"{output}/{action}", options, name=view, report=report
        )

    return start_job_group(partial(start_branch, action) for action in actions)


def start_close_totals(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    name: str = "close_totals",
) -> StreamJob:
    """Stream an action table and maintain a running count of close events per action spelling."""
    close_events = read_table_stream(spark, source, ACTION, options).where(
        counts.is_action("close")
    )
    return merge_counts(
        counts.count_by_action(close_events), output, options, name=name
    )


def start_stored_counts(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    window: str = counts.ACTION_WINDOW,
    name: str = "stored_action_counts",
) -> StreamJob:
    """Stream an action table and upsert its window counts, including late-arriving rows."""
    window_counts = counts.count_actions_per_window(
        read_table_stream(spark, source, ACTION, options), window
    )
    return merge_counts(window_counts, output, options, name=name)


def start_recent_counts(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    window: str = counts.ACTION_WINDOW,
    lateness: str = "10 minutes",
    name: str = "recent_action_counts",
) -> StreamJob:
    """Stream an action table and upsert its window counts, using a watermark to bound state.

    Rows that arrive more than ``lateness`` behind the latest event time may be dropped.
    """
    actions = read_table_stream(spark, source, ACTION, options)
    window_counts = counts.count_actions_with_watermark(actions, lateness, window)
    return merge_counts(window_counts, output, options, name=name)
