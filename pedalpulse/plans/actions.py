"""Queries on the action feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pedalpulse.actions import counts, timeliness
from pedalpulse.actions.bursts import detect_bursts
from pedalpulse.jobs import actions as jobs
from pedalpulse.operators.selection import Condition, Selection, SortKey
from pedalpulse.sources.tables import read_table, table_path
from pedalpulse.storage import scratch_path
from pedalpulse.streaming.replay import (
    REPLAY_OPTIONS,
    Replay,
    replay_lines,
    run_over_table,
)


def action_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events per action and 3-minute window in batch mode."""
    return counts.count_actions_per_window(read_table(spark, data_dir, "actions"))


def action_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON feed into counts per action and 3-minute window, ordered by time."""
    return replay_lines(
        read_table(spark, data_dir, "action_lines"), jobs.start_window_report
    )


def action_counts_live_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON feed and rank per-action window counts of at least 2, excluding ``close``."""
    ranking = Selection(
        columns=[("window_end", "time"), "action", ("event_count", "total")],
        where=[Condition("action", "!=", "close"), Condition("total", ">=", 2)],
        order_by=[SortKey("total", descending=True), "time", "action"],
    )
    start_job = partial(
        jobs.start_window_report, selection=ranking, name="action_ranking"
    )
    return replay_lines(read_table(spark, data_dir, "action_lines"), start_job)


def close_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON feed and count close events (case-insensitive) per 3-minute window."""
    return replay_lines(
        read_table(spark, data_dir, "action_lines"), jobs.start_close_counts
    )


def open_close_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the JSON stream into independent window counts of close and open events."""
    return replay_lines(read_table(spark, data_dir, "action_lines"), jobs.start_fanout)


def action_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON feed into a typed table, quarantining malformed lines."""
    return replay_lines(read_table(spark, data_dir, "action_lines"), jobs.start_ingest)


def running_close_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the actions into a running count for each case variant of ``close``."""
    return run_over_table(
        spark, table_path(data_dir, "actions"), jobs.start_close_totals
    )


def action_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the actions and upsert window counts into a table, restarting the job once."""
    replay = Replay(read_table(spark, data_dir, "actions"), "parquet", waves=2)
    output = scratch_path(spark, "action-counts")
    replay.feed(
        jobs.start_stored_counts(spark, replay.source, output, REPLAY_OPTIONS), waves=1
    )
    return replay.feed(
        jobs.start_stored_counts(spark, replay.source, output, REPLAY_OPTIONS)
    )


def action_counts_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the actions into window counts, evicting state with a ten-minute watermark."""
    replay = Replay(read_table(spark, data_dir, "actions"), "parquet", waves=6)
    return replay.run(jobs.start_recent_counts)


def open_close_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and close events per 3-minute window, with a running open balance."""
    return counts.open_close_balance(read_table(spark, data_dir, "actions"))


def action_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows that lag the latest event in earlier files by ten minutes or more."""
    return timeliness.count_late_rows_per_file(read_table(spark, data_dir, "actions"))


def action_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps of five minutes or more in the action feed."""
    return timeliness.detect_outages(read_table(spark, data_dir, "actions"))


def action_bursts(spark: SparkSession, data_dir: str, factor: float = 5) -> DataFrame:
    """Find periods when the event rate exceeds ``factor`` times that day's median rate."""
    return detect_bursts(read_table(spark, data_dir, "actions"), factor)
