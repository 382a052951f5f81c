"""Commands for the streaming jobs."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from pedalpulse.cli.arguments import (
    Subparsers,
    add_command,
    add_selection_arguments,
    add_setting_arguments,
    build_selection,
    get_settings,
    summary,
)
from pedalpulse.jobs import actions, bikeshare, door_alerts, sensors
from pedalpulse.streaming.job import StreamJob
from pedalpulse.streaming.options import DEFAULT_OPTIONS, StreamOptions

_JSON = "the folder of JSON lines to watch"
_CSV = "the pattern of the CSV folders to watch, such as 'feed/*.csv'"
_TABLE = "the Parquet table to watch"
_OUTPUT = "the folder for the job's table and progress; give the same one to resume"

_JOBS = {
    "ingest-actions": (actions.start_ingest, _JSON),
    "action-report": (actions.start_window_report, _JSON),
    "close-counts": (actions.start_close_counts, _JSON),
    "open-close-counts": (actions.start_fanout, _JSON),
    "close-totals": (actions.start_close_totals, _TABLE),
    "stored-action-counts": (actions.start_stored_counts, _TABLE),
    "recent-action-counts": (actions.start_recent_counts, _TABLE),
    "ingest-readings": (sensors.start_ingest, _CSV),
    "sensor-states": (sensors.start_states, _CSV),
    "sensor-counts": (sensors.start_window_counts, _CSV),
    "published-sensor-counts": (sensors.start_published_counts, _CSV),
    "sliding-sensor-counts": (sensors.start_sliding_counts, _TABLE),
    "dedup-readings": (sensors.start_dedup, _TABLE),
    "latest-sensor-states": (sensors.start_latest_states, _TABLE),
    "door-alerts": (door_alerts.start_door_alerts, _TABLE),
    "landmark-demand": (bikeshare.start_landmark_demand, _TABLE),
    "overlong-rides": (bikeshare.start_overlong_alerts, _TABLE),
}


def add_commands(subparsers: Subparsers) -> None:
    """Register the streaming subcommands."""
    for name, (start, source_help) in _JOBS.items():
        handler = partial(_run_stream, start)
        parser = add_command(
            subparsers,
            name,
            handler,
            summary(start),
            source=source_help,
            output=_OUTPUT,
        )
        add_setting_arguments(parser, start)
        _add_stream_arguments(parser)
        if start is actions.start_window_report:
            add_selection_arguments(parser, actions.ALL_BY_TIME.order_by)


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=DEFAULT_OPTIONS.files_per_batch,
        help="the most new files in a batch, or 0 for all",
    )
    parser.add_argument(
        "--bytes-per-batch", type=int, help="size batches by bytes instead"
    )
    parser.add_argument(
        "--write-tasks",
        type=int,
        default=DEFAULT_OPTIONS.max_write_tasks,
        help="the most tasks that write a batch's changed counts, or 0 for no limit",
    )
    parser.add_argument(
        "--once", action="store_true", help="end when the present files are done"
    )
    parser.add_argument(
        "--interval",
        default=DEFAULT_OPTIONS.interval,
        help="how often to look for new files",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=DEFAULT_OPTIONS.show_rows,
        help="the most rows that a report prints after each batch",
    )


def _run_stream(
    start: Callable[..., StreamJob], spark: SparkSession, args: Namespace
) -> None:
    options = StreamOptions(
        files_per_batch=args.files_per_batch or None,
        once=args.once,
        interval=args.interval,
        show_rows=args.rows,
        bytes_per_batch=args.bytes_per_batch,
        max_write_tasks=args.write_tasks or None,
    )
    selection_kwargs = (
        {"selection": build_selection(args, ["event_count"])} if "where" in args else {}
    )
    start(
        spark,
        args.source,
        args.output,
        options,
        **get_settings(args),
        **selection_kwargs
    ).wait()
