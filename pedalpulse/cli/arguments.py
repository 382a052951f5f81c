"""Argument parsing helpers shared by the CLI commands."""

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import SparkSession

from pedalpulse.operators.selection import Condition, Selection, SortKey

Subparsers = argparse._SubParsersAction
CommandHandler = Callable[[SparkSession, argparse.Namespace], None]

# Job and query parameters that can be set from the command line.
_SETTINGS: dict[str, dict[str, Any]] = {
    "window": {"help": "the length of a window"},
    "slide": {"help": "the time between the starts of windows"},
    "lateness": {"help": "how far behind the feed a row may be and still count"},
    "strict": {"help": "fail on a bad line", "action": "store_true"},
    "separator": {"help": "the character between CSV fields"},
    "delivery": {
        "help": "the delivery's number, if file names do not hold it",
        "type": int,
    },
    "stations": {"help": "the Parquet table of stations"},
    "day": {"help": "the day, as YYYY-MM-DD", "type": dt.date.fromisoformat},
    "history": {"help": "the Parquet table of earlier trips"},
    "since": {
        "help": "the first day to judge, as YYYY-MM-DD",
        "type": dt.date.fromisoformat,
    },
    "factor": {"help": "how many times the usual value is still normal", "type": float},
    "limit_minutes": {"help": "how long a door may stay open", "type": float},
    "landmark": {"help": "the town, as it is listed"},
    "station": {"help": "the name of the one station to look at"},
    "count": {"help": "how many rows to give", "type": int},
    "key": {"help": "the column whose values name the folders"},
    "seed": {"help": "chooses the random values", "type": int},
    "hold_pieces": {
        "help": "cache the paired trips in this many partitions",
        "type": int,
    },
}


def summary(func: Callable[..., object]) -> str:
    """Return the first line of a function's docstring."""
    return (inspect.getdoc(func) or "").partition("\n")[0]


def add_command(
    subparsers: Subparsers,
    name: str,
    handler: CommandHandler,
    description: str | None = None,
    /,
    **path_args: str,
) -> argparse.ArgumentParser:
    """Add a subcommand with positional ``path_args``; help defaults to the handler's docstring."""
    description = description or summary(handler)
    parser = subparsers.add_parser(
        name,
        help=description,
        description=description,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    for arg_name, help_text in path_args.items():
        parser.add_argument(arg_name, help=help_text)
    parser.set_defaults(run=handler)
    return parser


def add_setting_arguments(
    parser: argparse.ArgumentParser, func: Callable[..., object]
) -> None:
    """Add an option for each setting that ``func`` accepts, using its signature's defaults."""
    parameters = inspect.signature(func).parameters
    setting_names = [name for name in parameters if name in _SETTINGS]
    for name in setting_names:
        default = parameters[name].default
        kwargs = (
            {"required": True}
            if default is inspect.Parameter.empty
            else {"default": default}
        )
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs, **_SETTINGS[name])
    parser.set_defaults(offered=setting_names)


def get_settings(args: argparse.Namespace) -> dict[str, Any]:
    """Return the parsed options from :func:`add_setting_arguments` as keyword arguments."""
    return {name: getattr(args, name) for name in args.offered}


def add_selection_arguments(
    parser: argparse.ArgumentParser, default_order: Sequence[str] = ()
) -> None:
    """Add the column selection, filter and sort options to ``parser``."""
    parser.add_argument(
        "--columns",
        nargs="+",
        default=[],
        help="the columns, or COLUMN:NEW_NAME, if not all",
    )
    parser.add_argument(
        "--where",
        nargs=3,
        action="append",
        default=[],
        metavar=("COLUMN", "COMPARISON", "VALUE"),
        help="a condition such as: duration '>=' 600; may be repeated",
    )
    parser.add_argument(
        "--order-by", nargs="+", default=default_order, help="columns, or COLUMN:desc"
    )


def build_selection(
    args: argparse.Namespace, numeric_columns: Collection[str]
) -> Selection:
    """Build a ``Selection`` from the options added by :func:`add_selection_arguments`.

    Filter values for ``numeric_columns`` are parsed as numbers.
    """
    columns = [
        tuple(name.split(":", 1)) if ":" in name else name for name in args.columns
    ]

    def parse_condition(column: str, comparison: str, raw_value: str) -> Condition:
        if Selection(columns).source_of(column) not in numeric_columns:
            return Condition(column, comparison, raw_value)
        number = (
            int(raw_value) if raw_value.lstrip("+-").isdigit() else float(raw_value)
        )
        return Condition(column, comparison, number)

    sort_keys = [
        SortKey(key.removesuffix(":desc"), key.endswith(":desc"))
        for key in args.order_by
    ]
    return Selection(
        columns, [parse_condition(*parts) for parts in args.where], sort_keys
    )
