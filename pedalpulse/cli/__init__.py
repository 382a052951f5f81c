"""Command-line interface with one subcommand per job."""

import argparse
import signal
from collections.abc import Sequence

from pyspark.errors import AnalysisException, DateTimeException
from pyspark.sql import SparkSession

from pedalpulse.cli import batch, explore, streams
from pedalpulse.session import build_session

# Raised for invalid paths, names and values. The message is more useful than a traceback.
_USER_ERRORS = (AnalysisException, DateTimeException, FileExistsError, ValueError)


def build_parser() -> argparse.ArgumentParser:
    """Return the parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="pedalpulse",
        description="Jobs for bike-share trips, door actions and sensor feeds. "
        "A location is any path or URI that Spark can reach.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (batch, streams, explore):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a session if ``spark`` is not provided."""
    args = build_parser().parse_args(argv)
    name = f"pedalpulse {args.command}"
    try:
        args.run(spark or _create_session(name), args)
    except _USER_ERRORS as error:
        raise SystemExit(f"{name}: {error}") from error
    except KeyboardInterrupt:
        raise SystemExit(f"{name}: interrupted") from None


def _create_session(name: str) -> SparkSession:
    spark = build_session(name)
    # PySpark's SIGINT handler calls the JVM, which fails if it interrupts another JVM call.
    signal.signal(signal.SIGINT, signal.default_int_handler)
    return spark
