"""Commands for querying and maintaining stored tables."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from pedalpulse.cli.arguments import (
    Subparsers,
    add_command,
    add_selection_arguments,
    add_setting_arguments,
    build_selection,
    get_settings,
    summary,
)
from pedalpulse.operators.selection import preview
from pedalpulse.plans.catalog import QUERIES
from pedalpulse.sources.keyed_table import KeyedTable
from pedalpulse.sources.tables import open_table


def add_commands(subparsers: Subparsers) -> None:
    """Register the ``query``, ``select``, ``preview`` and ``compact`` subcommands."""
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a data folder."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, func in QUERIES.items():
        data_help = "the folder that holds the Parquet tables"
        parser = _add_output_arguments(
            add_command(
                query_subparsers, name, _run_query, summary(func), data=data_help
            )
        )
        add_setting_arguments(parser, func)

    add_selection_arguments(
        _add_output_arguments(
            add_command(subparsers, "select", _select, table="a Parquet table")
        )
    )

    preview_parser = add_command(
        subparsers, "preview", _preview, table="a Parquet table"
    )
    preview_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    preview_parser.add_argument(
        "--whole", action="store_true", help="do not shorten long values"
    )

    add_command(
        subparsers,
        "compact",
        _compact,
        table="a table that jobs update; stop them first",
    )


def _add_output_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--rows", type=int, default=20, help="the most rows to print")
    parser.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )
    return parser


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    _write_or_show(QUERIES[args.name](spark, args.data, **get_settings(args)), args)


def _select(spark: SparkSession, args: Namespace) -> None:
    """Select columns and filter rows of a table; values are literals and never parsed as SQL."""
    df = open_table(spark, args.table)
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    _write_or_show(build_selection(args, numeric_columns).apply(df), args)


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Print a few rows of a table."""
    preview(open_table(spark, args.table), args.rows, shorten=not args.whole)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a keyed table into one directory and list the superseded directories."""
    table = KeyedTable.find(spark, args.table)
    if table is None:
        raise SystemExit(f"{args.table} is not a table that jobs update")
    table.compact()
    print(*table.superseded(), sep="\n")
