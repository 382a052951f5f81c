"""Run a predefined corpus query: ``python -m pedalpulse.llm NAME DATA OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pedalpulse.cli.arguments import summary
from pedalpulse.llm import queries
from pedalpulse.session import build_session

_QUERIES = (
    queries.nearest_embeddings,
    queries.url_verdicts,
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.license_labels,
    queries.quality_verdicts,
    queries.source_mix,
    queries.pseudo_likelihoods,
    queries.token_round_trips,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query and write its result as Parquet, creating a session if needed."""
    parser = argparse.ArgumentParser(prog="python -m pedalpulse.llm")
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=summary(query).replace("%", "%%")
        )
        subparser.add_argument("data", help="the folder that holds the Parquet tables")
        subparser.add_argument("output", help="the new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(args.name), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
