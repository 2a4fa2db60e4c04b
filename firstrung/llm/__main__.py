"""Run a named corpus query: ``python -m firstrung.llm <query> --data <folder> --output <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from firstrung.llm import queries
from firstrung.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="firstrung.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("--data", required=True, help="the corpus folder")
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
