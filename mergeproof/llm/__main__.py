"""Command-line entry point: ``python -m mergeproof.llm QUERY --input FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from mergeproof.llm.queries import QUERIES
from mergeproof.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Apply one operator to a corpus and write its result."""
    parser = argparse.ArgumentParser(prog="mergeproof.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the corpus's tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(
        f"mergeproof {args.query.__name__}"
    )
    args.query(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
