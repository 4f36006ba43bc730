"""Apply one operator to a corpus folder and store its report as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderloom.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    parser = ArgumentParser(prog="python -m orderloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=report.__doc__, description=report.__doc__
            )
            subparser.add_argument("corpus_dir", help="holds documents.parquet")
            subparser.add_argument("output", help="a folder that does not exist yet")
            subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("orderloom").getOrCreate()
    args.report(spark, args.corpus_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
