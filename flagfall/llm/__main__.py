"""Run a text operator on the ``documents`` table of a data folder, and save its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flagfall.llm import queries
from flagfall.queries import get_module_queries
from flagfall.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="flagfall.llm", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8] (default: as spark-submit says)",
    )
    parser.add_argument(
        "name", choices=sorted(jobs), metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"flagfall {args.name}", args.master
    )
    jobs[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
