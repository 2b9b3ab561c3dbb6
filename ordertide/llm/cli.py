"""Run one corpus query over a folder of tables, and write its whole result as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordertide.llm import queries
from ordertide.session import STARTUP_SETTINGS


def write_result(
    query: Callable[[SparkSession, str], DataFrame], path_args: Sequence[str]
) -> None:
    """Parse the input and output paths from `path_args`, run `query` and write it as Parquet."""
    parser = argparse.ArgumentParser(description=inspect.getdoc(query))
    parser.add_argument(
        "tables", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(path_args)
    spark = (
        SparkSession.builder.appName("ordertide")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    query(spark, args.tables).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in queries.ALL}
    parser = argparse.ArgumentParser(
        prog="python -m ordertide.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("places", nargs=argparse.REMAINDER, help="TABLES OUTPUT")
    args = parser.parse_args(argv)
    write_result(queries_by_name[args.query], args.places)
