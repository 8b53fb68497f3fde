"""Commands for querying and inspecting results."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moderato.cli import options
from moderato.plans import (
    classification,
    history,
    log,
    models,
    request_log,
    samples,
    senders,
    wordlist,
)
from moderato.sinks.versioned import VersionedTable


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `plans` modules, keyed by name."""
    return {
        name: function
        for module in (
            senders,
            log,
            classification,
            wordlist,
            models,
            history,
            request_log,
            samples,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def add_commands(subparsers) -> None:
    parser = options.add_command(subparsers, query, options.data)
    parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else its first rows are shown",
    )
    parser = options.add_command(subparsers, show)
    parser.add_argument("table", help="folder of a versioned table")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over the input tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a job's output table."""
    VersionedTable(spark, args.table).read().show(truncate=60)
