"""Commands that list and run the named queries over a data directory."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame

from assaykit.assessment import queries as assessment
from assaykit.cli.options import Commands, add_command
from assaykit.ledger import queries as ledger
from assaykit.models import queries as models
from assaykit.plans import queries as plans
from assaykit.report import queries as report
from assaykit.responses import queries as responses
from assaykit.session import build_session
from assaykit.sources import queries as sources

# Every public function in a ``queries`` module takes a SparkSession and a data directory.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (assessment, report, plans, sources, responses, ledger, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def list_queries(_: Namespace) -> None:
    """List the named queries and their descriptions."""
    width = max(map(len, QUERIES))
    for name, function in sorted(QUERIES.items()):
        print(f"{name:{width}}  {inspect.getdoc(function).splitlines()[0]}")


def query(args: Namespace) -> None:
    """Run a named query over a data directory, and show or save its result."""
    result = QUERIES[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.save(args.output, args.format, header=True)
    else:
        result.show(args.rows, truncate=60)


def add_commands(subparsers: Commands) -> None:
    """Register the ``list-queries`` and ``query`` subcommands."""
    add_command(subparsers, list_queries)

    parser = add_command(subparsers, query)
    parser.add_argument("name", choices=sorted(QUERIES), metavar="name")
    parser.add_argument(
        "--data-dir", required=True, help="folder of <table>.parquet inputs"
    )
    parser.add_argument("--output", help="new folder for the whole result")
    parser.add_argument(
        "--format", default="parquet", help="format of the saved result"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show if nothing is saved"
    )
