"""Commands that audit queries against a remote system or extract their results."""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame

from assaykit.cli.options import Commands, add_command, json_object
from assaykit.ledger.attempts import CONNECTOR_MODE, JDBC_MODE
from assaykit.ledger.batches import DEFAULT_SAMPLE_ROWS, DEFAULT_TIMEOUT_SECONDS
from assaykit.plans.batch_audit import (
    BatchAudit,
    audit_connector_batches,
    audit_jdbc_batches,
)
from assaykit.plans.rest_query import run_rest_queries
from assaykit.plans.support_packs import write_support_packs
from assaykit.responses.paging import assemble_extracts
from assaykit.session import build_session
from assaykit.sources.connector import connector_query_scan
from assaykit.sources.jdbc import JdbcPartitioning, jdbc_query_scan
from assaykit.sources.oauth import TokenCredentials, make_signing_transport
from assaykit.sources.rest import DEFAULT_TIMEOUT, http_transport
from assaykit.sources.tables import SCHEMAS, read_table, create_small_df


def audit_jdbc(args: argparse.Namespace) -> None:
    """Run SQL queries over JDBC and record each outcome in a ledger."""
    properties = {"queryTimeout": args.timeout, **args.properties}
    _show_audit(
        audit_jdbc_batches(
            _load_batches(args, JDBC_MODE), args.url, args.output_dir, properties
        )
    )


def audit_connector(args: argparse.Namespace) -> None:
    """Run SQL queries through a Spark connector and record each outcome in a ledger."""
    batches = _load_batches(args, CONNECTOR_MODE)
    output_dir = args.output_dir
    _show_audit(
        audit_connector_batches(
            batches, args.format, output_dir, args.query_key, args.options
        )
    )


def audit_rest(args: argparse.Namespace) -> None:
    """Send SQL queries to a REST endpoint and report on the first page of each response."""
    spark, transport = build_session(), http_transport
    if args.oauth:
        transport = make_signing_transport(TokenCredentials(**args.oauth))
    if args.input:
        queries = spark.read.parquet(args.input)
    else:
        rows = [
            {"request_id": request_id, "q": sql}
            for request_id, sql in enumerate(args.query, 1)
        ]
        queries = create_small_df(spark, rows, "request_id bigint, q string")
    results = run_rest_queries(
        args.endpoint,
        queries.repartition(args.connections),
        args.output_dir,
        timeout=args.timeout,
        transport=transport,
        headers=args.headers,
        sample_rows=args.sample_rows,
        typed=args.typed,
    )
    results.outcomes.orderBy("request_id").show()


def extract_jdbc(args: argparse.Namespace) -> None:
    """Extract the full result of a JDBC query to Parquet, optionally with partitioned reads."""
    partitioning = args.slice_by and JdbcPartitioning(
        args.slice_by, args.slices, spread_by=args.spread_by
    )
    df = jdbc_query_scan(
        build_session(), args.url, args.query, args.properties, partitioning
    )
    df.write.parquet(args.output_dir)


def extract_connector(args: argparse.Namespace) -> None:
    """Extract the full result of a query to Parquet through a Spark connector."""
    spark = build_session()
    df = connector_query_scan(
        spark, args.format, args.options, args.query, args.query_key
    )
    df.write.parquet(args.output_dir)


def extract_pages(args: argparse.Namespace) -> None:
    """Assemble recorded REST pages into extracts and write each extract's items and state."""
    extracts = assemble_extracts(
        read_table(build_session(), args.data_dir, "rest_responses")
    )
    extracts.items.write.parquet(f"{args.output_dir}/items")
    extracts.states.write.parquet(f"{args.output_dir}/states")


def support_packs(args: argparse.Namespace) -> None:
    """Write a support pack per connection with its still-failing queries and likely causes."""
    spark = build_session()
    table_names = ("query_history", "rest_responses")
    input_dfs = (read_table(spark, args.data_dir, name) for name in table_names)
    print(write_support_packs(*input_dfs, args.output_dir))


def add_commands(subparsers: Commands) -> None:
    """Register the ``audit-*``, ``extract-*`` and ``support-packs`` subcommands."""
    parser = add_command(subparsers, audit_jdbc)
    _add_database_options(parser)
    _add_audit_options(parser, "query batches", DEFAULT_TIMEOUT_SECONDS)

    parser = add_command(subparsers, audit_connector)
    _add_connector_options(parser)
    _add_audit_options(parser, "query batches", DEFAULT_TIMEOUT_SECONDS)

    parser = add_command(subparsers, audit_rest)
    parser.add_argument("--endpoint", required=True, help="the URL to post to")
    parser.add_argument(
        "--headers", type=json_object, help="JSON file of further HTTP headers"
    )
    parser.add_argument(
        "--oauth", type=json_object, help="JSON file of token credentials"
    )
    parser.add_argument(
        "--connections", type=int, default=4, help="requests in flight at once"
    )
    parser.add_argument(
        "--typed", action="store_true", help="also save all items as typed values"
    )
    _add_audit_options(parser, "request_id and q", DEFAULT_TIMEOUT)

    parser = add_command(subparsers, extract_jdbc)
    _add_database_options(parser)
    parser.add_argument("--query", required=True)
    parser.add_argument(
        "--slice-by", help="a numeric, date or timestamp column of the result"
    )
    parser.add_argument("--slices", type=int, default=8)
    parser.add_argument(
        "--spread-by", help="a second such column, to cut oversized slices by"
    )
    parser.add_argument("--output-dir", required=True, help="new folder for the rows")

    parser = add_command(subparsers, extract_connector)
    _add_connector_options(parser)
    parser.add_argument("--query", required=True)
    parser.add_argument("--output-dir", required=True, help="new folder for the rows")

    parser = add_command(subparsers, extract_pages)
    parser.add_argument(
        "--data-dir", required=True, help="holds the table rest_responses"
    )
    parser.add_argument(
        "--output-dir", required=True, help="new folder for items and states"
    )

    parser = add_command(subparsers, support_packs)
    parser.add_argument(
        "--data-dir", required=True, help="holds query_history and rest_responses"
    )
    parser.add_argument(
        "--output-dir", required=True, help="gets the folder support_packs"
    )


def _add_connector_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--format", required=True, help="the connector's data source name"
    )
    parser.add_argument(
        "--query-key", default="query", help="the option that takes the query"
    )
    parser.add_argument(
        "--options", type=json_object, default={}, help="JSON file of its options"
    )


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="the database's JDBC URL")
    parser.add_argument(
        "--properties",
        type=json_object,
        default={},
        help="JSON file of connection properties",
    )


def _add_audit_options(
    parser: argparse.ArgumentParser, input_description: str, timeout: int
) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--query", action="append", help="a query to try; may be repeated"
    )
    source_group.add_argument("--input", help=f"a Parquet table of {input_description}")
    parser.add_argument(
        "--output-dir", required=True, help="new folder for the findings"
    )
    parser.add_argument("--sample-rows", type=int, default=DEFAULT_SAMPLE_ROWS)
    parser.add_argument(
        "--timeout", type=int, default=timeout, help="seconds per query"
    )


def _load_batches(args: argparse.Namespace, run_mode: str) -> DataFrame:
    """Read batches with their own settings from ``--input``, or build one from the CLI options."""
    spark = build_session()
    if args.input:
        return spark.read.parquet(args.input)
    batch = {
        "batch_id": 1,
        "run_mode": run_mode,
        "queries_json": json.dumps(args.query),
        "sample_rows": str(args.sample_rows),
        "query_timeout_seconds": str(args.timeout),
    }
    return create_small_df(spark, [batch], SCHEMAS["query_batches"])


def _show_audit(audit: BatchAudit) -> None:
    detail_columns = ("error_causes", "started_at_utc", "finished_at_utc")
    audit.ledger.drop(*detail_columns).orderBy("batch_id", "query_index").show(
        100, truncate=60
    )
    if not audit.refused.isEmpty():
        audit.refused.orderBy("batch_id").show(100, truncate=False)
