"""Commands that validate the scoring tool's tables and publish a snapshot of them."""

from __future__ import annotations

import argparse
from datetime import datetime

from assaykit.assessment.conform import DEFAULT_SCHEMA
from assaykit.assessment.inputs import read_controls
from assaykit.assessment.installation import (
    OPTIONAL_TABLES,
    REQUIRED_TABLES,
    Installation,
    mount_scores,
)
from assaykit.assessment.quality import validate_controls
from assaykit.cli.options import Commands, add_command, add_key_value_option
from assaykit.plans.snapshot import SNAPSHOT_TABLES, run_snapshot, table_states
from assaykit.session import build_session
from assaykit.sources.catalog import SESSION_CATALOG, InputAudit, Namespace
from assaykit.storage.files import absolute_path


def snapshot(args: argparse.Namespace) -> None:
    """Publish the dashboard tables, and a report and a CSV file for every assessment."""
    spark = build_session()
    source = Namespace(spark, args.catalog, args.schema)
    location = None
    if args.data_dir:
        source = mount_scores(spark, args.data_dir)
        location = absolute_path(spark, f"{args.output_dir}/tables")
    target = Namespace(spark, args.catalog, args.target_schema or args.schema, location)
    settings = dict(args.setting) if args.single_assessment or args.setting else None
    installation = Installation(dict(args.table), dict(args.column), settings)

    published = run_snapshot(
        source, args.output_dir, args.taken_at, target, installation
    )
    print(f"Snapshot: {published.snapshot_id}")
    print(f"Reports:  {published.reports_folder}")
    print(f"Plans:    {published.csv_folder}")


def check(args: argparse.Namespace) -> None:
    """Check whether a schema is ready for a snapshot and whether its last snapshot is complete."""
    schema = Namespace(build_session(), args.catalog, args.schema)
    audit = InputAudit.of(schema, REQUIRED_TABLES, OPTIONAL_TABLES)
    audit.report().select("table_name", "required", "table_exists", "row_count").show()
    if all(map(schema.has, SNAPSHOT_TABLES)):
        table_states(schema).drop("columns").show(truncate=False)
    audit.enforce()


def validate(args: argparse.Namespace) -> None:
    """Split the control rows in a data directory into clean and quarantine tables."""
    validated = validate_controls(
        read_controls(build_session(), args.data_dir), args.output_dir
    )
    validated.quarantine.groupBy("reasons").count().orderBy("reasons").show(
        100, truncate=False
    )


def add_commands(subparsers: Commands) -> None:
    """Register the ``snapshot``, ``check`` and ``validate`` subcommands."""
    parser = add_command(subparsers, snapshot)
    parser.add_argument(
        "--output-dir", required=True, help="where reports and CSV files go"
    )
    _add_schema_option(parser)
    parser.add_argument(
        "--data-dir", help="read the scores from this folder, not from the schema"
    )
    parser.add_argument(
        "--target-schema", help="where the tables go; beside the inputs by default"
    )
    parser.add_argument(
        "--taken-at",
        type=datetime.fromisoformat,
        help="ISO time of the snapshot, now by default; repeat it to restart a failed run",
    )
    add_key_value_option(
        parser, "--table", "STANDARD=OWN", "an input table that has another name"
    )
    add_key_value_option(
        parser, "--column", "STANDARD=OWN", "an input column that has another name"
    )
    parser.add_argument(
        "--single-assessment",
        action="store_true",
        help="the tables have no assessment_id",
    )
    add_key_value_option(
        parser, "--setting", "NAME=VALUE", "a setting of that single assessment"
    )

    _add_schema_option(add_command(subparsers, check))

    parser = add_command(subparsers, validate)
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--output-dir", required=True, help="new folder for the two tables"
    )


def _add_schema_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--catalog", default=SESSION_CATALOG)
    parser.add_argument(
        "--schema", default=DEFAULT_SCHEMA, help="holds the scoring tool's tables"
    )
