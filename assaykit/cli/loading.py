"""Commands that update a target table through incremental batch loads or streaming."""

from __future__ import annotations

import argparse
from datetime import UTC, datetime

from assaykit.assessment.inputs import read_actions, read_controls
from assaykit.cli.options import Commands, add_command
from assaykit.plans import merges
from assaykit.plans.action_tracker import merge_actions
from assaykit.session import build_session
from assaykit.sources.tables import read_table
from assaykit.storage.merged_table import MergedTable
from assaykit.streaming import assessments, incidents, responses

STREAMS = {
    "control-triage": assessments.start_control_triage,
    "latest-run": assessments.start_latest_run,
    "rest-ingest": responses.start_rest_ingest,
    "rest-error-rates": responses.start_error_rates,
    "failure-incidents": incidents.start_failure_incidents,
}


def merge(args: argparse.Namespace) -> None:
    """Merge the tables in a data directory into a target table. Idempotent per load ID."""
    spark, data_dir = build_session(), args.data_dir
    table = MergedTable(spark, args.table_dir)
    if args.job == "current-controls":
        merges.merge_current_controls(
            table, args.load_id, read_controls(spark, data_dir)
        )
    elif args.job == "rest-records":
        merges.merge_rest_records(
            table, args.load_id, read_table(spark, data_dir, "rest_responses")
        )
    else:
        assessments_df = read_table(spark, data_dir, "assessments")
        merge_actions(
            table, args.load_id, assessments_df, read_actions(spark, data_dir)
        )


def refresh(args: argparse.Namespace) -> None:
    """Incrementally refresh the triaged controls of assessments that have new results."""
    spark = build_session()
    merges.refresh_controls_snapshot(
        MergedTable(spark, args.table_dir),
        controls=read_controls(spark, args.data_dir),
        arrivals=read_controls(spark, args.arrivals_dir),
        taken_at=args.taken_at or datetime.now(UTC),
    )


def stream(args: argparse.Namespace) -> None:
    """Stream new files from a data directory, resuming from the last checkpoint."""
    start_stream = STREAMS[args.job]
    start_stream(
        build_session(), args.data_dir, args.output_dir, args.every
    ).awaitTermination()


def add_commands(subparsers: Commands) -> None:
    """Register the ``merge``, ``refresh`` and ``stream`` subcommands."""
    parser = add_command(subparsers, merge)
    parser.add_argument(
        "job", choices=["current-controls", "rest-records", "action-tracker"]
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds this load's tables"
    )
    parser.add_argument("--table-dir", required=True, help="folder of the stored table")
    parser.add_argument("--load-id", required=True)

    parser = add_command(subparsers, refresh)
    parser.add_argument(
        "--data-dir", required=True, help="all control rows, old and new"
    )
    parser.add_argument(
        "--arrivals-dir", required=True, help="a data folder of the new ones"
    )
    parser.add_argument("--table-dir", required=True, help="folder of the stored table")
    parser.add_argument(
        "--taken-at", type=datetime.fromisoformat, help="now by default"
    )

    parser = add_command(subparsers, stream)
    parser.add_argument("job", choices=STREAMS)
    parser.add_argument(
        "--data-dir", required=True, help="has a folder of files per table"
    )
    parser.add_argument(
        "--output-dir", required=True, help="keeps the table and the checkpoint"
    )
    parser.add_argument(
        "--every", help='like "5 minutes"; without it, end when caught up'
    )
