"""Test that streaming jobs process each row exactly once, despite late data and restarts."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from assaykit.assessment.conform import CONTROL_TABLES
from assaykit.session import temporary_settings
from assaykit.storage.merged_table import MergedTable
from assaykit.streaming import assessments, incidents, responses
from assaykit.streaming.runner import STATE_SETTINGS, get_state_table
from tests.support.rows import add_parquet_file, collect_sorted_rows


def timestamp_at_minute(minute):
    return datetime(2023, 3, 12, 2) + timedelta(minutes=minute)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, output_dir):
    """Yield a helper that adds an input file and runs a job from its checkpoint to completion."""

    def add_file_and_run(start_query, table_name, rows):
        add_parquet_file(tmp_path, table_name, rows)
        query = start_query(spark, str(tmp_path), output_dir)
        query.awaitTermination()
        operator_names = [
            operator.operatorName for operator in query.lastProgress.stateOperators
        ]
        assert operator_names.count("dedupe") <= 1

    settings = {
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with temporary_settings(spark, settings):
        yield add_file_and_run


def test_triage_counts_are_correct_after_crash_between_upsert_and_checkpoint(
    spark, deliver, tmp_path, output_dir, monkeypatch
):
    failing_row = {
        "assessment_id": 1,
        "threshold_met": " no ",
        "scored_at": timestamp_at_minute(5),
    }
    for table_name in CONTROL_TABLES.values():
        add_parquet_file(tmp_path, table_name, [])
    original_upsert = MergedTable.upsert

    def upsert_then_raise(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("application lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergedTable, "upsert", upsert_then_raise)
        deliver(
            assessments.start_control_triage, "controls_g", [failing_row, failing_row]
        )
    late_row = {"assessment_id": 1, "scored_at": timestamp_at_minute(-100_000)}
    deliver(assessments.start_control_triage, "controls_g", [late_row])

    assert collect_sorted_rows(get_state_table(spark, output_dir).read()) == [
        (1, "g", "Critical", 3, 2, timestamp_at_minute(5))
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_latest_run_keeps_final_status_and_ignores_older_runs(
    spark, deliver, output_dir
):
    running_row = {"assessment_id": 1, "run_id": 10, "status": "running"}
    final_row = {
        **running_row,
        "status": "failed",
        "finished_at": timestamp_at_minute(1),
    }
    older_run_row = {
        **running_row,
        "run_id": 9,
        "status": "success",
        "finished_at": timestamp_at_minute(2),
    }
    for rows in ([running_row], [final_row], [older_run_row, running_row]):
        deliver(assessments.start_latest_run, "run_log", rows)
    assert collect_sorted_rows(
        get_state_table(spark, output_dir).read(), "run_id", "status"
    ) == [(10, "failed")]


def test_active_stream_processes_new_files(spark, tmp_path, output_dir):
    add_parquet_file(tmp_path, "run_log", [])
    query = assessments.start_latest_run(
        spark, str(tmp_path), output_dir, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        add_parquet_file(tmp_path, "run_log", [{"assessment_id": 1, "run_id": 3}])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(get_state_table(spark, output_dir).read(), "run_id") == [
        (3,)
    ]


def test_rest_ingest_deduplicates_redelivered_responses(spark, deliver, output_dir):
    valid_response = {
        "request_id": 1,
        "status_code": 200,
        "body": json.dumps({"items": [{"id": "7"}, 8]}),
    }
    truncated_response = {"request_id": 2, "status_code": 200, "body": '{"items": ['}
    error_response = {
        "request_id": 3,
        "status_code": 500,
        "body": valid_response["body"],
    }
    for rows in (
        [valid_response] * 50 + [truncated_response],
        [valid_response, truncated_response, error_response],
    ):
        deliver(responses.start_rest_ingest, "rest_responses", rows)

    items_df = responses.read_landed_items(spark, output_dir)
    assert collect_sorted_rows(items_df, "position", "record_id", "item_json") == [
        (1, 7, '{"id":"7"}'),
        (2, None, "8"),
    ]
    quarantined_rows = collect_sorted_rows(
        responses.read_quarantine(spark, output_dir), "reason", "body"
    )
    assert quarantined_rows == [
        ("error", valid_response["body"]),
        ("unreadable", truncated_response["body"]),
    ]


def test_late_request_updates_all_four_sliding_windows(spark, deliver, output_dir):
    def make_response(request_id, minute, status_code):
        metadata = {
            "connection_name": "erp",
            "received_at": timestamp_at_minute(minute),
        }
        return {"request_id": request_id, "status_code": status_code, **metadata}

    for rows in (
        [make_response(1, 0, 200), make_response(2, 90_000, 200)],
        [make_response(1, 0, 200), make_response(3, 15, 429)],
    ):
        deliver(responses.start_error_rates, "rest_responses", rows)

    error_rates = collect_sorted_rows(
        get_state_table(spark, output_dir).read().drop("connection_name")
    )
    assert len(error_rates) == 9
    assert error_rates[:5] == [
        (timestamp_at_minute(-45), 1, 0, 0, 0.0),
        *[
            (timestamp_at_minute(window_start), 2, 1, 1, 0.5)
            for window_start in (-30, -15, 0)
        ],
        (timestamp_at_minute(15), 1, 1, 1, 1.0),
    ]


def test_late_failure_merges_two_incidents(spark, deliver, output_dir):
    def ingest_and_collect_incidents(*minutes):
        common_fields = {
            "connection_name": "erp",
            "status": "FAILED",
            "run_mode": "jdbc",
        }
        rows = [
            {
                "attempt_id": minute,
                "logged_at": timestamp_at_minute(minute),
                **common_fields,
            }
            for minute in minutes
        ]
        deliver(incidents.start_failure_incidents, "query_history", rows)
        incidents_df = get_state_table(spark, output_dir).read()
        return collect_sorted_rows(
            incidents_df, "first_failed_at", "last_failed_at", "failures"
        )

    assert ingest_and_collect_incidents(0, 60, 91) == [
        (timestamp_at_minute(minute), timestamp_at_minute(minute), 1)
        for minute in (0, 60, 91)
    ]
    assert ingest_and_collect_incidents(30, 60) == [
        (timestamp_at_minute(0), timestamp_at_minute(60), 3),
        (timestamp_at_minute(91), timestamp_at_minute(91), 1),
    ]


def test_batch_rewrites_only_incidents_on_affected_days(spark, deliver, output_dir):
    def ingest_and_list_state_files(*minutes):
        common_fields = {
            "connection_name": "erp",
            "status": "FAILED",
            "run_mode": "jdbc",
        }
        rows = [
            {
                "attempt_id": minute,
                "logged_at": timestamp_at_minute(minute),
                **common_fields,
            }
            for minute in minutes
        ]
        deliver(incidents.start_failure_incidents, "query_history", rows)
        return set(get_state_table(spark, output_dir).read().inputFiles())

    three_day_incident_minutes = range(0, 4321, 30)
    daily_failure_minutes = range(14_400, 43_200, 1440)
    assert ingest_and_list_state_files(
        *three_day_incident_minutes, *daily_failure_minutes
    ) & ingest_and_list_state_files(4330)
    incident_rows = collect_sorted_rows(
        get_state_table(spark, output_dir).read(), "first_failed_at", "last_failed_at"
    )
    assert incident_rows == [
        (timestamp_at_minute(0), timestamp_at_minute(4330)),
        *[
            (timestamp_at_minute(minute), timestamp_at_minute(minute))
            for minute in daily_failure_minutes
        ],
    ]
