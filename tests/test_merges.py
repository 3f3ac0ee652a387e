"""Tests for tables maintained by incremental merges."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from assaykit.assessment import conform
from assaykit.plans import merges
from assaykit.plans.action_tracker import merge_actions, read_tracker
from assaykit.session import temporary_settings
from assaykit.storage.merged_table import MergedTable
from tests.support.rows import assert_same_rows, table, collect_sorted_rows


def day(number):
    return datetime(2024, 1, number)


def create_table_with_columns(spark, name, columns, rows):
    return table(spark, name, [dict(zip(columns, row)) for row in rows])


def create_controls_df(spark, *rows):
    columns = ("assessment_id", "control_id", "score_percentage", "scored_at")
    return conform.union_controls(
        {"c": create_table_with_columns(spark, "controls_c", columns, rows)}
    )


def test_late_arriving_score_does_not_overwrite_newer_score(spark, tmp_path):
    target = MergedTable(spark, str(tmp_path))
    first_df = create_controls_df(
        spark, (1, "A", 10.0, day(2)), (1, "B", 20.0, None), (1, None, 30.0, None)
    )
    second_df = create_controls_df(
        spark, (1, "A", 99.0, day(1)), (1, "B", None, day(1)), (900, "A", 5.0, None)
    )
    for load_id, load_df in [("one", first_df), ("two", second_df), ("one", first_df)]:
        merges.merge_current_controls(target, load_id, load_df)

    current_rows = collect_sorted_rows(
        target.read(), "assessment_id", "control_id", "score_percentage"
    )
    assert current_rows == [(1, "A", 10.0), (1, "B", None), (900, "A", 5.0)]
    assert collect_sorted_rows(
        merges.read_rejected_rows(target), "load_id", "score_percentage"
    ) == [("one", 30.0)]


def test_merge_rewrites_only_buckets_with_changed_rows(spark, tmp_path):
    target = MergedTable(spark, str(tmp_path), buckets=8)
    base_rows = [(1, f"A/r{number}", 10.0, day(2)) for number in range(400)]

    def merge_and_get_bucket_dirs(load_id, *rows):
        merges.merge_current_controls(target, load_id, create_controls_df(spark, *rows))
        return {Path(path).parent for path in target.read().inputFiles()}

    initial_dirs = merge_and_get_bucket_dirs("first", *base_rows)
    assert len(initial_dirs) == 8
    assert (
        merge_and_get_bucket_dirs("repeated", *base_rows, (1, "A/r7", 99.0, day(1)))
        == initial_dirs
    )
    assert (
        len(
            merge_and_get_bucket_dirs("one wins", *base_rows, (1, "A/r7", 99.0, day(3)))
            - initial_dirs
        )
        == 1
    )
    assert collect_sorted_rows(target.read().groupBy("score_percentage").count()) == [
        (10.0, 399),
        (99.0, 1),
    ]


def test_merge_scans_source_twice_and_target_once(spark, tmp_path, monkeypatch):
    target = MergedTable(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)
    merges.merge_current_controls(
        target, "first", create_controls_df(spark, (1, "A", 10.0, day(1)))
    )
    original_write = MergedTable._write
    written_dfs = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_write(self, rows, buckets):
        written_dfs.append(rows)
        return original_write(self, rows, buckets)

    monkeypatch.setattr(MergedTable, "_write", spy_write)
    load_df = create_controls_df(
        spark, (1, "A", 20.0, day(2)), (1, "B", 30.0, day(2)), (1, None, 0.0, None)
    )
    merges.merge_current_controls(
        target, "second", load_df.mapInArrow(count_rows, load_df.schema)
    )
    assert rows_read.value == 2 * 3

    (merged_df,) = written_dfs
    assert len(merged_df.collect()) == 2
    final_plan = (
        merged_df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    )
    assert final_plan.count("Scan parquet") == 1


@pytest.mark.parametrize("settings", [{}, {"spark.sql.adaptive.enabled": False}])
def test_merge_is_idempotent_with_nulls_nans_and_duplicates(spark, tmp_path, settings):
    target = MergedTable(spark, str(tmp_path), buckets=20)
    nan = float("nan")
    first_rows = [(None, "A", 1.0, None), (1, "", nan, None), (1, "B", None, None)]
    second_rows = [
        (None, "A", 2.0, None),
        (1, "", 99.0, None),
        (1, "B", None, None),
    ] * 2
    second_rows += [(number * 100, "C", 3.0, None) for number in range(1, 41)]
    noop_loads = {
        "again": first_rows + second_rows,
        "empty": [],
        "no ids": [(1, None, 4.0, None)] * 2,
    }

    with temporary_settings(spark, settings):
        merges.merge_current_controls(
            target, "first", create_controls_df(spark, *first_rows)
        )
        reopened_target = MergedTable(spark, str(tmp_path), buckets=3)
        merges.merge_current_controls(
            reopened_target, "second", create_controls_df(spark, *second_rows)
        )
        files_before = set(target.read().inputFiles())
        for load_id, rows in noop_loads.items():
            merges.merge_current_controls(
                target, load_id, create_controls_df(spark, *rows)
            )

    current_rows = collect_sorted_rows(
        target.read(), "assessment_id", "control_id", "score_percentage", "scored_at"
    )
    assert_same_rows(current_rows, [second_rows[0], *first_rows[1:], *second_rows[6:]])
    assert set(target.read().inputFiles()) == files_before and all(
        map(target.has_load, noop_loads)
    )
    assert (
        collect_sorted_rows(merges.read_rejected_rows(target), "load_id")
        == [("no ids",)] * 2
    )


def test_merge_accepts_non_nullable_key_column(spark, tmp_path):
    target = MergedTable(spark, str(tmp_path))
    for number in (1, 2):
        load_df = create_controls_df(
            spark, (1, None, 10.0 * number, day(number))
        ).fillna({"control_id": "A"})
        merges.merge_current_controls(target, f"load-{number}", load_df)
    assert collect_sorted_rows(target.read(), "control_id", "score_percentage") == [
        ("A", 20.0)
    ]


def test_rest_merge_keeps_entire_latest_fetched_record(spark, tmp_path):
    target = MergedTable(spark, str(tmp_path))
    items_by_request = {
        2: [
            {"id": 7, "companyName": "Early", "amount": 1},
            {"id": "007", "amount": "2.5"},
        ],
        1: [
            {"id": 7, "companyName": "Old"},
            {"id": 8, "companyName": "Other"},
            {"id": "n/a"},
        ],
    }
    for request_id, items in items_by_request.items():
        response = (
            request_id,
            "erp",
            200,
            json.dumps({"items": items}),
            day(request_id),
        )
        columns = (
            "request_id",
            "connection_name",
            "status_code",
            "body",
            "received_at",
        )
        load_df = create_table_with_columns(
            spark, "rest_responses", columns, [response] * 2
        )
        merges.merge_rest_records(target, f"fetch-{request_id}", load_df)

    records = collect_sorted_rows(target.read(), "record_id", "company_name", "amount")
    assert records == [(7, None, 2.5), (8, "Other", None)]
    assert collect_sorted_rows(merges.read_rejected_rows(target)) == [
        (1, 3, '{"id":"n/a"}', "fetch-1")
    ]


def test_refresh_updates_snapshot_id_only_for_assessments_with_new_rows(
    spark, tmp_path
):
    target = MergedTable(spark, str(tmp_path))
    existing_df = create_controls_df(spark, (1, "A", 10.0, None), (2, "A", 90.0, None))
    incoming_df = create_controls_df(spark, (2, "B", 10.0, None), (3, "A", 90.0, None))
    merges.refresh_controls_snapshot(target, existing_df, existing_df, day(1))
    for _ in range(2):
        merges.refresh_controls_snapshot(
            target, existing_df.union(incoming_df), incoming_df, day(2)
        )
    files_before = target.read().inputFiles()
    merges.refresh_controls_snapshot(
        target, existing_df.union(incoming_df), incoming_df, day(3)
    )

    assert target.read().inputFiles() == files_before
    assert collect_sorted_rows(
        target.read(), "assessment_id", "control_id", "severity", "snapshot_id"
    ) == [
        (1, "A", "Critical", "20240101T000000Z"),
        (2, "A", "Low", "20240102T000000Z"),
        (2, "B", "Critical", "20240102T000000Z"),
        (3, "A", "Low", "20240102T000000Z"),
    ]


def test_actions_open_close_and_reopen(spark, tmp_path):
    tracker = MergedTable(spark, str(tmp_path))
    assessment_rows = [
        (1, 10, day(1)),
        (2, 20, day(2)),
        (3, 10, day(3)),
        (4, 10, day(4)),
    ]
    assessments_df = create_table_with_columns(
        spark,
        "assessments",
        ("assessment_id", "workspace_id", "requested_at"),
        assessment_rows,
    )
    recommendation_rows = [
        (1, "A", 90.0),
        (1, "A", 0.0),
        (1, "B", 0.0),
        (2, "A", 0.0),
        (4, "A", 90.0),
    ]
    columns = ("assessment_id", "control_id", "score_percentage")
    recommendations_df = create_table_with_columns(
        spark, "recommendations", columns, recommendation_rows
    )
    actions_df = conform.add_triage_columns(
        conform.conform_recommendations(recommendations_df)
    )

    def merge_and_collect(load_id, *assessment_ids):
        load_df = assessments_df.filter(
            assessments_df["assessment_id"].isin(*assessment_ids)
        )
        merge_actions(tracker, load_id, load_df, actions_df)
        return collect_sorted_rows(read_tracker(tracker))

    unchanged_row = (20, "A", "open", "Critical", 2, 2, 1, None)
    closed_rows = [
        (10, control_id, "closed", "Critical", 1, 1, 1, day(3)) for control_id in "AB"
    ]
    assert [row[2] for row in merge_and_collect("first", 1, 2)] == ["open"] * 3
    assert merge_and_collect("nothing listed", 3) == [*closed_rows, unchanged_row]
    reopened_row = (10, "A", "open", "Low", 1, 4, 2, None)
    assert merge_and_collect("old ones again and one new", 1, 2, 3, 4) == [
        reopened_row,
        closed_rows[1],
        unchanged_row,
    ]


@pytest.mark.parametrize("loads", [[[4], [3], [2], [1]], [[1, 4], [3, 1], [2, 4]]])
def test_tracker_handles_out_of_order_assessments(spark, tmp_path, loads):
    tracker = MergedTable(spark, str(tmp_path))
    assessment_rows = [(number, 10, day(number)) for number in (1, 2, 3, 4)]
    assessments_df = create_table_with_columns(
        spark,
        "assessments",
        ("assessment_id", "workspace_id", "requested_at"),
        assessment_rows,
    )
    recommendation_rows = [
        (1, "A", 0.0),
        (1, "B", 0.0),
        (3, "A", 90.0),
        (3, "C", 0.0),
        (4, "C", 90.0),
    ]
    columns = ("assessment_id", "control_id", "score_percentage")
    recommendations_df = create_table_with_columns(
        spark, "recommendations", columns, recommendation_rows
    )
    actions_df = conform.add_triage_columns(
        conform.conform_recommendations(recommendations_df)
    )
    for number, assessment_ids in enumerate(loads):
        load_df = assessments_df.filter(
            assessments_df["assessment_id"].isin(assessment_ids)
        )
        merge_actions(tracker, f"load-{number}", load_df, actions_df)

    assert collect_sorted_rows(read_tracker(tracker)) == [
        (10, "A", "closed", "Low", 1, 3, 2, day(4)),
        (10, "B", "closed", "Critical", 1, 1, 1, day(2)),
        (10, "C", "open", "Low", 3, 4, 2, None),
    ]
    files_before = tracker.read().inputFiles()
    merge_actions(tracker, "all of them again", assessments_df, actions_df)
    assert tracker.read().inputFiles() == files_before
