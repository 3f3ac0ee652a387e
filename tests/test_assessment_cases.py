"""Test deadlines, forecasts and input coverage against hand-computed results."""

from datetime import datetime

from assaykit.assessment import conform, deadlines, quality
from tests.support.rows import create_df, table, collect_sorted_rows


def test_overdue_actions_use_earliest_deadline_across_consecutive_assessments(spark):
    months = [datetime(2023, month, 1) for month in (1, 2, 3)]
    schema = "assessment_id bigint, requested_at timestamp_ntz, workspace_id bigint"
    assessments_df = create_df(
        spark, schema, [(key, month, 10) for key, month in enumerate(months, 1)]
    )
    severities_by_control = {
        "throughout": {1: "Critical", 2: "Low", 3: "Low"},
        "after a break": {1: "Critical", 3: "High"},
        "not yet due": {2: "Low", 3: "Medium"},
        "fixed": {1: "Critical", 2: "Critical"},
    }
    rows = [
        (key, control_id, severity)
        for control_id, history in severities_by_control.items()
        for key, severity in history.items()
    ]
    actions_df = create_df(
        spark, "assessment_id bigint, control_id string, severity string", rows
    )

    assert collect_sorted_rows(
        deadlines.find_overdue_actions(
            assessments_df, actions_df, datetime(2023, 4, 2, 12)
        )
    ) == [
        (10, "after a break", "High", 1, months[2], datetime(2023, 3, 31), 2),
        (10, "throughout", "Low", 3, months[0], datetime(2023, 1, 31), 61),
    ]


def test_forecast_counts_each_control_once_in_its_earliest_timeframe(spark):
    scores = [
        *[("met", 90.0, "yes"), ("unknown", 0.0, "N/A"), (None, 0.0, "no")],
        *[
            ("critical", 10.0, "no"),
            ("critical", 79.0, "no"),
            ("critical", 90.0, "yes"),
        ],
        *[("medium", 79.0, "no"), ("low", 80.0, "no")],
    ]
    common_fields = {"assessment_id": 1, "threshold_percentage": 80.0}
    columns = ("control_id", "score_percentage", "threshold_met")
    raw_df = table(
        spark,
        "controls_c",
        [dict(zip(columns, row), **common_fields) for row in scores],
    )
    controls_df = conform.enrich_controls(conform.union_controls({"c": raw_df}))
    assert collect_sorted_rows(deadlines.forecast_completion(controls_df)) == [
        (1, 5, 20.0, 40.0, 60.0, 80.0)
    ]


def test_input_coverage_lists_tables_missing_an_assessment(spark):
    def create_ids_df(*assessment_ids):
        return create_df(
            spark, "assessment_id bigint", [(key,) for key in assessment_ids]
        )

    tables = {"runs": create_ids_df(1, 1, 3), "scores": create_ids_df(1)}
    assert collect_sorted_rows(
        quality.compute_input_coverage(create_ids_df(1, 2), tables)
    ) == [
        (1, True, 2, 1, ""),
        (2, True, 0, 0, "runs, scores"),
        (3, False, 1, 0, "scores"),
    ]
