"""Tests that models outperform their baselines on held-out data without data leakage."""

import os
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import expr

from assaykit.assessment.duckdb_sql import WORKSPACE_ASSESSMENTS
from assaykit.assessment.inputs import read_actions, read_pillars
from assaykit.ledger.duckdb_sql import ATTEMPTS
from assaykit.models import profiles, queries, query_failure, remediation
from assaykit.models.rates import RateModel
from assaykit.sources.tables import read_table
from tests.support.rows import (
    assert_same_rows,
    create_df,
    fetch_sql_rows,
    collect_sorted_rows,
)

# Each query returns the example's key, its label, and whether it is in the training set.
ATTEMPT_OUTCOMES_SQL = f"""WITH {ATTEMPTS}
SELECT attempt_id, status = 'FAILED', logged_at < '2023-11-01' FROM attempts"""

REMEDIATION_OUTCOMES_SQL = f"""WITH {WORKSPACE_ASSESSMENTS},
cases AS (SELECT DISTINCT assessment_id, control_id FROM recommendations WHERE control_id NOT NULL)
SELECT c.assessment_id, c.control_id, if(f.visit IS NULL, NULL, again.control_id IS NULL),
       coalesce(f.requested_at < '2023-11-01', false)
FROM cases c JOIN visits USING (assessment_id) LEFT JOIN visits f ON f.previous_id = c.assessment_id
     LEFT JOIN cases again
     ON again.assessment_id = f.assessment_id AND again.control_id = c.control_id"""

OUTCOME_SQL_BY_MODEL = {
    queries.query_failure_model: ATTEMPT_OUTCOMES_SQL,
    queries.remediation_model: REMEDIATION_OUTCOMES_SQL,
}


def create_pillars_df(spark, points):
    rows = [
        (assessment_id, pillar, float(percent))
        for assessment_id, point in enumerate(points)
        for pillar, percent in zip(profiles.AXES.values(), point)
    ]
    return create_df(
        spark, "assessment_id bigint, pillar string, completion_percent double", rows
    )


def check_cluster_assignments(clustering):
    """Assert that each point is assigned to its nearest centroid; return the points and distances."""
    centroids = np.array(collect_sorted_rows(clustering.centres))[:, 1:]
    members = np.array(collect_sorted_rows(clustering.members))
    points = members[:, 1:5]
    cluster_ids = members[:, 5]
    assigned_distances = members[:, 6]
    distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distance_matrix.argmin(axis=1) == cluster_ids).all()
    assert np.allclose(distance_matrix.min(axis=1), assigned_distances)
    for cluster_id, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(points[cluster_ids == cluster_id].mean(axis=0) - centroid)
            <= 0.5
        )
    return points, assigned_distances


@pytest.mark.parametrize("model", OUTCOME_SQL_BY_MODEL)
def test_model_scores_every_held_out_example(spark, data_dir, model):
    predictions = collect_sorted_rows(model(spark, data_dir))
    held_out = [
        example[:-1]
        for example in fetch_sql_rows(OUTCOME_SQL_BY_MODEL[model], data_dir)
        if not example[-1]
    ]
    assert_same_rows([row[:-1] for row in predictions], held_out)
    assert all(0 < row[-1] < 1 for row in predictions)


@pytest.mark.parametrize(
    ("model", "scale", "gain"),
    [
        (queries.query_failure_model, "sf0.01", 0.0),
        (queries.query_failure_model, "sf0.1", 0.1),
        (queries.remediation_model, "sf0.01", 0.05),
        (queries.remediation_model, "sf0.1", 0.05),
    ],
)
def test_model_outperforms_base_rate_on_brier_score(spark, model, scale, gain):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], scale))
    base_rate = fmean(
        example[-2]
        for example in fetch_sql_rows(OUTCOME_SQL_BY_MODEL[model], data_dir)
        if example[-1]
    )
    labeled_predictions = [
        row[-2:] for row in model(spark, data_dir).collect() if row[-2] is not None
    ]
    brier_score = fmean(
        (label - probability) ** 2 for label, probability in labeled_predictions
    )
    assert brier_score < (1 - gain) * fmean(
        (label - base_rate) ** 2 for label, _ in labeled_predictions
    )


def test_failure_model_does_not_leak_future_outcomes(spark, sample_dir):
    history_df = read_table(spark, sample_dir, "query_history")
    altered_status = expr("if(logged_at < '2023-11-01', status, 'FAILED')")
    original_rows, altered_rows = (
        collect_sorted_rows(
            query_failure.backtest(df, queries.DEFAULT_CUTOFF).drop("failed")
        )
        for df in (history_df, history_df.withColumn("status", altered_status))
    )
    assert_same_rows(altered_rows, original_rows)


def test_remediation_model_does_not_leak_follow_up_results(spark, sample_dir):
    assessments_df = read_table(spark, sample_dir, "assessments")
    actions_df = read_actions(spark, sample_dir)
    pre_cutoff_ids_df = assessments_df.filter("requested_at < '2023-11-01'").select(
        "assessment_id"
    )
    full_df, truncated_df = (
        remediation.backtest(assessments_df, df, queries.DEFAULT_CUTOFF).drop(
            "resolved"
        )
        for df in (actions_df, actions_df.join(pre_cutoff_ids_df, "assessment_id"))
    )
    assert not truncated_df.isEmpty()
    assert_same_rows(
        collect_sorted_rows(truncated_df),
        collect_sorted_rows(full_df.join(pre_cutoff_ids_df, "assessment_id")),
    )


def test_save_and_load_preserves_predictions(spark, tmp_path):
    training_rows = [("bad", True)] * 20 + [("good", False)] * 20 + [("once", True)]
    training_df = create_df(spark, "kind string, failed boolean", training_rows)
    model = RateModel.fit(training_df, "failed", [("kind",)], prior_cases=5)
    model.save(spark, str(tmp_path / "model"))
    features_df = create_df(
        spark, "kind string", zip(["good", "unseen", "once", "bad"])
    )
    rates = dict(
        RateModel.load(spark, str(tmp_path / "model"))
        .predict(features_df, "rate")
        .collect()
    )

    assert rates == dict(model.predict(features_df, "rate").collect())
    assert (
        rates["good"]
        < rates["unseen"]
        == model.base_rate
        < rates["once"]
        < rates["bad"]
    )


def test_clusters_have_lower_squared_error_than_quartile_bins(spark, sample_dir):
    clustering = profiles.fit_profiles(read_pillars(spark, sample_dir))
    points, distances = check_cluster_assignments(clustering)
    quartiles = np.array_split(points[np.argsort(points.sum(axis=1), kind="stable")], 4)
    assert clustering.centres.count() == 4
    assert (distances**2).sum() < sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_duplicate_points_do_not_produce_empty_clusters(spark, distinct):
    points = [(10.1, 10.1, 10.1, 10.1)] * 40 + [
        (90, 90, 90, 80 + n) for n in range(distinct - 1)
    ]
    clustering = profiles.fit_profiles(
        create_pillars_df(spark, [*points, (50, 50, 50, 101), (50, 50)])
    )
    assert len(check_cluster_assignments(clustering)[0]) == len(points)
    assert clustering.centres.count() == min(distinct, 4)


def test_empty_input_produces_no_clusters(spark, empty_dir):
    assert queries.assessment_profile_clusters(spark, empty_dir).isEmpty()
