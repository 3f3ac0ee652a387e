"""Assessment analytics queries over the tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from assaykit.assessment import (
    conform,
    deadlines,
    fleet,
    history,
    quality,
    scorecard,
)
from assaykit.assessment.inputs import (
    read_actions,
    read_assessments,
    read_controls,
    read_pillars,
)
from assaykit.sources.tables import read_table
from assaykit.storage.scratch import scratch_path


def derived_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive recommendations from controls, for installations with no recommendations table."""
    return conform.add_triage_columns(
        conform.derive_recommendations(read_controls(spark, data_dir))
    )


def executive_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return executive summary metrics, one row per assessment."""
    return scorecard.build_executive_scorecard(
        read_table(spark, data_dir, "assessments"),
        read_pillars(spark, data_dir),
        read_controls(spark, data_dir),
        read_actions(spark, data_dir),
    )


def dashboard_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plan's actions by pillar and severity for the dashboard."""
    return scorecard.count_actions_by_pillar_severity(read_actions(spark, data_dir))


def control_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split controls into clean and quarantine tables and return the quarantined rows."""
    controls = read_controls(spark, data_dir)
    validated = quality.validate_controls(
        controls, scratch_path(spark, "validated_controls")
    )
    return validated.quarantine.select(
        *quality.CONTROL_KEY,
        "score_percentage",
        "threshold_percentage",
        "threshold_met",
        "reasons",
    )


def pillar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the pillar summary counts against the control tables."""
    return quality.reconcile_pillars(
        read_pillars(spark, data_dir), read_controls(spark, data_dir)
    )


def recommendation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the recommendations and the control tables."""
    recommendations = read_table(spark, data_dir, "recommendations")
    return quality.reconcile_recommendations(
        read_controls(spark, data_dir), recommendations
    )


def pillar_score_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pillar's score change since the workspace's previous assessment."""
    assessments = read_table(spark, data_dir, "assessments")
    return history.compute_pillar_score_changes(
        assessments, read_pillars(spark, data_dir)
    )


def control_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and classify control status changes since the workspace's previous assessment."""
    assessments = read_table(spark, data_dir, "assessments")
    return history.find_control_status_changes(
        assessments, read_controls(spark, data_dir)
    )


def completion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each assessment's completion at 30, 60 and 90 days, assuming on-time fixes."""
    return deadlines.forecast_completion(
        conform.add_triage_columns(read_controls(spark, data_dir))
    )


def fleet_failing_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the controls that fail in the most assessments, per pillar."""
    return fleet.rank_failing_controls(read_controls(spark, data_dir))


def fleet_completion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current completion across all workspaces, with subtotals by customer and pillar."""
    return fleet.compute_completion_rollup(
        read_assessments(spark, data_dir), read_pillars(spark, data_dir)
    )


def owner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open actions per customer and owner, broken down by when they are due."""
    return fleet.compute_owner_workload(
        read_assessments(spark, data_dir), read_actions(spark, data_dir)
    )


def pillar_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each pillar score against those of the other assessments."""
    return fleet.compute_pillar_peer_rank(read_pillars(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per principle, for comparison with thresholds."""
    return fleet.estimate_score_quantiles(read_controls(spark, data_dir))


def control_cofailure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of controls that tend to fail together and may share a root cause."""
    return fleet.find_cofailure_groups(read_controls(spark, data_dir))
