"""Queries that train and apply each model on the tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from assaykit.assessment.inputs import read_actions, read_pillars
from assaykit.models import profiles, query_failure, remediation
from assaykit.sources.tables import read_table
from assaykit.storage.scratch import scratch_path

# Outcomes known before this timestamp are used for training; the rest are held out and scored.
DEFAULT_CUTOFF = datetime(2023, 11, 1)


def assessment_profile_clusters(
    spark: SparkSession, data_dir: str, centres_dir: str | None = None
) -> DataFrame:
    """Cluster assessments into four profiles, writing centroids to ``centres_dir`` or scratch."""
    clusters = profiles.fit_profiles(read_pillars(spark, data_dir))
    clusters.centres.write.parquet(
        centres_dir or scratch_path(spark, "profile_centres")
    )
    return clusters.members


def query_failure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the backtested failure probability of each attempt at or after ``cutoff``."""
    return query_failure.backtest(read_table(spark, data_dir, "query_history"), cutoff)


def remediation_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the resolution probability of each recommendation still undecided at ``cutoff``."""
    assessments = read_table(spark, data_dir, "assessments")
    return remediation.backtest(assessments, read_actions(spark, data_dir), cutoff)
