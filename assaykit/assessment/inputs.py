"""Read and conform the assessment input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaykit.assessment import conform
from assaykit.sources.tables import read_table


def read_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the assessments and normalize their settings."""
    return conform.conform_assessments(read_table(spark, data_dir, "assessments"))


def read_pillars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pillar scores from the summary table."""
    return conform.conform_pillar_scores(read_table(spark, data_dir, "pillar_summary"))


def read_control_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four raw control tables, keyed by pillar code."""
    return {
        code: read_table(spark, data_dir, name)
        for code, name in conform.CONTROL_TABLES.items()
    }


def read_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, conform and union the four control tables."""
    return conform.union_controls(read_control_tables(spark, data_dir))


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring tool's recommendations and add triage columns."""
    recommendations = read_table(spark, data_dir, "recommendations")
    return conform.add_triage_columns(conform.conform_recommendations(recommendations))
