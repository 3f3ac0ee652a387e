"""Summary metrics per assessment. Each input is aggregated to one row per assessment first."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from assaykit.functions import triage
from assaykit.functions.numbers import completion_percent, sum_or_zero
from assaykit.functions.text import or_default

# Placeholders used in text outputs for a null field and for an assessment with no pillars.
NULL_TEXT = "None"
NO_PILLAR = "n/a"


def aggregate_by_assessment(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per assessment with the named aggregates."""
    aliased_aggregates = [
        aggregate.alias(name) for name, aggregate in aggregates.items()
    ]
    return df.groupBy("assessment_id").agg(*aliased_aggregates)


def join_metrics(
    assessments: DataFrame,
    *metric_dfs: DataFrame,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left-join metrics with one row per assessment, filling nulls with their default or 0."""
    fill_values = {
        name: 0 for df in metric_dfs for name in df.columns if name != "assessment_id"
    }
    fill_values |= defaults or {}
    for df in metric_dfs:
        assessments = assessments.join(df, "assessment_id", "left")
    return assessments.withColumns(
        {name: or_default(name, value) for name, value in fill_values.items()}
    )


def build_count_indicators(
    df: DataFrame, count_column: str, **conditions: Column
) -> DataFrame:
    """Build indicator columns for ``sum_by_assessment``.

    ``count_column`` is 1 for every row, and each condition's column is 1 where it is true.
    """
    indicators = [
        condition.cast("int").alias(name) for name, condition in conditions.items()
    ]
    return df.select("assessment_id", lit(1).alias(count_column), *indicators)


def sum_by_assessment(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and sum all non-key columns per assessment in a single shuffle."""
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    value_columns = [name for name in combined_df.columns if name != "assessment_id"]
    return aggregate_by_assessment(
        combined_df, **{name: sum_or_zero(name) for name in value_columns}
    )


def compute_pillar_metrics(pillars: DataFrame) -> DataFrame:
    """Compute overall completion, as a ratio of sums, and find the lowest-scoring pillar.

    A pillar with a null percentage ranks lowest, whereas ``min_by`` would skip it.
    """
    total = sum_or_zero("total_controls")
    implemented = sum_or_zero("implemented_controls")
    lowest = F.min(struct("completion_percent", "pillar"))
    return aggregate_by_assessment(
        pillars,
        pillar_rows=count("*"),
        total_controls=total,
        implemented_controls=implemented,
        overall_completion=completion_percent(implemented, total),
        lowest_pillar=or_default(lowest["pillar"], NULL_TEXT),
        lowest_completion=lowest["completion_percent"],
    )


def count_not_met_controls(controls: DataFrame) -> DataFrame:
    """Count not-met control rows per assessment, excluding unknown statuses."""
    is_not_met = triage.is_not_met_status(col("threshold_met"))
    return aggregate_by_assessment(controls, not_met_count=count_if(is_not_met))


def count_actions_by_severity(actions: DataFrame) -> DataFrame:
    """Count total, critical and high-severity actions per assessment."""
    return aggregate_by_assessment(
        actions,
        plan_rows=count("*"),
        critical_count=count_if(col("severity") == triage.CRITICAL),
        high_count=count_if(col("severity") == triage.HIGH),
    )


def count_actions_by_pillar_severity(actions: DataFrame) -> DataFrame:
    """Count each assessment's actions by pillar and severity."""
    groups = actions.groupBy("assessment_id", "pillar", "severity")
    return groups.agg(count("*").alias("action_count"))


def add_scorecard_metrics(
    assessments: DataFrame, pillars: DataFrame, controls: DataFrame, actions: DataFrame
) -> DataFrame:
    """Add all scorecard metrics to every listed assessment, including those with no results.

    The not-met count comes from the controls and the severity counts from the actions, so they
    disagree when the tool's recommendations do not match its controls.
    """
    metric_dfs = (
        compute_pillar_metrics(pillars),
        count_not_met_controls(controls),
        count_actions_by_severity(actions),
    )
    return join_metrics(assessments, *metric_dfs, defaults={"lowest_pillar": NO_PILLAR})


def build_executive_scorecard(
    assessments: DataFrame, pillars: DataFrame, controls: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return each assessment's completion, not-met count, severity counts and lowest pillar."""
    return add_scorecard_metrics(
        assessments.select("assessment_id"), pillars, controls, actions
    ).select(
        "assessment_id",
        "total_controls",
        "implemented_controls",
        "overall_completion",
        "not_met_count",
        "critical_count",
        "high_count",
        "lowest_pillar",
        "lowest_completion",
    )
