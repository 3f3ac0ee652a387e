"""Row-level validation and cross-table reconciliation of the scoring tool's tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, lit, when

from assaykit.assessment.scorecard import sum_by_assessment, build_count_indicators
from assaykit.functions.numbers import is_percentage, sum_or_zero
from assaykit.functions.text import or_default
from assaykit.functions.triage import map_status, is_met_status, is_not_met_status
from assaykit.operators.joins import skew_join
from assaykit.storage.scratch import materialize_as_table

CONTROL_KEY = ["assessment_id", "pillar_code", "control_id"]


@dataclass(frozen=True)
class ValidatedControls:
    """Persisted clean and quarantine tables. Each input row is in exactly one of them."""

    clean: DataFrame
    quarantine: DataFrame


def add_quarantine_reasons(controls: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed checks that is empty for valid rows.

    A status conflicts if it contradicts a valid score and threshold. All rows with a duplicate
    key are flagged, since there is no way to tell which one is correct.
    """
    duplicate_keys = (
        controls.filter(col("control_id").isNotNull())
        .groupBy(*CONTROL_KEY)
        .agg((count("*") > 1).alias("repeated"))
        .filter("repeated")
    )
    # Materialize the keys so their size is known; a small set can be joined without a shuffle.
    duplicate_keys = materialize_as_table(duplicate_keys, "repeated_keys")

    score = col("score_percentage")
    threshold = col("threshold_percentage")
    is_met = col("_met")
    has_conflict = is_met == (score < threshold)
    failure_conditions = {
        "no_id": or_default(col("control_id"), "") == "",
        "bad_score": ~is_percentage(score),
        "bad_threshold": ~is_percentage(threshold),
        "unknown_status": is_met.isNull(),
        "status_conflict": is_percentage(score)
        & is_percentage(threshold)
        & has_conflict,
        "repeated_key": col("repeated"),
    }
    reasons = concat_ws(
        ",", *[when(condition, name) for name, condition in failure_conditions.items()]
    )
    status_df = controls.withColumn(
        "_met", map_status(col("threshold_met"), True, False)
    )
    flagged_df = skew_join(status_df, duplicate_keys, CONTROL_KEY, "left")
    return flagged_df.select(*controls.columns, reasons.alias("reasons"))


def validate_controls(controls: DataFrame, output_dir: str) -> ValidatedControls:
    """Write controls to ``verdict=clean`` and ``verdict=quarantine`` partitions in a new path."""
    verdict = when(col("reasons") == "", "clean").otherwise("quarantine")
    validated_df = add_quarantine_reasons(controls).withColumn("verdict", verdict)
    validated_df.write.partitionBy("verdict").parquet(output_dir)

    stored_df = controls.sparkSession.read.schema(validated_df.schema).parquet(
        output_dir
    )
    return ValidatedControls(
        clean=stored_df.filter(col("verdict") == "clean").drop("verdict", "reasons"),
        quarantine=stored_df.filter(col("verdict") == "quarantine").drop("verdict"),
    )


def compute_input_coverage(
    assessments: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each assessment's rows in the given tables and list the tables it is missing from.

    An assessment that is missing from an existing table gets a report with partial results. An
    assessment that has rows but is not ``listed`` gets no snapshot at all.
    """
    counts = sum_by_assessment(
        build_count_indicators(assessments, "listings"),
        *[build_count_indicators(df, f"{name}_rows") for name, df in tables.items()],
    )
    missing_tables = [when(col(f"{name}_rows") == 0, name) for name in tables]
    return counts.select(
        "assessment_id",
        (col("listings") > 0).alias("listed"),
        *[f"{name}_rows" for name in tables],
        concat_ws(", ", *missing_tables).alias("missing_from"),
    )


def reconcile_pillars(pillars: DataFrame, controls: DataFrame) -> DataFrame:
    """Reconcile each pillar's summary counts against a count of its distinct controls.

    The scorecard uses the summary counts, so it is wrong wherever ``verdict`` is ``differs``. A
    control counts as met if any of its rows is met. ``no_summary`` and ``no_controls`` mark
    pillars that appear in only one input.
    """
    keys = ["assessment_id", "pillar"]
    has_id = col("control_id").isNotNull()
    control_counts = (
        controls.groupBy(*keys, "control_id")
        .agg(bool_or(is_met_status(col("threshold_met"))).alias("met"))
        .select(
            *keys,
            has_id.cast("int").alias("counted_total"),
            (has_id & col("met")).cast("int").alias("counted_met"),
        )
    )
    summary_counts = pillars.select(
        *keys,
        or_default(col("total_controls"), 0).alias("summary_total"),
        or_default(col("implemented_controls"), 0).alias("summary_met"),
    )
    # A side without rows sums to null, as in a full outer join.
    count_columns = ["summary_total", "summary_met", "counted_total", "counted_met"]
    combined_df = (
        summary_counts.unionByName(control_counts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    summary_total, summary_met, counted_total, counted_met = map(col, count_columns)
    verdict = (
        when(summary_total.isNull(), "no_summary")
        .when(counted_total.isNull(), "no_controls")
        .when((summary_total == counted_total) & (summary_met == counted_met), "agrees")
        .otherwise("differs")
    )
    return combined_df.withColumn("verdict", verdict)


def reconcile_recommendations(
    controls: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Find failing controls with no recommendation, and recommendations with no failing control.

    The ``issue`` is ``no_recommendation`` for the former. For the latter it is ``not_failing``, or
    ``unknown_control`` if the control was never scored. Pillar is not part of the key because
    recommendations spell pillar names inconsistently.
    """
    keys = ["assessment_id", "control_id"]
    scored_df = controls.select(
        *keys, is_not_met_status(col("threshold_met")).alias("fails")
    )
    recommended_df = recommendations.select(*keys, lit(1).alias("advised"))
    combined_df = (
        scored_df.unionByName(recommended_df, allowMissingColumns=True)
        .filter(col("control_id").isNotNull())
        .groupBy(*keys)
        .agg(
            bool_or("fails").alias("fails"),
            count("fails").alias("control_rows"),
            sum_or_zero("advised").alias("recommendation_rows"),
        )
    )
    has_recommendation = col("recommendation_rows") > 0
    issue = (
        when(col("control_rows") == 0, "unknown_control")
        .when(col("fails") & ~has_recommendation, "no_recommendation")
        .when(~col("fails") & has_recommendation, "not_failing")
    )
    issues = combined_df.select(
        *keys, issue.alias("issue"), "control_rows", "recommendation_rows"
    )
    return issues.filter(col("issue").isNotNull())
