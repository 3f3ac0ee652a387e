"""Conform the scoring tool's tables to a common schema and triage their rows.

All transformations are narrow, so nothing shuffles. Casts are deliberately strict: a score that
was silently cast to null would be reported as critical.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, when

from assaykit.functions import triage
from assaykit.functions.text import lookup, or_default, strip, strip_to_null

# The scoring tool's pillar names, keyed by table name suffix.
PILLARS = {
    "g": "Data & AI Governance",
    "c": "Cost Optimization",
    "p": "Performance Efficiency",
    "r": "Reliability",
}
CONTROL_TABLES = {code: f"controls_{code}" for code in PILLARS}

PILLAR_SCORE_TYPES = {
    "pillar": "string",
    "total_controls": "int",
    "implemented_controls": "int",
    "completion_percent": "double",
}

# Defaults for snapshot settings that the requester did not provide.
DEFAULT_CUSTOMER = "Customer"
DEFAULT_LABEL = "Assessment Snapshot"
DEFAULT_CATALOG = "main"
DEFAULT_SCHEMA = "score_cache"
DEFAULT_TOP_N = 15
DEFAULT_ADVICE = "Review this control and plan its remediation."

_MAX_TOP_N = 2.0**62


def conform_assessments(assessments: DataFrame) -> DataFrame:
    """Normalize each assessment's user-entered settings and apply defaults."""
    write_tables = or_default(col("write_snapshot_tables").rlike(r"(?i)\Atrue\z"), True)
    return assessments.select(
        "assessment_id",
        "workspace_id",
        "requested_at",
        or_default(strip_to_null("customer_name"), DEFAULT_CUSTOMER).alias(
            "customer_name"
        ),
        or_default(strip_to_null("assessment_label"), DEFAULT_LABEL).alias(
            "assessment_label"
        ),
        or_default(strip("source_catalog"), DEFAULT_CATALOG).alias("source_catalog"),
        or_default(strip("source_schema"), DEFAULT_SCHEMA).alias("source_schema"),
        or_default("workspace_host", "").alias("workspace_host"),
        or_default("notebook_user", "").alias("notebook_user"),
        _parse_top_n(col("top_n_recommendations")).alias("top_n"),
        write_tables.alias("write_tables"),
    )


def conform_pillar_scores(scores: DataFrame) -> DataFrame:
    """Select and cast the four score columns. ``completion_percent`` is never recomputed."""
    casts = [
        f"{data_type}({name}) AS {name}"
        for name, data_type in PILLAR_SCORE_TYPES.items()
    ]
    return scores.selectExpr("assessment_id", *casts)


def union_pillar_totals(totals: Mapping[str, DataFrame]) -> DataFrame:
    """Union the available per-pillar totals tables, keyed by pillar code."""
    if not totals:
        raise ValueError("There is no per-pillar totals table to stack.")
    metric_columns = [name for name in PILLAR_SCORE_TYPES if name != "pillar"]
    labeled = [
        table.select("assessment_id", lit(code).alias("pillar_code"), *metric_columns)
        for code, table in totals.items()
    ]
    return reduce(DataFrame.unionByName, labeled)


def derive_pillar_scores(totals: DataFrame) -> DataFrame:
    """Derive pillar scores from the unioned per-pillar totals, dropping unknown pillar codes."""
    code = col("pillar_code")
    valid_totals = totals.filter(code.isin(*PILLARS))
    return conform_pillar_scores(
        valid_totals.withColumn("pillar", lookup(code, PILLARS))
    )


def find_missing_score_columns(summary: DataFrame) -> list[str]:
    """Return the score columns missing from the summary. Older installations may lack some."""
    return [name for name in PILLAR_SCORE_TYPES if name not in summary.columns]


def resolve_pillar_scores(summary: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Use the summary if it has every score column, otherwise fall back to per-pillar totals."""
    missing_columns = find_missing_score_columns(summary)
    if not missing_columns:
        return conform_pillar_scores(summary)
    if totals is None:
        raise ValueError(
            f"No source of pillar scores: the summary lacks {', '.join(missing_columns)} "
            "and there are no per-pillar totals."
        )
    return derive_pillar_scores(totals)


def conform_controls(controls: DataFrame, pillar_code: str) -> DataFrame:
    """Add the pillar code and name to one pillar's control table and cast its columns.

    Falls back to ``description`` if the table has no ``best_practice`` column.
    """
    practice_column = (
        "best_practice" if "best_practice" in controls.columns else "description"
    )
    scored_at = "scored_at" if "scored_at" in controls.columns else "NULL"
    return controls.selectExpr(
        "assessment_id",
        f"'{pillar_code}' AS pillar_code",
        f"'{PILLARS[pillar_code]}' AS pillar",
        "string(control_id) AS control_id",
        "string(principle) AS principle",
        f"string({practice_column}) AS best_practice",
        "double(score_percentage) AS score_percentage",
        "double(threshold_percentage) AS threshold_percentage",
        "string(threshold_met) AS threshold_met",
        "string(implemented) AS implemented",
        f"CAST({scored_at} AS timestamp_ntz) AS scored_at",
    )


def union_controls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Conform and union control tables or streams, keyed by pillar code. Duplicates are kept."""
    if not tables:
        raise ValueError("There is no control table to stack.")
    conformed = [conform_controls(table, code) for code, table in tables.items()]
    return reduce(DataFrame.unionByName, conformed)


def enrich_controls(controls: DataFrame) -> DataFrame:
    """Normalize the status and add triage columns for every control, whether or not it is met."""
    status = triage.normalize_status(col("threshold_met"))
    projected = controls.drop("pillar_code", "scored_at")
    return add_triage_columns(projected.withColumn("threshold_met", status))


def conform_recommendations(recommendations: DataFrame) -> DataFrame:
    """Cast and rename the tool's recommendation columns to match the controls schema."""
    return recommendations.selectExpr(
        "assessment_id",
        "string(control_id) AS control_id",
        "string(pillar_name) AS pillar",
        "string(principle) AS principle",
        "string(best_practice) AS best_practice",
        "double(score_percentage) AS score_percentage",
        "double(control_threshold_pct) AS threshold_percentage",
        "string(recommendation_if_not_met) AS recommendation",
    )


def derive_recommendations(
    controls: DataFrame, advice: str = DEFAULT_ADVICE
) -> DataFrame:
    """Create a recommendation for every control with a not-met status, regardless of its score."""
    return controls.filter(triage.is_not_met_status(col("threshold_met"))).select(
        "assessment_id",
        "control_id",
        "pillar",
        "principle",
        "best_practice",
        "score_percentage",
        "threshold_percentage",
        lit(advice).alias("recommendation"),
    )


def add_triage_columns(df: DataFrame) -> DataFrame:
    """Add gap, severity, timeframe and owner to conformed controls or recommendations."""
    score = col("score_percentage")
    threshold = col("threshold_percentage")
    with_severity = df.withColumns(
        {
            "gap_to_threshold": triage.gap_to_threshold(score, threshold),
            "severity": triage.severity(score, threshold),
        }
    )
    return with_severity.withColumns(
        {
            "suggested_timeframe": triage.suggested_timeframe(col("severity")),
            "suggested_owner": triage.suggested_owner(col("pillar")),
        }
    )


def _parse_top_n(setting: Column) -> Column:
    """Parse an integer of any length, clamped to [1, ``_MAX_TOP_N``]; otherwise use the default."""
    text = strip(setting)
    top_n = when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("double")).otherwise(
        DEFAULT_TOP_N
    )
    return least(greatest(top_n, lit(1.0)), lit(_MAX_TOP_N)).cast("bigint")
