"""Predict whether a recommendation will be resolved by the workspace's next assessment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, bool_or, ceil, col, explode, when

from assaykit.assessment.history import add_next_assessment
from assaykit.functions.numbers import is_percentage
from assaykit.functions.text import or_default
from assaykit.functions.times import timestamp_ntz_literal
from assaykit.functions.triage import extract_base_control_id, gap_to_threshold
from assaykit.models.rates import RateModel
from assaykit.operators.joins import salted_join
from assaykit.storage.scratch import materialize

# Small gaps are resolved more often than large ones, and some controls are hard to fix everywhere.
FEATURE_GROUPS = (("gap_band",), ("base_control",))
PRIOR_WEIGHT = 20

_GAP_BAND_WIDTH = 5
_UNSCORED_BAND = -1


def build_remediation_cases(
    assessments: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return one row per workspace assessment and recommended control, with features and label.

    ``resolved`` is true if the next assessment no longer recommends the control, and
    ``followed_up_at`` is when that assessment was requested. Both are null if there is none.
    """
    score = col("score_percentage")
    threshold = col("threshold_percentage")
    is_scored = is_percentage(score) & is_percentage(threshold)
    recommended_controls = recommendations.filter(col("control_id").isNotNull()).select(
        col("assessment_id").alias("listed_by"),
        "control_id",
        when(is_scored, gap_to_threshold(score, threshold)).alias("gap"),
    )
    # Each recommendation creates a case for its own assessment and labels the previous one's case.
    assessment_lookup = add_next_assessment(assessments).select(
        "assessment_id",
        col("follow_up.requested_at").alias("followed_up_at"),
        explode(array("assessment_id", "follow_up.assessment_id")).alias("listed_by"),
    )
    is_same_assessment = col("listed_by") == col("assessment_id")
    return (
        salted_join(recommended_controls, assessment_lookup, "listed_by")
        .groupBy("assessment_id", "control_id", "followed_up_at")
        .agg(
            bool_or(is_same_assessment).alias("listed"),
            bool_and(is_same_assessment).alias("not_again"),
            F.max(when(is_same_assessment, col("gap"))).alias("gap"),
        )
        .filter("listed")
        .select(
            "assessment_id",
            "control_id",
            or_default(ceil(col("gap") / _GAP_BAND_WIDTH), _UNSCORED_BAND).alias(
                "gap_band"
            ),
            extract_base_control_id(col("control_id")).alias("base_control"),
            "followed_up_at",
            when(col("followed_up_at").isNotNull(), col("not_again")).alias("resolved"),
        )
    )


def backtest(
    assessments: DataFrame, recommendations: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the cases whose outcome was known before ``cutoff``, and score the rest."""
    cases = materialize(build_remediation_cases(assessments, recommendations))
    is_training = or_default(
        col("followed_up_at") < timestamp_ntz_literal(cutoff), False
    )
    model = RateModel.fit(
        cases.filter(is_training), "resolved", FEATURE_GROUPS, PRIOR_WEIGHT
    )
    scored = model.predict(cases.filter(~is_training), "resolve_probability")
    return scored.select(
        "assessment_id", "control_id", "resolved", "resolve_probability"
    )
