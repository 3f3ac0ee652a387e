"""Fleet-wide analytics across all assessments, for teams that advise multiple customers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    try_divide,
    when,
)

from assaykit.assessment.history import get_latest_assessments, filter_valid_completions
from assaykit.functions import triage
from assaykit.functions.numbers import (
    completion_percent,
    is_finite,
    approx_quantiles,
    sum_or_zero,
)
from assaykit.functions.text import lookup, strip
from assaykit.operators.joins import skew_join
from assaykit.operators.ordered import OrderedGroups, with_position
from assaykit.operators.similarity import group_similar_items
from assaykit.storage.scratch import materialize

# Aggregation levels of the completion cube, keyed by grouping ID.
ROLLUP_LEVELS = {0: "customer_pillar", 1: "customer", 2: "pillar", 3: "all"}

WORKLOAD_COLUMNS = {
    "due_30_days": triage.DUE_30_DAYS,
    "due_60_days": triage.DUE_60_DAYS,
    "due_90_days": triage.DUE_90_DAYS,
}


def rank_failing_controls(controls: DataFrame) -> DataFrame:
    """Rank each pillar's base controls by the number of assessments in which they fail.

    Each assessment counts once, however many resources it scores, so large deployments do not
    dominate the ranking. ``mean_gap``, in contrast, averages over all failing rows with a finite
    score and threshold.
    """
    score = col("score_percentage")
    threshold = col("threshold_percentage")
    is_failing = triage.is_not_met_status(col("threshold_met"))
    has_valid_gap = is_failing & is_finite(score) & is_finite(threshold)
    gap = when(has_valid_gap, triage.gap_to_threshold(score, threshold))
    base_control = triage.extract_base_control_id(col("control_id")).alias(
        "base_control"
    )
    by_assessment = (
        controls.filter(col("control_id").isNotNull())
        .groupBy("pillar_code", base_control, "assessment_id")
        .agg(
            bool_or(is_failing).alias("fails"),
            F.sum(gap).alias("gap"),
            count(gap).alias("gaps"),
        )
    )
    by_control = by_assessment.groupBy("pillar_code", "base_control").agg(
        count("*").alias("assessments_scored"),
        count_if("fails").alias("assessments_failing"),
        (count_if("fails") / count("*")).alias("failing_share"),
        try_divide(F.sum("gap"), F.sum("gaps")).alias("mean_gap"),
    )
    order = [desc("assessments_failing"), "base_control"]
    return with_position(materialize(by_control), ["pillar_code"], order)


def compute_completion_rollup(assessments: DataFrame, pillars: DataFrame) -> DataFrame:
    """Aggregate completion by customer, by pillar, by both and overall.

    Only each workspace's latest assessment is included. Completion is a ratio of sums at every
    level. ``rollup_level`` distinguishes subtotal rows from rows with a null pillar.
    """
    total = sum_or_zero("total_controls")
    implemented = sum_or_zero("implemented_controls")
    sums = [total.alias("total_controls"), implemented.alias("implemented_controls")]
    pillar_totals = pillars.groupBy("assessment_id", "pillar").agg(*sums)
    cube = (
        skew_join(pillar_totals, _get_current_assessments(assessments), "assessment_id")
        .cube("customer", "pillar")
        .agg(
            lookup(grouping_id(), ROLLUP_LEVELS).alias("rollup_level"),
            count_distinct("assessment_id").alias("workspaces"),
            *sums,
            completion_percent(implemented, total).alias("completion"),
        )
    )
    return cube.select("rollup_level", *cube.drop("rollup_level").columns)


def compute_owner_workload(assessments: DataFrame, actions: DataFrame) -> DataFrame:
    """Count the actions in each workspace's latest assessment by customer, owner and timeframe."""
    by_assessment = actions.groupBy("assessment_id", "suggested_owner").agg(
        *[
            count_if(col("suggested_timeframe") == timeframe).alias(name)
            for name, timeframe in WORKLOAD_COLUMNS.items()
        ]
    )
    sums = [F.sum(name).alias(name) for name in WORKLOAD_COLUMNS]
    return (
        by_assessment.join(_get_current_assessments(assessments), "assessment_id")
        .groupBy("customer", "suggested_owner")
        .agg(*sums, count("*").alias("workspaces"))
    )


def compute_pillar_peer_rank(pillars: DataFrame) -> DataFrame:
    """Rank each assessment's completion among all assessments of the same pillar.

    Ties share a ``peer_rank``, and ``share_below`` is the fraction of peers with a lower score.
    There are few pillars and many ties, so ranks are computed on a histogram of distinct values
    and joined back.
    """
    score_keys = ["pillar", "completion_percent"]
    scores = materialize(
        filter_valid_completions(pillars)
        .groupBy("assessment_id", "pillar")
        .agg(F.max("completion_percent").alias("completion_percent"))
    )
    histogram = scores.groupBy(*score_keys).agg(count("*").alias("tied"))
    peer_counts = histogram.groupBy("pillar").agg((F.sum("tied") - 1).alias("peers"))
    cumulative = (
        OrderedGroups.of(histogram, ["pillar"], ["completion_percent"])
        .with_running_total("at_or_below", col("tied"))
        .rows()
    )
    rank_stats = skew_join(cumulative, peer_counts, "pillar")
    count_above = col("peers") + 1 - col("at_or_below")
    count_below = col("at_or_below") - col("tied")
    return skew_join(scores, rank_stats, score_keys).select(
        "assessment_id",
        *score_keys,
        "peers",
        (count_above + 1).alias("peer_rank"),
        try_divide(count_below, "peers").alias("share_below"),
    )


def estimate_score_quantiles(controls: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of finite scores per pillar and principle."""
    score = col("score_percentage")
    return (
        controls.filter(is_finite(score))
        .groupBy("pillar_code", strip(col("principle")).alias("principle"))
        .agg(count("*").alias("score_count"), *approx_quantiles(score, (10, 50, 90)))
    )


def find_cofailure_groups(
    controls: DataFrame, min_shared: int = 5, min_jaccard: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Group controls that tend to fail in the same assessments.

    Two controls are linked if they fail together in at least ``min_shared`` assessments and their
    sets of failing assessments have a Jaccard similarity of at least ``min_jaccard``. Groups are
    the connected components of the resulting graph.
    """
    failures = (
        controls.filter(col("control_id").isNotNull())
        .filter(triage.is_not_met_status(col("threshold_met")))
        .select(col("control_id").alias("item"), col("assessment_id").alias("token"))
        .distinct()
    )
    components = materialize(group_similar_items(failures, min_jaccard, min_shared))
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return skew_join(components, group_sizes, "group_id").select(
        col("item").alias("control_id"), "links", "group_id", "group_size"
    )


def _get_current_assessments(assessments: DataFrame) -> DataFrame:
    """Return the latest assessment per workspace, so assessment counts equal workspace counts."""
    latest = get_latest_assessments(assessments, "customer_name")
    return latest.select("assessment_id", col("customer_name").alias("customer"))
