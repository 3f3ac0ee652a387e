"""Track changes in a workspace's results across consecutive assessments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from assaykit.assessment.stamp import as_utc
from assaykit.functions.numbers import is_finite
from assaykit.functions.text import lookup, or_default
from assaykit.functions.times import (
    SECONDS_PER_DAY,
    timestamp_ntz_literal,
    whole_seconds_between,
)
from assaykit.functions.triage import MET, NOT_MET, UNKNOWN, map_status, worst_severity
from assaykit.operators.joins import salted_join
from assaykit.operators.ordered import OrderedGroups, max_row_per_key

# Sort key for the assessments within a workspace.
TIMELINE_COLUMNS = ("requested_at", "assessment_id")

# When a control has conflicting rows, the state with the highest precedence is used.
_STATE_PRECEDENCE = {UNKNOWN: 0, MET: 1, NOT_MET: 2}


def select_workspace_assessments(assessments: DataFrame, *columns: str) -> DataFrame:
    """Select the workspace ID, sort key and ``columns`` of assessments that have a workspace."""
    with_workspace = assessments.filter(col("workspace_id").isNotNull())
    return with_workspace.select("workspace_id", *TIMELINE_COLUMNS, *columns)


def get_latest_assessments(assessments: DataFrame, *columns: str) -> DataFrame:
    """Return the latest assessment for each workspace."""
    return max_row_per_key(
        select_workspace_assessments(assessments, *columns),
        ["workspace_id"],
        TIMELINE_COLUMNS,
    )


def add_next_assessment(assessments: DataFrame) -> DataFrame:
    """Add ``follow_up``: the timestamp and ID of the workspace's next assessment, or null."""
    timelines = OrderedGroups.of(
        select_workspace_assessments(assessments),
        ["workspace_id"],
        _latest_first_order(),
    )
    return timelines.with_previous("follow_up", struct(*TIMELINE_COLUMNS)).rows()


def add_recency_rank(assessments: DataFrame) -> DataFrame:
    """Add ``recency``: the assessment's rank within its workspace, where 1 is the latest."""
    timelines = OrderedGroups.of(
        select_workspace_assessments(assessments),
        ["workspace_id"],
        _latest_first_order(),
    )
    return timelines.with_position("recency").rows()


def get_recommended_controls(assessments: DataFrame, actions: DataFrame) -> DataFrame:
    """Return one row per assessment and recommended control, with its highest severity."""
    recommended = (
        actions.filter(col("control_id").isNotNull())
        .groupBy("assessment_id", "control_id")
        .agg(worst_severity(col("severity")).alias("severity"))
    )
    return salted_join(recommended, assessments, "assessment_id", source=actions)


def filter_valid_completions(pillars: DataFrame) -> DataFrame:
    """Keep pillar scores with a non-null pillar and a finite completion percentage."""
    return pillars.filter(
        col("pillar").isNotNull() & is_finite(col("completion_percent"))
    )


def compute_pillar_score_changes(
    assessments: DataFrame, pillars: DataFrame
) -> DataFrame:
    """Compute each pillar's current and previous completion and the difference between them.

    The baseline is the workspace's previous assessment, even if it has no scores. If a pillar has
    multiple rows, the maximum finite percentage is used.
    """
    scores = filter_valid_completions(pillars)
    return _pair_with_previous_assessment(
        assessments, scores, "pillar", col("completion_percent")
    ).select(
        "assessment_id",
        "pillar",
        "workspace_id",
        "previous_assessment_id",
        col("before").alias("previous_percent"),
        col("after").alias("current_percent"),
        (col("after") - col("before")).alias("movement"),
    )


def find_control_status_changes(
    assessments: DataFrame, controls: DataFrame
) -> DataFrame:
    """Return the controls whose state changed since the workspace's previous assessment.

    A control is not met if any of its rows is not met, otherwise met if any row is met, otherwise
    unknown. ``change_kind`` is ``fixed``, ``regressed``, ``added``, ``dropped``, or ``unclear`` if
    either state is unknown.
    """
    controls_with_id = controls.filter(col("control_id").isNotNull())
    paired = _pair_with_previous_assessment(
        assessments, controls_with_id, "control_id", _state_precedence()
    )
    state_by_precedence = {
        precedence: state for state, precedence in _STATE_PRECEDENCE.items()
    }
    changed = paired.filter(~col("before").eqNullSafe(col("after"))).select(
        "assessment_id",
        "control_id",
        "previous_assessment_id",
        lookup(col("before"), state_by_precedence).alias("previous_state"),
        lookup(col("after"), state_by_precedence).alias("current_state"),
    )
    previous = col("previous_state")
    current = col("current_state")
    change_kind = (
        when(previous.isNull(), "added")
        .when(current.isNull(), "dropped")
        .when((previous == NOT_MET) & (current == MET), "fixed")
        .when((previous == MET) & (current == NOT_MET), "regressed")
        .otherwise("unclear")
    )
    return changed.withColumn("change_kind", change_kind)


def build_remediation_episodes(
    assessments: DataFrame, controls: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per continuous period in which a workspace's control was not met.

    Assessments where the control's state is unknown are skipped. Failures are grouped into episodes
    by the next assessment in which the control is met. Open episodes are measured up to ``as_of``.
    """
    keys = ["workspace_id", "control_id"]
    known_states = (
        controls.filter(col("control_id").isNotNull())
        .groupBy("assessment_id", "control_id")
        .agg(F.max(_state_precedence()).alias("weight"))
        .filter(col("weight") > _STATE_PRECEDENCE[UNKNOWN])
    )
    timelines = select_workspace_assessments(assessments)
    observations = salted_join(
        known_states, timelines, "assessment_id", source=controls
    )
    is_met = col("weight") == _STATE_PRECEDENCE[MET]
    sort_key = struct(*TIMELINE_COLUMNS)
    episodes = (
        OrderedGroups.of_derived(
            observations, keys, _latest_first_order(), timelines.select("workspace_id")
        )
        .with_previous("closing", when(is_met, sort_key))
        .rows()
        .filter(~is_met)
        .groupBy(*keys, "closing")
        .agg(F.min(sort_key).alias("opening"), count("*").alias("failing_assessments"))
    )
    opened_at = col("opening.requested_at")
    closed_at = col("closing.requested_at")
    seconds_open = whole_seconds_between(
        opened_at, coalesce(closed_at, timestamp_ntz_literal(as_utc(as_of)))
    )
    return episodes.select(
        *keys,
        col("opening.assessment_id").alias("opened_assessment_id"),
        opened_at.alias("opened_at"),
        "failing_assessments",
        closed_at.alias("closed_at"),
        greatest(floor(seconds_open / SECONDS_PER_DAY), lit(0)).alias("days_open"),
    )


def _latest_first_order() -> list[Column]:
    return [desc(name) for name in TIMELINE_COLUMNS]


def _state_precedence() -> Column:
    precedence = map_status(
        col("threshold_met"), _STATE_PRECEDENCE[MET], _STATE_PRECEDENCE[NOT_MET]
    )
    return or_default(precedence, _STATE_PRECEDENCE[UNKNOWN])


def _pair_with_previous_assessment(
    assessments: DataFrame, results: DataFrame, key_column: str, value: Column
) -> DataFrame:
    """Return the maximum ``value`` per ``key_column`` on both sides of each assessment pair.

    Pairs are consecutive assessments of a workspace. An assessment belongs to at most two pairs, so
    ``results`` is scanned once and each row contributes to at most two groups. A side with no rows
    for the key is null.
    """
    pairs = (
        add_next_assessment(assessments)
        .filter(col("follow_up").isNotNull())
        .select(
            "workspace_id",
            col("assessment_id").alias("previous_assessment_id"),
            col("follow_up.assessment_id").alias("assessment_id"),
            explode(array("assessment_id", "follow_up.assessment_id")).alias("member"),
        )
    )
    values = results.select(
        col("assessment_id").alias("member"), key_column, value.alias("value")
    )
    is_current = col("member") == col("assessment_id")
    return (
        salted_join(values, pairs, "member")
        .groupBy("assessment_id", key_column, "workspace_id", "previous_assessment_id")
        .agg(
            F.max(when(~is_current, col("value"))).alias("before"),
            F.max(when(is_current, col("value"))).alias("after"),
        )
    )
