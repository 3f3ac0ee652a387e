"""Forecast completion and find overdue actions based on the suggested timeframes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    floor,
    make_dt_interval,
    min_by,
    when,
)

from assaykit.assessment.history import (
    select_workspace_assessments,
    get_recommended_controls,
    add_recency_rank,
)
from assaykit.assessment.scorecard import aggregate_by_assessment
from assaykit.assessment.stamp import as_utc
from assaykit.functions import triage
from assaykit.functions.numbers import completion_percent
from assaykit.functions.text import lookup
from assaykit.functions.times import (
    SECONDS_PER_DAY,
    timestamp_ntz_literal,
    whole_seconds_between,
)
from assaykit.operators.ordered import OrderedGroups


def forecast_completion(controls: DataFrame) -> DataFrame:
    """Compute each assessment's completion now and after each timeframe, assuming on-time fixes.

    Triaged controls are counted once per ID. A not-met control is assumed fixed within the shortest
    timeframe of its failing rows. A control with unknown status gets no action, so it never counts
    as met.
    """
    is_met = triage.map_status(col("threshold_met"), True, False)
    days = lookup(col("suggested_timeframe"), triage.TIMEFRAME_DAYS)
    states = (
        controls.filter(col("control_id").isNotNull())
        .withColumn("met", is_met)
        .groupBy("assessment_id", "control_id")
        .agg(bool_and("met").alias("met"), F.min(when(~col("met"), days)).alias("days"))
    )
    total, met_count = count("*"), count_if("met")
    forecasts = {
        f"completion_in_{horizon}_days": completion_percent(
            met_count + count_if(col("days") <= horizon), total
        )
        for horizon in triage.TIMEFRAME_DAYS.values()
    }
    completion_now = completion_percent(met_count, total)
    return aggregate_by_assessment(
        states, controls=total, completion_now=completion_now, **forecasts
    )


def find_overdue_actions(
    assessments: DataFrame, actions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the actions in each workspace's latest assessment that are overdue at ``as_of``.

    An action is open since the start of its current streak of consecutive assessments. Each
    occurrence sets a deadline from its timeframe and the earliest one applies, so recommending the
    action again or lowering its severity does not extend the deadline.
    """
    keys = ["workspace_id", "control_id"]
    now = timestamp_ntz_literal(as_utc(as_of))
    recommended = get_recommended_controls(add_recency_rank(assessments), actions)
    workspaces = select_workspace_assessments(assessments).select("workspace_id")
    days = lookup(triage.suggested_timeframe(col("severity")), triage.TIMEFRAME_DAYS)
    due_at = col("due_at")
    return (
        OrderedGroups.of_derived(recommended, keys, ["recency"], workspaces)
        .with_position()
        .rows()
        .filter("position = recency")
        .groupBy(*keys)
        .agg(
            min_by("severity", "recency").alias("severity"),
            count("*").alias("times_listed"),
            F.min("requested_at").alias("open_since"),
            F.min(col("requested_at") + make_dt_interval(days)).alias("due_at"),
        )
        .filter(due_at < now)
        .withColumn(
            "days_overdue", floor(whole_seconds_between(due_at, now) / SECONDS_PER_DAY)
        )
    )
