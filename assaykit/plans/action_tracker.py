"""Track each workspace's actions across assessments in an incrementally updated table.

Besides the actions, the table has a marker row (null ``control_id``) per applied assessment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from assaykit.assessment.history import (
    TIMELINE_COLUMNS,
    select_workspace_assessments,
    get_recommended_controls,
    add_next_assessment,
)
from assaykit.operators.joins import skew_join
from assaykit.storage.merged_table import MergedTable
from assaykit.storage.scratch import materialize_as_table

_ACTION_KEY = ["workspace_id", "control_id"]
_ASSESSMENT_REF_TYPE = "struct<requested_at: timestamp_ntz, assessment_id: bigint>"
_STORED_SCHEMA = f"""workspace_id bigint, control_id string, first {_ASSESSMENT_REF_TYPE}, last {_ASSESSMENT_REF_TYPE},
    severity string, closed_at timestamp_ntz, times_listed bigint"""


def merge_actions(
    table: MergedTable, load_id: str, assessments: DataFrame, actions: DataFrame
) -> None:
    """Merge ``assessments`` and their triaged ``actions`` into the tracker.

    Assessments may arrive out of order or more than once. Late arrivals are placed chronologically
    in their workspace's history. Only buckets that receive a new assessment are rewritten.
    """
    incoming = select_workspace_assessments(assessments)

    def find_new_assessments(existing: DataFrame) -> DataFrame:
        return incoming.distinct().join(
            _get_applied_assessments(existing), "assessment_id", "left_anti"
        )

    def merge_rows(existing: DataFrame) -> DataFrame:
        flagged = find_new_assessments(existing).withColumn("is_new", lit(True))
        history = materialize_as_table(
            flagged.unionByName(
                _get_applied_assessments(existing), allowMissingColumns=True
            ),
            "visits",
        )
        new_assessments = history.filter("is_new")
        new_rows = get_recommended_controls(new_assessments, actions).unionByName(
            new_assessments, allowMissingColumns=True
        )
        merged = _aggregate_tracker_rows(
            existing.drop("closed_at").unionByName(_to_tracker_rows(new_rows))
        )
        closed_at = col("follow_up.requested_at").alias("closed_at")
        close_times = add_next_assessment(history).select("assessment_id", closed_at)
        return skew_join(merged, close_times, "assessment_id")

    schema = StructType.fromDDL(_STORED_SCHEMA)
    table.merge(
        load_id, incoming, "workspace_id", schema, merge_rows, find_new_assessments
    )


def read_tracker(table: MergedTable) -> DataFrame:
    """Return one row per tracked action. An action is open if the latest assessment lists it."""
    actions = table.read().filter(col("control_id").isNotNull())
    return actions.select(
        *_ACTION_KEY,
        when(col("closed_at").isNull(), "open").otherwise("closed").alias("state"),
        "severity",
        col("first.assessment_id").alias("first_assessment_id"),
        col("last.assessment_id").alias("last_assessment_id"),
        "times_listed",
        "closed_at",
    )


def _get_applied_assessments(existing: DataFrame) -> DataFrame:
    return existing.filter(col("control_id").isNull()).select("workspace_id", "last.*")


def _to_tracker_rows(df: DataFrame) -> DataFrame:
    """Convert each input row to a tracker row that represents a single occurrence."""
    assessment_ref = struct(*TIMELINE_COLUMNS)
    times_listed = lit(1).alias("times_listed")
    return df.select(
        *_ACTION_KEY,
        assessment_ref.alias("first"),
        assessment_ref.alias("last"),
        "severity",
        times_listed,
    )


def _aggregate_tracker_rows(df: DataFrame) -> DataFrame:
    """Aggregate to one row per action or assessment marker, with its latest ``assessment_id``."""
    marker_key = when(col("control_id").isNull(), col("last.assessment_id"))
    latest = F.max(struct("last", "severity"))
    return df.groupBy(*_ACTION_KEY, marker_key.alias("own_row")).agg(
        F.min("first").alias("first"),
        latest["last"].alias("last"),
        latest["last"]["assessment_id"].alias("assessment_id"),
        latest["severity"].alias("severity"),
        F.sum("times_listed").alias("times_listed"),
    )
