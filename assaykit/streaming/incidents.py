"""Sessionize streaming query failures into incidents, so a burst of failures is one alert."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from assaykit.functions.text import or_default
from assaykit.functions.times import timestamp_ntz_literal
from assaykit.ledger.attempts import JDBC_MODE, is_failure
from assaykit.sources.tables import stream_table
from assaykit.storage.scratch import materialize
from assaykit.streaming.runner import deduplicate_stream, start, get_state_table

# An incident ends when its connection has no failures for longer than this.
SESSION_GAP_MINUTES = 30

_INCIDENT_KEY = ["connection_name", "first_failed_at"]


def start_failure_incidents(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per incident. A late failure may extend an incident or merge two."""

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        table = get_state_table(batch_df.sparkSession, output_dir)
        bursts_df = aggregate_bursts(batch_df)
        mergeable_df = (
            _find_mergeable_incidents(table.read(), batch_df)
            if table.exists()
            else bursts_df.limit(0)
        )
        merged_df = materialize(merge_bursts(mergeable_df.unionByName(bursts_df)))
        table.merge(
            batch_id,
            mergeable_df.unionByName(merged_df),
            "date(first_failed_at)",
            bursts_df.schema,
            lambda existing_df: existing_df.join(
                mergeable_df, _INCIDENT_KEY, "left_anti"
            ).unionByName(merged_df),
        )

    failures_df = (
        stream_table(spark, data_dir, "query_history")
        .filter(is_failure())
        .select("attempt_id", "connection_name", "run_mode", "logged_at")
    )
    return start(
        deduplicate_stream(failures_df, "attempt_id"), output_dir, merge_batch, every
    )


def aggregate_bursts(failures_df: DataFrame) -> DataFrame:
    """Aggregate failures per connection and tumbling window.

    The window length equals the session gap, so all failures in a group belong to one incident.
    """
    tumbling_window = window("logged_at", f"{SESSION_GAP_MINUTES} minutes")
    bursts_df = failures_df.groupBy("connection_name", tumbling_window).agg(
        F.min("logged_at").alias("first_failed_at"),
        F.max("logged_at").alias("last_failed_at"),
        count("*").alias("failures"),
        count_if(col("run_mode") == JDBC_MODE).alias("jdbc_failures"),
    )
    return bursts_df.drop("window")


def merge_bursts(intervals_df: DataFrame) -> DataFrame:
    """Merge each connection's bursts and incidents that are within the session gap of each other.

    A connection has at most one burst and one incident per tumbling window, so the size of each
    window partition is bounded by the time range rather than the number of failures.
    """
    connection_window = Window.partitionBy("connection_name").orderBy("first_failed_at")
    previous_end = F.max("last_failed_at").over(
        connection_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("first_failed_at") - previous_end > make_dt_interval(
        mins=lit(SESSION_GAP_MINUTES)
    )
    opened_at = when(or_default(exceeds_gap, True), col("first_failed_at"))
    return (
        intervals_df.withColumn("opened_at", opened_at)
        .withColumn("opened_at", F.max("opened_at").over(connection_window))
        .groupBy("connection_name", col("opened_at").alias("first_failed_at"))
        .agg(
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failures").alias("failures"),
            F.sum("jdbc_failures").alias("jdbc_failures"),
        )
    )


def _find_mergeable_incidents(
    incidents_df: DataFrame, failures_df: DataFrame
) -> DataFrame:
    """Return existing incidents that the failures could extend, pruning the scan by time range."""
    earliest, latest = failures_df.agg(F.min("logged_at"), F.max("logged_at")).first()
    if earliest is None:
        return incidents_df.limit(0)
    session_gap = lit(timedelta(minutes=SESSION_GAP_MINUTES))
    return (
        incidents_df.filter(
            col("last_failed_at") >= timestamp_ntz_literal(earliest) - session_gap
        )
        .filter(col("first_failed_at") <= timestamp_ntz_literal(latest) + session_gap)
        .join(
            failures_df.select("connection_name").distinct(),
            "connection_name",
            "left_semi",
        )
    )
