"""Streaming jobs for the control results and reload runs produced by the scoring tool."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from assaykit.assessment.conform import (
    CONTROL_TABLES,
    union_controls,
    add_triage_columns,
)
from assaykit.assessment.runs import RUN_PRECEDENCE
from assaykit.functions.triage import is_not_met_status
from assaykit.plans.merges import BUCKET_BY_ASSESSMENT_RANGE
from assaykit.sources.tables import stream_table
from assaykit.storage.merged_table import UpsertRule
from assaykit.streaming.runner import start_upserts


def start_control_triage(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain total and not-met control row counts per assessment, pillar and severity."""
    keys = ["assessment_id", "pillar_code", "severity"]
    streams = {
        code: stream_table(spark, data_dir, name)
        for code, name in CONTROL_TABLES.items()
    }
    counts_df = (
        add_triage_columns(union_controls(streams))
        .groupBy(*keys)
        .agg(
            count("*").alias("control_rows"),
            count_if(is_not_met_status(col("threshold_met"))).alias("not_met_rows"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )
    max_count_rule = UpsertRule(keys, ["control_rows"], BUCKET_BY_ASSESSMENT_RANGE)
    return start_upserts(counts_df, output_dir, max_count_rule, every)


def start_latest_run(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest reload run for each assessment. The output table is the only state."""
    latest_run_rule = UpsertRule(
        ["assessment_id"], RUN_PRECEDENCE, BUCKET_BY_ASSESSMENT_RANGE
    )
    return start_upserts(
        stream_table(spark, data_dir, "run_log"), output_dir, latest_run_rule, every
    )
