"""Streaming jobs that ingest items from REST responses and monitor error rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_json, when, window
from pyspark.sql.streaming import StreamingQuery

from assaykit.functions.json_values import member
from assaykit.responses import pages
from assaykit.sources.tables import stream_table
from assaykit.storage.merged_table import UpsertRule
from assaykit.streaming.runner import deduplicate_stream, start, start_upserts

ERROR_WINDOW = "1 hour"
ERROR_WINDOW_SLIDE = "15 minutes"


def start_rest_ingest(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each new page's items to a table, and quarantine failed or unreadable responses.

    Each micro-batch overwrites its own partition in both tables, so replays are idempotent.
    """
    source_columns = ("connection_name", "record_type")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        is_error = pages.is_error(col("status_code"))
        items_df = pages.explode_items(
            batch_df.filter(~is_error), *source_columns
        ).select(
            "request_id",
            "position",
            *source_columns,
            pages.record_id(member(col("item"), "id")).alias("record_id"),
            to_json("item").alias("item_json"),
        )
        reason = when(is_error, "error").otherwise("unreadable").alias("reason")
        quarantine_df = batch_df.filter(is_error | ~col("readable")).select(
            "request_id", *source_columns, "received_at", reason, "status_code", "body"
        )
        for name, df in {"items": items_df, "quarantine": quarantine_df}.items():
            df.write.mode("overwrite").parquet(
                f"{output_dir}/{name}/batch_id={batch_id}"
            )

    responses_df = deduplicate_stream(
        stream_table(spark, data_dir, "rest_responses"), "request_id"
    )
    return start(pages.parse_envelope(responses_df), output_dir, write_batch, every)


def read_landed_items(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the items written by ``start_rest_ingest``."""
    return spark.read.parquet(f"{output_dir}/items")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the responses quarantined by ``start_rest_ingest``."""
    return spark.read.parquet(f"{output_dir}/quarantine")


def start_error_rates(
    spark: SparkSession, data_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain request counts, error counts and error rate per connection and sliding hour."""
    responses_df = stream_table(spark, data_dir, "rest_responses").select(
        "request_id", "connection_name", "received_at", "status_code"
    )
    error_count = count_if(pages.is_error(col("status_code")))
    error_rates_df = (
        deduplicate_stream(responses_df, "request_id")
        .withColumn("window", window("received_at", ERROR_WINDOW, ERROR_WINDOW_SLIDE))
        .groupBy("connection_name", col("window.start").alias("window_start"))
        .agg(
            count("*").alias("requests"),
            error_count.alias("errors"),
            count_if(col("status_code") == pages.HTTP_TOO_MANY_REQUESTS).alias(
                "throttled"
            ),
            (error_count / count("*")).alias("error_rate"),
        )
    )
    keys = ["connection_name", "window_start"]
    max_count_rule = UpsertRule(keys, ["requests"], bucket_by="date(window_start)")
    return start_upserts(error_rates_df, output_dir, max_count_rule, every)
