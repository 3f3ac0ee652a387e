"""Normalise and summarise query durations, row counts and errors across both run modes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from assaykit.functions.numbers import is_finite, approx_quantiles
from assaykit.functions.query_text import extract_error_class, strip_error_class
from assaykit.functions.times import parse_iso_time

SUCCESS, FAILED = "SUCCESS", "FAILED"

# Run modes for querying a remote system. Only connector mode reports the full result row count.
JDBC_MODE, CONNECTOR_MODE = "jdbc", "spark"

# Sort keys that order attempts chronologically.
ATTEMPT_ORDER_COLUMNS = ("logged_at", "attempt_id")


def is_success() -> Column:
    """Check whether a ledger row records a successful attempt."""
    return col("status") == SUCCESS


def is_failure() -> Column:
    """Check whether a ledger row records a failed attempt."""
    return col("status") == FAILED


def elapsed_seconds() -> Column:
    """Return a ledger row's duration in seconds, converting from milliseconds if needed."""
    return coalesce("elapsed_seconds", col("elapsed_ms") / 1000)


def has_full_row_count() -> Column:
    """Check whether a ledger row's ``row_count`` covers the full result set."""
    return _valid_row_count().isNotNull() & (col("run_mode") == CONNECTOR_MODE)


def deduplicate_attempts(history: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per attempt with the given columns.

    Rows that share an ``attempt_id`` are assumed to be exact duplicates.
    """
    return history.select("attempt_id", *columns).distinct()


def conform_ledger(history: DataFrame) -> DataFrame:
    """Deduplicate attempts and conform both run modes to a common schema.

    Durations are in seconds. ``row_count`` is kept only for successful attempts, and
    ``count_is_full`` indicates whether it covers the full result set or was capped. Error messages
    are split into class and text.
    """
    return deduplicate_attempts(
        history,
        "batch_run_id",
        "query_index",
        "connection_name",
        "run_mode",
        "status",
        elapsed_seconds().alias("elapsed_seconds"),
        _valid_row_count().alias("row_count"),
        has_full_row_count().alias("count_is_full"),
        extract_error_class(col("error_message")).alias("error_class"),
        strip_error_class(col("error_message")).alias("error_text"),
        parse_iso_time(col("started_at_utc")).alias("started_at"),
    )


def summarize_batch_runs(history: DataFrame) -> DataFrame:
    """Return one row per batch run with its query counts, total duration and first failure."""
    group_keys = ["batch_run_id", "connection_name", "run_mode"]
    seconds = elapsed_seconds()
    failure_details = struct("query_index", "attempt_id", "query_text", "error_message")
    attempts = deduplicate_attempts(
        history,
        *group_keys,
        "logged_at",
        when(_is_valid_duration(seconds), seconds).alias("seconds"),
        when(is_failure(), failure_details).alias("failure"),
    )
    first_failure = F.min("failure")
    return attempts.groupBy(*group_keys).agg(
        count("*").alias("queries"),
        count("failure").alias("failures"),
        F.sum("seconds").alias("total_seconds"),
        F.max("logged_at").alias("finished_at"),
        first_failure["query_index"].alias("first_failed_index"),
        first_failure["query_text"].alias("first_failed_query"),
        first_failure["error_message"].alias("first_error"),
    )


def estimate_latency_quantiles(history: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency of successful attempts per connection and run mode."""
    group_keys = ["connection_name", "run_mode"]
    seconds = col("seconds")
    return (
        deduplicate_attempts(
            history.filter(is_success()),
            *group_keys,
            elapsed_seconds().alias("seconds"),
        )
        .filter(_is_valid_duration(seconds))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("attempts"),
            F.max(seconds).alias("max_seconds"),
            *approx_quantiles(seconds, (50, 95, 99)),
        )
    )


def _is_valid_duration(seconds: Column) -> Column:
    return is_finite(seconds) & (seconds >= 0)


def _valid_row_count() -> Column:
    return when(is_success() & (col("row_count") >= 0), col("row_count"))
