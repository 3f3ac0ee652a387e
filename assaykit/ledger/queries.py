"""Entry points that run the ledger analytics on a data directory's ``query_history`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaykit.ledger import attempts, diagnosis, errors
from assaykit.sources.tables import read_table
from assaykit.storage.scratch import materialize_as_table


def query_ledger_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write attempts from both run modes to one conformed ledger table and read it back."""
    return materialize_as_table(
        attempts.conform_ledger(_read_query_history(spark, data_dir)), "query_ledger"
    )


def problem_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each connection's queries by failure count, ignoring literals and formatting."""
    return diagnosis.rank_problem_queries(_read_query_history(spark, data_dir))


def batch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each batch run for use in support requests."""
    return attempts.summarize_batch_runs(_read_query_history(spark, data_dir))


def remote_table_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise read failures per connection and remote table, across all queries."""
    return diagnosis.summarize_table_failures(_read_query_history(spark, data_dir))


def query_mode_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries that fail in only one run mode, which suggests an access path problem."""
    return diagnosis.find_mode_disagreements(_read_query_history(spark, data_dir))


def query_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failed query later succeeded, and its time to recovery."""
    return diagnosis.compute_failure_recovery(_read_query_history(spark, data_dir))


def query_failure_rest_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether REST calls to the remote system succeeded around the time of each failure."""
    responses = read_table(spark, data_dir, "rest_responses")
    return diagnosis.crosscheck_rest_calls(
        _read_query_history(spark, data_dir), responses
    )


def query_row_count_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect silent data loss: successful queries whose row count dropped by more than half."""
    return diagnosis.find_row_count_drops(_read_query_history(spark, data_dir))


def approx_query_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency, for tuning each connection's timeouts."""
    return attempts.estimate_latency_quantiles(_read_query_history(spark, data_dir))


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the error messages that account for at least 1% of failures."""
    return errors.find_frequent_errors(_read_query_history(spark, data_dir))


def query_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster error messages by cause, with failure and connection counts for each cause."""
    return errors.cluster_errors_by_cause(_read_query_history(spark, data_dir))


def _read_query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_history")
