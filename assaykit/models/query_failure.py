"""Predict a query's failure probability using only features available before it runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, xxhash64

from assaykit.functions.query_text import query_shape, extract_source_tables
from assaykit.functions.text import or_default
from assaykit.functions.times import timestamp_ntz_literal
from assaykit.ledger.attempts import deduplicate_attempts, is_failure
from assaykit.models.rates import RateModel

# Ordered from general to specific. The groups capture statements that fail on any connection,
# tables a connection lacks permission to read, unreliable access paths (connection and run mode),
# and individual queries that fail on one access path.
FEATURE_GROUPS = (
    ("tables",),
    ("connection_name", "tables"),
    ("connection_name", "run_mode"),
    ("connection_name", "run_mode", "shape_hash"),
)
PRIOR_WEIGHT = 5


def fit_failure_model(history: DataFrame) -> RateModel:
    """Fit a failure rate model on the attempts in a query history ledger."""
    return RateModel.fit(
        _add_features(_label_attempts(history)), "failed", FEATURE_GROUPS, PRIOR_WEIGHT
    )


def score_queries(model: RateModel, queries: DataFrame) -> DataFrame:
    """Add ``failure_probability`` to rows with a connection name, run mode and query text."""
    scored = model.predict(_add_features(queries), "failure_probability")
    return scored.select(*queries.columns, "failure_probability")


def backtest(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on attempts before ``cutoff`` and return predictions and outcomes for the rest."""
    is_before_cutoff = col("logged_at") < timestamp_ntz_literal(cutoff)
    model = fit_failure_model(history.filter(is_before_cutoff))
    scored = score_queries(model, _label_attempts(history.filter(~is_before_cutoff)))
    return scored.select("attempt_id", "failed", "failure_probability")


def _label_attempts(history: DataFrame) -> DataFrame:
    pre_execution_columns = ("connection_name", "run_mode", "query_text")
    return deduplicate_attempts(
        history, *pre_execution_columns, is_failure().alias("failed")
    )


def _add_features(queries: DataFrame) -> DataFrame:
    shape = query_shape(or_default(col("query_text"), ""))
    tables = array_join(extract_source_tables(col("shape")), ",")
    with_shape = queries.withColumn("shape", shape)
    return with_shape.withColumns(
        {"tables": tables, "shape_hash": xxhash64("shape")}
    ).drop("shape")
