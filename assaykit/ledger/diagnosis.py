"""Diagnose whether failures are caused by a query, an access path or the remote system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    contains,
    count,
    count_if,
    desc,
    explode_outer,
    inline,
    lit,
    lower,
    make_dt_interval,
    regexp_replace,
    size,
    struct,
    substring_index,
    when,
)

from assaykit.functions.query_text import (
    classify_failure,
    query_shape,
    extract_source_tables,
)
from assaykit.functions.text import digest, or_default
from assaykit.functions.times import whole_seconds_between
from assaykit.ledger.attempts import (
    ATTEMPT_ORDER_COLUMNS,
    CONNECTOR_MODE,
    FAILED,
    JDBC_MODE,
    SUCCESS,
    deduplicate_attempts,
    is_failure,
    has_full_row_count,
    is_success,
)
from assaykit.operators.ordered import SortOrder, OrderedGroups, with_position
from assaykit.responses.pages import deduplicate_requests, is_error
from assaykit.storage.scratch import materialize


def rank_problem_queries(history: DataFrame) -> DataFrame:
    """Rank query shapes by failure count within each connection, with each shape's latest error.

    Queries that differ only in literals, case or whitespace share a shape (fingerprint). Shapes
    with no failures are excluded.
    """
    attempts = deduplicate_attempts(
        _filter_with_query_text(history),
        "connection_name",
        "status",
        "logged_at",
        "error_message",
        query_shape(col("query_text")).alias("query_shape"),
    )
    last_failure = F.max(
        when(is_failure(), struct(*ATTEMPT_ORDER_COLUMNS, "error_message"))
    )
    shape_stats = attempts.groupBy("connection_name", "query_shape").agg(
        count("*").alias("attempts"),
        count_if(is_failure()).alias("failures"),
        (count_if(is_failure()) / count("*")).alias("failure_rate"),
        last_failure["error_message"].alias("last_error"),
    )
    failing_shapes = materialize(shape_stats.filter(col("failures") > 0))
    return with_position(
        failing_shapes, ["connection_name"], [desc("failures"), "query_shape"]
    )


def summarize_table_failures(history: DataFrame) -> DataFrame:
    """Summarise the remote tables referenced by failed queries and classify their accessibility.

    An access-denied or table-not-found error counts as a *refusal* for a table if the error names
    that table or the query reads no other table. The verdict is ``denied`` or ``missing`` based on
    the latest refusal, or ``recovered`` if a success followed it. Outages, invalid queries and
    other errors are not attributed to the table. A table with no refusals is ``readable`` if it
    was ever read successfully, and ``untested`` otherwise.
    """
    attempts = deduplicate_attempts(
        history.filter(is_success() | is_failure()),
        "connection_name",
        "status",
        "logged_at",
        extract_source_tables(col("query_text")).alias("tables"),
        when(is_failure(), substring_index("error_message", "\n", 1)).alias("error"),
    )
    attempt = struct(*ATTEMPT_ORDER_COLUMNS, "kind")
    failure_kind = col("kind")
    table_name = substring_index("remote_table", ".", -1)
    is_named_in_error = contains(
        *[_to_padded_words(text) for text in (col("error"), table_name)]
    )
    is_refusal = failure_kind.isin("denied", "missing") & (
        (size("tables") == 1) | is_named_in_error
    )
    last_success = col("success")
    last_refusal = col("refusal")
    verdict = (
        when(last_success > last_refusal, "recovered")
        .when(last_refusal.isNotNull(), last_refusal["kind"])
        .when(last_success.isNotNull(), "readable")
        .otherwise("untested")
    )
    return (
        attempts.withColumn("kind", classify_failure(col("error")))
        # A plain explode would add an empty-array filter, which parses every query twice.
        .withColumn("remote_table", explode_outer("tables"))
        .groupBy("connection_name", "remote_table")
        .agg(
            count("*").alias("attempts"),
            count_if(is_failure()).alias("failures"),
            count_if(is_refusal).alias("refusals"),
            count_if(failure_kind == "outage").alias("outages"),
            count_if(failure_kind == "faulty_query").alias("faulty_queries"),
            F.max(when(is_failure(), col("logged_at"))).alias("last_failure_at"),
            F.max(when(is_success(), attempt)).alias("success"),
            F.max(when(is_refusal, attempt)).alias("refusal"),
        )
        .dropna(subset=["remote_table", "last_failure_at"])
        .withColumns({"last_success_at": last_success["logged_at"], "verdict": verdict})
        .drop("success", "refusal")
    )


def find_mode_disagreements(history: DataFrame) -> DataFrame:
    """Find queries whose latest attempt failed in one run mode and succeeded in the other."""
    attempt = struct(*ATTEMPT_ORDER_COLUMNS, "status", "run_mode", "error_message")
    grouped_by_query = _filter_with_query_text(history).groupBy(
        "connection_name", "query_text"
    )
    latest_attempts = grouped_by_query.agg(
        F.max(when(col("run_mode") == JDBC_MODE, attempt)).alias("jdbc"),
        F.max(when(col("run_mode") == CONNECTOR_MODE, attempt)).alias("connector"),
    )
    jdbc = col("jdbc")
    connector = col("connector")
    only_jdbc_fails = (jdbc["status"] == FAILED) & (connector["status"] == SUCCESS)
    only_connector_fails = (jdbc["status"] == SUCCESS) & (connector["status"] == FAILED)
    failed_attempt = when(only_jdbc_fails, jdbc).otherwise(connector)
    return latest_attempts.filter(only_jdbc_fails | only_connector_fails).select(
        "connection_name",
        "query_text",
        failed_attempt["run_mode"].alias("failing_mode"),
        jdbc["attempt_id"].alias("jdbc_attempt_id"),
        connector["attempt_id"].alias("spark_attempt_id"),
        failed_attempt["error_message"].alias("error_message"),
    )


def compute_failure_recovery(history: DataFrame) -> DataFrame:
    """For each failure, find the query's next successful attempt and count the failures between.

    Queries are matched on connection and query text, regardless of run mode.
    ``recovered_attempt_id`` is null if no success followed the failure.
    """
    newest_first = [desc(name) for name in ATTEMPT_ORDER_COLUMNS]
    successful_attempt = when(is_success(), struct(*ATTEMPT_ORDER_COLUMNS, "position"))
    failures = (
        _group_attempts_by_query(
            history.filter(is_success() | is_failure()), "status", newest_first
        )
        .with_position()
        .with_previous("recovery", successful_attempt)
        .rows()
        .filter(is_failure())
    )
    recovery = col("recovery")
    return failures.select(
        "attempt_id",
        "connection_name",
        recovery["attempt_id"].alias("recovered_attempt_id"),
        whole_seconds_between(col("logged_at"), recovery["logged_at"]).alias(
            "wait_seconds"
        ),
        (col("position") - or_default(recovery["position"], 0) - 1).alias(
            "later_failures"
        ),
    )


def find_row_count_drops(history: DataFrame) -> DataFrame:
    """Find successful attempts that returned under half the query's previous full row count."""
    row_count = col("row_count")
    previous = col("previous")
    return (
        _group_attempts_by_query(
            history.filter(has_full_row_count()), "row_count", ATTEMPT_ORDER_COLUMNS
        )
        .with_previous("previous", struct("attempt_id", "row_count"))
        .rows()
        .filter(row_count < previous["row_count"] - row_count)
        .select(
            "attempt_id",
            "connection_name",
            "row_count",
            previous["attempt_id"].alias("previous_attempt_id"),
            previous["row_count"].alias("previous_row_count"),
        )
    )


def crosscheck_rest_calls(
    history: DataFrame, responses: DataFrame, minutes: int = 30
) -> DataFrame:
    """Count REST calls and errors on the same connection within ``minutes`` of each failure.

    The ``verdict`` is ``remote_down`` if most of those calls also failed, ``untested`` if there
    were no calls, and otherwise ``remote_up``, which points to the query or its access path.

    To avoid a range join, window boundaries and calls are unioned into one timeline per connection
    with running totals. A failure's counts are the totals at the end of its window minus those at
    the start.
    """
    margin = make_dt_interval(mins=lit(minutes))
    window_bounds = [
        struct((col("logged_at") + margin * side).alias("at"), lit(side).alias("side"))
        for side in (-1, 1)
    ]
    boundary_events = deduplicate_attempts(
        history.filter(is_failure()), "connection_name", "logged_at"
    ).select("attempt_id", "connection_name", inline(array(*window_bounds)))
    # On timestamp ties, side 0 sorts calls after the window start and before the window end.
    call_events = deduplicate_requests(
        responses, "connection_name", "received_at", "status_code"
    ).select(
        "connection_name",
        col("received_at").alias("at"),
        lit(0).alias("side"),
        lit(1).alias("call"),
        is_error(col("status_code")).cast("int").alias("error"),
    )
    timeline = materialize(
        boundary_events.unionByName(call_events, allowMissingColumns=True)
    )
    window_counts = (
        OrderedGroups.of(timeline, ["connection_name"], ["at", "side"])
        .with_running_total("calls", col("call"))
        .with_running_total("errors", col("error"))
        .rows()
        .filter(col("side") != 0)
        .groupBy("attempt_id", "connection_name")
        .agg(
            F.sum(col("side") * col("calls")).alias("rest_requests"),
            F.sum(col("side") * col("errors")).alias("rest_errors"),
        )
    )
    verdict = (
        when(col("rest_requests") == 0, "untested")
        .when(col("rest_errors") * 2 > col("rest_requests"), "remote_down")
        .otherwise("remote_up")
    )
    return window_counts.withColumn("verdict", verdict)


def _filter_with_query_text(history: DataFrame) -> DataFrame:
    return history.filter(col("query_text").isNotNull())


def _group_attempts_by_query(
    history: DataFrame, column: str, order: SortOrder
) -> OrderedGroups:
    """Deduplicate attempts and group them by connection and a hash of the query text."""
    attempts = _filter_with_query_text(history)
    query_digest = digest(col("query_text")).alias("query_digest")
    return OrderedGroups.of_derived(
        deduplicate_attempts(
            attempts, "connection_name", query_digest, "logged_at", column
        ),
        ["connection_name", "query_digest"],
        order,
        source_keys=attempts.select("connection_name", "query_text"),
    )


def _to_padded_words(text: Column) -> Column:
    """Lowercase the text and surround each word with spaces for whole-word matching."""
    return concat(lit(" "), regexp_replace(lower(text), r"(?U)\W++", " "), lit(" "))
