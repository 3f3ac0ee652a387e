"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import datetime

from assaykit.assessment.duckdb_sql import CONTROLS
from assaykit.assessment.queries import approx_score_quantiles
from assaykit.functions.duckdb_sql import strip_whitespace
from assaykit.ledger import errors
from assaykit.ledger import queries as ledger
from assaykit.ledger.duckdb_sql import ATTEMPTS
from assaykit.responses.duckdb_sql import EXACT_DISTINCT_RECORDS
from assaykit.responses.queries import approx_distinct_records
from tests.support.rows import sort_rows, fetch_sql_rows, table, collect_sorted_rows

SCORES_SQL = f"""WITH {CONTROLS}
SELECT pillar_code, {strip_whitespace("principle")}, list_sort(list(score_percentage))
FROM controls WHERE isfinite(score_percentage) GROUP BY ALL"""

RUN_TIMES_SQL = f"""WITH {ATTEMPTS}
SELECT connection_name, run_mode, list_sort(list(seconds))
FROM (SELECT *, coalesce(elapsed_seconds, elapsed_ms / 1000) AS seconds FROM attempts)
WHERE status = 'SUCCESS' AND isfinite(seconds) AND seconds >= 0 GROUP BY ALL"""

ERROR_LINES_SQL = f"""WITH {ATTEMPTS}
SELECT split_part(error_message, chr(10), 1), count(*)
FROM attempts WHERE status = 'FAILED' AND error_message IS NOT NULL GROUP BY ALL"""


def pair_estimates_with_exact(df, sql, data_dir):
    """Yield the estimated and exact values for each group, keyed by the first two columns."""
    for estimated, exact in zip(
        collect_sorted_rows(df), sort_rows(fetch_sql_rows(sql, data_dir)), strict=True
    ):
        assert estimated[:2] == exact[:2]
        yield estimated[2:], exact[2:]


def assert_rank_error_within_bounds(values, estimates, quantiles, error):
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + error) * len(values) and upper_rank >= (
            quantile - error
        ) * len(values)


def assert_frequent_items_within_bounds(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        line for line, count in exact_counts.items() if count >= total / 100
    } <= set(estimates)
    for line, estimate in estimates.items():
        assert (
            exact_counts[line] >= total / 200
            and abs(estimate - exact_counts[line]) <= total / 200
        )


def test_score_quantiles(spark, data_dir):
    result_df = approx_score_quantiles(spark, data_dir)
    for (count, *estimates), (values,) in pair_estimates_with_exact(
        result_df, SCORES_SQL, data_dir
    ):
        assert count == len(values)
        assert_rank_error_within_bounds(values, estimates, (0.1, 0.5, 0.9), error=0.01)


def test_latency_quantiles(spark, data_dir):
    result_df = ledger.approx_query_latency(spark, data_dir)
    for (count, max_latency, *estimates), (values,) in pair_estimates_with_exact(
        result_df, RUN_TIMES_SQL, data_dir
    ):
        assert (count, max_latency) == (len(values), values[-1])
        assert_rank_error_within_bounds(
            values, estimates, (0.5, 0.95, 0.99), error=0.005
        )


def test_distinct_records(spark, data_dir):
    result_df = approx_distinct_records(spark, data_dir)
    for (item_count, estimate), (expected_count, exact) in pair_estimates_with_exact(
        result_df, EXACT_DISTINCT_RECORDS, data_dir
    ):
        assert item_count == expected_count and abs(estimate - exact) <= max(
            2, 0.05 * exact
        )


def test_frequent_errors(spark, data_dir):
    estimates = dict(ledger.approx_frequent_errors(spark, data_dir).collect())
    assert_frequent_items_within_bounds(
        estimates, dict(fetch_sql_rows(ERROR_LINES_SQL, data_dir))
    )


def test_frequent_errors_when_cardinality_exceeds_sketch_capacity(spark):
    message_expr = "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    columns = (
        "id AS attempt_id",
        "'FAILED' AS status",
        f"{message_expr} AS error_message",
    )
    estimates = dict(
        errors.find_frequent_errors(spark.range(200_000).selectExpr(*columns)).collect()
    )
    assert list(estimates) == ["often"] and abs(estimates["often"] - 2000) <= 1000


def test_every_failure_has_exactly_one_cause(spark, data_dir):
    sql = f"WITH {ATTEMPTS} SELECT count(*) FROM attempts WHERE status = 'FAILED'"
    causes = ledger.query_error_causes(spark, data_dir).collect()
    assert [(sum(cause.failures for cause in causes),)] == fetch_sql_rows(sql, data_dir)
    assert len(causes) <= 10


def test_clustering_ignores_exception_classes_identifiers_and_stack_traces(spark):
    # These error messages are synthetic.
    messages = [
        ("a", "SQLException: this role may not read 'ledger'"),
        ("b", 'com.example.DeniedError: This role may not read "bill_2", ticket 4711'),
        ("b", "this role may not read `x`\n\tat relay.call(line 3)\n\t... 4 more"),
        ("a", "IOError: no answer from gateway-1.erp.example"),
        ("a", "no answer from 10.0.0.7"),
        ("c", None),
    ]
    common_fields = {"status": "FAILED", "logged_at": datetime(2024, 1, 1)}
    rows = [
        {
            "attempt_id": attempt_id,
            "connection_name": name,
            "error_message": message,
            **common_fields,
        }
        for attempt_id, (name, message) in enumerate(messages)
    ]
    causes_df = errors.cluster_errors_by_cause(table(spark, "query_history", rows * 2))
    assert collect_sorted_rows(causes_df, "cause", "failures", "connections") == [
        ("(no message)", 1, 1),
        ("no answer from", 2, 1),
        ("this role may not read", 3, 2),
    ]


def test_messages_with_high_cardinality_unquoted_names_form_one_cluster(spark):
    name_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    message_expr = f"""CASE id WHEN 0 THEN 'disk full' WHEN 1 THEN 'queue full'
        ELSE 'no open record of X' || {name_expr} || if(id % 2 = 0, ' Ltd', '') || ' was found' END"""
    history_df = spark.range(50_000).selectExpr(
        "id AS attempt_id",
        "string(id % 7) AS connection_name",
        "'FAILED' AS status",
        "timestamp_ntz '2024-01-01' AS logged_at",
        f"{message_expr} AS error_message",
    )
    causes_df = errors.cluster_errors_by_cause(history_df)
    assert collect_sorted_rows(causes_df, "failures", "connections") == [
        (1, 1),
        (1, 1),
        (49_998, 7),
    ]
