"""Boundary and edge-case tests for the column functions."""

from datetime import datetime
from html import escape
from math import inf, nan

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from assaykit.assessment.conform import add_triage_columns
from assaykit.functions import numbers, query_text, text, times, triage
from tests.support.rows import (
    assert_same_rows,
    evaluate_expression,
    create_df,
    collect_sorted_rows,
)

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def assert_expression_results(spark, column_fn, data_type, cases):
    assert (
        dict(
            zip(
                cases, evaluate_expression(spark, column_fn(col("x")), data_type, cases)
            )
        )
        == cases
    )


def test_normalize_status_maps_only_known_values(spark):
    cases = {
        **dict.fromkeys(["Met", "pass", " PASSED ", "\u2003yEs\n", "True"], "Met"),
        **dict.fromkeys(
            ["Not Met", "NOT MET", "\tno\n", "Failed", "\xa0false"], "Not Met"
        ),
        **dict.fromkeys([None, ""], "Unknown"),
        **{
            status: status
            for status in [
                " Partial ",
                "not_met",
                "  ",
                "no\u200b",
                "pa\u017fs",
                "met,pass",
            ]
        },
    }
    assert_expression_results(spark, triage.normalize_status, "string", cases)
    assert_expression_results(
        spark,
        lambda x: triage.normalize_status(triage.normalize_status(x)),
        "string",
        cases,
    )


def test_gap_and_severity_handle_missing_values_differently(spark):
    cases = [
        (30.0, 80.0, 50.0, "Critical", "0-30 days"),
        (30.25, 80.0, 49.75, "High", "0-30 days"),
        (55.0, 80.0, 25.0, "High", "0-30 days"),
        (55.25, 80.0, 24.75, "Medium", "30-60 days"),
        (80.0, 80.0, 0.0, "Low", "60-90 days"),
        (24.75, 20.0, 0.0, "Critical", "0-30 days"),
        (25.0, 20.0, 0.0, "Low", "60-90 days"),
        (None, 80.0, 0.0, "Critical", "0-30 days"),
        (60.0, None, 0.0, "Low", "60-90 days"),
        (None, None, 0.0, "Critical", "0-30 days"),
        (nan, 80.0, nan, "Low", "60-90 days"),
        (10.0, nan, nan, "Critical", "0-30 days"),
        (inf, inf, nan, "Low", "60-90 days"),
    ]
    schema = "score_percentage double, threshold_percentage double, pillar string"
    triaged_df = add_triage_columns(
        create_df(spark, schema, [(*case[:2], None) for case in cases])
    )
    assert_same_rows(
        collect_sorted_rows(triaged_df.drop("pillar", "suggested_owner")), cases
    )


def test_unknown_severity_defaults_to_medium_timeframe_and_lowest_priority(spark):
    assert_expression_results(
        spark,
        triage.suggested_timeframe,
        "string",
        dict.fromkeys([None, "high"], "30-60 days"),
    )
    assert_expression_results(
        spark,
        triage.priority_rank,
        "string",
        {"Critical": 1, "Medium": 3, "Low": 4, None: 4},
    )


def test_suggested_owner_uses_highest_precedence_keyword(spark):
    cases = {
        "Cost GOVERNANCE": "Data governance / platform owner",
        "performance and\ncosts": "FinOps / platform owner",
        "REL\u0130AB\u0130L\u0130TY": "Platform owner",
        None: "Platform owner",
    }
    assert_expression_results(spark, triage.suggested_owner, "string", cases)


def test_safe_number_returns_default_when_cast_fails(spark):
    assert_expression_results(
        spark, numbers.safe_number, "string", {" 12 ": 12.0, "abc": 0.0, None: 0.0}
    )
    assert_expression_results(
        spark, lambda x: numbers.safe_number(x, "int"), "double", {3.7: 3, nan: 0}
    )
    assert_expression_results(
        spark,
        lambda x: numbers.safe_number(x, "int", -1),
        "string",
        {"3.7": -1, "4": 4},
    )


@pytest.mark.parametrize("digits", [0, 1])
@few_examples
@given(values=st.lists(st.floats(), min_size=100, max_size=200))
@example(
    values=[step / 20 for step in range(-40, 2001)]
    + [-0.0, 2.0**53, 1e23, 1.7e308, 5e-324]
)
def test_format_score_matches_python_formatting(spark, digits, values):
    formatted = evaluate_expression(
        spark, numbers.format_score("x", digits), "double", values
    )
    assert formatted == [f"{value:.{digits}f}" for value in values]


def test_completion_percent_rounds_exact_binary_value(spark):
    pairs = [(met, total) for total in (16, 400, 2000) for met in range(total + 1)]
    counts_df = create_df(spark, "met bigint, total bigint", [*pairs, (3, 0)])
    percent = numbers.completion_percent(col("met"), col("total"))
    expected = [(met, total, round(met * 100.0 / total, 1)) for met, total in pairs]
    assert collect_sorted_rows(counts_df.select("*", percent)) == sorted(
        [*expected, (3, 0, 0.0)]
    )


@few_examples
@given(values=st.lists(st.text() | st.text("&<>\"'a;"), min_size=50))
def test_html_escape_matches_standard_library(spark, values):
    assert evaluate_expression(spark, text.html_escape("x"), "string", values) == list(
        map(escape, values)
    )


def test_all_unicode_whitespace_is_stripped(spark):
    padded = f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}"
    assert_expression_results(
        spark, text.strip, "string", {padded: "a b", "\u200bx": "\u200bx", None: None}
    )
    assert_expression_results(
        spark,
        lambda x: text.is_one_of(x, ["a b"]),
        "string",
        {padded: True, "a  b": False},
    )


def test_timestamp_functions_ignore_session_time_zone(spark, large_scale):
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    format_cases = {
        dst_gap_time: "2023-03-12 02:30:00",
        dst_gap_time.replace(microsecond=1200): "2023-03-12 02:30:00.001200",
        None: None,
    }
    assert_expression_results(spark, times.time_text, "timestamp_ntz", format_cases)
    parse_cases = {
        "2023-03-12T02:30:00": dst_gap_time,
        "2023-02-30T00:00:00": None,
        "2023-03-12": None,
    }
    assert_expression_results(spark, times.parse_iso_time, "string", parse_cases)


def test_query_shape_normalizes_literals_case_and_whitespace(spark):
    cases = {
        "SELECT  *\nFROM t WHERE a IN (1, 2, 'x''y')": "select * from t where a in (?)",
        "SELECT t1.c_2, 3x, 4.50 FROM t1": "select t1.c_2, 3x, ?.? from t1",
        "SELECT '" + "''" * 50_000 + "', " + "1, " * 50_000 + "2": "select ?",
    }
    assert_expression_results(spark, query_text.query_shape, "string", cases)


def test_extract_source_tables_ignores_string_literals(spark):
    sql = "SELECT 'from x' FROM Bill b JOIN (SELECT * FROM erp.party) p JOIN bill c"
    table_names = query_text.extract_source_tables(query_text.query_shape(col("x")))
    assert evaluate_expression(spark, table_names, "string", [sql]) == [
        ["bill", "erp.party"]
    ]
