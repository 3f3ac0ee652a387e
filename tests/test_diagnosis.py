"""Test failure diagnosis on hand-built query histories with synthetic queries and error messages."""

import json
from datetime import datetime
from pathlib import Path

from pyspark.sql.functions import col

from assaykit.functions.query_text import extract_source_tables
from assaykit.ledger import attempts, diagnosis, errors
from assaykit.ledger.queries import query_error_causes, remote_table_failures
from assaykit.plans.support_packs import write_support_packs
from tests.support.rows import evaluate_expression, table, collect_sorted_rows

EXPECTED_TABLES_BY_QUERY = {
    "SELECT * FROM vendor v, bill AS b WHERE v.id IN (1, 2) ORDER BY a, b": [
        "bill",
        "vendor",
    ],
    'SELECT 1 FROM "Sales"."Open Order" JOIN [tax] USING (a, b), `fx`': [
        *("fx", "sales.open order", "tax")
    ],
    "SELECT EXTRACT(YEAR FROM trandate), a IS DISTINCT FROM b FROM bill": ["bill"],
    "WITH due AS (SELECT * FROM bill), two(a, b) AS(SELECT 1, 2) SELECT * FROM due, two": [
        "bill"
    ],
    "SELECT 'from a' -- from b\n/* join c */ FROM bill -- it's from d": ["bill"],
    "SELECT (SELECT 1 FROM fx), x FROM(SELECT a, b FROM bill) t, vendor": [
        "bill",
        "fx",
        "vendor",
    ],
    "SELECT * FROM (bill JOIN fx ON f(a, b)), unnest(c) UNION SELECT 1, 2": [
        "bill",
        "fx",
    ],
    "SELECT * FORM bill": [],
    "))) from": [],
    None: None,
}


def ledger(spark, *outcomes):
    """Build a query history from (query, error[, overrides]), a minute apart, with each row duplicated."""
    rows = [
        {
            "attempt_id": attempt_id,
            "connection_name": "erp",
            "run_mode": "jdbc",
            "logged_at": datetime(2024, 1, 1, 0, attempt_id),
            "status": "FAILED" if error else "SUCCESS",
            "query_text": query,
            "error_message": error,
            **(overrides[0] if overrides else {}),
        }
        for attempt_id, (query, error, *overrides) in enumerate(outcomes)
    ]
    return table(spark, "query_history", rows * 2)


def test_source_tables_are_extracted_only_from_from_clauses(spark):
    actual = evaluate_expression(
        spark, extract_source_tables(col("x")), "string", EXPECTED_TABLES_BY_QUERY
    )
    assert actual == list(EXPECTED_TABLES_BY_QUERY.values())


def test_access_errors_are_attributed_only_to_the_affected_table(spark):
    history_df = ledger(
        spark,
        ("SELECT * FROM bill", None),
        (
            "SELECT * FROM bill, bill_line",
            "AnalysisException: this role may not read 'BILL_LINE'",
        ),
        ("SELECT * FROM bill_line", "SocketException: link closed while idle"),
        ("SELECT * FROM fx", "ConnectionError: no answer from gateway-4.erp.example"),
        ("SELECT ,, FROM party", "SQLSyntaxErrorException: cannot read the statement"),
        (
            "SELECT * FROM books.old",
            "SQLSyntaxErrorException: Table/View 'OLD' does not exist.",
        ),
        ("SELECT * FROM tax", "permission denied"),
        ("SELECT * FROM tax JOIN vendor ON a = b", None),
    )
    columns = (
        "remote_table",
        "verdict",
        "failures",
        "refusals",
        "outages",
        "faulty_queries",
    )
    assert collect_sorted_rows(
        diagnosis.summarize_table_failures(history_df), *columns
    ) == [
        ("bill", "readable", 1, 0, 0, 0),
        ("bill_line", "denied", 2, 1, 1, 0),
        ("books.old", "missing", 1, 1, 0, 0),
        ("fx", "untested", 1, 0, 1, 0),
        ("party", "untested", 1, 0, 0, 1),
        ("tax", "recovered", 1, 1, 0, 0),
    ]


def test_verdicts_are_consistent_with_failure_counts(spark, data_dir):
    for row in remote_table_failures(spark, data_dir).collect():
        assert (
            row.refusals + row.outages + row.faulty_queries
            <= row.failures
            <= row.attempts
        )
        assert (row.verdict in ("denied", "missing", "recovered")) == (row.refusals > 0)


def collect_error_causes(spark, messages):
    history_df = ledger(spark, *[("q", message) for message in messages])
    return collect_sorted_rows(
        errors.cluster_errors_by_cause(history_df), "cause", "failures"
    )


def test_similar_messages_with_different_causes_are_not_merged(spark):
    messages = [
        *("the table is locked", "the table is missing", "the account is locked"),
        *(
            "the password is missing",
            "the password is expired",
            "got Bad Gateway",
            "got Not Found",
        ),
    ]
    assert collect_error_causes(spark, messages) == sorted(
        (message.lower(), 1) for message in messages
    )


def test_rare_words_and_capitalised_names_do_not_split_a_cluster(spark):
    names = [
        "ann",
        "bert",
        "cleo",
        "dirk",
        "edda",
        "finn",
        "gert",
        "hugo",
        "ines",
        "jola",
    ]
    messages = [
        f"{name} {state}" for name in names for state in ("unknown", "suspended")
    ]
    messages += [
        "no vendor called Acme is on file",
        "no vendor called Bolt Works is on file",
    ]
    assert collect_error_causes(spark, messages) == [
        ("ann suspended", 10),
        ("ann unknown", 10),
        ("no vendor called acme is on file", 2),
    ]


def test_clustering_preserves_distinct_causes_in_sample_data(spark, sample_dir):
    causes = {
        cause
        for (cause,) in collect_sorted_rows(
            query_error_causes(spark, sample_dir), "cause"
        )
    }
    assert {"this role may not read", "link closed while idle"} < causes


def test_batch_run_summary_reports_first_failure(spark):
    history_df = ledger(
        spark,
        ("third", "late", {"batch_run_id": 1, "query_index": 3, "elapsed_ms": 1500}),
        ("second", "early", {"batch_run_id": 1, "query_index": 2, "elapsed_ms": -1}),
        ("first", None, {"batch_run_id": 1, "query_index": 1, "elapsed_seconds": 0.25}),
        ("alone", None, {"batch_run_id": 2, "query_index": 1}),
    )
    assert collect_sorted_rows(attempts.summarize_batch_runs(history_df)) == [
        (
            1,
            "erp",
            "jdbc",
            3,
            2,
            1.75,
            datetime(2024, 1, 1, 0, 2),
            2,
            "second",
            "early",
        ),
        (2, "erp", "jdbc", 1, 0, None, datetime(2024, 1, 1, 0, 3), None, None, None),
    ]


def test_support_packs_are_written_per_connection_and_overwritten_on_rerun(
    spark, tmp_path
):
    def write_and_read_packs(*outcomes):
        empty_responses_df = table(spark, "rest_responses", [])
        output_dir = write_support_packs(
            ledger(spark, *outcomes), empty_responses_df, str(tmp_path)
        )
        files = [
            path.read_text().splitlines() for path in Path(output_dir).rglob("*.jsonl")
        ]
        fields = ("connection_name", "query_text", "failures", "suspect")
        return sorted(
            [tuple(map(json.loads(line).get, fields)) for line in lines]
            for lines in files
        )

    assert write_and_read_packs(
        ("a", "bad"),
        ("a", None),
        ("a", "bad"),
        ("a", "bad"),
        ("b", None),
        ("b", "cut off"),
        ("b", None, {"run_mode": "spark"}),
        ("a", "down", {"connection_name": "../ERP"}),
    ) == [
        [("../ERP", "a", 1, "connection")],
        [("erp", "b", 1, "path"), ("erp", "a", 2, "query")],
    ]
    assert write_and_read_packs(("a", None)) == []
