"""Generate a small synthetic dataset covering the edge cases that the schemas allow.

Keys are skewed: one assessment, workspace, connection, query and extract each account for about a
third of the rows, and one row is heavily duplicated. Values include ties, nulls, non-finite and
very large numbers, and timestamps span a daylight saving time transition. Strings contain markup,
control characters and deliberately malformed JSON.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from tests.support.rows import ALL_SCHEMAS, add_parquet_file

NUM_ASSESSMENTS = 45
FILES_PER_TABLE = 3

PERCENTS = [
    0.0,
    0.25,
    12.5,
    24.75,
    25.0,
    30.0,
    49.95,
    50.0,
    55.0,
    62.5,
    79.99,
    80.0,
    100.0,
]
EDGE_CASE_NUMBERS = [
    None,
    nan,
    inf,
    -inf,
    -0.04,
    -5.0,
    120.0,
    1234567.25,
    2.0**60,
    1e23,
]
TEXTS = [
    *(
        None,
        "",
        " ",
        "plain",
        "Plain",
        "\u2003padded\t",
        "a,b",
        'say "hi"',
        '"',
        "it's",
        "#1",
    ),
    *(
        "<b>&amp;</b>",
        "two\r\nlines",
        "cr\ronly",
        "lf\nonly",
        "back\\slash\\",
        "{slot}",
        "100%s",
    ),
    *("nul\0inside", "\uff5e", "\U0001f600", "\ufeffmarked", "null", "NaN"),
]
STATUSES = [
    *(
        "Met",
        " PASS ",
        "yes\u2003",
        "true",
        "Not Met",
        "Not Met",
        "\xa0not met",
        "\tno\n",
        "FALSE",
    ),
    *("failed", None, "", "  ", "not_met", "Not  Met", "no\u200b", "pa\u017fs"),
]
PILLARS = [
    "Data & AI Governance",
    "Cost Optimization",
    "Performance Efficiency",
    "Reliability",
]
EDGE_CASE_PILLARS = [None, "", "Cost governance", "reliability ", "Security <beta>"]
TOP_N_VALUES = [
    None,
    "",
    "abc",
    "7.5",
    "0",
    "-3",
    " 5 ",
    "+2",
    "15",
    "101",
    "150",
    "9" * 30,
    "\u0663",
]
QUERIES = [
    *(
        None,
        "",
        "SELECT * FROM t WHERE a IN (1, 2, 3)",
        "select *\tFROM T where a in ('x''y', 7)",
    ),
    *(
        "SELECT t1.c_2, 3x, 4.50, \u00c95 FROM t1",
        "SELECT 'open",
        "SELECT 'a''",
        " SELECT\v1\xa0",
    ),
    "SELECT '" + "''" * 4000 + "', " + "1, " * 3000 + "2",
]
ERROR_MESSAGES = [
    None,
    "",
    "IOError: gone\n\tat a.b(1)",
    "IOError: gone",
    "no class: here",
    "E1: ",
    ": x",
]
START_TIMES = [
    *(
        None,
        "",
        "2023-03-12T02:30:00",
        "2023-05-06T07:08:09.000120",
        "2023-02-30T07:08:09",
    ),
    *("2023-05-06 07:08:09", "2023-05-06T07:08:09.12", "2023-05-06T24:00:00"),
    *("2023-05-06T07:08:09Z", "2023-05-06T07:08:09\n"),
]
ITEM_VALUES = {
    "id": [
        1,
        2,
        3,
        "3",
        "007",
        -4,
        5.0,
        "5 ",
        "6\n",
        10**18,
        10**18 - 1,
        None,
        True,
        [1],
    ],
    "companyName": ["M\u00fchle", 'a "b"', "", 7, None, {"id": 1}],
    "amount": [
        1.25,
        -3,
        " 2.5\u2003",
        "1e3",
        ".5",
        "5.",
        "1,5",
        "n/a",
        "1d",
        "NaN",
        1e12,
        True,
    ],
    "currency": ["EUR", "USD", "", 978, None],
    "quantity": [3, 3.7, -3.7, "3.7", " +4 ", "1e2", 10**12, -(10**30), False],
    "Amount": [9],
    "odd.key '$": [[], {}, None],
}
EDGE_CASE_BODIES = [
    *(None, "", " ", "{}", "null", "[]", '"text"', "404 Not Found"),
    '{"items":[{"id":1}]} and more',
    *(
        '{"items":[{"id":1}',
        "{'items':[]}",
        '{"items":{"id":1}}',
        '{"items":"[1]"}',
        "{}]",
        "1,2",
    ),
    *(
        ' \n{"title": "Slow \\u00e9"} ',
        '{"Title":"x"}',
        '{"title":5}',
        '[{"title":"x"}]',
    ),
]

# Rows of a remote table: id, payer, memo and a timestamp in New York's daylight saving time gap.
INVOICES = [
    (
        invoice_id,
        payer,
        memo,
        datetime(2023, 3, 12, 2, 30, 0, invoice_id) if invoice_id % 4 else None,
    )
    for invoice_id, (payer, memo) in enumerate(
        zip(
            [None, -9, 0, 25, 25, 50, 75, 100, 999] * 3,
            [None, "", " pad ", "M\u00fchle"] * 7,
        )
    )
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Write every input table, splitting each across several Parquet files."""
    generator = _RowGenerator(seed)
    for name, rows in generator.tables().items():
        generator.shuffle(rows)
        for part in range(FILES_PER_TABLE):
            add_parquet_file(data_dir, name, rows[part::FILES_PER_TABLE])


def write_empty_tables(data_dir: Path) -> None:
    """Write every input table with no rows."""
    for name in ALL_SCHEMAS:
        add_parquet_file(data_dir, name, [])


class _RowGenerator(Random):
    def tables(self) -> dict[str, list[dict]]:
        controls = {
            f"controls_{code}": self.with_copies([self.control() for _ in range(400)])
            for code in "gcpr"
        }
        return {
            **controls,
            "assessments": [self.assessment(i) for i in range(1, NUM_ASSESSMENTS + 1)],
            "run_log": self.with_copies([self.run() for _ in range(400)]),
            "pillar_summary": self.with_copies([self.pillar() for _ in range(500)]),
            "pillar_totals": self.with_copies([self.pillar() for _ in range(100)]),
            "recommendations": self.with_copies([self.control() for _ in range(600)]),
            "query_history": self.with_copies([self.attempt(i) for i in range(600)]),
            "rest_responses": self.with_copies([self.response(i) for i in range(500)]),
            "query_batches": [],
            **{
                name: [self.business_row(i) for i in range(60)]
                for name in ("supplier", "customer", "orders")
            },
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 4)

    def mostly(self, typical_values: list, edge_cases: list) -> object:
        return self.choice(edge_cases if self.random() < 0.2 else typical_values)

    def skewed(self, num_keys: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(2, num_keys)

    def assessment_id(self) -> int:
        """Return a foreign key that may be orphaned. The last few assessments are never referenced."""
        return self.mostly([self.skewed(NUM_ASSESSMENTS - 4)], [1, 0, -7, 2**40])

    def moment(self, step: timedelta = timedelta(minutes=10)) -> datetime:
        microseconds = self.choice([0, 0, 0, 1, 500_000, 999_999])
        return datetime(2023, 3, 12, microsecond=microseconds) + step * self.randint(
            -20, 70
        )

    def percent(self) -> float | None:
        return self.mostly(PERCENTS, EDGE_CASE_NUMBERS)

    def assessment(self, assessment_id: int) -> dict:
        text_columns = (
            "customer_name",
            "assessment_label",
            "source_catalog",
            "source_schema",
        )
        return {
            "assessment_id": assessment_id,
            "workspace_id": self.mostly([self.skewed(9)], [1, None]),
            "requested_at": self.moment(
                self.choice([timedelta(hours=1), timedelta(days=5)])
            ),
            **{
                name: self.choice(TEXTS)
                for name in (*text_columns, "workspace_host", "notebook_user")
            },
            "top_n_recommendations": (
                "150"
                if assessment_id == 1
                else TOP_N_VALUES[assessment_id % len(TOP_N_VALUES)]
            ),
            "write_snapshot_tables": self.choice(
                [None, "true", "TRUE", "true ", "false", ""]
            ),
        }

    def run(self) -> dict:
        return {
            "assessment_id": self.assessment_id(),
            "run_id": self.mostly([self.randint(1, 60)], [None, 60, -1]),
            "triggered_at": self.mostly([self.moment()], [None]),
            "finished_at": self.mostly([self.moment()], [None]),
            "status": self.mostly(
                [" Success", "FAILED\n", "partial"], ["running", None, "<odd>"]
            ),
            "tables_succeeded": self.choice([None, 0, 7]),
            "tables_failed": self.choice([None, 0, 2]),
        }

    def pillar(self) -> dict:
        return {
            "assessment_id": self.assessment_id(),
            "pillar": self.mostly(PILLARS, EDGE_CASE_PILLARS),
            "pillar_code": self.mostly(list("gcpr"), ["G", "g ", "x", ""]),
            "total_controls": self.mostly([8, 16, 40], [None, 0, -3, 2**31 - 1]),
            "implemented_controls": self.mostly([1, 5, 8, 30], [None, 0, -1]),
            "completion_percent": self.percent(),
        }

    def control(self) -> dict:
        """Generate a control or recommendation row; each table keeps only the fields in its schema."""
        practice = self.choice(TEXTS)
        threshold = self.percent()
        edge_case_ids = [
            None,
            "",
            "c-1 ",
            "C-1/r1",
            "C-1/r2/x",
            "/r",
            "<C>",
            "\uff5e",
            "\U0001f600",
        ]
        return {
            "assessment_id": self.assessment_id(),
            "control_id": self.mostly([f"C-{self.skewed(5)}"], edge_case_ids),
            "pillar_name": self.mostly(PILLARS, EDGE_CASE_PILLARS),
            "principle": self.choice(TEXTS),
            "description": practice,
            "best_practice": practice,
            "score_percentage": self.percent(),
            "threshold_percentage": threshold,
            "control_threshold_pct": threshold,
            "threshold_met": self.choice(STATUSES),
            "implemented": self.choice(TEXTS),
            "recommendation_if_not_met": self.choice(TEXTS),
            "scored_at": self.mostly(
                [self.moment()], [None] * 9 + [datetime(2024, 1, 1)]
            ),
        }

    def attempt(self, attempt_id: int) -> dict:
        return {
            "attempt_id": attempt_id,
            "batch_run_id": attempt_id // 5,
            "connection_name": f"erp_{self.skewed(6)}",
            "run_mode": self.mostly(["jdbc", "spark"], ["spark", "Spark"]),
            "query_index": attempt_id % 5 + 1,
            "query_text": (
                "SELECT 1 FROM hot" if self.random() < 0.4 else self.choice(QUERIES)
            ),
            "status": self.mostly(["SUCCESS", "FAILED"], ["SUCCESS", "failed"]),
            "error_message": self.choice(ERROR_MESSAGES),
            "elapsed_ms": self.mostly([self.randint(0, 5000)], [None, -1]),
            "elapsed_seconds": self.choice([None, self.percent()]),
            "row_count": self.mostly([0, 1, 2, 4, 5, 9, 10], [None, -1, 2**63 - 1]),
            "started_at_utc": self.choice(START_TIMES),
            "logged_at": self.moment(),
        }

    def item(self) -> object:
        keys = self.sample(sorted(ITEM_VALUES), 5)
        record = {key: self.choice(ITEM_VALUES[key]) for key in keys}
        return self.mostly([record], [None, 7, [], {}])

    def response(self, request_id: int) -> dict:
        page = {
            "items": [
                self.item() for _ in range(self.mostly([1, 1, 2], [0, 1, 3, 3, 25]))
            ],
            "totalResults": self.mostly([0, 2, 50], [None, "9", 9.0, -1]),
            "hasMore": self.mostly([True], [True, True, False, "true", 1, None]),
        }
        extract_id = self.skewed(14)
        return {
            "request_id": request_id,
            "extract_id": extract_id,
            "connection_name": f"erp_{self.skewed(7)}",
            "record_type": self.choice(["vendor", "customer", None]),
            "q": self.mostly([" SELECT 1 "], [None, "", "\u2003\n"]),
            "page_offset": self.randint(-1, 30 if extract_id == 1 else 6),
            "status_code": self.mostly([200], [None, 204, 429, 500]),
            "body": self.mostly(
                [json.dumps(page, indent=self.choice([None, 1]))], EDGE_CASE_BODIES
            ),
            "received_at": self.moment(),
        }

    def business_row(self, key: int) -> dict:
        text_columns = (
            "s_name",
            "c_name",
            "c_mktsegment",
            "o_orderstatus",
            "o_orderpriority",
        )
        return {
            **dict.fromkeys(("s_suppkey", "c_custkey", "o_orderkey"), key - 5),
            **dict.fromkeys(("s_nationkey", "c_nationkey"), self.choice([None, -1, 7])),
            **dict.fromkeys(("s_acctbal", "c_acctbal", "o_totalprice"), self.percent()),
            **{name: self.choice(TEXTS) for name in text_columns},
            "o_custkey": self.mostly([self.skewed(70)], [None, -9]),
            "o_orderdate": self.mostly([self.moment()], [None]),
        }
