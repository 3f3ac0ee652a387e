"""Tests that response page and item parsing matches Python's JSON parser."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from assaykit.responses import pages, typed
from assaykit.responses.duckdb_sql import ITEMS
from assaykit.responses.paging import assemble_extracts
from assaykit.responses.queries import rest_page_summary, rest_typed_items
from assaykit.session import DUPLICATE_KEYS_SETTING, temporary_settings
from tests.support.rows import (
    add_parquet_file,
    fetch_sql_rows,
    table,
    collect_sorted_rows,
)

SCALARS = st.one_of(
    st.sampled_from([None, True, False, 10**18 - 1, 10**18, 10**45, 7.0, 1e21, 1e-7]),
    st.integers(),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text("0123456789+-.eE \n\u2003\u0663", max_size=5),
    st.text(max_size=5),
)
VALUES = (
    SCALARS | st.lists(SCALARS, max_size=1) | st.fixed_dictionaries({"id": SCALARS})
)
RECORDS = st.dictionaries(
    st.sampled_from(["id", "ID", "companyName", "amount", ""]), VALUES
)


def make_response_row(request_id, items, offset=0, more=False, extract=1):
    body = json.dumps({"items": items, "hasMore": more})
    page_metadata = {
        "request_id": request_id,
        "extract_id": extract,
        "page_offset": offset,
    }
    return {**page_metadata, "status_code": 200, "body": body}


def parse_expected_record(item):
    fields = item if isinstance(item, dict) else {}
    record_id, name, amount = map(fields.get, ("id", "companyName", "amount"))
    has_valid_id = type(record_id) in (int, str) and re.fullmatch(
        "[0-9]{1,18}", str(record_id)
    )
    decimal_pattern = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    return (
        int(record_id) if has_valid_id else None,
        name if isinstance(name, str) else None,
        float(amount) if re.fullmatch(decimal_pattern, str(amount)) else None,
    )


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(items=st.lists(RECORDS, min_size=60), strays=st.lists(VALUES, max_size=5))
def test_record_fields_match_reference_parser(spark, items, strays):
    items = items + strays
    preview_df = pages.item_preview(
        table(spark, "rest_responses", [make_response_row(1, items)]), n=len(items)
    )
    actual = collect_sorted_rows(
        preview_df, "position", "record_id", "company_name", "amount"
    )
    assert actual == [
        (position, *parse_expected_record(item))
        for position, item in enumerate(items, 1)
    ]


def put_together(row):
    untyped_json = json.loads(row["rest"])
    if row["item"] is None:
        return untyped_json
    return untyped_json | {
        key: value for key, value in row["item"].items() if value is not None
    }


def test_typed_items_are_lossless_with_narrow_schema(spark):
    irregular_items = [
        {"id": 1},
        {"ID": 2},
        7,
        "x",
        None,
        [1],
        {},
        {"id": "7", "sum": 2**60 + 1, "on": None},
    ]
    regular_items = [
        {
            "id": n,
            "ID": -n,
            "sum": n / 4 if n % 2 else n,
            "on": True,
            f"custom {n}": {"a": [n]},
        }
        for n in range(3000)
    ]
    responses = [
        make_response_row(1, irregular_items),
        make_response_row(1, irregular_items),
        make_response_row(2, regular_items),
    ]
    items_df = typed.parse_response_items(
        table(spark, "rest_responses", responses), n=None
    )
    rows = items_df.orderBy("request_id", "position").toArrow().to_pylist()

    assert items_df.select("item.*").dtypes == [
        ("id", "bigint"),
        ("on", "boolean"),
        ("sum", "double"),
    ]
    assert list(map(put_together, rows)) == irregular_items + regular_items
    assert rows[-1]["item"] == {"id": 2999, "on": True, "sum": 749.75}


def test_rest_typed_items_preserves_all_items_and_values(spark, data_dir):
    rows = rest_typed_items(spark, data_dir).toArrow().to_pylist()
    expected = fetch_sql_rows(
        f"WITH {ITEMS} SELECT request_id, position, item FROM items", data_dir
    )
    actual = {(row["request_id"], row["position"]): put_together(row) for row in rows}
    assert len(rows) == len(expected)
    assert actual == {
        (request_id, position): json.loads(item or "null")
        for request_id, position, item in expected
    }


def test_field_types_are_inferred_per_response(spark):
    mixed_type_items = [
        {"a": 1, "b": 1, "c": 1, "d": None, "e": [1], "A": "1"},
        {"a": None, "b": 2**63, "c": "x"},
        "not an object",
    ]
    duplicate_key_response = {
        "request_id": 2,
        "status_code": 200,
        "body": '{"items": [{"a": 1, "a": true}]}',
    }
    items_df = pages.extract_page_items(
        table(
            spark,
            "rest_responses",
            [make_response_row(1, mixed_type_items), duplicate_key_response],
        )
    )

    assert collect_sorted_rows(typed.extract_typed_values(items_df)) == [
        (1, 1, "A", "string", None, None, None, "1", None),
        (1, 1, "a", "bigint", 1, None, None, None, None),
        (1, 1, "b", "double", None, 1.0, None, None, None),
        (1, 1, "c", "mixed", None, 1.0, None, None, None),
        (1, 1, "d", "null", None, None, None, None, None),
        (1, 1, "e", "array", None, None, None, None, "[1]"),
        (1, 2, "a", "bigint", None, None, None, None, None),
        (1, 2, "b", "double", None, 2.0**63, None, None, None),
        (1, 2, "c", "mixed", None, None, None, "x", None),
        (2, 1, "a", "boolean", None, None, True, None, None),
    ]


def test_json_parsing_preserves_caller_session_config(spark, tmp_path):
    duplicate_key_response = {
        "request_id": 1,
        "status_code": 200,
        "body": '{"items": [], "items": [{}]}',
    }
    add_parquet_file(tmp_path, "rest_responses", [duplicate_key_response])
    with temporary_settings(spark, {DUPLICATE_KEYS_SETTING: "false"}):
        assert collect_sorted_rows(
            rest_page_summary(spark, str(tmp_path)), "item_count"
        ) == [(1,)]
        assert spark.conf.get(DUPLICATE_KEYS_SETTING) == "false"


def test_extract_includes_only_contiguous_pages(spark):
    responses = [
        make_response_row(1, ["stale"], more=True),
        make_response_row(2, ["a", "b"], more=True),
        make_response_row(3, ["skipped"], offset=1, more=True),
        make_response_row(4, ["c"], offset=2),
        make_response_row(5, ["past the end"], offset=3),
        make_response_row(6, ["d"], more=True, extract=2),
        make_response_row(7, ["after a hole"], offset=5, extract=2),
        make_response_row(8, [], more=True, extract=3),
    ]
    extracts = assemble_extracts(table(spark, "rest_responses", responses * 2))

    assert collect_sorted_rows(extracts.states) == [
        (1, "complete", 2, 3, None),
        (2, "missing_page", 1, 1, 1),
        (3, "stalled", 1, 0, 0),
    ]
    items = collect_sorted_rows(extracts.items, "extract_id", "position", "item_json")
    assert items == [(1, 1, '"a"'), (1, 2, '"b"'), (1, 3, '"c"'), (2, 1, '"d"')]
