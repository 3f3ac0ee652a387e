"""Run a batch of SQL queries against a REST endpoint and summarize the first page of each."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, to_json, when

from assaykit.functions.json_values import object_with
from assaykit.responses import pages
from assaykit.responses.typed import extract_typed_values
from assaykit.session import run_concurrently
from assaykit.sources.rest import (
    DEFAULT_TIMEOUT,
    Transport,
    http_transport,
    rest_query_scan,
)
from assaykit.storage.scratch import store


@dataclass(frozen=True)
class RestQueryResults:
    """The persisted output tables: request outcomes, previewed items and errors.

    When typed output is requested, ``values`` holds the typed values of all items and
    ``set_aside`` holds the items that are not JSON objects.
    """

    outcomes: DataFrame
    items: DataFrame
    errors: DataFrame
    values: DataFrame | None = None
    set_aside: DataFrame | None = None


def run_rest_queries(
    endpoint: str,
    queries: DataFrame,
    output_dir: str,
    timeout: float = DEFAULT_TIMEOUT,
    transport: Transport = http_transport,
    headers: Mapping[str, str] | None = None,
    sample_rows: int = pages.PREVIEW_ITEMS,
    typed: bool = False,
) -> RestQueryResults:
    """Send each query (``request_id``, ``q``) without retries or pagination.

    Raw responses are persisted to ``answers`` first so that parsing does not resend the requests.
    If ``typed`` is set, all items of every response are also written as typed values.
    """
    responses = rest_query_scan(endpoint, queries, transport, timeout, headers)
    responses = store(responses, f"{output_dir}/answers")

    parsed = pages.parse_envelope(responses.filter(col("status_code") == pages.HTTP_OK))
    tables = {
        "outcomes": classify_request_outcomes(responses, sample_rows),
        "items": _items_to_json(pages.explode_items(parsed, first=sample_rows)),
        "errors": pages.response_errors(responses.filter("sent"), "failure"),
    }
    if typed:
        items = pages.explode_items(parsed)
        tables["values"] = extract_typed_values(items)
        tables["set_aside"] = _items_to_json(
            items.filter(col("item").try_cast(object_with()).isNull())
        )
    writes = [partial(store, df, f"{output_dir}/{name}") for name, df in tables.items()]
    return RestQueryResults(*run_concurrently(queries.sparkSession, writes))


def classify_request_outcomes(
    responses: DataFrame, sample_rows: int = pages.PREVIEW_ITEMS
) -> DataFrame:
    """Classify each request by its first failed check, and add page metadata for valid pages."""
    status = col("status_code")
    outcome = (
        when(~col("sent"), "rejected")
        .when(status.isNull(), "no_response")
        .when(status != pages.HTTP_OK, "error")
        .when(~col("readable"), "unreadable")
        .when(col("item_count") == 0, "empty")
        .otherwise("ok")
    )
    page_metadata = {
        "item_count": col("item_count"),
        "total_results": col("total_results"),
        "has_more": col("has_more"),
        "shown_rows": least("item_count", lit(sample_rows)),
    }
    is_valid_page = (status == pages.HTTP_OK) & col("readable")
    return pages.parse_envelope(responses, item_type=object_with()).select(
        "request_id",
        outcome.alias("outcome"),
        "status_code",
        *[
            when(is_valid_page, column).alias(name)
            for name, column in page_metadata.items()
        ],
    )


def _items_to_json(items: DataFrame) -> DataFrame:
    return items.select("request_id", "position", to_json("item").alias("item_json"))
