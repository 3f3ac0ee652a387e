"""Analytics queries over the ``rest_responses`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaykit.responses import pages, paging, profile, typed
from assaykit.session import get_json_session
from assaykit.sources.tables import read_with_min_parallelism, read_table
from assaykit.storage.scratch import scratch_path


def rest_page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's item count, reported total and ``has_more`` flag."""
    columns = ("connection_name", "extract_id", "page_offset")
    return pages.response_summary(_read_responses(spark, data_dir), *columns)


def rest_item_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed preview of the first 20 items of each page."""
    responses = read_with_min_parallelism(
        get_json_session(spark), data_dir, "rest_responses", "request_id"
    )
    return pages.item_preview(responses)


def rest_typed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fetched items, with common fields as typed columns and the remainder as JSON."""
    return typed.parse_response_items(_read_responses(spark, data_dir), n=None)


def rest_response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed requests with the endpoint's error details."""
    return pages.response_errors(_read_responses(spark, data_dir), "connection_name")


def rest_item_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields observed in each connection's records, with first and last seen times."""
    return profile.infer_item_schema(_read_responses(spark, data_dir))


def rest_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for reconciling an extract against the source system."""
    return profile.amount_totals(_read_responses(spark, data_dir))


def rest_truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows a client would miss by fetching only the first page."""
    return profile.truncation_report(_read_responses(spark, data_dir))


def rest_paged_extract(
    spark: SparkSession, data_dir: str, items_dir: str | None = None
) -> DataFrame:
    """Write each extract's items to ``items_dir`` or a scratch path, and return its state."""
    extracts = paging.assemble_extracts(_read_responses(spark, data_dir))
    extracts.items.write.parquet(items_dir or scratch_path(spark, "extract_items"))
    return extracts.states


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts and approximate distinct record counts, to measure refetching."""
    return profile.estimate_distinct_records(_read_responses(spark, data_dir))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(get_json_session(spark), data_dir, "rest_responses")
