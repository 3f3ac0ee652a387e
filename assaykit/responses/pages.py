"""Parse responses into pages and explode pages into items.

A page is a response with status 200 whose body is a JSON object, such as
``{"items": [...], "totalResults": 7, "hasMore": true}``. Every key is optional.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from assaykit.functions import json_values as js
from assaykit.functions.text import or_default

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
PREVIEW_ITEMS = 20

# Item schema expected by ``parse_record_fields``.
RECORD_TYPE = js.object_with("id", "companyName", "amount", "currency")


def is_error(status_code: Column) -> Column:
    """Return true for any status other than 200, including null (no response)."""
    return ~status_code.eqNullSafe(HTTP_OK)


def deduplicate_requests(responses: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request with the given columns. Assumes rows sharing an ID are equal."""
    return responses.select("request_id", *columns).distinct()


def get_successful_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request with status 200, with its ``body`` and the given columns.

    The deduplication shuffle also distributes the bodies for parsing, which is far more expensive.
    """
    successful = responses.filter(col("status_code") == HTTP_OK)
    return successful.select("request_id", "body", *columns).dropDuplicates(
        ["request_id"]
    )


def parse_envelope(responses: DataFrame, item_type: str = js.ANY) -> DataFrame:
    """Parse each ``body`` once and add its envelope fields as columns.

    ``readable`` is true if the body is a JSON object. When the keys are missing, ``items`` is null,
    ``item_count`` is 0, ``total_results`` is the item count and ``has_more`` is false. Items are
    parsed as ``item_type``; a narrower schema copies less data out of the parsed body.
    """
    page_schema = (
        f"struct<items: array<{item_type}>, totalResults: variant, hasMore: variant>"
    )
    page = col("_page")
    item_count = or_default(array_size(page["items"]), 0)
    envelope = struct(
        page.isNotNull().alias("readable"),
        page["items"].alias("items"),
        item_count.alias("item_count"),
        coalesce(js.as_integer(page["totalResults"]), item_count).alias(
            "total_results"
        ),
        js.is_true(page["hasMore"]).alias("has_more"),
    )
    # The generator blocks predicate pushdown, which would otherwise parse every body again.
    parsed = js.with_json(responses, "body", "_page", page_schema)
    return parsed.select(*responses.columns, inline(array(envelope)))


def explode_items(
    pages: DataFrame, *columns: str, first: int | None = None
) -> DataFrame:
    """Explode parsed pages into one row per ``item``, with its 1-based ``position`` in the page."""
    items = col("items") if first is None else F.slice("items", 1, first)
    exploded = pages.select(
        "request_id", *columns, posexplode(items).alias("position", "item")
    )
    return exploded.withColumn("position", col("position").cast("bigint") + 1)


def extract_page_items(
    responses: DataFrame,
    *columns: str,
    item_type: str = js.ANY,
    first: int | None = None,
) -> DataFrame:
    """Return each distinct page's items with the given columns, up to ``first`` per page if set."""
    pages = parse_envelope(get_successful_responses(responses, *columns), item_type)
    return explode_items(pages, *columns, first=first)


def record_id(value: Column) -> Column:
    """Parse an ``id`` from a JSON integer or string of 1 to 18 digits; return null otherwise."""
    text = coalesce(js.as_string(value), js.as_integer(value).cast("string"))
    return regexp_extract(text, r"\A[0-9]{1,18}\z", 0).try_cast("bigint")


def parse_record_fields(item: Column) -> dict[str, Column]:
    """Parse the common business record fields. Values of the wrong type become null."""
    return {
        "record_id": record_id(item["id"]),
        "company_name": js.as_string(item["companyName"]),
        "amount": js.lenient_decimal(item["amount"]),
        "currency": js.as_string(item["currency"]),
    }


def response_summary(responses: DataFrame, *columns: str) -> DataFrame:
    """Return each page's item count, reported total and ``has_more`` flag.

    Deduplication runs after parsing to avoid shuffling response bodies.
    """
    pages = parse_envelope(
        responses.filter(col("status_code") == HTTP_OK), js.object_with()
    )
    metadata_columns = ("item_count", "total_results", "has_more")
    return deduplicate_requests(pages.filter("readable"), *columns, *metadata_columns)


def item_preview(responses: DataFrame, n: int = PREVIEW_ITEMS) -> DataFrame:
    """Return the common fields of each page's first ``n`` items, without shuffling bodies."""
    pages = parse_envelope(responses.filter(col("status_code") == HTTP_OK), RECORD_TYPE)
    items = explode_items(pages, first=n)
    return items.withColumns(parse_record_fields(col("item"))).drop("item").distinct()


def response_errors(responses: DataFrame, *columns: str) -> DataFrame:
    """Return each failed request with its body format and JSON ``title``, if present."""
    failed = responses.filter(is_error(col("status_code")))
    requests = deduplicate_requests(failed, *columns, "status_code", "body")
    body_kind = (
        when(or_default(col("body"), "") == "", "none")
        .when(col("json").isNotNull(), "json")
        .otherwise("text")
    )
    return js.with_json(requests, "body", "json").select(
        "request_id",
        *columns,
        "status_code",
        body_kind.alias("body_kind"),
        js.as_string(js.member(col("json"), "title")).alias("title"),
        "body",
    )
