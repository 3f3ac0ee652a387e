"""Assemble extracts from their recorded pages and find the resume offset of incomplete ones.

Pagination starts at offset 0 and advances by each page's item count. This almost always leads to
the next recorded page, so instead of traversing page by page, contiguous pages are grouped into
segments in one ordered pass. Graph traversal is only needed for the rare jumps between
segments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    struct,
    to_json,
    transform,
    try_add,
    when,
)

from assaykit.functions.text import or_default
from assaykit.operators.graph import find_reachable_nodes
from assaykit.operators.joins import skew_join
from assaykit.operators.ordered import OrderedGroups, max_row_per_key
from assaykit.responses.pages import (
    explode_items,
    get_successful_responses,
    parse_envelope,
)
from assaykit.storage.scratch import materialize, materialize_as_table

_PAGE_KEY = ["extract_id", "page_offset"]
_SEGMENT_KEY = ["extract_id", "stretch_end"]


@dataclass(frozen=True)
class Extracts:
    """``states`` has one row per extract; ``items`` has one row per item read, with its JSON."""

    states: DataFrame
    items: DataFrame


def assemble_extracts(responses: DataFrame) -> Extracts:
    """Traverse each extract's pages, using the latest response for any refetched page.

    The final state is ``complete`` at a page with ``has_more`` false, ``stalled`` at an empty page
    with ``has_more`` true, or ``missing_page`` if the next page was not recorded. ``resume_offset``
    is the next offset to fetch for an incomplete extract.
    """
    parsed_pages = _decode_pages(responses)
    latest_pages = max_row_per_key(
        parsed_pages.drop("items"), _PAGE_KEY, ["received_at", "request_id"]
    )
    visited_pages = _find_visited_pages(
        _add_segments(materialize(latest_pages.drop("received_at")))
    )

    visited_with_items = parsed_pages.join(visited_pages, "request_id", "left_semi")
    items = explode_items(visited_with_items, *_PAGE_KEY).select(
        "extract_id",
        (col("page_offset") + col("position")).alias("position"),
        "request_id",
        col("item").alias("item_json"),
    )
    return Extracts(_compute_extract_states(responses, visited_pages), items)


def _decode_pages(responses: DataFrame) -> DataFrame:
    """Parse each page once and materialize a table, so traversal can prune the items column."""
    pages = parse_envelope(
        get_successful_responses(responses, *_PAGE_KEY, "received_at")
    ).filter("readable")
    items_json = transform("items", lambda item: to_json(item)).alias("items")
    metadata_columns = ("received_at", "item_count", "has_more")
    return materialize_as_table(
        pages.select("request_id", *_PAGE_KEY, *metadata_columns, items_json), "pages"
    )


def _add_segments(pages: DataFrame) -> DataFrame:
    """Add each page's expected next offset, next recorded offset and segment end offset."""
    offset = col("page_offset")
    has_next_page = col("has_more") & (col("item_count") > 0)
    linked_pages = pages.withColumn(
        "leads_to", when(has_next_page, try_add(offset, "item_count"))
    )
    is_segment_end = ~or_default(col("leads_to") == col("next_recorded"), False)
    return materialize(
        OrderedGroups.of(linked_pages, ["extract_id"], [offset.desc()])
        .with_previous("next_recorded", offset)
        .with_previous("later_end", when(is_segment_end, offset))
        .rows()
        .withColumn(
            "stretch_end", when(is_segment_end, offset).otherwise(col("later_end"))
        )
    )


def _find_visited_pages(pages: DataFrame) -> DataFrame:
    """Return the pages reachable from offset 0.

    Traversal can enter a segment at any page and then continues to the end of that segment.
    """
    offset = col("page_offset")
    node = struct("extract_id", offset.alias("entry"), "stretch_end")
    start_nodes = pages.filter(offset == 0).select(node.alias("node"))
    jumps = materialize(
        pages.filter(col("leads_to") > col("next_recorded"))
        .select(
            "extract_id", col("leads_to").alias("page_offset"), offset.alias("left_at")
        )
        .join(pages, _PAGE_KEY)
        .select("extract_id", col("left_at").alias("stretch_end"), node.alias("next"))
    )
    nodes = start_nodes.union(jumps.select("next").distinct()).select("node", "node.*")
    edges = skew_join(nodes, jumps, _SEGMENT_KEY).select("node", "next")
    reachable_nodes = find_reachable_nodes(start_nodes, edges).select("node.*")
    return skew_join(pages, reachable_nodes, _SEGMENT_KEY).filter(
        offset >= col("entry")
    )


def _compute_extract_states(
    responses: DataFrame, visited_pages: DataFrame
) -> DataFrame:
    progress = visited_pages.groupBy("extract_id").agg(
        count("*").alias("pages"),
        F.sum("item_count").alias("items"),
        bool_or(~col("has_more")).alias("saw_end"),
        bool_or(col("item_count") == 0).alias("saw_empty"),
    )
    state = (
        when(col("saw_end"), "complete")
        .when(col("saw_empty"), "stalled")
        .otherwise("missing_page")
    )
    items_read = or_default(col("items"), 0)
    extract_ids = responses.select("extract_id").distinct()
    return extract_ids.join(progress, "extract_id", "left").select(
        "extract_id",
        state.alias("state"),
        or_default(col("pages"), 0).alias("pages_read"),
        items_read.alias("items_read"),
        when(state != "complete", items_read).alias("resume_offset"),
    )
