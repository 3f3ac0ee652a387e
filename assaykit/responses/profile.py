"""Profile fetched pages: item schemas, reconciliation totals, truncation and distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_sum,
    when,
    xxhash64,
)

from assaykit.functions import json_values as js
from assaykit.functions.numbers import sum_or_zero
from assaykit.functions.times import format_month
from assaykit.responses.pages import extract_page_items, record_id, response_summary

SOURCE_KEY = ("connection_name", "record_type")

# Amounts and quantities at or above this magnitude are treated as invalid.
MAX_ABS_VALUE = 1e12

# 2**14 registers keep the standard error of a distinct count below 1%.
_HLL_PRECISION = 14


def infer_item_schema(responses: DataFrame) -> DataFrame:
    """Return each source's top-level item fields with their JSON types, count and time range."""
    fields = extract_page_items(
        responses, *SOURCE_KEY, "received_at", item_type=js.OBJECT
    ).select(*SOURCE_KEY, "received_at", explode("item").alias("field", "value"))
    typed_fields = fields.withColumn("type", js.type_code(col("value")))
    observed_types = [
        when(bool_or(col("type").isin(*codes)), json_type)
        for json_type, codes in js.KINDS.items()
    ]
    return typed_fields.groupBy(*SOURCE_KEY, "field").agg(
        concat_ws(",", *observed_types).alias("kinds"),
        count("*").alias("item_count"),
        F.min("received_at").alias("first_seen_at"),
        F.max("received_at").alias("last_seen_at"),
    )


def amount_totals(responses: DataFrame) -> DataFrame:
    """Sum amounts and quantities per source and currency. Missing or invalid values count as 0.

    Refetched records are not deduplicated. ``amounts_defaulted`` counts the items without a valid
    amount, which indicates how reliable the total is.
    """
    item_schema = js.object_with("currency", "amount", "quantity")
    values = extract_page_items(responses, *SOURCE_KEY, item_type=item_schema).select(
        *SOURCE_KEY,
        js.as_string(col("item.currency")).alias("currency"),
        js.lenient_decimal(col("item.amount")).alias("amount"),
        js.lenient_integer(col("item.quantity")).alias("quantity"),
    )
    amount = _null_if_out_of_range(col("amount"))
    quantity = _null_if_out_of_range(col("quantity"))
    return values.groupBy(*SOURCE_KEY, "currency").agg(
        count("*").alias("item_count"),
        sum_or_zero(amount).alias("amount_sum"),
        sum_or_zero(quantity).alias("quantity_sum"),
        count_if(amount.isNull()).alias("amounts_defaulted"),
    )


def truncation_report(responses: DataFrame) -> DataFrame:
    """Count the rows returned and left unread by each source's first pages, per reported totals."""
    first_pages = response_summary(
        responses.filter(col("page_offset") == 0), *SOURCE_KEY
    )
    item_count = col("item_count")
    return first_pages.groupBy(*SOURCE_KEY).agg(
        count("*").alias("first_pages"),
        count_if(item_count == 0).alias("empty_pages"),
        count_if("has_more").alias("truncated_pages"),
        F.sum(item_count).alias("rows_returned"),
        try_sum(greatest("total_results", item_count) - item_count).alias(
            "rows_unread"
        ),
    )


def estimate_distinct_records(responses: DataFrame) -> DataFrame:
    """Estimate each connection's distinct record count per month and overall (period ``all``).

    The overall estimate is a union of the monthly HyperLogLog sketches, so items are read once.
    """
    items = extract_page_items(
        responses, *SOURCE_KEY, "received_at", item_type=js.object_with("id")
    )
    items = items.withColumn("id", record_id(col("item.id")))
    # xxhash64 skips nulls, so hash a null flag to distinguish a null record type from all others.
    record_hash = xxhash64(col("record_type").isNull(), "record_type", "id")
    monthly_sketches = items.groupBy(
        "connection_name", format_month(col("received_at")).alias("month")
    ).agg(
        count("id").alias("items"),
        hll_sketch_agg(when(col("id").isNotNull(), record_hash), _HLL_PRECISION).alias(
            "sketch"
        ),
    )
    return (
        monthly_sketches.filter(col("items") > 0)
        .withColumn("period", explode(array("month", lit("all"))))
        .groupBy("connection_name", "period")
        .agg(
            F.sum("items").alias("item_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_records"),
        )
    )


def _null_if_out_of_range(value: Column) -> Column:
    return when((value > -MAX_ABS_VALUE) & (value < MAX_ABS_VALUE), value)
