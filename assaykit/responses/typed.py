"""Convert semi-structured items to typed columns without losing keys or values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_contains_key,
    map_filter,
    map_from_arrays,
    nullif,
    sort_array,
    struct,
    to_json,
    when,
)

from assaykit.functions import json_values as js
from assaykit.functions.text import lookup
from assaykit.responses.pages import PREVIEW_ITEMS, extract_page_items
from assaykit.storage.scratch import materialize

# Fields populated in at least this fraction of items become columns, up to MAX_COLUMNS.
MIN_FIELD_FREQUENCY = 0.1
MAX_COLUMNS = 32

SCALAR_TYPES = ("bigint", "double", "boolean", "string")


def infer_value_type(value: Column) -> Column:
    """Return the value's type: one of ``SCALAR_TYPES``, ``array``, ``object`` or ``null``."""
    json_types = {
        code: json_type for json_type, codes in js.KINDS.items() for code in codes
    }
    type_names = json_types | {"BI": "bigint", "DE": "double", "DO": "double"}
    return map_from_arrays(lit(list(type_names)), lit(list(type_names.values())))[
        js.type_code(value)
    ]


def parse_response_items(
    responses: DataFrame,
    fields: Mapping[str, str] | None = None,
    n: int | None = PREVIEW_ITEMS,
) -> DataFrame:
    """Parse each page's first ``n`` items (all if ``None``) into an ``item`` struct and ``rest``.

    ``fields`` maps case-sensitive keys to ``SCALAR_TYPES``. It defaults to the common keys, each
    with its most frequent type. ``rest`` holds everything outside the struct as JSON: other keys,
    values with a mismatched type, nulls, or the entire item if it is not an object. This keeps the
    column count independent of the number of custom keys.
    """
    items = extract_page_items(responses, first=n)
    if fields is None:
        items = materialize(items)
        fields = infer_common_fields(items) or {"id": "bigint"}

    def matches_schema(key: Column, value: Column) -> Column:
        expected_type = lookup(key, fields)
        actual_type = infer_value_type(value)
        is_safe_double = actual_type.isin("bigint", "double") & (
            F.abs(value.try_cast("double")) < 2**53
        )
        return when(expected_type == "double", is_safe_double).otherwise(
            expected_type.eqNullSafe(actual_type)
        )

    members = col("members")
    unmatched_members = map_filter(
        members, lambda key, _: ~map_contains_key("typed", key)
    )
    typed_columns = [
        col("typed")[key].cast(data_type).alias(key)
        for key, data_type in fields.items()
    ]
    unmatched_json = when(members.isNull(), to_json("item")).otherwise(
        to_json(unmatched_members)
    )
    return (
        items.withColumn("members", col("item").try_cast(js.OBJECT))
        .withColumn("typed", map_filter(members, matches_schema))
        .withColumns(
            {
                "rest": unmatched_json,
                "item": when(members.isNotNull(), struct(*typed_columns)),
            }
        )
        .drop("members", "typed")
    )


def infer_common_fields(items: DataFrame) -> dict[str, str]:
    """Map each key that frequently has a scalar value to the type matching most of its values.

    If keys differ only in case, only the most frequent is kept, as the column names would collide.
    """
    entries = items.select(explode(col("item").try_cast(js.OBJECT)))
    key_types = entries.select("key", infer_value_type(col("value")).alias("type"))
    type_counts = [
        count_if(col("type") == data_type).alias(data_type)
        for data_type in SCALAR_TYPES
    ]
    key_stats = (
        key_types.filter(col("type").isin(*SCALAR_TYPES) & (col("key") != ""))
        .groupBy("key")
        .agg(count("*").alias("items"), *type_counts)
        .filter(col("items") >= MIN_FIELD_FREQUENCY * items.count())
    )
    fields = {}
    for row in key_stats.orderBy(desc("items"), desc("key")).take(MAX_COLUMNS):
        numeric_type = "double" if row.double else "bigint"
        match_counts = {numeric_type: row.bigint + row.double}
        match_counts |= {"string": row.string, "boolean": row.boolean}
        fields.setdefault(
            row.key.lower(), (row.key, max(match_counts, key=match_counts.get))
        )
    return dict(sorted(fields.values()))


def extract_typed_values(items: DataFrame) -> DataFrame:
    """Return one row per top-level ``field`` of each ``item`` that is a JSON object.

    ``field_type`` is inferred from the field's non-null values within each response. Each value
    goes in the column for its own type, except that integers mixed with other types become doubles.
    """
    value = col("value")
    value_type = col("type")
    field_type = col("field_type")
    field_window = Window.partitionBy("request_id", "field")
    non_null_type = nullif(value_type, lit("null"))
    observed_types = sort_array(collect_set(non_null_type).over(field_window))
    single_types = {
        data_type: data_type for data_type in (*SCALAR_TYPES, "array", "object")
    }
    inferred_type = lookup(
        col("seen"), {"": "null", "bigint,double": "double", **single_types}, "mixed"
    )
    is_double = value_type.isin("bigint", "double") & (field_type != "bigint")
    members = explode(col("item").try_cast(js.OBJECT)).alias("field", "value")
    return (
        items.select("request_id", "position", members)
        .withColumn("type", infer_value_type(value))
        .withColumn("seen", array_join(observed_types, ","))
        .withColumn("field_type", inferred_type)
        .select(
            "request_id",
            "position",
            "field",
            "field_type",
            when(field_type == "bigint", value.try_cast("bigint")).alias(
                "integer_value"
            ),
            when(is_double, value.try_cast("double")).alias("double_value"),
            when(value_type == "boolean", value.try_cast("boolean")).alias(
                "boolean_value"
            ),
            js.as_string(value).alias("string_value"),
            when(value_type.isin("array", "object"), to_json(value)).alias(
                "json_value"
            ),
        )
    )
