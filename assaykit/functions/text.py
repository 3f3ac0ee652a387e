"""Column expressions for cleaning, escaping and formatting strings."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    sha2,
    unhex,
    when,
)

# Characters with the Unicode White_Space property, and a regex matching zero or more of them.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PADDING = r"\p{IsWhite_Space}*+"

# HTML special characters and their entities. The ampersand must be replaced first.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_one_of(text: Column, words: Sequence[str]) -> Column:
    """Check whether the text equals any ASCII word in ``words``, ignoring case and padding."""
    alternatives = "|".join(re.escape(word) for word in words)
    return text.rlike(rf"\A{PADDING}(?i:{alternatives}){PADDING}\z")


def contains_ignore_case(text: Column, word: str) -> Column:
    """Check whether the text contains an ASCII word, ignoring case.

    Like ``is_one_of``, this avoids ``lower``, whose case-mapping tables take seconds to load on
    each executor.
    """
    return text.rlike(f"(?i){re.escape(word)}")


def strip_to_null(text: Column | str) -> Column:
    """Strip whitespace and return null if the result is empty."""
    return nullif(strip(text), lit(""))


def or_default(value: Column | str, default: object) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(value, lit(default))


def lookup(
    label: Column, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up labels in a small static mapping. Unmapped and null labels return ``default``."""
    (first_key, first_value), *remaining_items = mapping.items()
    case_expr = when(label == first_key, first_value)
    for key, value in remaining_items:
        case_expr = case_expr.when(label == key, value)
    return case_expr.otherwise(default)


def html_escape(column: str) -> Column:
    """Escape a column for use in HTML elements and attributes. Null becomes an empty string."""
    sql_expr = f"coalesce(string({column}), '')"
    for character, entity in HTML_ENTITIES.items():
        sql_expr = f"replace({sql_expr}, {character!r}, {entity!r})"
    return expr(sql_expr)


def format_row(fields: list[tuple[str, Column]]) -> Column:
    """Format name-value pairs as ``a=1 | b=null``, without quoting or escaping."""
    pairs = [
        concat(lit(f"{name}="), or_default(value.cast("string"), "null"))
        for name, value in fields
    ]
    return concat_ws(" | ", *pairs)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash, for use as a grouping key to avoid shuffling long text."""
    return unhex(sha2(text, 256))
