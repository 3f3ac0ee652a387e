"""DuckDB SQL reference implementations of the column expressions.

Each package has a ``duckdb_sql`` module that defines its queries' expected results in plain,
single-node SQL, and the tests compare these with the Spark output. The modules deliberately share
no constants with the Spark code, so that a mistake on either side causes a mismatch.
"""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def escape_html(value: str) -> str:
    """Return SQL that HTML-escapes a value, treating null as an empty string."""
    return f"""replace(replace(replace(replace(replace(coalesce(({value})::VARCHAR, ''),
        '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')"""


def format_fixed(number: str, digits: int) -> str:
    """Return SQL that formats a number to ``digits`` decimal places, treating null as zero."""
    return f"if(isnan({number}), 'nan', printf('%.{digits}f', coalesce({number}, 0)))"


def is_percent(number: str) -> str:
    """Return SQL that checks whether a number is between 0 and 100 inclusive.

    NaN is checked explicitly because DuckDB may evaluate the range from Parquet statistics, which
    exclude NaN.
    """
    return f"coalesce({number} BETWEEN 0 AND 100 AND NOT isnan({number}), false)"


def completion(implemented: str, total: str) -> str:
    """Return SQL for the completion percentage to one decimal place, or 0 if the total is 0."""
    return f"if({total} = 0, 0, printf('%.1f', {implemented}::DOUBLE * 100 / {total})::DOUBLE)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the whole seconds elapsed from ``start`` to a later ``end``."""
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"


def ascending(*columns: str) -> str:
    """Return an ascending ``ORDER BY`` list with nulls first."""
    return ", ".join(f"{column} NULLS FIRST" for column in columns)


def descending(*columns: str) -> str:
    """Return a descending ``ORDER BY`` list with nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)
