"""Column expressions for UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, date_format, get, lit, rpad, split, when

SECONDS_PER_DAY = 86_400

_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\z"


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Convert a naive datetime to ``timestamp_ntz``. Plain ``lit`` would treat it as local time."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end``, truncated to whole seconds."""
    return (end - start).cast("bigint")


def time_text(moment: Column) -> Column:
    """``2023-05-06 07:08:09``, with six fractional digits unless they are all zero."""
    parts = split(moment.cast("string"), r"\.")
    fraction = rpad(get(parts, 1), 6, "0")
    return when(moment.isNotNull(), concat_ws(".", get(parts, 0), fraction))


def format_month(moment: Column) -> Column:
    """Format a timestamp as its calendar month, e.g. ``2023-05``."""
    return date_format(moment.cast("date"), "yyyy-MM")


def parse_iso_time(text: Column) -> Column:
    """Read ``2023-05-06T07:08:09``, with six fractional digits or none; else null."""
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))
