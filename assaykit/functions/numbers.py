"""Column expressions for parsing, rounding and formatting numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    percentile_approx,
    try_divide,
)

from assaykit.functions.text import or_default

INFINITY = float("inf")

# Doubles at or above this limit are all integers, and the JVM formats only their leading digits
# exactly.
_EXACT_INTEGER_LIMIT = 2**53
_LIMB_DIGITS = 18
_LIMB_BASE = 10**_LIMB_DIGITS
_MAX_LIMBS_PER_DOUBLE = 18


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(number) < INFINITY


def is_percentage(number: Column) -> Column:
    """Check whether a number is between 0 and 100 inclusive. Null and NaN return false."""
    return or_default(number.between(0, 100), False)


def safe_number(value: Column, data_type: str = "double", default: float = 0) -> Column:
    """Cast to a numeric type, falling back to ``default`` for nulls and failed casts."""
    return coalesce(value.try_cast(data_type), lit(default).cast(data_type))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return or_default(F.sum(column), 0)


def approx_quantiles(
    value: Column, percentiles: Sequence[int], accuracy: int = 10_000
) -> list[Column]:
    """Return approximate percentile aggregates with names like ``p50``.

    All are computed from one mergeable sketch with rank error 1 / ``accuracy``.
    """
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], accuracy
    )
    return [
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def completion_percent(implemented: Column, total: Column) -> Column:
    """Return ``implemented`` as a percentage of ``total`` to one decimal; 0 if the total is 0."""
    percent = try_divide(implemented * 100.0, total)
    return or_default(
        call_function("format_number", percent, lit("0.0")).cast("double"), 0.0
    )


def format_score(column: str, digits: int) -> Column:
    """Format a column to ``digits`` decimal places without separators, treating null as zero.

    The output matches Python's ``f"{value:.{digits}f}"``, including ``nan``, ``inf`` and ``-0``.
    This requires ``format_number``, which rounds the exact binary value. ``round`` and ``bround``
    use the shortest decimal representation, so they treat 0.15 (stored as 0.1499...) as a tie.
    """
    number_sql = f"coalesce(try_cast({column} AS double), 0)"
    decimals = "." + "0" * digits if digits else ""
    return expr(
        f"""CASE
        WHEN abs({number_sql}) < {_EXACT_INTEGER_LIMIT} THEN format_number({number_sql}, '0{decimals}')
        WHEN isnan({number_sql}) THEN 'nan'
        WHEN abs({number_sql}) = double('inf') THEN if({number_sql} < 0, '-inf', 'inf')
        ELSE if({number_sql} < 0, '-', '') || {_exact_digits_sql(f"abs({number_sql})")} || '{decimals}' END"""
    )


def _exact_digits_sql(number_sql: str) -> str:
    """Return SQL for the exact decimal digits of a large integer-valued double.

    The number is halved until it fits a bigint, and doubled back as an array of base 10**18 limbs.
    """
    shift = f"greatest(int(log2({number_sql})) - 57, 0)"
    significand = f"bigint({number_sql} / pow(2, {shift}))"
    carry = f"if(get(limbs, place + 1) >= {_LIMB_BASE // 2}, 1, 0)"
    limbs = f"""aggregate(
        array_repeat(0, {shift}),
        array_append(array_repeat(0L, {_MAX_LIMBS_PER_DOUBLE - 1}), {significand}),
        (limbs, turn) -> transform(limbs, (limb, place) -> limb * 2 % {_LIMB_BASE} + {carry}))"""
    return f"ltrim('0', array_join(transform({limbs}, it -> lpad(it, {_LIMB_DIGITS}, '0')), ''))"
