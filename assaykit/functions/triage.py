"""Triage rules that derive a scored control's status, severity, timeframe and owner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    element_at,
    greatest,
    lit,
    nanvl,
    nullif,
    substring_index,
    when,
)

from assaykit.functions.numbers import safe_number
from assaykit.functions.text import is_one_of, lookup, contains_ignore_case, or_default

MET = "Met"
NOT_MET = "Not Met"
UNKNOWN = "Unknown"

# Raw values that scoring tools use for the two known statuses.
MET_STATUSES = ("met", "pass", "passed", "yes", "true")
NOT_MET_STATUSES = ("not met", "fail", "failed", "no", "false")

# Severity levels, most severe first, and their thresholds in score points.
SEVERITIES = CRITICAL, HIGH, MEDIUM, LOW = ("Critical", "High", "Medium", "Low")
CRITICAL_GAP = 50
CRITICAL_BELOW_SCORE = 25
HIGH_GAP = 25

# Remediation timeframes, earliest first, and the timeframe for each severity.
TIMEFRAMES = DUE_30_DAYS, DUE_60_DAYS, DUE_90_DAYS = (
    "0-30 days",
    "30-60 days",
    "60-90 days",
)
SEVERITY_TIMEFRAMES = {
    CRITICAL: DUE_30_DAYS,
    HIGH: DUE_30_DAYS,
    MEDIUM: DUE_60_DAYS,
    LOW: DUE_90_DAYS,
}
TIMEFRAME_DAYS = {DUE_30_DAYS: 30, DUE_60_DAYS: 60, DUE_90_DAYS: 90}

# Maps a keyword in the pillar name to the pillar's owner. The first match takes precedence.
PILLAR_OWNERS = {
    "governance": "Data governance / platform owner",
    "cost": "FinOps / platform owner",
    "performance": "Data engineering / platform owner",
    "reliability": "Platform operations / workload owner",
}
DEFAULT_OWNER = "Platform owner"


def map_status(status: Column, met_value: object, not_met_value: object) -> Column:
    """Map a status to ``met_value`` or ``not_met_value``, or to null if it is unrecognised.

    Exact matches are checked first: they cover nearly all rows and are several times cheaper than
    a regex match.
    """
    return (
        when(status.isin(*MET_STATUSES, *map(str.title, MET_STATUSES)), met_value)
        .when(
            status.isin(*NOT_MET_STATUSES, *map(str.title, NOT_MET_STATUSES)),
            not_met_value,
        )
        .when(is_one_of(status, MET_STATUSES), met_value)
        .when(is_one_of(status, NOT_MET_STATUSES), not_met_value)
    )


def is_met_status(status: Column) -> Column:
    """Check whether a raw or normalised status means met. Never returns null."""
    return or_default(map_status(status, True, False), False)


def is_not_met_status(status: Column) -> Column:
    """Check whether a raw or normalised status means not met. Never returns null."""
    return or_default(map_status(status, False, True), False)


def normalize_status(status: Column) -> Column:
    """Normalise to ``Met``, ``Not Met`` or ``Unknown`` (null or empty), preserving other values."""
    return coalesce(
        map_status(status, MET, NOT_MET), nullif(status, lit("")), lit(UNKNOWN)
    )


def gap_to_threshold(score: Column, threshold: Column) -> Column:
    """Return ``threshold - score``, clamped at 0. A null input gives 0, and NaN propagates."""
    return greatest(threshold - score, lit(0.0))


def severity(score: Column, threshold: Column) -> Column:
    """Classify a score as one of ``SEVERITIES``.

    Severity cannot be derived from ``gap_to_threshold``: nulls are treated as 0 here, so an
    unscored control is critical even though its gap is 0. NaN fails every comparison.
    """
    score = safe_number(score)
    shortfall = nanvl(safe_number(threshold) - score, lit(0.0))
    return (
        when((shortfall >= CRITICAL_GAP) | (score < CRITICAL_BELOW_SCORE), CRITICAL)
        .when(shortfall >= HIGH_GAP, HIGH)
        .when(shortfall > 0, MEDIUM)
        .otherwise(LOW)
    )


def suggested_timeframe(severity_label: Column) -> Column:
    """Return the remediation timeframe for a severity. Unknown labels default to 30-60 days."""
    return lookup(severity_label, SEVERITY_TIMEFRAMES, DUE_60_DAYS)


def suggested_owner(pillar: Column) -> Column:
    """Return the role responsible for a pillar's findings."""
    matches = [
        when(contains_ignore_case(pillar, keyword), owner)
        for keyword, owner in PILLAR_OWNERS.items()
    ]
    return coalesce(*matches, lit(DEFAULT_OWNER))


def extract_base_control_id(control_id: Column) -> Column:
    """Strip the resource suffix from a control ID: ``GOV-2.04/r17`` becomes ``GOV-2.04``."""
    return substring_index(control_id, "/", 1)


def priority_rank(label: Column, order: Sequence[str] = SEVERITIES) -> Column:
    """Return the label's 1-based rank in ``order``. Unknown labels share the last rank."""
    return lookup(
        label, {name: rank for rank, name in enumerate(order[:-1], 1)}, len(order)
    )


def worst_severity(label: Column) -> Column:
    """Return an aggregate expression for the highest severity in a group."""
    return element_at(lit(list(SEVERITIES)), F.min(priority_rank(label)))
