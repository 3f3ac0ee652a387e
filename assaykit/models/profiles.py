"""Maturity profiles: k-means clustering on each assessment's four pillar completion percentages.

Centroids are initialised from equal-sized bands of overall maturity rather than random points.
This makes the profiles deterministic, keeps them roughly ordered from least to most mature, and
guarantees that they fit at least as well as the initial bands.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    desc,
    expr,
    sqrt,
    when,
)

from assaykit.assessment.conform import PILLARS
from assaykit.assessment.scorecard import aggregate_by_assessment
from assaykit.functions.numbers import is_percentage
from assaykit.operators.ordered import with_position
from assaykit.sources.tables import create_small_df
from assaykit.storage.scratch import materialize

AXES = {
    "governance": PILLARS["g"],
    "cost": PILLARS["c"],
    "performance": PILLARS["p"],
    "reliability": PILLARS["r"],
}

Point = tuple[float, ...]


@dataclass(frozen=True)
class ProfileClusters:
    """Clustering result: ``centres`` has one row per profile, ``members`` one per assessment."""

    centres: DataFrame
    members: DataFrame


def build_completion_points(pillars: DataFrame) -> DataFrame:
    """Return the maximum valid completion per pillar for each assessment that has all four."""
    percent = col("completion_percent")
    max_by_axis = {
        axis: F.max(when(col("pillar") == name, percent)) for axis, name in AXES.items()
    }
    return aggregate_by_assessment(
        pillars.filter(is_percentage(percent)), **max_by_axis
    ).dropna()


def fit_profiles(
    pillars: DataFrame, k: int = 4, tolerance: float = 0.5
) -> ProfileClusters:
    """Fit ``k`` centroids, or fewer if there are fewer distinct points, and assign each assessment.

    The fit converges when every centroid is within ``tolerance`` of the mean of its members.
    """
    points = materialize(build_completion_points(pillars))
    ranked_points = with_position(points, [], [sum(map(col, AXES)), "assessment_id"])
    centroids = _compute_centroids(_assign_bands(ranked_points, points.count(), k))
    while centroids:
        updated = _compute_centroids(_assign_nearest_centre(points, centroids))
        converged = (
            len(updated) == len(centroids)
            and max(map(math.dist, centroids, updated)) <= tolerance
        )
        reseeded = _find_farthest_point(points, updated) if len(updated) < k else []
        if converged and not reseeded:
            break
        centroids = updated + reseeded

    schema = ", ".join(["profile int", *[f"{axis} double" for axis in AXES]])
    centroid_rows = [
        dict(zip(AXES, centroid), profile=i) for i, centroid in enumerate(centroids)
    ]
    return ProfileClusters(
        create_small_df(pillars.sparkSession, centroid_rows, schema),
        _assign_nearest_centre(points, centroids or [(0.0,) * len(AXES)]),
    )


def _assign_bands(ranked_points: DataFrame, row_count: int, k: int) -> DataFrame:
    """Split ranked points into ``k`` equal-sized bands, giving the remainder to the first bands."""
    band_size, remainder = divmod(row_count, k)
    band_ends = [band * band_size + min(band, remainder) for band in range(1, k + 1)]
    return ranked_points.withColumn(
        "profile", sum((col("position") > end).cast("int") for end in band_ends)
    )


def _assign_nearest_centre(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the index of the nearest centroid as ``profile``, and the ``distance`` to it."""
    squared_distance_exprs = [
        " + ".join(
            f"pow({axis} - {value!r}D, 2)" for axis, value in zip(AXES, centroid)
        )
        for centroid in centroids
    ]
    min_squared_distance = array_min("_squares")
    return points.withColumn(
        "_squares", array(*map(expr, squared_distance_exprs))
    ).select(
        *points.columns,
        (array_position("_squares", min_squared_distance) - 1)
        .cast("int")
        .alias("profile"),
        sqrt(min_squared_distance).alias("distance"),
    )


def _compute_centroids(assigned: DataFrame) -> list[Point]:
    """Return the centroid of each non-empty profile, ordered by profile.

    Means are clamped to the members' range, so identical points yield exactly that point despite
    floating-point error.
    """
    means = [
        expr(f"least(greatest(avg({axis}), min({axis})), max({axis}))") for axis in AXES
    ]
    return [
        tuple(row[1:])
        for row in sorted(assigned.groupBy("profile").agg(*means).collect())
    ]


def _find_farthest_point(points: DataFrame, centroids: Sequence[Point]) -> list[Point]:
    """Return the point farthest from its nearest centroid, or ``[]`` if all are centroids."""
    candidates = _assign_nearest_centre(points, centroids).filter(col("distance") > 0)
    return [
        tuple(row)
        for row in candidates.orderBy(desc("distance"), *AXES).select(*AXES).take(1)
    ]
