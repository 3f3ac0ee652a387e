"""Shared vector search helpers: input validation, matrix conversion and top-k merging."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall

from assaykit.operators.ordered import top_k
from assaykit.session import get_shuffle_partitions
from assaykit.storage.scratch import materialize_as_table


def materialize_finite_vectors(
    df: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Materialize the rows with a non-null ``vec_id`` and only finite ``embedding`` values.

    Rows must also satisfy ``condition``, if given. They are then deduplicated by ``vec_id``,
    keeping the lexicographically greatest vector.
    """
    is_valid = (
        forall("embedding", lambda x: F.abs(x) < float("inf"))
        & col("vec_id").isNotNull()
    )
    valid_df = df.select(col("vec_id").cast("bigint"), "embedding").filter(is_valid)
    valid_df = valid_df if condition is None else valid_df.filter(condition)
    return materialize_as_table(
        valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding")), "vectors"
    )


def max_vector_length(*columns: pa.Array | pa.ChunkedArray) -> int:
    """Return the length of the longest vector in any of the columns."""
    return max(pc.max(pc.list_value_length(column)).as_py() or 0 for column in columns)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a float64 matrix, zero-padding or truncating each row to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def group_by_tile(df: DataFrame) -> GroupedData:
    """Group by vector ``shard`` and query ``block``.

    The partition count is fixed because tiles take far more compute than their size suggests.
    """
    tile_keys = ("shard", "block")
    return df.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys).groupBy(
        *tile_keys
    )


def top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches, ranked from 1. Ties go to the lower ``vec_id``."""
    ranked = top_k(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select(
        "query_id", col("position").cast("int").alias("rank"), "vec_id", "score"
    )
