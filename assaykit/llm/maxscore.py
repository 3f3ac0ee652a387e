"""Exact top-k search by inner product, with MaxScore pruning.

Based on Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995). Each dimension
is a term, and its postings are the quantised components of a shard's vectors in id order. Once a
query has k matches, the lowest score becomes the threshold. Terms whose combined upper bounds
cannot exceed it are non-essential. Only the essential terms' postings are traversed; the others are
probed for a vector only while it can still exceed the threshold.

One task searches each (query block, shard) pair, and the per-shard results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from assaykit.llm.vectors import (
    to_matrix,
    top_k_matches,
    group_by_tile,
    materialize_finite_vectors,
    max_vector_length,
)

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 2048

# Postings are scanned in growing windows, and the essential terms are recomputed for each window.
_FIRST_WINDOW, _WINDOW_GROWTH = 256, 8
_PROBE_BATCH_SIZE = 8
_LONG = np.iinfo(np.int64)


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    scale: float = 64.0,
    skip_own_id: bool = True,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component x is quantised to
    floor(``scale`` * x), and the score is the integer inner product. Ties go to the smaller id.
    Rows with a null id or vector, or with a null or non-finite component, are dropped. Shorter
    vectors are zero-padded. Duplicate ids are resolved by keeping the greatest vector. Integers
    saturate at the 64-bit limits. Extra columns are ignored, and the result is empty if either
    input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = materialize_finite_vectors(queries)
    vectors = materialize_finite_vectors(vectors)
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)
    num_shards = max(math.ceil(vectors.count() / shard_vectors), 1)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_pylist()
        weights, impacts = _quantise(
            block["embedding"], shard["embedding"], scale=scale
        )
        index = ImpactIndex(shard["vec_id"].to_numpy(), impacts)
        matches = [
            (query_id, vec_id, min(max(int(score), _LONG.min), _LONG.max))
            for query_id, query in zip(query_ids, weights)
            for vec_id, score in zip(
                *index.top(query, k, query_id if skip_own_id else None)
            )
        ]
        columns = np.array(matches, np.int64).reshape(-1, 3).T
        return pa.table(list(columns), names=["query_id", "vec_id", "score"])

    grouped_queries = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    )
    tiles = grouped_queries.cogroup(
        _partition_and_replicate(vectors, "shard", num_shards, "block", num_blocks)
    )
    matches_df = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    return top_k_matches(matches_df, k)


class ImpactIndex:
    """One shard's postings, with bounds on each term's contribution to a score.

    Embeddings are dense, so each term's postings are an array with one entry per vector, set to 0
    where the vector lacks the term. ``postings_read`` counts the entries visited.
    """

    def __init__(self, sorted_ids: np.ndarray, impacts: np.ndarray) -> None:
        self.ids = sorted_ids
        self.postings = np.ascontiguousarray(impacts.T)
        self.highest = self.postings.max(axis=1, initial=0)
        self.lowest = self.postings.min(axis=1, initial=0)
        self.norms = _ceil_sqrt((impacts * impacts).sum(axis=1))
        self.postings_read = 0

    def top(
        self, query: np.ndarray, k: int, skip_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, best first, excluding ``skip_id``."""
        bounds = np.maximum(query * self.highest, query * self.lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(bounds[terms], kind="stable")]
        weights = query[terms]
        # Bound the first n terms' contribution in two ways: summed term bounds and Cauchy-Schwarz.
        prefix_bounds = np.cumsum(bounds[terms])
        prefix_norms = _ceil_sqrt(np.cumsum(weights**2))

        top_indices = np.empty(0, np.int64)
        top_scores = np.empty(0, query.dtype)
        start, window_size = 0, _FIRST_WINDOW
        while start < len(self.ids):
            stop = min(start + window_size, len(self.ids))
            # Later vectors have larger ids and lose ties, so they must strictly exceed the threshold.
            num_nonessential = (
                np.searchsorted(prefix_bounds, top_scores[-1], "right")
                if len(top_indices) == k
                else 0
            )
            candidates = np.arange(start, stop)
            scores = self._scored(
                weights[num_nonessential:],
                self.postings[terms[num_nonessential:], start:stop],
            )
            for remaining in range(num_nonessential, 0, -_PROBE_BATCH_SIZE):
                max_gain = np.minimum(
                    prefix_bounds[remaining - 1],
                    prefix_norms[remaining - 1] * self.norms[candidates],
                )
                competitive = np.flatnonzero(scores + max_gain > top_scores[-1])
                candidates = candidates[competitive]
                scores = scores[competitive]
                probe_slice = slice(max(remaining - _PROBE_BATCH_SIZE, 0), remaining)
                scores += self._scored(
                    weights[probe_slice],
                    self.postings[terms[probe_slice, None], candidates],
                )

            eligible = self.ids[candidates] != skip_id
            if len(top_indices) == k:
                eligible &= scores > top_scores[-1]
            candidates = np.append(top_indices, candidates[eligible])
            scores = np.append(top_scores, scores[eligible])
            top_order = np.argsort(-scores, kind="stable")[:k]
            top_indices = candidates[top_order]
            top_scores = scores[top_order]
            start = stop
            window_size = window_size * _WINDOW_GROWTH
        return self.ids[top_indices], top_scores

    def _scored(self, weights: np.ndarray, postings: np.ndarray) -> np.ndarray:
        self.postings_read += postings.size
        return weights @ postings


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash-partition rows by ``vec_id`` and replicate each to every partition of the other side."""
    partitioned_df = df.withColumn(
        partition_col, pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
    )
    return group_by_tile(
        partitioned_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
    )


def _quantise(*columns: pa.ChunkedArray, scale: float) -> list[np.ndarray]:
    """Return integer-valued matrices in the fastest dtype that keeps all sums and bounds exact."""
    width = max_vector_length(*columns)
    limit = _LONG.max / scale
    matrices = [
        np.floor(scale * to_matrix(column, width).clip(-limit, limit))
        for column in columns
    ]
    max_magnitude = (
        4 * width * (max(np.abs(matrix).max(initial=0) for matrix in matrices) + 2) ** 2
    )
    for dtype in (np.float32, np.float64):
        if max_magnitude < 2 ** np.finfo(dtype).nmant:
            return [matrix.astype(dtype) for matrix in matrices]
    return [_to_python_ints(matrix) for matrix in matrices]


def _ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = np.ceil(np.sqrt(squares.astype(np.float64)) * (1 + 1e-12))
    return (
        _to_python_ints(roots)
        if squares.dtype == object
        else roots.astype(squares.dtype)
    )


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values)
