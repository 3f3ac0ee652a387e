"""Test exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pytest

from assaykit.llm.centroids import CentroidGraph, fit_balanced_centroids, normalize_rows
from assaykit.llm.duckdb_sql import QUANTISED_TOP_K
from assaykit.llm.maxscore import ImpactIndex, top_k_search
from assaykit.llm.posting_lists import PostingIndex, PruningParams
from assaykit.llm.queries import approximate_neighbours, maxscore_top_k
from assaykit.sources.tables import read_table
from tests.llm.corpus import VECTOR_SCHEMA, add_conflicting_columns
from tests.support.rows import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
)

INVALID_VECTOR_ROWS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [1.0, -math.inf]),
    (None, [1.0]),
]
ZERO_VECTOR_ROWS = [(-20, []), (-40, [0.0, -0.0])]


def create_vectors_df(spark, rows):
    return add_conflicting_columns(create_df(spark, VECTOR_SCHEMA, rows))


def generate_clustered_vectors(num_vectors, dim, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((40, dim))[rng.integers(40, size=num_vectors)]
    return (centres + 0.6 * rng.standard_normal((num_vectors, dim))).astype(np.float32)


def generate_edge_case_rows():
    """Generate vectors with varying norms, a third of them identical, plus truncated and duplicate rows."""
    matrix = (
        generate_clustered_vectors(900, 12)
        * np.linspace(0.2, 1, 900, dtype=np.float32)[:, None]
    )
    matrix[::3] = matrix[897]
    rows = [
        (vec_id, row[: 9 if vec_id % 50 == 0 else 12])
        for vec_id, row in enumerate(matrix.tolist())
    ]
    return rows + rows[:30]


def brute_force_top_k(rows, k, convert=float):
    dim = max(len(vector) for _, vector in rows)
    vectors = {
        vec_id: [*map(convert, vector), *[0] * (dim - len(vector))]
        for vec_id, vector in rows
    }
    for query_id in [vec_id for vec_id in vectors if vec_id % 20 == 0]:
        scores = [
            (-math.sumprod(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]


def quantised(component):
    return math.floor(64 * component)


def compute_recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected_pairs)


@pytest.mark.parametrize(("k", "shard_vectors"), [(7, 10_000), (20, 400), (2000, 400)])
def test_maxscore_is_exact_regardless_of_shard_size(
    spark, no_broadcasts, k, shard_vectors
):
    rows = generate_edge_case_rows() + ZERO_VECTOR_ROWS
    vectors_df = create_vectors_df(spark, rows + INVALID_VECTOR_ROWS)
    queries_df = vectors_df.filter("vec_id % 20 = 0 OR vec_id < 0 OR vec_id IS NULL")
    result_df = top_k_search(
        queries_df, vectors_df, k, shard_vectors=shard_vectors, block_queries=20
    )
    assert collect_sorted_rows(result_df) == sorted(
        brute_force_top_k(rows, k, quantised)
    )


@pytest.mark.parametrize("magnitude", [1e3, 2e6])
def test_maxscore_stays_exact_for_large_components(spark, magnitude):
    rows = list(
        enumerate((generate_clustered_vectors(400, 8) * np.float32(magnitude)).tolist())
    )
    vectors_df = create_vectors_df(spark, rows)
    result_df = top_k_search(vectors_df.filter("vec_id % 20 = 0"), vectors_df, 3)
    assert collect_sorted_rows(result_df) == sorted(
        brute_force_top_k(rows, 3, quantised)
    )


def test_maxscore_skips_most_postings_of_low_impact_terms():
    impacts = np.floor(
        64 * generate_clustered_vectors(20_000, 64) * 0.85 ** np.arange(64)
    )
    index = ImpactIndex(np.arange(len(impacts)), impacts)
    ids, _ = index.top(impacts[0], 10, None)
    assert (
        ids.tolist() == np.argsort(-impacts @ impacts[0], kind="stable")[:10].tolist()
    )
    assert index.postings_read < 0.2 * np.count_nonzero(impacts[0]) * len(impacts)


def test_maxscore_matches_duckdb_on_sample_data(spark, sample_dir):
    assert_matches_sql(maxscore_top_k(spark, sample_dir), QUANTISED_TOP_K, sample_dir)


def test_probing_all_posting_lists_is_exact_across_shards(spark, no_broadcasts):
    rows = generate_edge_case_rows()
    vectors_df = create_vectors_df(spark, rows + ZERO_VECTOR_ROWS + INVALID_VECTOR_ROWS)
    index = PostingIndex.build(vectors_df, list_vectors=30, sample=400)
    queries_df = vectors_df.filter("vec_id % 20 = 0 OR vec_id < 0 OR vec_id IS NULL")
    result_df = index.search(
        queries_df,
        20,
        PruningParams(99, math.inf),
        shard_postings=100,
        block_queries=20,
    )
    assert_same_rows(collect_sorted_rows(result_df), brute_force_top_k(rows, 20))


def test_pruned_search_meets_recall_target_on_held_out_queries(spark):
    rows = list(enumerate(generate_clustered_vectors(6000, 24).tolist()))
    vectors_df = create_vectors_df(spark, rows)
    index = PostingIndex.build(vectors_df, list_vectors=40)
    pruning = index.calibrate(vectors_df.filter("vec_id % 20 > 0"), 20)
    queries_df = vectors_df.filter("vec_id % 20 = 0")

    assert (
        compute_recall(
            collect_sorted_rows(index.search(queries_df, 20, pruning)),
            brute_force_top_k(rows, 20),
        )
        >= 0.93
    )
    _, ratios = index.router.rank(queries_df.toArrow()["embedding"], pruning.beam)
    assert (ratios <= pruning.ratio).sum(axis=1).mean() < 0.2 * len(index.sizes)
    assert index.residents.sum() == len(rows) < index.sizes.sum()


def test_aggressive_pruning_does_not_reduce_result_count(spark):
    vectors_df = create_vectors_df(
        spark, enumerate(generate_clustered_vectors(200, 8).tolist())
    )
    index = PostingIndex.build(vectors_df, list_vectors=4)
    for k, expected in [(30, 30), (500, 199)]:
        result_df = index.search(
            vectors_df.filter("vec_id < 5"), k, PruningParams(24, 1.0)
        )
        assert collect_sorted_rows(result_df.groupBy("query_id").count()) == [
            (query_id, expected) for query_id in range(5)
        ]


def test_orthogonal_query_returns_lowest_ids(spark):
    index = PostingIndex.build(
        create_vectors_df(spark, enumerate(generate_clustered_vectors(50, 2).tolist()))
    )
    result_df = index.search(
        create_vectors_df(spark, [(99, [0.0, 0.0, 1.0])]), 2, PruningParams(24, 1.0)
    )
    assert collect_sorted_rows(result_df) == [(99, 1, 0, 0.0), (99, 2, 1, 0.0)]


def test_approximate_neighbours_have_high_recall_and_exact_scores(spark, larger_dir):
    rows = collect_sorted_rows(
        read_table(spark, larger_dir, "embeddings"), "vec_id", "embedding"
    )
    neighbours = collect_sorted_rows(approximate_neighbours(spark, larger_dir))
    vectors = dict(rows)

    assert compute_recall(neighbours, brute_force_top_k(rows, 20)) >= 0.9
    for query_id, _, vec_id, score in neighbours:
        assert score == pytest.approx(
            math.sumprod(vectors[query_id], vectors[vec_id]), abs=1e-14
        )


@pytest.mark.parametrize(
    "rows", [[], INVALID_VECTOR_ROWS, [(0, [1.0])]], ids=["none", "unusable", "alone"]
)
def test_search_returns_empty_result_without_candidates(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    index = PostingIndex.build(vectors_df)
    assert index.search(vectors_df, 5, index.calibrate(vectors_df, 5)).isEmpty()
    assert top_k_search(vectors_df, vectors_df, 5).isEmpty()


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    points = normalize_rows(generate_clustered_vectors(20_000, 24))
    points[:7000] = normalize_rows(
        points[0] + 0.05 * generate_clustered_vectors(7000, 24, seed=1)
    )
    centroids = fit_balanced_centroids(points, 400)
    nearest = (points @ centroids.T).argmax(axis=1)

    assert np.bincount(nearest).max() < 3 * 50
    centroid_ids, _ = CentroidGraph.of(centroids).search(points[::10], beam=24)
    assert (centroid_ids[:, 0] == nearest[::10]).mean() > 0.98
