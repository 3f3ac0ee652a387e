"""Tests that skew-resistant operators match brute-force results and distribute hot keys."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from assaykit.operators.graph import connected_components, find_reachable_nodes
from assaykit.operators.joins import salted_join, skew_join
from assaykit.operators.ordered import (
    OrderedGroups,
    max_row_per_key,
    top_k,
    top_n_per_group,
    with_position,
)
from assaykit.operators.similarity import group_similar_items
from assaykit.session import temporary_settings
from tests.support.rows import create_df, sort_rows, collect_sorted_rows

SCHEMA = "key string, step int, value bigint"


@pytest.fixture(scope="module")
def skewed_rows():
    """Return rows with two hot keys (one null) and values so sparse that some slices are all null."""
    rng = Random(1)
    keys = ["hot"] * 200 + [None] * 150 + [f"k{rng.randrange(40)}" for _ in range(250)]
    steps = rng.sample(range(10_000), len(keys))
    return [
        (key, step, step if step % 23 == 0 else None) for key, step in zip(keys, steps)
    ]


def compute_expected_window_rows(rows):
    """Yield each row with its per-key row number, running total and previous non-null value.

    Rows are ordered by step descending.
    """
    row_counts = Counter()
    totals = Counter()
    previous_values = {}
    for key, step, value in sorted(rows, key=lambda row: -row[1]):
        row_counts[key] += 1
        totals[key] += value or 0
        yield key, step, value, row_counts[key], totals[key], previous_values.get(key)
        if value is not None:
            previous_values[key] = value


def compute_expected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in mismatched_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def simulate_shuffle_output_loss(spark):
    """Unregister this host's shuffle map outputs, as Spark does when a node is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )


def get_max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("sliced", [False, True])
def test_ordered_groups_match_reference_implementation(
    spark, request, skewed_rows, sliced
):
    if sliced:
        request.getfixturevalue("large_scale")
    df = create_df(spark, SCHEMA, skewed_rows)
    groups = OrderedGroups.of_derived(df, ["key"], [desc("step")], df.select("key"))
    value_col = col("value")
    result = (
        groups.with_position()
        .with_running_total("sum", value_col)
        .with_previous("last", value_col)
    )

    assert (groups.sliced is not None) == sliced
    assert collect_sorted_rows(result.rows()) == sort_rows(
        compute_expected_window_rows(skewed_rows)
    )


def test_with_position_distributes_duplicate_rows_across_partitions(spark, large_scale):
    duplicates_df = spark.range(0, 4000, numPartitions=8).select(
        lit("hot").alias("key"), lit(1)
    )
    numbered_df = with_position(duplicates_df, ["key"], ["1"])

    assert collect_sorted_rows(numbered_df, "position") == list(zip(range(1, 4001)))
    assert get_max_partition_size(numbered_df) <= 1000


def test_with_position_assigns_consecutive_global_row_numbers(
    spark, large_scale, skewed_rows
):
    numbered_df = with_position(create_df(spark, SCHEMA, skewed_rows), [], ["step"])
    expected = enumerate(sorted(step for _, step, _ in skewed_rows), 1)
    assert collect_sorted_rows(numbered_df, "position", "step") == list(expected)


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_matches_prefix_of_full_ranking(spark, large_scale, skewed_rows, k):
    top_df = top_k(create_df(spark, SCHEMA, skewed_rows), ["key"], [desc("step")], k)
    assert collect_sorted_rows(top_df) == sort_rows(
        row[:4] for row in compute_expected_window_rows(skewed_rows) if row[3] <= k
    )


@pytest.mark.parametrize("hot_length", [None, 7, 10**12])
def test_top_n_per_group_applies_per_group_limits(
    spark, large_scale, skewed_rows, hot_length
):
    limits = {"k1": 1, "k2": 500, **({"hot": hot_length} if hot_length else {})}
    limits_df = create_df(spark, "key string, top_n bigint", limits.items())
    top_df = top_n_per_group(
        create_df(spark, SCHEMA, skewed_rows), ["key"], [desc("step")], limits_df
    )
    ranked_rows = (row[:4] for row in compute_expected_window_rows(skewed_rows))
    assert collect_sorted_rows(top_df) == sort_rows(
        row for row in ranked_rows if row[3] <= limits.get(row[0], 0)
    )


def test_max_row_per_key_keeps_entire_row(spark):
    rows = [("a", 1, 9), ("a", 2, None), ("a", None, 99), (None, 5, 1), (None, 5, 2)]
    max_rows_df = max_row_per_key(create_df(spark, SCHEMA, rows * 2), ["key"], ["step"])
    assert collect_sorted_rows(max_rows_df) == [(None, 5, 2), ("a", 2, None)]


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    small_partition_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    facts_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 5 = 0, id, 0) key", "id"
    )
    with temporary_settings(spark, small_partition_conf):
        joined_df = skew_join(facts_df, facts_df.groupBy("key").count(), "key")
        arrow_table = joined_df.withColumn("task", spark_partition_id()).toArrow()

    assert arrow_table.num_rows == 60_000
    hot_rows_per_partition = Counter(
        row["task"] for row in arrow_table.to_pylist() if row["key"] == 0
    )
    assert max(hot_rows_per_partition.values()) < 10_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_regular_join(
    spark, large_scale, how
):
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END"
    facts_df = spark.range(3000).selectExpr(f"{key_expr} AS key", "id")
    lookup_df = spark.range(1000).selectExpr("int(id) AS key", "-id AS value")
    joined_df = salted_join(facts_df, lookup_df, "key", how)
    partition_key_pairs = joined_df.select(spark_partition_id(), "key").collect()

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )
    assert max(Counter(partition_key_pairs).values()) < 600


def test_results_are_unchanged_after_shuffle_output_loss(
    spark, large_scale, skewed_rows
):
    df = create_df(spark, SCHEMA, skewed_rows * 2)
    key_counts_df = create_df(
        spark, "key string, size int", Counter(key for key, *_ in skewed_rows).items()
    )
    for result_df in (
        with_position(df, ["key"], ["step"]),
        salted_join(df, key_counts_df, "key"),
    ):
        rows_before = collect_sorted_rows(result_df)
        simulate_shuffle_output_loss(spark)
        assert collect_sorted_rows(result_df) == rows_before


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(2)
    chain_edges = list(pairwise(rng.sample(range(1000, 1040), 40)))
    star_edges = [(2050, leaf) for leaf in range(2000, 2100) if leaf != 2050]
    edges = (
        chain_edges + star_edges + [tuple(rng.sample(range(90), 2)) for _ in range(60)]
    )
    components_df = connected_components(
        create_df(spark, "left int, right int", edges * 2)
    )
    assert collect_sorted_rows(components_df) == sorted(
        compute_expected_components(edges).items()
    )


def test_find_reachable_nodes_traverses_only_from_start_nodes(spark):
    edges = [*pairwise(range(20)), (50, 10), *pairwise(range(100, 104))]
    start_nodes_df = create_df(spark, "node int", [(3,), (77,)])
    reachable_df = find_reachable_nodes(
        start_nodes_df, create_df(spark, "node int, next int", edges)
    )
    assert collect_sorted_rows(reachable_df) == list(zip([*range(3, 20), 77]))


@pytest.mark.parametrize(
    ("min_jaccard", "min_shared"), [(Fraction(3, 5), 5), (Fraction(1, 3), 1)]
)
def test_similarity_groups_match_all_pairs_comparison(
    spark, monkeypatch, min_jaccard, min_shared
):
    monkeypatch.setattr("assaykit.operators.similarity._SETS_PER_LOT", 3)
    rng = Random(3)
    token_pools = [rng.sample(range(-70, 200), rng.randint(3, 24)) for _ in range(12)]
    token_sets = [
        {0, *(token for token in rng.choice(token_pools) if rng.random() < 0.8)}
        for _ in range(120)
    ]
    token_sets += [token_sets[0]] * 60
    edges = [
        (left, right)
        for (left, left_tokens), (right, right_tokens) in combinations(
            enumerate(token_sets), 2
        )
        if len(left_tokens & right_tokens)
        >= max(min_shared, min_jaccard * len(left_tokens | right_tokens))
    ]
    degrees = Counter(item for edge in edges for item in edge)
    expected = [
        (item, degrees[item], group)
        for item, group in compute_expected_components(edges).items()
    ]

    rows = [(item, token) for item, tokens in enumerate(token_sets) for token in tokens]
    groups_df = group_similar_items(
        create_df(spark, "item int, token bigint", rows), min_jaccard, min_shared
    )
    assert len({group for *_, group in expected}) > 3
    assert collect_sorted_rows(groups_df) == sorted(expected)
