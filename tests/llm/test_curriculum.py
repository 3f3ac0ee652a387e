"""Test curriculum targets, sampling and ordering against a reference implementation."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from assaykit.llm.curriculum import Curriculum, compute_document_sizes
from assaykit.llm.queries import curriculum_mix, build_source_curriculum
from assaykit.session import SHUFFLE_PARTITIONS_SETTING, temporary_settings
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, split_words
from tests.support.rows import create_df, sort_rows, collect_sorted_rows

SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if weight * scale > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


def check_usage(rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
    first_positions = [min(row.positions, default=2) for row in rows]
    assert first_positions == sorted(first_positions)
    targets = reference_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    check_usage(curriculum_mix(spark, sample_dir).collect())


def test_edge_cases_and_capped_sources_are_independent_of_partitioning(
    spark, no_broadcasts
):
    skewed_rows = [
        (doc_id, generate_text(doc_id, 40), "a" if doc_id % 9 else "Z")
        for doc_id in range(800)
    ]
    rows = [*skewed_rows, *EDGE_CASE_ROWS, (950, None, "wordless")]
    docs = make_documents(spark, rows)
    usage = build_source_curriculum(docs).usage()

    check_usage(usage.collect())
    assert collect_sorted_rows(usage, "doc_id", "size") == sort_rows(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    with temporary_settings(spark, {SHUFFLE_PARTITIONS_SETTING: 3}):
        assert collect_sorted_rows(
            build_source_curriculum(docs.repartition(5)).usage()
        ) == collect_sorted_rows(usage)


def test_cumulative_usage_matches_schedule_integral(spark):
    schedule = {"early": [4.0, 0.0, None], "late": [0.0, 2.0, 6.0], "steady": [1.0]}
    sources = [*schedule, "unscheduled"]
    docs = make_documents(
        spark, [(n, "w " * (1 + n % 7), sources[n % 4]) for n in range(4000)]
    )
    curriculum = Curriculum.plan(
        compute_document_sizes(docs),
        create_df(spark, SCHEDULE_SCHEMA, schedule.items()),
        18_000,
    )
    usage = curriculum.usage().collect()
    progress = np.linspace(0, 1, 10_001)

    for source, weights in schedule.items():
        knots = np.linspace(0, 1, len(weights))
        expected_usage = (
            4000
            * np.interp(progress, knots, [weight or 0 for weight in weights]).cumsum()
            / 10_000
        )
        draws = [
            (position, row.size)
            for row in usage
            if row.source == source
            for position in row.positions
        ]
        for step in (1000, 3000, 5000, 8000, 10_000):
            consumed = sum(
                size for position, size in draws if position <= progress[step]
            )
            assert consumed == pytest.approx(expected_usage[step], abs=8)
    assert not any(row.taken for row in usage if row.source == "unscheduled")

    ordered_docs = curriculum.arrange(docs)
    expected = sorted(
        (position, row.doc_id) for row in usage for position in row.positions
    )
    assert ordered_docs.columns == docs.columns
    assert [row.doc_id for row in ordered_docs.collect()] == [
        doc_id for _, doc_id in expected
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "a"), (2, " ", None)]], ids=["none", "wordless"]
)
def test_documents_without_words_are_not_sampled(spark, rows):
    docs = make_documents(spark, rows)
    curriculum = build_source_curriculum(docs)
    assert collect_sorted_rows(curriculum.usage().select("target", col("taken"))) == [
        (0.0, 0)
    ] * len(rows)
    assert curriculum.arrange(docs).isEmpty()
