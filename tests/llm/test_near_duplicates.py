"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from assaykit.llm import near_duplicates
from assaykit.llm.duckdb_sql import NEAR_DUPLICATE_CLASSES
from assaykit.llm.jaccard import SetIntersectionCounter
from assaykit.llm.minhash import CirculantMinHash, compute_shingle_sets
from assaykit.llm.near_duplicates import NearDuplicateDetector
from assaykit.llm.queries import near_duplicate_classes
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, split_words
from tests.support.rows import assert_matches_sql, sort_rows, collect_sorted_rows


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def brute_force_classes(rows, threshold_percent):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text, _ in rows]
    labels = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        overlap = len(left_set & right_set)
        is_similar = overlap and 100 * overlap >= threshold_percent * (
            len(left_set) + len(right_set) - overlap
        )
        if (
            is_similar
            and None not in (left_id, right_id)
            and labels[left_id] != labels[right_id]
        ):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sort_rows(
        (doc_id, len(shingle_set), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    )


def make_near_duplicate_rows():
    unique_words = [f"w{i}" for i in range(400)]
    texts = [
        *[
            apply_random_edits(generate_text(0, 150), seed, 1 + seed % 7)
            for seed in range(250)
        ],
        *[" ".join(unique_words[start : start + 104]) for start in range(0, 280, 7)],
        *[f"{generate_text(5, 80)} {generate_text(seed, 12)}" for seed in range(60)],
        *[generate_text(6, 30).upper().replace("É", "é"), generate_text(6, 30)] * 40,
        *[" ".join(f"edge{n}" for n in range(length)) for length in (104, 89)],
        *[" ".join(f"miss{n}" for n in range(length)) for length in (104, 88)],
    ]
    random.Random(0).shuffle(texts)
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize("block_shingles", [500_000, 8000])
def test_clusters_match_brute_force_for_any_block_size(
    spark, no_broadcasts, block_shingles
):
    rows = make_near_duplicate_rows() + EDGE_CASE_ROWS
    clusters = NearDuplicateDetector(85, block_shingles=block_shingles).classes(
        make_documents(spark, rows)
    )
    assert collect_sorted_rows(clusters) == brute_force_classes(rows, 85)


def test_rows_with_same_id_are_treated_as_one_document(spark):
    texts_by_id = {
        1: ["a"],
        2: ["b"],
        3: ["a", "b"],
        4: ["c", generate_text(3, 99)],
        5: [generate_text(3, 98)],
    }
    rows = [
        (doc_id, text, "a")
        for doc_id, versions in texts_by_id.items()
        for text in versions
    ]
    clusters = NearDuplicateDetector().classes(make_documents(spark, rows))
    assert collect_sorted_rows(clusters) == brute_force_classes(rows, 80)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    clusters = near_duplicate_classes(spark, sample_dir)
    assert_matches_sql(clusters, NEAR_DUPLICATE_CLASSES, sample_dir)


def test_deduplicate_keeps_one_full_row_per_cluster(spark):
    rows = make_near_duplicate_rows()[:100] + EDGE_CASE_ROWS
    docs = make_documents(spark, rows)
    retained_ids = {
        doc_id for doc_id, _, _, is_kept in brute_force_classes(rows, 80) if is_kept
    }
    deduplicated = NearDuplicateDetector().deduplicate(docs)

    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated) == sort_rows(
        {row for row in collect_sorted_rows(docs) if row[0] in retained_ids}
    )


@pytest.mark.parametrize(
    ("own_words", "classes"),
    [(1, 1), (30, 3000)],
    ids=["close copies", "a shared passage"],
)
def test_many_similar_texts_are_each_shuffled_about_once(
    spark, monkeypatch, own_words, classes
):
    suffixes = [
        " ".join(f"own{doc_id}.{n}" for n in range(own_words)) for doc_id in range(3000)
    ]
    rows = [
        (doc_id, f"{generate_text(0, 200)} {suffix}", "a")
        for doc_id, suffix in enumerate(suffixes)
    ]
    shuffled_count = spark.sparkContext.accumulator(0)
    merge_similar = near_duplicates.merge_similar

    def merge_similar_spy(sets, labels, percent):
        assert len(sets) < 200
        shuffled_count.add(len(sets))
        return merge_similar(sets, labels, percent)

    monkeypatch.setattr(near_duplicates, "merge_similar", merge_similar_spy)
    clusters = NearDuplicateDetector(block_shingles=30_000).classes(
        make_documents(spark, rows + rows[:1] * 900)
    )
    assert len(set(collect_sorted_rows(clusters, "component_id"))) == classes
    assert shuffled_count.value < 1.1 * len(rows)


def test_deduplicate_handles_empty_input(spark):
    assert NearDuplicateDetector().deduplicate(make_documents(spark, [])).isEmpty()


def test_signature_holds_minima_of_circularly_shifted_permutation():
    minhash = CirculantMinHash(bands=4, rows=3, universe_bits=12)
    (hashes,) = compute_shingle_sets(pa.array([generate_text(0, 1500)]))
    initial_permutation, circulant_permutation = minhash.permutations
    indices = initial_permutation[[int(shingle_hash) >> 52 for shingle_hash in hashes]]

    assert (
        sorted(initial_permutation)
        == sorted(circulant_permutation)
        == list(range(4096))
    )
    minima = [
        np.roll(circulant_permutation, -shift)[indices].min() for shift in range(12)
    ]
    assert minhash.signature(hashes).tolist() == minima


def test_signature_agreement_estimates_jaccard_similarity():
    minhash, errors = CirculantMinHash(), []
    for seed in range(100):
        texts = [
            generate_text(seed, 200),
            apply_random_edits(generate_text(seed, 200), seed, 6),
        ]
        left_set, right_set = map(shingles, texts)
        agreement = np.equal(
            *map(minhash.signature, compute_shingle_sets(pa.array(texts)))
        ).mean()
        errors.append(agreement - len(left_set & right_set) / len(left_set | right_set))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04


def test_intersection_counts_are_exact():
    texts = [text for _, text, _ in make_near_duplicate_rows()]
    counter = SetIntersectionCounter(compute_shingle_sets(pa.array(texts)))
    shingle_sets = list(map(shingles, texts))
    for i in range(0, len(shingle_sets), 9):
        expected = [len(shingle_sets[i] & other) for other in shingle_sets[i + 1 :]]
        assert (
            counter.shared(i, np.arange(i + 1, len(shingle_sets))).tolist() == expected
        )
