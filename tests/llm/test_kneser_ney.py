"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import shutil
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from assaykit.llm import hash_arrays, kneser_ney
from assaykit.llm.hash_arrays import ShardedHashTable
from assaykit.llm.kneser_ney import KneserNeyModel
from assaykit.llm.queries import kneser_ney_scores
from assaykit.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, split_words
from tests.support.rows import assert_same_rows, collect_sorted_rows

START, END = ("start",), ("end",)
ROWS = [
    (doc_id, generate_text(doc_id % 170, doc_id % 60, 300), "a")
    for doc_id in range(200)
]
RESULT_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        self.seen = Counter(ngram[-1] for ngram in self.counts[order].elements())
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {n: self.estimate(counts) for n, counts in self.counts.items()}
        self.totals = defaultdict(int)
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*[tokens[offset:] for offset in range(self.order)]))

    @staticmethod
    def estimate(counts):
        n = Counter(counts.values())
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.seen) + 1)
        lower_order_prob = self.chance(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[ngram[:-1]] * lower_order_prob
        ) / self.totals[ngram[:-1]]

    def score_all(self, rows):
        smoothed_total = self.seen.total() + len(self.seen) + 1
        for doc_id, text, *_ in rows:
            ngrams = self.grams(text)
            unigram_counts = [self.seen[ngram[-1]] for ngram in ngrams]
            base_score = math.fsum(
                math.log10((count + 1) / smoothed_total) for count in unigram_counts
            )
            score = math.fsum(math.log10(self.chance(ngram)) for ngram in ngrams)
            yield doc_id, len(ngrams), sum(map(bool, unigram_counts)), base_score, score


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(1, 10**9), (3, 20_000), (5, 200_000)]
)
def test_scores_match_reference(spark, monkeypatch, order, shard_bytes):
    monkeypatch.setattr(kneser_ney, "_WINDOW_TOKENS", 999)
    monkeypatch.setattr(hash_arrays, "_BLOCK_ROWS", 700)
    train_rows = ROWS[:150] + EDGE_CASE_ROWS
    eval_rows = [*ROWS, *EDGE_CASE_ROWS, (999, "never seen words", "a")]
    model = KneserNeyModel.train(
        make_documents(spark, train_rows), order, shard_text_bytes=shard_bytes
    )
    expected = ReferenceKneserNey([text for _, text, _ in train_rows], order).score_all(
        eval_rows
    )
    assert_same_rows(
        collect_sorted_rows(
            model.score(make_documents(spark, eval_rows)), *RESULT_COLUMNS
        ),
        expected,
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey([text for _, text, _ in ROWS], 3)
    for context in [
        (START, START),
        (START, "lo"),
        ("lo", "lo"),
        ("new", "lo"),
        ("new", "new"),
    ]:
        total = sum(
            reference.chance((*context, token))
            for token in [*reference.seen, "unknown"]
        )
        assert total == pytest.approx(1)


def test_sample_corpus_is_scored_by_model_fit_on_training_split(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    scores = kneser_ney_scores(spark, sample_dir).collect()

    assert_same_rows(
        [tuple(row[name] for name in RESULT_COLUMNS) for row in scores],
        reference.score_all(rows),
    )
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scores} == {reference.seen.total()}
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_model_trained_on_empty_corpus_has_perplexity_one(spark):
    model = KneserNeyModel.train(make_documents(spark, []))
    assert collect_sorted_rows(
        model.score(make_documents(spark, [(1, "a b", "a")]))
    ) == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert model.score(make_documents(spark, [])).isEmpty()


def test_saved_model_is_relocatable_and_never_overwritten(spark, tmp_path):
    docs = make_documents(spark, ROWS)
    scores = collect_sorted_rows(
        KneserNeyModel.train(docs, folder=str(tmp_path / "model")).score(docs)
    )
    copy_dir = str(shutil.copytree(tmp_path / "model", tmp_path / "odd name 100%"))

    assert (
        collect_sorted_rows(KneserNeyModel.load(spark, copy_dir).score(docs)) == scores
    )
    with pytest.raises(FileExistsError):
        KneserNeyModel.train(docs, folder=copy_dir)


def test_tables_tolerate_task_retries_and_can_be_distributed_to_executors(
    spark, monkeypatch
):
    put_file = hash_arrays.put_file

    def put_then_fail_first_attempt(*args):
        put_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs = make_documents(spark, ROWS)
    with monkeypatch.context() as patch:
        patch.setattr(hash_arrays, "put_file", put_then_fail_first_attempt)
        model = KneserNeyModel.train(docs, 2)
    levels = [
        replace(level, table=level.table.shipped_to_executors(spark))
        for level in model.levels
    ]
    expected = ReferenceKneserNey([text for _, text, _ in ROWS], 2).score_all(ROWS)
    assert_same_rows(
        collect_sorted_rows(KneserNeyModel(tuple(levels)).score(docs), *RESULT_COLUMNS),
        expected,
    )


def test_hash_table_lookup_is_exact_and_storage_is_compact(spark, tmp_path):
    keys = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    keys[:2] = 0, 2**64 - 1
    table = ShardedHashTable(tmp_path.as_uri(), 2, 1)
    counters = np.arange(100_000)[None] % 1000 + 1.0
    blocks = pa.Table.from_batches(list(table.blocks(keys[:100_000], counters)) * 2)

    assert (
        table.write(spark.createDataFrame(blocks), lambda counts: counts.sum(1))
        == 2 * counters.sum()
    )
    assert np.array_equal(table.look_up(keys), np.hstack([2 * counters, 0 * counters]))
    assert sum(path.stat().st_size for path in tmp_path.iterdir()) < 7 * 100_000
