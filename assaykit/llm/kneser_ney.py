"""An unpruned, interpolated modified Kneser-Ney language model.

Based on Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). A text is tokenized into its words, with ASCII letters lowercased, plus one end token. The
context before the first word is padded with start tokens.

Each order is stored in a ``ShardedHashTable``, built with one corpus scan and one shuffle, from the
highest order down. Lower orders need counts of *distinct* higher-order n-grams. An n-gram that
occurs c times contributes 1/c per occurrence, so these counts are also plain sums. Every shuffle is
therefore keyed by the full n-gram hash after map-side aggregation, and frequent words cause no skew.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from assaykit.llm.batches import (
    frugal_settings,
    map_texts,
    struct_array,
    split_text_batches,
)
from assaykit.llm.hash_arrays import BLOCK_SCHEMA, ShardedHashTable
from assaykit.llm.words import TokenizedWords, extend_hash
from assaykit.storage.files import write_text_atomically, list_names, read_text
from assaykit.storage.scratch import scratch_path, unique_name
from assaykit.storage.task_files import to_arrow_uri

ORDER = 3
# Maximum bytes of training text per table shard.
SHARD_TEXT_BYTES = 8 << 20

_WINDOW_TOKENS = 1 << 19
_METADATA_FILE = "model.json"
_START, _END = np.uint64(1), np.uint64(2)

# Counter layout per n-gram: the raw count, then the adjusted count (the number of distinct
# preceding tokens). The rest describe the n-gram as a context: the sum of its extensions' adjusted
# counts, and how many of those counts are 1, 2, and 3 or more. The highest order stores only the
# raw count, which is not adjusted.
_OCCURRENCES = 0
_ADJUSTED = 1
_EXTENSION_TOTAL = 2
_EXTENSIONS = slice(3, 6)
_NUM_COUNTERS = 6


@dataclass(frozen=True)
class NgramLevel:
    """The n-gram table and aggregate statistics for one order.

    ``with_count`` holds the counts of counts: the number of n-grams whose adjusted count is 1, 2,
    3, 4, and 5 or more.
    """

    table: ShardedHashTable
    occurrences: int
    adjusted_total: int
    with_count: tuple[int, ...]

    @classmethod
    def described(
        cls, spark: SparkSession, folder: str, description: dict
    ) -> NgramLevel:
        """Load a fully written level from its entry in the model metadata."""
        occurrences, adjusted_total, *counts_of_counts = description["sums"]
        table = _open_table(spark, folder, description).mappable(spark)
        return cls(table, occurrences, adjusted_total, tuple(counts_of_counts))

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 0, 1, 2, and 3 or more.

        Falls back to 0, 0.5, 1 and 1.5 when there is too little data for valid estimates.
        """
        n = np.array(self.with_count[:4], float)
        counts = np.arange(1, 4)
        if n.all():
            estimates = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:3]
            if (estimates > 0).all():
                return np.append(0, estimates)
        return np.arange(4) / 2


@dataclass(frozen=True)
class KneserNeyModel:
    """A language model with one file-backed entry in ``levels`` per order, from unigrams up."""

    levels: tuple[NgramLevel, ...]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        folder: str | None = None,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> KneserNeyModel:
        """Train a model and save it to a new ``folder``, by default under the shared scratch folder.

        A null text is treated as empty and contributes only an end token. Duplicate rows are each
        counted. With no training data, the model has only the unknown token, with probability 1.
        """
        if order < 1:
            raise ValueError("The order must be at least 1.")
        spark = docs.sparkSession
        texts_df = docs.select("text")
        folder = folder or scratch_path(spark, "language_model")
        if list_names(spark, folder):
            raise FileExistsError(folder)
        (total_bytes,) = texts_df.agg(F.sum(octet_length("text"))).first()
        shard_bits = ((total_bytes or 0) // shard_text_bytes).bit_length()

        descriptions, higher_level = [], None
        with frugal_settings(spark):
            for n in range(order, 0, -1):
                layout = {
                    "shard_bits": shard_bits,
                    "width": _NUM_COUNTERS if higher_level else 1,
                    "fingerprint_bits": 64 if n == 1 else 32,
                }
                description = {"name": unique_name(f"order_{n}"), "layout": layout}
                description["sums"] = _count_ngrams(
                    texts_df, n, _open_table(spark, folder, description), higher_level
                )
                descriptions.insert(0, description)
                higher_level = NgramLevel.described(spark, folder, description)
        write_text_atomically(
            spark, f"{folder}/{_METADATA_FILE}", json.dumps(descriptions)
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        """Load a model that ``train`` saved to ``folder``."""
        descriptions = json.loads(read_text(spark, f"{folder}/{_METADATA_FILE}"))
        return cls(
            tuple(NgramLevel.described(spark, folder, entry) for entry in descriptions)
        )

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training texts."""
        return self.levels[0].occurrences

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct tokens in the training texts."""
        return sum(self.levels[0].with_count)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's text without truncation or a shuffle. A null text is treated as empty.

        ``score`` is the text's log10 probability and ``perplexity`` its per-token perplexity.
        ``n_known`` is how many of its ``n_tokens`` were seen in training. ``base_score`` is the
        log10 probability under an add-one unigram model, a baseline for the gain from context.

        Duplicate rows get the same scores, extra columns are ignored, and empty input gives an
        empty result.
        """
        schema = (
            "struct<n_tokens bigint, n_known bigint, base_score double, score double>"
        )
        scores = map_texts(col("text"), self._score_texts, schema)
        perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
        scored_df = docs.select("doc_id", scores.alias("scores")).select(
            "doc_id", "scores.*"
        )
        return scored_df.withColumn("perplexity", perplexity)

    def _score_texts(self, texts: pa.Array) -> pa.StructArray:
        sums = np.zeros((4, len(texts)))
        for window in _iter_token_windows(texts, len(self.levels)):
            train_counts, probability = self._predict(window)
            baseline = (train_counts + 1) / (
                self.train_tokens + self.vocabulary_size + 1
            )
            for total, values in zip(
                sums, [1, train_counts > 0, np.log10(baseline), np.log10(probability)]
            ):
                total += np.bincount(
                    window.owners, window.predicted * values, len(texts)
                )
        n_tokens, n_known = sums[:2].astype(np.int64)
        return struct_array(
            n_tokens=n_tokens, n_known=n_known, base_score=sums[2], score=sums[3]
        )

    def _predict(self, window: _TokenWindow) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's training count and its probability given its context."""
        unigrams = self.levels[0]
        probability = 1 / (self.vocabulary_size + 1)
        # Every unigram extends the empty context, which backs off to the uniform distribution.
        n1, n2, *n3_plus = unigrams.with_count
        total, extensions = unigrams.adjusted_total, (n1, n2, sum(n3_plus))
        for level, hashes in zip(self.levels, window.ngrams):
            counters = level.table.look_up(hashes)
            if level is unigrams:
                train_counts = counters[_OCCURRENCES].copy()
            count, discounts = _get_adjusted_counts(counters), level.discounts
            discounted_count = count - discounts[np.minimum(count, 3).astype(np.int64)]
            backoff_mass = sum(
                discount * n_types
                for discount, n_types in zip(discounts[1:], extensions)
            )
            interpolated = (discounted_count + backoff_mass * probability) / np.maximum(
                total, 1
            )
            probability = np.where(total > 0, interpolated, probability)
            if level is not self.levels[-1]:
                contexts = np.roll(counters, 1, axis=1)
                total, extensions = contexts[_EXTENSION_TOTAL], contexts[_EXTENSIONS]
        return train_counts, probability


@dataclass(frozen=True)
class _TokenWindow:
    """A window of consecutive tokens.

    ``ngrams`` holds, per order, the hash of the n-gram ending at each token. ``owners`` holds each
    token's text index. ``predicted`` is a mask: 0 for context-only tokens, otherwise 1.
    """

    ngrams: list[np.ndarray]
    owners: np.ndarray
    predicted: np.ndarray


def _iter_token_windows(texts: pa.Array, order: int) -> Iterator[_TokenWindow]:
    """Yield the concatenated tokens of all texts in windows that overlap by one token."""
    words = TokenizedWords.of(texts)
    boundaries = np.column_stack([words.offsets[:-1], words.offsets[1:]]).ravel()
    tokens = np.insert(words.hashes(), boundaries, np.tile([_START, _END], len(texts)))
    text_indices = np.repeat(np.arange(len(texts)), words.lengths + 2)
    is_start = tokens == _START
    ngrams = [tokens]
    while len(ngrams) < order:
        contexts = np.where(is_start, ngrams[-1], np.roll(ngrams[-1], 1))
        ngrams.append(extend_hash(contexts, tokens))
    for start in range(0, len(tokens) - 1, _WINDOW_TOKENS):
        span = slice(start, start + _WINDOW_TOKENS + 1)
        predicted = np.append(0.0, ~is_start[span][1:])
        yield _TokenWindow(
            [hashes[span] for hashes in ngrams], text_indices[span], predicted
        )


def _open_table(
    spark: SparkSession, folder: str, description: dict
) -> ShardedHashTable:
    return ShardedHashTable(
        to_arrow_uri(spark, f"{folder}/{description['name']}"), **description["layout"]
    )


def _count_ngrams(
    texts_df: DataFrame,
    n: int,
    table: ShardedHashTable,
    higher_level: NgramLevel | None,
) -> list[int]:
    """Write the order-``n`` table using the completed level above it, and return its totals."""

    def count_window(window: _TokenWindow) -> Iterator[pa.RecordBatch]:
        counters = np.empty((table.width, len(window.predicted)))
        counters[_OCCURRENCES] = window.predicted
        if higher_level:
            higher_counters = higher_level.table.look_up(window.ngrams[n])
            counters[_ADJUSTED] = window.predicted / np.maximum(
                higher_counters[_OCCURRENCES], 1
            )
            # The (n+1)-gram ending at the next token is an extension of the n-gram ending here.
            weight = np.roll(counters[_ADJUSTED], -1)
            count = np.roll(_get_adjusted_counts(higher_counters), -1)
            counters[_EXTENSION_TOTAL] = weight * count
            counters[_EXTENSIONS] = weight * np.stack(
                [count == 1, count == 2, count >= 3]
            )
        return table.blocks(window.ngrams[n - 1], counters)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for window in _iter_token_windows(
                batch["text"], n + 1 if higher_level else n
            ):
                yield from count_window(window)

    return table.write(
        texts_df.mapInArrow(count_partition, BLOCK_SCHEMA), _summarize_shard
    ).tolist()


def _summarize_shard(counters: np.ndarray) -> np.ndarray:
    """Return one shard's contribution to the totals in ``NgramLevel``."""
    counts = _get_adjusted_counts(counters)
    counts_of_counts = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)
    return np.array([counters[_OCCURRENCES].sum(), counts.sum(), *counts_of_counts[1:]])


def _get_adjusted_counts(counters: np.ndarray) -> np.ndarray:
    return counters[_ADJUSTED if len(counters) == _NUM_COUNTERS else _OCCURRENCES]
