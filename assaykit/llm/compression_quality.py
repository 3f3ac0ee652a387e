"""Classify text quality by which of two Zstandard dictionaries compresses the text better.

One dictionary is trained on texts labelled good and the other on texts labelled bad. A text's
*advantage* is its compressed size with the bad dictionary minus its compressed size with the good
one, per input byte. A logistic regression fitted on held-out labelled texts calibrates the
advantage into a probability.

A compressor quickly adapts to its input and stops using the dictionary, so each text is compressed
in independent windows that together cover the whole text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    substring,
    transform,
    xxhash64,
)

from assaykit.llm.batches import map_texts
from assaykit.llm.logistic import SparseMatrix, fit_logistic
from assaykit.llm.sampling import bounded_sample, sample_labels
from assaykit.storage.scratch import materialize_as_table

SAMPLE_DOCUMENTS = 20_000
SAMPLE_WINDOWS = 8_000
WINDOW_BYTES = 1024
DICTIONARY_BYTES = 32 << 10

_COMPRESSION_LEVEL = 3
# One in N sampled texts is held out from dictionary training to calibrate the score.
_CALIBRATION_SHARE = 3


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries trained on bad and good text."""

    bad: bytes
    good: bytes

    @classmethod
    def of(
        cls, bad_windows: Iterable[bytes], good_windows: Iterable[bytes]
    ) -> CompressionDictionaries:
        """Train both dictionaries on text windows; both are empty if either class has no text.

        Lines that occur in both classes are dropped as boilerplate. Otherwise such a line could end
        up in only one dictionary and dominate the score of every short text that contains it.
        """
        windows_by_class = [
            [window.split(b"\n") for window in windows]
            for windows in (bad_windows, good_windows)
        ]
        boilerplate = set.intersection(
            *[set(chain.from_iterable(windows)) for windows in windows_by_class]
        )
        dictionaries = [
            _train_dictionary(
                {
                    b"\n".join(line for line in lines if line not in boilerplate)
                    for lines in windows
                }
            )
            for windows in windows_by_class
        ]
        return cls(*dictionaries) if all(dictionaries) else cls(b"", b"")

    def advantage(self, text: Column) -> Column:
        """Return the bytes the good dictionary saves over the bad one, per input byte.

        Null or empty text gives 0.
        """
        return map_texts(text, self._advantages, "double")

    def _advantages(self, texts: pa.Array) -> pa.Array:
        bad_compressor, good_compressor = self._compressors

        def compute_advantage(text: bytes) -> float:
            windows = (
                text[i : i + WINDOW_BYTES] for i in range(0, len(text), WINDOW_BYTES)
            )
            bytes_saved = sum(
                len(bad_compressor.compress(w)) - len(good_compressor.compress(w))
                for w in windows
            )
            return bytes_saved / max(len(text), 1)

        return pa.array(
            map(compute_advantage, texts.cast(pa.binary()).to_pylist()), pa.float64()
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = map(zstandard.ZstdCompressionDict, (self.bad, self.good))
        return [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, d, write_dict_id=False)
            for d in dictionaries
        ]


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and a linear model mapping advantage to the log odds of good text."""

    dictionaries: CompressionDictionaries
    slope: float
    intercept: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = SAMPLE_DOCUMENTS,
        max_windows: int = SAMPLE_WINDOWS,
    ) -> CompressionClassifier:
        """Train on ``labels``, which has columns ``doc_id`` and ``label`` (1 = good, 0 = bad).

        Samples at most ``max_documents`` labelled documents, and at most ``max_windows`` of their
        windows per dictionary. Null, conflicting and unmatched labels are ignored. If either class
        has no examples, every text scores the smoothed fraction of good labels, or 0.5 if there are
        no labels. Text is deduplicated before dictionary training. Extra columns are ignored.
        """
        # Safe to broadcast: at most max_documents rows.
        sampled_labels = broadcast(sample_labels(docs, labels, max_documents))
        sample = materialize_as_table(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id"), "labelled"
        )
        # Split by text hash so that duplicates land in the same split.
        is_held_out = pmod(xxhash64("text"), lit(_CALIBRATION_SHARE)) == 0
        train_dfs = [
            sample.filter(~is_held_out & (col("label") == label)) for label in (0, 1)
        ]
        dictionaries = CompressionDictionaries.of(
            *[_sample_windows(df, max_windows) for df in train_dfs]
        )

        held_out = sample.filter(is_held_out)
        if held_out.select("label").distinct().count() < 2:
            held_out = sample
        advantage = dictionaries.advantage(col("text")).alias("advantage")
        calibration_df = bounded_sample(held_out, max_documents, "doc_id").select(
            advantage, "label"
        )
        return cls(dictionaries, *_fit_calibration(calibration_df.toArrow()))

    def score(self, text: Column) -> Column:
        """Return the probability that the text is good, scoring it in full without truncation.

        Identical texts get identical scores. Null or empty text has an advantage of 0.
        """
        log_odds = self.slope * self.dictionaries.advantage(text) + self.intercept
        return 1 / (1 + exp(-log_odds))


def _sample_windows(docs: DataFrame, max_windows: int) -> list[bytes]:
    content = col("text").cast("binary")
    starts = sequence(lit(1), length(content), lit(WINDOW_BYTES))
    window_array = transform(
        starts, lambda start: substring(content, start, WINDOW_BYTES)
    )
    windows = docs.filter(length(content) > 0).select(
        "doc_id", posexplode(window_array)
    )
    return (
        bounded_sample(windows, max_windows, "doc_id", "pos")
        .toArrow()["col"]
        .to_pylist()
    )


def _train_dictionary(windows: set[bytes]) -> bytes:
    """Train a dictionary on the windows, or concatenate them if they fit in the size limit."""
    shuffled = sorted(filter(None, windows), key=xxhash.xxh3_64_intdigest)
    if sum(map(len, shuffled)) <= DICTIONARY_BYTES:
        return b"".join(shuffled)
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, shuffled, k=200, d=6, level=_COMPRESSION_LEVEL
    )
    return dictionary.as_bytes()


def _fit_calibration(examples: pa.Table) -> tuple[float, float]:
    """Fit a logistic regression of label on advantage and return its slope and intercept."""
    examples = examples.sort_by([("advantage", "ascending"), ("label", "ascending")])
    advantages = examples["advantage"].to_numpy()
    labels = examples["label"].to_numpy()
    count = len(labels)
    mean, std = (advantages.mean(), advantages.std() or 1.0) if count else (0.0, 1.0)
    z_scores = (advantages - mean) / std
    features = SparseMatrix(
        np.arange(count), np.zeros(count, np.int64), z_scores, (count, 1)
    )
    (weight,), intercept = fit_logistic(features, labels)
    return float(weight / std), float(intercept - weight * mean / std)
