"""Shingle sets and their circulant MinHash signatures.

Based on Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022). An
initial permutation randomizes the shingle universe. A second permutation, circularly shifted by k
positions, gives coordinate k of the signature. All of a shingle's hash values are therefore
contiguous in one array.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from assaykit.llm.batches import (
    list_array,
    map_texts,
    sizes_to_offsets,
    find_run_starts,
    struct_array,
)
from assaykit.llm.words import TokenizedWords, extend_hash

SHINGLE_WORDS = 5

# Sized so that one batch of hash values fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 1024


def compute_shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text shorter than ``width`` has one shingle of all its words. A text with no words has none.
    """
    words = TokenizedWords.of(texts)
    # Zero-pad each text so that short texts still produce a full-width shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    shingles = padded
    for shift in range(1, width):
        shingles = extend_hash(shingles[:-1], padded[shift:])
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count]) for start, count in zip(starts, counts)
    )
    return [hashes[find_run_starts(hashes)] for hashes in sorted_shingles]


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of length ``bands * rows`` over a universe of size ``2 ** universe_bits``.

    Two sets with Jaccard similarity s collide in at least one LSH band with probability about
    1 - (1 - s^rows)^bands. The defaults miss one pair in 17,000 at s = 0.8, and one in four million
    at s = 0.85.
    """

    bands: int = 32
    rows: int = 6
    shingle_words: int = SHINGLE_WORDS
    universe_bits: int = 20
    seed: int = 0

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation and the circulant (shifted) permutation."""
        rng = np.random.default_rng(self.seed)
        universe_size = 1 << self.universe_bits
        return tuple(rng.permutation(universe_size).astype(np.int32) for _ in range(2))

    @cached_property
    def _shifts(self) -> np.ndarray:
        """A view whose element (i, k) is the circulant permutation at i + k, with wraparound."""
        circulant_perm = self.permutations[1]
        signature_length = self.bands * self.rows
        return sliding_window_view(
            np.resize(circulant_perm, len(circulant_perm) + signature_length - 1),
            signature_length,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the shingles' minimum hash value under each shift."""
        initial_perm = self.permutations[0]
        positions = initial_perm[
            (shingles >> np.uint64(64 - self.universe_bits)).astype(np.int64)
        ]
        min_hashes = np.full(self.bands * self.rows, len(initial_perm), np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            values = self._shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def shingles(self, text: Column) -> Column:
        """Return an array column with the hashes of each text's distinct shingles."""

        def compute_shingle_lists(texts: pa.Array) -> pa.ListArray:
            sets = compute_shingle_sets(texts, self.shingle_words)
            return list_array(
                np.concatenate(sets).view(np.int64),
                sizes_to_offsets(list(map(len, sets))),
            )

        return map_texts(text, compute_shingle_lists, "array<bigint>")

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit set ``fingerprint`` and LSH ``buckets``."""
        schema = "struct<n_shingles bigint, fingerprint binary, buckets array<bigint>>"
        return map_texts(text, self._sketch_texts, schema)

    def _sketch_texts(self, texts: pa.Array) -> pa.StructArray:
        sets = compute_shingle_sets(texts, self.shingle_words)
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        buckets = np.tile(np.arange(1, self.bands + 1, dtype=np.uint64), len(sets))
        for coordinates in signatures.reshape(-1, self.rows).T:
            buckets = extend_hash(buckets, coordinates)
        return struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets], np.int64),
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            ),
            buckets=list_array(
                buckets.view(np.int64), self.bands * np.arange(len(sets) + 1)
            ),
        )
