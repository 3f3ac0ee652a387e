"""Cluster the shingle sets within a single task by exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from assaykit.llm.batches import sizes_to_offsets, concat_ranges

# Shingles in more than 1 / _DENSE_SHARE of the sets are stored in bitmaps, others in posting lists.
_DENSE_SHARE = 32


class SetIntersectionCounter:
    """Computes intersection sizes of heavily overlapping sets, in memory linear in their sizes."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(shingles) for shingles in sets])
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        _, codes, doc_freq = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_dense = (doc_freq > 1) & (doc_freq * _DENSE_SHARE > len(sets))
        dense_mask = is_dense[codes]
        sparse_mask = ((doc_freq > 1) & ~is_dense)[codes]

        bitmap = np.zeros((len(sets), 64 * (is_dense.sum() // 64 + 1)), bool)
        bitmap[set_ids[dense_mask], sizes_to_offsets(is_dense)[codes[dense_mask]]] = (
            True
        )
        self._bits = np.packbits(bitmap, axis=1).view(np.uint64)

        self._listed = codes[sparse_mask]
        self._listed_offsets = sizes_to_offsets(
            np.bincount(set_ids[sparse_mask], minlength=len(sets))
        )
        self._postings = set_ids[sparse_mask][np.argsort(self._listed)]
        self._posting_sizes = np.bincount(self._listed, minlength=len(doc_freq))
        self._posting_offsets = sizes_to_offsets(self._posting_sizes)

    def shared(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``set_id`` with each set in ``other_ids``."""
        dense_counts = np.bitwise_count(self._bits[other_ids] & self._bits[set_id]).sum(
            axis=1, dtype=np.int64
        )
        codes = self._listed[
            self._listed_offsets[set_id] : self._listed_offsets[set_id + 1]
        ]
        postings = self._postings[
            concat_ranges(self._posting_offsets[codes], self._posting_sizes[codes])
        ]
        return (
            dense_counts + np.bincount(postings, minlength=len(self.sizes))[other_ids]
        )


def merge_similar(
    sets: Sequence[np.ndarray], labels: np.ndarray, percent: int
) -> np.ndarray:
    """Assign each set the minimum label in its connected component.

    Two sets are connected if they share a label or their Jaccard similarity is at least ``percent``
    percent. Sets that already share a label are not compared, so a cluster of near-duplicates takes
    a single pass.
    """
    counter = SetIntersectionCounter(sets)
    labels = labels.copy()
    for set_id in range(len(sets) - 1):
        candidates = set_id + 1 + np.flatnonzero(labels[set_id + 1 :] != labels[set_id])
        if not len(candidates):
            break
        intersection = counter.shared(set_id, candidates)
        union = counter.sizes[set_id] + counter.sizes[candidates] - intersection
        matches = candidates[100 * intersection >= percent * union]
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[set_id])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
