"""Running top-k matches for a block of queries, ranked by double-precision inner product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from assaykit.llm.batches import concat_ranges, find_run_starts

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"

_MAX_CELLS_PER_BATCH = 1 << 22


class TopKAccumulator:
    """Keeps the top ``k`` matches per query, without duplicate ids. Ties go to the smaller id.

    Rounding in a matrix product depends on row position, so the product only selects candidates.
    Candidates are rescored by summing in component order, so identical vectors tie exactly.
    """

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, k: int, skip_own_id: bool
    ) -> None:
        self.ids = ids
        self.queries = queries
        self.k = k
        self.skip_own_id = skip_own_id
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), np.int64)
        self._slack = 1e-12 * np.linalg.norm(queries, axis=1)

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Update the top k of the queries at ``query_rows`` with vectors that have distinct ids."""
        if not len(ids):
            return
        ids, vectors = self._without_surplus_copies(ids, vectors)
        max_norm = np.linalg.norm(vectors, axis=1).max()
        batch_size = _MAX_CELLS_PER_BATCH // vectors.size + 1
        for start in range(0, len(query_rows), batch_size):
            batch_rows = query_rows[start : start + batch_size]
            approx_scores = self.queries[batch_rows] @ vectors.T
            kth_score = self.scores[batch_rows, -1]
            if self.skip_own_id:
                approx_scores[self.ids[batch_rows, None] == ids] = -np.inf
            if len(ids) > self.k:
                kth_score = np.maximum(
                    kth_score, np.partition(approx_scores, -self.k, axis=1)[:, -self.k]
                )
            threshold = np.nextafter(
                kth_score - max_norm * self._slack[batch_rows], -np.inf
            )
            row, column = np.nonzero(approx_scores > threshold[:, None])
            exact_scores = (self.queries[batch_rows[row]] * vectors[column]).cumsum(
                axis=1
            )[:, -1]
            self._merge(batch_rows[row], ids[column], exact_scores)

    def matches(self) -> pa.Table:
        """Return the current matches as a table with ``MATCH_SCHEMA``."""
        rows, ranks = np.nonzero(self.scores > -np.inf)
        columns = [self.ids[rows], self.found[rows, ranks], self.scores[rows, ranks]]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    def _without_surplus_copies(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the k + 1 smallest ids per distinct vector; the extra covers a skipped self-match."""
        vector_bytes = (
            np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        )
        group_ids = np.unique(vector_bytes, return_inverse=True)[1]
        order = np.lexsort((ids, group_ids))
        keep_indices = order[_positions_within_runs(group_ids[order]) <= self.k]
        return ids[keep_indices], vectors[keep_indices]

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_rows = rows[find_run_starts(rows)]
        rows = np.append(rows, np.repeat(affected_rows, self.k))
        ids, scores = np.append(ids, self.found[affected_rows]), np.append(
            scores, self.scores[affected_rows]
        )
        order = np.lexsort((ids, -scores, rows))
        equals_next = [
            column[order[1:]] == column[order[:-1]] for column in (rows, ids, scores)
        ]
        order = np.delete(order, np.flatnonzero(np.all(equals_next, axis=0)))
        ranks = _positions_within_runs(rows[order])
        order, ranks = order[ranks < self.k], ranks[ranks < self.k]
        self.found[rows[order], ranks] = ids[order]
        self.scores[rows[order], ranks] = scores[order]


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    starts = find_run_starts(sorted_values)
    return concat_ranges(
        np.zeros_like(starts), np.diff(starts, append=len(sorted_values))
    )
