"""Top-k inner product search within score ranges, using the threshold algorithm of Fagin, Lotem and Naor (2003)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Each round of sorted access multiplies the scan depth by this factor.
_DEPTH_GROWTH_FACTOR = 4


class SortedLists:
    """An index of integer vectors, with row indices sorted in ascending and descending order for each dimension.

    Attributes:
        n_scored: Total number of random accesses across all searches so far.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        ascending = np.argsort(vectors.T, axis=1, kind="stable").astype(np.int32)
        self._vectors = vectors
        self._lists = np.vstack([ascending, ascending[:, ::-1]])
        self.n_scored = 0

    def best(
        self,
        query: np.ndarray,
        is_eligible: np.ndarray,
        score_ranges: Sequence[Sequence[int]],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top `k` eligible rows and their scores for each inclusive (min, max) score range.

        Each dimension is scanned in the direction given by the query's sign, and every row seen is fully scored.
        The threshold, the score of the last values read, is an upper bound for unseen rows. A range is complete
        once the threshold is strictly below its k-th score, since a lower row index would win a tie.
        """
        n_rows, n_dimensions = self._vectors.shape
        dimensions = np.flatnonzero(query) if query.any() else np.arange(1)
        list_indices = dimensions + n_dimensions * (query[dimensions] > 0)
        is_unseen = is_eligible.copy()
        scores = np.empty(n_rows, np.int64)
        top_rows = [np.empty(0, np.int64) for _ in score_ranges]
        cutoffs, depth = {
            range_idx: min_score
            for range_idx, (min_score, _) in enumerate(score_ranges)
        }, 0
        while cutoffs and is_unseen.any():
            scanned_rows = self._lists[
                list_indices, depth : max(depth, 1) * _DEPTH_GROWTH_FACTOR
            ]
            new_rows = np.flatnonzero(
                is_unseen & (np.bincount(scanned_rows.ravel(), minlength=n_rows) > 0)
            )
            is_unseen[new_rows] = False
            scores[new_rows] = new_scores = self._vectors[new_rows] @ query
            for range_idx, cutoff in cutoffs.items():
                candidates = np.append(
                    top_rows[range_idx],
                    new_rows[
                        (new_scores >= cutoff)
                        & (new_scores <= score_ranges[range_idx][1])
                    ],
                )
                top_rows[range_idx] = candidates[
                    np.lexsort((candidates, -scores[candidates]))[:k]
                ]
                if len(top_rows[range_idx]) == k:
                    cutoffs[range_idx] = scores[top_rows[range_idx][-1]]
            threshold = (
                self._vectors[scanned_rows[:, -1], dimensions] @ query[dimensions]
            )
            cutoffs = {
                range_idx: cutoff
                for range_idx, cutoff in cutoffs.items()
                if threshold >= cutoff
            }
            depth, self.n_scored = depth + scanned_rows.shape[1], self.n_scored + len(
                new_rows
            )
        return [(rows, scores[rows]) for rows in top_rows]
