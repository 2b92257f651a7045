"""Find pairs of words at edit distance one within a single tile.

Words of equal length are stored as rows of a code point matrix. An edit adds at most one letter and removes at
most one, so the words' letter count vectors are within an L1 distance of two. A k-d tree finds the candidate
vectors, and the letter order is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sunledger.llm.batches import lengths_to_offsets, ranges
from sunledger.llm.kd_tree import MAX_COUNT, KdTree

N_AXES = 96

_LEAF_SIZE = 48
_LETTERS_PER_CHUNK = 1 << 22


def to_code_points(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more words of equal length to a matrix of code points."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").reshape(
        len(words), -1
    )


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Return a letter count vector per word, with one axis for each of a to z and each Latin-1 letter.

    Other characters share those axes, and counts are capped at `MAX_COUNT`. Neither can increase a distance.
    """
    axes = (
        np.where(words < 128, words % 32, 32 + words % 64)
        + N_AXES * np.arange(len(words))[:, None]
    )
    counts = np.bincount(axes.ravel(), minlength=N_AXES * len(words))
    return (
        counts.clip(max=MAX_COUNT, out=counts)
        .astype(np.uint8)
        .reshape(len(words), N_AXES)
    )


def letter_difference_bounds(query_length: int, word_length: int) -> tuple[int, int]:
    """Return the most extra and missing letters a query can have relative to a match of equal length or one shorter."""
    return 1, int(query_length == word_length)


class WordIndex:
    """Index of distinct words of equal length. Anagrams map to the same point in its k-d tree."""

    def __init__(self, words: np.ndarray) -> None:
        self._words = words
        self._points, self._point_of = _distinct_rows(letter_counts(words))
        self._tree = KdTree(self._points, _LEAF_SIZE)

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, word) indices where one substitution or deletion turns the query into the word.

        A single edit leaves either the first or the second half of a word intact. A query is therefore compared
        only with the words that share a half with it, rather than with all anagrams at a point within range.
        """
        length = self._words.shape[1]
        half = self._words.shape[1] // 2
        prefix_index = _HalfWordIndex(
            self._words[:, :half], queries[:, :half], self._point_of
        )
        suffix_index = _HalfWordIndex(
            self._words[:, half:], queries[:, half - length :], self._point_of
        )
        for query_rows, points in self._points_in_range(queries):
            for half_index in (prefix_index, suffix_index):
                for query_idx, word_idx in half_index.sharing(
                    query_rows, points, _LETTERS_PER_CHUNK // length + 1
                ):
                    is_match = _is_one_edit_apart(
                        queries[query_idx], self._words[word_idx]
                    )
                    if half_index is suffix_index:
                        is_match &= (
                            prefix_index.of_query[query_idx]
                            != prefix_index.of_word[word_idx]
                        )
                    yield query_idx[is_match], word_idx[is_match]

    def _points_in_range(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each leaf, the (query, point) indices whose letter counts are within one edit."""
        probes, probe_ids = _distinct_rows(letter_counts(queries))
        queries_by_probe = np.argsort(probe_ids, kind="stable")
        sizes = np.bincount(probe_ids)
        starts = lengths_to_offsets(sizes)
        used_axes = probes.any(axis=0) | self._points.any(axis=0)
        probe_vecs, point_vecs = (
            np.ascontiguousarray(counts[:, used_axes], np.float32)
            for counts in (probes, self._points)
        )
        probe_sq_norms = (probe_vecs * probe_vecs).sum(axis=1)
        point_sq_norms = (point_vecs * point_vecs).sum(axis=1)
        bounds = letter_difference_bounds(queries.shape[1], self._words.shape[1])
        for leaf, leaf_probes, _ in self._tree.reach(probes, *bounds):
            leaf_points = self._tree.leaves[leaf]
            # An edit changes each count by at most one, so the L1 distance equals the squared L2 distance.
            distance = (
                probe_sq_norms[leaf_probes, None]
                + point_sq_norms[leaf_points]
                - 2 * (probe_vecs[leaf_probes] @ point_vecs[leaf_points].T)
            )
            probe_idx, point_idx = np.nonzero(distance <= sum(bounds))
            probe_idx = leaf_probes[probe_idx]
            yield queries_by_probe[
                ranges(starts[probe_idx], sizes[probe_idx])
            ], np.repeat(leaf_points[point_idx], sizes[probe_idx])


class _HalfWordIndex:
    """Looks up the words at a k-d tree point that share a half (prefix or suffix) with a query."""

    def __init__(
        self, word_halves: np.ndarray, query_halves: np.ndarray, point_ids: np.ndarray
    ) -> None:
        half_ids = _distinct_rows(np.vstack([word_halves, query_halves]))[1]
        self.of_word, self.of_query = np.split(half_ids, [len(word_halves)])
        keys = point_ids << 32 | self.of_word
        self._words = np.argsort(keys)
        self._keys = keys[self._words]

    def sharing(
        self, query_rows: np.ndarray, points: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = points << 32 | self.of_query[query_rows]
        starts = np.searchsorted(self._keys, keys)
        matched = np.flatnonzero(self._keys.take(starts, mode="clip") == keys)
        query_rows = query_rows[matched]
        starts = starts[matched]
        sizes = np.searchsorted(self._keys, keys[matched], "right") - starts
        boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // batch_size)) + 1
        for batch in np.split(np.arange(len(sizes)), boundaries) if len(sizes) else ():
            yield np.repeat(query_rows[batch], sizes[batch]), self._words[
                ranges(starts[batch], sizes[batch])
            ]


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and the index of each input row among them."""
    if not matrix.shape[1]:
        return matrix[:1], np.zeros(len(matrix), np.int64)
    as_bytes = np.ascontiguousarray(matrix).view(f"V{matrix[0].nbytes}").ravel()
    _, first_indices, inverse = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    return matrix[first_indices], inverse


def _is_one_edit_apart(queries: np.ndarray, words: np.ndarray) -> np.ndarray:
    mismatches = queries[:, : words.shape[1]] != words
    if queries.shape == words.shape:
        return mismatches.sum(axis=1) == 1
    # Deletion: from the first mismatch on, the word must equal the query shifted left by one letter.
    return ~(
        np.logical_or.accumulate(mismatches, axis=1) & (queries[:, 1:] != words)
    ).any(axis=1)
