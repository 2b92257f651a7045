"""Phrase-level Burrows-Wheeler transform (BWT) of one shard of texts.

Texts are split at content-defined anchors that depend only on nearby bytes (minimizers; Roberts et al.,
2004), so every occurrence of a passage is split identically. The hashes of the phrases between anchors
are the BWT symbols. This makes the transform about 60 times shorter than the text, and reduces a common
prefix of hundreds of bytes to a few symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from sunledger.llm.batches import flatten_text_bytes, ranges, run_start_mask

# Sentinel after a text's last phrase. No phrase hashes to it, so common prefixes never cross text boundaries.
END_OF_TEXT = 0

_GRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 32) - 1)
_STARTS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class PhraseParser:
    """Splits texts into phrases so that every repeated substring of `min_length` bytes is detectable.

    A position's anchor is the location of the smallest 8-byte hash in the window of `span` positions that
    starts there. Identical substrings therefore have anchors at the same relative offsets, followed by
    at least `sure_bytes` bytes of identical phrases.
    """

    min_length: int

    def __post_init__(self) -> None:
        if not 2 * _GRAM_BYTES <= self.min_length <= 4096:
            raise ValueError(
                f"min_length must be from {2 * _GRAM_BYTES} to 4096, not {self.min_length}"
            )

    @property
    def span(self) -> int:
        return (self.min_length - _GRAM_BYTES) // 3

    @property
    def sure_bytes(self) -> int:
        return self.min_length - _GRAM_BYTES - 2 * (self.span - 1)

    def anchors(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's anchors and the start of the first window that selects each one.

        The text must be at least `min_length` bytes long.
        """
        ngrams = np.ndarray(len(text) - _GRAM_BYTES + 1, "<u8", text, strides=1)
        anchors, first_windows = [], []
        for offset in range(0, len(ngrams) - self.span + 1, _STARTS_PER_CHUNK):
            keys = (
                ngrams[offset : offset + _STARTS_PER_CHUNK + self.span - 1]
                * _HASH_MULTIPLIER
            ) & ~_POSITION_MASK
            keys |= np.arange(offset, offset + len(keys), dtype=np.uint64)
            window_size = 1
            while window_size < self.span:
                step = min(window_size, self.span - window_size)
                keys = np.minimum(keys[:-step], keys[step:])
                window_size = window_size + step
            run_starts = np.flatnonzero(run_start_mask(keys))
            anchors.append((keys[run_starts] & _POSITION_MASK).astype(np.int64))
            first_windows.append(run_starts + offset)
        anchors = np.concatenate(anchors)
        first_windows = np.concatenate(first_windows)
        is_new_anchor = run_start_mask(anchors)
        return anchors[is_new_anchor], first_windows[is_new_anchor]


def transform(texts: pa.Array, parser: PhraseParser) -> pa.Table:
    """Compute the BWT as a table with one row per anchor, sorted by the suffix starting at that anchor.

    `symbol` is the BWT symbol (the phrase preceding the suffix) and `length` is that phrase's size in bytes.
    `longer` is the row of the suffix starting with that phrase (the last-to-first, or LF, mapping). `anchor`
    is the suffix's byte offset in the shard. Substrings of `min_length` bytes that map to the anchor start
    between `min_lead` and `max_lead` bytes before it; near the end of a text this range may be empty.
    """
    data, offsets = flatten_text_bytes(texts)
    anchor_blocks = [np.empty((4, 0), np.int64)]
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start >= parser.min_length:
            anchors, first_windows = parser.anchors(data[start:end])
            last_windows = np.minimum(
                np.append(first_windows[1:] - 1, end - start),
                end - start - parser.min_length,
            )
            lengths = np.append(anchors[1:] - anchors[:-1], 0)
            anchor_blocks.append(
                np.array(
                    [
                        anchors + start,
                        lengths,
                        anchors - first_windows,
                        anchors - last_windows,
                    ]
                )
            )
    anchors, lengths, max_leads, min_leads = np.concatenate(anchor_blocks, axis=1)

    view = memoryview(data)
    phrases = zip(anchors.tolist(), (anchors + lengths).tolist())
    symbols = np.fromiter(
        (xxh3_64_intdigest(view[start:end]) | 1 for start, end in phrases),
        np.uint64,
        len(anchors),
    )
    symbols[lengths == 0] = END_OF_TEXT
    suffix_ranks = _compute_suffix_ranks(symbols)
    suffix_array = np.argsort(suffix_ranks)
    return pa.table(
        {
            "symbol": symbols[suffix_array - 1],
            "length": lengths[suffix_array - 1].astype(np.int16),
            "longer": suffix_ranks[suffix_array - 1].astype(np.int32),
            "anchor": anchors[suffix_array].astype(np.int32),
            "max_lead": max_leads[suffix_array].astype(np.int16),
            "min_lead": min_leads[suffix_array].astype(np.int16),
        }
    )


def backward_step(
    bwt: pa.Table, start_rows: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the rows of each BWT interval by symbol, excluding rows at the start of a text.

    Returns each group's interval index, first row and width. The LF mapping preserves the order of rows
    with the same symbol, so each group maps to a contiguous interval starting at `longer` of its first row.
    """
    symbols = bwt["symbol"].to_numpy()
    row_indices = ranges(start_rows, widths)
    interval_ids = np.repeat(np.arange(len(widths)), widths)
    has_preceding_phrase = symbols[row_indices] != END_OF_TEXT
    row_indices = row_indices[has_preceding_phrase]
    interval_ids = interval_ids[has_preceding_phrase]
    lf_order = np.argsort(bwt["longer"].to_numpy()[row_indices])
    row_indices = row_indices[lf_order]
    interval_ids = interval_ids[lf_order]
    group_starts = np.flatnonzero(run_start_mask(symbols[row_indices], interval_ids))
    return (
        interval_ids[group_starts],
        row_indices[group_starts],
        np.diff(group_starts, append=len(row_indices)),
    )


def _compute_suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Compute the sorted rank of each suffix by prefix doubling. End-of-text sentinels sort in text order."""
    is_end = symbols == END_OF_TEXT
    keys = np.where(
        is_end,
        np.cumsum(is_end),
        np.unique(symbols, return_inverse=True)[1] + is_end.sum(),
    )
    prefix_length = 1
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        if len(unique_keys) == len(ranks):
            return ranks
        keys = ranks * len(ranks) + np.roll(ranks, -prefix_length)
        prefix_length = 2 * prefix_length
