"""Find passages of a given word count that occur in multiple texts, regardless of their byte length.

Each sliding window of that many words gets a 64-bit hash, and a second hash assigns it to a bin. Each shard
shuffles its distinct hashes to their bins, which return one bit per hash: whether another shard also has it.
However often a passage occurs, its bin receives it at most once per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from sunledger.llm.batches import (
    to_binary_array,
    flatten_text_bytes,
    ranges,
    run_start_mask,
)
from sunledger.llm.interleave import Shard, ShardedIndex
from sunledger.llm.scratch import store

_HASHES_SCHEMA = "shard long, bin int, hashes binary"
_SHARED_FLAGS_SCHEMA = "shard long, bin int, n_hashes long, is_elsewhere binary"

_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64((1 << 32) - 1)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class SharedPassageFinder:
    """Finds windows of `n_words` words that occur in two or more texts. `n_bins` only affects partitioning."""

    n_words: int
    n_bins: int

    def __post_init__(self) -> None:
        if self.n_words < 2:
            raise ValueError(f"a passage has at least two words, not {self.n_words}")

    def answers(self, index: ShardedIndex) -> DataFrame:
        """Return a bitmap for each shard and bin, flagging the hashes that also occur in another shard."""
        hashes = index.per_shard(
            index.runs, self._deal, _HASHES_SCHEMA
        ).repartitionById(self.n_bins, "bin")
        return store(
            hashes.groupBy("bin").applyInArrow(
                _flag_shared_hashes, _SHARED_FLAGS_SCHEMA
            ),
            "passages",
        )

    def locate(
        self, texts: pa.Array, shared_flags: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of a shard's shared windows, given its rows from `answers`."""
        words = _TokenizedTexts(texts)
        shared_flags = shared_flags.sort_by("bin")
        window_starts, group_starts = self._windows(words)[:2]
        bitmaps, offsets = flatten_text_bytes(
            shared_flags["is_elsewhere"].combine_chunks()
        )
        in_other_shard = np.unpackbits(bitmaps).view(bool)[
            ranges(8 * offsets[:-1], shared_flags["n_hashes"].to_numpy())
        ]
        text_idx = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(words.offsets)
        )[window_starts]
        counts = np.diff(group_starts, append=len(window_starts))
        window_starts = np.sort(
            window_starts[
                np.repeat(
                    in_other_shard
                    | (text_idx[group_starts] != text_idx[group_starts + counts - 1]),
                    counts,
                )
            ]
        )
        return words.starts[window_starts], words.ends[window_starts + self.n_words - 1]

    def _deal(self, shard: Shard, _: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield a shard's distinct window hashes, with one row per bin."""
        hashes, bins = self._windows(_TokenizedTexts(shard.docs()["text"]))[2:]
        bin_starts = np.flatnonzero(run_start_mask(bins))
        hashes = to_binary_array(hashes, 8 * np.append(bin_starts, len(hashes)))
        yield pa.record_batch(
            {
                "shard": np.full(len(bin_starts), shard.number),
                "bin": bins[bin_starts],
                "hashes": hashes,
            }
        )

    def _windows(self, words: _TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Hash all windows and group them by hash, in ascending bin order.

        Returns each window's first word index in grouped order, then each group's start offset, hash and bin.
        """
        window_starts = ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - self.n_words + 1, 0)
        )
        hashes, width = words.hashes, 1
        while width < self.n_words - 1:
            step = min(width, self.n_words - 1 - width)
            hashes = _combine_hashes(hashes[:-step], hashes[step:])
            width = width + step
        hashes, slots = (
            _combine_hashes(hashes[:-1], hashes[1:])[window_starts],
            _combine_hashes(hashes[1:], hashes[:-1])[window_starts],
        )
        order, group_starts, hashes, slots = _group(hashes, slots >> _HALF_BITS)
        return (
            window_starts[order],
            group_starts,
            hashes,
            ((slots * self.n_bins) >> _HALF_BITS).astype(np.int32),
        )


class _TokenizedTexts:
    """Texts split on whitespace: per-word byte `starts`, `ends` and `hashes`, and each text's `offsets` into them."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flatten_text_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.append(run_start_mask(in_word), True)
        is_boundary[offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1

        # Words of up to 16 bytes are hashed as two integers with vectorized operations. Only longer ones need a call each.
        grams = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=1)
        lengths = ends - starts
        self.hashes = lengths.astype(np.uint64)
        for byte_offset in (0, 8):
            chunk = grams[starts + byte_offset] & _BYTE_PREFIX_MASKS.take(
                lengths - byte_offset, mode="clip"
            )
            self.hashes = _combine_hashes(self.hashes, chunk)
        view = memoryview(data)
        long_words = np.flatnonzero(lengths > 16)
        spans = zip(starts[long_words].tolist(), ends[long_words].tolist())
        self.hashes[long_words] = np.fromiter(
            (xxh3_64_intdigest(view[start:end]) for start, end in spans), np.uint64
        )
        self.starts = starts.astype(np.int32)
        self.ends = ends.astype(np.int32)
        self.offsets = np.searchsorted(starts, offsets)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each pair of elements."""
    mixed = left * _HASH_MULTIPLIERS[0] + right
    for multiplier in _HASH_MULTIPLIERS:
        mixed ^= mixed >> _HALF_BITS
        mixed *= multiplier
    return mixed


def _group(hashes: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group by 32-bit slot and hash, returning the stable sort order and each group's start offset, hash and slot.

    Sorting values is many times faster than argsort, so each sort key packs the original index into its low 32 bits.
    """
    keys = np.sort((slots << _HALF_BITS) | np.arange(len(slots), dtype=np.uint64))
    order = (keys & _LOW_HALF_MASK).view(np.int64)
    slots = keys >> _HALF_BITS
    hashes = hashes[order]
    is_slot_start = run_start_mask(slots)
    ties = np.flatnonzero(~(is_slot_start & np.roll(is_slot_start, -1)))
    sorted_ties = ties[np.lexsort((hashes[ties], slots[ties]))]
    order[ties], hashes[ties] = order[sorted_ties], hashes[sorted_ties]
    group_starts = np.flatnonzero(is_slot_start | run_start_mask(hashes))
    return order, group_starts, hashes[group_starts], slots[group_starts]


def _flag_shared_hashes(sent: pa.Table) -> pa.Table:
    """Return a bitmap for each shard in one bin, flagging the hashes that also occur in another shard."""
    data, offsets = flatten_text_bytes(sent["hashes"].combine_chunks())
    hashes, offsets = data.view(np.uint64), offsets // 8
    order, group_starts = _group(hashes, hashes >> _HALF_BITS)[:2]
    counts = np.diff(group_starts, append=len(order))
    in_other_shard = np.empty(len(order), bool)
    in_other_shard[order] = np.repeat(counts > 1, counts)
    bitmaps = [
        np.packbits(shard_flags).tobytes()
        for shard_flags in np.split(in_other_shard, offsets[1:-1])
    ]
    return pa.table(
        {
            "shard": sent["shard"],
            "bin": sent["bin"],
            "n_hashes": np.diff(offsets),
            "is_elsewhere": bitmaps,
        }
    )
