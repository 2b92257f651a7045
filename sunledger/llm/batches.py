"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES_PER_ROW = 256


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that end with the row whose non-null `text` reaches the size."""
    held, room = [], max_bytes
    for batch in batches:
        while len(batch):
            sizes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
                + _BYTES_PER_ROW
            )
            taken = min(int(np.searchsorted(sizes, room)) + 1, len(batch))
            held.append(batch.slice(0, taken))
            batch = batch.slice(taken)
            room = room - sizes[taken - 1]
            if room <= 0:
                full = pa.concat_batches(held)
                held = []
                room = max_bytes
                yield full
    if held:
        yield pa.concat_batches(held)
    # The worker outlives its task, and would keep the freed memory from whatever runs next.
    pa.default_memory_pool().release_unused()


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the offsets at which each starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of a contiguous array, cut at the given byte offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def tokenize_with_end_markers(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each text's words with A to Z in lower case, then one empty string for its end; and the texts' offsets."""
    space = pa.scalar(" ", texts.type)
    nothing = pa.scalar("", texts.type)
    closed = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(texts, space, nothing)
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(closed))
    return tokens.flatten(), tokens.offsets.to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """A mask of the positions that differ from their predecessor in any key. The first one does."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return starts


def positions_within_runs(keys: np.ndarray) -> np.ndarray:
    """Each position's number, from 0, within its run of equal keys."""
    positions = np.arange(len(keys))
    return positions - np.maximum.accumulate(positions * run_start_mask(keys))
