"""Byte-exact substring deduplication: remove every long substring that occurs more than once in a corpus.

The merged BWT of all shards (`interleave`) yields the intervals of suffixes with a long common prefix
of whole phrases. Any two equal substrings have their anchors in the same interval, so only the flanks
(the few bytes to the left and right of the common prefix) need to be compared within each interval.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    sequence,
    sha2,
    size,
    substr,
    unhex,
)

from sunledger.llm.batches import flatten_text_bytes, ranges, run_start_mask
from sunledger.llm.bwt import PhraseParser
from sunledger.llm.columns import text_or_empty
from sunledger.llm.interleave import Shard, ShardedIndex
from sunledger.llm.passages import SharedPassageFinder
from sunledger.llm.scratch import store
from sunledger.operators.rows import join_skewed_to_aggregate

_FLANKS_SCHEMA = "prefix binary, common int, shard long, left binary, right binary, anchors array<int>"

# For each anchor in a match, the substrings starting between `min_lead` and `max_lead` bytes
# before the anchor contain only repeated bytes.
_MATCHES_SCHEMA = "shard long, anchors array<int>, min_lead int, max_lead int"

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_SHARED_SPANS_SCHEMA = "shared array<struct<start: long, end: long>>"

_FLANKS_PER_BATCH = 30_000


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 400,
    shard_bytes: int = 16 << 20,
    max_task_interval: int = 10_000,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Returns one row per input row: `doc_id`, `n_bytes`, `removed` (merged byte ranges, end exclusive) and
    `kept` (the remaining bytes, which may be cut mid-character). All occurrences are removed, including
    the first. They may overlap or fall within one document, but never cross a document boundary.

    Null text is treated as empty. Text shorter than `min_length` is unchanged, and text larger than a shard
    is not split. Each row is a separate document regardless of id, so duplicate rows match each other.

    Setting `passage_words` adds a `shared` column: the merged byte ranges of passages of that many words
    that also occur in another document, ignoring spacing. It is computed from hashes of the input text
    and doesn't affect removal, so it also reports copied passages that are too short to be removed.

    `shard_bytes` and `max_task_interval` only affect partitioning. Intervals with more than
    `max_task_interval` suffixes are compared with a distributed aggregation instead of in a single task.
    """
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    index = ShardedIndex(texts, PhraseParser(min_length), shard_bytes)
    passages = (
        None
        if passage_words is None
        else SharedPassageFinder(passage_words, max(index.n_shards, 1))
    )
    # Run this first so that its shuffle files are freed before the merge passes fill the scratch space.
    passage_matches = passages and passages.answers(index)
    intervals = index.repeated_intervals()
    is_wide = col("block_width") > max_task_interval

    def get_flanks(runs: DataFrame) -> DataFrame:
        return index.per_shard(
            runs, partial(_extract_flanks, min_length), _FLANKS_SCHEMA
        )

    def compare_flanks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeats_in_task(batch, min_length)
            for batch in _rebatch_by_interval(batches)
        )

    matches = (
        get_flanks(intervals.filter(~is_wide))
        .repartition("prefix")
        .sortWithinPartitions("prefix")
    )
    matches = matches.mapInArrow(compare_flanks, _MATCHES_SCHEMA)
    if not intervals.filter(is_wide).isEmpty():
        matches = matches.union(
            _find_repeats_across_tasks(
                store(get_flanks(intervals.filter(is_wide)), "flanks"), min_length
            )
        )
    # Add an empty match for every shard so that shards without repeats still appear in the output.
    empty_matches = index.runs.select(
        "shard", array().cast("array<int>"), lit(0), lit(0)
    )
    matches = store(matches, "repeats").union(empty_matches)
    if passages is None:
        return index.per_shard(
            matches, partial(_remove_matched_bytes, min_length), _RESULT_SCHEMA
        )
    all_matches = matches.unionByName(passage_matches, allowMissingColumns=True)
    return index.per_shard(
        all_matches,
        partial(_remove_and_mark_passages, min_length, passages),
        f"{_RESULT_SCHEMA}, {_SHARED_SPANS_SCHEMA}",
    )


def _extract_flanks(
    min_length: int, shard: Shard, runs: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes on either side of each suffix's common prefix, grouping identical flanks into one row."""
    view = memoryview(flatten_text_bytes(shard.docs()["text"])[0])
    widths = runs["width"].to_numpy()
    suffixes = shard.transform().take(ranges(runs["first_row"].to_numpy(), widths))
    suffix_run_ids = np.repeat(np.arange(len(runs)), widths)
    anchor, max_lead, min_lead = (
        suffixes[name].to_numpy() for name in ("anchor", "max_lead", "min_lead")
    )
    bounds = [
        suffix_run_ids,
        anchor - max_lead,
        anchor,
        anchor + runs["common"].to_numpy()[suffix_run_ids],
        anchor - min_lead + min_length,
    ]
    bounds = np.stack(bounds, axis=1)[min_lead <= max_lead]
    for batch_start in range(0, len(bounds), _FLANKS_PER_BATCH):
        anchors_by_flanks = defaultdict(list)
        for run_id, start, prefix_start, prefix_end, end in bounds[
            batch_start : batch_start + _FLANKS_PER_BATCH
        ].tolist():
            anchors_by_flanks[
                run_id, bytes(view[start:prefix_start]), bytes(view[prefix_end:end])
            ].append(prefix_start)
        run_ids, left_flanks, right_flanks = zip(*anchors_by_flanks)
        batch = (
            runs.select(["prefix", "common", "shard"])
            .take(list(run_ids))
            .to_batches()[0]
        )
        batch = batch.append_column("left", pa.array(left_flanks)).append_column(
            "right", pa.array(right_flanks)
        )
        yield batch.append_column(
            "anchors", pa.array(anchors_by_flanks.values(), pa.list_(pa.int32()))
        )


def _rebatch_by_interval(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch flanks so that no interval is split across batches. The input must be sorted by prefix."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_start = pc.index(batch["prefix"], batch["prefix"][-1]).as_py()
        if last_start:
            yield batch.slice(0, last_start)
        pending = [batch.slice(last_start)]
    yield from pending


def _find_repeats_in_task(flanks: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Find matches in complete intervals by comparing, for each lead, that many left bytes and the remaining right bytes."""
    interval = flanks["prefix"].dictionary_encode().indices.to_numpy()
    left = _SortedFlanks(interval, pc.binary_reverse(flanks["left"]))
    right = _SortedFlanks(interval, flanks["right"])
    flank_bytes = min_length - flanks["common"].to_numpy()
    has_multiple_anchors = pc.list_value_length(flanks["anchors"]).to_numpy() > 1
    min_lead, max_lead = np.full((2, len(flanks)), -1, np.int32)
    for lead in range(left.lengths.max() + 1):
        rows = np.flatnonzero(
            (left.lengths >= lead) & (right.lengths >= flank_bytes - lead)
        )
        left_classes = left.classes(np.full(len(flanks), lead), rows)
        right_classes = right.classes(flank_bytes - lead, rows)
        _, group_ids, counts = np.unique(
            (left_classes << 32) + right_classes,
            return_inverse=True,
            return_counts=True,
        )
        repeated = rows[(counts[group_ids] > 1) | has_multiple_anchors[rows]]
        max_lead[repeated] = lead
        min_lead[repeated[min_lead[repeated] < 0]] = lead
    matches = {
        "shard": flanks["shard"],
        "anchors": flanks["anchors"],
        "min_lead": min_lead,
        "max_lead": max_lead,
    }
    return pa.record_batch(matches).filter(max_lead >= 0)


class _SortedFlanks:
    """Flanks sorted within each interval, with the longest common prefix (LCP) length of each adjacent pair."""

    def __init__(self, interval: np.ndarray, flanks: pa.Array) -> None:
        self.lengths = pc.binary_length(flanks).to_numpy()
        keys = pa.record_batch({"interval": interval, "flank": flanks})
        self._order = np.asarray(
            pc.sort_indices(keys, [("interval", "ascending"), ("flank", "ascending")]),
            np.intp,
        )
        self._place = np.argsort(self._order)
        padded = np.zeros((len(flanks), self.lengths.max() + 1), np.uint8)
        padded[np.arange(padded.shape[1]) < self.lengths[self._order, None]] = (
            flatten_text_bytes(flanks.take(self._order))[0]
        )
        mismatches = padded != np.roll(padded, 1, axis=0)
        mismatches[:, -1] = True
        self._shared = np.where(
            run_start_mask(interval[self._order]), -1, mismatches.argmax(axis=1)
        )

    def classes(self, n_bytes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return equivalence class ids for `rows`, grouping by interval and the first `n_bytes` bytes."""
        return np.cumsum(self._shared < n_bytes[self._order])[self._place[rows]]


def _find_repeats_across_tasks(flanks: DataFrame, min_length: int) -> DataFrame:
    """Find the same matches as `_find_repeats_in_task` for intervals of any size, by counting substring digests."""
    lead = col("lead")
    flank_bytes = min_length - col("common")
    substrings = flanks.withColumn(
        "lead", explode(sequence(flank_bytes - length("right"), length("left")))
    )
    left = substr("left", length("left") - lead + 1)
    right = substr("right", lit(1), flank_bytes - lead)
    digest = unhex(sha2(concat("prefix", left, right), 256))
    substrings = substrings.select("shard", "anchors", "lead", digest.alias("digest"))
    counts = substrings.groupBy("digest", "lead").agg(
        F.sum(size("anchors")).alias("count")
    )
    repeated = join_skewed_to_aggregate(
        substrings, counts.filter(col("count") > 1), ["digest", "lead"]
    )
    return repeated.groupBy("shard", "anchors").agg(
        F.min(lead).alias("min_lead"), F.max(lead).alias("max_lead")
    )


def _remove_matched_bytes(
    min_length: int, shard: Shard, finds: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's documents with the matched byte ranges removed."""
    docs = shard.docs()
    data, offsets = flatten_text_bytes(docs["text"])
    match_indices = pc.list_parent_indices(finds["anchors"]).to_numpy()
    anchors = pc.list_flatten(finds["anchors"]).to_numpy()
    starts = anchors.astype(np.int64) - finds["max_lead"].to_numpy()[match_indices]
    ends = (
        anchors.astype(np.int64)
        - finds["min_lead"].to_numpy()[match_indices]
        + min_length
    )
    starts, ends, removed = _merge_byte_ranges(starts, ends, offsets)

    span_offsets = removed.offsets.to_numpy()
    view = memoryview(data)
    deduplicated = []
    for i in range(len(docs)):
        doc_spans = slice(span_offsets[i], span_offsets[i + 1])
        gaps = zip([offsets[i], *ends[doc_spans]], [*starts[doc_spans], offsets[i + 1]])
        deduplicated.append(b"".join(view[start:end] for start, end in gaps))
    yield pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": removed,
            "kept": deduplicated,
        }
    )


def _remove_and_mark_passages(
    min_length: int, passages: SharedPassageFinder, shard: Shard, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Remove matched bytes and add the `shared` spans. `rows` contains the shard's substring and passage matches."""
    texts = shard.docs()["text"]
    is_passage_match = pc.field("anchors").is_null()
    *_, shared = _merge_byte_ranges(
        *passages.locate(texts, rows.filter(is_passage_match)),
        flatten_text_bytes(texts)[1],
    )
    for docs in _remove_matched_bytes(
        min_length, shard, rows.filter(~is_passage_match)
    ):
        yield docs.append_column("shared", shared)


def _merge_byte_ranges(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Merge overlapping or adjacent ranges. Return shard-relative starts and ends, and document-relative span lists."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = run_start_mask(doc_indices) | (starts > np.roll(ends, 1))
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indices = doc_indices[is_span_start]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return (
        starts,
        ends,
        pa.ListArray.from_arrays(
            np.searchsorted(doc_indices, np.arange(len(offsets))), spans
        ),
    )
