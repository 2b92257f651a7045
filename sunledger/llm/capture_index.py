"""Merge the sorted capture runs of many archives into one index ordered by URL key and time.

Boundaries sampled from the runs split the key space into range partitions of bounded size. Each range's task
merges its slice of every run with a loser tree, so captures are never re-sorted by key.
Each boundary is a full index key, so the captures of a frequently fetched URL are spread across many ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from sunledger.llm.batches import positions_within_runs, run_start_mask
from sunledger.llm.scratch import store
from sunledger.llm.warc import INDEX_ORDER
from sunledger.runtime import broadcast_if_small

T = TypeVar("T")

# Limits on the broadcast range boundaries and the sample they come from. Past these limits, ranges get larger.
MAX_RANGES = 1 << 16
MAX_SAMPLE_BYTES = 64 << 20

_SAMPLES_PER_RANGE = 4


def merge_runs(runs: DataFrame, range_size: int = 4096) -> DataFrame:
    """Merge the output of `read_capture_runs` into a global order given by (`range_no`, `position`).

    `capture_no` numbers the captures of each URL key from 1, oldest first, with timestamp ties broken
    by record id. `range_size` only affects partitioning.
    """
    runs = store(runs, "capture-runs")
    range_bounds = runs.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(runs, range_size)
    )

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            range_ids = [bisect_right(range_bounds.value, key) for key in _keys(batch)]
            yield batch.append_column("range_no", pa.array(range_ids, pa.int32()))

    bucketed = runs.mapInArrow(
        assign_ranges, StructType([*runs.schema]).add("range_no", "integer")
    )
    extra_fields = StructType.fromDDL("position long, capture_no long, at_edge boolean")
    merged = bucketed.groupBy("range_no").applyInArrow(
        _merge_range, StructType([*bucketed.schema, *extra_fields])
    )
    merged = store(merged.drop("run_position"), "capture-index")

    # Only the first and last URLs of a range can have captures in another range.
    boundary_counts = merged.filter("at_edge").groupBy("url_key", "range_no").count()
    offset = F.sum("count").over(
        Window.partitionBy("url_key").orderBy("range_no")
    ) - col("count")
    boundary_counts = broadcast_if_small(
        store(
            boundary_counts.select("url_key", "range_no", offset.alias("earlier")),
            "range-edges",
        )
    )
    numbered = merged.join(boundary_counts, ["url_key", "range_no"], "left")
    numbered = numbered.withColumn(
        "capture_no", col("capture_no") + coalesce("earlier", lit(0))
    )
    return numbered.drop("earlier", "at_edge")


def loser_tree_merge(runs: Sequence[Iterator[T]]) -> Iterator[T]:
    """Merge sorted runs, with one comparison per level of a tournament tree for each item (Knuth, 5.4.1).

    Each internal node stores the run that lost the comparison at that node. After the winning run yields
    an item, only the comparisons on its leaf-to-root path are repeated.
    """
    n_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def has_smaller_head(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )
    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = winner + n_runs
        while node := node // 2:
            if has_smaller_head(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _keys(captures: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    return zip(
        *(
            captures[column].to_numpy(zero_copy_only=False).tolist()
            for column in INDEX_ORDER
        )
    )


def _sample_range_bounds(runs: DataFrame, range_size: int) -> list[tuple]:
    """Return evenly spaced keys from a sorted hash-based sample, for use as range boundaries."""
    modulus = (
        max(range_size, runs.count() // MAX_RANGES, _SAMPLES_PER_RANGE)
        // _SAMPLES_PER_RANGE
    )
    row_hash = xxhash64("record_id", "offset")
    sample = (
        runs.filter(pmod(row_hash, lit(modulus)) == 0)
        .orderBy(row_hash)
        .limit(MAX_RANGES * _SAMPLES_PER_RANGE)
    )
    sample = sample.withColumn(
        "bytes", F.sum(octet_length("url_key")).over(Window.orderBy(row_hash))
    )
    sample = sample.filter(col("bytes") <= MAX_SAMPLE_BYTES)
    return sorted(_keys(sample.select(*INDEX_ORDER).toArrow()))[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _merge_range(captures: pa.Table) -> pa.Table:
    # A shuffle does not preserve row order, so first restore the order within each run's slice.
    captures = captures.sort_by([("file", "ascending"), ("run_position", "ascending")])
    entries = [(*key, row) for row, key in enumerate(_keys(captures))]
    bounds = [
        *np.flatnonzero(run_start_mask(captures["file"].to_numpy())),
        len(captures),
    ]
    run_slices = [iter(entries[start:end]) for start, end in zip(bounds, bounds[1:])]
    merged = captures.take([entry[-1] for entry in loser_tree_merge(run_slices)])
    urls = merged["url_key"].to_numpy()
    return (
        merged.append_column("position", pa.array(np.arange(len(merged))))
        .append_column("capture_no", pa.array(positions_within_runs(urls) + 1))
        .append_column("at_edge", pa.array((urls == urls[0]) | (urls == urls[-1])))
    )
