"""Diffs two versions of a table, using range digests to avoid shuffling unchanged rows.

Key ranges form a tree. A range's digest is a sum of row hashes, so it is independent of row order and partitioning.
Leaf digests are compared in one pass, in which each task shuffles only its partial sums. A parent range has changed
if any of its leaves has. The probability that a digest collision hides a changed leaf is about 2 ** -64.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    isnull,
    lit,
    shiftleft,
    shiftright,
    size,
    struct,
    try_sum,
    when,
    xxhash64,
)

from sunledger.operators.rows import all_of, alias_columns
from sunledger.runtime import MAX_BROADCAST_KEYS, materialize

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"

# One level of the range tree. Maps non-null integer columns to the number of low-order bits that a range spans.
Level = Mapping[str, int]

_MAX_BITS_PER_LEVEL = 12


def build_range_levels(
    column: str, min_value: int, max_value: int, within: Sequence[str] = ()
) -> list[Level]:
    """Build tree levels that split a column's range down to single values, partitioned by the `within` columns."""
    bits = (max_value - min_value).bit_length()
    depth = max(-(-bits // _MAX_BITS_PER_LEVEL), 1)
    return [
        {**dict.fromkeys(within, 0), column: bits * height // depth}
        for height in reversed(range(depth))
    ]


def filter_to_changed_ranges(
    old: DataFrame,
    new: DataFrame,
    levels: Sequence[Level],
    max_ranges: int = MAX_BROADCAST_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Filter both versions to the key ranges in which any column differs.

    The ranges are broadcast to avoid a shuffle. If a level has more than `max_ranges`, they are rolled up to the
    parent level without rescanning the inputs. If no level is small enough, the inputs are returned unfiltered.
    """
    ranges = child_level = None
    for level in reversed(levels):
        changed_ranges = (
            _find_changed_ranges(old, new, level)
            if child_level is None
            else _get_parent_ranges(ranges, child_level, level)
        )
        ranges, n_ranges, bounds = _materialize_ranges(changed_ranges)
        child_level = level
        if not n_ranges:
            return old.limit(0), new.limit(0)
        if n_ranges <= max_ranges:
            return _within(old, level, ranges, bounds), _within(
                new, level, ranges, bounds
            )
    return old, new


def diff_rows(
    old: DataFrame, new: DataFrame, key: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per differing key, with its `change`, sorted `changed_columns` and full `old` and `new` rows.

    Keys must be unique and non-null. Comparison is null-safe, NaN equals NaN, and numbers compare by value.
    """
    before, after = (
        df.select(*key, struct("*").alias(name))
        for name, df in (("old", old), ("new", new))
    )
    names = [
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in sorted(compare_cols)
    ]
    changed_names = array_compact(array(*names))
    change_type = (
        when(isnull("old"), ADDED)
        .when(isnull("new"), REMOVED)
        .when(size(changed_names) > 0, CHANGED)
    )
    changes = (
        before.join(after, list(key), "full")
        .withColumn("change", change_type)
        .dropna(subset="change")
    )
    changed_columns = when(col("change") == CHANGED, changed_names).alias(
        "changed_columns"
    )
    return changes.select(*key, "change", changed_columns, "old", "new")


def _range_key(level: Level) -> dict[str, Column]:
    return {
        name: shiftright(col(name).cast("bigint"), bits) for name, bits in level.items()
    }


def _find_changed_ranges(old: DataFrame, new: DataFrame, level: Level) -> DataFrame:
    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        # Spark's hash skips nulls, so include null flags to distinguish (1, null) from (null, 1).
        row_hash = xxhash64(*old.columns, *map(isnull, old.columns))
        return df.select(
            *alias_columns(_range_key(level)),
            lit(sign).alias("_sign"),
            row_hash.alias("_hash"),
        )

    # Sum the high and low 32 bits of the hashes separately to avoid overflow.
    terms = [lit(1), shiftright("_hash", 32), shiftright(shiftleft("_hash", 32), 32)]
    digests_match = all_of(try_sum(col("_sign") * term).eqNullSafe(0) for term in terms)
    digests = (
        hash_rows(old, -1)
        .union(hash_rows(new, 1))
        .groupBy(*level)
        .agg(digests_match.alias("_agrees"))
    )
    return digests.filter(~col("_agrees")).drop("_agrees")


def _get_parent_ranges(
    ranges: DataFrame, level: Level, parent_level: Level
) -> DataFrame:
    """Return the distinct ranges at `parent_level` that contain the given ranges."""
    return ranges.select(
        *alias_columns(
            _range_key(
                {name: bits - level[name] for name, bits in parent_level.items()}
            )
        )
    ).distinct()


def _materialize_ranges(
    ranges: DataFrame,
) -> tuple[DataFrame, int, list[tuple[int, int]]]:
    """Materialize the ranges and return them with the count and per-column min/max observed during the write."""
    min_aggs = {f"first_{name}": F.min(name) for name in ranges.columns}
    max_aggs = {f"last_{name}": F.max(name) for name in ranges.columns}
    observation = Observation()
    materialized = materialize(
        ranges.observe(
            observation,
            count("*").alias("n_ranges"),
            *alias_columns(min_aggs | max_aggs),
        ),
        "ranges",
    )
    metrics = observation.get
    return (
        materialized,
        metrics["n_ranges"],
        [
            (metrics[min_name], metrics[max_name])
            for min_name, max_name in zip(min_aggs, max_aggs)
        ],
    )


def _within(
    df: DataFrame, level: Level, ranges: DataFrame, bounds: Sequence[Sequence[int]]
) -> DataFrame:
    """Filter rows to the given ranges. The outer bounds are pushed down for partition pruning and file skipping."""
    for (name, bits), (lower, upper) in zip(level.items(), bounds):
        df = df.filter(col(name).between(lower << bits, ((upper + 1) << bits) - 1))
    broadcast_ranges = broadcast(
        ranges.withColumnsRenamed({name: f"_range_{name}" for name in level})
    )
    return df.join(
        broadcast_ranges,
        [
            range_id == col(f"_range_{name}")
            for name, range_id in _range_key(level).items()
        ],
        "left_semi",
    )
