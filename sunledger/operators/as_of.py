"""As-of (point-in-time) joins: match each row to the version of its key in effect at the row's time.

Both inputs are first reduced to one timeline of distinct times per key, along which the latest version time is
forward-filled. Long timelines are split into slices, so a hot key is never processed by a single task. The input
rows are never sorted or matched to more than one version: they go through a single equi-join.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, struct, when

from sunledger.operators.ordered import SLICE_ROWS, SlicedGroups
from sunledger.operators.rows import (
    first_per_key,
    join_skewed_to_aggregate,
    all_not_null,
    union_all,
)
from sunledger.runtime import materialize
from sunledger.schemas import validate_names

# The sides searched for each direction. If two versions are equally close, the first side listed takes precedence.
_SIDES = {
    "backward": ["_before"],
    "forward": ["_after"],
    "nearest": ["_before", "_after"],
}
_SCANS = {"_before": (F.max, asc), "_after": (F.min, desc)}


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    by: Sequence[str],
    on: str,
    ties: Sequence[str] = (),
    direction: str = "backward",
    allow_exact_matches: bool = True,
    tolerance: float | datetime.timedelta | None = None,
    name: str = "version",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the matching version's non-key columns to each row as the struct `name`, or null if there is no match.

    All rows are preserved, including duplicates. The matching version has the same `by` columns and the closest
    `on`, which must be a number, date or timestamp of the same type on both sides. Nulls in these columns never
    match. `df` is scanned twice, the first time for these columns only.

    Args:
        ties: Tie-breaker columns for versions with the same key and time. The greatest values take precedence,
            and the other columns break any remaining ties.
        direction: `backward` for the latest version at or before the row's time, `forward` for the earliest at or
            after it, or `nearest` for the closer of the two, preferring the earlier on a tie.
        allow_exact_matches: Whether a version at exactly the row's time can match.
        tolerance: The maximum distance in `on` between a row and its version.
    """
    validate_names("direction", [direction], _SIDES)
    if not by or name in df.columns:
        raise ValueError(
            f"an as-of join needs a key, and rows that have no column {name!r} yet"
        )
    join_keys = [*by, on]
    packed = versions.filter(all_not_null(join_keys)).select(
        *join_keys, struct(*versions.drop(*by).columns).alias(name)
    )
    tie_breakers = [col(name)[column].desc() for column in ties]
    deduped_versions = materialize(
        first_per_key(packed, join_keys, *tie_breakers, desc(name)), "versions"
    )

    lookup_times = df.filter(all_not_null(join_keys)).select(
        *join_keys, lit(True).alias("_is_asked")
    )
    version_times = deduped_versions.select(*join_keys, col(on).alias("_offered"))
    marker_aggs = [F.max(marker).alias(marker) for marker in ("_is_asked", "_offered")]
    timeline = materialize(
        union_all([lookup_times, version_times]).groupBy(*join_keys).agg(*marker_aggs),
        "timeline",
    )

    candidates = _with_candidate_times(
        timeline, by, on, _SIDES[direction], allow_exact_matches, slice_rows
    ).filter("_is_asked")
    matches = candidates.select(
        *by,
        col(on).alias("_asked"),
        _closest_candidate_time(on, _SIDES[direction], tolerance).alias(on),
    )
    matched_versions = matches.join(deduped_versions, join_keys).select(
        *by, col("_asked").alias(on), name
    )
    return join_skewed_to_aggregate(df, matched_versions, join_keys, "left").select(
        *df.columns, name
    )


def _with_candidate_times(
    timeline: DataFrame,
    by: Sequence[str],
    on: str,
    sides: Sequence[str],
    allow_exact_matches: bool,
    slice_rows: int,
) -> DataFrame:
    """Add the closest version time (`_offered`) on each side, from the row's slice or else the key's other slices."""
    sliced = SlicedGroups(timeline, by, [on], slice_rows)
    df = sliced.rows
    summaries = sliced.cut_rows.groupBy(*sliced.key).agg(
        *[_SCANS[side][0]("_offered").alias(side) for side in sides]
    )
    for side in sides:
        agg_func, sort_order = _SCANS[side]
        slice_window = Window.partitionBy(*sliced.key).orderBy(sort_order(on))
        slice_window = slice_window.rowsBetween(
            Window.unboundedPreceding, 0 if allow_exact_matches else -1
        )
        cross_slice_window = (
            Window.partitionBy(*by)
            .orderBy(sort_order(sliced.key[-1]))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        df = df.withColumn(f"{side}_in_slice", agg_func("_offered").over(slice_window))
        summaries = summaries.withColumn(side, agg_func(side).over(cross_slice_window))
    return sliced.carry(df, summaries).withColumns(
        {side: coalesce(f"{side}_in_slice", side) for side in sides}
    )


def _closest_candidate_time(
    on: str, sides: Sequence[str], tolerance: float | datetime.timedelta | None
) -> Column:
    def distance(version_time: Column) -> Column:
        return F.abs(version_time - col(on))

    closest, *others = map(col, sides)
    for other in others:
        closest = when(
            closest.isNull() | (distance(other) < distance(closest)), other
        ).otherwise(closest)
    return (
        closest
        if tolerance is None
        else when(distance(closest) <= lit(tolerance), closest)
    )
