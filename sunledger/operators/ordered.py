"""Exact ranking and run detection for skewed groups that may be too large for one task.

A window function processes each group in a single task. Here, large groups are range-partitioned into
slices, the window runs per slice, and one summary row per slice propagates results across slice boundaries.
Split points are sampled by hash, so they follow the data distribution and are deterministic across retries.
They only affect parallelism, not the result. Rows with a null group column are dropped, and the order
columns must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sunledger.operators.rows import join_skewed_to_aggregate, all_not_null

# Target rows per slice. In a large table, `MAX_SPLIT_POINTS` makes slices larger.
SLICE_ROWS = 10_000

# Bounds both broadcast tables: the split points, and at most twice as many slice summaries.
MAX_SPLIT_POINTS = 4095

_SLICE = "_slice"


class SlicedGroups:
    """Splits each group of a DataFrame into slices of about `slice_rows` consecutive rows.

    Attributes:
        rows: All rows, tagged with their slice number.
        cut_rows: Only the rows of groups that have a split point.
        within_slice: The window over the rows of one slice.
        across_slices: The window over a group's slice summaries.
    """

    def __init__(
        self,
        df: DataFrame,
        group_columns: Sequence[str],
        order: Sequence[str],
        slice_rows: int = SLICE_ROWS,
    ):
        df, sort_key = df.filter(all_not_null(group_columns)), struct(*order)
        hashed_df = df.select(
            *group_columns,
            sort_key.alias("_cut"),
            xxhash64(*group_columns, *order).alias("_draw"),
        )
        split_points_df = broadcast(
            hashed_df.filter(pmod("_draw", lit(slice_rows)) == 0)
            .orderBy("_draw", *group_columns, "_cut")
            .limit(MAX_SPLIT_POINTS)
            .groupBy(*group_columns)
            .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        )
        slice_no = when(col("_cuts").isNull(), 0).otherwise(
            _bisect_right(col("_cuts"), sort_key)
        )
        self.rows, self.cut_rows = (
            df.join(split_points_df, list(group_columns), how)
            .withColumn(_SLICE, slice_no)
            .drop("_cuts")
            for how in ("left", "inner")
        )
        self.key = [*group_columns, _SLICE]
        self.within_slice = Window.partitionBy(*self.key).orderBy(*order)
        self.across_slices = Window.partitionBy(*group_columns).orderBy(_SLICE)

    def carry(self, df: DataFrame, summaries_df: DataFrame) -> DataFrame:
        """Join each row to its slice summary, which is null for groups without split points."""
        return df.join(broadcast(summaries_df), self.key, "left").drop(_SLICE)


def _bisect_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than or equal to `value`, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(MAX_SPLIT_POINTS.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(sorted_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )


def with_row_number(
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add `position`, the 1-based row number within each group."""
    sliced = SlicedGroups(df, group_columns, order, slice_rows)
    slice_sizes_df = sliced.cut_rows.groupBy(*sliced.key).count()
    offsets_df = slice_sizes_df.select(
        *sliced.key,
        (F.sum("count").over(sliced.across_slices) - col("count")).alias("_offset"),
    )
    numbered_df = sliced.rows.withColumn(
        "position", row_number().over(sliced.within_slice)
    )
    position = col("position") + coalesce("_offset", lit(0))
    return (
        sliced.carry(numbered_df, offsets_df)
        .withColumn("position", position)
        .drop("_offset")
    )


def median_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    tie_breaker: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Compute the exact `median` of a non-null column per group, averaging the middle two values for an even count."""
    values_df = df.select(*group_columns, value_column, tie_breaker)
    group_sizes_df = values_df.groupBy(*group_columns).count()
    ranked_df = join_skewed_to_aggregate(
        with_row_number(
            values_df, group_columns, [value_column, tie_breaker], slice_rows
        ),
        group_sizes_df,
        group_columns,
    )
    middle_df = ranked_df.filter((2 * col("position") - col("count")).between(0, 2))
    return middle_df.groupBy(*group_columns).agg(avg(value_column).alias("median"))


def with_runs(
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Number the runs of consecutive rows with equal values, using null-safe equality.

    Adds `run_no` (1-based), `previous` (a struct of the preceding row's values, null for a group's
    first row) and `changed` (true if a preceding row exists and its values differ).
    """
    sliced = SlicedGroups(df, group_columns, order, slice_rows)
    current = struct(*value_columns)

    def has_changed(previous_column: str, value: Column) -> Column:
        return col(previous_column).isNotNull() & ~col(previous_column).eqNullSafe(
            value
        )

    def count_slice_changes(sliced_df: DataFrame) -> DataFrame:
        sliced_df = sliced_df.withColumn(
            "previous", lag(current).over(sliced.within_slice)
        )
        return sliced_df.withColumn(
            "_changes",
            count_if(has_changed("previous", current)).over(sliced.within_slice),
        )

    boundaries_df = (
        count_slice_changes(sliced.cut_rows)
        .groupBy(*sliced.key)
        .agg(
            min_by(current, struct(*order)).alias("first"),
            max_by(current, struct(*order)).alias("last"),
            F.max("_changes").alias("inside"),
        )
        .withColumn("_before", lag("last").over(sliced.across_slices))
    )
    cumulative_changes = F.sum(
        has_changed("_before", col("first")).cast("int") + col("inside")
    ).over(sliced.across_slices)
    summaries_df = boundaries_df.select(
        *sliced.key, "_before", (cumulative_changes - col("inside")).alias("_offset")
    )
    return (
        sliced.carry(count_slice_changes(sliced.rows), summaries_df)
        .withColumn("previous", coalesce("previous", "_before"))
        .withColumn("changed", has_changed("previous", current))
        .withColumn("run_no", 1 + col("_changes") + coalesce("_offset", lit(0)))
        .drop("_changes", "_before", "_offset")
    )
