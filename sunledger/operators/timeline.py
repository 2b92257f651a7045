"""Gaps, outages and running totals over each system's daily time series.

All functions expect live daily rows, so a system's window contains at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    lead,
    lit,
    min_by,
    try_divide,
    unix_date,
    when,
    year,
)

from sunledger.operators.rows import alias_columns


def daily_window() -> WindowSpec:
    """Return a window partitioned by system and ordered by date, for range frames in calendar days."""
    return Window.partitionBy("sid").orderBy(unix_date("gen_date"))


def _cumulative_window(offset_days: int) -> WindowSpec:
    return daily_window().rangeBetween(Window.unboundedPreceding, -offset_days)


def trailing_count(value: Column, days: int, offset_days: int = 0) -> Column:
    """Count non-null values over the `days` calendar days ending `offset_days` before the current row's date."""
    return count(value).over(_cumulative_window(offset_days)) - count(value).over(
        _cumulative_window(offset_days + days)
    )


def trailing_sum(value: Column, days: int, offset_days: int = 0) -> Column:
    """Sum values over the same frame as `trailing_count`, or return null if it has no non-null values.

    Spark recomputes a sliding frame for every row but updates a running total in constant time,
    so this subtracts two running totals. The result is exact for decimals.
    """
    preceding_total = coalesce(
        F.sum(value).over(_cumulative_window(offset_days + days)), lit(0)
    )
    return when(
        trailing_count(value, days, offset_days) > 0,
        F.sum(value).over(_cumulative_window(offset_days)) - preceding_total,
    )


def rolling_generation(daily_df: DataFrame) -> DataFrame:
    """Compute trailing 7-day and 30-day generation and running totals for each system and day."""
    generated_kwh = col("generated_kwh")
    ytd_window = Window.partitionBy("sid", year("gen_date")).orderBy("gen_date")
    trailing_cols = {
        "kwh_7d": trailing_sum(generated_kwh, 7),
        "kwh_30d": trailing_sum(generated_kwh, 30),
        "days_30d": trailing_count(generated_kwh, 30),
    }
    return daily_df.withColumns(
        {
            **trailing_cols,
            "kwh_to_date": F.sum(generated_kwh).over(_cumulative_window(0)),
        }
    ).select(
        "sid",
        "gen_date",
        *trailing_cols,
        F.sum(generated_kwh).over(ytd_window).alias("kwh_year_to_date"),
        "kwh_to_date",
    )


def find_gaps(daily_df: DataFrame, latest_date: Column) -> DataFrame:
    """Find date ranges with no generation value, from each system's first reported value through `latest_date`."""
    reported_df = daily_df.filter(isnotnull("generated_kwh")).withColumn(
        "next_covered", lead("gen_date").over(daily_window())
    )
    bounds = {
        "gap_start": date_add("gen_date", 1),
        "gap_end": coalesce(date_sub("next_covered", 1), latest_date),
    }
    gap_days = datediff("gap_end", "gap_start") + 1
    return (
        reported_df.withColumns(bounds)
        .filter(gap_days > 0)
        .select(
            "sid",
            *bounds,
            gap_days.alias("gap_days"),
            col("next_covered").isNull().alias("is_trailing"),
        )
    )


def find_outages(
    daily_df: DataFrame, min_days: int = 3, baseline_days: int = 30
) -> DataFrame:
    """Find runs of at least `min_days` consecutive days with exactly zero reported generation.

    `lost_kwh` is the outage length times the mean positive daily generation in the preceding `baseline_days`.
    """
    generated_kwh = col("generated_kwh")
    is_zero = generated_kwh == 0
    positive_kwh = when(generated_kwh > 0, generated_kwh)
    window_cols = {
        # Gaps and islands: the date minus the running count of zeros is constant within a run.
        "run": unix_date("gen_date") - count_if(is_zero).over(_cumulative_window(0)),
        "is_last": lead("gen_date").over(daily_window()).isNull(),
        "usual_kwh": try_divide(
            trailing_sum(positive_kwh, baseline_days, 1).cast("double"),
            trailing_count(positive_kwh, baseline_days, 1),
        ),
    }
    aggregations = {
        "start_date": F.min("gen_date"),
        "end_date": F.max("gen_date"),
        "outage_days": count("*").cast("int"),
        "is_ongoing": bool_or("is_last"),
        "lost_kwh": count("*") * min_by("usual_kwh", "gen_date"),
    }
    runs_df = (
        daily_df.withColumns(window_cols)
        .filter(is_zero)
        .groupBy("sid", "run")
        .agg(*alias_columns(aggregations))
    )
    return runs_df.filter(col("outage_days") >= min_days).drop("run")
