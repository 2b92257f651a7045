"""Read filters for stored tables that support partition pruning and file skipping."""

from __future__ import annotations

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sunledger.schemas import Table

# Partition column for tables that have a period column.
YEAR = "year"

# Filters for a table scan: predicates on key columns, and DataFrames of key values to semi-join against.
Scope = Sequence[Column | DataFrame]

_MAX_IN_LIST_VALUES = 2000


def build_period_filter(
    table: Table, periods: Collection[datetime.date] | Collection[int]
) -> Column:
    """Build a predicate matching the period column to the given dates or years, pruning other year partitions."""
    if not periods:
        return lit(False)
    is_date_period = table.period_column == "gen_date"
    years = {period.year if is_date_period else period for period in periods}
    values = ", ".join(
        f"DATE '{period}'" if is_date_period else str(period)
        for period in sorted(periods)
    )
    return expr(
        f"{YEAR} IN ({', '.join(map(str, sorted(years)))}) AND {table.period_column} IN ({values})"
    )


def build_in_filter(df: DataFrame, column: str) -> Column:
    """Build an IN predicate from an integer column's distinct values, so scans can skip non-matching files.

    Falls back to a min/max range filter if there are more than `_MAX_IN_LIST_VALUES` values.
    """
    values = [
        row[0]
        for row in df.select(column)
        .dropna()
        .distinct()
        .orderBy(column)
        .take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) > _MAX_IN_LIST_VALUES:
        return col(column).between(values[0], df.agg(F.max(column)).first()[0])
    return (
        expr(f"{column} IN ({', '.join(f'{value}L' for value in values)})")
        if values
        else lit(False)
    )


def matching(df: DataFrame, pruning_column: str, *other_columns: str) -> Scope:
    """Build a scope matching the materialized `df` on the given columns. `pruning_column` must be an integer column."""
    return [
        build_in_filter(df, pruning_column),
        df.select(pruning_column, *other_columns).distinct(),
    ]
