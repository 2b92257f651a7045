"""DataFrame helpers for filtering, deduplicating, joining and flagging rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    min_by,
    row_number,
)
from pyspark.sql.types import DecimalType, NumericType

from sunledger.schemas import Table


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_not_null(columns: Iterable[str]) -> Column:
    return all_of(isnotnull(name) for name in columns)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column and block predicate pushdown, so filtering on it does not re-evaluate an expensive expression.

    Spark pushes a filter below a projection by inlining its expression, but not below an `explode`.
    """
    return df.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def find_oversized_groups(
    df: DataFrame, group_by: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the keys of groups with more than `max_rows` rows. Only partial counts are shuffled."""
    return df.groupBy(*group_by).count().filter(col("count") > max_rows).drop("count")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `position`.

    Spark applies the limit in every task before the shuffle (a partial WindowGroupLimit), so a skewed
    group is reduced map-side and is never shuffled in full to one task. By default this only applies
    for `n` up to 1,000; for larger values, pre-filter skewed groups.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key. Rows that tie on `order_by` must be exact duplicates."""
    return top_n_per_group(df, key, order_by, 1).drop("position")


def deduplicate_by_natural_key(df: DataFrame, table: Table) -> DataFrame:
    """Keep the row with the lowest pk for each natural key, since that is the row updates apply to.

    This leaves at most one row per system and period, so later per-system windows are bounded by the
    number of periods. If all non-key columns are numeric, a hash aggregate is used to avoid a sort.
    """
    non_key_schema = df.drop(*table.key).schema
    if not all(isinstance(field.dataType, NumericType) for field in non_key_schema):
        return first_per_key(df, table.key, "pk")
    return df.groupBy(*table.key).agg(
        *[min_by(name, "pk").alias(name) for name in non_key_schema.names]
    )


def join_skewed_to_aggregate(
    df: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with a potentially skewed join key to an aggregate grouped by that key.

    In a plain join, the final aggregation runs in the join's stage, where adaptive query execution can
    neither measure its size nor split skewed partitions. Rebalancing adds a shuffle that enables both.
    """
    return df.join(
        aggregated.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join two DataFrames, treating nulls as equal. The join columns come from the left side."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _parent_keys(parents: DataFrame, foreign_key: str) -> DataFrame:
    return parents.select(col("sid").alias(foreign_key))


def filter_by_parent(df: DataFrame, foreign_key: str, parents: DataFrame) -> DataFrame:
    """Return rows whose `foreign_key` matches a parent sid."""
    return df.join(_parent_keys(parents, foreign_key), foreign_key, "left_semi")


def lacking_parent(df: DataFrame, foreign_key: str, parents: DataFrame) -> DataFrame:
    """Return orphaned rows, whose `foreign_key` matches no parent sid."""
    return df.join(_parent_keys(parents, foreign_key), foreign_key, "left_anti")


def with_parent_flag(
    df: DataFrame, foreign_key: str, parents: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean column `flag` indicating whether `foreign_key` matches a parent. Parent sids must be unique."""
    parent_keys = _parent_keys(parents, foreign_key).withColumn(flag, lit(True))
    return join_skewed_to_aggregate(df, parent_keys, foreign_key, "left").withColumn(
        flag, col(flag).isNotNull()
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for report output. Measures stay exact decimals during processing."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
