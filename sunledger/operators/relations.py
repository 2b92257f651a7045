"""Denormalize parent-child relations by nesting children in parents or attaching parents to children."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
)

from sunledger.operators.ordered import with_row_number
from sunledger.operators.rows import find_oversized_groups, union_all
from sunledger.runtime import run_concurrently, materialize
from sunledger.schemas import Table


def with_parent(
    children: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    name: str,
    how: str = "left",
) -> DataFrame:
    """Add the parent row whose sid matches `foreign_key` as the struct column `name`, which is null for orphans."""
    parent_structs = parents.select(
        col("sid").alias(foreign_key), struct(*parents.columns).alias(name)
    )
    return children.join(parent_structs, foreign_key, how).select(
        *children.columns, name
    )


def with_children(
    parents: DataFrame,
    children: Mapping[str, tuple[Table, DataFrame]],
    children_per_record: int | None = None,
) -> DataFrame:
    """Add one array of child rows per entry of `children` to each parent, sorted by natural key, then pk.

    Parents without children get an empty array, and orphaned children are dropped. Each parent is one
    record, which must fit in a task's memory. For larger parents, set `children_per_record` to split the
    arrays, in order, across multiple records, numbered from 0 in a `part` column.
    """
    nested = _nest_children_in_parts(parents, children, children_per_record)
    return nested if children_per_record else nested.drop("part")


def _nest_children_in_parts(
    parents: DataFrame,
    children: Mapping[str, tuple[Table, DataFrame]],
    max_children: int | None,
) -> DataFrame:
    names = list(children)
    if not names:
        return parents.withColumn("part", lit(0))
    pack_tasks = [
        partial(_pack_child_rows, name, table, rows, max_children)
        for name, (table, rows) in children.items()
    ]
    all_children = union_all(run_concurrently(parents.sparkSession, pack_tasks))
    sorted_arrays = [
        sort_array(collect_list(name))["row"].alias(name) for name in names
    ]
    child_arrays = all_children.groupBy("sid", "part").agg(*sorted_arrays)
    non_null_arrays = {
        name: coalesce(name, array().cast(child_arrays.schema[name].dataType))
        for name in names
    }
    return parents.join(child_arrays, "sid", "left").withColumns(
        {"part": coalesce("part", lit(0)), **non_null_arrays}
    )


def _pack_child_rows(
    name: str, table: Table, rows: DataFrame, max_children: int | None
) -> DataFrame:
    """Return each child's parent `sid`, its `part` and a struct `name` holding its sort key and full row."""
    order_by = [
        column for column in (*table.key, "pk") if column != table.parent_column
    ]
    sortable_struct = struct(*order_by, struct(*rows.columns).alias("row"))
    with_parts = _with_part_number(rows, table.parent_column, order_by, max_children)
    return with_parts.select(
        col(table.parent_column).alias("sid"), "part", sortable_struct.alias(name)
    )


def _with_part_number(
    rows: DataFrame,
    parent_column: str,
    order_by: Sequence[str],
    max_children: int | None,
) -> DataFrame:
    if (
        not max_children
        or (
            oversized_keys := find_oversized_groups(rows, [parent_column], max_children)
        ).isEmpty()
    ):
        return rows.withColumn("part", lit(0))
    oversized_keys = materialize(oversized_keys, "oversized")
    numbered = with_row_number(
        rows.join(oversized_keys, parent_column, "left_semi"), [parent_column], order_by
    )
    chunked = numbered.withColumn(
        "part", floor((col("position") - 1) / max_children).cast("int")
    ).drop("position")
    return (
        rows.join(oversized_keys, parent_column, "left_anti")
        .withColumn("part", lit(0))
        .unionByName(chunked)
    )
