"""Compares two versions of the store by content, regardless of their write history."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from sunledger.operators.difference import (
    filter_to_changed_ranges,
    build_range_levels,
    diff_rows,
)
from sunledger.runtime import run_concurrently
from sunledger.schemas import STORE_TABLES, TEXT, Table
from sunledger.sources.scopes import YEAR
from sunledger.sources.store import (
    WRITE_NO,
    Store,
    empty_table,
    get_latest_live_rows,
    with_year,
)


@cache
def changes_table(table: Table) -> Table:
    """Return the table definition for a store table's diff, with the full old and new row for each change."""
    key_cols = {name: table.columns[name] for name in table.key}
    change_cols = {
        "change": TEXT,
        "changed_columns": ArrayType(TEXT),
        "old": table.schema,
        "new": table.schema,
    }
    return Table(f"{table.name}_changes", key_cols | change_cols, key=table.key)


def write_differences(
    old: Store, new: Store, output: Store, tables: Iterable[Table] = STORE_TABLES
) -> None:
    """Overwrite each table's `changes_table` in `output` with the diff between the two versions."""

    def write_diff(table: Table) -> None:
        output.replace(changes_table(table), diff_table(old, new, table))

    run_concurrently(output.spark, [partial(write_diff, table) for table in tables])


def diff_table(old: Store, new: Store, table: Table) -> DataFrame:
    """Return the live rows that were added, removed or changed, ignoring the pk. A missing table counts as empty.

    Resolving live rows requires a shuffle, so digests are computed over the stored row versions. Where those
    match, the live rows match too.
    """
    versions = _read_row_versions(old, table), _read_row_versions(new, table)
    # Unused levels cost nothing, so the tree spans every possible sid, which avoids a scan for the min and max.
    levels = build_range_levels(
        "sid", -(2**63), 2**63 - 1, within=[YEAR] if table.period_column else []
    )
    live_dfs = [
        get_latest_live_rows(df, table).select(*table.columns)
        for df in filter_to_changed_ranges(*versions, levels)
    ]
    return diff_rows(
        *live_dfs,
        table.key,
        [name for name in table.columns if name not in ("pk", *table.key)],
    )


def _read_row_versions(store: Store, table: Table) -> DataFrame:
    """Read all versions of a table's rows, with write numbers relative to the snapshot."""
    if not store.exists(table):
        return with_year(
            table, empty_table(store.spark, table).withColumn(WRITE_NO, lit(0))
        )
    history_df = store.history_by_year(table).drop(*table.field_groups)
    return history_df.withColumn(
        WRITE_NO, col(WRITE_NO) - store.writes(table)[0].number
    )
