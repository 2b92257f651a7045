"""Writes to the store's tables by natural key: upsert, insert-if-absent, get-or-create and replace-by-key.

Each operation reads only the years, days and systems in its batch, and writes only the rows that change.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_first,
    broadcast,
    col,
    collect_set,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from sunledger.operators import lookups, merge
from sunledger.operators.rows import first_per_key, all_not_null, union_all
from sunledger.runtime import MAX_BROADCAST_KEYS, materialize
from sunledger.schemas import REMOVED, Table, declared
from sunledger.sources.scopes import Scope, build_in_filter, build_period_filter
from sunledger.sources.store import Store

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


@dataclass(frozen=True)
class MergeResult:
    """The result of a completed write to one table, including the accepted updates that produced it."""

    store: Store
    table: Table
    updates: DataFrame
    highest_pk_before: int
    one_per_key: bool = False

    def is_inserted(self) -> Column:
        return merge.is_key_above(self.highest_pk_before)

    def outcome(self) -> DataFrame:
        """Return the table's live rows with the `action` taken on each and `stored_pk`, its pk before the write.

        An existing row counts as updated if an update matched its key, even if no value changed. `batch_origin`
        is the origin of the latest matching update. Call this before the table is written again.
        """
        origins = array(
            *[name for name in self.table.field_groups if name in self.updates.columns]
        )
        latest_origins = merge.max_per_key(
            self.updates,
            self.table,
            {"batch_origin": array_max(origins)},
            self.one_per_key,
        )
        action = (
            when(self.is_inserted(), INSERTED)
            .when(isnotnull("batch_origin"), UPDATED)
            .otherwise(KEPT)
        )
        joined_df = self.store.live(self.table).join(
            latest_origins, list(self.table.key), "left"
        )
        return joined_df.withColumns(
            {"action": action, "stored_pk": when(~self.is_inserted(), col("pk"))}
        )


def scope_of(table: Table, keys_df: DataFrame) -> Scope:
    """Build a read scope that covers the table's rows with the given keys.

    The set of periods is bounded by the calendar and prunes partitions and files. If the systems are
    few enough to broadcast, they filter out other rows before the shuffle.
    """
    periods, n_systems = keys_df.agg(
        collect_set(table.period_column or lit(0)), count_distinct("sid")
    ).first()
    scope = [build_period_filter(table, periods)] if table.period_column else []
    return (
        [*scope, broadcast(keys_df.select("sid").distinct())]
        if n_systems <= MAX_BROADCAST_KEYS
        else scope
    )


def upsert(
    store: Store,
    table: Table | str,
    updates: DataFrame,
    one_per_key: bool = False,
    scope: Scope | None = None,
) -> MergeResult:
    """Merge updates into a table, creating it if needed.

    See `merge.compute_upsert_rows` for the update format. Updates are scanned several times, so materialize them
    to avoid repeated parsing. Passing a `scope` that covers them saves one scan.
    """
    table = declared(table)
    live_df = store.create([table]).live(
        table, scope_of(table, updates) if scope is None else scope
    )
    # Deduplicating updates already requires a shuffle by key, which the join then reuses.
    changed_df = merge.compute_upsert_rows(
        live_df, updates, table, one_per_key, in_lanes=one_per_key
    )
    max_pk = _write_with_surrogate_keys(store, table, changed_df, table.key)
    return MergeResult(
        store, table, updates.filter(all_not_null(table.key)), max_pk, one_per_key
    )


def insert_missing(
    store: Store, table: Table | str, candidates: DataFrame, order: Column | str
) -> MergeResult:
    """Insert each distinct candidate that has no identical stored row, even if its natural key already exists."""
    table = declared(table)
    existing_df = store.create([table]).read(table, within=scope_of(table, candidates))
    content_cols = [name for name in table.columns if name != "pk"]
    max_pk = _write_with_surrogate_keys(
        store,
        table,
        merge.find_missing_rows(existing_df, candidates, table, order),
        content_cols,
    )
    return MergeResult(store, table, candidates.filter(all_not_null(table.key)), max_pk)


def replace_by_key(
    store: Store, table: Table, df: DataFrame, keys_df: DataFrame, *conditions: Column
) -> None:
    """Write `df` to a removable table, and tombstone existing rows that match `keys_df` but have no replacement.

    Only rows that satisfy `conditions` and match a value in the first column of `keys_df` are read.
    """
    if store.exists(table):
        scope = [build_in_filter(keys_df, keys_df.columns[0]), *conditions, keys_df]
        tombstones = store.live(table, scope).select(
            *table.key, lit(True).alias(REMOVED)
        )
        df = first_per_key(
            union_all([df, tombstones]), table.key, asc_nulls_first(REMOVED)
        )
    store.put(table, df)


def _write_with_surrogate_keys(
    store: Store, table: Table, df: DataFrame, key_cols: Sequence[str]
) -> int:
    """Write rows, assigning a surrogate key to those without a pk. Returns the maximum pk before the write."""
    max_pk = store.highest_pk(table)
    store.put(table, merge.assign_surrogate_keys(df, key_cols, max_pk))
    return max_pk


def get_or_create(
    store: Store,
    table: Table | str,
    requests: DataFrame,
    match: Sequence[str],
    defaults: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Resolve get-or-create requests in bulk and write the newly created rows.

    See `lookups.resolve_get_or_create` for the rules. Returns each `request_id` with its `status` and
    `row`, a struct of the declared columns of the row found or created.
    """
    table = declared(table)
    store.create(filter(None, [table.parent, table]))
    parents_df = store.history(table.parent) if table.parent else None
    existing_df = store.read(table)
    max_pk = store.highest_pk(table)
    decisions = lookups.resolve_get_or_create(
        existing_df, table, requests, match, defaults or {}, max_pk, parents_df
    )
    decisions = materialize(decisions, "decisions")
    store.put(table, decisions.filter(col("status") == lookups.CREATED).select("row.*"))
    return lookups.join_decisions_to_requests(requests, decisions, match)
