"""Compute the upserts for a batch and assign surrogate keys to new rows.

Every stored value carries its lineage (origin) and is only overwritten by a value with newer lineage.
Merges are therefore idempotent and order-independent: the table ends up with the same values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
)

from sunledger.operators.rows import (
    any_of,
    first_per_key,
    alias_columns,
    all_not_null,
    union_all,
)
from sunledger.schemas import LINEAGE_SCHEMA, Table

# Number of hash buckets (lanes), each with its own key sequence. Changing it changes the keys assigned to a batch.
KEY_LANES = 1 << 16

# Exclusive upper bound for new keys, so a very large externally assigned key doesn't exhaust the range.
KEY_LIMIT = 1 << 62


def origin(**fields: Column | str) -> Column:
    """Build a `LINEAGE_SCHEMA` struct from the given fields; omitted fields are null."""
    return struct(*[fields.get(name, lit(None)) for name in LINEAGE_SCHEMA.names]).cast(
        LINEAGE_SCHEMA
    )


def record_origin() -> Column:
    """Build the lineage struct for a scraped record."""
    return origin(crawl_id="crawl_id", record_id="record_id")


def compute_upsert_rows(
    live_df: DataFrame,
    updates_df: DataFrame,
    table: Table,
    one_per_key: bool = False,
    in_lanes: bool = False,
) -> DataFrame:
    """Apply updates to a table's live rows and return the full rows to upsert; `pk` is null for inserts.

    An update contains the natural key, plus the fields and lineage of each field group it supplies.
    The latest update to a group overwrites all its fields, even with nulls; groups with no update keep
    their stored values. Updates are ignored if their key is incomplete, or if they would insert a child
    row with a null parent key. Set `one_per_key` to skip deduplication when keys are already unique.
    With `in_lanes`, the result must be passed to `assign_surrogate_keys`, which then needs no extra shuffle or sort.
    """
    groups = {
        name: struct(name, *fields)
        for name, fields in table.field_groups.items()
        if name in updates_df.columns
    }
    if not groups:
        raise ValueError(
            f"updates to {table.name} need one of the columns: {', '.join(table.field_groups)}"
        )
    # Lineage is the first field of each group's struct, so the max struct is the latest update.
    update_structs = {f"new_{name}": group for name, group in groups.items()}
    latest_df = max_per_key(updates_df, table, update_structs, one_per_key)
    joined_df = (
        _join_by_bucket(latest_df, live_df, table.key)
        if in_lanes
        else latest_df.join(live_df, list(table.key), "left")
    )
    update_conditions, merged_groups = [], {}
    for name, stored_group in groups.items():
        new_group = col(f"new_{name}")
        stored_lineage = col(name)
        update_conditions.append(
            new_group[name].isNotNull()
            & (stored_lineage.isNull() | (new_group[name] > stored_lineage))
        )
        # With a single group, every output row takes the update, so the stored values need not be read.
        merged_groups[f"new_{name}"] = (
            new_group
            if len(groups) == 1
            else when(update_conditions[-1], new_group).otherwise(stored_group)
        )
    updated_columns = {
        column for name in groups for column in (name, *table.field_groups[name])
    }
    passthrough_columns = [
        name for name in table.stored_schema.names if name not in updated_columns
    ] + ["_lane"] * in_lanes
    upserts_df = (
        joined_df.filter(any_of(update_conditions))
        .withColumns(merged_groups)
        .select(*passthrough_columns, *[f"{name}.*" for name in merged_groups])
    )
    return (
        upserts_df.filter(isnotnull(table.parent_column))
        if table.parent
        else upserts_df
    )


def _join_by_bucket(
    updates_df: DataFrame, live_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join DataFrames with unique keys, leaving the result partitioned and sorted by hash bucket (`_lane`)."""
    combined_df = union_all([live_df, updates_df.withColumn("_is_update", lit(True))])
    combined_df = combined_df.repartition(_lane(key)).withColumn("_lane", _lane(key))
    stored_first_window = Window.partitionBy("_lane", *key).orderBy(
        asc_nulls_first("_is_update")
    )
    stored_columns = {
        name: lag(name).over(stored_first_window)
        for name in live_df.columns
        if name not in key
    }
    return (
        combined_df.withColumns(stored_columns).filter("_is_update").drop("_is_update")
    )


def max_per_key(
    df: DataFrame, table: Table, values: Mapping[str, Column], one_per_key: bool
) -> DataFrame:
    """Return the maximum of each value per natural key, ignoring rows with an incomplete key."""
    keyed_df = df.filter(all_not_null(table.key)).select(
        *table.key, *alias_columns(values)
    )
    return (
        keyed_df
        if one_per_key
        else keyed_df.groupBy(*table.key).agg(
            *[F.max(name).alias(name) for name in values]
        )
    )


def find_missing_rows(
    stored_df: DataFrame, candidates_df: DataFrame, table: Table, order: Column | str
) -> DataFrame:
    """Return the distinct candidates that match no stored row on all declared columns except `pk`, with a null `pk`.

    Among duplicate candidates, the first by `order` supplies any extra columns. Candidates with
    an incomplete key are ignored.
    """
    content_columns = [name for name in table.columns if name != "pk"]
    combined_df = union_all(
        [stored_df, candidates_df.filter(all_not_null(table.key)).drop("pk")]
    )
    return first_per_key(
        combined_df, content_columns, asc_nulls_last("pk"), order
    ).filter(col("pk").isNull())


def max_surrogate_key() -> Column:
    """Return an aggregate for the key high-water mark: the largest `pk` below `KEY_LIMIT`, and at least 0."""
    return greatest(F.max(when(col("pk") < KEY_LIMIT, col("pk"))), lit(0))


def highest_pk(df: DataFrame) -> int:
    """Scan the DataFrame and return its `max_surrogate_key`."""
    return df.agg(max_surrogate_key()).first()[0]


def is_key_above(max_pk: int) -> Column:
    """Check whether a row's `pk` was assigned after `highest_pk` returned `max_pk`."""
    return (col("pk") > max_pk) & (col("pk") < KEY_LIMIT)


def assign_surrogate_keys(
    df: DataFrame, key_columns: Sequence[str], max_pk: int
) -> DataFrame:
    """Fill each null `pk` with a unique surrogate key greater than `max_pk`.

    A global sequence would run in a single task. Instead, rows are hashed into buckets by `key_columns`,
    which must be unique, and bucket i assigns the i-th key of every block of `KEY_LANES` keys. This leaves
    gaps, but the keys are independent of row order and partitioning, so task retries are deterministic.
    Rows that already have a key go through the same window, since splitting them off would compute the input twice.
    """
    running_window = (
        Window.partitionBy("_lane")
        .orderBy(*key_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        (count_if(isnull("pk")).over(running_window) - 1) * KEY_LANES + col("_lane") + 1
    )
    overflow_error = raise_error(f"no keys are left above {max_pk}")
    new_key = when(
        col("_offset") < KEY_LIMIT - max_pk, col("_offset") + max_pk
    ).otherwise(overflow_error)
    bucketed_df = (
        df if "_lane" in df.columns else df.withColumn("_lane", _lane(key_columns))
    )
    return (
        bucketed_df.withColumn("_offset", offset)
        .withColumn("pk", coalesce("pk", new_key))
        .drop("_lane", "_offset")
    )


def _lane(key_columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*key_columns), lit(KEY_LANES))
