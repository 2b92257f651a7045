"""Keyword-based filters and bulk lookups."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    when,
)

from sunledger.functions.text import as_column
from sunledger.operators import merge
from sunledger.operators.rows import (
    all_of,
    first_per_key,
    filter_by_parent,
    join_null_safe,
    alias_columns,
    union_all,
)
from sunledger.runtime import (
    MAX_BROADCAST_KEYS,
    MAX_BROADCAST_TEXT_BYTES,
    checkpoint,
    is_broadcastable,
)
from sunledger.schemas import (
    COUNTRIES,
    STORE_TABLES,
    SYSTEMS,
    Table,
    validate_names,
    build_struct_type,
)

COMPARISONS = {
    "eq": operator.eq,
    "ne": operator.ne,
    "lt": operator.lt,
    "le": operator.le,
    "gt": operator.gt,
    "ge": operator.ge,
}

FOUND = "found"
MISSING = "missing"
AMBIGUOUS = "ambiguous"
CREATED = "created"
REFUSED = "refused"

BY_PK, BY_NAME = "by_pk", "by_name"

# Maps each lookup kind to the tables that support it and the column to match on.
LOOKUP_COLUMNS = {
    BY_PK: {table.name: "pk" for table in STORE_TABLES},
    BY_NAME: {COUNTRIES.name: "country_name", SYSTEMS.name: "system_name"},
}

# Key columns of a multi-table lookup. The lookup value, `asked`, is a string even for a pk.
LOOKUP_KEY = ("table_name", "kind", "asked")

_ALL_TABLE_COLUMNS = {
    name: dtype for table in STORE_TABLES for name, dtype in table.columns.items()
}


def _compare(column: str, comparison: str, value: object) -> Column:
    if value is None and comparison in ("eq", "ne"):
        return col(column).isNull() if comparison == "eq" else col(column).isNotNull()
    return COMPARISONS[comparison](col(column), lit(value))


def where_equal(df: DataFrame, /, **values: object) -> DataFrame:
    """Filter to rows where every named column equals the given value; None matches null."""
    validate_names("column", values, df.columns)
    return df.filter(
        all_of(_compare(column, "eq", value) for column, value in values.items())
    )


def where_compares(df: DataFrame, column: str, /, **comparisons: object) -> DataFrame:
    """Filter to rows where `column` satisfies all comparisons, such as `ge=start, lt=end`."""
    validate_names("column", [column], df.columns)
    validate_names("comparison", comparisons, COMPARISONS)
    return df.filter(
        all_of(_compare(column, name, value) for name, value in comparisons.items())
    )


def by_pk(requests_df: DataFrame, pk_column: str, table_df: DataFrame) -> DataFrame:
    """Look up requests by primary key, adding `found` and the matching row's other columns (null if unmatched).

    If the requested keys are few enough to broadcast, the table is filtered at the scan and only matches are shuffled.
    """
    keys_df = checkpoint(requests_df.select(col(pk_column).alias("pk")).distinct())
    if is_broadcastable(keys_df):
        table_df = table_df.join(broadcast(keys_df), "pk", "left_semi")
    joined_df = requests_df.join(
        table_df.withColumnRenamed("pk", "_found_pk"),
        col(pk_column) == col("_found_pk"),
        "left",
    )
    value_columns = [name for name in table_df.columns if name != "pk"]
    return joined_df.select(
        *requests_df.columns,
        col("_found_pk").isNotNull().alias("found"),
        *value_columns,
    )


def _aggregate_matches(
    df: DataFrame, match_columns: Sequence[str], result: Column
) -> DataFrame:
    """Return `match_count` per match key, with `result` as the `answer` column when exactly one row matches."""
    counts_df = df.groupBy(*match_columns).agg(
        count("*").alias("match_count"), F.min(result).alias("answer")
    )
    return counts_df.withColumn("answer", when(col("match_count") == 1, col("answer")))


def resolve_names(
    requests_df: DataFrame, table_df: DataFrame, name_column: str
) -> DataFrame:
    """Look up requests by exact name, adding `status`, `match_count` and `sid` (null if missing or ambiguous)."""
    joined_df = join_null_safe(
        requests_df,
        _aggregate_matches(table_df, [name_column], col("sid")),
        [name_column],
        "left",
    )
    return joined_df.select(*requests_df.columns, *_lookup_result_columns("sid"))


def _lookup_result_columns(result_name: str) -> list[Column]:
    match_count = coalesce("match_count", lit(0))
    status = (
        when(match_count == 0, MISSING)
        .when(match_count == 1, FOUND)
        .otherwise(AMBIGUOUS)
    )
    return alias_columns(
        {"status": status, "match_count": match_count, result_name: col("answer")}
    )


def get_lookup_column(table_name: str, kind: str) -> str:
    """The column that a lookup compares. An unknown table, or a name asked of a table without names, is an error."""
    validate_names("kind of lookup", [kind], LOOKUP_COLUMNS)
    validate_names(f"table for a lookup {kind}", [table_name], LOOKUP_COLUMNS[kind])
    return LOOKUP_COLUMNS[kind][table_name]


def resolve_multi_table_lookups(
    lookups_df: DataFrame, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Resolve each distinct `LOOKUP_KEY` to its `status`, `match_count` and, for a unique match, the full `row`.

    `row` has the columns of all six tables, null where the target table lacks them. `read_table` loads a table
    by name; only requested tables are read, once per lookup kind. Lookups with a null value are dropped.
    """
    keys_df = checkpoint(
        lookups_df.select(*LOOKUP_KEY).filter(col("asked").isNotNull()).distinct()
    )
    max_targets = sum(map(len, LOOKUP_COLUMNS.values()))
    matched_dfs = [
        keys_df.limit(0).withColumn(
            "row", lit(None).cast(build_struct_type(_ALL_TABLE_COLUMNS))
        )
    ]
    sizes_df = keys_df.groupBy("table_name", "kind").agg(
        count("*"), F.sum(octet_length("asked"))
    )
    for table_name, kind, n_keys, n_bytes in sizes_df.take(max_targets + 1):
        column, table_df = get_lookup_column(table_name, kind), read_table(table_name)
        target_keys_df = keys_df.filter(
            (col("table_name") == table_name) & (col("kind") == kind)
        )
        target_keys_df = target_keys_df.withColumn(
            column, col("asked").try_cast(_ALL_TABLE_COLUMNS[column])
        )
        row_fields = [
            name if name in table_df.columns else lit(None).cast(dtype).alias(name)
            for name, dtype in _ALL_TABLE_COLUMNS.items()
        ]
        can_broadcast = (
            n_keys <= MAX_BROADCAST_KEYS and n_bytes <= MAX_BROADCAST_TEXT_BYTES
        )
        joined_df = table_df.join(
            broadcast(target_keys_df) if can_broadcast else target_keys_df, column
        )
        matched_dfs.append(
            joined_df.select(*LOOKUP_KEY, struct(*row_fields).alias("row"))
        )
    matches_df = _aggregate_matches(union_all(matched_dfs), LOOKUP_KEY, col("row"))
    return keys_df.join(matches_df, list(LOOKUP_KEY), "left").select(
        *LOOKUP_KEY, *_lookup_result_columns("row")
    )


def resolve_get_or_create(
    stored_df: DataFrame,
    table: Table,
    requests_df: DataFrame,
    match_columns: Sequence[str],
    defaults: Mapping[str, Column | str],
    max_pk: int,
    parents_df: DataFrame | None = None,
) -> DataFrame:
    """Resolve get-or-create requests, returning one decision per distinct value of `match_columns`.

    One stored match is `found`; multiple matches are `ambiguous`. With no match, the first request by
    `request_id` attempts an insert built from the match values and `defaults`, which map table columns
    to request columns and override match values. The insert is `refused` if its natural key is
    incomplete, already stored or claimed by an earlier request, or if its parent is missing; otherwise
    the row is `created`. Returns the match columns, `first_request_id`, `status` and the full `row`.
    """
    validate_names("column", [*match_columns, *defaults], table.columns)
    column_sources = {
        **{name: name for name in match_columns},
        **defaults,
        "pk": lit(None),
    }
    new_fields = {
        name: as_column(column_sources.get(name, lit(None))).cast(dtype)
        for name, dtype in table.columns.items()
    }
    new_row = struct(*alias_columns(new_fields)).alias("new")
    requested_df = requests_df.select(
        *match_columns, col("request_id").alias("first_request_id"), new_row
    )
    matches_df = _aggregate_matches(stored_df, match_columns, struct(*table.columns))
    lookups_df = join_null_safe(
        first_per_key(requested_df, match_columns, "first_request_id"),
        matches_df,
        match_columns,
        "left",
    )

    candidates_df = (
        lookups_df.filter(col("match_count").isNull())
        .select("first_request_id", "new.*")
        .dropna(subset=table.key)
    )
    if parents_df is not None:
        candidates_df = filter_by_parent(candidates_df, table.parent_column, parents_df)
    inserts_df = first_per_key(candidates_df, table.key, "first_request_id").join(
        stored_df, list(table.key), "left_anti"
    )
    inserts_df = merge.assign_surrogate_keys(inserts_df, table.key, max_pk)
    created_df = inserts_df.select(
        "first_request_id", struct(*table.columns).alias("created")
    )

    status = (
        when(col("match_count") == 1, FOUND)
        .when(col("match_count") > 1, AMBIGUOUS)
        .when(col("created").isNotNull(), CREATED)
        .otherwise(REFUSED)
    )
    decisions_df = lookups_df.join(created_df, "first_request_id", "left")
    row = coalesce("answer", "created")
    return decisions_df.select(
        *match_columns, "first_request_id", status.alias("status"), row.alias("row")
    )


def join_decisions_to_requests(
    requests_df: DataFrame, decisions_df: DataFrame, match_columns: Sequence[str]
) -> DataFrame:
    """Join each request to its decision. For a new row, the first request is `created` and later ones are `found`."""
    joined_df = join_null_safe(
        requests_df.select("request_id", *match_columns),
        decisions_df,
        match_columns,
        "inner",
    )
    is_already_created = (col("status") == CREATED) & (
        col("request_id") != col("first_request_id")
    )
    return joined_df.select(
        "request_id",
        when(is_already_created, FOUND).otherwise(col("status")).alias("status"),
        "row",
    )
