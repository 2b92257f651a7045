"""Cogroup build-side and probe-side rows by join key, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger.llm.scratch import store
from sunledger.runtime import broadcast_if_small


class TiledJoin:
    """A salted join in which each pair of build and probe rows with the same key appears in exactly one tile.

    For each key, both sides are hashed on `id_col` into buckets with a total `weight` of about `bucket_weight`.
    A tile pairs one bucket from each side, so a skewed key is spread over many tasks. Join keys must be
    numeric; with no keys, all rows form one group. Materialize both inputs first, since they are read twice.
    """

    def __init__(
        self,
        build_df: DataFrame,
        probe_df: DataFrame,
        join_keys: Sequence[str],
        id_col: str,
        weight: Column,
        bucket_weight: int,
    ) -> None:
        weights = build_df.select(*join_keys, weight.alias("block"))
        weights = weights.unionByName(
            probe_df.select(*join_keys, weight.alias("party")), allowMissingColumns=True
        )
        bucket_count_exprs = [
            ceil(F.sum(name) / bucket_weight).alias(name) for name in ("block", "party")
        ]
        bucket_counts = weights.groupBy(*join_keys).agg(*bucket_count_exprs)
        if join_keys:
            bucket_counts = broadcast_if_small(store(bucket_counts.dropna(), "tiles"))
            build_df = build_df.join(bucket_counts, list(join_keys))
            probe_df = probe_df.join(bucket_counts, list(join_keys))
        else:
            count_cols = {
                name: lit(count or 1)
                for name, count in bucket_counts.first().asDict().items()
            }
            build_df = build_df.withColumns(count_cols)
            probe_df = probe_df.withColumns(count_cols)

        def group_by_tile(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            salted = df.withColumn(
                salt_col, pmod(xxhash64(lit(salt_col), id_col), col(salt_col))
            )
            replicated = salted.withColumn(
                replica_col,
                explode(sequence(lit(0).cast("long"), col(replica_col) - 1)),
            )
            # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
            return replicated.toDF(*replicated.columns).groupBy(
                *join_keys, "block", "party"
            )

        self._tiles = group_by_tile(build_df, "block", "party").cogroup(
            group_by_tile(probe_df, "party", "block")
        )

    def search(
        self, search_tile: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `search_tile` to the build and probe rows of each tile where both sides are non-empty."""
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def search_if_nonempty(build_rows: pa.Table, probe_rows: pa.Table) -> pa.Table:
            return (
                search_tile(build_rows, probe_rows)
                if len(build_rows) and len(probe_rows)
                else empty_result
            )

        return self._tiles.applyInArrow(search_if_nonempty, schema)
