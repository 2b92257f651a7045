"""A materialized batch of parsed series rows, with metrics for pruning reads of the store."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    isnull,
    when,
)

from sunledger.functions.periods import period_key_columns
from sunledger.operators.normalize import build_series_updates
from sunledger.operators.rows import alias_columns
from sunledger.plans.upsert import MergeResult, scope_of, upsert
from sunledger.runtime import MAX_BROADCAST_KEYS, materialize
from sunledger.schemas import SERIES
from sunledger.sources.scopes import Scope, build_period_filter
from sunledger.sources.store import Store


class SeriesBatch:
    """Typed, validated rows of one or more grains, in the format that `normalize.build_series_updates` expects.

    Materializing the rows also collects the accepted rows' periods (a set bounded by the calendar) and an upper
    bound on their system count, so a merge needs no extra scan to determine what to read.

    Attributes:
        rows: The materialized rows, including rejected ones.
    """

    def __init__(
        self, typed_df: DataFrame, grains: Sequence[str], one_per_key: bool = False
    ) -> None:
        self.grains = list(grains)
        self._one_per_key = one_per_key
        accepted_sid = when(isnull("reason"), col("sid"))
        observation = Observation()
        sid_metrics = {
            "n_rows": count(accepted_sid),
            "lowest_sid": F.min(accepted_sid),
            "highest_sid": F.max(accepted_sid),
        }
        period_metrics = {grain: _accepted_periods(grain) for grain in grains}
        self.rows = materialize(
            typed_df.observe(observation, *alias_columns(sid_metrics | period_metrics)),
            "series-rows",
        )
        self._seen = observation.get

    def updates(self, grain: str) -> DataFrame:
        """Return a grain's accepted rows as updates to its table."""
        return build_series_updates(self.rows, grain)

    def scope(self, grain: str) -> Scope:
        """Return the `scope_of` a grain's updates. Systems are counted only if they might be too many to broadcast."""
        table = SERIES[grain]
        updates = self.updates(grain)
        if self._max_systems() > MAX_BROADCAST_KEYS:
            return scope_of(table, updates)
        periods = map(
            datetime.date.fromisoformat if grain == "daily" else int,
            self._seen[grain].split(),
        )
        return [
            build_period_filter(table, list(periods)),
            broadcast(updates.select("sid").distinct()),
        ]

    def merge_into(self, store: Store, grain: str) -> MergeResult:
        return upsert(
            store,
            SERIES[grain],
            self.updates(grain),
            self._one_per_key,
            self.scope(grain),
        )

    def _max_systems(self) -> int:
        n_rows, min_sid, max_sid = (
            self._seen[name] for name in ("n_rows", "lowest_sid", "highest_sid")
        )
        return min(n_rows, max_sid - min_sid + 1) if n_rows else 0


def _accepted_periods(grain: str) -> Column:
    """Aggregate the distinct period column values of a grain's accepted rows into a space-separated string."""
    period = period_key_columns(grain, "period_start")[SERIES[grain].period_column]
    distinct_periods = collect_set(
        when((col("grain") == grain) & isnull("reason"), period)
    )
    return array_join(distinct_periods.cast("array<string>"), " ")
