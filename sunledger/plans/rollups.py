"""Rollup tables computed from the daily table, stored separately from the aggregates downloaded from the site."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from sunledger.functions.periods import days_in_period
from sunledger.operators.rollups import ROLLUPS, aggregate_by_period, with_period
from sunledger.plans import records
from sunledger.plans.upsert import scope_of
from sunledger.runtime import run_concurrently, materialize
from sunledger.schemas import DAILY, ENERGY_MEASURES
from sunledger.sources.store import Store


def build_rollup(source: Store, target: Store, grain: str) -> None:
    """Fully rebuild one grain's rollup from the daily table of `source`, which may be the same store as `target`."""
    target.replace(
        ROLLUPS[grain],
        aggregate_by_period(source.live_measures(DAILY, *ENERGY_MEASURES), grain),
    )


def refresh_rollup(daily_records: DataFrame, store: Store, grain: str) -> int:
    """Upsert daily records, then recompute only the affected periods. Returns the rollup's write number.

    A correction can lower a period's daily maximum, so periods are recomputed rather than adjusted. They are
    derived from the input records, not from the changed rows, so a run that fails between its two writes
    can be recovered by rerunning it. A missing rollup is first built from the pre-upsert daily table.
    """
    tasks = [partial(records.upsert_days, daily_records, store)]
    if not store.exists(ROLLUPS[grain]):
        previous_daily_df = store.create([DAILY]).live_measures(DAILY, *ENERGY_MEASURES)
        tasks.append(
            partial(
                store.replace,
                ROLLUPS[grain],
                aggregate_by_period(previous_daily_df, grain),
            )
        )
    accepted_df = run_concurrently(store.spark, tasks)[0].updates

    affected_periods = (
        with_period(accepted_df, grain)
        .groupBy(*ROLLUPS[grain].key)
        .agg(F.min("gen_date").alias("gen_date"))
    )
    affected_periods = materialize(affected_periods, "touched-periods")
    affected_days = affected_periods.select(
        "sid", explode(days_in_period(grain, "gen_date")).alias("gen_date")
    )
    daily_df = store.live_measures(
        DAILY, *ENERGY_MEASURES, within=scope_of(DAILY, affected_days)
    )
    return store.put(
        ROLLUPS[grain],
        aggregate_by_period(daily_df, grain).join(
            affected_periods, list(ROLLUPS[grain].key), "left_semi"
        ),
    )
