"""Jobs that join the series tables using a copy bucketed by system.

Reuse the same `output` across runs: the copy is persisted there, so only incremental changes are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import ledgers
from sunledger.operators.rows import cast_decimals_to_double
from sunledger.queries.common import resolve_output_dir
from sunledger.schemas import DAILY, MONTHLY, SERIES, SYSTEMS, Table
from sunledger.sources.buckets import BUCKETED_TABLES, BucketedCopy
from sunledger.sources.store import Store


def _refresh_bucketed_copy(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    buckets: int | None,
    tables: Sequence[Table],
) -> BucketedCopy:
    bucketed_copy = BucketedCopy(
        spark, f"{resolve_output_dir(spark, output)}/by_system", buckets
    )
    bucketed_copy.refresh(Store(spark, data_dir), tables)
    return bucketed_copy


def yearly_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Compare each system's annual totals across the daily, weekly, monthly and yearly series."""
    bucketed_copy = _refresh_bucketed_copy(
        spark, data_dir, output, buckets, BUCKETED_TABLES
    )
    series = {grain: bucketed_copy.live(table) for grain, table in SERIES.items()}
    return cast_decimals_to_double(
        ledgers.build_yearly_ledger(bucketed_copy.live(SYSTEMS), series)
    )


def estimate_unreported_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Impute each system's missing days from the difference between its monthly totals and its reported days."""
    bucketed_copy = _refresh_bucketed_copy(
        spark, data_dir, output, buckets, [DAILY, MONTHLY]
    )
    return cast_decimals_to_double(
        ledgers.impute_missing_days(
            bucketed_copy.live(DAILY), bucketed_copy.live(MONTHLY)
        )
    )
