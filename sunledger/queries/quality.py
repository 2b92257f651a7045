"""Data quality jobs that detect invalid or missing data in the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators import audit, rollups, timeline
from sunledger.operators.rows import cast_decimals_to_double, union_all
from sunledger.queries.common import read_live
from sunledger.schemas import (
    DAILY,
    ENERGY_MEASURES,
    GENERATED,
    PERIOD_SERIES,
    STORE_TABLES,
    SYSTEMS,
)
from sunledger.sources.store import Store, read_table


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return systems that reference a missing country and time series rows that reference a missing system."""
    store = Store(spark, data_dir)
    child_tables = [table for table in STORE_TABLES if table.parent]
    return union_all(
        audit.orphans(store.read(table), table, store.history(table.parent))
        for table in child_tables
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate natural keys and nulls in required columns for each table."""
    return union_all(
        audit.constraint_violations(read_table(spark, data_dir, table), table)
        for table in STORE_TABLES
    )


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return physically impossible or inconsistent daily readings, with the rule that each violates."""
    daily_df = read_live(spark, data_dir, DAILY, *ENERGY_MEASURES)
    flagged = audit.implausible_readings(daily_df, read_table(spark, data_dir, SYSTEMS))
    return cast_decimals_to_double(flagged)


def reconcile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source site's weekly, monthly and yearly totals with the sums of the stored daily readings."""
    daily_df = read_live(spark, data_dir, DAILY, GENERATED)
    reported = {
        grain: read_live(spark, data_dir, table, GENERATED)
        for grain, table in PERIOD_SERIES.items()
    }
    return cast_decimals_to_double(rollups.reconcile_period_totals(daily_df, reported))


def daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a system has no readings, so that they can be backfilled."""
    daily_df = read_live(spark, data_dir, DAILY, GENERATED)
    latest_date = Store(spark, data_dir).history(DAILY).agg(F.max("gen_date")).scalar()
    return timeline.find_gaps(daily_df, latest_date)
