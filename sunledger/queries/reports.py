"""Rollups and reports on generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunledger.operators import fleet, reports, sketches, timeline
from sunledger.operators.rollups import ROLLUPS
from sunledger.operators.rows import cast_decimals_to_double
from sunledger.plans.rollups import build_rollup, refresh_rollup
from sunledger.queries.common import (
    open_output_store,
    read_live,
    read_raw,
    prepare_working_store,
)
from sunledger.schemas import (
    COUNTRIES,
    DAILY,
    EFFICIENCY,
    EXPORTED,
    GENERATED,
    MONTHLY,
    SCRAPED_DAYS,
    SYSTEMS,
    YEARLY,
)
from sunledger.sources.store import WRITE_NO, Store, read_table


def _write_and_read_rollup(
    spark: SparkSession, data_dir: str, output: str | None, grain: str
) -> DataFrame:
    output_store = open_output_store(spark, output)
    build_rollup(Store(spark, data_dir), output_store, grain)
    return cast_decimals_to_double(output_store.read(ROLLUPS[grain]))


def rollup_weekly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily readings by system and ISO week, and write the rollup."""
    return _write_and_read_rollup(spark, data_dir, output, "weekly")


def rollup_monthly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily readings by system and month, and write the rollup."""
    return _write_and_read_rollup(spark, data_dir, output, "monthly")


def rollup_yearly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily readings by system and year, and write the rollup."""
    return _write_and_read_rollup(spark, data_dir, output, "yearly")


def refresh_monthly_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the monthly rollup from the daily records, recomputing only the affected months."""
    store = prepare_working_store(spark, data_dir, output, [SYSTEMS, DAILY])
    write_no = refresh_rollup(read_raw(spark, data_dir, SCRAPED_DAYS), store, "monthly")
    table = ROLLUPS["monthly"]
    is_refreshed = (col(WRITE_NO) == write_no).alias("refreshed")
    return cast_decimals_to_double(
        store.live(table).select(*table.columns, is_refreshed)
    )


def rolling_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 30-day, year-to-date and lifetime generation for each system and day."""
    daily_df = read_live(spark, data_dir, DAILY, GENERATED)
    return cast_decimals_to_double(timeline.rolling_generation(daily_df))


def outage_runs(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Find each system's runs of consecutive zero-generation days and estimate the energy lost."""
    daily_df = read_live(spark, data_dir, DAILY, GENERATED)
    return timeline.find_outages(daily_df, min_days)


def country_monthly_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report generation, reporting capacity and daily yield per kilowatt by country and month."""
    store = Store(spark, data_dir)
    daily_df = store.live_by_system(DAILY, GENERATED)
    report = reports.country_monthly_yield(
        daily_df, store.read(SYSTEMS), store.read(COUNTRIES)
    )
    return cast_decimals_to_double(report)


def estimate_fleet_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total daily generation per country, imputing non-reporting systems from the yield of nearby ones."""
    store = Store(spark, data_dir)
    return cast_decimals_to_double(
        fleet.fleet_generation(
            store.live_measures(DAILY, GENERATED), store.read(SYSTEMS)
        )
    )


def country_top_systems(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the most efficient systems per country and year."""
    store = Store(spark, data_dir)
    yearly_df = store.live_by_system(YEARLY, GENERATED, EFFICIENCY)
    ranking = reports.country_top_systems(
        yearly_df, store.read(SYSTEMS), store.read(COUNTRIES), count
    )
    return cast_decimals_to_double(ranking)


def capacity_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the systems and capacity (kW) added per country and year, with running totals."""
    return reports.capacity_growth(
        read_table(spark, data_dir, SYSTEMS), read_table(spark, data_dir, COUNTRIES)
    )


def yield_by_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean yield for every combination of hemisphere, orientation, shading and panel brand, with subtotals."""
    monthly_df = read_live(spark, data_dir, MONTHLY, EFFICIENCY)
    return reports.yield_by_design(monthly_df, read_table(spark, data_dir, SYSTEMS))


def export_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed-in earnings and the credit per exported kilowatt-hour by country, year and currency."""
    monthly_df = read_live(spark, data_dir, MONTHLY, EXPORTED, "fit_credit")
    earnings = reports.export_earnings(monthly_df, read_table(spark, data_dir, SYSTEMS))
    return cast_decimals_to_double(earnings)


def degradation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate year-over-year yield retention per system and per panel brand."""
    monthly_df = read_live(spark, data_dir, MONTHLY, EFFICIENCY)
    return reports.degradation_rates(monthly_df, read_table(spark, data_dir, SYSTEMS))


def inverter_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per year on which a system's peak power hit its inverter limit, a sign of undersized inverters."""
    daily_df = read_live(spark, data_dir, DAILY, "peak_power")
    return reports.inverter_clipping(daily_df, read_table(spark, data_dir, SYSTEMS))


def approx_efficiency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile of daily yield for each country and month of the year."""
    daily_df = read_live(spark, data_dir, DAILY, EFFICIENCY)
    return sketches.efficiency_quantiles(daily_df, read_table(spark, data_dir, SYSTEMS))
