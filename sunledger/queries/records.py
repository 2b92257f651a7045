"""Jobs that parse and validate scraped records and merge them into the store."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from sunledger.operators import history, normalize, sketches
from sunledger.operators.rollups import PERIOD_KEY, union_grains
from sunledger.operators.rows import cast_decimals_to_double, join_skewed_to_aggregate
from sunledger.operators.validate import REJECTED_RECORDS
from sunledger.plans import records
from sunledger.plans.upsert import MergeResult
from sunledger.queries.common import open_output_store, read_raw, prepare_working_store
from sunledger.runtime import run_concurrently
from sunledger.schemas import (
    COUNTRIES,
    DAILY,
    DAILY_MEASURES,
    MONTHLY,
    PERIOD_MEASURES,
    PERIOD_SERIES,
    SCRAPED_DAYS,
    SCRAPED_PERIODS,
    SCRAPED_SYSTEMS,
    SCRAPED_TABLES,
    SYSTEMS,
    Table,
)
from sunledger.sources.store import Store, read_table

_MERGE_REPORT = ("action", "stored_pk", "batch_origin.record_id")


def _normalize_records(raw: DataFrame, grain: str) -> DataFrame:
    return cast_decimals_to_double(
        normalize.normalize_series(raw, grain, ["record_id", "sid"]).distinct()
    )


def _load_normalized_periods(
    spark: SparkSession, data_dir: str, grain: str
) -> DataFrame:
    return _normalize_records(
        read_raw(spark, data_dir, SCRAPED_PERIODS).filter(col("grain") == grain), grain
    )


def _merge_scraped_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    source: Table,
    targets: Iterable[Table],
) -> dict[str, MergeResult]:
    """Merge a scraped table into the working store, parsing its records while the target tables are copied."""
    input_store = Store(spark, data_dir)
    store = open_output_store(spark, output)
    raw = read_raw(spark, data_dir, source)
    parse = partial(
        records.read_series,
        raw,
        source,
        store if store.exists(SYSTEMS) else input_store,
    )
    batch, _ = run_concurrently(
        spark, [parse, partial(store.copy_from, input_store, [SYSTEMS, *targets])]
    )
    return records.merge_series(batch, raw, source, store)


def normalize_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw daily record into a date, kWh values and a time of day."""
    return _normalize_records(read_raw(spark, data_dir, SCRAPED_DAYS), "daily")


def normalize_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw weekly record into an ISO week and typed measures."""
    return _load_normalized_periods(spark, data_dir, "weekly")


def normalize_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw monthly record into a calendar month and typed measures."""
    return _load_normalized_periods(spark, data_dir, "monthly")


def normalize_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw yearly record into a year and typed measures."""
    return _load_normalized_periods(spark, data_dir, "yearly")


def normalize_system_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each complete specification form into counts, watts, degrees and text fields."""
    return normalize.normalize_specs(
        read_raw(spark, data_dir, SCRAPED_SYSTEMS), ["record_id", "sid"]
    ).distinct()


def quarantine_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and rejected scraped records separately, and return the rejected records with their reasons."""
    scraped = {table: read_raw(spark, data_dir, table) for table in SCRAPED_TABLES}
    output_store = open_output_store(spark, output)
    records.validate_and_quarantine(scraped, Store(spark, data_dir), output_store)
    return output_store.read(REJECTED_RECORDS).drop("raw_values")


def upsert_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert daily records into the daily table and return each row with its merge action and source record ID."""
    outcome = _merge_scraped_table(spark, data_dir, output, SCRAPED_DAYS, [DAILY])[
        "daily"
    ].outcome()
    return cast_decimals_to_double(
        outcome.select(*DAILY.key, *DAILY_MEASURES, *_MERGE_REPORT)
    )


def assign_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert daily records, assigning surrogate keys to new rows, and return the key of every row."""
    result = _merge_scraped_table(spark, data_dir, output, SCRAPED_DAYS, [DAILY])[
        "daily"
    ]
    return result.outcome().select(
        *DAILY.key, "pk", "stored_pk", result.is_inserted().alias("is_new")
    )


def upsert_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert period records into their grain's table and return each row with its merge action and source record ID."""
    results = _merge_scraped_table(
        spark, data_dir, output, SCRAPED_PERIODS, PERIOD_SERIES.values()
    )
    outcomes = union_grains(
        {grain: result.outcome() for grain, result in results.items()}
    )
    return cast_decimals_to_double(
        outcomes.select(*PERIOD_KEY, *PERIOD_MEASURES, *_MERGE_REPORT)
    )


def patch_systems(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply partial updates from scraped records to the systems table and return the resulting rows."""
    store = prepare_working_store(spark, data_dir, output, [COUNTRIES, SYSTEMS])
    outcome = records.patch_systems(
        read_table(spark, data_dir, SCRAPED_SYSTEMS), store
    ).outcome()
    return outcome.select(*SYSTEMS.columns, "action", "stored_pk").drop("pk")


def insert_missing_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append monthly records that match no stored row; `key_rows` above 1 indicates a duplicate natural key."""
    store = prepare_working_store(spark, data_dir, output, [SYSTEMS, MONTHLY])
    result = records.append_missing(
        read_raw(spark, data_dir, SCRAPED_PERIODS), store, "monthly"
    )
    monthly_df = store.read(MONTHLY, with_origins=True)
    key_counts = monthly_df.groupBy(*MONTHLY.key).agg(count("*").alias("key_rows"))
    inserted = join_skewed_to_aggregate(
        monthly_df.filter(result.is_inserted()), key_counts, MONTHLY.key
    )
    return cast_decimals_to_double(
        inserted.select("origin.record_id", *MONTHLY.key, *PERIOD_MEASURES, "key_rows")
    )


def daily_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of a daily generation value by a later record."""
    daily_df = Store(spark, data_dir).live(DAILY)
    revisions = history.find_daily_revisions(
        read_raw(spark, data_dir, SCRAPED_DAYS), daily_df
    )
    return cast_decimals_to_double(revisions)


def system_spec_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each system's panel count, size, inverter and tilt, versioned by crawl ID."""
    return history.build_spec_history(read_table(spark, data_dir, SCRAPED_SYSTEMS))


def days_with_spec_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily record to the specification as of its crawl, so that later upgrades don't distort yields."""
    system_records, systems = (
        read_table(spark, data_dir, table) for table in (SCRAPED_SYSTEMS, SYSTEMS)
    )
    daily_records = read_raw(spark, data_dir, SCRAPED_DAYS)
    return cast_decimals_to_double(
        history.join_specs_as_of_crawl(daily_records, system_records, systems)
    )


def approx_scrape_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of systems and system-days in the daily records, per month and overall."""
    return sketches.scrape_coverage(read_table(spark, data_dir, SCRAPED_DAYS))


def approx_hot_systems(
    spark: SparkSession, data_dir: str, min_percent: float = 1
) -> DataFrame:
    """Find heavy hitters: systems estimated to account for at least `min_percent` percent of the daily records."""
    return sketches.find_hot_systems(
        read_table(spark, data_dir, SCRAPED_DAYS), min_percent
    )
