"""Streaming ingestion of scraped records.

Corrections can arrive months late, so these queries use no watermark. State is persisted in the
store's tables, where a value is overwritten only by one with a newer origin. This makes it safe to
replay a micro-batch after a restart or to process batches out of order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc
from pyspark.sql.streaming import StreamingQuery

from sunledger.operators import validate
from sunledger.operators.merge import compute_upsert_rows
from sunledger.operators.normalize import is_full_form
from sunledger.operators.rows import first_per_key, join_skewed_to_aggregate
from sunledger.plans import records
from sunledger.plans.upsert import upsert
from sunledger.runtime import run_concurrently, materialize
from sunledger.schemas import (
    BIGINT,
    COUNTRIES,
    DAILY,
    DATE,
    MEASURE,
    SCRAPED_DAYS,
    SCRAPED_SYSTEMS,
    SYSTEMS,
    TOTAL,
    Table,
)
from sunledger.sources.scopes import build_period_filter
from sunledger.sources.store import Store
from sunledger.streaming.files import start
from sunledger.streaming.waiting import WaitingRoom

PENDING_SYSTEM_DETAILS = Table(
    "waiting_system_details",
    SCRAPED_SYSTEMS.columns,
    key=("sid", "kind"),
    removable=True,
)
LATEST_READINGS = Table(
    "latest_readings",
    {"sid": BIGINT, "gen_date": DATE, "generated_kwh": MEASURE},
    key=DAILY.key,
    field_groups={"origin": ("generated_kwh",)},
)
COUNTRY_TOTALS = Table(
    "country_totals",
    {
        "country_sid": BIGINT,
        "gen_date": DATE,
        "system_count": BIGINT,
        "valued_count": BIGINT,
        "generated_kwh": TOTAL,
    },
    key=("country_sid", "gen_date"),
)


def start_daily_upsert_stream(
    stream: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of daily records into the daily table."""
    return start(
        stream,
        store.create([DAILY]),
        "daily",
        partial(records.upsert_days, store=store),
        interval,
    )


def keep_systems_current(
    stream: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Apply a stream of partial updates to the system table, buffering detail records until their system is listed."""
    return start(
        stream,
        store.create([SYSTEMS]),
        "systems",
        partial(_patch_batch, store=store),
        interval,
    )


def start_country_totals_stream(
    stream: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain `COUNTRY_TOTALS` from a stream of daily records; a correction replaces that day's previous reading."""
    return start(
        stream,
        store.create([COUNTRY_TOTALS]),
        "country_totals",
        partial(_update_country_totals, store=store),
        interval,
    )


def _patch_batch(batch: DataFrame, store: Store) -> None:
    """Upsert a micro-batch of system records with their pending details, and buffer details for unknown systems."""
    pending_buffer = WaitingRoom(store, PENDING_SYSTEM_DETAILS)
    pending_df = pending_buffer.call(batch.select("sid"))
    batch = materialize(pending_df.unionByName(batch), "system-records")
    countries_df = store.keys(COUNTRIES)
    upsert_systems = partial(
        upsert, store, SYSTEMS, records.system_updates(batch, countries_df)
    )
    rejected_df = validate.get_rejected_records(
        validate.validate_system_records(batch, countries_df), SCRAPED_SYSTEMS
    )
    run_concurrently(
        store.spark,
        [upsert_systems, partial(store.put, validate.REJECTED_RECORDS, rejected_df)],
    )

    is_detail = (col("kind") == "location") | ((col("kind") == "info") & is_full_form())
    details_df = batch.filter(is_detail & col("sid").isNotNull())
    pending_buffer.update(
        pending_df,
        first_per_key(
            details_df, PENDING_SYSTEM_DETAILS.key, desc("crawl_id"), desc("record_id")
        ),
    )


def _update_country_totals(batch: DataFrame, store: Store) -> None:
    """Upsert a micro-batch's readings, then recompute the totals for each affected country and date."""
    parsed = records.read_series(batch, SCRAPED_DAYS, store)
    readings_df = parsed.updates("daily").select(*LATEST_READINGS.stored_schema.names)
    existing_df = store.create([LATEST_READINGS]).live(
        LATEST_READINGS, parsed.scope("daily")
    )
    store.put(
        LATEST_READINGS,
        compute_upsert_rows(
            existing_df, readings_df, LATEST_READINGS, one_per_key=True
        ),
    )
    store.put(COUNTRY_TOTALS, compute_affected_totals(store, readings_df))


def compute_affected_totals(store: Store, readings_df: DataFrame) -> DataFrame:
    """Aggregate `LATEST_READINGS` for each country and date affected by `readings_df`, reading only those dates."""
    system_countries_df = store.read(SYSTEMS).select("sid", "country_sid")
    affected_keys_df = (
        readings_df.join(system_countries_df, "sid")
        .select(*COUNTRY_TOTALS.key)
        .distinct()
    )
    date_filter = build_period_filter(
        LATEST_READINGS, readings_df.agg(collect_set("gen_date")).first()[0]
    )
    return (
        join_skewed_to_aggregate(
            store.live(LATEST_READINGS, [date_filter]).join(system_countries_df, "sid"),
            affected_keys_df,
            COUNTRY_TOTALS.key,
            "left_semi",
        )
        .groupBy(*COUNTRY_TOTALS.key)
        .agg(
            count("*").alias("system_count"),
            count("generated_kwh").alias("valued_count"),
            F.sum("generated_kwh").alias("generated_kwh"),
        )
    )
