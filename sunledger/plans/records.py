"""Loads scraped records: raw text that crawlers have already extracted from pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, when

from sunledger.functions.text import trim
from sunledger.operators import normalize, validate
from sunledger.operators.merge import record_origin
from sunledger.operators.rows import first_per_key, union_all
from sunledger.operators.validate import MISSING_PARENT
from sunledger.plans.batches import SeriesBatch
from sunledger.plans.upsert import MergeResult, insert_missing, replace_by_key, upsert
from sunledger.runtime import run_concurrently, materialize
from sunledger.schemas import (
    COUNTRIES,
    PERIOD_SERIES,
    SCRAPED_DAYS,
    SCRAPED_PERIODS,
    SCRAPED_SYSTEMS,
    SERIES,
    SYSTEMS,
    Table,
)
from sunledger.sources.store import Store


class RecordBatch(SeriesBatch):
    """A batch of scraped records, with the `lowest` and `highest` accepted ids observed during materialization."""

    def __init__(
        self,
        typed_df: DataFrame,
        grains: Sequence[str],
        one_per_key: bool,
        ids: Observation,
    ) -> None:
        super().__init__(typed_df, grains, one_per_key)
        self._ids = ids

    def rejects(self) -> DataFrame:
        """Return the rejected records as deduplicated `REJECTED_RECORDS` rows."""
        return validate.unpack_rejections(self.rows, may_repeat=not self._one_per_key)

    def accepted_ids(self) -> Column:
        """Return a `record_id` predicate that covers all accepted records, including those dropped as superseded."""
        if not self._max_systems():
            # Spark drops observed metrics upstream of a shuffle that turns out to be empty.
            return lit(False)
        return col("record_id").between(
            self._ids.get["lowest"], self._ids.get["highest"]
        )


def read_series(
    records: DataFrame, source: Table, store: Store, newest_only: bool = True
) -> RecordBatch:
    """Parse daily or period records once and validate them against the store's systems.

    Crawls overlap, so most records are superseded by a newer one for the same period. `newest_only` deduplicates
    them in a shuffle that carries raw text only for rejected records. All rejected records are kept.
    """
    is_daily = source is SCRAPED_DAYS
    prevalidated_df = (
        validate.validate_daily_records(records)
        if is_daily
        else validate.validate_period_records(records)
    )
    validated_df = validate.require_system(
        prevalidated_df, store.history(SYSTEMS), records
    )
    key_cols = ["sid", "period_start", *([] if is_daily else ["grain"])]
    order_cols = ["crawl_id", "record_id"]
    measures = normalize.measure_columns("daily" if is_daily else "monthly")
    typed_df = validated_df.select(
        *key_cols, *order_cols, *measures, "reason", validate.rejection(source)
    )
    accepted_id = when(isnull("reason"), col("record_id"))
    ids = Observation()
    typed_df = typed_df.observe(
        ids, F.min(accepted_id).alias("lowest"), F.max(accepted_id).alias("highest")
    )
    if newest_only:
        # The reason is determined by the rest of the key, so it doesn't change the grouping. Sorting by it first
        # clusters the rejected records in each file, so a scan for them can skip the other Parquet pages.
        typed_df = first_per_key(
            typed_df,
            ["reason", *key_cols, "rejection.record_id"],
            *map(desc, order_cols),
        )
    grain = lit("daily") if is_daily else col("grain")
    typed_df = typed_df.withColumns({"origin": record_origin(), "grain": grain}).drop(
        *order_cols
    )
    return RecordBatch(
        typed_df,
        ["daily"] if is_daily else list(PERIOD_SERIES),
        one_per_key=newest_only,
        ids=ids,
    )


def system_updates(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Parse system records once into partial updates, each supplying only the fields of its record kind."""
    ladder_df = validate.get_accepted_ladder_records(records, countries).select(
        "sid",
        "id",
        "country_sid",
        trim("system_name").alias("system_name"),
        record_origin().alias("ladder_origin"),
    )
    specs_df = normalize.normalize_specs(
        records, ["sid", record_origin().alias("info_origin")]
    )
    locations_df = normalize.normalize_locations(
        records, ["sid", record_origin().alias("location_origin")]
    )
    return materialize(union_all([ladder_df, specs_df, locations_df]), "system-updates")


def _sync_rejected_records(
    store: Store,
    source: Table,
    rejects: DataFrame,
    record_ids: DataFrame,
    *bounds: Column,
) -> None:
    """Write a batch's rejects, and delete earlier rejections of its records whose parent now exists.

    Reading a streaming batch's ids rescans all its columns, and `replace_by_key` makes up to three passes. So it is
    given only the ids rejected for a missing parent, found in a single pass. All accepted ids must satisfy `bounds`.
    """
    may_be_stale = (col("table_name") == source.name) & (
        isnull("reason") | col("reason").isin(*MISSING_PARENT)
    )
    if store.exists(validate.REJECTED_RECORDS):
        orphan_ids = store.history(
            validate.REJECTED_RECORDS, [may_be_stale, *bounds]
        ).select("record_id")
        if orphan_ids.isEmpty():
            # There are no rejections to delete, so skip reading the batch's ids.
            record_ids = record_ids.limit(0)
        else:
            record_ids = materialize(
                orphan_ids.join(record_ids, "record_id", "left_semi"), "waiting-ids"
            )
    replace_by_key(store, validate.REJECTED_RECORDS, rejects, record_ids, may_be_stale)


def merge_series(
    batch: RecordBatch, records: DataFrame, source: Table, store: Store
) -> dict[str, MergeResult]:
    """Merge a batch from `read_series` into each grain's table, and write the rejected records."""
    merge_tasks = [partial(batch.merge_into, store, grain) for grain in batch.grains]
    rejects = batch.rejects()
    record_ids = records.select("record_id")
    sync_rejects = partial(
        _sync_rejected_records, store, source, rejects, record_ids, batch.accepted_ids()
    )
    *merge_results, _ = run_concurrently(store.spark, [*merge_tasks, sync_rejects])
    return dict(zip(batch.grains, merge_results))


def upsert_days(records: DataFrame, store: Store) -> MergeResult:
    """Upsert daily records of stored systems into the daily table, and write the rejected records."""
    return merge_series(
        read_series(records, SCRAPED_DAYS, store), records, SCRAPED_DAYS, store
    )["daily"]


def upsert_periods(records: DataFrame, store: Store) -> dict[str, MergeResult]:
    """Upsert period records of stored systems into their grain's table, and write the rejected records."""
    return merge_series(
        read_series(records, SCRAPED_PERIODS, store), records, SCRAPED_PERIODS, store
    )


def patch_systems(records: DataFrame, store: Store) -> MergeResult:
    """Merge ladder, specification and location records into complete system rows, and write the rejected records."""
    countries = store.keys(COUNTRIES)
    known_sids = validate.get_known_sids(
        records, store.create([SYSTEMS]).history(SYSTEMS), countries
    )

    def sync_rejects() -> None:
        validated_df = validate.require_system(
            validate.validate_system_records(records, countries), known_sids
        )
        rejects = validate.get_rejected_records(validated_df, SCRAPED_SYSTEMS)
        _sync_rejected_records(
            store, SCRAPED_SYSTEMS, rejects, records.select("record_id")
        )

    merge_result, _ = run_concurrently(
        store.spark,
        [
            lambda: upsert(store, SYSTEMS, system_updates(records, countries)),
            sync_rejects,
        ],
    )
    return merge_result


def append_missing(records: DataFrame, store: Store, grain: str) -> MergeResult:
    """Insert the valid rows of stored systems that are not yet in the grain's table. Existing rows are not updated."""
    if grain == "daily":
        batch = read_series(records, SCRAPED_DAYS, store, newest_only=False)
    else:
        batch = read_series(
            records.filter(col("grain") == grain),
            SCRAPED_PERIODS,
            store,
            newest_only=False,
        )
    return insert_missing(
        store, SERIES[grain], batch.updates(grain), "origin.record_id"
    )


def accepted_table(source: Table) -> Table:
    """Return the table to which `validate_and_quarantine` writes a scraped table's accepted records."""
    return replace(source, name=f"accepted_{source.name}")


def validate_and_quarantine(
    records: Mapping[Table, DataFrame], store: Store, output: Store
) -> None:
    """Validate the three scraped tables against a store, and write accepted and rejected records separately.

    Both overwrite an earlier run's tables in `output`, so a record with a late-arriving parent doesn't appear in both.
    """
    countries = store.keys(COUNTRIES)
    known_sids = validate.get_known_sids(
        records[SCRAPED_SYSTEMS], store.history(SYSTEMS), countries
    )
    prevalidated = {
        SCRAPED_DAYS: validate.validate_daily_records(records[SCRAPED_DAYS]),
        SCRAPED_PERIODS: validate.validate_period_records(records[SCRAPED_PERIODS]),
        SCRAPED_SYSTEMS: validate.validate_system_records(
            records[SCRAPED_SYSTEMS], countries
        ),
    }
    system_checks = [
        partial(validate.require_system, df, known_sids, records[source])
        for source, df in prevalidated.items()
    ]
    validated = dict(zip(prevalidated, run_concurrently(store.spark, system_checks)))
    results = {
        accepted_table(source): validate.get_accepted_records(df, source)
        for source, df in validated.items()
    }
    results[validate.REJECTED_RECORDS] = union_all(
        validate.get_rejected_records(df, source) for source, df in validated.items()
    )
    run_concurrently(
        store.spark,
        [partial(output.replace, table, df) for table, df in results.items()],
    )
