"""Tests for load idempotency, order independence, restartability and rejected record tracking."""

import datetime
import json
import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, date_add, date_format, desc, expr, lit, when

from sunledger.operators import merge
from sunledger.operators.extract import REJECTED_ROWS
from sunledger.operators.rollups import ROLLUPS, aggregate_by_period
from sunledger.operators.validate import REJECTED_RECORDS
from sunledger.plans import batches, records, upsert
from sunledger.plans.rollups import refresh_rollup
from sunledger.queries import records_sql, reports, reports_sql
from sunledger.queries import records as record_jobs
from sunledger.runtime import session_setting
from sunledger.schemas import (
    COUNTRIES,
    DAILY,
    DAILY_MEASURES,
    SCRAPED_DAYS,
    SCRAPED_PERIODS,
    SCRAPED_SYSTEMS,
    SCRAPED_TABLES,
    SERIES,
    STORE_TABLES,
    SYSTEMS,
)
from sunledger.sources.store import Store
from tests.brute_force import Crawl
from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs,
    create_df,
    open_duckdb,
    physical_plan,
    read_rows,
    count_output_rows,
    stop_once_at,
)


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Store(spark, odd_dir)


@parametrize_jobs(record_jobs.assign_keys)
def test_assigns_unused_keys_to_new_rows_and_preserves_existing_keys(result, data_dir):
    expected_sql = f"SELECT sid, gen_date, stored_pk, stored_pk IS NULL AS is_new FROM ({records_sql.UPSERT_DAILY})"
    assert_matches_sql(result.drop("pk"), open_duckdb(data_dir), expected_sql)
    rows = result.collect()
    new_keys = [row.pk for row in rows if row.is_new]
    assert all(row.pk == row.stored_pk for row in rows if not row.is_new)
    assert len(set(new_keys)) == len(new_keys) and all(key > 0 for key in new_keys)
    assert not set(new_keys) & {row["pk"] for row in read_rows(data_dir, DAILY.name)}


def test_surrogate_keys_do_not_depend_on_order_or_partitioning(spark):
    input_df = spark.range(200_000).withColumn(
        "pk", when(col("id") % 9 == 0, -col("id"))
    )
    first_df, second_df = (
        merge.assign_surrogate_keys(df, ["id"], 50)
        for df in (input_df, input_df.repartition(5).orderBy(desc("id")))
    )
    assert first_df.exceptAll(second_df).isEmpty()
    assert first_df.select("pk").distinct().count() == 200_000
    assert first_df.filter(col("pk").between(1, 50)).isEmpty()


def test_very_large_stored_key_does_not_exhaust_key_range(spark):
    assert (
        merge.highest_pk(spark.createDataFrame([(-3,), (7,), (2**63 - 1,)], "pk long"))
        == 7
    )


def test_raises_when_key_range_is_exhausted(spark):
    df = spark.range(3).withColumn("pk", lit(None).cast("bigint"))
    with pytest.raises(Exception, match="no keys are left"):
        merge.assign_surrogate_keys(df, ["id"], merge.KEY_LIMIT - 2).collect()


def test_daily_upsert_is_order_independent_and_idempotent(store, odd, odd_dir):
    store.copy_from(odd, [SYSTEMS, DAILY])
    scraped_df = odd.read(SCRAPED_DAYS)
    records.upsert_days(scraped_df.filter("crawl_id > 2"), store)
    initial_keys = set(store.read(DAILY).select("pk", *DAILY.key).collect())
    records.upsert_days(scraped_df.filter("crawl_id <= 2"), store)
    outcome_df = records.upsert_days(scraped_df, store).outcome()

    rerun_projection = "* EXCLUDE (stored_pk) REPLACE (replace(action, 'inserted', 'updated') AS action)"
    expected = open_duckdb(odd_dir).sql(
        f"SELECT {rerun_projection} FROM ({records_sql.UPSERT_DAILY})"
    )
    assert_same_rows(
        outcome_df.select(*DAILY.key, *DAILY_MEASURES, "action", "origin.record_id"),
        expected.fetchall(),
    )
    final_keys = store.read(DAILY).select("pk", *DAILY.key).collect()
    assert len({row.pk for row in final_keys}) == len(final_keys)
    assert (
        set(odd.read(DAILY).select("pk", *DAILY.key).collect())
        <= initial_keys
        <= set(final_keys)
    )
    rejected_rows = store.read(REJECTED_RECORDS).collect()
    assert len({row.record_id for row in rejected_rows}) == len(rejected_rows)
    assert {row.reason for row in rejected_rows} == {
        "missing_sid",
        "bad_period",
        "unknown_system",
    }


@pytest.mark.parametrize(
    "job",
    [
        record_jobs.upsert_daily,
        record_jobs.upsert_periods,
        record_jobs.patch_systems,
    ],
)
def test_rerun_reports_matched_keys_as_updated_and_leaves_tables_unchanged(
    spark, store, odd_dir, job
):
    first_rows = [
        row.asDict() for row in job(spark, odd_dir, output=store.location).collect()
    ]
    snapshots = {
        table: store.read(table).collect()
        for table in STORE_TABLES
        if store.exists(table)
    }
    rerun_df = job(spark, odd_dir, output=store.location).drop("stored_pk")
    assert_same_rows(
        rerun_df,
        [
            row | {"action": row["action"].replace("inserted", "updated")}
            for row in first_rows
        ],
    )
    assert {row["action"] for row in first_rows} > {"kept"}
    assert all(
        row.get("record_id") is None for row in first_rows if row["action"] == "kept"
    )
    for table, rows in snapshots.items():
        assert_same_rows(store.read(table), rows)


def test_merge_prunes_scan_to_batch_year_date_and_systems(spark, store, odd):
    store.copy_from(odd, [SYSTEMS, DAILY])
    records.upsert_days(odd.read(SCRAPED_DAYS), store)
    batch_df = create_df(
        spark,
        SCRAPED_DAYS,
        [{"record_id": 900, "crawl_id": 9, "sid": 20, "date_text": "03/01/21"}],
    )
    with patch.object(
        merge, "highest_pk", side_effect=AssertionError("scanned for the highest key")
    ):
        merge_result = records.upsert_days(batch_df, store)
    plan = physical_plan(
        store.live(DAILY, upsert.scope_of(DAILY, merge_result.updates))
    )
    assert len(re.findall(r"PartitionFilters: \[[^\]]*year#[0-9]+ = 2021", plan)) == 2
    assert plan.count("EqualTo(gen_date,2021-01-03)") == 2
    assert plan.partition("Exchange hashpartitioning")[2].count("LeftSemi") == 2
    inserted_df = (
        merge_result.outcome().filter("action != 'kept'").select(*DAILY.key, "action")
    )
    assert_same_rows(inserted_df, [(20, datetime.date(2021, 1, 3), "inserted")])


@pytest.mark.parametrize("one_per_key", [False, True])
def test_merge_scans_source_and_target_once(store, odd, one_per_key):
    batch = records.read_series(
        odd.read(SCRAPED_DAYS), SCRAPED_DAYS, store.copy_from(odd, [SYSTEMS, DAILY])
    )
    updates_df = batch.updates("daily")
    assert updates_df.count() == updates_df.select(*DAILY.key).distinct().count()
    with patch.object(Store, "put") as mock_put:
        upsert.upsert(store, DAILY, updates_df, one_per_key)
    plan = physical_plan(mock_put.call_args.args[1])
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "origin" in line
    ]
    assert len(scans) == 2 and plan.count("partial_max") == (not one_per_key)


def test_merge_and_key_assignment_share_one_shuffle_of_updates(store, odd):
    batch = records.read_series(
        odd.read(SCRAPED_DAYS), SCRAPED_DAYS, store.copy_from(odd, [SYSTEMS, DAILY])
    )
    with patch.object(Store, "put") as mock_put:
        for one_per_key in (False, True):
            upsert.upsert(store, DAILY, batch.updates("daily"), one_per_key, scope=())
    joined_df, bucketed_df = (call.args[1] for call in mock_put.call_args_list)
    plan = physical_plan(bucketed_df)
    # The other shuffle determines which stored keys are live.
    assert (
        plan.count("Exchange") == 2
        and plan.count("Sort [_lane") == 1
        and "Join" not in plan
    )
    assert_same_rows(bucketed_df, joined_df.collect())


@pytest.mark.parametrize(
    "source", [SCRAPED_DAYS, SCRAPED_PERIODS], ids=["days", "periods"]
)
def test_batch_scope_is_computed_during_write(odd, source):
    def get_normalized_plan(table, scope):
        return re.sub(
            r"(#|plan_id=)[0-9]+", "", physical_plan(odd.history(table, scope))
        )

    batch = records.read_series(odd.read(source), source, odd)
    for grain in batch.grains:
        with patch.object(
            batches, "scope_of", side_effect=AssertionError("read the batch again")
        ):
            observed_scope = batch.scope(grain)
        assert get_normalized_plan(
            SERIES[grain], observed_scope
        ) == get_normalized_plan(
            SERIES[grain], upsert.scope_of(SERIES[grain], batch.updates(grain))
        )


@pytest.mark.parametrize(("max_keys", "is_broadcast"), [(3, True), (2, False)])
def test_counts_batch_systems_when_broadcast_limit_may_be_exceeded(
    spark, store, monkeypatch, max_keys, is_broadcast
):
    sids = [-(2**63), 0, 2**63 - 1]
    store.put(
        SYSTEMS,
        create_df(
            spark,
            SYSTEMS,
            [{"sid": sid, "pk": pk, "country_sid": 7} for pk, sid in enumerate(sids)],
        ),
    )
    daily_rows = [
        {
            "record_id": n,
            "crawl_id": 1,
            "sid": sids[n % 3],
            "date_text": f"{n + 1}/1/21",
        }
        for n in range(9)
    ]
    for module in (batches, upsert):
        monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", max_keys)
    batch = records.read_series(
        create_df(spark, SCRAPED_DAYS, daily_rows), SCRAPED_DAYS, store
    )
    assert len(batch.scope("daily")) == 1 + is_broadcast
    assert (
        batch.merge_into(store, "daily").outcome().filter("action = 'inserted'").count()
        == 9
    )


def test_validates_records_against_systems_already_in_output(spark, store, odd_dir):
    store.put(
        SYSTEMS, create_df(spark, SYSTEMS, [{"sid": 41, "pk": 1, "country_sid": 7}])
    )
    upserted_df = record_jobs.upsert_daily(
        spark, odd_dir, output=store.location
    ).filter("action != 'kept'")
    assert {row.sid for row in upserted_df.collect()} == {41}


def test_reprocessing_clears_rejections_for_late_arriving_systems(spark, store, odd):
    def get_unknown_sids():
        return {
            row.sid
            for row in store.read(REJECTED_RECORDS)
            .filter("reason = 'unknown_system'")
            .collect()
        }

    records.upsert_days(odd.read(SCRAPED_DAYS), store.copy_from(odd, [SYSTEMS]))
    assert get_unknown_sids() == {41, 45, 99}
    store.put(
        SYSTEMS,
        create_df(
            spark,
            SYSTEMS,
            [{"sid": sid, "pk": sid, "country_sid": 7} for sid in (41, 45)],
        ),
    )
    records.upsert_days(odd.read(SCRAPED_DAYS).filter("sid != 45"), store)
    assert get_unknown_sids() == {45, 99}
    store.compact(REJECTED_RECORDS)
    assert get_unknown_sids() == {45, 99}


def test_replaying_older_system_records_is_a_noop(store, odd):
    store.copy_from(odd, [COUNTRIES, SYSTEMS])
    records.patch_systems(odd.read(SCRAPED_SYSTEMS), store)
    patched_rows = store.read(SYSTEMS).collect()
    records.patch_systems(odd.read(SCRAPED_SYSTEMS).filter("crawl_id = 1"), store)
    assert_same_rows(store.read(SYSTEMS), patched_rows)


def test_lists_rejects_without_full_scan_or_extra_shuffle(spark, store):
    store.replace(
        SYSTEMS,
        create_df(
            spark,
            SYSTEMS,
            [{"pk": sid, "sid": sid, "country_sid": 1} for sid in range(1000)],
        ),
    )
    # Generate 100 daily records per system, one of which has a null date.
    date_text = date_format(
        date_add(lit(datetime.date(2022, 1, 1)), (col("id") % 100).cast("int")),
        "dd/MM/yy",
    )
    columns = {
        "record_id": col("id"),
        "sid": expr("id div 100"),
        "date_text": when(col("id") % 100 > 0, date_text),
    }
    daily_df = (
        spark.range(100_000)
        .crossJoin(create_df(spark, SCRAPED_DAYS, [{"crawl_id": 1}]))
        .withColumns(columns)
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", "1"):
        batch = records.read_series(
            daily_df.select(*SCRAPED_DAYS.columns), SCRAPED_DAYS, store
        )
    rejected_df = batch.rejects()
    actual = [
        (row.sid, row.record_id, json.loads(row.raw_values)["record_id"])
        for row in rejected_df.collect()
    ]
    assert sorted(actual) == [(sid, 100 * sid, 100 * sid) for sid in range(1000)]
    assert batch.updates("daily").count() == 99_000
    assert 1000 <= count_output_rows(
        rejected_df, "Scan parquet "
    ) <= 25_000 and "Exchange" not in physical_plan(rejected_df)


@pytest.mark.parametrize("newest_only", [True, False])
@pytest.mark.parametrize("record_ids", [[], [1, 2], [3, 4, 5, 6], [1, 2, 3, 4, 5, 6]])
def test_lists_each_reject_once_despite_nulls_and_duplicates(
    spark, store, record_ids, newest_only
):
    store.replace(
        SYSTEMS, create_df(spark, SYSTEMS, [{"pk": 1, "sid": 1, "country_sid": 1}])
    )
    # Synthetic records with their expected rejection reason (None if valid).
    cases = [
        (1, 1, "01/02/22", None),
        (2, 1, "01/02/22", None),
        (3, None, None, "missing_sid"),
        (4, None, None, "missing_sid"),
        (5, 1, None, "bad_period"),
        (6, 2, "01/02/22", "unknown_system"),
        (6, 2, "", "bad_period"),
    ]
    cases = [case for case in cases if case[0] in record_ids]
    rows = [
        {"record_id": record_id, "crawl_id": 1, "sid": sid, "date_text": text}
        for record_id, sid, text, _ in cases
    ]
    batch = records.read_series(
        create_df(spark, SCRAPED_DAYS, rows * 2), SCRAPED_DAYS, store, newest_only
    )
    rejected_df = batch.rejects().select("record_id", "sid", "raw_label", "reason")
    assert_same_rows(rejected_df, [case for case in cases if case[-1]])
    accepted = [(record_id,) for record_id, *_, reason in cases if reason is None]
    assert_same_rows(
        batch.updates("daily").select("origin.record_id"),
        accepted[-1:] if newest_only else accepted * 2,
    )


def test_every_record_is_accepted_or_rejected_with_late_arriving_parents(
    spark, store, odd, odd_dir
):
    scraped_dfs = {table: odd.read(table) for table in SCRAPED_TABLES}
    records.validate_and_quarantine(
        scraped_dfs
        | {SCRAPED_SYSTEMS: scraped_dfs[SCRAPED_SYSTEMS].filter("kind != 'ladder'")},
        odd,
        store,
    )
    record_jobs.quarantine_records(spark, odd_dir, output=store.location)
    rejected_rows = store.read(REJECTED_RECORDS).collect()
    assert all(
        json.loads(row.raw_values)["record_id"] == row.record_id
        for row in rejected_rows
    )
    for table in SCRAPED_TABLES:
        rejected_ids = [
            row.record_id for row in rejected_rows if row.table_name == table.name
        ]
        accepted_ids = [
            row.record_id for row in store.read(records.accepted_table(table)).collect()
        ]
        assert sorted(accepted_ids + rejected_ids) == sorted(
            {row["record_id"] for row in read_rows(odd_dir, table.name)}
        )


def test_insert_missing_rows_is_idempotent(spark, store, odd_dir):
    assert not record_jobs.insert_missing_rows(
        spark, odd_dir, output=store.location
    ).isEmpty()
    assert record_jobs.insert_missing_rows(
        spark, odd_dir, output=store.location
    ).isEmpty()


def test_rollup_refresh_recovers_from_failure_after_daily_merge(spark, store, odd_dir):
    with stop_once_at("monthly_rollup"):
        reports.refresh_monthly_rollup(spark, odd_dir, output=store.location)
    refreshed_df = reports.refresh_monthly_rollup(spark, odd_dir, output=store.location)
    assert_matches_sql(
        refreshed_df, open_duckdb(odd_dir), reports_sql.REFRESH_MONTHLY_ROLLUP
    )


@pytest.mark.parametrize("grain", ["weekly", "yearly"])
def test_incremental_rollup_refresh_matches_full_recompute(store, odd, grain):
    refresh_rollup(
        odd.read(SCRAPED_DAYS), store.copy_from(odd, [SYSTEMS, DAILY]), grain
    )
    assert_same_rows(
        store.read(ROLLUPS[grain]),
        aggregate_by_period(store.live(DAILY), grain).collect(),
    )
