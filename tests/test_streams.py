"""Test that streams converge to the same state despite out-of-order input, duplicates and failures."""

import datetime
import random
import re

import pyarrow.parquet as pq
import pytest
from sunledger.operators.extract import REJECTED_ROWS
from sunledger.operators.pages import PARSED_PAGES, classify_fetches, parse_pages
from sunledger.operators.validate import REJECTED_RECORDS
from sunledger.queries import streams_sql
from sunledger.schemas import DAILY, SCRAPED_DAYS, SCRAPED_SYSTEMS, SYSTEMS
from sunledger.sources.store import Store
from sunledger.streaming import files, records
from tests.brute_force import Crawl
from tests.tables import (
    assert_same_rows,
    create_df,
    open_duckdb,
    physical_plan,
    read_rows,
    stop_once_at,
    to_arrow,
)


@pytest.fixture
def stream_in_disorder(spark, store, odd_dir, tmp_path):
    """Provide a helper that streams a table out of order in three overlapping files, failing once mid-second batch."""

    def run(job, source_table, target_table):
        store.copy_from(Store(spark, odd_dir))
        rows = read_rows(odd_dir, source_table.name)
        random.Random(4).shuffle(rows)
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        snapshots = []
        for batch_id in range(3):
            pq.write_table(
                to_arrow(source_table, rows[batch_id::3] + rows[:5]),
                input_dir / f"{batch_id}.parquet",
            )
            stream_df = files.read_stream(spark, str(input_dir), source_table)
            if batch_id == 1:
                with stop_once_at(target_table.name):
                    job(stream_df, store).awaitTermination()
            job(stream_df, store).awaitTermination()
            snapshots.append(store.read(target_table).collect())
        assert set(snapshots[0]) != set(snapshots[-1])
        return snapshots

    return run


def test_details_are_buffered_until_system_exists(stream_in_disorder, store, odd_dir):
    stream_in_disorder(records.keep_systems_current, SCRAPED_SYSTEMS, SYSTEMS)
    assert_same_rows(
        store.read(SYSTEMS).drop("pk"),
        open_duckdb(odd_dir).sql(streams_sql.STREAM_PATCH_SYSTEMS).fetchall(),
    )
    assert (
        store.read(records.PENDING_SYSTEM_DETAILS)
        .join(store.keys(SYSTEMS), "sid")
        .isEmpty()
    )
    rejects = store.read(REJECTED_RECORDS).collect()
    assert len({row.record_id for row in rejects}) == len(rejects)
    assert {row.reason for row in rejects} == {
        "missing_sid",
        "bad_kind",
        "short_form",
        "unknown_country",
    }


def test_totals_are_recomputed_only_for_affected_days_and_countries(
    spark, store, odd_dir
):
    daily_df = store.copy_from(Store(spark, odd_dir), [SYSTEMS, DAILY]).live(DAILY)
    store.put(
        records.LATEST_READINGS, daily_df.select(*records.LATEST_READINGS.columns)
    )
    day = datetime.date(2021, 1, 3)
    country_sid = read_rows(odd_dir, SYSTEMS.name)[0]["country_sid"]
    totals_df = records.compute_affected_totals(
        store, spark.createDataFrame([(0, day)], DAILY.key)
    )
    assert_same_rows(
        totals_df.select(*records.COUNTRY_TOTALS.key), [(country_sid, day)]
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*year#[0-9]+ = 2021", physical_plan(totals_df)
    )


@pytest.fixture
def deliver_days(spark, store, tmp_path):
    """Provide a helper that streams a file of (record_id, sid, day) records and returns how often Spark read them."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    store.put(
        SYSTEMS, create_df(spark, SYSTEMS, [{"sid": 1, "pk": 1, "country_sid": 7}])
    )

    def run(*batch):
        rows = [
            {"record_id": record_id, "crawl_id": 1, "sid": sid, "date_text": day}
            for record_id, sid, day in batch
        ]
        pq.write_table(
            to_arrow(SCRAPED_DAYS, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        query = records.start_daily_upsert_stream(
            files.read_stream(spark, str(input_dir), SCRAPED_DAYS), store
        )
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress) / max(
            len(rows), 1
        )

    return run


def test_daily_batch_is_rescanned_only_if_its_id_range_contains_rejects(deliver_days):
    assert deliver_days((5000, 99, "01/02/22"), (1, 1, "01/02/22")) == 1
    assert (
        deliver_days(*((record_id, 1, "02/02/22") for record_id in range(6000, 9000)))
        == 1
    )
    assert (
        deliver_days(
            *((record_id, 1, "03/02/22") for record_id in range(1001, 6000, 2))
        )
        == 2
    )


def test_rejects_are_cleared_by_id_with_superseded_duplicate_and_null_records(
    spark, store, deliver_days
):
    def read_rejects():
        return store.live(REJECTED_RECORDS).select("record_id", "reason")

    day = "01/02/22"
    deliver_days(
        (1, 2, day),
        (2, 2, day),
        (3, 98, day),
        (4, 99, day),
        (5, None, day),
        (6, 1, None),
        (None, 99, day),
    )
    store.put(
        SYSTEMS, create_df(spark, SYSTEMS, [{"sid": 2, "pk": 2, "country_sid": 7}])
    )
    unresolved = [
        (4, "unknown_system"),
        (5, "missing_sid"),
        (6, "bad_period"),
        (None, "unknown_system"),
    ]
    deliver_days()
    deliver_days((4, 99, day), (5, None, day))
    assert_same_rows(
        read_rejects(),
        [*unresolved, *((record_id, "unknown_system") for record_id in (1, 2, 3))],
    )
    # Record 1 is superseded by 7 in the same batch, 2 is not redelivered, and 3 is redelivered with a different sid.
    deliver_days(
        (1, 2, day),
        (1, 2, day),
        (7, 2, day),
        (3, 1, day),
        (4, 99, day),
        (None, 1, "02/02/22"),
    )
    assert_same_rows(read_rejects(), [*unresolved, (2, "unknown_system")])
