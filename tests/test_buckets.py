"""Tests that the bucketed copy stays in sync with the store and supports shuffle-free joins."""

import datetime

import pytest
from pyspark.sql.functions import col, lit

from sunledger.operators import ledgers
from sunledger.operators.relations import with_children
from sunledger.plans import records
from sunledger.queries.ledgers import estimate_unreported_days, yearly_ledger
from sunledger.runtime import session_setting
from sunledger.schemas import (
    COUNTRIES,
    DAILY,
    MONTHLY,
    SCRAPED_PERIODS,
    SERIES,
    SYSTEMS,
)
from sunledger.sources.buckets import BucketedCopy
from sunledger.sources.store import WRITE_NO, Store
from tests.tables import assert_same_rows, create_df, physical_plan


@pytest.fixture
def no_broadcasts(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def test_joins_between_series_have_no_exchange(spark, odd_dir, tmp_path, no_broadcasts):
    plans = [
        physical_plan(job(spark, odd_dir, str(tmp_path)))
        for job in (yearly_ledger, estimate_unreported_days)
    ]
    bucketed = BucketedCopy(spark, f"{tmp_path}/by_system")
    series = {grain: (table, bucketed.live(table)) for grain, table in SERIES.items()}
    plans.append(physical_plan(with_children(bucketed.live(SYSTEMS), series)))
    plans.append(
        physical_plan(bucketed.live(DAILY).join(bucketed.live(SYSTEMS), "sid"))
    )
    assert [plan.count("SortMergeJoin") for plan in plans] == [4, 1, 1, 1]
    assert not any("Exchange" in plan for plan in plans) and "Sort [" not in plans[-1]


def test_refresh_shuffles_only_changed_rows(spark, store, odd_dir, tmp_path):
    source = Store(spark, odd_dir)
    location = str(tmp_path / "it's a copy")
    store.copy_from(source, [SYSTEMS, MONTHLY])

    def refresh(origin=store, buckets=None):
        bucketed = BucketedCopy(spark, location, buckets)
        action = bucketed.refresh(origin, [MONTHLY])[MONTHLY.name]
        assert_same_rows(
            bucketed.live(MONTHLY),
            origin.live(MONTHLY).select(*MONTHLY.columns).collect(),
        )
        return action, len(bucketed.live(MONTHLY).inputFiles())

    assert [refresh(buckets=3), refresh()] == [("built", 3), ("kept", 3)]
    records.append_missing(source.read(SCRAPED_PERIODS), store, "monthly")
    store.put(
        MONTHLY,
        store.read(MONTHLY)
        .filter("gen_month = 12")
        .withColumn("fit_credit", lit("revised")),
    )
    merged_df = BucketedCopy(spark, location).merged_with(
        MONTHLY, store.history(MONTHLY, [col(WRITE_NO) > 1])
    )
    bucketed_branch = [
        line
        for line in physical_plan(merged_df).splitlines()
        if not line.strip().startswith(":")
    ]
    assert "Bucketed: true" in bucketed_branch[-1] and not any(
        "Exchange" in line for line in bucketed_branch
    )
    assert refresh() == ("merged", 3)

    store.replace(MONTHLY, store.read(MONTHLY).filter("gen_year = 2020"))
    assert [refresh(), refresh(buckets=2), refresh(source)] == [
        ("built", 3),
        ("built", 2),
        ("built", 2),
    ]
    assert not [
        table.name for table in spark.catalog.listTables() if not table.isTemporary
    ]


def test_rejects_uncopied_tables_and_tables_not_keyed_by_system(
    spark, odd_dir, tmp_path
):
    bucketed = BucketedCopy(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        bucketed.live(DAILY)
    with pytest.raises(ValueError, match="countries"):
        bucketed.refresh(Store(spark, odd_dir), [COUNTRIES])


def test_imputation_splits_monthly_remainder_across_missing_days(spark):
    daily_rows = [
        {"sid": 1, "gen_date": datetime.date(2022, 2, day), "generated_kwh": 10}
        for day in range(1, 27)
    ]
    daily_rows += [
        {"sid": 1, "gen_date": datetime.date(2022, 2, 27)},
        daily_rows[0] | {"gen_date": datetime.date(2022, 3, 1)},
    ]
    totals = {1: 9, 2: 275, 3: 9}
    monthly_rows = [
        {"sid": 1, "gen_year": 2022, "gen_month": month, "generated_kwh": kwh}
        for month, kwh in totals.items()
    ]
    imputed_df = ledgers.impute_missing_days(
        create_df(spark, DAILY, daily_rows), create_df(spark, MONTHLY, monthly_rows)
    )
    assert_same_rows(
        imputed_df, [(1, datetime.date(2022, 2, day), 2, 15.0, 7.5) for day in (27, 28)]
    )
