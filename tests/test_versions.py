"""Tests for diffing two store versions, with a brute-force reference that compares all live rows."""

import math

import pytest
from pyspark.sql.functions import col, expr, lit, rand, udf

from sunledger.operators import difference
from sunledger.operators.difference import (
    filter_to_changed_ranges,
    build_range_levels,
    diff_rows,
)
from sunledger.plans.versions import diff_table
from sunledger.runtime import materialize
from sunledger.schemas import DAILY, MONTHLY, STORE_TABLES, SYSTEMS
from sunledger.sources.store import Store
from tests.brute_force import Crawl
from tests.tables import assert_same_rows, physical_plan


def brute_force(old, new):
    def nan_safe_equal(left, right):
        return left == right or (left != left and right != right)

    for table in STORE_TABLES:
        compare_columns = sorted(table.columns.keys() - {"pk"})
        for key in old[table.name].keys() | new[table.name].keys():
            before, after = old[table.name].get(key, {}), new[table.name].get(key, {})
            changed_columns = [
                name
                for name in compare_columns
                if not nan_safe_equal(before.get(name), after.get(name))
            ]
            period = (
                (key[1].year, key[1].timetuple().tm_yday)
                if table is DAILY
                else (*key[1:], 0, 0)[:2]
            )
            change = (
                ("changed", ",".join(changed_columns))
                if before and after
                else ("added" if after else "removed", None)
            )
            if changed_columns:
                kwh_values = before.get("generated_kwh"), after.get("generated_kwh")
                yield table.name, key[0], *period, *change, before.get(
                    "pk"
                ), *kwh_values


def test_diff_compares_only_live_row_values(spark, store, odd_dir):
    old_store = Store(spark, odd_dir)
    store.replace(
        MONTHLY,
        old_store.live(MONTHLY)
        .select(*MONTHLY.columns)
        .withColumn("pk", col("pk") + 1),
    )
    store.put(MONTHLY, store.read(MONTHLY).withColumn("fit_credit", lit("for a while")))
    store.put(MONTHLY, store.read(MONTHLY, within=[col("write_no") == 1]))
    assert diff_table(old_store, store, MONTHLY).isEmpty()
    assert_same_rows(
        diff_table(old_store, store, SYSTEMS).groupBy("change").count(),
        [("removed", 40)],
    )


def test_diff_handles_nulls_nan_and_signed_zeros(spark):
    old_rows = [
        (1, math.nan, 0.0),
        (2, None, 1.0),
        (3, 1.0, None),
        (4, None, None),
        (-(2**63), 1.0, 1.0),
    ]
    new_rows = [
        (1, math.nan, -0.0),
        (2, 1.0, None),
        (3, math.nan, None),
        (4, None, None),
        (2**63 - 1, None, None),
    ]
    dfs = (
        spark.createDataFrame(rows, "id long, b double, a double")
        for rows in (old_rows, new_rows)
    )
    diff_df = diff_rows(
        *filter_to_changed_ranges(*dfs, build_range_levels("id", -(2**63), 2**63 - 1)),
        ["id"],
        ["b", "a"],
    )
    expected = [(2, "changed", ["a", "b"]), (3, "changed", ["b"])]
    expected += [(-(2**63), "removed", None), (2**63 - 1, "added", None)]
    assert_same_rows(diff_df.select("id", "change", "changed_columns"), expected)


def test_unchanged_ranges_are_pruned_before_shuffle(spark, tmp_path):
    df = spark.range(200_000).select(
        expr("id div 10").alias("sid"), col("id").alias("value")
    )
    df.write.parquet(str(tmp_path / "old"))
    old_df = spark.read.parquet(str(tmp_path / "old"))
    new_df = df.replace({5: -1, 70_001: -1, 70_011: -1}, subset="value").orderBy(
        rand(1)
    )
    levels = build_range_levels("sid", 0, 19_999)
    assert levels == [{"sid": 7}, {"sid": 0}]
    pruned_df, _ = filter_to_changed_ranges(old_df, new_df, levels)
    assert_same_rows(
        pruned_df.groupBy("sid").count(), [(0, 10), (7000, 10), (7001, 10)]
    )
    assert "hashpartitioning" not in physical_plan(
        pruned_df
    ) and "LessThanOrEqual(sid,7001)" in physical_plan(pruned_df)
    assert [
        pruned_df.count()
        for pruned_df in filter_to_changed_ranges(old_df, new_df, levels, max_ranges=2)
    ] == [2 * 128 * 10] * 2


def test_changed_range_detection_scans_each_version_once(
    spark, store, odd_dir, monkeypatch
):
    old_store = Store(spark, odd_dir)
    rows_read = spark.sparkContext.accumulator(0)
    original_history = Store.history_by_year
    store.replace(
        MONTHLY, old_store.read(MONTHLY).withColumn("fit_credit", lit("another"))
    )
    n_rows = old_store.read(MONTHLY).count()
    count_reads_udf = udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        Store,
        "history_by_year",
        lambda *args: original_history(*args).filter(count_reads_udf()),
    )
    diff_table(old_store, store, MONTHLY)
    assert rows_read.value == 2 * n_rows


def test_range_count_and_bounds_do_not_rescan_materialized_ranges(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        difference,
        "materialize",
        lambda *args: materialize(*args).filter(count_reads_udf()),
    )
    unchanged_rows = [(2020, 1), (2021, 5), (2023, 9)]
    added_rows = [(2021, 7), (2022, -3)]
    old_df, new_df = (
        spark.createDataFrame(rows, "year int, sid long")
        for rows in (unchanged_rows, unchanged_rows + added_rows)
    )
    _, pruned_df = filter_to_changed_ranges(old_df, new_df, [{"year": 0, "sid": 0}])
    assert rows_read.value == 0
    assert_same_rows(pruned_df, added_rows)


def test_identical_versions_with_nulls_and_duplicates_have_no_changed_ranges(spark):
    df = spark.createDataFrame(
        [(1, None), (None, ""), (None, None)] * 2, "sid long, note string"
    )
    assert [
        pruned_df.count()
        for pruned_df in filter_to_changed_ranges(df, df, [{"sid": 0}])
    ] == [0, 0]


@pytest.mark.parametrize(
    ("max_ranges", "sids"),
    [(9, [-3, 1, 2]), (3, range(-4, 4)), (1, [*range(-8, 8), None])],
)
def test_range_filter_handles_null_keys_and_duplicates_at_each_level(
    spark, max_ranges, sids
):
    old_rows = [(sid, None) for sid in (*range(-8, 8), None)] * 2
    new_rows = [*old_rows[:-1], (-3, "new"), (1, None), (2, "")]
    old_df, new_df = (
        spark.createDataFrame(rows, "sid long, note string")
        for rows in (old_rows, new_rows)
    )
    pruned_dfs = filter_to_changed_ranges(
        old_df, new_df, [{"sid": 2}, {"sid": 0}], max_ranges
    )
    for pruned_df, rows in zip(pruned_dfs, (old_rows, new_rows)):
        assert_same_rows(pruned_df, [row for row in rows if row[0] in sids])


def test_range_filter_handles_empty_versions(spark):
    df = spark.createDataFrame([(1, None)], "sid long, note string")
    levels = build_range_levels("sid", 0, 2**20)
    assert [
        pruned_df.count()
        for pruned_df in filter_to_changed_ranges(df.limit(0), df, levels)
    ] == [0, 1]
    assert [
        pruned_df.count()
        for pruned_df in filter_to_changed_ranges(df.limit(0), df.limit(0), levels)
    ] == [0, 0]
