"""Test that splitting skewed groups into slices does not change results."""

import itertools
import random
import statistics

import pytest
from pyspark.sql.functions import col

from sunledger.operators import history, ordered
from sunledger.operators.rows import cast_decimals_to_double
from sunledger.queries import records_sql
from sunledger.schemas import DAILY, SCRAPED_DAYS, SCRAPED_SYSTEMS
from sunledger.sources.store import Store
from tests.tables import assert_matches_sql, assert_same_rows, open_duckdb

RNG = random.Random(3)
ROWS = [
    (
        RNG.choice([0, 0, RNG.randrange(60)]),
        sort_key,
        RNG.choice([None, 1.0, 1.0, 1.0, 2.5]),
    )
    for sort_key in range(900)
]
GROUPS = [
    list(rows)
    for _, rows in itertools.groupby(
        sorted(ROWS, key=lambda row: row[:2]), key=lambda row: row[0]
    )
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        ROWS[::-1], "team int, place int, value double"
    ).coalesce(3)


def test_skewed_group_is_split_into_multiple_slices(rows):
    sliced = ordered.SlicedGroups(rows, ["team"], ["place"], slice_rows=20)
    slice_sizes = [
        row["count"] for row in sliced.rows.groupBy(*sliced.key).count().collect()
    ]
    assert sum(slice_sizes) == len(ROWS)
    assert max(slice_sizes) < len(GROUPS[0]) / 4


@pytest.mark.parametrize("slice_rows", [1, 20, ordered.SLICE_ROWS])
def test_runs_continue_across_slices(rows, slice_rows):
    expected = []
    for group in GROUPS:
        run_no = 1
        for previous, row in zip([None, *group], group):
            changed = previous is not None and previous[2] != row[2]
            run_no += changed
            expected.append((row[1], previous and previous[2], changed, run_no))
    runs_df = ordered.with_runs(rows, ["team"], ["place"], ["value"], slice_rows)
    assert_same_rows(
        runs_df.select("place", "previous.value", "changed", "run_no"), expected
    )


@pytest.mark.parametrize("slice_rows", [20, ordered.SLICE_ROWS])
def test_row_numbers_and_medians_are_exact(rows, slice_rows):
    row_numbers = [
        (row[1], row_number)
        for group in GROUPS
        for row_number, row in enumerate(group, 1)
    ]
    assert_same_rows(
        ordered.with_row_number(rows, ["team"], ["place"], slice_rows).select(
            "place", "position"
        ),
        row_numbers,
    )
    medians = [
        (group[0][0], float(statistics.median(row[1] * 7 % 50 for row in group)))
        for group in GROUPS
    ]
    values_df = rows.withColumn("value", col("place") * 7 % 50)
    assert_same_rows(
        ordered.median_per_group(values_df, ["team"], "value", "place", slice_rows),
        medians,
    )


def test_histories_match_reference_sql_with_small_slices(spark, odd_dir):
    store = Store(spark, odd_dir)
    connection = open_duckdb(odd_dir)
    revisions_df = history.find_daily_revisions(
        store.read(SCRAPED_DAYS), store.live(DAILY), slice_rows=3
    )
    assert_matches_sql(
        cast_decimals_to_double(revisions_df), connection, records_sql.DAILY_REVISIONS
    )
    versions_df = history.build_spec_history(store.read(SCRAPED_SYSTEMS), slice_rows=2)
    assert_matches_sql(versions_df, connection, records_sql.SYSTEM_SPEC_HISTORY)
