"""Tests for as-of joins, using a brute-force search over all versions as the reference."""

import datetime
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from sunledger import runtime
from sunledger.operators import as_of
from sunledger.operators.as_of import as_of_join
from sunledger.operators.history import join_specs_as_of_crawl
from sunledger.operators.ordered import SlicedGroups
from sunledger.schemas import SCRAPED_DAYS, SCRAPED_SYSTEMS, SYSTEMS
from tests.site import SPEC_FORM_VALUES
from tests.tables import assert_same_rows, create_df, physical_plan


def brute_force(rows, versions, direction, allow_equal, tolerance):
    signs = {"backward": {-1}, "forward": {1}, "nearest": {-1, 1}}[direction] | (
        {0} if allow_equal else set()
    )
    for key, ts in rows:
        candidates = [
            (abs(version_ts - ts), version_ts, -revision)
            for version_key, version_ts, revision in versions
            if None not in (key, ts, version_ts)
            and version_key == key
            and (version_ts > ts) - (version_ts < ts) in signs
        ]
        distance, version_ts, negated_revision = min(
            candidates, default=(0, None, None)
        )
        is_match = version_ts is not None and (
            tolerance is None or distance <= tolerance
        )
        yield key, ts, *((version_ts, -negated_revision) if is_match else (None, None))


@pytest.mark.parametrize(
    ("direction", "allow_equal", "tolerance", "slice_rows"),
    [
        ("backward", True, None, 10_000),
        ("backward", False, 30, 4),
        ("forward", True, None, 4),
        ("nearest", False, None, 1),
        ("nearest", True, 3, 9),
    ],
)
def test_as_of_join_matches_brute_force(
    spark, direction, allow_equal, tolerance, slice_rows
):
    rng = random.Random(1)

    def random_key_and_ts():
        key = rng.choice([0, 0, 0, 0, None, rng.randrange(30)])
        return key, rng.choice([None, *rng.sample(range(-200, 200), 9)])

    rows = [random_key_and_ts() for _ in range(900)] * 2
    versions = [
        (*key_ts, revision)
        for key_ts in (random_key_and_ts() for _ in range(60))
        for revision in (1, 3, 3, 2)
    ]
    joined_df = as_of_join(
        spark.createDataFrame(rows, "key long, moment int"),
        spark.createDataFrame(versions, "key long, moment int, revision int"),
        *(["key"], "moment", ["revision"], direction, allow_equal, tolerance),
        slice_rows=slice_rows,
    )
    expected = brute_force(rows, versions, direction, allow_equal, tolerance)
    assert_same_rows(
        joined_df.select("key", "moment", "version.moment", "version.revision"),
        expected,
    )


def test_as_of_join_handles_timestamp_tolerance_and_overlapping_column_names(spark):
    noon = datetime.datetime(2023, 1, 1, 12)
    minute = datetime.timedelta(minutes=1)
    schema = "meter string, at timestamp_ntz, value int"
    readings_df = spark.createDataFrame(
        [("a", noon + n * minute, n) for n in (-1, 0, 5, 6)], schema
    )
    versions_df = spark.createDataFrame(
        [("a", noon, 70), ("a", noon, 80), ("b", noon, 90)], schema
    )
    joined_df = as_of_join(
        readings_df, versions_df, ["meter"], "at", tolerance=5 * minute, name="tariff"
    )
    assert_same_rows(
        joined_df.select("value", "tariff.value"),
        [(-1, None), (0, 80), (5, 80), (6, None)],
    )
    assert (
        as_of_join(readings_df, versions_df.limit(0), ["meter"], "at")
        .filter("version IS NULL")
        .count()
        == 4
    )
    with pytest.raises(ValueError, match="unknown direction"):
        as_of_join(readings_df, versions_df, ["meter"], "at", direction="sideways")


def test_hot_key_is_split_across_slices(spark, monkeypatch):
    captured = []
    monkeypatch.setattr(
        as_of,
        "SlicedGroups",
        lambda *args: captured.append(SlicedGroups(*args)) or captured[-1],
    )
    skewed_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 4100, id % 999) AS sid", "id"
    )
    joined_df = as_of_join(
        skewed_df, skewed_df.filter("id % 30000 = 0"), ["sid"], "id", slice_rows=2000
    )
    assert (
        joined_df.filter("sid = 4100 AND version.id = id - id % 30000").count()
        == 100_000
    )
    assert (
        captured[0]
        .rows.groupBy(*captured[0].key)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 15_000
    )


def test_capacity_increase_does_not_change_earlier_yields(spark):
    def make_spec_record(record_id, crawl_id, size, length=13):
        values = [*SPEC_FORM_VALUES[:2], size, *SPEC_FORM_VALUES[3:length]]
        return {
            "record_id": record_id,
            "crawl_id": crawl_id,
            "sid": 1,
            "kind": "info",
            "form_values": values,
        }

    base_row = {"date_text": "01/12/22", "generated_text": "20kWh"}
    daily_rows = [
        base_row | {"record_id": crawl_id, "crawl_id": crawl_id, "sid": 1}
        for crawl_id in (1, 2, 3, 4, 5, 5)
    ]
    specs = [
        make_spec_record(9, 2, "5kW"),
        make_spec_record(8, 2, "1kW"),
        make_spec_record(7, 3, "2kW", length=12),
        make_spec_record(6, 4, "10kW"),
        make_spec_record(5, 5, "?"),
    ]
    result_df = join_specs_as_of_crawl(
        create_df(
            spark,
            SCRAPED_DAYS,
            [*daily_rows, base_row | {"record_id": 6, "crawl_id": 9, "sid": 2}],
        ),
        create_df(spark, SCRAPED_SYSTEMS, specs),
        create_df(spark, SYSTEMS, [{"sid": 1, "size_w": 4000.0}]),
    )
    expected = [
        (1, "stored", None, 5.0),
        (2, "scraped", 9, 4.0),
        (3, "scraped", 9, 4.0),
        (4, "scraped", 6, 2.0),
    ]
    expected += [(5, "scraped", 5, None), (6, "none", None, None)]
    assert_same_rows(
        result_df.select("record_id", "spec_source", "spec_record_id", "kwh_per_kw"),
        expected,
    )


def test_skewed_crawl_uses_adaptive_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    base_df = create_df(
        session,
        SCRAPED_DAYS,
        [{"sid": 1, "crawl_id": 1, "date_text": "01/12/22", "generated_text": "20kWh"}],
    )
    duplicate_ids_df = session.range(60_000).selectExpr("id % 30000 AS record_id")
    daily_df = runtime.materialize(
        duplicate_ids_df.crossJoin(broadcast(base_df.drop("record_id"))), "days"
    )
    systems_df = create_df(session, SYSTEMS, [{"sid": 1, "size_w": 4000.0}])
    result_df = join_specs_as_of_crawl(
        daily_df, create_df(session, SCRAPED_SYSTEMS, []), systems_df
    )
    assert sorted((row.record_id, row.kwh_per_kw) for row in result_df.collect()) == [
        (n, 5.0) for n in range(30_000)
    ]
    assert "skew=true" in physical_plan(result_df)


def test_partitioned_distinct_bounds_partition_size_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(runtime, "DISTINCT_ROWS_PER_TASK", 500)
    for row_count in (5_000, 20_000):
        sizes_df = (
            runtime.partitioned_distinct(spark.range(row_count), row_count)
            .groupBy(spark_partition_id())
            .count()
        )
        total_rows, max_partition_rows = sizes_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        assert total_rows == row_count and max_partition_rows < 600
