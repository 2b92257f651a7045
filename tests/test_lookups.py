import datetime

import pytest
from pyspark.sql.functions import upper

from sunledger.operators import lookups, relations
from sunledger.plans.upsert import get_or_create
from sunledger.queries import access, crawl
from sunledger.schemas import COUNTRIES, DAILY, SYSTEMS, YEARLY
from sunledger.sources.store import Store, read_table
from tests.tables import (
    assert_same_rows,
    create_df,
    physical_plan,
    read_rows,
    write_tables,
)


@pytest.fixture
def sizes(spark):
    return spark.createDataFrame(
        [(1, 9.0), (2, 10.0), (3, None), (4, 0.0)], "sid int, size double"
    )


@pytest.mark.parametrize(
    ("comparisons", "sids"),
    [
        ({}, [1, 2, 3, 4]),
        ({"gt": 9}, [2]),
        ({"ge": 0, "lt": 10}, [1, 4]),
        ({"le": 9, "ne": 0}, [1]),
        ({"eq": None}, [3]),
        ({"ne": None}, [1, 2, 4]),
        ({"lt": None}, []),
    ],
)
def test_filters_by_named_comparison_operators(sizes, comparisons, sids):
    assert (
        sorted(
            row.sid
            for row in lookups.where_compares(sizes, "size", **comparisons).collect()
        )
        == sids
    )


def test_empty_filter_returns_all_rows(sizes):
    assert lookups.where_equal(sizes).count() == 4


def test_unknown_names_raise_value_error(spark, sizes, odd_dir):
    with pytest.raises(ValueError, match="unknown column 'Size'"):
        lookups.where_equal(sizes, Size=1)
    with pytest.raises(ValueError, match="unknown comparison 'add'"):
        lookups.where_compares(sizes, "size", add=1)
    with pytest.raises(ValueError, match="unknown table"):
        access.filter_column(spark, odd_dir, table="hourly_generation")
    with pytest.raises(ValueError, match="unknown series"):
        access.systems_with_series(spark, odd_dir, series=["hourly"])


def test_filters_are_pushed_down_to_parquet_scan(spark, odd_dir):
    daily_df = lookups.where_compares(
        read_table(spark, odd_dir, DAILY), "gen_date", ge=datetime.date(2021, 1, 1)
    )
    plan = physical_plan(daily_df.select("sid"))
    assert "GreaterThanOrEqual(gen_date,2021-01-01)" in plan
    assert "ReadSchema: struct<sid:bigint,gen_date:date>" in plan


def test_get_or_create_supports_any_table_and_defaults_take_precedence(spark, store):
    store.put(
        COUNTRIES,
        create_df(spark, COUNTRIES, [{"sid": 0, "pk": 4, "country_name": "Old"}]),
    )
    requests_df = spark.createDataFrame(
        [(1, 0, "Old"), (2, 5, "new"), (3, 5, "new")],
        "request_id long, sid long, country_name string",
    )
    result_df = get_or_create(
        store,
        "countries",
        requests_df,
        ["sid", "country_name"],
        {"country_name": upper("country_name")},
    )
    expected = [(1, "found", "Old"), (2, "created", "NEW"), (3, "found", "NEW")]
    assert_same_rows(
        result_df.select("request_id", "status", "row.country_name"), expected
    )
    existing, created = store.read(COUNTRIES).orderBy("sid").collect()
    assert (
        existing == (0, 4, "Old")
        and (created.sid, created.country_name) == (5, "NEW")
        and created.pk > 4
    )


def test_created_systems_are_persisted_and_found_on_rerun(spark, store, odd_dir):
    created = (
        access.get_or_create_systems(spark, odd_dir, output=store.location)
        .filter("status = 'created'")
        .collect()
    )
    systems = store.read(SYSTEMS).collect()
    assert (
        len({row.pk for row in systems})
        == len(systems)
        == len(read_rows(odd_dir, SYSTEMS.name)) + len(created)
    )
    rerun_rows = set(
        access.get_or_create_systems(spark, odd_dir, output=store.location).collect()
    )
    assert (
        created
        and {(row.request_id, "found", row.sid, row.id) for row in created}
        <= rerun_rows
    )


def test_child_arrays_are_split_across_records_when_limit_is_set(spark, odd_dir):
    source_store = Store(spark, odd_dir)
    children = {
        "daily": (DAILY, source_store.read(DAILY)),
        "yearly": (YEARLY, source_store.read(YEARLY)),
    }
    nested = relations.with_children(
        source_store.read(SYSTEMS), children, children_per_record=20
    )
    nested = nested.orderBy("sid", "part").collect()
    assert max(len(record.daily) for record in nested) == 20
    assert [record.sid for record in nested if record.part == 0] == list(range(40))
    for name, (table, _) in children.items():
        stored = sorted(
            read_rows(odd_dir, table.name),
            key=lambda row: [row[column] for column in (*table.key, "pk")],
        )
        assert [row.asDict() for record in nested for row in record[name]] == [
            row for row in stored if row["sid"] < 40
        ]


def test_returns_one_record_per_parent_regardless_of_child_count(spark):
    systems_df = spark.range(100_001).selectExpr(
        "id AS sid", "id AS pk", "7L AS country_sid"
    )
    nested_df = relations.with_children(
        spark.range(7, 8).toDF("sid"), {"systems": (SYSTEMS, systems_df)}
    )
    assert nested_df.columns == ["sid", "systems"]
    assert_same_rows(
        nested_df.selectExpr("sid", "systems.sid = sequence(0L, 100000L)"), [(7, True)]
    )


def test_each_lookup_queries_its_specified_table(spark, odd_dir):
    requests = [
        ["countries", "by_name", "007"],
        ["countries", "by_pk", 100],
        ["solar_systems", "by_name", "007"],
    ]
    assert_same_rows(
        access.lookup_any_table(spark, odd_dir, requests),
        [
            ("countries", "by_name", "007", "found", 1, 91, 9, "007", None),
            ("countries", "by_pk", "100", "found", 1, 100, 0, "Nullland", None),
            ("solar_systems", "by_name", "007", "missing", 0, None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "lookup",
    [["hourly", "by_pk", 1], [DAILY.name, "by_name", "A"], ["countries", "x", 1]],
)
def test_unsupported_lookup_raises_value_error(spark, odd_dir, lookup):
    with pytest.raises(ValueError, match="unknown"):
        access.lookup_any_table(spark, odd_dir, [lookup])


def test_lookup_requests_can_target_non_default_table(spark, tmp_path):
    requests = [
        {"request_id": 1, "kind": "by_pk", "daily_pk": 4},
        {"request_id": 2, "kind": "by_name", "system_name": "A"},
    ]
    data_dir = write_tables(
        tmp_path,
        lookup_requests=requests,
        countries=[{"sid": 0, "pk": 4, "country_name": "A"}],
    )
    assert_same_rows(
        access.lookup_by_pk(spark, data_dir, "countries"), [(1, 4, True, 0, "A")]
    )
    assert_same_rows(
        access.resolve_names(spark, data_dir, "countries"), [(2, "A", "found", 1, 0)]
    )


def test_any_subset_of_series_can_be_nested(spark, odd_dir):
    assert access.systems_with_series(spark, odd_dir, series=["yearly"]).columns[
        2:
    ] == ["yearly_rows", "yearly_pks"]
    assert access.systems_with_series(spark, odd_dir, series=[]).count() == 40


def test_with_parent_attaches_full_parent_row(spark, odd_dir):
    source_store = Store(spark, odd_dir)
    countries_by_sid = {row["sid"]: row for row in read_rows(odd_dir, COUNTRIES.name)}
    for row in relations.with_parent(
        source_store.read(SYSTEMS),
        "country_sid",
        source_store.read(COUNTRIES),
        "country",
    ).collect():
        assert (row.country and row.country.asDict()) == countries_by_sid.get(
            row.country_sid
        )


def test_selects_all_systems_when_limit_is_none(spark, odd_dir):
    selected_df = crawl.limit_systems(spark, odd_dir, limit=None)
    assert_same_rows(
        selected_df.select("position", "sid"), [(sid + 1, sid) for sid in range(40)]
    )


def test_requests_use_given_base_url(spark, odd_dir, tmp_path):
    base_url = "https://mirror.example/a%20b/"
    assert all(
        row.url.startswith(base_url)
        for row in crawl.plan_generation_requests(spark, odd_dir, base_url).collect()
    )
    without_countries_df = crawl.plan_ladder_requests(
        spark, str(tmp_path), base_url
    ).filter("plan_name = 'known'")
    assert {row.url for row in without_countries_df.collect()} == {
        f"{base_url}ladder.jsp?f=1&country={sid}" for sid in range(257)
    }
