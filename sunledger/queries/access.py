"""Jobs that read the store: scans, filters, lookups and parent-child joins."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    lit,
    size,
)

from sunledger.functions.numeric import exact_array_sum
from sunledger.operators import lookups, similarity
from sunledger.operators.relations import with_children, with_parent
from sunledger.operators.rows import cast_decimals_to_double, alias_columns, union_all
from sunledger.plans.upsert import get_or_create
from sunledger.queries.common import open_output_store, prepare_working_store
from sunledger.queries.storage import read_country_list
from sunledger.schemas import (
    COUNTRIES,
    DAILY,
    ENERGY_MEASURES,
    LOOKUP_REQUESTS,
    SERIES,
    SYSTEMS,
    Table,
    validate_names,
)
from sunledger.sources.store import read_table

SUMMER_2022 = {"ge": datetime.date(2022, 6, 1), "lt": datetime.date(2022, 9, 1)}
FINE_WITHOUT_EXPORT = {"conditions": "Fine", "exported_kwh": None}


def scan_series_by_name(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = tuple(table.name for table in SERIES.values()),
) -> DataFrame:
    """Union the keys and energy measures of the named series tables."""
    series_df = union_all(
        read_table(spark, data_dir, name).withColumn("table_name", lit(name))
        for name in names
    )
    output_columns = [
        "table_name",
        "pk",
        "sid",
        "gen_date",
        "gen_year",
        "gen_week",
        "gen_month",
        *ENERGY_MEASURES,
    ]
    return cast_decimals_to_double(
        series_df.select(
            *[name for name in output_columns if name in series_df.columns]
        )
    )


def filter_column(
    spark: SparkSession,
    data_dir: str,
    table: str = DAILY.name,
    column: str = "conditions",
    value: object = "Showers",
) -> DataFrame:
    """Return the rows where `column` equals `value`. None matches null."""
    return filter_equals(spark, data_dir, table, {column: value})


def filter_equals(
    spark: SparkSession,
    data_dir: str,
    table: str = DAILY.name,
    values: Mapping[str, object] = FINE_WITHOUT_EXPORT,
) -> DataFrame:
    """Return the rows that match all the given column values. None matches null."""
    return cast_decimals_to_double(
        lookups.where_equal(read_table(spark, data_dir, table), **values)
    )


def filter_compare(
    spark: SparkSession,
    data_dir: str,
    table: str = DAILY.name,
    column: str = "gen_date",
    comparisons: Mapping[str, object] = SUMMER_2022,
) -> DataFrame:
    """Return the rows where `column` satisfies the given comparisons (eq, ne, lt, le, gt or ge)."""
    return cast_decimals_to_double(
        lookups.where_compares(
            read_table(spark, data_dir, table), column, **comparisons
        )
    )


def _read_lookup_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, LOOKUP_REQUESTS).filter(col("kind") == kind)


def lookup_by_pk(
    spark: SparkSession, data_dir: str, table: str = DAILY.name
) -> DataFrame:
    """Resolve primary key lookup requests against a table, keeping unmatched requests."""
    requests = _read_lookup_requests(spark, data_dir, lookups.BY_PK).select(
        "request_id", "daily_pk"
    )
    validate_names("table", [table], lookups.LOOKUP_COLUMNS[lookups.BY_PK])
    return cast_decimals_to_double(
        lookups.by_pk(requests, "daily_pk", read_table(spark, data_dir, table))
    )


def resolve_names(
    spark: SparkSession, data_dir: str, table: str = SYSTEMS.name
) -> DataFrame:
    """Resolve each requested system or country name to its sid. Ambiguous names are flagged and left unresolved."""
    requests = _read_lookup_requests(spark, data_dir, lookups.BY_NAME).select(
        "request_id", "system_name"
    )
    name_column = col(lookups.get_lookup_column(table, lookups.BY_NAME)).alias(
        "system_name"
    )
    return lookups.resolve_names(
        requests,
        read_table(spark, data_dir, table).select("sid", name_column),
        "system_name",
    )


def suggest_system_names(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest stored system names within `max_distance` edits of each unmatched lookup name."""
    requests = _read_lookup_requests(spark, data_dir, lookups.BY_NAME)
    return similarity.suggest_names(
        requests, read_table(spark, data_dir, SYSTEMS), max_distance
    )


def lookup_any_table(
    spark: SparkSession, data_dir: str, asked: Sequence[Sequence[object]] | None = None
) -> DataFrame:
    """Resolve pk or name lookups that each specify a target table, such as `[["countries", "by_name", "Chile"]]`.

    If `asked` is None, look up every requested pk in all six tables, and look up every requested name and
    every name in the country list in both tables that have a name column.
    """
    if asked is None:
        country_names = read_country_list(spark, data_dir).select("country_name")
        values_by_kind = {
            lookups.BY_PK: _read_lookup_requests(spark, data_dir, lookups.BY_PK).select(
                col("daily_pk").cast("string")
            ),
            lookups.BY_NAME: _read_lookup_requests(spark, data_dir, lookups.BY_NAME)
            .select("system_name")
            .union(country_names),
        }
        requests = union_all(
            df.select(
                explode(lit(list(lookups.LOOKUP_COLUMNS[kind]))), lit(kind), "*"
            ).toDF(*lookups.LOOKUP_KEY)
            for kind, df in values_by_kind.items()
        )
    else:
        requests = spark.createDataFrame(
            asked, ", ".join(f"{name} string" for name in lookups.LOOKUP_KEY)
        )
    results = lookups.resolve_multi_table_lookups(
        requests, partial(read_table, spark, data_dir)
    )
    row_name = coalesce("row.country_name", "row.system_name").alias("row_name")
    output_df = results.select(
        *lookups.LOOKUP_KEY,
        "status",
        "match_count",
        "row.pk",
        "row.sid",
        row_name,
        "row.generated_kwh",
    )
    return cast_decimals_to_double(output_df)


def get_or_create_systems(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up each requested system by country and name, creating it from the request's defaults if missing."""
    results = get_or_create(
        prepare_working_store(spark, data_dir, output, [COUNTRIES, SYSTEMS]),
        SYSTEMS,
        _read_lookup_requests(spark, data_dir, "get_or_create"),
        match=["country_sid", "system_name"],
        defaults={"sid": "default_sid", "id": "default_id"},
    )
    return results.select("request_id", "status", "row.sid", "row.id")


def systems_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join systems to countries to add the country name."""
    countries = read_table(spark, data_dir, COUNTRIES)
    systems = with_parent(
        read_table(spark, data_dir, SYSTEMS),
        "country_sid",
        countries,
        "country",
        how="inner",
    )
    return systems.select(
        "sid", "id", "system_name", "country_sid", "country.country_name"
    )


def series_with_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every row of the four series with its system's name, country, coordinates and size."""
    series_df = scan_series_by_name(spark, data_dir).select(
        "table_name", "pk", "sid", "generated_kwh"
    )
    system_columns = ["system_name", "country_sid", "latitude", "longitude", "size_w"]
    systems = read_table(spark, data_dir, SYSTEMS).select("sid", *system_columns)
    joined_df = with_parent(series_df, "sid", systems, "system").withColumn(
        "has_system", isnotnull("system")
    )
    return joined_df.select(
        *series_df.columns, "has_system", *[f"system.{name}" for name in system_columns]
    )


def _write_dataset(df: DataFrame, name: str, output: str | None) -> DataFrame:
    table = Table(
        name, {field.name: field.dataType for field in df.schema}, key=("sid",)
    )
    store = open_output_store(df.sparkSession, output)
    store.replace(table, df)
    return store.read(table)


def _length(values: str) -> Column:
    return size(values).cast("bigint")


def _to_comma_separated(array_column: str) -> Column:
    return array_join(col(array_column).cast("array<string>"), ",")


def countries_with_systems(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a modelling dataset of countries with nested systems, and return a summary per country."""
    children = {"systems": (SYSTEMS, read_table(spark, data_dir, SYSTEMS))}
    nested_df = with_children(read_table(spark, data_dir, COUNTRIES), children)
    return _write_dataset(nested_df, "countries_with_systems", output).select(
        "sid",
        "country_name",
        _length("systems.sid").alias("system_count"),
        _to_comma_separated("systems.sid").alias("system_sids"),
        get("systems.system_name", 0).alias("first_system_name"),
    )


def systems_with_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    series: Sequence[str] = tuple(SERIES),
) -> DataFrame:
    """Write a modelling dataset of systems with the selected series nested, and return a summary per system."""
    validate_names("series", series, SERIES)
    children = {
        grain: (SERIES[grain], read_table(spark, data_dir, SERIES[grain]))
        for grain in series
    }
    nested_df = with_children(read_table(spark, data_dir, SYSTEMS), children)
    summary_columns = {
        **{f"{grain}_rows": _length(f"{grain}.pk") for grain in series},
        **{f"{grain}_pks": _to_comma_separated(f"{grain}.pk") for grain in series},
    }
    if "daily" in series:
        summary_columns["daily_kwh"] = exact_array_sum("daily.generated_kwh")
    dataset = _write_dataset(nested_df, "systems_with_series", output)
    return cast_decimals_to_double(
        dataset.select("sid", "system_name", *alias_columns(summary_columns))
    )
