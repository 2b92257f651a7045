"""Export the store as CSV files partitioned by country, in a format that round-trips losslessly.

    <output>/export=1/<table>/country=<lower-cased name>/part-*.csv

Each export gets the next version number, so rerunning it neither duplicates rows nor deletes files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    sha2,
    substring,
    when,
)

from sunledger.runtime import run_concurrently, materialize
from sunledger.schemas import COUNTRIES, STORE_TABLES, SYSTEMS, TEXT, Table, declared
from sunledger.sources.folders import Folder
from sunledger.sources.store import Store

UNKNOWN_COUNTRY = "_unknown"

# Multiline CSV files aren't splittable, so each file is limited to what one task can read.
ROWS_PER_FILE = 2_000_000

# File systems limit names to 255 bytes, and Spark percent-encodes each of these characters as three. Only names
# over the limit are truncated and suffixed with a marker and a hash; the full name is in the country's CSV file.
_MAX_NAME_BYTES = 255 - len("country=")
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
_TRUNCATED_NAME_LENGTH = 40
_TRUNCATION_MARKER = "~~"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _transform_string_columns(
    df: DataFrame, table: Table, transform: Callable[[str], Column]
) -> DataFrame:
    string_columns = [
        name for name, data_type in table.columns.items() if data_type == TEXT
    ]
    exprs = {
        name: when(df[name].startswith("\\"), transform(name)).otherwise(df[name])
        for name in string_columns
    }
    return df.withColumns(exprs)


def _escape_null_marker(text: str) -> Column:
    """Escape text that looks like the null marker by prepending a backslash."""
    return regexp_replace(text, r"\A(\\+N)\z", r"\\$1")


def _unescape_null_marker(text: str) -> Column:
    return regexp_replace(text, r"\A\\(\\+N)\z", "$1")


def _country_partition_value(country_name: str) -> Column:
    name = lower(country_name)
    truncated_name = concat(
        substring(name, 1, _TRUNCATED_NAME_LENGTH),
        lit(_TRUNCATION_MARKER),
        sha2(name, 256),
    )
    escaped_bytes = octet_length(name) + 2 * regexp_count(
        name, lit(_ESCAPED_CHARS_PATTERN)
    )
    return when(escaped_bytes <= _MAX_NAME_BYTES, name).otherwise(truncated_name)


def _add_country_partition(
    df: DataFrame, table: Table, partition_lookups: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add the `country` partition column. Child tables look it up by parent `sid` in `partition_lookups`."""
    if table is COUNTRIES:
        return df.withColumn("country", _country_partition_value("country_name"))
    parent_df = partition_lookups[table.parent].select(
        col("sid").alias(table.parent_column), "country"
    )
    return df.join(parent_df, table.parent_column, "left").fillna(
        {"country": UNKNOWN_COUNTRY}
    )


def export_csv(store: Store, output_path: str) -> str:
    """Export all six tables in full and return the export path. Time series rows use their system's partition."""
    root_dir = Folder(store.spark, output_path)
    export_dir = root_dir.next_numbered("export")
    partition_lookups = {
        COUNTRIES: _add_country_partition(store.read(COUNTRIES), COUNTRIES, {})
    }
    systems_df = _add_country_partition(store.read(SYSTEMS), SYSTEMS, partition_lookups)
    partition_lookups[SYSTEMS] = materialize(
        systems_df.select("sid", "country"), "system-folders"
    )

    def write_table(table: Table) -> None:
        df = _add_country_partition(store.read(table), table, partition_lookups)
        df = _transform_string_columns(
            df.select(*table.columns, "country"), table, _escape_null_marker
        )
        # Rebalancing writes one file for a small country and splits a large one across many tasks. For the
        # countries table, it would make a single task write all of the tiny files, so repartition instead.
        parallelism = store.spark.sparkContext.defaultParallelism
        df = (
            df.repartition(parallelism, "country")
            if table is COUNTRIES
            else df.hint("rebalance", "country")
        )
        writer = df.write.partitionBy("country")
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
            f"{export_dir.path}/{table.name}"
        )

    run_concurrently(
        store.spark, [partial(write_table, table) for table in STORE_TABLES]
    )
    root_dir.mark_finished(export_dir)
    return export_dir.path


def read_csv_export(
    spark: SparkSession, output_path: str, table: Table | str
) -> DataFrame:
    """Read a table from the latest completed export, with its declared columns and the lower-cased `country`."""
    latest_export = Folder(spark, output_path).latest_finished()
    if latest_export is None:
        raise FileNotFoundError(f"no finished export in {output_path}")
    df = _read_csv_table(spark, latest_export.path, declared(table))
    if not Folder(spark, latest_export.path).matching(
        f"{COUNTRIES.name}/*{_TRUNCATION_MARKER}*"
    ):
        return df
    names_df = _read_csv_table(spark, latest_export.path, COUNTRIES).select(
        "country", lower("country_name").alias("full_name")
    )
    joined_df = df.join(names_df.distinct(), "country", "left")
    return joined_df.withColumn("country", coalesce("full_name", "country")).select(
        *df.columns
    )


def _read_csv_table(spark: SparkSession, export_path: str, table: Table) -> DataFrame:
    reader = spark.read.schema(table.schema.add("country", TEXT)).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    # Spark stores an empty partition value as null.
    return _transform_string_columns(
        reader.csv(f"{export_path}/{table.name}"), table, _unescape_null_marker
    ).fillna({"country": ""})
