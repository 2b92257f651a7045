"""Shared input and output helpers for jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sunledger.runtime import new_scratch_path, repartition_if_small
from sunledger.schemas import CRAWL_PAGES, SCRAPED_DAYS, Table
from sunledger.sources.database import Database
from sunledger.sources.store import Store, read_table

log = logging.getLogger(__name__)


def read_raw(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read raw pages or scraped text. The two parse-heavy tables are repartitioned, if small, to use all cores."""
    df = read_table(spark, data_dir, table)
    return (
        repartition_if_small(df, *table.key)
        if table in (CRAWL_PAGES, SCRAPED_DAYS)
        else df
    )


def read_live(
    spark: SparkSession, data_dir: str, table: Table, *measures: str
) -> DataFrame:
    """Read the keys and given measures of a series, deduplicated by natural key and partitioned by system."""
    return Store(spark, data_dir).live_by_system(table, *measures)


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output`, defaulting to a new directory in the shared scratch space."""
    output_dir = output or new_scratch_path(spark, "output")
    log.info("writing to %s", output_dir)
    return output_dir


def open_output_store(spark: SparkSession, output: str | None) -> Store:
    return Store(spark, resolve_output_dir(spark, output))


def prepare_working_store(
    spark: SparkSession, data_dir: str, output: str | None, tables: Iterable[Table]
) -> Store:
    """Open the store at `output` and copy any missing `tables` from the input store."""
    return open_output_store(spark, output).copy_from(Store(spark, data_dir), tables)


def resolve_database(spark: SparkSession, database: Database | None) -> Database:
    """Return `database`, falling back to the one in the session config, then to a new embedded database."""
    return database or Database.from_settings(spark) or Database.embedded(spark)
