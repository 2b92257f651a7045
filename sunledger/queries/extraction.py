"""Jobs that extract data from each crawl's fetched pages without loading it into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, max_by

from sunledger.operators import extract, normalize
from sunledger.operators.pages import PAGE_KEY, classify_fetches, parse_pages
from sunledger.operators.relations import with_parent
from sunledger.operators.rows import cast_decimals_to_double, first_per_key, union_all
from sunledger.plans.ingest import released_places, shredded_pages
from sunledger.queries.common import read_raw
from sunledger.schemas import (
    COUNTRIES,
    CRAWL_PAGES,
    DAILY,
    DAILY_TEXT_COLUMNS,
    LADDER_FIELDS,
    PERIOD_SERIES,
    SERIES,
    SYSTEMS,
)
from sunledger.sources.store import read_table


def _read_parsed_pages(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return parse_pages(
        classify_fetches(read_raw(spark, data_dir, CRAWL_PAGES)).filter(
            col("kind").isin(*kinds)
        )
    )


def extract_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the country name from each ladder's first page, which reveals renames between crawls."""
    countries = extract.countries(_read_parsed_pages(spark, data_dir, "ladder"))
    return countries.select(
        "origin.crawl_id", "origin.url", "sid", "country_name"
    ).distinct()


def extract_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the systems on each page of a complete ladder, excluding those from other countries."""
    pages = shredded_pages(
        read_raw(spark, data_dir, CRAWL_PAGES), col("kind") == "ladder"
    )
    entries = extract.extract_ladder_entries(
        pages, extract.with_country_name_from_first_page(released_places(pages), pages)
    )
    origin_columns = [f"ladder_origin.{name}" for name in (*PAGE_KEY, "row_no")]
    return (
        extract.build_ladder_updates(entries)
        .select(*origin_columns, "sid", *LADDER_FIELDS)
        .distinct()
    )


def extract_system_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the typed system specification from each page with a complete form."""
    info_pages = _read_parsed_pages(spark, data_dir, "info").withColumnRenamed(
        "owner_sid", "sid"
    )
    return normalize.normalize_specs(info_pages, [*PAGE_KEY, "sid"]).distinct()


def extract_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the coordinates from each map page that has them."""
    map_pages = _read_parsed_pages(spark, data_dir, "location").filter(
        col("latitude_text").isNotNull()
    )
    return normalize.normalize_locations(
        map_pages.withColumnRenamed("owner_sid", "sid"), [*PAGE_KEY, "sid"]
    ).distinct()


def extract_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw cells of every data row on the generation pages, including incomplete listings."""
    pages = _read_parsed_pages(spark, data_dir, *SERIES).withColumnRenamed(
        "owner_sid", "sid"
    )
    unique_pages = pages.select(*PAGE_KEY, "kind", "sid", "data_rows").dropDuplicates(
        PAGE_KEY
    )
    cells = [
        get("cells", index).alias(f"cell_{index + 1}")
        for index in range(len(DAILY_TEXT_COLUMNS))
    ]
    return extract.explode_rows(unique_pages, "data_rows", "cells").select(
        *PAGE_KEY, "row_no", "kind", "sid", *cells
    )


def quarantine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages and rows that a full ingestion would reject, with reasons, as a dry run for a new crawl."""
    pages = shredded_pages(read_raw(spark, data_dir, CRAWL_PAGES), lit(True))
    loadable_pages = released_places(pages)
    entries = extract.extract_ladder_entries(
        pages, extract.with_country_name_from_first_page(loadable_pages, pages)
    )
    stored_systems = read_table(spark, data_dir, SYSTEMS)
    ladder_updates = extract.build_ladder_updates(entries)
    known_sids = (
        stored_systems.select("sid").union(ladder_updates.select("sid")).distinct()
    )
    rejects = [
        extract.get_incomplete_listing_rejects(pages, loadable_pages),
        extract.get_rejected_entries(entries),
        extract.get_rejected_details(pages, known_sids),
        extract.unpack_rejections(
            extract.extract_validated_series(
                pages, loadable_pages, known_sids, ["daily"]
            )
        ),
        extract.unpack_rejections(
            extract.extract_validated_series(
                pages, loadable_pages, known_sids, list(PERIOD_SERIES)
            )
        ),
    ]
    return first_per_key(union_all(rejects), extract.REJECTED_ROWS.key, "reason")


def daily_generation_from_pages(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Extract each stored system's daily generation for `year` directly from the pages, and add its country."""
    pages = shredded_pages(
        read_raw(spark, data_dir, CRAWL_PAGES), col("kind") == "daily"
    )
    latest_readings = (
        extract.series(pages, released_places(pages), "daily")
        .filter(F.year("gen_date") == year)
        .groupBy(*DAILY.key)
        .agg(max_by("generated_kwh", "origin").alias("generated_kwh"))
    )
    systems = read_table(spark, data_dir, SYSTEMS)
    countries = read_table(spark, data_dir, COUNTRIES)
    system_countries = with_parent(
        systems, "country_sid", countries, "country", how="inner"
    ).select("sid", "country.country_name")
    return cast_decimals_to_double(
        latest_readings.join(system_countries, "sid").select(
            "country_name", *DAILY.key, "generated_kwh"
        )
    )
