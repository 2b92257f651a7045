"""Extracts table updates and rejected rows from parsed pages.

Updates use the input format of `merge.compute_upsert_rows`. `loadable_pages` comes from `chains.get_loadable_pages`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    struct,
    to_json,
    when,
)

from sunledger.functions import urls
from sunledger.functions.text import fold, trim
from sunledger.operators import normalize, validate
from sunledger.operators.merge import origin
from sunledger.operators.pages import PAGE_KEY
from sunledger.operators.rows import with_parent_flag, union_all
from sunledger.schemas import BIGINT, INT, TEXT, Table

# `row_no` is the 1-based position of a data or ladder row on its page, or 0 if the whole page is rejected.
REJECTED_ROWS = Table(
    "rejected_page_rows",
    {
        "crawl_id": BIGINT,
        "url": TEXT,
        "row_no": INT,
        "kind": TEXT,
        "owner_sid": BIGINT,
        "reason": TEXT,
        "raw_values": TEXT,
    },
    key=(*PAGE_KEY, "row_no"),
    removable=True,
)


def _rejection_struct(raw_values: Column) -> Column:
    *metadata_cols, raw_col = REJECTED_ROWS.columns
    row = struct(*metadata_cols, to_json(raw_values).alias(raw_col))
    return when(col("reason").isNotNull(), row).alias("rejection")


def unpack_rejections(df: DataFrame) -> DataFrame:
    """Flatten the `rejection` struct of rejected rows into the `REJECTED_ROWS` schema."""
    return df.filter(col("reason").isNotNull()).select("rejection.*")


def _get_rejected_rows(validated: DataFrame, raw_values: Column) -> DataFrame:
    return unpack_rejections(validated.select("reason", _rejection_struct(raw_values)))


def _row_origin() -> Column:
    return origin(crawl_id="crawl_id", page_no="page_no", url="url", row_no="row_no")


def explode_rows(pages: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode each page's `array_col` into `output_col`, with a 1-based `row_no`."""
    exploded = pages.select(
        "*", posexplode(array_col).alias("row_no", output_col)
    ).drop(array_col)
    return exploded.withColumn("row_no", col("row_no") + 1)


def _first_pages_with_country_name(pages: DataFrame) -> DataFrame:
    """Return the non-empty first ladder pages, with `country_name` taken from their first row."""
    first_pages = pages.filter(
        (col("kind") == "ladder") & col("is_first") & (size("ladder_rows") > 0)
    )
    fallback = concat(lit("country_"), col("owner_sid").cast(TEXT))
    return first_pages.withColumn(
        "country_name", coalesce(trim(get("ladder_rows", 0)["country"]), fallback)
    )


def countries(pages: DataFrame) -> DataFrame:
    """Extract the country from each first ladder page, even if its listing is incomplete."""
    page_origin = origin(crawl_id="crawl_id", page_no=lit(1), url="url")
    first_pages = _first_pages_with_country_name(pages).withColumnRenamed(
        "owner_sid", "sid"
    )
    return first_pages.select("sid", "country_name", page_origin.alias("origin"))


def with_country_name_from_first_page(
    loadable_pages: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return loadable ladder pages with the `country_name` on their listing's first page, ignoring later renames."""
    country_names = (
        _first_pages_with_country_name(pages)
        .select("crawl_id", col("url").alias("first_url"), "country_name")
        .distinct()
    )
    return loadable_pages.filter(col("kind") == "ladder").join(
        country_names, ["crawl_id", "first_url"], "left"
    )


def with_country_name_from_store(
    loadable_pages: DataFrame, stored_countries: DataFrame
) -> DataFrame:
    """Return loadable ladder pages with the stored `country_name` for their `owner_sid`."""
    country_names = stored_countries.select(
        col("sid").alias("owner_sid"), "country_name"
    )
    return loadable_pages.filter(col("kind") == "ladder").join(
        country_names, "owner_sid", "left"
    )


def extract_ladder_entries(
    pages: DataFrame, loadable_with_country: DataFrame
) -> DataFrame:
    """Extract the rows of loadable ladder pages with any rejection `reason`. Ladders also list foreign systems."""
    ladder_pages = pages.filter(col("kind") == "ladder").join(
        loadable_with_country.drop("kind", "owner_sid"), PAGE_KEY
    )
    reason = validate.first_rejection_reason(
        {
            validate.MISSING_SID: col("sid").isNull(),
            validate.UNKNOWN_COUNTRY: col("country_name").isNull(),
            validate.OTHER_COUNTRY: ~fold("entry.country").eqNullSafe(
                lower("country_name")
            ),
        }
    )
    entries = explode_rows(ladder_pages, "ladder_rows", "entry")
    return entries.withColumn(
        "sid", urls.get_key_parameter("entry.href", "sid")
    ).withColumn("reason", reason)


def build_ladder_updates(entries: DataFrame) -> DataFrame:
    """Build system table updates from the valid rows of `extract_ladder_entries`."""
    return entries.filter(col("reason").isNull()).select(
        "sid",
        coalesce(urls.get_key_parameter("entry.href", "id"), "sid").alias("id"),
        col("owner_sid").alias("country_sid"),
        trim("entry.name").alias("system_name"),
        _row_origin().alias("ladder_origin"),
    )


def extract_listed_sids(pages: DataFrame) -> DataFrame:
    """Extract the `sid` of every system listed on a ladder page, including rejected entries."""
    links = pages.filter(col("kind") == "ladder").select(
        explode("ladder_rows.href").alias("href")
    )
    return links.select(urls.get_key_parameter("href", "sid").alias("sid"))


def extract_system_details(pages: DataFrame) -> DataFrame:
    """Extract specifications and locations as system table updates. Pages lacking them don't overwrite older data."""
    details = pages.withColumnRenamed("owner_sid", "sid")
    page_origin = origin(crawl_id="crawl_id", url="url")
    specs = normalize.normalize_specs(
        details, ["sid", page_origin.alias("info_origin")]
    )
    with_location = details.filter(col("latitude_text").isNotNull())
    return union_all(
        [
            specs,
            normalize.normalize_locations(
                with_location, ["sid", page_origin.alias("location_origin")]
            ),
        ]
    )


def _extract_data_rows(
    pages: DataFrame, loadable_pages: DataFrame, grains: Sequence[str]
) -> DataFrame:
    """Extract the rows of loadable pages with `sid`, `origin` and named cells. All grains must share a raw schema."""
    matches_grain = col("kind").isin(*grains)
    data_pages = pages.filter(matches_grain).join(
        loadable_pages.filter(matches_grain).drop("kind", "owner_sid"), PAGE_KEY
    )
    cells = {
        name: get("cells", index)
        for index, name in enumerate(normalize.raw_column_names(grains[0]))
    }
    rows = explode_rows(data_pages, "data_rows", "cells")
    return rows.withColumns({**cells, "sid": col("owner_sid"), "origin": _row_origin()})


def series(pages: DataFrame, loadable_pages: DataFrame, grain: str) -> DataFrame:
    """Extract typed rows from one grain's loadable pages, including rows that would fail validation."""
    return normalize.normalize_series(
        _extract_data_rows(pages, loadable_pages, [grain]), grain, ["sid", "origin"]
    )


def extract_validated_series(
    pages: DataFrame,
    loadable_pages: DataFrame,
    systems: DataFrame,
    grains: Sequence[str],
) -> DataFrame:
    """Extract and validate the daily rows, or the period rows of the given grains, from loadable pages.

    A row is rejected if its period cannot be parsed or its system is unknown. The result is the input to
    `normalize.build_series_updates` and `unpack_rejections`.
    """
    rows = _extract_data_rows(
        pages,
        with_parent_flag(loadable_pages, "owner_sid", systems, "has_system"),
        grains,
    )
    rejection_rules = {
        validate.BAD_PERIOD: isnull("period_start"),
        validate.UNKNOWN_SYSTEM: ~col("has_system"),
    }
    with_period = normalize.with_period_start(rows, grains, col("kind"))
    validated = with_period.withColumn(
        "reason", validate.first_rejection_reason(rejection_rules)
    )
    metadata_cols = ["sid", "origin", col("kind").alias("grain"), "period_start"]
    return validated.select(
        *metadata_cols,
        *normalize.measure_columns(grains[0]),
        "reason",
        _rejection_struct(col("cells")),
    )


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the rejected rows of `extract_ladder_entries` as `REJECTED_ROWS`."""
    return _get_rejected_rows(entries, col("entry"))


def get_rejected_details(pages: DataFrame, systems: DataFrame) -> DataFrame:
    """Return rejections for incomplete specification forms, and for specification and map pages of unknown systems."""
    reason = validate.first_rejection_reason(
        {
            validate.SHORT_FORM: (col("kind") == "info") & ~normalize.is_full_form(),
            validate.UNKNOWN_SYSTEM: ~col("has_system"),
        }
    )
    details = with_parent_flag(
        pages.filter(col("kind").isin(*urls.DETAIL_KINDS)),
        "owner_sid",
        systems,
        "has_system",
    )
    validated = details.withColumns({"reason": reason, "row_no": lit(0)})
    return _get_rejected_rows(
        validated, struct("form_values", "latitude_text", "longitude_text")
    )


def get_incomplete_listing_rejects(
    pages: DataFrame, loadable_pages: DataFrame
) -> DataFrame:
    """Return the pages of paginated kinds that belong to no complete listing, as `REJECTED_ROWS`."""
    unmatched = pages.filter(col("kind").isin(*urls.PAGED_KINDS)).join(
        loadable_pages, PAGE_KEY, "left_anti"
    )
    rejected = unmatched.withColumns(
        {"reason": lit(validate.INCOMPLETE_LISTING), "row_no": lit(0)}
    )
    return _get_rejected_rows(rejected, struct("next_href"))
