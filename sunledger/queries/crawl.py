"""Jobs that plan crawl requests and inspect fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, lit, size, transform

from sunledger.functions import urls
from sunledger.operators import chains, pages, requests
from sunledger.operators.rows import union_all
from sunledger.queries.common import open_output_store, read_raw
from sunledger.runtime import materialize
from sunledger.schemas import (
    BIGINT,
    COUNTRIES,
    CRAWL_PAGES,
    SERIES,
    SYSTEMS,
    TEXT,
    Table,
)
from sunledger.sources.store import Store, empty_table, read_table

REMAINING_REQUESTS = Table(
    "remaining_requests",
    {
        "kind": TEXT,
        "owner_sid": BIGINT,
        "action": TEXT,
        "crawl_id": BIGINT,
        "url": TEXT,
    },
    key=("kind", "owner_sid"),
)


def _read_classified_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.classify_fetches(read_raw(spark, data_dir, CRAWL_PAGES))


def _materialize_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        pages.extract_fetch_metadata(_read_classified_pages(spark, data_dir)),
        "outlines",
    )


def plan_ladder_requests(
    spark: SparkSession, data_dir: str, base_url: str = urls.BASE_URL
) -> DataFrame:
    """Build ladder page requests for two plans: `known` for stored countries and `bootstrap` for an empty store."""
    store = Store(spark, data_dir)
    empty_countries = empty_table(spark, COUNTRIES)
    plans = {
        "known": store.read(COUNTRIES) if store.exists(COUNTRIES) else empty_countries,
        "bootstrap": empty_countries,
    }
    return union_all(
        requests.build_discovery_requests(countries, base_url).select(
            lit(name).alias("plan_name"), "*"
        )
        for name, countries in plans.items()
    )


def plan_metadata_requests(
    spark: SparkSession, data_dir: str, base_url: str = urls.BASE_URL
) -> DataFrame:
    """Build requests for each system's specification page and map page."""
    return requests.build_system_requests(
        read_table(spark, data_dir, SYSTEMS), urls.DETAIL_KINDS, base_url
    )


def plan_generation_requests(
    spark: SparkSession, data_dir: str, base_url: str = urls.BASE_URL
) -> DataFrame:
    """Build requests for the first page of each system's daily, weekly, monthly and yearly series."""
    return requests.build_system_requests(
        read_table(spark, data_dir, SYSTEMS), SERIES, base_url
    )


def limit_systems(
    spark: SparkSession, data_dir: str, limit: int | None = 50
) -> DataFrame:
    """Select the `limit` systems with the lowest sids for a crawl, or all systems if `limit` is None."""
    selected_systems = requests.first_systems(
        read_table(spark, data_dir, SYSTEMS), limit
    )
    return selected_systems.select(
        col("position").cast("int"), "sid", "id", "country_sid", "system_name"
    )


def plan_crawl_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    base_url: str = urls.BASE_URL,
) -> DataFrame:
    """Write the requests that previous crawls have not completed, each with the URL to resume from."""
    required_requests = requests.build_ladder_requests(
        read_table(spark, data_dir, COUNTRIES), base_url
    ).unionByName(
        requests.build_system_requests(
            read_table(spark, data_dir, SYSTEMS), requests.SYSTEM_KINDS, base_url
        )
    )
    fetched_pages = _materialize_outlines(spark, data_dir).filter("has_html")
    listings = chains.follow_links(pages.extract_page_links(fetched_pages))
    store = open_output_store(spark, output)
    store.replace(
        REMAINING_REQUESTS,
        requests.remaining_requests(required_requests, fetched_pages, listings),
    )
    return store.read(REMAINING_REQUESTS)


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each fetch with its page kind, owner, status and HTML length."""
    classified_pages = pages.classify_fetches(read_table(spark, data_dir, CRAWL_PAGES))
    html_length = length("html").cast("bigint").alias("html_chars")
    return classified_pages.select(
        *pages.PAGE_KEY, "kind", "owner_sid", "status", "is_first", html_length
    ).distinct()


def shred_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each parsed page as a nested record without its HTML, and return a summary per page."""
    store = open_output_store(spark, output)
    store.replace(
        pages.PARSED_PAGES,
        pages.parse_pages(_read_classified_pages(spark, data_dir)).dropDuplicates(
            pages.PAGE_KEY
        ),
    )
    linked_sids = transform(
        "ladder_rows.href", lambda href: urls.get_key_parameter(href, "sid").cast(TEXT)
    )
    return store.read(pages.PARSED_PAGES).select(
        *pages.PAGE_KEY,
        "kind",
        "owner_sid",
        size("data_rows").alias("data_rows"),
        size("ladder_rows").alias("ladder_rows"),
        size("form_values").alias("form_count"),
        array_join(linked_sids, ",").alias("linked_sids"),
        array_join("form_values", "|").alias("form_text"),
        "latitude_text",
        "longitude_text",
        "next_href",
    )


def extract_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl frontier: each page's Next link, and whether its target has been fetched."""
    return pages.build_crawl_frontier(_materialize_outlines(spark, data_dir))


def resolve_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the pages of each listing and classify its pagination as complete, open or cyclic."""
    links = pages.extract_page_links(
        _materialize_outlines(spark, data_dir).filter("has_html")
    )
    return chains.with_unreachable_pages(chains.follow_links(links), links).select(
        "crawl_id",
        "first_url",
        "url",
        "kind",
        "owner_sid",
        "page_no",
        "page_count",
        "ending",
    )
