"""Detects listings whose pagination stalled before the last page."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from sunledger.functions import urls
from sunledger.operators.chains import COMPLETE, LISTING_SCOPE, LOOP, follow_links
from sunledger.operators.pages import PAGE_KEY

STALL_TIMEOUT = datetime.timedelta(minutes=30)


def get_listing_states(
    fetches: DataFrame, as_of: Column, patience: datetime.timedelta = STALL_TIMEOUT
) -> DataFrame:
    """Return each listing with an `is_stalled` flag, given stored, distinct `pages.extract_timed_links` rows.

    A listing is stalled if it is incomplete and its latest page was fetched more than `patience` before `as_of`.
    Its `cause` is the first of these that applies to `awaited_url`, the last page's next link: `loop` (a page of the
    same listing), `foreign` (a different kind or owner), `failed` (the fetch failed in the same crawl) or `missing`.
    """
    pages_df = fetches.filter("has_html")
    positions_df = follow_links(
        pages_df.select(*LISTING_SCOPE, "url", "is_first", "next_url")
    )
    listings_df = (
        positions_df.join(pages_df.select(*PAGE_KEY, "fetched_at"), PAGE_KEY)
        .groupBy(
            *LISTING_SCOPE,
            "first_url",
            "page_count",
            "ending",
            col("last_target").alias("awaited_url"),
        )
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    failures_df = fetches.filter("NOT has_html").select(
        "crawl_id", col("url").alias("awaited_url"), "has_html"
    )
    matches_listing = (urls.classify_url("awaited_url") == col("kind")) & (
        urls.owner_sid("awaited_url", "kind") == col("owner_sid")
    )
    cause = (
        when(col("ending") == LOOP, "loop")
        .when(~matches_listing.eqNullSafe(True), "foreign")
        .when(isnotnull("has_html"), "failed")
        .otherwise("missing")
    )
    is_incomplete = col("ending") != COMPLETE
    is_stalled = is_incomplete & (col("last_fetched_at") < as_of - lit(patience))
    joined_df = listings_df.join(failures_df, ["crawl_id", "awaited_url"], "left")
    return joined_df.withColumns(
        {"cause": when(is_incomplete, cause), "is_stalled": is_stalled}
    ).drop("ending", "has_html")
