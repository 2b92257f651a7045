"""Measure how long the crawler takes to follow each Next link from a stream of fetches."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.moments import duration_to_micros, to_epoch_micros
from sunledger.operators.pages import PAGE_KEY, classify_fetches, extract_timed_links
from sunledger.schemas import BIGINT, TEXT, TIMESTAMP, Table
from sunledger.sources.store import Store
from sunledger.streaming.joins import IntervalJoin

EXPECTED_DELAY = datetime.timedelta(minutes=30)

LINK_TARGETS = Table(
    "link_targets",
    {"crawl_id": BIGINT, "next_url": TEXT, "followed_at": TIMESTAMP},
    key=("crawl_id", "next_url"),
)
NEXT_LINKS = Table(
    "next_links",
    {
        "crawl_id": BIGINT,
        "url": TEXT,
        "fetched_at": TIMESTAMP,
        "next_url": TEXT,
        "followed_at": TIMESTAMP,
    },
    key=tuple(PAGE_KEY),
)


def keep_links_current(
    stream: DataFrame,
    store: Store,
    interval: str | None = None,
    lateness: datetime.timedelta = datetime.timedelta(hours=1),
) -> StreamingQuery:
    """Maintain `NEXT_LINKS`: each Next link and when the same crawl fetched its target, even if that fetch failed."""
    targets_df = stream.select(
        "crawl_id", col("url").alias("next_url"), col("fetched_at").alias("followed_at")
    )
    join = IntervalJoin(
        NEXT_LINKS, LINK_TARGETS, "fetched_at", "followed_at", EXPECTED_DELAY, lateness
    )
    return join.keep_current(
        extract_timed_links(classify_fetches(stream)), targets_df, store, interval
    )


def compute_link_delays(
    store: Store, expected_delay: datetime.timedelta = EXPECTED_DELAY
) -> DataFrame:
    """Return the stored links with `delay_seconds` and `status` columns.

    The status is `never_followed`, `already_fetched` (the target was fetched earlier or is the page itself),
    `followed` (within `expected_delay`), or `overdue`.
    """
    delay_micros = to_epoch_micros("followed_at") - to_epoch_micros("fetched_at")
    status = (
        when(delay_micros.isNull(), "never_followed")
        .when((delay_micros < 0) | (col("next_url") == col("url")), "already_fetched")
        .when(delay_micros <= duration_to_micros(expected_delay), "followed")
        .otherwise("overdue")
    )
    links_df = store.live(NEXT_LINKS).select(*NEXT_LINKS.columns)
    return links_df.withColumns({"delay_seconds": delay_micros / 1e6, "status": status})
