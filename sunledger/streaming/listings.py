"""Alerts on listings that stall while crawls are running.

A listing is evaluated when its crawl fetches a page for its owner, and again when that page's event-time timer
expires. Links are persisted in the store, so a late page clears its alert no matter when it arrives.
"""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.moments import to_epoch_micros, from_epoch_micros
from sunledger.functions.urls import PAGED_KINDS
from sunledger.operators.chains import LISTING_SCOPE
from sunledger.operators.pages import (
    PAGE_KEY,
    TIMED_LINK_COLUMNS,
    classify_fetches,
    extract_timed_links,
)
from sunledger.operators.rows import union_all
from sunledger.operators.stalls import STALL_TIMEOUT, get_listing_states
from sunledger.runtime import materialize
from sunledger.schemas import BIGINT, INT, REMOVED, TEXT, TIMESTAMP, Table
from sunledger.sources.scopes import matching
from sunledger.sources.store import Store
from sunledger.streaming.files import start
from sunledger.streaming.timers import emit_expired_timers

LISTING_FETCHES = Table("listing_fetches", TIMED_LINK_COLUMNS, key=tuple(PAGE_KEY))
STALLED_LISTINGS = Table(
    "stalled_listings",
    {
        "crawl_id": BIGINT,
        "first_url": TEXT,
        "kind": TEXT,
        "owner_sid": BIGINT,
        "page_count": INT,
        "last_fetched_at": TIMESTAMP,
        "awaited_url": TEXT,
        "cause": TEXT,
    },
    key=("crawl_id", "first_url"),
    removable=True,
)


def keep_alerts_current(
    stream: DataFrame,
    store: Store,
    interval: str | None = None,
    patience: datetime.timedelta = STALL_TIMEOUT,
) -> StreamingQuery:
    """Maintain `STALLED_LISTINGS` from a stream of fetches; see `stalls.get_listing_states`.

    `patience` is the stall timeout, measured against the latest `fetched_at` seen. Do not change it across restarts.
    """
    classified_df = classify_fetches(stream)
    is_paged = col("kind").isin(*PAGED_KINDS)
    expired_timers_df = emit_expired_timers(
        classified_df, LISTING_SCOPE, "fetched_at", patience, only=is_paged
    )
    events = union_all([extract_timed_links(classified_df), expired_timers_df])
    process_batch = partial(
        _update_stalled_listings,
        store=store.create([STALLED_LISTINGS]),
        patience=patience,
    )
    return start(
        events, store, "stalled_listings", process_batch, interval, mode="append"
    )


def _update_stalled_listings(
    events: DataFrame, store: Store, patience: datetime.timedelta
) -> None:
    events = materialize(events, "listing-events")
    event_count, batch_max_time = events.agg(
        count("*"), F.max(to_epoch_micros("fetched_at"))
    ).first()
    if not event_count:
        return
    max_event_time = max(
        ts
        for ts in (batch_max_time, store.notes(LISTING_FETCHES).get("clock"))
        if ts is not None
    )
    paged_df = events.filter(col("kind").isin(*PAGED_KINDS))
    store.put(
        LISTING_FETCHES, paged_df.dropna(subset="url").distinct(), clock=max_event_time
    )
    fetches_df = materialize(
        store.live(LISTING_FETCHES, matching(paged_df, "crawl_id", "owner_sid")),
        "listing-fetches",
    )
    states_df = get_listing_states(
        fetches_df, from_epoch_micros(max_event_time), patience
    )
    tombstone_flag = when(~col("is_stalled"), True).alias(REMOVED)
    store.put(
        STALLED_LISTINGS, states_df.select(*STALLED_LISTINGS.columns, tombstone_flag)
    )
