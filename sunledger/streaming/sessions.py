"""Incremental sessionization of each system's fetches.

The sessions table serves as the state, and each micro-batch's new fetches are merged into it. A watermark trails the
latest fetch. On-time fetches can only affect open sessions, so no others are read for them. A late fetch is
reconciled with the closed sessions around its date, and may extend one or merge two. Spark's built-in
streaming session windows would drop late fetches and emit a session only after it had closed.
"""

from __future__ import annotations

import datetime
import math
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, when
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.moments import (
    MICROS_PER_DAY,
    duration_to_micros,
    to_epoch_micros,
    from_epoch_micros,
)
from sunledger.operators.pages import PAGE_KEY
from sunledger.operators.rows import any_of, union_all
from sunledger.operators.sessions import (
    FETCH_SESSIONS,
    FIRST,
    LAST,
    SESSION_GAP,
    SESSION_KEY,
    build_session_fragments,
    merged,
    system_fetches,
    with_session,
)
from sunledger.runtime import materialize
from sunledger.schemas import BIGINT, REMOVED, TEXT, TIMESTAMP, Table
from sunledger.sources.scopes import matching
from sunledger.sources.store import Store
from sunledger.streaming.files import start

WATERMARK_DELAY = datetime.timedelta(hours=1)

SYSTEM_FETCHES = Table(
    "system_fetches",
    {
        "crawl_id": BIGINT,
        "url": TEXT,
        "sid": BIGINT,
        "fetched_at": TIMESTAMP,
        "html_bytes": BIGINT,
        "merge_no": BIGINT,
    },
    key=tuple(PAGE_KEY),
)

_MAX_LATE_TIME_RANGES = 16


def keep_sessions_current(
    stream: DataFrame,
    store: Store,
    interval: str | None = None,
    gap: datetime.timedelta = SESSION_GAP,
    lateness: datetime.timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Maintain `FETCH_SESSIONS` so that it matches `sessions.fetch_sessions` applied to all fetches so far.

    `lateness` is the watermark delay and does not affect the sessions. Do not change `gap` across restarts.
    """
    store.create([SYSTEM_FETCHES, FETCH_SESSIONS])
    return start(
        stream,
        store,
        "fetch_sessions",
        partial(_merge_session_batch, store=store, gap=gap, lateness=lateness),
        interval,
    )


def get_closed_sessions(
    store: Store, gap: datetime.timedelta = SESSION_GAP
) -> DataFrame:
    """Return the sessions that only a late fetch (older than the watermark) could still change."""
    watermark = store.notes(FETCH_SESSIONS).get("watermark")
    is_closed = (
        lit(False)
        if watermark is None
        else col(LAST) <= from_epoch_micros(watermark - duration_to_micros(gap))
    )
    return store.live(FETCH_SESSIONS).filter(is_closed).select(*FETCH_SESSIONS.columns)


def get_candidate_sessions(
    store: Store, fetches_df: DataFrame, gap: datetime.timedelta = SESSION_GAP
) -> DataFrame:
    """Return the open sessions for the systems in `fetches_df`, plus their closed sessions near late fetches.

    Sessions only grow, so if any version of a session passes these filters, its latest version does too.
    """
    watermark = store.notes(FETCH_SESSIONS).get("watermark")
    gap_micros = duration_to_micros(gap)
    if watermark is None:
        return store.live(FETCH_SESSIONS).select(*FETCH_SESSIONS.columns)
    late_df = fetches_df.filter(col("fetched_at") < from_epoch_micros(watermark))
    late_range_filters = [
        (col(LAST) > from_epoch_micros(min_time - gap_micros))
        & (col(FIRST) < from_epoch_micros(max_time + gap_micros))
        for min_time, max_time in _get_covering_time_ranges(late_df)
    ]
    time_filter = any_of(
        [col(LAST) > from_epoch_micros(watermark - gap_micros), *late_range_filters]
    )
    return store.live(
        FETCH_SESSIONS, [time_filter, *matching(fetches_df, "sid")]
    ).select(*FETCH_SESSIONS.columns)


def _get_covering_time_ranges(fetches_df: DataFrame) -> list[tuple[int, int]]:
    """Return up to `_MAX_LATE_TIME_RANGES` time ranges covering the fetches, split at the widest gaps between days."""
    event_time = to_epoch_micros("fetched_at")
    daily_ranges_df = fetches_df.groupBy(floor(event_time / MICROS_PER_DAY)).agg(
        F.min(event_time), F.max(event_time)
    )
    ranges = sorted(row[1:] for row in daily_ranges_df.collect())
    splits = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )[: _MAX_LATE_TIME_RANGES - 1]
    bounds = [0, *sorted(splits), len(ranges)] if ranges else []
    return [
        (ranges[start_index][0], ranges[end_index - 1][1])
        for start_index, end_index in pairwise(bounds)
    ]


def _merge_session_batch(
    batch: DataFrame,
    store: Store,
    gap: datetime.timedelta,
    lateness: datetime.timedelta,
) -> None:
    """Append new fetches to the fetch log, then merge all unmerged fetches into the sessions.

    Sessions are committed atomically with their merge number, so each fetch is counted exactly once despite failures.
    """
    metadata = store.notes(FETCH_SESSIONS)
    merge_no = metadata.get("merge_no", 0) + 1
    incoming_df = materialize(system_fetches(batch), "fetches")
    new_df = incoming_df.join(
        store.history(SYSTEM_FETCHES, matching(incoming_df, "crawl_id", "sid")),
        PAGE_KEY,
        "left_anti",
    )
    store.put(SYSTEM_FETCHES, new_df.withColumn("merge_no", lit(merge_no).cast(BIGINT)))
    unmerged_df = store.history(SYSTEM_FETCHES, [col("merge_no") == merge_no])
    max_event_time = unmerged_df.agg(F.max(to_epoch_micros("fetched_at"))).first()[0]
    if max_event_time is None:
        return

    stored_df = get_candidate_sessions(store, unmerged_df, gap)
    stored_aggs = count("crawl_count").alias("n_stored"), F.max("crawl_count").alias(
        "stored_crawls"
    )
    sessions_df = materialize(
        merged(
            union_all([build_session_fragments(unmerged_df, gap), stored_df]),
            gap,
            *stored_aggs,
        ),
        "sessions",
    )
    changed_df = sessions_df.join(
        _count_session_crawls(store, unmerged_df, sessions_df, merge_no), SESSION_KEY
    )
    crawl_count = when(
        col("n_stored") == 1, col("stored_crawls") + col("n_new")
    ).otherwise(col("n_seen"))
    changed_df = changed_df.withColumn("crawl_count", crawl_count).select(
        *FETCH_SESSIONS.columns
    )
    tombstones_df = stored_df.join(sessions_df, SESSION_KEY, "left_anti").withColumn(
        REMOVED, lit(True)
    )
    watermark = max(
        max_event_time - duration_to_micros(lateness),
        metadata.get("watermark", -math.inf),
    )
    store.put(
        FETCH_SESSIONS,
        union_all([changed_df, tombstones_df]),
        merge_no=merge_no,
        watermark=watermark,
    )


def _count_session_crawls(
    store: Store, unmerged_df: DataFrame, sessions_df: DataFrame, merge_no: int
) -> DataFrame:
    """Count the crawls scanned (`n_seen`) and newly added (`n_new`) for each session with unmerged fetches.

    A session that was only extended is checked for just the incoming crawls, regardless of its length. A full
    recount is needed only when multiple stored sessions merge, since they may share crawls.
    """
    fetches_df = store.history(SYSTEM_FETCHES, matching(unmerged_df, "crawl_id", "sid"))
    to_recount_df = sessions_df.filter(col("n_stored") > 1)
    min_time, max_time = to_recount_df.agg(
        F.min(to_epoch_micros(FIRST)), F.max(to_epoch_micros(LAST))
    ).first()
    if min_time is not None:
        time_filter = col("fetched_at").between(
            from_epoch_micros(min_time), from_epoch_micros(max_time)
        )
        fetches_df = fetches_df.union(
            store.history(
                SYSTEM_FETCHES, [time_filter, *matching(to_recount_df, "sid")]
            )
        )
    crawls_df = (
        with_session(fetches_df, sessions_df)
        .groupBy(*SESSION_KEY, "crawl_id")
        .agg(F.min("merge_no").alias("since"))
    )
    count_aggs = count("*").alias("n_seen"), count_if(col("since") == merge_no).alias(
        "n_new"
    )
    return crawls_df.groupBy(*SESSION_KEY).agg(*count_aggs)
