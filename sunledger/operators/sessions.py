"""Sessionize each system's fetches using an inactivity gap.

Session summaries are mergeable. Fetches are pre-aggregated into gap-sized tumbling windows, which cannot span two
sessions, so the rows sorted per system are bounded by the time range rather than the polling frequency.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    make_interval,
    octet_length,
    sequence,
    session_window,
    unix_date,
)

from sunledger.functions.moments import (
    duration_to_micros,
    to_epoch_micros,
    to_interval_string,
)
from sunledger.operators.pages import PAGE_KEY, classify_fetches
from sunledger.operators.rows import join_skewed_to_aggregate
from sunledger.runtime import materialize
from sunledger.schemas import BIGINT, TIMESTAMP, Table

SESSION_GAP = datetime.timedelta(minutes=30)

FIRST = "first_fetched_at"
LAST = "last_fetched_at"
SESSION_KEY = ["sid", FIRST]
TOTAL_COLUMNS = ("fetch_count", "failed_count", "html_bytes")

FETCH_SESSIONS = Table(
    "fetch_sessions",
    {"sid": BIGINT, FIRST: TIMESTAMP, LAST: TIMESTAMP}
    | dict.fromkeys(
        ("fetch_count", "failed_count", "crawl_count", "html_bytes"), BIGINT
    ),
    key=tuple(SESSION_KEY),
    removable=True,
)


def system_fetches(fetches: DataFrame) -> DataFrame:
    """Return deduplicated fetches of system pages with the system's `sid` and `html_bytes` (null on failure)."""
    system_pages = classify_fetches(fetches).filter(col("kind") != "ladder")
    html_bytes = octet_length("html").cast("bigint").alias("html_bytes")
    return system_pages.select(
        *PAGE_KEY, col("owner_sid").alias("sid"), "fetched_at", html_bytes
    ).distinct()


def fetch_sessions(
    fetches: DataFrame, gap: datetime.timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize a full fetch log, returning each session's bounds, totals and distinct crawl count.

    A fetch starts a new session if it occurs at least `gap` after the same system's previous fetch.
    """
    fetches = materialize(system_fetches(fetches), "fetches")
    sessions = materialize(
        merged(build_session_fragments(fetches, gap), gap), "sessions"
    )
    crawl_count = count_distinct("crawl_id").alias("crawl_count")
    crawls_per_session = (
        with_session(fetches, sessions).groupBy(*SESSION_KEY).agg(crawl_count)
    )
    return sessions.join(crawls_per_session, SESSION_KEY).select(
        *FETCH_SESSIONS.columns
    )


def build_session_fragments(fetches: DataFrame, gap: datetime.timedelta) -> DataFrame:
    """Aggregate each system's fetches into tumbling windows of length `gap`."""
    grouped = fetches.groupBy("sid", F.window("fetched_at", to_interval_string(gap)))
    return grouped.agg(
        F.min("fetched_at").alias(FIRST),
        F.max("fetched_at").alias(LAST),
        count("*").alias("fetch_count"),
        count_if(isnull("html_bytes")).alias("failed_count"),
        coalesce(F.sum("html_bytes"), lit(0)).alias("html_bytes"),
    ).drop("window")


def merged(
    summaries: DataFrame, gap: datetime.timedelta, *extra_aggs: Column
) -> DataFrame:
    """Merge summaries of distinct fetches that overlap in time or are less than `gap` apart, adding `extra_aggs`."""
    # Spark also merges exactly adjacent session windows, so end each one a microsecond early.
    window_micros = (
        to_epoch_micros(LAST) - to_epoch_micros(FIRST) + duration_to_micros(gap) - 1
    )
    window = session_window(
        FIRST, make_interval(secs=window_micros.cast("decimal(18,0)") / 1_000_000)
    )
    bounds = F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST)
    totals = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    return (
        summaries.groupBy("sid", window)
        .agg(*bounds, *totals, *extra_aggs)
        .drop("session_window")
    )


def with_session(fetches: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return fetches that fall within a session, with its bounds. The range join is keyed on system and day."""
    session_days = sessions.select(
        "sid",
        FIRST,
        LAST,
        explode(sequence(_epoch_day(FIRST), _epoch_day(LAST))).alias("day"),
    )
    joined = join_skewed_to_aggregate(
        fetches.withColumn("day", _epoch_day("fetched_at")),
        session_days,
        ["sid", "day"],
    )
    return joined.filter(col("fetched_at").between(col(FIRST), col(LAST))).drop("day")


def _epoch_day(timestamp_column: str) -> Column:
    return unix_date(col(timestamp_column).cast("date"))
