"""Tests for the crawl monitoring streams: stalled listing alerts, fetch sessions and link delays."""

import datetime
import random
from collections import defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest

from sunledger.operators.sessions import FIRST, fetch_sessions, system_fetches
from sunledger.runtime import session_setting
from sunledger.schemas import CRAWL_PAGES
from sunledger.streaming import files, links, listings, sessions
from sunledger.streaming.links import NEXT_LINKS
from sunledger.streaming.listings import STALLED_LISTINGS
from sunledger.streaming.sessions import FETCH_SESSIONS
from tests import site
from tests.brute_force import Crawl, classify_url
from tests.tables import (
    assert_same_rows,
    create_df,
    read_rows,
    stop_once_at,
    to_arrow,
    write_tables,
)

HALF_AN_HOUR = datetime.timedelta(minutes=30)

# Daylight saving time started on this day in much of Europe, skipping 02:00-03:00.
MIDNIGHT = datetime.datetime(2023, 3, 26)


def at(minute, microsecond=0):
    return MIDNIGHT + datetime.timedelta(minutes=minute, microseconds=microsecond)


def page(query, fetched_at, next_query=None, crawl_id=1, failed=False):
    html = None if failed else site.make_generation_page([], next_query)
    return site.make_fetch(crawl_id, f"list.jsp?{query}", html) | {
        "fetched_at": fetched_at
    }


def read_fetch_times(folder):
    return {
        (row["crawl_id"], row["url"]): row["fetched_at"]
        for row in read_rows(folder, CRAWL_PAGES.name)
    }


def expected_alerts(folder):
    crawl = Crawl(folder)
    fetch_times = read_fetch_times(folder)
    max_event_time = max(fetch_times.values(), default=None)
    for ending, chain in crawl.listings:
        crawl_id, owner, next_url = (
            chain[0]["crawl_id"],
            classify_url(chain[0]["url"]),
            chain[-1]["next_url"],
        )
        last_fetched_at = max(fetch_times[crawl_id, row["url"]] for row in chain)
        if ending != "complete" and max_event_time - last_fetched_at > HALF_AN_HOUR:
            causes = {
                "loop": ending == "loop",
                "foreign": classify_url(next_url) != owner,
                "failed": (crawl_id, next_url) in fetch_times,
            }
            cause = next(filter(causes.get, causes), "missing")
            yield crawl_id, chain[0]["url"], *owner, len(
                chain
            ), last_fetched_at, next_url, cause


def expected_delays(folder):
    fetch_times = read_fetch_times(folder)
    for link in (row for row in Crawl(folder).paged if row["next_url"] is not None):
        start = fetch_times[link["crawl_id"], link["url"]]
        end = fetch_times.get((link["crawl_id"], link["next_url"]))
        delay = end and (end - start).total_seconds()
        if end is None:
            status = "never_followed"
        elif delay < 0 or link["url"] == link["next_url"]:
            status = "already_fetched"
        else:
            status = "followed" if delay <= 1800 else "overdue"
        yield link["crawl_id"], link["url"], start, link["next_url"], end, delay, status


def expected_sessions(folder):
    fetches = {
        (row["crawl_id"], row["url"]): row
        for row in read_rows(folder, CRAWL_PAGES.name)
    }
    by_system = defaultdict(list)
    for row in sorted(fetches.values(), key=lambda row: row["fetched_at"]):
        kind, sid = classify_url(row["url"])
        if kind not in (None, "ladder"):
            if (
                not by_system[sid]
                or row["fetched_at"] - by_system[sid][-1][-1]["fetched_at"]
                >= HALF_AN_HOUR
            ):
                by_system[sid].append([])
            by_system[sid][-1].append(row)
    for sid, rows in (
        (sid, rows)
        for sid, system_sessions in by_system.items()
        for rows in system_sessions
    ):
        html_sizes = [
            len(row["html"].encode()) for row in rows if row["html"] is not None
        ]
        metrics = (
            len(rows),
            len(rows) - len(html_sizes),
            len({row["crawl_id"] for row in rows}),
            sum(html_sizes),
        )
        yield sid, rows[0]["fetched_at"], rows[-1]["fetched_at"], *metrics


def read_output_table(store, table):
    return (
        links.compute_link_delays(store)
        if table is NEXT_LINKS
        else store.live(table).select(*table.columns)
    )


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Provide a helper that writes a file of fetches, restarts a job and returns the finished streaming query."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(job, *rows):
        if rows:
            pq.write_table(
                to_arrow(CRAWL_PAGES, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        query = job(files.read_stream(spark, str(input_dir), CRAWL_PAGES), store)
        query.awaitTermination()
        return query

    with session_setting(spark, "spark.sql.shuffle.partitions", "2"):
        with session_setting(spark, "spark.sql.session.timeZone", "Europe/Berlin"):
            yield run


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_batch_sessionization_matches_reference(spark, data_dir):
    assert_same_rows(
        fetch_sessions(spark.read.parquet(f"{data_dir}/crawl_pages.parquet")),
        expected_sessions(data_dir),
    )


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (listings.keep_alerts_current, STALLED_LISTINGS, expected_alerts),
        (sessions.keep_sessions_current, FETCH_SESSIONS, expected_sessions),
        (links.keep_links_current, NEXT_LINKS, expected_delays),
    ],
    ids=["alerts", "sessions", "links"],
)
def test_output_matches_full_recompute_after_each_batch(
    deliver, store, tmp_path, job, table, expected
):
    rng = random.Random(2)
    polls = [
        page(
            f"sid=7&p={n}",
            at(rng.randrange(-5000, 5000, 10)),
            f"sid=7&p={n + 4}",
            n % 4,
        )
        for n in range(700)
    ]
    rows = [*site.make_edge_case_crawls(), *polls]
    rows.sort(
        key=lambda row: row["fetched_at"]
        + datetime.timedelta(days=rng.choice([0, 0, 3, 30]))
    )
    delivered = []
    for batch_id, batch in enumerate(
        [rows[:250], rows[250:500] + rows[:40], rows[500:] + rows[230:270]]
    ):
        if batch_id == 1:
            with stop_once_at(table.name):
                deliver(job, *batch)
        deliver(job, *(batch if batch_id != 1 else ()))
        delivered += batch
        assert_same_rows(
            read_output_table(store, table),
            expected(write_tables(tmp_path / "so-far", crawl_pages=delivered)),
        )


def test_timeout_raises_alert_and_late_page_clears_it(deliver, store):
    def get_alerts():
        return {
            row.owner_sid: (row.page_count, row.cause)
            for row in read_output_table(store, STALLED_LISTINGS).collect()
        }

    job = listings.keep_alerts_current
    query = deliver(
        job, page("sid=1", at(100), "sid=1&p=2"), page("sid=2", at(101), "sid=2&p=2")
    )
    assert get_alerts() == {} and count_state_rows(query) == 2
    deliver(job, page("nobody", at(131), failed=True))
    assert get_alerts() == {1: (1, "missing")}
    deliver(
        job,
        page("sid=1&p=2", at(5), crawl_id=2),
        page("sid=2&p=2", at(9000), failed=True),
    )
    assert get_alerts() == {1: (1, "missing"), 2: (1, "failed")}
    query = deliver(job, page("sid=1&p=2", at(5)), page("nobody&v=2", at(9999)))
    assert get_alerts() == {2: (1, "failed")} and count_state_rows(query) == 0


def test_timers_use_native_state_operator(deliver):
    query = deliver(
        listings.keep_alerts_current, *[page("sid=1", at(100), "sid=1&p=2")] * 3
    )
    assert [
        operator.operatorName for operator in query.lastProgress.stateOperators
    ] == ["stateStoreSave"]
    assert count_state_rows(query) == 1


@pytest.mark.parametrize(
    "patience", [HALF_AN_HOUR, HALF_AN_HOUR + datetime.timedelta(microseconds=400)]
)
def test_timer_fires_as_soon_as_event_time_passes_deadline(deliver, store, patience):
    def advance_and_get_stalled_sids(deadline):
        deliver(
            job,
            page("nobody", deadline - HALF_AN_HOUR + patience, failed=True)
            | {"url": None},
        )
        return {
            row.owner_sid
            for row in read_output_table(store, STALLED_LISTINGS).collect()
        }

    job = partial(listings.keep_alerts_current, patience=patience)
    timestamps = [at(100), at(101, 200), at(102, 500)]
    deliver(
        job,
        *[page(f"sid={sid}", ts, f"sid={sid}&p=2") for sid, ts in enumerate(timestamps)]
        * 2,
    )
    assert advance_and_get_stalled_sids(at(130)) == set()
    assert advance_and_get_stalled_sids(at(131, 201)) == {0, 1}
    assert advance_and_get_stalled_sids(at(132, 500)) == {0, 1}
    assert advance_and_get_stalled_sids(at(132, 1000)) == {0, 1, 2}


def test_late_fetch_reads_and_merges_only_adjacent_closed_sessions(
    spark, deliver, store
):
    def get_candidate_starts(fetched_at):
        fetches_df = system_fetches(
            create_df(spark, CRAWL_PAGES, [page("sid=1", fetched_at)])
        )
        return [
            row.first_fetched_at
            for row in sessions.get_candidate_sessions(store, fetches_df)
            .sort(FIRST)
            .collect()
        ]

    job = sessions.keep_sessions_current
    timestamps = [at(-9000), at(100), at(130), at(160, -1), at(9000)]
    deliver(
        job,
        *(
            page(f"sid=1&p={n}", ts, crawl_id=n % 2, failed=True)
            for n, ts in enumerate(timestamps)
        ),
    )
    assert sessions.get_closed_sessions(store).count() == 3
    assert get_candidate_starts(at(9001)) == [at(9000)] and get_candidate_starts(
        at(115)
    ) == [at(100), at(130), at(9000)]
    deliver(
        job,
        page("sid=1", at(115), crawl_id=5, failed=True),
        page("sid=1", at(8990), crawl_id=0, failed=True),
    )
    expected = [
        (at(-9000), at(-9000), 1, 1, 1),
        (at(100), at(160, -1), 4, 4, 3),
        (at(8990), at(9000), 2, 2, 1),
    ]
    assert_same_rows(
        read_output_table(store, FETCH_SESSIONS).drop("sid", "html_bytes"), expected
    )


def test_evicted_link_is_updated_when_target_arrives(deliver, store):
    def get_delays():
        return [
            (row.status, row.delay_seconds)
            for row in links.compute_link_delays(store).sort("url").collect()
        ]

    job = links.keep_links_current
    pages = [page(f"sid={sid}", at(100), f"sid={sid}&p=2") for sid in range(4)]
    query = deliver(
        job,
        *pages,
        page("sid=0&p=2", at(130)),
        page("sid=1&p=2", at(130, 1), failed=True),
    )
    assert get_delays() == [
        ("followed", 1800),
        ("overdue", 1800.000001),
        *[("never_followed", None)] * 2,
    ]
    assert count_state_rows(query) == 2 * (4 + 6)
    # Both sides of the join are used twice, but the HTML is read only once.
    assert query.recentProgress[0].numInputRows <= 3 * 6
    assert count_state_rows(deliver(job, page("sid=9", at(9000), "sid=9"))) == 2 * (
        1 + 1
    )
    deliver(
        job,
        page("sid=2&p=2", at(99)),
        page("sid=3&p=2", at(9100)),
        page("sid=3&p=2", at(101), crawl_id=2),
    )
    assert get_delays()[2:] == [
        ("already_fetched", -60),
        ("overdue", 540_000),
        ("already_fetched", 0),
    ]
