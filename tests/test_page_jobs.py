"""Test the HTML parsing jobs against a row-by-row reference implementation."""

import pytest

from sunledger.queries import crawl, extraction
from sunledger.schemas import PERIOD_SERIES, SERIES, SPEC_FIELDS
from tests import brute_force
from tests.brute_force import Collector
from tests.site import BASE_URL
from tests.tables import assert_same_rows, parametrize_jobs, read_rows


@pytest.fixture(scope="module")
def fetched(data_dir):
    return brute_force.Crawl(data_dir)


@pytest.fixture
def collector(fetched, data_dir):
    return Collector(fetched, data_dir)


def place(page):
    return page["crawl_id"], page["url"], page["owner_sid"]


def validate_ladder_rows(fetched):
    """Yield each row of every complete ladder listing with its rejection reason, or None if valid."""
    for first_page, page in fetched.released("ladder"):
        country = brute_force.country_name(first_page)
        for row_no, row in enumerate(page["ladder_rows"], 1):
            if brute_force.extract_url_key(row["href"], "sid") is None:
                yield page, row_no, row, "missing_sid"
            elif country is None:
                yield page, row_no, row, "unknown_country"
            else:
                is_match = (
                    row["country"] is not None
                    and brute_force.trim(row["country"]).lower() == country.lower()
                )
                yield page, row_no, row, None if is_match else "other_country"


@parametrize_jobs(crawl.shred_pages)
def test_shred_pages(result, fetched):
    def summarize_page(page):
        sids = (
            brute_force.extract_url_key(row["href"], "sid")
            for row in page["ladder_rows"]
        )
        return {
            **page,
            "data_rows": len(page["data_rows"]),
            "ladder_rows": len(page["ladder_rows"]),
            "form_count": len(page["form_values"]),
            "linked_sids": ",".join(str(sid) for sid in sids if sid is not None),
            "form_text": "|".join(page["form_values"]),
        }

    assert_same_rows(result, map(summarize_page, fetched.pages.values()))


@parametrize_jobs(extraction.extract_table_rows)
def test_extract_table_rows(result, fetched):
    expected = [
        (
            page["crawl_id"],
            page["url"],
            row_no,
            page["kind"],
            page["owner_sid"],
            *(cells + [None] * 9)[:9],
        )
        for page in fetched.pages.values()
        for row_no, cells in enumerate(page["data_rows"], 1)
        if page["kind"] in SERIES
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(extraction.extract_countries)
def test_extract_countries(result, fetched):
    first_pages = [
        chain[0] for _, chain in fetched.listings if chain[0]["kind"] == "ladder"
    ]
    expected = [
        (*place(page), brute_force.country_name(page))
        for page in first_pages
        if page["ladder_rows"]
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(extraction.extract_systems)
def test_extract_systems(result, fetched):
    expected = set()
    for page, row_no, row, reason in validate_ladder_rows(fetched):
        sid = brute_force.extract_url_key(row["href"], "sid")
        account_id = brute_force.extract_url_key(row["href"], "id")
        if not reason:
            fields = (
                sid if account_id is None else account_id,
                page["owner_sid"],
                brute_force.trim(row["name"]),
            )
            expected.add((page["crawl_id"], page["url"], row_no, sid, *fields))
    assert_same_rows(result, expected)


@parametrize_jobs(extraction.extract_system_specs)
def test_extract_system_specs(result, fetched):
    expected = [
        (
            *place(page),
            *[
                parse(text)
                for parse, text in zip(brute_force.SPEC_PARSERS, page["form_values"])
            ],
        )
        for page in fetched.oldest_first("info")
        if len(page["form_values"]) >= len(SPEC_FIELDS)
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(extraction.extract_locations)
def test_extract_locations(result, fetched):
    expected = [
        (
            *place(page),
            brute_force.coordinate(page["latitude_text"]),
            brute_force.coordinate(page["longitude_text"]),
        )
        for page in fetched.oldest_first("location")
        if page["latitude_text"]
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(extraction.quarantine_pages)
def test_quarantine_pages(result, fetched, collector):
    known_sids = {row["sid"] for row in collector.everything().rows("solar_systems")}
    released_keys = {
        place(page)
        for kind in brute_force.PAGINATED_KINDS
        for _, page in fetched.released(kind)
    }
    reasons = {
        (*place(page), row_no): reason
        for page, row_no, _, reason in validate_ladder_rows(fetched)
    }
    for page in fetched.pages.values():
        owner_reason = None if page["owner_sid"] in known_sids else "unknown_system"
        if page["kind"] not in brute_force.PAGINATED_KINDS:
            is_short_form = page["kind"] == "info" and len(page["form_values"]) < len(
                SPEC_FIELDS
            )
            reasons[*place(page), 0] = "short_form" if is_short_form else owner_reason
        elif place(page) not in released_keys:
            reasons[*place(page), 0] = "incomplete_listing"
        elif page["kind"] in SERIES:
            for row_no, cells in enumerate(page["data_rows"], 1):
                has_valid_period = cells and brute_force.period(page["kind"], cells[0])
                reasons[*place(page), row_no] = (
                    owner_reason if has_valid_period else "bad_period"
                )
    expected = [(*key, reason) for key, reason in reasons.items() if reason]
    assert_same_rows(
        result.select("crawl_id", "url", "owner_sid", "row_no", "reason"), expected
    )


@parametrize_jobs(crawl.extract_next_links)
def test_extract_next_links(result, fetched):
    def get_status(page):
        target_key = page["crawl_id"], page["next_url"]
        if target_key not in fetched.fetches:
            return "missing"
        return "failed" if fetched.fetches[target_key] is None else "fetched"

    expected = [
        {**page, "target_status": get_status(page)}
        for page in fetched.paged
        if page["next_url"] is not None
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(crawl.resolve_page_chains)
def test_resolve_page_chains(result, fetched):
    expected = [
        {
            **page,
            "first_url": chain[0]["url"],
            "page_no": page_no,
            "page_count": len(chain),
            "ending": ending,
        }
        for ending, chain in fetched.listings
        for page_no, page in enumerate(chain, 1)
    ]
    reached = {(row["crawl_id"], row["url"]) for row in expected}
    unreached = {
        "first_url": "",
        "page_no": None,
        "page_count": None,
        "ending": "unreached",
    }
    expected += [
        {**page, **unreached}
        for page in fetched.paged
        if (page["crawl_id"], page["url"]) not in reached
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(crawl.plan_crawl_resume)
def test_plan_crawl_resume(result, data_dir, fetched):
    request_paths = {
        ("ladder", row["sid"]): f"ladder.jsp?f=1&country={row['sid']}"
        for row in read_rows(data_dir, "countries")
    }
    for row in read_rows(data_dir, "solar_systems"):
        sid = row["sid"]
        query = f"id={sid if row['id'] is None else row['id']}&sid={sid}"
        request_paths["info", sid], request_paths["location", sid] = (
            f"display.jsp?sid={sid}",
            f"listmap.jsp?sid={sid}",
        )
        request_paths["daily", sid] = f"list.jsp?{query}"
        request_paths.update(
            {
                (grain, sid): f"aggregate.jsp?{query}&t={grain[0]}"
                for grain in PERIOD_SERIES
            }
        )
    pending = {
        request: ("start", None, BASE_URL + path)
        for request, path in request_paths.items()
    }
    for ending, chain in sorted(
        fetched.listings,
        key=lambda entry: (entry[1][0]["crawl_id"], entry[1][0]["url"]),
    ):
        request = chain[0]["kind"], chain[0]["owner_sid"]
        if ending == "complete":
            pending.pop(request, None)
        elif request in pending:
            resume = ("resume", chain[0]["crawl_id"], chain[-1]["next_url"])
            pending[request] = (
                resume
                if ending == "open"
                else ("restart", None, BASE_URL + request_paths[request])
            )
    for page in fetched.pages.values():
        if page["kind"] not in brute_force.PAGINATED_KINDS:
            pending.pop((page["kind"], page["owner_sid"]), None)
    assert_same_rows(result, [request + step for request, step in pending.items()])


@parametrize_jobs(extraction.daily_generation_from_pages)
def test_daily_generation_from_pages(result, collector):
    country_by_sid = {
        row["sid"]: collector.stored_name(row["country_sid"])
        for row in collector.rows("solar_systems")
    }
    expected = [
        row | {"country_name": country_by_sid[row["sid"]]}
        for row in collector.series().rows("daily_generation")
        if row["action"] != "kept"
        and row["gen_date"].year == 2022
        and country_by_sid[row["sid"]] is not None
    ]
    assert_same_rows(result, expected)
