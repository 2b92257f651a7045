"""Check that in-task and join-based traversal of pagination links produce the same listings."""

import random

import pytest

from sunledger.operators import chains
from tests.tables import assert_same_rows

LINKS_SCHEMA = "crawl_id bigint, url string, kind string, owner_sid bigint, is_first boolean, next_url string"


def generate_random_links():
    """Generate one long chain, plus random groups with converging, cyclic and dangling links."""
    rng = random.Random(5)
    order = rng.sample(range(150), 150)
    links = [
        (1, f"u{page}", "daily", 0, page == order[0], f"u{next_page}")
        for page, next_page in zip(order, order[1:])
    ]
    links.append((1, f"u{order[-1]}", "daily", 0, False, None))
    for crawl_id, size in enumerate([1, 2, 3, 5, 8, 13, 21] * 3, start=2):
        for page in range(size):
            next_url = rng.choice(
                [None, *[f"u{rng.randrange(size + 1)}"] * 4, *[f"u{page + 1}"] * 4]
            )
            links.append(
                (crawl_id, f"u{page}", "daily", 0, rng.random() < 0.4, next_url)
            )
    return links


def listings(links):
    next_urls = {
        (crawl_id, url): next_url for crawl_id, url, _, _, _, next_url in links
    }
    for crawl_id, first_url, kind, owner_sid, is_first, next_url in links:
        chain = [first_url]
        while (crawl_id, next_url) in next_urls and next_url not in chain:
            chain.append(next_url)
            next_url = next_urls[crawl_id, next_url]
        status = (
            "complete" if next_url is None else "loop" if next_url in chain else "open"
        )
        for page_no, url in enumerate(chain if is_first else [], 1):
            yield crawl_id, kind, owner_sid, first_url, url, page_no, len(
                chain
            ), status, next_url


@pytest.mark.parametrize("max_pages_per_task", [chains.MAX_PAGES_PER_TASK, 4])
def test_follow_links_matches_reference_traversal(spark, max_pages_per_task):
    links = generate_random_links()
    expected = list(listings(links))
    assert {row[7] for row in expected} == {"complete", "loop", "open"}
    links_df = spark.createDataFrame(links + links[::5], LINKS_SCHEMA).coalesce(2)
    assert_same_rows(chains.follow_links(links_df, max_pages_per_task), expected)
