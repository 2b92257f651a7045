"""Orders the pages of each listing by following its pagination (Next) links.

A listing starts at a first page and is scoped to one crawl, kind and owner. Nearly all such groups
have only a few links and are traversed within a single task. Groups above a size threshold are
never collected into one task: they use pointer jumping, with joins that double the stride on each pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from sunledger.operators.rows import join_skewed_to_aggregate, find_oversized_groups
from sunledger.runtime import (
    checkpoint,
    run_concurrently,
    materialize,
    register_pickle_by_value,
)
from sunledger.schemas import TEXT, build_struct_type

register_pickle_by_value(__name__)

LISTING_SCOPE = ["crawl_id", "kind", "owner_sid"]
MAX_PAGES_PER_TASK = 50_000

COMPLETE = "complete"
LOOP = "loop"
OPEN = "open"
UNREACHED = "unreached"

_LISTING_KEY = [*LISTING_SCOPE, "first_url"]
_OUTPUT_COLUMNS = [
    *_LISTING_KEY,
    "url",
    "page_no",
    "page_count",
    "ending",
    "last_target",
]
_TRAVERSALS_TYPE = ArrayType(
    build_struct_type({"urls": ArrayType(TEXT), "ending": TEXT, "last_target": TEXT})
)


def follow_links(
    links: DataFrame, max_pages_per_task: int = MAX_PAGES_PER_TASK
) -> DataFrame:
    """Traverse the pagination links and return one row per listing and page.

    `links` comes from `pages.extract_page_links` and is read more than once. The result has the listing's
    scope and `first_url`, the page's `url` and `page_no`, and the listing's `page_count`, `ending`
    and `last_target` (the next URL of its last page). The ending is `complete` if that target is null,
    `loop` if it is one of the listing's own pages, and `open` otherwise.
    """
    oversized = find_oversized_groups(links, LISTING_SCOPE, max_pages_per_task)
    if oversized.isEmpty():
        return _follow_in_tasks(links)
    oversized = materialize(oversized, "oversized")
    small_listings = _follow_in_tasks(links.join(oversized, LISTING_SCOPE, "left_anti"))
    oversized_links = checkpoint(
        links.distinct().join(oversized, LISTING_SCOPE, "left_semi")
    )
    return small_listings.unionByName(_follow_with_joins(oversized_links))


def get_loadable_pages(listings: DataFrame) -> DataFrame:
    """Return the pages of complete listings with their `page_no`. Only rows from these pages may be loaded.

    Listings can overlap, and a shared page takes its highest `page_no`. A ladder page is kept
    once per listing, with its `first_url`, because the first page determines its country.
    """
    ladder_first_url = when(col("kind") == "ladder", col("first_url")).alias(
        "first_url"
    )
    complete = listings.where(col("ending") == COMPLETE)
    return complete.groupBy(*LISTING_SCOPE, "url", ladder_first_url).agg(
        F.max("page_no").alias("page_no")
    )


def with_unreachable_pages(listings: DataFrame, links: DataFrame) -> DataFrame:
    """Return the listing rows plus one row with an empty `first_url` for each unreachable page."""
    page_key = [*LISTING_SCOPE, "url"]
    return (
        links.select(*page_key)
        .distinct()
        .join(listings, page_key, "left")
        .fillna({"first_url": "", "ending": UNREACHED})
    )


def _traverse_links(links: list[dict]) -> Iterator[dict]:
    next_urls = {link["url"]: link["next_url"] for link in links}
    for url in (link["url"] for link in links if link["is_first"]):
        visited = {}
        while url in next_urls and url not in visited:
            visited[url] = None
            url = next_urls[url]
        ending = COMPLETE if url is None else LOOP if url in visited else OPEN
        yield {"urls": list(visited), "ending": ending, "last_target": url}


def _follow_in_tasks(links: DataFrame) -> DataFrame:
    arrow_type = to_arrow_type(_TRAVERSALS_TYPE)

    @arrow_udf(_TRAVERSALS_TYPE)
    def traverse_links_udf(groups: pa.Array) -> pa.Array:
        return pa.array(
            [list(_traverse_links(group.as_py())) for group in groups], arrow_type
        )

    groups = links.groupBy(*LISTING_SCOPE).agg(
        collect_set(struct("url", "next_url", "is_first")).alias("links")
    )
    return (
        groups.select(*LISTING_SCOPE, inline(traverse_links_udf("links")))
        .withColumns({"first_url": get("urls", 0), "page_count": size("urls")})
        .select("*", posexplode("urls").alias("index", "url"))
        .withColumn("page_no", col("index") + 1)
        .select(*_OUTPUT_COLUMNS)
    )


def _follow_with_joins(links: DataFrame) -> DataFrame:
    page_key = [*LISTING_SCOPE, "url"]
    existing_pages = links.select(
        *LISTING_SCOPE, col("url").alias("next_url"), lit(True).alias("leads_on")
    )
    links = links.join(existing_pages, [*LISTING_SCOPE, "next_url"], "left")
    reachable = _number_reachable_pages(links).join(links.drop("is_first"), page_key)
    ending = (
        when(col("next_url").isNull(), COMPLETE)
        .when(col("leads_on"), LOOP)
        .otherwise(OPEN)
    )
    listing_summaries = reachable.groupBy(*_LISTING_KEY).agg(
        F.max("page_no").alias("page_count"),
        max_by(ending, "page_no").alias("ending"),
        max_by("next_url", "page_no").alias("last_target"),
    )
    return join_skewed_to_aggregate(reachable, listing_summaries, _LISTING_KEY).select(
        *_OUTPUT_COLUMNS
    )


def _number_reachable_pages(links: DataFrame) -> DataFrame:
    """Number the pages reachable from each first page, in O(log n) passes for a longest chain of n pages."""
    page_key = [*LISTING_SCOPE, "url"]
    reachable = links.where("is_first").select(
        *page_key, col("url").alias("first_url"), lit(1).alias("page_no")
    )
    jumps = links.where("leads_on").select(*page_key, col("next_url").alias("landing"))
    stride = 1
    # Loop invariant: `reachable` holds pages 1 to `stride`, and `jumps` points `stride` pages ahead.
    while not reachable.where(col("page_no") == stride).isEmpty():
        next_pages = reachable.join(jumps, page_key).select(
            *_LISTING_KEY,
            col("landing").alias("url"),
            (col("page_no") + stride).alias("page_no"),
        )
        extended = (
            reachable.unionByName(next_pages)
            .groupBy(*page_key, "first_url")
            .agg(F.min("page_no").alias("page_no"))
        )
        midpoints = jumps.select(
            *LISTING_SCOPE, col("url").alias("start"), col("landing").alias("url")
        )
        doubled_jumps = midpoints.join(jumps, page_key).select(
            *LISTING_SCOPE, col("start").alias("url"), "landing"
        )
        reachable, jumps = run_concurrently(
            links.sparkSession,
            [partial(checkpoint, extended), partial(checkpoint, doubled_jumps)],
        )
        stride *= 2
    return reachable
