"""Plan the page requests for a crawler. This module does not fetch anything."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from sunledger.functions import urls
from sunledger.operators import chains
from sunledger.operators.ordered import with_row_number
from sunledger.schemas import SERIES, validate_names

# The site numbers its countries from 0 to 256.
COUNTRY_SID_LIMIT = 257

SYSTEM_KINDS = (*urls.DETAIL_KINDS, *SERIES)


def build_ladder_requests(
    countries: DataFrame, base_url: str = urls.BASE_URL
) -> DataFrame:
    """Build a request (`kind`, `sid`, `url`) for the first ladder page of each country."""
    url = urls.first_url("ladder", col("sid"), base_url=base_url)
    return countries.select(lit("ladder").alias("kind"), "sid", url.alias("url"))


def build_discovery_requests(
    countries: DataFrame, base_url: str = urls.BASE_URL
) -> DataFrame:
    """Build ladder requests for the known countries, or for every possible country sid if none are known."""
    if countries.isEmpty():
        countries = countries.sparkSession.range(COUNTRY_SID_LIMIT).toDF("sid")
    return build_ladder_requests(countries, base_url)


def build_system_requests(
    systems: DataFrame, kinds: Iterable[str], base_url: str = urls.BASE_URL
) -> DataFrame:
    """Build a first-page request (`kind`, `sid`, `url`) for each system and given page kind."""
    kinds = list(kinds)
    validate_names("kind of system page", kinds, SYSTEM_KINDS)
    first_urls = {
        kind: urls.first_url(kind, col("sid"), col("id"), base_url) for kind in kinds
    }
    requests = [
        struct(lit(kind).alias("kind"), "sid", url.alias("url"))
        for kind, url in first_urls.items()
    ]
    return systems.select(inline(array(*requests)))


def first_systems(systems: DataFrame, limit: int | None = None) -> DataFrame:
    """Number systems by sid in `position`. If `limit` is set, deterministically return only the first `limit`."""
    if limit is None:
        return with_row_number(
            systems.withColumn("_all", lit(0)), ["_all"], ["sid"]
        ).drop("_all")
    # Each task keeps its lowest sids, so the unpartitioned window processes at most `limit` rows.
    selected = systems.orderBy("sid").limit(limit)
    return selected.withColumn(
        "position", row_number().over(Window.orderBy("sid")).cast("bigint")
    )


def remaining_requests(
    required_requests: DataFrame, pages: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the required requests that no crawl has completed, with the next action and URL for each.

    If the latest listing is incomplete, the action is `resume`, with its crawl ID and the missing page's
    URL. If that listing has a pagination cycle, the action is `restart`; if there is no listing, it is `start`.
    """
    request_key = ["kind", "owner_sid"]
    detail_pages = pages.filter(col("kind").isin(*urls.DETAIL_KINDS))
    progress = (
        listings.filter(col("page_no") == 1)
        .groupBy(*request_key)
        .agg(
            bool_or(col("ending") == chains.COMPLETE).alias("finished"),
            F.max(struct("crawl_id", "first_url", "ending", "last_target")).alias(
                "newest"
            ),
        )
    )
    is_resumable = col("newest.ending") == chains.OPEN
    return (
        required_requests.withColumnRenamed("sid", "owner_sid")
        .join(detail_pages.select(*request_key).distinct(), request_key, "left_anti")
        .join(progress, request_key, "left")
        .filter(~col("finished").eqNullSafe(True))
        .select(
            *request_key,
            when(col("newest").isNull(), "start")
            .when(is_resumable, "resume")
            .otherwise("restart")
            .alias("action"),
            when(is_resumable, col("newest.crawl_id")).alias("crawl_id"),
            when(is_resumable, col("newest.last_target"))
            .otherwise(col("url"))
            .alias("url"),
        )
    )
