"""Parse the fetch log into one structured record per page."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from sunledger.functions import markup, urls
from sunledger.runtime import register_pickle_by_value
from sunledger.schemas import BIGINT, BOOLEAN, TEXT, TIMESTAMP, Table, build_struct_type

register_pickle_by_value(markup.__name__)

PAGE_KEY = ["crawl_id", "url"]

_PAGE_HEADER = {
    "crawl_id": BIGINT,
    "url": TEXT,
    "kind": TEXT,
    "owner_sid": BIGINT,
    "is_first": BOOLEAN,
}
_PAGE_CONTENT = {
    "data_rows": ArrayType(ArrayType(TEXT)),
    "ladder_rows": ArrayType(
        build_struct_type({"name": TEXT, "href": TEXT, "country": TEXT})
    ),
    "form_values": ArrayType(TEXT),
    "latitude_text": TEXT,
    "longitude_text": TEXT,
    "next_href": TEXT,
}
PARSED_PAGES = Table(
    "shredded_pages",
    {**_PAGE_HEADER, **_PAGE_CONTENT},
    key=tuple(PAGE_KEY),
    split_by="kind",
)
TIMED_LINK_COLUMNS = {
    **_PAGE_HEADER,
    "fetched_at": TIMESTAMP,
    "has_html": BOOLEAN,
    "next_url": TEXT,
}

# Maximum number of pages a task holds in memory as Python objects.
_PAGES_PER_BATCH = 256


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Classify each fetch by URL, adding `kind`, `owner_sid`, `status` and `is_first`.

    The status is `unknown` if the URL does not identify a kind and owner, `failed` if the fetch has no
    HTML, and `page` otherwise. Supports streaming DataFrames.
    """
    kind = col("kind")
    is_failed = col("html").isNull()
    is_first = (
        kind.isNotNull()
        & ~is_failed
        & kind.isin(*urls.PAGED_KINDS)
        & ~urls.has_query_parameter("url", "p")
    )
    derived_columns = {
        "owner_sid": urls.owner_sid("url", kind),
        "status": when(kind.isNull(), "unknown")
        .when(is_failed, "failed")
        .otherwise("page"),
        "is_first": is_first,
    }
    return fetches.withColumn("kind", urls.classify_url("url")).withColumns(
        derived_columns
    )


def _parse_html_column(fetches: DataFrame, fields: Collection[str]) -> DataFrame:
    """Parse the `html` column and replace it with the requested content fields."""
    header_schema = fetches.drop("html").schema
    content_schema = build_struct_type({name: _PAGE_CONTENT[name] for name in fields})
    arrow_type = to_arrow_type(content_schema)
    column_names = [*header_schema.names, *content_schema.names]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                *header_arrays, bodies = batch.slice(start, _PAGES_PER_BATCH).columns
                pages = [
                    markup.parse_page((body or b"").decode(errors="replace"), fields)
                    for body in bodies.to_pylist()
                ]
                yield pa.record_batch(
                    [*header_arrays, *pa.array(pages, arrow_type).flatten()],
                    names=column_names,
                )

    binary_df = fetches.select(*header_schema.names, col("html").cast("binary"))
    return binary_df.mapInArrow(
        parse_batches, StructType([*header_schema, *content_schema])
    )


def parse_pages(classified: DataFrame) -> DataFrame:
    """Parse each classified fetch with status `page` into a `PARSED_PAGES` row.

    Filter the fetches first, since Spark can't push a filter through this step. HTML is parsed in
    the scan stage without deduplication, so duplicate deliveries produce duplicate rows.
    """
    return _parse_html_column(
        classified.where(col("status") == "page").select(*_PAGE_HEADER, "html"),
        _PAGE_CONTENT,
    )


def _with_next_href(classified: DataFrame, *extra_columns: str) -> DataFrame:
    paginated_html = when(col("kind").isin(*urls.PAGED_KINDS), col("html")).alias(
        "html"
    )
    fetches = classified.select(
        *_PAGE_HEADER,
        *extra_columns,
        col("html").isNotNull().alias("has_html"),
        paginated_html,
    )
    return _parse_html_column(fetches, ["next_href"])


def extract_fetch_metadata(classified: DataFrame) -> DataFrame:
    """Return deduplicated fetches with the HTML replaced by `has_html` and, for paginated kinds, `next_href`."""
    return _with_next_href(classified).distinct()


def extract_timed_links(classified: DataFrame) -> DataFrame:
    """Return `TIMED_LINK_COLUMNS` for each fetch, resolving Next links for paginated kinds. Supports streaming."""
    fetches = _with_next_href(classified, "fetched_at")
    return fetches.withColumn(
        "next_url", urls.resolve_pager_link("url", "next_href")
    ).select(*TIMED_LINK_COLUMNS)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return pages of paginated kinds with their resolved Next link, if any, as `next_url`."""
    paginated = pages.where(col("kind").isin(*urls.PAGED_KINDS))
    return paginated.select(
        *_PAGE_HEADER, urls.resolve_pager_link("url", "next_href").alias("next_url")
    )


def build_crawl_frontier(fetch_metadata: DataFrame) -> DataFrame:
    """Return each Next link with its `target_status` in the same crawl: `fetched`, `failed` or `missing`."""
    links = fetch_metadata.where(col("next_href").isNotNull())
    links = links.select(
        *PAGE_KEY,
        "kind",
        "owner_sid",
        urls.resolve_pager_link("url", "next_href").alias("next_url"),
    )
    targets = fetch_metadata.select(
        "crawl_id", col("url").alias("next_url"), "has_html"
    )
    status = (
        when(col("has_html"), "fetched")
        .when(~col("has_html"), "failed")
        .otherwise("missing")
    )
    return links.join(targets, ["crawl_id", "next_url"], "left").select(
        *links.columns, status.alias("target_status")
    )
