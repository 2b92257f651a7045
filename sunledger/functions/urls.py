"""Column expressions for parsing and building the site's URLs."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from sunledger.functions.text import as_column
from sunledger.functions.units import SITE_KEY_PATTERN, parse_site_key

BASE_URL = "https://solar.example/"


@dataclass(frozen=True)
class PageKind:
    """An endpoint definition: its file name, first-page query template and owner id parameter."""

    file: str
    query: str
    owner: str = "sid"
    period_code: str | None = None
    paged: bool = True


# The site's endpoints.
PAGE_KINDS = {
    "ladder": PageKind("ladder.jsp", "f=1&country={sid}", owner="country"),
    "info": PageKind("display.jsp", "sid={sid}", paged=False),
    "location": PageKind("listmap.jsp", "sid={sid}", paged=False),
    "daily": PageKind("list.jsp", "id={id}&sid={sid}"),
    "weekly": PageKind("aggregate.jsp", "id={id}&sid={sid}&t=w", period_code="w"),
    "monthly": PageKind("aggregate.jsp", "id={id}&sid={sid}&t=m", period_code="m"),
    "yearly": PageKind("aggregate.jsp", "id={id}&sid={sid}&t=y", period_code="y"),
}
PAGED_KINDS = tuple(name for name, kind in PAGE_KINDS.items() if kind.paged)
DETAIL_KINDS = tuple(name for name, kind in PAGE_KINDS.items() if not kind.paged)


def strip_query(url: Column | str) -> Column:
    return substring_index(url, "?", 1)


def _parameter_prefix_pattern(name: str) -> str:
    """Build a regex that matches a query string through the first occurrence of this exact parameter name."""
    name_pattern = rf"{name}(?![^=&])"
    return rf"(?:(?!{name_pattern})[^&]*+&)*+{name_pattern}"


def has_query_parameter(url: Column | str, name: str) -> Column:
    return as_column(url).rlike(rf"\A[^?]*+\?{_parameter_prefix_pattern(name)}")


def get_query_parameter(url: Column | str, name: str) -> Column:
    """Return the undecoded value of the first query parameter with this exact name, or an empty string if absent."""
    return regexp_extract(
        url, rf"\A[^?]*+\?{_parameter_prefix_pattern(name)}=([^&]*)", 1
    )


def get_key_parameter(url: Column | str, name: str) -> Column:
    """Parse a query parameter as a numeric site key."""
    return parse_site_key(get_query_parameter(url, name))


def _url_pattern(kind: PageKind) -> str:
    params = {kind.owner: SITE_KEY_PATTERN, "t": kind.period_code}
    query = "".join(
        rf"(?={_parameter_prefix_pattern(name)}={value}(?![^&]))"
        for name, value in params.items()
        if value
    )
    return rf"\A(?:[^?/]*+/)*+{re.escape(kind.file)}\?{query}"


def classify_url(url: Column | str) -> Column:
    """Return a URL's page kind, or null if its file name, period code and owner parameter match no endpoint."""
    url = as_column(url)
    return coalesce(
        *[
            when(url.rlike(_url_pattern(kind)), name)
            for name, kind in PAGE_KINDS.items()
        ]
    )


def owner_sid(url: Column | str, kind: Column | str) -> Column:
    """Extract the country or system id from a URL of the given page kind."""
    candidates = []
    for owner_param in sorted({endpoint.owner for endpoint in PAGE_KINDS.values()}):
        kinds = [
            name
            for name, endpoint in PAGE_KINDS.items()
            if endpoint.owner == owner_param
        ]
        candidates.append(
            when(as_column(kind).isin(kinds), get_query_parameter(url, owner_param))
        )
    return coalesce(*candidates).try_cast("bigint")


def resolve_pager_link(url: Column | str, href: Column | str) -> Column:
    """Resolve a pagination link against the page URL. The site's pagination links contain only a query string."""
    return concat(strip_query(url), href)


def first_url(
    kind: str, sid: Column, account_id: Column | None = None, base_url: str = BASE_URL
) -> Column:
    """Build the seed URL for a page kind. A missing account id defaults to the sid."""
    endpoint = PAGE_KINDS[kind]
    template = f"{endpoint.file}?{endpoint.query.format(sid='%1$s', id='%2$s')}"
    path = format_string(
        template, sid, sid if account_id is None else coalesce(account_id, sid)
    )
    return concat(lit(base_url.rstrip("/") + "/"), path)
