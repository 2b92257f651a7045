"""DuckDB SQL equivalents of the `crawl` jobs that do not parse HTML."""

from __future__ import annotations

from sunledger.queries.common_sql import parse_sid


def _extract_query_param(name: str) -> str:
    return f"regexp_extract(query, '&{name}=([^&]*)', 1)"


CLASSIFIED_FETCHES = f"""(
    WITH parts AS (
        SELECT DISTINCT *,
            regexp_extract(split_part(url, '?', 1), '[^/]*$') AS file,
            '&' || regexp_extract(url, '(?s)\\?(.*)', 1) AS query
        FROM crawl_pages
    ), guessed AS (
        SELECT *,
            CASE file
                WHEN 'ladder.jsp' THEN 'ladder' WHEN 'display.jsp' THEN 'info'
                WHEN 'listmap.jsp' THEN 'location' WHEN 'list.jsp' THEN 'daily'
                WHEN 'aggregate.jsp' THEN
                    CASE {_extract_query_param("t")} WHEN 'w' THEN 'weekly' WHEN 'm' THEN 'monthly' WHEN 'y' THEN 'yearly' END
            END AS endpoint,
            CASE WHEN file = 'ladder.jsp' THEN {parse_sid(_extract_query_param("country"))}
                ELSE {parse_sid(_extract_query_param("sid"))} END AS owner
        FROM parts
    )
    SELECT *,
        CASE WHEN owner IS NOT NULL THEN endpoint END AS kind,
        CASE WHEN endpoint IS NOT NULL THEN owner END AS owner_sid
    FROM guessed
)"""

CLASSIFY_PAGES = f"""
SELECT crawl_id, url, kind, owner_sid,
    CASE WHEN kind IS NULL THEN 'unknown' WHEN html IS NULL THEN 'failed' ELSE 'page' END AS status,
    status = 'page' AND kind NOT IN ('info', 'location') AND NOT regexp_matches(query, '&p(=|&|$)') AS is_first,
    length(html) AS html_chars
FROM {CLASSIFIED_FETCHES}
"""

PLAN_LADDER_REQUESTS = """
SELECT plan_name, 'ladder' AS kind, sid, 'https://solar.example/ladder.jsp?f=1&country=' || sid AS url
FROM (
    SELECT 'known' AS plan_name, sid FROM countries
    UNION ALL SELECT 'known', range FROM range(257) WHERE NOT EXISTS (FROM countries)
    UNION ALL SELECT 'bootstrap', range FROM range(257)
)
"""

PLAN_METADATA_REQUESTS = """
SELECT 'info' AS kind, sid, 'https://solar.example/display.jsp?sid=' || sid AS url FROM solar_systems
UNION ALL
SELECT 'location', sid, 'https://solar.example/listmap.jsp?sid=' || sid FROM solar_systems
"""

PLAN_GENERATION_REQUESTS = """
SELECT kind, sid,
    'https://solar.example/' || CASE kind WHEN 'daily' THEN 'list.jsp' ELSE 'aggregate.jsp' END
        || '?id=' || coalesce(id, sid) || '&sid=' || sid
        || CASE kind WHEN 'daily' THEN '' ELSE '&t=' || kind[1] END AS url
FROM (SELECT sid, id, unnest(['daily', 'weekly', 'monthly', 'yearly']) AS kind FROM solar_systems)
"""

LIMIT_SYSTEMS = """
SELECT (row_number() OVER (ORDER BY sid))::INTEGER AS position, sid, id, country_sid, system_name
FROM solar_systems ORDER BY sid LIMIT 50
"""
