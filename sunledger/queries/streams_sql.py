"""DuckDB SQL for the final state of the `streams` jobs that don't parse HTML, computed over the full input."""

from __future__ import annotations

from sunledger.queries.crawl_sql import CLASSIFIED_FETCHES
from sunledger.queries.records_sql import PATCH_SYSTEMS, UPSERT_DAILY, UPSERTED_DAYS

STREAM_UPSERT_DAILY = f"SELECT * EXCLUDE (action) FROM ({UPSERT_DAILY})"

STREAM_PATCH_SYSTEMS = f"SELECT * EXCLUDE (action, stored_pk) FROM ({PATCH_SYSTEMS})"

STREAM_COUNTRY_TOTALS = f"""
SELECT country_sid, gen_date, count(*) AS system_count, count(generated_kwh) AS valued_count,
    sum(generated_kwh)::DOUBLE AS generated_kwh
FROM {UPSERTED_DAYS} JOIN solar_systems USING (sid) WHERE action <> 'kept' GROUP BY ALL
"""

STREAM_CRAWL_PROGRESS = f"""
SELECT date_trunc('hour', fetched_at) AS hour_start, coalesce(kind, 'unknown') AS kind, count(*) AS fetch_count,
    count(*) FILTER (html IS NULL) AS failed_count, coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM {CLASSIFIED_FETCHES} GROUP BY ALL
"""

STREAM_FETCH_SESSIONS = f"""
WITH paused AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY owner_sid ORDER BY fetched_at) AS pause
    FROM {CLASSIFIED_FETCHES} WHERE kind <> 'ladder'
), numbered AS (
    SELECT *, count(*) FILTER (pause >= INTERVAL 30 MINUTE) OVER so_far AS session_no
    FROM paused WINDOW so_far AS (PARTITION BY owner_sid ORDER BY fetched_at)
)
SELECT owner_sid AS sid, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    count(*) AS fetch_count, count(*) FILTER (html IS NULL) AS failed_count, count(DISTINCT crawl_id) AS crawl_count,
    coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM numbered GROUP BY owner_sid, session_no
"""
